"""Suffixes in order, with the length of the prefix each shares with the one before.

A suffix that follows a smaller symbol's suffix (falling) or a larger one's
(rising) takes its place from the suffix that starts one symbol later.  Only
the rising suffixes right after a falling one (seeds) must be sorted first:
the strings between them are named by rank, and the text of names, at most
half as long, is sorted in the same way.  A name stands for two symbols or
more, so half as many names decide, until a few can be compared at once.  From the seeds all falling suffixes
are induced in ascending order, and from those all rising ones in descending
order.

Induced suffixes wait in a priority queue as tuples of symbol, position and
shared prefix.  The queue keeps a bounded number of tuples in memory and
writes the others to files.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyarrow import fs

RANGES = 32  # most symbol ranges a queue has, of about equal numbers of suffixes
RANGE_SUFFIXES = 1000
FEW = 13  # symbols compared directly
QUEUE_TUPLES = 4_000_000  # held in memory, 24 bytes each
_NEVER = np.iinfo(np.int64).max


class TupleQueue:
    """Tuples by symbol range; within a range they come out as they went in."""

    def __init__(self, ranges: int, folder: str, limit: int) -> None:
        self.folder, self.limit, self.held = folder, limit, 0
        self.parts = [[] for _ in range(ranges)]
        self.stored = [[] for _ in range(ranges)]
        self.files: list[str] = []

    def push(self, ranges: np.ndarray, tuples: np.ndarray) -> None:
        """``ranges`` ascend."""
        cuts = np.flatnonzero(ranges[1:] != ranges[:-1]) + 1
        edges = [0, *cuts.tolist(), len(ranges)]
        for r, a, b in zip(ranges[edges[:-1]].tolist(), edges, edges[1:]):
            self.parts[r].append(tuples[a:b])
        self.held += len(ranges)
        if self.held > self.limit:
            self._store()

    def _store(self) -> None:
        system, folder = fs.FileSystem.from_uri(self.folder)
        system.create_dir(folder)
        path, at = f"{folder}/{uuid.uuid4().hex}", 0
        self.files.append(path)
        with system.open_output_stream(path) as out:
            for r, parts in enumerate(self.parts):
                if parts:
                    block = np.concatenate(parts).tobytes()
                    out.write(block)
                    self.stored[r].append((path, at, len(block)))
                    at += len(block)
        self.parts, self.held = [[] for _ in self.parts], 0

    def pop(self, r: int) -> np.ndarray:
        blocks = [np.zeros((0, 3), np.int64)]
        if self.stored[r]:
            system = fs.FileSystem.from_uri(self.folder)[0]
            for path, at, size in self.stored[r]:
                with system.open_input_file(path) as source:
                    blocks.append(np.frombuffer(source.read_at(size, at), np.int64).reshape(-1, 3))
        self.held -= sum(map(len, self.parts[r]))
        blocks += self.parts[r]
        self.parts[r], self.stored[r] = [], []
        return np.concatenate(blocks)

    def close(self) -> None:
        """Remove the files this queue wrote."""
        if self.files:
            system = fs.FileSystem.from_uri(self.folder)[0]
            for path in self.files:
                system.delete_file(path)


def _range_min(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Smallest of ``values[first..last]`` for each pair."""
    out, width = np.empty(len(first), np.int64), 1
    level = np.frexp(last - first + 1)[1]
    for k in range(1, int(level.max(initial=0)) + 1):
        own = level == k
        out[own] = np.minimum(values[first[own]], values[last[own] - width + 1])
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return out


def _insert(segments: list[np.ndarray], fresh: np.ndarray) -> None:
    """Put sorted tuples behind those of equal symbols; each segment precedes the one below it."""
    merged = []
    while segments and segments[-1][0, 0] <= fresh[-1, 0]:
        top = segments.pop()
        cut = int(np.searchsorted(top[:, 0], fresh[-1, 0], side="right"))
        merged.append(top[:cut])
        if cut < len(top):
            segments.append(top[cut:])
    if merged:
        fresh = np.concatenate([*merged, fresh])
        fresh = fresh[np.argsort(fresh[:, 0], kind="stable")]
    segments.append(fresh)


def _induce(
    text: np.ndarray, run: np.ndarray, wanted: np.ndarray, seeds: np.ndarray, common: np.ndarray, cap: int, queue: TupleQueue
) -> tuple[np.ndarray, np.ndarray]:
    """The wanted suffixes in ascending order, and what each shares with the wanted one before it.

    ``seeds`` are suffixes in order, ``common`` what each shares with the seed
    before; in the range of a symbol they follow the wanted suffixes.  A
    ``cap`` of 0 gives the order alone.
    """
    counts = np.bincount(text)
    n_ranges = len(queue.parts)
    range_of = (np.cumsum(counts) - counts) * n_ranges // len(text)
    seed_edges = np.searchsorted(range_of[text[seeds]], np.arange(n_ranges + 1))
    visits, visited = 0, np.full(len(counts), -1)  # the visit that last induced a suffix for the symbol
    last_below = np.full(cap + 1, -1)  # the last visit to a suffix that shares at most so much
    last_key, last_at, look = -1, 0, 256
    found, shared = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for r in range(n_ranges):
        own = slice(seed_edges[r], seed_edges[r + 1])
        waiting = np.concatenate([queue.pop(r), np.column_stack([2 * text[seeds[own]] + 1, seeds[own], common[own]])])
        segments = [waiting[np.argsort(waiting[:, 0], kind="stable")]] if len(waiting) else []  # the last comes next
        while segments:
            waiting = segments.pop()
            if len(waiting) > look:
                segments.append(waiting[look:])
                waiting = waiting[:look]
            key, at = waiting[:, 0], waiting[:, 1]
            induces = (at > 0) & wanted[at - 1]
            symbol = text[at - 1]
            # Suffixes up to the first that one of them may still put another suffix before.
            late = key[1:] > np.minimum.accumulate(np.where(induces, 2 * symbol, _NEVER))[:-1]
            m = int(late.argmax()) + 1 if late.any() else len(key)
            if m < len(key):
                segments.append(waiting[m:])
            key, at, lcp, look = key[:m], at[:m], waiting[:m, 2].copy(), 4 * m + 256
            if cap:
                before_key, before = np.append(last_key, key[:-1]), np.append(last_at, at[:-1])
                turn = (key & 1 == 1) & (before_key == key - 1)
                lcp[turn] = np.minimum(np.minimum(run[at[turn]], run[before[turn]]), cap)
            last_key, last_at = key[-1], at[-1]
            plain = key & 1 == 0
            found.append(at[plain])
            shared.append(lcp[plain])

            k = np.flatnonzero(induces[:m])
            k = k[np.argsort(symbol[k], kind="stable")]
            to = symbol[k]
            if len(k):
                fresh = np.zeros((len(k), 3), np.int64)
                fresh[:, 0], fresh[:, 1] = 2 * to, at[k] - 1
                if cap:
                    again = np.flatnonzero(to[1:] == to[:-1]) + 1
                    seen = visited[to]
                    least = np.minimum(np.searchsorted(last_below, seen, side="right"), np.minimum.accumulate(lcp)[k])
                    least[seen < 0] = -1
                    least[again] = _range_min(lcp, k[again - 1] + 1, k[again])
                    visited[to] = visits + k
                    fresh[:, 2] = np.minimum(least + 1, cap)
                ranges = range_of[to]
                here = int(np.searchsorted(ranges, r, side="right"))
                if here < len(k):
                    queue.push(ranges[here:], fresh[here:])
                if here:
                    _insert(segments, fresh[:here])
            if cap:
                last_below[lcp] = np.arange(visits, visits + m)
                np.maximum.accumulate(last_below, out=last_below)
                visits += m
    return np.concatenate(found), np.concatenate(shared)


def _names(text: np.ndarray, seeds: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Rank of the string from each seed to the next one; ``ordered`` are the seeds sorted by it."""
    size = np.zeros(len(text), np.int64)
    size[seeds[:-1]] = np.diff(seeds)
    a, b = ordered[:-1], ordered[1:]
    new = size[a] != size[b]
    same = np.flatnonzero(~new)
    width = size[a[same]] + 1
    begin = np.cumsum(width) - width
    step = np.arange(int(width.sum())) - np.repeat(begin, width)
    differs = text[np.repeat(a[same], width) + step] != text[np.repeat(b[same], width) + step]
    if len(same):
        new[same] = np.logical_or.reduceat(differs, begin)
    name = np.zeros(len(text), np.int64)
    name[ordered] = np.append(0, np.cumsum(new))
    return name[seeds]


def _seed_prefixes(text: np.ndarray, seeds: np.ndarray, order: np.ndarray, names_shared: np.ndarray, cap: int) -> np.ndarray:
    """What neighbouring seeds share, from the number of names they share."""
    a, b = seeds[order[:-1] + names_shared[1:]], seeds[order[1:] + names_shared[1:]]
    common = b - seeds[order[1:]]
    open_ = np.flatnonzero(common < cap)
    for step in range(cap):
        open_ = open_[text[a[open_] + step] == text[b[open_] + step]]
        if not len(open_):
            break
        common[open_] += 1
    return np.append(0, np.minimum(common, cap))


def _sorted_directly(text: np.ndarray, cap: int) -> tuple[np.ndarray, np.ndarray]:
    padded = np.append(text, np.zeros(cap, text.dtype))
    order = np.lexsort([padded[k:k + len(text)] for k in reversed(range(cap))])
    same, common = np.ones(len(text) - 1, bool), np.zeros(len(text), np.int64)
    for k in range(cap):
        symbol = padded[order + k]
        same &= symbol[1:] == symbol[:-1]
        common[1:] += same
    return order, common


def sorted_suffixes(text: np.ndarray, cap: int, folder: str, limit: int = QUEUE_TUPLES) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all suffixes, ascending by their first ``cap`` symbols, and how many of these each shares with the one before.

    ``text`` holds whole numbers and ends in a 0 that occurs nowhere else.
    The queue writes below ``folder`` what exceeds ``limit`` tuples.
    """
    n = len(text)
    if n == 1 or cap <= FEW:
        return _sorted_directly(text, cap)
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    end = np.repeat(ends, np.diff(ends, prepend=-1))
    run = end - np.arange(n) + 1
    if int(run.max()) > cap:  # what a longer run has before its last symbols equals the suffix after it
        kept = np.flatnonzero(run <= cap)
        order, common = sorted_suffixes(text[kept], cap, folder, limit)
        times = np.diff(kept, prepend=-1)[order]
        first = np.cumsum(times) - times
        shared = np.full(n, cap)
        shared[first] = common
        return np.repeat(kept[order] + first, times) - np.arange(n), shared
    rising = text < text[np.minimum(end + 1, n - 1)]
    rising[-1] = True
    seeds = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    mirrored = int(text.max()) - text

    def induce(ordered: np.ndarray, common: np.ndarray, cap: int) -> tuple[np.ndarray, ...]:
        queue = TupleQueue(min(RANGES, n // RANGE_SUFFIXES + 1), folder, limit)
        try:
            falling, shared = _induce(text, run, ~rising, ordered, common, cap, queue)
            back = np.append(0, shared[:0:-1])[:len(falling)]
            others, their = _induce(mirrored, run, rising, falling[::-1], back, cap, queue)
        finally:
            queue.close()
        return falling, shared, others[::-1], np.append(0, their[:0:-1])[:len(others)]

    by_symbol = seeds[np.argsort(text[seeds], kind="stable")]
    others = induce(by_symbol, np.zeros(len(seeds), np.int64), 0)[2]
    ordered = np.append(n - 1, others[(others > 0) & ~rising[others - 1]])
    names = _names(text, seeds, ordered)
    order, names_shared = sorted_suffixes(names, (cap + 1) // 2, folder, limit)
    falling, shared, others, their = induce(seeds[order], _seed_prefixes(text, seeds, order, names_shared, cap), cap)

    at, common = np.concatenate([[n - 1], falling, others]), np.concatenate([[0], shared, their])
    merged = np.argsort(2 * text[at] + rising[at], kind="stable")
    at, common = at[merged], common[merged]
    turn = np.flatnonzero((text[at[1:]] == text[at[:-1]]) & rising[at[1:]] & ~rising[at[:-1]]) + 1
    common[turn] = np.minimum(np.minimum(run[at[turn]], run[at[turn - 1]]), cap)
    return at, common
