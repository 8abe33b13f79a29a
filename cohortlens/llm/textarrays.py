"""Words and window hashes of many texts at once, as numpy arrays.

Words are maximal runs of bytes other than the space and the control
characters 0x09 to 0x0D, so they are the same whatever the encoding does
above ASCII.  All functions work on one Arrow column at a time and need a
few arrays of eight bytes per input byte; ``slices`` cuts a column so that
this stays small however long the texts are together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 & ~7 | 5
_MASK = (1 << 64) - 1

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_VALUE = np.random.default_rng(20240517).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Words:
    """The words of some texts: byte spans, the text each belongs to, hashes."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray

    def first_of_row(self) -> np.ndarray:
        """For each text the index of its first word, and the end after the last text."""
        return np.searchsorted(self.rows, np.arange(len(self.offsets)))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread all 64 bits of each hash over all bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and n + 1 offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    n = len(column)
    _, offsets, data = column.buffers()
    if n == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``limit`` bytes; a longer text has its own."""
    n, start = len(offsets) - 1, 0
    while start < n:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
        yield start, min(end, n)
        start = end


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    base, inverse = np.uint64(_BASE), np.uint64(pow(_BASE, -1, 1 << 64))
    out = []
    for b in (base, inverse):
        p = np.full(size, b, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n``."""
    return _powers(1 << max(20, int(n).bit_length()))


def words_of(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Find and hash all words; ``lower`` turns A-Z to a-z first."""
    offsets = offsets - offsets[0] if len(offsets) else offsets
    if lower:
        data = _LOWER[data]
    size = len(data)
    inside = np.zeros(size + 2, dtype=bool)
    inside[1:-1] = _IS_WORD[data]
    border = np.zeros(size + 1, dtype=bool)
    border[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    up, down = powers(size + 1)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:size], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    rows = np.searchsorted(offsets, starts, side="right") - 1
    return Words(data, offsets, starts, ends, rows, hashes)


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of every run of ``length`` words of one text.

    Returns the index of each window's first word and the window's hash.
    """
    n = len(words.hashes)
    if n < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    up, down = powers(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(words.hashes * up[:n], out=sums[1:])
    at = np.flatnonzero(words.rows[length - 1:] == words.rows[:n - length + 1])
    return at, mix((sums[at + length] - sums[at]) * down[at])


def joined_words(words: Words, keep: np.ndarray) -> pa.Array:
    """For each text its words where ``keep`` holds, joined by one space."""
    n_rows = len(words.offsets) - 1
    lengths = (words.ends - words.starts)[keep]
    edge = np.zeros(len(words.data) + 1, np.int8)
    edge[words.starts[keep]] += 1
    edge[words.ends[keep]] -= 1
    out = np.full(int(lengths.sum()) + len(lengths), 0x20, np.uint8)
    ends = np.cumsum(lengths + 1)
    inner = np.ones(len(out), bool)
    inner[ends - 1] = False
    out[inner] = words.data[np.cumsum(edge[:-1], dtype=np.int8).astype(bool)]
    per_row = np.bincount(words.rows[keep], minlength=n_rows)
    last = np.cumsum(per_row)
    sizes = np.append(0, ends)[last] - np.append(0, ends)[last - per_row]
    # The space after a text's last word is not part of it.
    drop = ends[last[per_row > 0] - 1] - 1
    offsets = np.append(0, np.cumsum(sizes - (per_row > 0))).astype(np.int64)
    text = pa.LargeStringArray.from_buffers(n_rows, pa.py_buffer(offsets), pa.py_buffer(np.delete(out, drop)))
    return text.cast(pa.string())


def word_counts(column: pa.Array) -> pa.Array:
    """Number of words of each text; null counts as empty."""
    data, offsets = text_buffers(column)
    counts = [np.zeros(0, np.int64)]
    for a, b in slices(offsets):
        inside = np.append(False, _IS_WORD[data[offsets[a]:offsets[b]]])
        new_row = np.zeros(len(inside), bool)
        new_row[offsets[a:b] - offsets[a]] = True
        first = np.append(0, np.cumsum(inside[1:] & (~inside[:-1] | new_row[:-1])))
        counts.append(np.diff(first[offsets[a:b + 1] - offsets[a]]))
    return pa.array(np.concatenate(counts))
