"""Removal of byte strings that an earlier document already has.

Every run of ``length`` bytes (a window) belongs to the stretch of
neighbouring windows that share their smallest ``GRAM``-byte hash, so equal
windows of any two documents lie in stretches with the same hash.  Stretches
equal as a whole are settled by their hashes.  Where one hash has several
different stretches, as at the borders of a shared passage, their bytes meet
in a shard, which sorts all suffixes by induction and so finds the windows
they share.  A stretch that a document repeats is sorted once, with the list
of its places.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import blocks as bl
from cohortlens.llm.inducedsort import sorted_suffixes
from cohortlens.llm.textarrays import _BYTE_VALUE, mix, powers, slices, text_buffers
from cohortlens.session import run_dir
from cohortlens.sources.tables import read_table

LENGTH = 50
GRAM = 24

FOUND = "shard int, block int, key long, id long, start long, end long, piece binary, keys array<long>, starts array<long>"
RESULT = "id long, n_bytes long, n_removed long, removed array<struct<first:int,end:int>>, kept binary"


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, first and last window, smallest gram hash and own hash of each stretch."""
    n = len(data) - length + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return none, none, none, np.zeros(0, np.uint64), np.zeros(0, np.uint32)
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:len(data)], out=sums[1:])
    low = mix((sums[GRAM:] - sums[:-GRAM]) * down[:len(data) - GRAM + 1])
    width, have = length - GRAM + 1, 1
    while have * 2 <= width:
        low = np.minimum(low[:-have], low[have:])
        have *= 2
    low = np.minimum(low[:n], low[width - have:][:n])
    whole = np.zeros(n + 1, bool)
    marks = np.zeros(len(data) + 2, np.int32)
    np.add.at(marks, offsets[:-1], 1)
    np.subtract.at(marks, np.maximum(offsets[1:] - length + 1, offsets[:-1]), 1)
    whole[:n] = np.cumsum(marks)[:n] > 0
    edge = np.append(True, low[1:] != low[:-1])
    edge[offsets[:-1][offsets[:-1] < n]] = True
    first = np.flatnonzero(whole[:n] & (edge | ~np.append(False, whole[:n - 1])))
    last = np.flatnonzero(whole[:n] & (np.append(edge[1:], True) | ~whole[1:]))
    own = mix((sums[last + length] - sums[first]) * down[first] + (last - first).astype(np.uint64))
    return np.searchsorted(offsets, first, side="right") - 1, first, last, low[first], (own >> np.uint64(32)).astype(np.uint32)


class _Stretches:
    """All stretches of a block, sorted by gram hash and own hash."""

    def __init__(self, table: pa.Table, length: int) -> None:
        self.ids, self.data_offsets = table["id"].to_numpy(), text_buffers(table["text"])
        data, offsets = self.data_offsets
        parts = [[np.zeros(0, t)] for t in (np.int64, np.int64, np.int64, np.uint64, np.uint32)]
        for a, b in slices(offsets):
            found = stretches(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], length)
            for part, values, shift in zip(parts, found, (a, offsets[a], offsets[a], None, None)):
                part.append(values if shift is None else values + shift)
        self.rows, self.first, self.last, self.low, self.own = map(np.concatenate, parts)
        order = np.lexsort((self.own, self.low))
        low, own = self.low[order], self.own[order]
        new = np.append(True, (low[1:] != low[:-1]) | (own[1:] != own[:-1]))[:len(low)]
        self.keys, self.owns = low[new], own[new]
        self.lead = order[new]  # the first stretch of each kind, in the document with the smallest id
        self.group = np.empty(len(order), np.int64)
        self.group[order] = np.cumsum(new) - 1


def shared_windows(pieces: list[bytes], ids: np.ndarray, length: int, folder: str) -> tuple[np.ndarray, np.ndarray]:
    """Piece and offset of each window that a piece with a smaller id also has.

    Neighbours in the order of all suffixes that share ``length`` bytes start
    with equal windows.  ``folder`` takes what the sorting can't hold in memory.
    """
    text = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int64) + 1
    text[-1] = 0
    order, common = sorted_suffixes(text, length, folder)
    ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
    piece = np.searchsorted(ends, order)
    inside = order + length <= ends[piece]
    kind = np.cumsum(common < length)[inside]
    at, piece = order[inside], piece[inside]
    if not len(at):
        return piece, at
    new = np.append(True, kind[1:] != kind[:-1])
    least = np.minimum.reduceat(ids[piece], np.flatnonzero(new))
    later = np.sort(at[least[np.cumsum(new) - 1] < ids[piece]])
    piece = np.searchsorted(ends, later)
    return piece, later - np.append(0, ends + 1)[piece]


def _spans(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Union of half-open spans of each row, given in ascending order of row and start with ascending ends."""
    if not len(rows):
        return rows, starts, ends
    new = np.append(True, (rows[1:] != rows[:-1]) | (starts[1:] > ends[:-1]))
    last = np.append(np.flatnonzero(new)[1:], len(rows)) - 1
    return rows[new], starts[new], ends[last]


def drop_repeated_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, block_bytes: int | None = None
) -> DataFrame:
    """One row per document: ``id, n_bytes, n_removed, removed, kept``.

    A byte of the UTF-8 text goes when a string of ``length`` bytes (32 to 64)
    covering it also starts in a document with a smaller id; ``removed`` lists
    the maximal runs of removed bytes, ``kept`` joins the others and may cut a
    character.  Null and empty texts and texts shorter than ``length`` lose
    nothing.  Rows with equal ids never remove each other's bytes; a null id
    counts as the largest.
    """
    dealt, n = bl.id_blocks(docs, id_col, text_col, block_bytes)
    dealt = dealt.withColumn("key", F.xxhash64("id", "text"))
    bits = bl.bucket_bits(n)
    shard_bits = bits + 3  # sorting takes some hundred bytes for each byte of a shard
    folder = run_dir(docs.sparkSession, "suffix_order")

    def ask(table: pa.Table) -> pa.Table:
        found = _Stretches(table.sort_by("id"), length)
        return bl.questions(table["block"][0].as_py(), found.keys, found.owns, bits)

    def settle(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        low = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
        lengths, low = [len(x) for x in low], np.concatenate(low)
        own = np.concatenate([np.frombuffer(k, np.uint32) for k in table["counts"].to_pylist()])
        order = np.lexsort((own, low))
        a, b = low[order], own[order]
        hash_starts = np.append(True, a[1:] != a[:-1])
        new = hash_starts | np.append(True, b[1:] != b[:-1])
        kinds = np.add.reduceat(new.astype(np.int64), np.flatnonzero(hash_starts))
        flags = np.empty((2, len(low)), bool)
        flags[0, order], flags[1, order] = ~new, (kinds > 1)[np.cumsum(hash_starts) - 1]
        cuts = np.cumsum(lengths)[:-1]
        return bl.answers(table, (np.packbits(x, axis=1).tobytes() for x in np.split(flags, cuts, axis=1)))

    def find(table: pa.Table, replies: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        own = _Stretches(table, length)
        sizes = np.diff(bl.bucket_edges(own.keys, bits))
        flags = [np.zeros((2, 0), np.uint8)]
        for r in replies.sort_by("bucket").to_pylist():
            flags.append(np.unpackbits(np.frombuffer(r["answers"], np.uint8).reshape(2, -1), axis=1, count=int(sizes[r["bucket"]])))
        earlier, contested = np.concatenate(flags, axis=1).astype(bool)
        ids, (data, offsets) = own.ids, own.data_offsets
        covered = earlier[own.group] | (ids[own.rows] > ids[own.rows[own.lead[own.group]]])
        rows, starts, ends = _spans(own.rows[covered], own.first[covered], own.last[covered] + length)
        wanted = contested & ~earlier
        sent = own.lead[wanted]
        # All places of these stretches under the same id; rows that repeat share a key and count once.
        keys = table["key"].to_numpy()
        once = np.zeros(len(table), bool)
        once[np.unique(keys, return_index=True)[1]] = True
        places = np.flatnonzero(wanted[own.group] & once[own.rows] & (ids[own.rows] == ids[own.rows[own.lead[own.group]]]))
        places = places[np.argsort(own.group[places], kind="stable")]
        per_piece = np.bincount(own.group[places], minlength=len(wanted))[wanted]
        upto = pa.array(np.concatenate([np.zeros(len(rows) + 1, np.int64), np.cumsum(per_piece)]).astype(np.int32))
        all_rows = np.concatenate([rows, own.rows[sent]])
        pieces = [None] * len(rows) + [data[a:b].tobytes() for a, b in zip(own.first[sent], own.last[sent] + length)]
        shards = np.concatenate([rows % (1 << shard_bits), (own.low[sent] >> np.uint64(64 - shard_bits)).astype(np.int64)])
        return pa.table({
            "shard": pa.array(shards.astype(np.int32)),
            "block": pa.array(np.full(len(all_rows), table["block"][0].as_py(), np.int32)),
            "key": pa.array(keys[all_rows]),
            "id": pa.array(ids[all_rows]),
            "start": pa.array(np.concatenate([starts, own.first[sent]]) - offsets[all_rows]),
            "end": pa.array(np.concatenate([ends, own.last[sent] + length]) - offsets[all_rows]),
            "piece": pa.array(pieces, pa.binary()),
            "keys": pa.ListArray.from_arrays(upto, pa.array(keys[own.rows[places]])),
            "starts": pa.ListArray.from_arrays(upto, pa.array(own.first[places] - offsets[own.rows[places]])),
        })

    def match(table: pa.Table) -> pa.Table:
        known = table.filter(table["piece"].is_null()).select(["block", "key", "start", "end"])
        pieces = table.filter(table["piece"].is_valid())
        if len(pieces):
            rows, at = shared_windows(pieces["piece"].to_pylist(), pieces["id"].to_numpy(), length, folder)
            rows, starts, ends = _spans(rows, at, at + length)
            per_piece = pc.list_value_length(pieces["keys"]).to_numpy()
            times = per_piece[rows]
            span = np.repeat(np.arange(len(rows)), times)
            place = np.arange(len(span)) + np.repeat((np.cumsum(per_piece) - per_piece)[rows] - (np.cumsum(times) - times), times)
            base = pc.list_flatten(pieces["starts"]).to_numpy()[place]
            known = pa.concat_tables([known, pa.table({
                "block": pieces["block"].to_numpy()[rows[span]], "key": pc.list_flatten(pieces["keys"]).to_numpy()[place],
                "start": base + starts[span], "end": base + ends[span]}, known.schema)])
        return known

    def remove(table: pa.Table, spans: pa.Table) -> pa.Table:
        keys, (data, offsets) = table["key"].to_numpy(), text_buffers(table["text"])
        marks = np.zeros(len(data) + 1, np.int32)
        order = np.argsort(keys, kind="stable")
        low, high = (np.searchsorted(keys[order], spans["key"].to_numpy(), side=s) for s in ("left", "right"))
        start, end = spans["start"].to_numpy(), spans["end"].to_numpy()
        for k in range(int((high - low).max(initial=0))):  # rows that repeat share their spans
            own = low + k < high
            rows = order[(low + k)[own]]
            np.add.at(marks, offsets[rows] + start[own], 1)
            np.subtract.at(marks, offsets[rows] + end[own], 1)
        gone = np.cumsum(marks[:-1], dtype=np.int32) > 0
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        begins = np.flatnonzero(gone & (edge[:-1] | ~np.append(False, gone[:-1])[:len(gone)]))
        stops = np.flatnonzero(gone & (edge[1:] | ~np.append(gone[1:], False)[:len(gone)])) + 1
        rows = np.searchsorted(offsets, begins, side="right") - 1
        runs = pa.StructArray.from_arrays(
            [pa.array((x - offsets[rows]).astype(np.int32)) for x in (begins, stops)], ["first", "end"])
        upto = np.append(0, np.cumsum(~gone))[offsets]
        per_row = np.append(0, np.cumsum(np.bincount(rows, minlength=len(table))))
        kept = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(table), [None, pa.py_buffer(upto.astype(np.int64)), pa.py_buffer(data[~gone])])
        return pa.table({
            "id": table["id"], "n_bytes": pa.array(np.diff(offsets)), "n_removed": pa.array(np.diff(offsets) - np.diff(upto)),
            "removed": pa.ListArray.from_arrays(pa.array(per_row.astype(np.int32)), runs), "kept": kept.cast(pa.binary()),
        })

    asked = dealt.groupBy("block").applyInArrow(ask, bl.QUESTIONS)
    settled = asked.groupBy("bucket").applyInArrow(settle, bl.ANSWERS)
    found = dealt.groupBy("block").cogroup(settled.groupBy("block")).applyInArrow(find, FOUND)
    spans = found.groupBy("shard").applyInArrow(match, "block int, key long, start long, end long")
    done = dealt.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(remove, RESULT)
    return done.withColumn("id", F.when(F.col("id") != bl.LAST_ID, F.col("id")))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeats of 50-byte strings cost each document of the corpus."""
    found = drop_repeated_bytes(read_table(spark, data_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
