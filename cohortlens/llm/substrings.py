"""Removal of long passages that an earlier document already has.

Every run of ``window`` consecutive words gets a Rabin-Karp hash.  Spark
gathers, for each distinct window of the corpus, the first block of documents
that holds it; a window also found in a document with a smaller id is a
repeat, and overlapping repeats merge into maximal removal intervals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import blocks as bl
from cohortlens.llm.textarrays import joined_words, slices, text_buffers, windows, words_of
from cohortlens.sources.tables import read_table

WINDOW = 13

RESULT = "id long, n_words long, n_removed long, removed array<struct<first:int,end:int>>, kept_text string"


@dataclass
class _Block:
    """The windows of a block's texts, sorted by hash."""

    ids: np.ndarray
    parts: list
    keys: np.ndarray
    group: np.ndarray
    order: np.ndarray
    owner: np.ndarray
    first_owner: np.ndarray


def _windows_of(table: pa.Table, window: int) -> _Block:
    ids = table["id"].to_numpy()
    data, offsets = text_buffers(table["text"])
    parts, hashes, owner = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for a, b in slices(offsets):
        words = words_of(data[offsets[a]:offsets[b]], offsets[a:b + 1])
        at, h = windows(words, window)
        parts.append((a, b, words, at))
        hashes.append(h)
        owner.append(ids[a + words.rows[at]])
    all_hashes, owners = np.concatenate(hashes), np.concatenate(owner)
    order = np.argsort(all_hashes, kind="stable")
    ordered = all_hashes[order]
    first = np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)]
    return _Block(ids, parts, ordered[first], np.cumsum(first) - 1, order, owners, owners[order[first]])


def drop_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW,
    block_bytes: int | None = None,
) -> DataFrame:
    """One row per document: ``id, n_words, n_removed, removed, kept_text``.

    A word goes when a window of ``window`` words covering it also starts in a
    document with a smaller id; ``removed`` lists the maximal runs of removed
    words as ``[first, end)`` word positions, and ``kept_text`` joins the
    other words by one space.  Windows are judged on the input texts.

    Null or empty texts and texts shorter than the window lose nothing.  Rows
    with equal ids never remove each other's words; a null id counts as the
    largest.  Two different windows share a 64-bit hash with a chance of
    (distinct windows) / 2**64 each.
    """
    dealt, n = bl.id_blocks(docs, id_col, text_col, block_bytes)
    bits = bl.bucket_bits(n)

    def ask(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        return bl.questions(table["block"][0].as_py(), _windows_of(table, window).keys, None, bits)

    def settle(table: pa.Table) -> pa.Table:
        table, lengths, keys, order = bl.asked(table)
        ordered = keys[order]
        seen = np.empty(len(keys), bool)
        seen[order] = np.append(False, ordered[1:] == ordered[:-1])
        return bl.answers(table, (np.packbits(x).tobytes() for x in np.split(seen, np.cumsum(lengths)[:-1])))

    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        block = _windows_of(table, window)
        edges = np.diff(bl.bucket_edges(block.keys, bits))
        earlier = np.concatenate([np.zeros(0, bool)] + [
            np.unpackbits(np.frombuffer(r["answers"], np.uint8), count=edges[r["bucket"]]).astype(bool)
            for r in replies.sort_by("bucket").to_pylist()
        ])
        repeated = np.empty(len(block.order), bool)
        repeated[block.order] = earlier[block.group] | (block.owner[block.order] > block.first_owner[block.group])
        out, done = [], 0
        for a, b, words, at in block.parts:
            hit = at[repeated[done:done + len(at)]]
            done += len(at)
            out.append(_result(block.ids[a:b], words, hit, window))
        return pa.concat_tables(out)

    asked = dealt.groupBy("block").applyInArrow(ask, bl.QUESTIONS)
    settled = asked.groupBy("bucket").applyInArrow(settle, bl.ANSWERS)
    done = dealt.groupBy("block").cogroup(settled.groupBy("block")).applyInArrow(remove, RESULT)
    return done.withColumn("id", F.when(F.col("id") != bl.LAST_ID, F.col("id")))


def _result(ids: np.ndarray, words, hit: np.ndarray, window: int) -> pa.Table:
    """Removal intervals and remaining text of one slice of texts."""
    n_words = len(words.starts)
    cover = np.zeros(n_words + 1, np.int32)
    cover[hit] += 1
    np.subtract.at(cover, hit + window, 1)
    gone = np.cumsum(cover)[:n_words] > 0
    row_first = words.first_of_row()
    firsts = row_first[:-1]
    new_row = np.zeros(n_words + 1, bool)
    new_row[row_first] = True
    edge = np.append(gone, False)
    begins = np.flatnonzero(edge[:-1] & (new_row[:-1] | ~np.append(False, edge[:-2]))) if n_words else np.zeros(0, int)
    stops = np.flatnonzero(edge[:-1] & (new_row[1:] | ~edge[1:])) + 1 if n_words else np.zeros(0, int)
    rows = words.rows[begins]
    per_row = np.append(0, np.cumsum(np.bincount(rows, minlength=len(ids))))
    spans = pa.StructArray.from_arrays(
        [pa.array((begins - firsts[rows]).astype(np.int32)), pa.array((stops - firsts[rows]).astype(np.int32))],
        ["first", "end"],
    )
    return pa.table({
        "id": pa.array(ids),
        "n_words": pa.array(np.diff(row_first)),
        "n_removed": pa.array(np.bincount(words.rows[gone], minlength=len(ids))),
        "removed": pa.ListArray.from_arrays(pa.array(per_row.astype(np.int32)), spans),
        "kept_text": joined_words(words, ~gone),
    })


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeats of 13-word passages cost each document of the corpus."""
    found = drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_removed",
        F.sha2("kept_text", 256).alias("kept_sha256"),
        F.size("removed").alias("n_runs"),
    )
