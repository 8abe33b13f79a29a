"""Texts dealt into blocks, and questions that blocks ask the whole corpus.

Some operators need, for every word or window of a text, one fact about the
whole corpus: how often it occurs, or whether an earlier document has it.
Shuffling one row per occurrence would move many times the corpus.  Instead
the documents are dealt into blocks of some megabytes by ascending id, and
each block sends every *distinct* key it holds once, as packed sorted arrays
split into buckets by the key's leading bits.  A bucket sees each key at
most once per block, however many documents share it, so no key is hot.  Its
answers go back in the order of the questions, so they carry no keys.

Blocks are ranges of ids: a document in a lower block has a smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
ROOT_BYTES = 26  # blocks of a large corpus hold this many bytes times the root of its size
DRAWS = 64
LAST_ID = (1 << 63) - 1

QUESTIONS = "block int, bucket int, keys binary, counts binary"
ANSWERS = "block int, bucket int, answers binary"


def id_blocks(
    docs: DataFrame, id_col: str, text_col: str, block_bytes: int | None = None, **more: Column
) -> tuple[DataFrame, int]:
    """(block, id, text, more...) with about ``block_bytes`` of text a block, and their number.

    By default blocks have 8 MB, and more from 100 GB of text on: they grow
    with the root of the corpus, and so does their number, so the rows that
    blocks send to buckets stay as large as they are.  The borders between
    blocks come from ids drawn in proportion to the bytes of their texts.

    A null id counts as the largest one; rows with equal ids share a block.
    """
    key = F.coalesce(docs[id_col].cast("long"), F.lit(LAST_ID))
    length = F.octet_length(docs[text_col].cast("string"))
    total = docs.agg(F.sum(length)).first()[0] or 0
    block_bytes = block_bytes or max(BLOCK_BYTES, int(ROOT_BYTES * math.sqrt(total)))
    n = max(1, math.ceil(total / block_bytes))
    columns = [key.alias("id"), docs[text_col].cast("string").alias("text"), *(c.alias(k) for k, c in more.items())]
    bounds = np.zeros(0, np.int64)
    if n > 1:
        parts = [i / n for i in range(1, n)]
        chance = F.pmod(F.xxhash64(key), F.lit(1 << 20)) / (1 << 20)
        times = F.floor(F.coalesce(length, F.lit(0)) * DRAWS / block_bytes + chance).cast("int")
        drawn = docs.select(key.alias("id"), F.explode(F.array_repeat(F.lit(0), times)))
        found = drawn.agg(F.percentile_approx("id", parts, max(10_000, 20 * n))).first()[0]
        bounds = np.unique(np.array(found or [], np.int64))

    @F.pandas_udf("int")
    def block(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(), side="left").astype(np.int32))

    return docs.select(*columns).withColumn("block", block("id")), n


def bucket_bits(blocks: int) -> int:
    """Leading key bits that pick the bucket: at least as many buckets as blocks."""
    return max(3, math.ceil(math.log2(max(2, blocks))))


def questions(block: int, keys: np.ndarray, counts: np.ndarray | None, bits: int) -> pa.Table:
    """One row per bucket that ``keys`` (sorted, distinct) fall into."""
    edges = bucket_edges(keys, bits)
    filled = np.flatnonzero(np.diff(edges))
    part = lambda a: [a[edges[b]:edges[b + 1]].tobytes() for b in filled]
    return pa.table({
        "block": pa.array(np.full(len(filled), block, np.int32)),
        "bucket": pa.array(filled.astype(np.int32)),
        "keys": pa.array(part(keys), pa.binary()),
        "counts": pa.array(part(counts) if counts is not None else [None] * len(filled), pa.binary()),
    })


def bucket_edges(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each bucket begins in sorted ``keys``, and the end of the last."""
    firsts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.append(np.searchsorted(keys, firsts), len(keys))


def asked(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """A bucket's questions by ascending block: rows, row lengths, all keys, and the sorting of the keys."""
    table = table.sort_by("block")
    arrays = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
    keys = np.concatenate(arrays)
    return table, np.array([len(a) for a in arrays]), keys, np.argsort(keys, kind="stable")


def answers(table: pa.Table, packed: Iterator[bytes]) -> pa.Table:
    return pa.table({
        "block": table["block"], "bucket": table["bucket"], "answers": pa.array(list(packed), pa.binary()),
    }).cast(pa.schema([("block", pa.int32()), ("bucket", pa.int32()), ("answers", pa.binary())]))
