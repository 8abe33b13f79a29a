"""Exact duplicates of texts, white space apart.

Copies are found by grouping on a 128-bit hash together with the text itself:
the hash places the rows, the bytes decide, so colliding hashes never join
different texts.  Spark combines copies before the shuffle, so a group that
holds a third of the corpus arrives as one row per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.tables import read_table


def normalised(text: Column) -> Column:
    """The text with each run of spaces and control characters 0x09-0x0D as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the smallest id among equal texts.  Null, empty and blank
    texts are texts like any other: null equals empty, blank equals one space.
    A null id never stays while an equal text has an id.  Rows that repeat an
    id with the same text count in ``group_size`` and are marked alike.
    """
    text = normalised(docs[text_col])
    rows = docs.select(docs[id_col].alias("id"), text.alias("text"))
    groups = (
        rows.groupBy(F.md5("text").alias("place"), "text")
        .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    found = rows.select("id", F.sha2("text", 256).alias("text_sha256")).join(groups, "text_sha256")
    kept = F.col("id").eqNullSafe(F.col("keep_id"))
    return found.select("id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of it that stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
