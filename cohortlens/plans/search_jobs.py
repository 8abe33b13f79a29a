"""Search in the notes of the fact rows.

The first search of a table writes an index below the shared folder: for each
word the rows whose notes hold it, sorted by word, so that Parquet's
statistics lead a search to the rows of its own words.  Later searches of the
same table read nothing else.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.text import words
from cohortlens.schema import SOURCE_COLUMNS
from cohortlens.sources.facts import stored_facts, typed_table
from cohortlens.sources.literals import literal_table
from cohortlens.sources.runs import whole_folders
from cohortlens.sources.tables import table_path

POSTINGS = "word string, workbook string, sheet_row long, count long, length int"
# Counted as a word of every row; no real word is empty.
_EVERY_ROW = ""


def word_index(rows: DataFrame) -> DataFrame:
    """For each word and row: how often the row's notes hold it, and their length in words.

    Rows that are equal in workbook and sheet_row are one.  Every row with a
    word is also listed under the empty word.
    """
    noted = rows.groupBy(*SOURCE_COLUMNS).agg(F.max("notes").alias("notes")).select(*SOURCE_COLUMNS, words(F.col("notes")).alias("words"))
    listed = F.explode(F.concat(F.array(F.lit(_EVERY_ROW)), "words")).alias("word")
    each = noted.filter(F.size("words") > 0).select(*SOURCE_COLUMNS, F.size("words").alias("length"), listed)
    return each.groupBy(*SOURCE_COLUMNS, "length", "word").agg(F.count(F.lit(1)).alias("count")).select(
        "word", *SOURCE_COLUMNS, "count", "length")


def best_matches(index: DataFrame, searched: Sequence[str], limit: int) -> DataFrame:
    """``score`` and key of the ``limit`` rows that match best, by BM25 with k1 = 1.2 and b = 0.75.

    Words that few rows hold weigh more, and so do words in short notes.
    """
    spark = index.sparkSession
    sought = {w.lower() for w in searched} - {_EVERY_ROW}
    found = index.filter(F.col("word").isin([*sought, _EVERY_ROW]))
    held = {r.word: r for r in found.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.avg("length").alias("mean")).collect()}
    if not held:
        return literal_table(spark, [], "score double, workbook string, sheet_row long")
    n, mean = held[_EVERY_ROW].n, held[_EVERY_ROW].mean
    facts = [(w, float(r.n)) for w, r in held.items() if w != _EVERY_ROW]
    known = literal_table(spark, facts, "word string, d double")
    rarity = F.log(1 + (F.lit(float(n)) - F.col("d") + 0.5) / (F.col("d") + 0.5))
    weight = rarity * 2.2 * F.col("count") / (F.col("count") + 0.3 + 0.9 * F.col("length") / F.lit(mean))
    scores = found.join(known, "word").groupBy(*SOURCE_COLUMNS).agg(F.round(F.sum(weight), 6).alias("score"))
    return scores.filter("score > 0").orderBy(F.desc("score"), *SOURCE_COLUMNS).limit(limit).select("score", *SOURCE_COLUMNS)


def notes_search(
    spark: SparkSession, data_dir: str, searched: Sequence[str] = ("deferred", "transit", "grant"), limit: int = 20
) -> DataFrame:
    """The rows whose notes best match the words searched for, the best first."""
    rows, folder = stored_facts(spark, data_dir), f"{typed_table(spark, table_path(data_dir, 'capex_rows'))}-words"
    if not whole_folders(spark, folder):
        word_index(rows).repartitionByRange("word", "workbook").sortWithinPartitions("word").write.parquet(f"{folder}/{uuid.uuid4().hex}")
    index = spark.read.schema(POSTINGS).parquet(whole_folders(spark, folder)[0])
    best = best_matches(index, searched, limit)
    # A window over the few rows of the result.
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("score"), *SOURCE_COLUMNS)))
    shown = rows.join(F.broadcast(ranked), list(SOURCE_COLUMNS)).dropDuplicates(["rank"])
    return shown.select(
        "rank", "score", *SOURCE_COLUMNS, "country", "state_province", "municipality", "fiscal_year", "notes").orderBy("rank")
