"""The stored coordinate lookup and its exchange files.

``update_lookup`` keeps the stored table current.  Files have two layouts:

* the legacy cache file, one JSON object mapping ``country|region|
  municipality`` to ``{"lat", "lon", "display"}`` or ``null`` (a recorded
  miss).  An absent or corrupt file reads as an empty lookup.  One object
  is one record, so each such file is read by one task;
* JSON lines, one entry per line, sorted by key, which is what
  ``write_gazetteer`` produces: splittable, so any number of tasks read it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.enrich import LOOKUP_COLUMNS, apply_overrides, cache_entries, lookup_keys, resolve_keys
from cohortlens.session import ensure_checkpoint_dir
from cohortlens.sources.literals import literal_table
from cohortlens.sources.runs import newest_run, read_run, whole_folders, write_run
from cohortlens.sources.tables import table_exists

LOOKUP_DDL = "cache_key string, lat double, lon double, display string"
_ENTRY = "struct<lat double, lon double, display string>"


def read_cache_object(spark: SparkSession, path: str) -> DataFrame:
    """Entries of legacy single-object cache files; NULL entries are misses."""
    if not table_exists(spark, path):
        return literal_table(spark, [], LOOKUP_DDL)
    docs = spark.read.text(path, wholetext=True)
    entries = docs.select(F.explode(F.from_json("value", f"map<string, {_ENTRY}>")).alias("cache_key", "coord"))
    return entries.select(
        "cache_key", F.col("coord.lat").alias("lat"), F.col("coord.lon").alias("lon"), F.col("coord.display").alias("display")
    )


def read_gazetteer(spark: SparkSession, path: str) -> DataFrame:
    """Entries written by ``write_gazetteer``; absent path reads as empty."""
    if not table_exists(spark, path):
        return literal_table(spark, [], LOOKUP_DDL)
    return spark.read.schema(LOOKUP_DDL).json(path)


def write_gazetteer(lookup: DataFrame, path: str) -> None:
    """Write entries as JSON lines sorted by key, misses as explicit NULLs."""
    (
        lookup.select("cache_key", "lat", "lon", "display")
        .orderBy("cache_key")
        .write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .json(path)
    )


def _holds(lookup: DataFrame, overrides: DataFrame) -> bool:
    """Whether every override is in the lookup as it is."""
    o, k = overrides.select(*LOOKUP_COLUMNS).alias("o"), lookup.alias("k")
    same = [F.col(f"o.{c}").eqNullSafe(F.col(f"k.{c}")) for c in LOOKUP_COLUMNS]
    return o.join(k, same, "left_anti").isEmpty()


def update_lookup(
    rows: DataFrame,
    table: str,
    cache: DataFrame,
    overrides: DataFrame,
    places: DataFrame,
    force: bool = False,
    slices: int = 1,
) -> DataFrame:
    """Bring the lookup stored at ``table`` up to date for every complete key of ``rows``.

    A table without a run starts from ``cache``; ``overrides`` always apply,
    and ``force`` discards everything else.  Keys without an entry are looked
    up in ``places`` in ``slices`` parts, each written as soon as it is done:
    a stopped job's parts count as resolved when it is run again.  The new
    lookup is then written ordered by key, unless nothing has changed.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    known, parts = read_run(spark, table), f"{table}/resolved-after-{newest_run(spark, table)}"
    base = overrides.select(*LOOKUP_COLUMNS)
    if not force:
        entries = cache_entries(cache) if known is None else known
        base = apply_overrides(entries, overrides).select(*LOOKUP_COLUMNS)

    def resolved() -> DataFrame:
        folders = whole_folders(spark, parts)
        found = spark.read.schema(LOOKUP_DDL).parquet(*folders) if folders else literal_table(spark, [], LOOKUP_DDL)
        return found.join(base.select("cache_key"), "cache_key", "left_anti")

    entered = base.select("cache_key").union(resolved().select("cache_key"))
    todo = lookup_keys(rows).join(entered, "cache_key", "left_anti").checkpoint()
    if known is not None and not force and todo.isEmpty() and resolved().isEmpty() and _holds(known, overrides):
        return known
    for k in range(slices):
        part = todo.filter(F.pmod(F.xxhash64("cache_key"), F.lit(slices)) == k)
        resolve_keys(part, places).write.parquet(f"{parts}/{uuid.uuid4().hex}")
    write_run(base.unionByName(resolved()).orderBy("cache_key"), table)
    return read_run(spark, table)
