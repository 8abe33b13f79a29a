"""The typed fact table, ingested once and shared by every query.

Typing workbook text is the most expensive per-row work in the library
(pattern matching and exact decimal reads of nine number columns).  Rather
than repeat it in every query, the raw rows are typed once by a Spark job
and stored as Parquet below the shared folder, keyed by a fingerprint of the
raw files (path, size and modification time of each file).  When the raw
files change, the fingerprint changes and the next query ingests again.

Rows are typed as they are read and written in the same order: sorting them
would spill on large tables and makes neither the files nor later scans
smaller.  Typed columns make numeric filters pushable, which they are not on
raw text.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortlens.schema import FACT_COLUMNS, FACT_SCHEMA
from cohortlens.session import shared_dir
from cohortlens.sources.ingest import type_fact_rows
from cohortlens.sources.runs import read_run, whole_folders
from cohortlens.sources.tables import raw_rows, stored_bytes, table_path

STORED_SCHEMA = T.StructType(FACT_SCHEMA.fields + [T.StructField("file_modified_at", T.TimestampType(), True)])
LINEAGE_EXTRA = ("file_modified_at",)
# Bumped whenever the stored layout (columns, sort order, file spread)
# changes, so tables written by an older layout are never read.
LAYOUT = 6
# About one row group: larger tables have several, for as many tasks.
ROW_GROUP_BYTES = 128 << 20
# Session setting naming a typed fact table to read instead of ingesting.
TYPED_TABLE_KEY = "spark.cohortlens.typedFactsTable"


def fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of every file under ``path``: name, size and change time."""
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.getFileStatus(hp)
    parts = []
    if status.isDirectory():
        files = fs.listFiles(hp, True)
        while files.hasNext():
            f = files.next()
            parts.append(f"{f.getPath().toString()}|{f.getLen()}|{f.getModificationTime()}")
    else:
        parts.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode("utf-8")).hexdigest()[:32]


def spread_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw workbook rows over as many tasks as are worth it.

    A small table may be one row group, which reads as a single task, so its
    rows are dealt out evenly.  A large one is typed where it is read, without
    a shuffle of all its text.
    """
    raw = raw_rows(spark, data_dir)
    small = stored_bytes(spark, table_path(data_dir, "capex_rows")) <= ROW_GROUP_BYTES
    return raw.hint("rebalance") if small else raw


def typed_table(spark: SparkSession, raw_path: str) -> str:
    """Folder of the typed table for the current raw files and layout."""
    return f"{shared_dir(spark)}/cohortlens/typed_facts/layout{LAYOUT}/{fingerprint(spark, raw_path)}"


def stored_facts(spark: SparkSession, data_dir: str, with_lineage: bool = False) -> DataFrame:
    """Typed fact rows of ``data_dir``, ingesting them on first use.

    With ``with_lineage`` the rows also carry ``file_modified_at``.  When the
    session sets ``spark.cohortlens.typedFactsTable`` to a table folder
    written by ingest, its newest run is read directly: with millions of
    raw files that spares listing them on every query.
    """
    pinned = spark.conf.get(TYPED_TABLE_KEY, None)
    if pinned:
        rows = read_run(spark, pinned, STORED_SCHEMA)
        if rows is None:
            raise FileNotFoundError(f"{TYPED_TABLE_KEY} names {pinned}, which has no whole run")
    else:
        rows = _ingested(spark, data_dir)
    cols = list(FACT_COLUMNS) + (list(LINEAGE_EXTRA) if with_lineage else [])
    return rows.select(*cols)


def _ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    table = typed_table(spark, table_path(data_dir, "capex_rows"))
    ingested = whole_folders(spark, table)
    if not ingested:
        raw = spread_raw_rows(spark, data_dir)
        extra = tuple(c for c in LINEAGE_EXTRA if c in raw.columns)
        typed = type_fact_rows(raw, extra_columns=extra)
        # Of jobs that start together each writes the same rows to a folder of its own.
        typed.write.parquet(f"{table}/{uuid.uuid4().hex}")
        ingested = whole_folders(spark, table)
    return spark.read.schema(STORED_SCHEMA).parquet(ingested[0])
