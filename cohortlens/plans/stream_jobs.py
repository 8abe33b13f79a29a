"""Streaming jobs run to completion over the rows present now.

Each job streams the stored workbook rows with an ``availableNow`` trigger,
waits for the query to finish and returns the maintained table.  Run again
with the same folders, a job resumes from its checkpoint and only processes
rows that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.schema import FACT_COLUMNS, FACT_SCHEMA
from cohortlens.session import run_dir
from cohortlens.sources import tables
from cohortlens.sources.runs import read_run
from cohortlens.operators.enrich import LOOKUP_COLUMNS, apply_overrides, cache_entries
from cohortlens.streaming.jobs import (
    finish_rollup,
    report_counts,
    reporting_progress,
    rollup_state,
    start_gazetteer_refresh,
    start_ingest,
    start_reporting_progress,
    start_rollup,
    workbook_stream,
)

RAW_FILE = "capex_rows.parquet"


def raw_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw rows of ``data_dir`` as a stream: the ``capex_rows.parquet``
    folder itself, or that single file among the folder's tables."""
    path = tables.table_path(data_dir, "capex_rows")
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hp) and fs.getFileStatus(hp).isDirectory():
        return workbook_stream(spark, path)
    return workbook_stream(spark, data_dir, RAW_FILE)


def stream_ingest_workbooks(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Typed fact rows appended by the streaming ingest."""
    base = folder or run_dir(spark, "stream_ingest")
    rows = raw_source(spark, data_dir)
    start_ingest(rows, f"{base}/facts", f"{base}/checkpoint").awaitTermination()
    return spark.read.schema(FACT_SCHEMA).parquet(f"{base}/facts").select(*FACT_COLUMNS)


def stream_region_rollup(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The per-region rollup kept current by the stream."""
    base = folder or run_dir(spark, "stream_rollup")
    rows = raw_source(spark, data_dir)
    start_rollup(rows, f"{base}/rollup", f"{base}/checkpoint").awaitTermination()
    out = read_run(spark, f"{base}/rollup")
    return out if out is not None else finish_rollup(rollup_state(spark.createDataFrame([], rows.schema)))


def stream_reporting_progress(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """First reports and restatements of each fiscal year by month, kept current by the stream."""
    base = folder or run_dir(spark, "stream_progress")
    rows = raw_source(spark, data_dir)
    start_reporting_progress(rows, f"{base}/progress", f"{base}/checkpoint").awaitTermination()
    out = read_run(spark, f"{base}/progress")
    return out if out is not None else reporting_progress(report_counts(spark.createDataFrame([], rows.schema)))


def stream_gazetteer_refresh(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The coordinate lookup after the stream has resolved every new key."""
    base = folder or run_dir(spark, "stream_gazetteer")
    rows = raw_source(spark, data_dir)
    query = start_gazetteer_refresh(
        rows,
        f"{base}/lookup",
        f"{base}/checkpoint",
        tables.coord_cache(spark, data_dir),
        tables.coord_overrides(spark, data_dir),
        tables.places(spark, data_dir),
    )
    query.awaitTermination()
    out = read_run(spark, f"{base}/lookup")
    if out is None:
        # No batch has run: the lookup is the cache with overrides applied.
        cache = cache_entries(tables.coord_cache(spark, data_dir))
        out = apply_overrides(cache, tables.coord_overrides(spark, data_dir)).select(*LOOKUP_COLUMNS)
    return out
