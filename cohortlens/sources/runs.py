"""Tables that every run writes anew.

A stored table is a folder.  Each run writes all rows with Spark's Parquet
writer to a folder of its own, ``run-000001``, ``run-000002`` and so on, and
readers take the newest one that has Spark's ``_SUCCESS`` file.  A run that
stops half-way is therefore never read, nothing is deleted, and a job can read
the table while it writes the next run.

One job at a time writes a table.  A job whose rows build on those it has read
says so with ``after``: should another job have begun the next run meanwhile,
Spark refuses to write to the same folder, and the other job's rows are safe.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cohortlens.session import run_dir
from cohortlens.sources.ingest import write_counted

_log = logging.getLogger(__name__)


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths on the cluster's file system that match a glob pattern, sorted."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(s.getPath().toString() for s in found or [])


def whole_folders(spark: SparkSession, table: str) -> list[str]:
    """Folders below ``table`` that a Spark job has written to the end, by name."""
    return [p.rsplit("/", 1)[0] for p in _matching(spark, f"{table.rstrip('/')}/*/_SUCCESS")]


def _number(folder: str) -> int:
    return int(folder.rsplit("run-", 1)[1])


def newest_run(spark: SparkSession, table: str) -> int:
    """Number of the newest whole run, 0 if there is none."""
    return max((_number(f) for f in whole_folders(spark, table) if "/run-" in f), default=0)


def read_run(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    """Rows of the newest whole run, or None.  A known ``schema`` spares reading it from the files."""
    run = newest_run(spark, table)
    if not run:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{table.rstrip('/')}/run-{run:06d}")


def write_run(
    df: DataFrame, table: str, partition_by: list[str] | None = None, after: int | None = None, takeover: bool = False
) -> tuple[int, int]:
    """Write ``df`` as the table's next run; returns its number and the rows written.

    With ``after``, the number of the run that ``df`` builds on, the call fails
    if a later run has been begun.  ``takeover`` passes over runs that were
    begun but not finished, for use once the job that began them has ended.
    """
    spark = df.sparkSession
    begun = [_number(p) for p in _matching(spark, f"{table.rstrip('/')}/run-*")]
    run = max(begun, default=0) + 1
    if after is not None and not (takeover and newest_run(spark, table) == after):
        run = after + 1

    def write(observed: DataFrame) -> None:
        writer = observed.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{table.rstrip('/')}/run-{run:06d}")

    rows = write_counted(df, write)
    _log.info("%s: run %d, %d rows written", table, run, rows)
    return run, rows


def written_once(df: DataFrame, job: str) -> DataFrame:
    """``df`` written below the shared folder and read back, for results that several others build on.

    Unlike cached rows it takes no memory afterwards, each reader loads only
    its own columns, and losing an executor costs nothing.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
