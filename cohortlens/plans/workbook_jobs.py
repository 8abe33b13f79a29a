"""Jobs on submitted workbook files: reading them, the report on each file,
and the refresh of the tables behind the dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.enrich import attach_coords
from cohortlens.operators.keyed import latest_per_key
from cohortlens.schema import FACT_COLUMNS, SUBMISSION_KEY, SUBMISSION_ORDER
from cohortlens.session import run_dir
from cohortlens.sources import tables
from cohortlens.sources.facts import stored_facts
from cohortlens.sources.gazetteer import update_lookup
from cohortlens.sources.runs import read_run, write_run
from cohortlens.sources.workbooks import accepted_rows, check_workbooks, decode_workbooks


def _submitted_rows(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Typed rows of the accepted workbook files.

    Files are decoded once, to Parquet; the table ``refused`` in ``folder``
    lists each refused file with the reason.
    """
    cells = f"{run_dir(spark, 'cells')}/cells"
    decode_workbooks(tables.workbook_files(spark, data_dir)).write.parquet(cells)
    decoded = spark.read.parquet(cells)
    checked = check_workbooks(decoded)
    refused = f"{folder}/refused"
    write_run(checked.filter("reason is not null").select("workbook", "reason"), refused)
    return accepted_rows(decoded, read_run(spark, refused))


def read_workbook_files(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Typed fact rows of the submitted workbook files that keep the column contract."""
    return _submitted_rows(spark, data_dir, folder or run_dir(spark, "workbooks")).select(*FACT_COLUMNS)


def workbook_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook file: rows, rows with unreadable numbers, missing columns
    and whether its rows are taken."""
    checked = check_workbooks(decode_workbooks(tables.workbook_files(spark, data_dir)))
    return checked.select(
        "workbook", "n_rows", "n_rejected_rows", "missing_columns", F.col("reason").isNull().alias("accepted")
    )


def refresh_dashboard_data(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The current row of each municipality and year, with its coordinates,
    after newly arrived workbook files are taken in.

    Writes the next runs of three tables in ``folder``: ``refused`` files,
    the coordinate ``lookup`` and the ``current`` rows, which are returned.
    """
    base = folder or run_dir(spark, "dashboard")
    stored = stored_facts(spark, data_dir, with_lineage=True).withColumn("from_file", F.lit(0))
    arrived = _submitted_rows(spark, data_dir, base).withColumn("from_file", F.lit(1))
    submissions = stored.unionByName(arrived)

    lookup = update_lookup(
        submissions, f"{base}/lookup", tables.coord_cache(spark, data_dir),
        tables.coord_overrides(spark, data_dir), tables.places(spark, data_dir),
    )

    latest = latest_per_key(submissions, SUBMISSION_KEY, (*SUBMISSION_ORDER, "from_file")).drop("from_file")
    write_run(attach_coords(latest, lookup), f"{base}/current")
    return read_run(spark, f"{base}/current")
