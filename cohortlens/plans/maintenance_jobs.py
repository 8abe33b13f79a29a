"""Table maintenance jobs: ingest, validation reports, merges and exports.

Jobs that persist a table write it as a new run below a table folder
(``cohortlens.sources.runs``), so a reader never sees a half-written table and
nothing is deleted.  Without an
explicit folder, output goes below the shared folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.filters import cohort_filter, fact_projection
from cohortlens.operators.keyed import upsert_latest
from cohortlens.plans.cohort_jobs import facts
from cohortlens.presets import PRESETS
from cohortlens.schema import FACT_COLUMNS, SUBMISSION_KEY, SUBMISSION_ORDER
from cohortlens.session import run_dir
from cohortlens.sources.facts import LINEAGE_EXTRA, spread_raw_rows, stored_facts
from cohortlens.sources.ingest import rejected_cells, type_fact_rows, write_counted
from cohortlens.sources.runs import newest_run, read_run, write_run


@dataclass(frozen=True)
class IngestResult:
    table: str
    run: int
    rows_written: int


def ingest(raw: DataFrame, table: str, partition_by: list[str] | None = None) -> IngestResult:
    """Type raw workbook rows and write them as the table's next run.

    Fails naming every missing contract column before anything is written;
    columns outside the contract are dropped (the file time is kept for
    merges).  The row count is observed during the write.  A session pointing
    ``spark.cohortlens.typedFactsTable`` at ``table`` makes every job read it.
    """
    extra = tuple(c for c in LINEAGE_EXTRA if c in raw.columns)
    typed = type_fact_rows(raw, extra_columns=extra)
    run, rows = write_run(typed, table, partition_by)
    return IngestResult(table, run, rows)


def ingest_workbooks(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Ingest every submitted workbook row into the stored fact table and
    return the stored rows."""
    target = table or f"{run_dir(spark, 'facts')}/facts"
    ingest(spread_raw_rows(spark, data_dir), target)
    return read_run(spark, target).select(*FACT_COLUMNS)


def rejected_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine report: number cells with text that did not read."""
    return rejected_cells(spread_raw_rows(spark, data_dir))


def duplicate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet rows read more than once, and municipality-years submitted in
    several distinct sheet rows.

    Both parts are pre-aggregated: sheet rows are counted per (workbook,
    sheet_row), and keys per (key, workbook) before the per-key totals.
    """
    f = facts(spark, data_dir)
    repeated_rows = (
        f.groupBy("workbook", "sheet_row")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select(
            F.lit("repeated_row").alias("kind"),
            "workbook",
            "sheet_row",
            *[F.lit(None).cast("bigint" if c == "fiscal_year" else "string").alias(c) for c in
              ("country", "state_province", "municipality", "fiscal_year")],
            "copies",
            F.lit(None).cast("bigint").alias("n_workbooks"),
        )
    )
    key = list(SUBMISSION_KEY)
    rows = f.dropna(how="any", subset=key).select(*key, "workbook", "sheet_row").distinct()
    per_book = rows.groupBy(*key, "workbook").agg(F.count(F.lit(1)).alias("rows"))
    repeated_keys = (
        per_book.groupBy(*key)
        .agg(F.sum("rows").alias("copies"), F.count(F.lit(1)).alias("n_workbooks"))
        .filter(F.col("copies") > 1)
        .select(
            F.lit("repeated_key").alias("kind"),
            F.lit(None).cast("string").alias("workbook"),
            F.lit(None).cast("bigint").alias("sheet_row"),
            "country",
            "state_province",
            "municipality",
            "fiscal_year",
            F.col("copies").cast("bigint"),
            F.col("n_workbooks").cast("bigint"),
        )
    )
    return repeated_rows.unionByName(repeated_keys)


def merge_submissions(incoming: DataFrame, table: str, takeover: bool = False) -> DataFrame:
    """Upsert typed submissions into the current table (one row per
    municipality and fiscal year, the latest workbook winning) and return
    the new table.  Fails if another merge has begun meanwhile; ``takeover``
    passes over one that was stopped."""
    spark = incoming.sparkSession
    last = newest_run(spark, table)
    current = read_run(spark, table)
    merged = upsert_latest(current, incoming, SUBMISSION_KEY, SUBMISSION_ORDER)
    write_run(merged, table, after=last, takeover=takeover)
    return read_run(spark, table)


def latest_submissions(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The current table after merging every submitted row."""
    typed = stored_facts(spark, data_dir, with_lineage=True)
    target = table or f"{run_dir(spark, 'current')}/current"
    return merge_submissions(typed, target).select(*FACT_COLUMNS, "file_modified_at")


CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str) -> int:
    """Write rows as a folder of CSV part files with a header line; returns
    the number of rows written.  Fields with commas, quotes or line breaks
    are quoted with quotes doubled; padding is kept; NULL and empty text are
    both an empty field."""
    return write_counted(df, lambda d: d.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path))


def export_cohort_csv(spark: SparkSession, data_dir: str, country: str = "US", path: str | None = None) -> DataFrame:
    """Export one country's filtered cohort with every fact column, the
    drill-down's hidden columns included; returns the written rows."""
    cohort = fact_projection(cohort_filter(facts(spark, data_dir), PRESETS[country]))
    export_csv(cohort, path or f"{run_dir(spark, 'export')}/{country.lower()}_cohort_csv")
    return cohort
