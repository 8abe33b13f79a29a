"""Structured Streaming versions of ingest, the regional rollup and the
coordinate refresh.

Workbook rows arrive as Parquet files in a folder.  Each stream keeps its
progress in a checkpoint folder, so a stopped query resumes from the last
committed batch without losing or repeating rows:

* ingest appends typed rows through the file sink, whose commit log makes
  the output exactly-once;
* the rollup keeps running sums per region in the state store and rewrites
  the stored rollup after each batch (complete output, so replaying a batch
  rewrites the same rows);
* the reporting progress counts first reports and restatements by month, late
  rows in their own month;
* the coordinate refresh resolves each batch's unseen keys against the place
  directory and adds them to the stored lookup; a replayed batch finds its keys
  already present and adds nothing.

No watermark is set: a row arriving long after its workbook was written is
still counted, and state is bounded by the number of regions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cohortlens.operators.aggregates import small_group_label
from cohortlens.presets import CANADA, US
from cohortlens.schema import FACT_COLUMNS, RAW_SCHEMA, SOURCE_COLUMNS
from cohortlens.sources.gazetteer import update_lookup
from cohortlens.sources.ingest import require_columns, type_fact_rows
from cohortlens.sources.runs import write_run


def workbook_stream(spark: SparkSession, folder: str, file_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Raw workbook rows as a stream over the Parquet files in ``folder``
    and its subfolders (``file_glob`` narrows them by file name).

    The schema is read once from the files already present (the raw
    contract schema when there are none yet); a stream whose rows lack a
    contract column fails before it starts.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    stream = spark.readStream.option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
        stream = stream.option("pathGlobFilter", file_glob)
    if max_files:
        stream = stream.option("maxFilesPerTrigger", str(max_files))
    try:
        schema = reader.parquet(folder).schema
    except AnalysisException:
        schema = RAW_SCHEMA
    rows = stream.schema(schema).parquet(folder)
    require_columns(rows)
    return rows


def start_ingest(rows: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Append typed rows to the fact table at ``table``."""
    typed = type_fact_rows(rows).select(*FACT_COLUMNS)
    writer = typed.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(table)


def rollup_state(rows: DataFrame) -> DataFrame:
    """Running per-region sums of the cohort countries' rows."""
    typed = type_fact_rows(rows)
    kept = typed.filter(F.col("country").isin(US.country, CANADA.country) & F.col("state_province").isNotNull())
    return kept.groupBy("country", "state_province").agg(
        F.coalesce(F.sum("capex_local"), F.lit(0)).cast("bigint").alias("total_capex"),
        F.coalesce(F.sum("population"), F.lit(0)).cast("bigint").alias("total_pop"),
        F.count("municipality").alias("n"),
    )


def finish_rollup(state: DataFrame) -> DataFrame:
    ratio = F.when(F.col("total_pop") == 0, F.lit(None)).otherwise(
        F.col("total_capex").cast("double") / F.col("total_pop").cast("double")
    )
    return state.select(
        "country",
        "state_province",
        "total_capex",
        "total_pop",
        "n",
        ratio.alias("weighted_avg"),
        small_group_label("state_province").alias("display_label"),
    )


def start_rollup(rows: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Keep the stored rollup at ``table`` current as rows arrive."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_run(finish_rollup(batch), table)

    writer = (
        rollup_state(rows)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


_REPORT_KEY = ("country", "state_province", "municipality", "fiscal_year")


def report_counts(rows: DataFrame) -> DataFrame:
    """Submitted rows per municipality, fiscal year and month of the workbook (UTC); copies of a row count once.

    Spark's state keeps the keys of all rows, so that a copy is known however
    late it comes.
    """
    typed = type_fact_rows(rows, ("file_modified_at",)).filter(F.col("country").isin(US.country, CANADA.country))
    day = F.date_from_unix_date(F.floor(F.unix_micros("file_modified_at") / 86_400_000_000).cast("int"))
    reports = typed.dropna(subset=list(_REPORT_KEY)).select(*_REPORT_KEY, *SOURCE_COLUMNS, F.trunc(day, "month").alias("month"))
    return reports.dropDuplicates(list(SOURCE_COLUMNS)).groupBy(*_REPORT_KEY, "month").agg(F.count(F.lit(1)).alias("rows"))


def reporting_progress(counts: DataFrame) -> DataFrame:
    """Per country, fiscal year and month: municipalities that reported for the first time, and restatements.

    A municipality's months meet in one row, a few for each year.
    """
    own = counts.groupBy(*_REPORT_KEY).agg(F.min("month").alias("first"), F.collect_list(F.struct("month", "rows")).alias("months"))
    months = own.select("country", "fiscal_year", "first", F.inline("months"))
    new = F.count_if(F.col("month") == F.col("first"))
    progress = months.groupBy("country", "fiscal_year", "month").agg(
        new.alias("new_municipalities"), (F.sum("rows") - new).alias("restatements"))
    so_far = Window.partitionBy("country", "fiscal_year").orderBy("month")
    return progress.withColumn("reported_so_far", F.sum("new_municipalities").over(so_far))


def start_reporting_progress(rows: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Keep the stored reporting progress at ``table`` current as rows arrive.

    An earlier report that comes late turns the former first one into a
    restatement, so every batch works the result out from all counts.  Trigger
    it as often as workbooks arrive, not by the second.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_run(reporting_progress(batch), table)

    writer = (
        report_counts(rows)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_gazetteer_refresh(
    rows: DataFrame,
    table: str,
    checkpoint: str,
    cache: DataFrame,
    overrides: DataFrame,
    places: DataFrame,
    available_now: bool = True,
):
    """Resolve coordinates for unseen keys of each batch, writing the lookup
    at ``table`` after every batch.  The first batch starts from ``cache``
    with ``overrides`` applied."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        update_lookup(type_fact_rows(batch), table, cache, overrides, places)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
