"""Jobs on what municipalities submitted: mended spellings and restated figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.ranking import with_positions
from cohortlens.presets import CANADA, TIER_ORDER, US
from cohortlens.schema import CONTRACT_COLUMNS, FACT_COLUMNS, SUBMISSION_KEY, SUBMISSION_ORDER
from cohortlens.session import run_dir
from cohortlens.sources import tables
from cohortlens.sources.facts import stored_facts
from cohortlens.sources.runs import read_run, write_run

REPAIRED = ("country", "municipality", "state_province", "tier")


def _trimmed(column: str) -> Column:
    return F.btrim(F.col(column), F.lit(" \t\r\n"))


def _alike(column: str) -> Column:
    """Texts that differ only in case or outer white space have this in common."""
    return F.lower(_trimmed(column))


def _listed_spelling(column: str, spellings: tuple[str, ...]) -> Column:
    mended = F.col(column)
    for text in spellings:
        mended = F.when(_alike(column) == text.lower(), F.lit(text)).otherwise(mended)
    return mended


def changed(before: str, after: str, columns: tuple[str, ...]) -> Column:
    """Names of the columns whose values differ between two structs; NULL equals NULL."""
    marks = [F.when(~F.col(f"{before}.{c}").eqNullSafe(F.col(f"{after}.{c}")), F.lit(c)) for c in columns]
    return F.array_compact(F.array(*marks))


def mend_spellings(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Fact rows with one spelling per country, region, tier and municipality.

    Countries and tiers take their listed spelling and regions that of
    ``codes``.  Municipalities of one region that are alike take the spelling
    most rows have, the smallest on a tie; rows without a country or region
    keep theirs.  ``repaired_columns`` names what changed.  Spellings are
    counted before they are compared, so a region with very many rows adds
    only its distinct names.
    """
    names = codes.select(F.col("region_name").alias("state_province"))
    regions = names.groupBy(_alike("state_province").alias("__region")).agg(
        F.min("state_province").alias("__name"), F.collect_set("state_province").alias("__names")
    )
    before = rows.withColumn("__before", F.struct(*REPAIRED)).withColumn("__region", _alike("state_province"))
    exact = F.array_contains("__names", F.col("state_province"))
    mended = (
        before.join(regions, "__region", "left")
        .withColumn("state_province", F.when(exact, F.col("state_province")).otherwise(F.coalesce("__name", "state_province")))
        .withColumn("country", _listed_spelling("country", (US.country, CANADA.country)))
        .withColumn("tier", _listed_spelling("tier", tuple(TIER_ORDER)))
        .drop("__region", "__name", "__names")
    )

    place = ["country", "state_province"]
    written = mended.dropna(subset=[*place, "municipality"]).groupBy(*place, "municipality").agg(F.count(F.lit(1)).alias("n"))
    spelled = written.groupBy(*place, _alike("municipality").alias("__alike"), _trimmed("municipality").alias("__spelling")).agg(
        F.sum("n").alias("n")
    )
    usual = spelled.groupBy(*place, "__alike").agg(F.min(F.struct(-F.col("n"), "__spelling")).getField("__spelling").alias("__usual"))
    unusual = (
        written.withColumn("__alike", _alike("municipality"))
        .join(usual, [*place, "__alike"])
        .filter("municipality != __usual")
        .select(*place, "municipality", "__usual")
    )
    out = mended.join(unusual, [*place, "municipality"], "left").withColumn("municipality", F.coalesce("__usual", "municipality"))
    after = out.withColumn("__after", F.struct(*REPAIRED))
    return after.select(*rows.columns, changed("__before", "__after", REPAIRED).alias("repaired_columns"))


def standardise_submissions(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Fact rows with mended spellings, so that none drops out of its cohort
    for a stray space or capital; written as the table's next run."""
    target = table or f"{run_dir(spark, 'standardised')}/facts"
    write_run(mend_spellings(stored_facts(spark, data_dir), tables.region_codes(spark, data_dir)), target)
    return read_run(spark, target).select(*FACT_COLUMNS, "repaired_columns")


def revisions(rows: DataFrame) -> DataFrame:
    """Every later submission of a municipality and year beside the one before it.

    Rows that are equal in workbook and sheet row count once, and only keys
    with several rows are sorted.  Rows are numbered over all keys and joined
    with their predecessor, so a key with very many submissions spreads over
    tasks.  A change beyond the range of bigint is NULL.
    """
    key = list(SUBMISSION_KEY)
    complete = rows.dropna(subset=key)
    several = complete.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(*key)
    submitted = complete.join(several, key, "left_semi").dropDuplicates(["workbook", "sheet_row"])
    numbered = with_positions(submitted, [F.asc(c) for c in (*key, *SUBMISSION_ORDER)])
    numbered = numbered.select(*key, "position", *SUBMISSION_ORDER, F.struct(*CONTRACT_COLUMNS).alias("now"))
    first = numbered.groupBy(*key).agg(F.min("position").alias("first"))
    earlier = numbered.select(*key, (F.col("position") + 1).alias("position"), F.col("now").alias("earlier"))
    return (
        numbered.join(earlier, ["position", *key])
        .join(first, key)
        .select(
            *key,
            (F.col("position") - F.col("first")).alias("revision"),
            "workbook",
            "sheet_row",
            "file_modified_at",
            F.col("earlier.capex_local").alias("previous_capex_local"),
            F.col("now.capex_local").alias("capex_local"),
            F.try_subtract("now.capex_local", "earlier.capex_local").alias("capex_change"),
            F.col("earlier.tier").alias("previous_tier"),
            F.col("now.tier").alias("tier"),
            changed("earlier", "now", CONTRACT_COLUMNS).alias("changed_columns"),
        )
    )


def submission_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each later submission changed against the one before it."""
    return revisions(stored_facts(spark, data_dir, with_lineage=True))
