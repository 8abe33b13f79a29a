"""Jobs on the figures of municipalities over the years: as they stood on past
dates, compared with others, added up every way, and where they are missing."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.operators.completion import contradictions, fill_figures
from cohortlens.operators.enrich import attach_coords
from cohortlens.operators.history import current_at
from cohortlens.operators.keyed import latest_per_key
from cohortlens.operators.neighbours import nearest_by_value, nearest_on_globe
from cohortlens.operators.ranking import with_group_rank
from cohortlens.plans.cohort_jobs import BOTH, facts
from cohortlens.plans.geo_jobs import effective_lookup
from cohortlens.schema import FACT_COLUMNS, PLACE_KEY, SUBMISSION_KEY, SUBMISSION_ORDER
from cohortlens.session import run_dir
from cohortlens.sources.facts import stored_facts
from cohortlens.sources.runs import read_run, write_run

REPORT_DATES = tuple(datetime.date(year, 12, 31) for year in range(2019, 2027))


def current_figures(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The latest submitted row per municipality and fiscal year, both countries' rows only.

    With ``columns`` only those and the key are read.
    """
    rows = stored_facts(spark, data_dir, with_lineage=True).filter(F.col("country").isin([p.country for p in BOTH]))
    if columns:
        rows = rows.select(*dict.fromkeys([*SUBMISSION_KEY, *SUBMISSION_ORDER, *columns]))
    return latest_per_key(rows, SUBMISSION_KEY, SUBMISSION_ORDER)


def facts_as_of(spark: SparkSession, data_dir: str, dates: Sequence[datetime.date] = REPORT_DATES) -> DataFrame:
    """The figures that were current on each report date, so that a dashboard of that day can be rebuilt."""
    rows = stored_facts(spark, data_dir, with_lineage=True).select(*FACT_COLUMNS, "file_modified_at")
    return current_at(rows, SUBMISSION_KEY, SUBMISSION_ORDER, dates)


def population_peers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each municipality and year, those of its country closest in population: a fair set to compare it with."""
    rows = current_figures(spark, data_dir, "population", "capex_per_capita").dropna(subset=["population", "capex_per_capita"])
    rows = rows.select(*SUBMISSION_KEY, "population", "capex_per_capita")
    names = ["state_province", "municipality"]
    found = nearest_by_value(rows, ["country", "fiscal_year"], "population", names, ["capex_per_capita"], k, "peer_rank")
    peer = [F.col(f"neighbour.{c}").alias(f"peer_{c}") for c in (*names, "population", "capex_per_capita")]
    return found.select(*SUBMISSION_KEY, "peer_rank", "population", "capex_per_capita", *peer)


def nearby_municipalities(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each municipality on the map, the nearest others of its country, across region borders."""
    known = facts(spark, data_dir).filter(F.col("country").isin([p.country for p in BOTH]))
    places = known.select(*PLACE_KEY).dropna().distinct()
    mapped = attach_coords(places, effective_lookup(spark, data_dir)).dropna(subset=["lat", "lon"])
    names = ["state_province", "municipality"]
    found = nearest_on_globe(mapped, ["country"], names, k, "neighbour_rank")
    near = [F.col(f"neighbour.{c}").alias(f"neighbour_{c}") for c in names]
    return found.select(*PLACE_KEY, "neighbour_rank", *near, F.col("neighbour.distance").alias("distance_km"))


def capex_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals for every combination of region, tier and fiscal year within each country, subtotals included.

    ``grouped_by`` names the columns of a row's combination, so that a missing
    tier is not taken for a subtotal.  Rows are added up once for the finest
    combination, and only those sums are added up further.
    """
    parts = ["state_province", "tier", "fiscal_year"]
    finest = current_figures(spark, data_dir, "tier", "capex_local", "population").groupBy("country", *parts).agg(
        F.sum("capex_local").alias("capex"), F.sum("population").alias("pop"), F.count(F.lit(1)).alias("rows"))
    subsets = [["country", *some] for n in range(len(parts) + 1) for some in combinations(parts, n)]
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    named = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in parts])
    sums = finest.groupingSets([[F.col(c) for c in s] for s in subsets], "country", *parts).agg(
        named.alias("grouped_by"), total("capex").alias("total_capex"), total("pop").alias("total_pop"), total("rows").alias("n"))
    average = F.when(F.col("total_pop") != 0, F.col("total_capex").cast("double") / F.col("total_pop"))
    return sums.select("country", "grouped_by", *parts, "total_capex", "total_pop", "n", average.alias("weighted_avg"))


def municipality_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest capex per resident of every municipality, its ranks that year, and the change since its year before.

    Ranks count the municipalities with figures for the same fiscal year.
    """
    rows = current_figures(spark, data_dir, "population", "capex_per_capita", "tier").dropna(subset=["capex_per_capita"])
    rows = rows.select(*SUBMISSION_KEY, "population", "capex_per_capita", "tier")
    ranked = with_group_rank(rows, ["country", "fiscal_year"], "capex_per_capita", "country_rank", "country_n")
    ranked = with_group_rank(ranked, ["country", "state_province", "fiscal_year"], "capex_per_capita", "region_rank", "region_n")
    # One row for each year, so a window holds a handful.
    years = Window.partitionBy(*PLACE_KEY).orderBy("fiscal_year")
    earlier = [F.lag(c).over(years).alias(f"previous_{c}") for c in ("fiscal_year", "capex_per_capita", "tier")]
    cards = ranked.select("*", *earlier, F.lead("fiscal_year").over(years).isNull().alias("newest")).filter("newest")
    return cards.select(
        "country", "state_province", "municipality", "fiscal_year", "population", "capex_per_capita", "tier",
        "country_rank", "country_n", "region_rank", "region_n",
        "previous_fiscal_year", "previous_capex_per_capita", "previous_tier",
        (F.col("capex_per_capita") - F.col("previous_capex_per_capita")).alias("change"),
    )


def missing_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fiscal years that a municipality has not reported although it reported earlier ones.

    A year counts as reported with an amount, and is expected if any
    municipality of the country has reported it.
    """
    rows = current_figures(spark, data_dir, "capex_local", "population")
    given = F.col("capex_local").isNotNull()
    expected = rows.filter(given).groupBy("country").agg(F.collect_set("fiscal_year").alias("expected"))
    own = rows.groupBy(*PLACE_KEY).agg(
        F.collect_list(F.when(given, F.struct("fiscal_year", "capex_local", "population"))).alias("reported"),
        F.collect_list("fiscal_year").alias("years"),
    )
    first = F.array_min("reported").getField("fiscal_year")
    gaps = (
        own.filter(F.size("reported") > 0).join(expected, "country")
        .withColumn("fiscal_year", F.explode(F.array_except("expected", F.col("reported.fiscal_year"))))
        .filter(F.col("fiscal_year") > first)
    )
    year = F.col("fiscal_year")
    last = F.array_max(F.filter("reported", lambda r: r["fiscal_year"] < year))
    following = F.array_min(F.filter("reported", lambda r: r["fiscal_year"] > year))
    return gaps.withColumn("last", last).select(
        *PLACE_KEY, "fiscal_year", F.array_contains("years", year).alias("has_row"),
        F.col("last.fiscal_year").alias("last_reported_year"), F.col("last.capex_local").alias("last_capex_local"),
        F.col("last.population").alias("last_population"), following["fiscal_year"].alias("next_reported_year"),
    )


def complete_figures(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The latest row per municipality and year with missing figures filled, so that
    fewer drop out of their cohorts; written as the table's next run."""
    target = table or f"{run_dir(spark, 'completed')}/figures"
    latest = latest_per_key(stored_facts(spark, data_dir, with_lineage=True), SUBMISSION_KEY, SUBMISSION_ORDER)
    write_run(fill_figures(latest), target)
    return read_run(spark, target).select(*FACT_COLUMNS, "file_modified_at", "filled_columns")


def audit_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted rows whose figures contradict each other, to be corrected before they distort averages."""
    rows = stored_facts(spark, data_dir, with_lineage=True)
    latest = latest_per_key(
        rows.select(*SUBMISSION_KEY, *SUBMISSION_ORDER, "population", "capex_per_capita"), SUBMISSION_KEY, SUBMISSION_ORDER)
    found = contradictions(rows.drop("notes", "data_source"), latest)
    return found.select(
        "workbook", "sheet_row", "country", "state_province", "municipality", "fiscal_year", "failed"
    ).dropDuplicates(["workbook", "sheet_row"])
