"""Row-level jobs over the fact rows: filters, projections, sorting, labels,
display text and column profiles.

Each job takes ``(spark, data_dir)`` and fixes the operator's parameters to
the values a dashboard uses by default; the operators themselves live in
``cohortlens.operators`` and take any parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import formatting as fmt
from cohortlens.functions.text import (
    cache_key,
    compare_label,
    rank_label,
    text_or_missing,
    visible_text,
    with_region_abbrev,
)
from cohortlens.operators.aggregates import grouped_measures, grouped_row_count, series_aggregate
from cohortlens.operators.filters import (
    drop_incomplete,
    fact_projection,
    filter_in,
    filter_range,
    hide_columns,
    select_columns,
)
from cohortlens.operators.profile import column_kinds, column_ranges, facet_values
from cohortlens.operators.ranking import sort_nulls_last
from cohortlens.plans.cohort_jobs import BOTH, facts, preset_table
from cohortlens.schema import CONTRACT_COLUMNS, FACET_COLUMNS
from cohortlens.sources.tables import region_codes


def filter_in_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose tier is exactly 'Leaders' or 'Challengers'."""
    return filter_in(fact_projection(facts(spark, data_dir)), "tier", ["Leaders", "Challengers"])


def filter_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with population in [75,000, 300,000]."""
    return filter_range(fact_projection(facts(spark, data_dir)), "population", 75000, 300000)


def drop_incomplete_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows that have both a capex score and a normalised vision score."""
    return drop_incomplete(fact_projection(facts(spark, data_dir)), ["capex_score", "vision_score_norm"])


def select_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A saved column list applied to the fact rows; a retired column is
    skipped."""
    names = ["municipality", "capex_local", "retired_column", "fiscal_year"]
    return select_columns(fact_projection(facts(spark, data_dir)), names)


def hide_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drill-down table: every fact row without the technical columns."""
    return hide_columns(fact_projection(facts(spark, data_dir)), show_all=False)


def sort_nulls_last_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows numbered by capex descending, NULLs last, ties by source."""
    return sort_nulls_last(fact_projection(facts(spark, data_dir)), "capex_local", "desc")


def grouped_measures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean capex and capex per capita by country and fiscal year."""
    return grouped_measures(
        facts(spark, data_dir), ["country", "fiscal_year"], ["capex_local", "capex_per_capita"], "mean"
    )


def grouped_row_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts by region and tier, NULLs forming their own groups."""
    return grouped_row_count(facts(spark, data_dir), ["state_province", "tier"])


def series_aggregate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart series: the largest capex by region and tier."""
    return series_aggregate(facts(spark, data_dir), "state_province", "capex_local", "tier", "max")


def build_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fact row: ranking label, comparison label and lookup key."""
    f = facts(spark, data_dir).select("workbook", "sheet_row", "country", "municipality", "state_province")
    labelled = with_region_abbrev(f, region_codes(spark, data_dir))
    return labelled.select(
        "workbook",
        "sheet_row",
        rank_label().alias("rank_label"),
        compare_label().alias("compare_label"),
        cache_key().alias("cache_key"),
    )


def abbreviate_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-letter code of each region name in the fact rows; unknown names
    pass through and NULL maps to ''."""
    names = facts(spark, data_dir).select("state_province").distinct()
    return with_region_abbrev(names, region_codes(spark, data_dir)).select("state_province", "abbrev")


def format_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display text of the numbers of each cohort-country row, as on the
    comparison cards."""
    f = facts(spark, data_dir).filter(F.col("country").isin([p.country for p in BOTH]))
    currency = fmt.preset_currency()
    return f.select(
        "workbook",
        "sheet_row",
        fmt.count_text("population").alias("population_text"),
        fmt.plain_digits("fiscal_year").alias("fiscal_year_text"),
        fmt.money_text("capex_local", currency).alias("capex_text"),
        fmt.money_text("capex_per_capita", currency).alias("per_capita_text"),
        fmt.fixed_text("fx_rate_to_usd", 4).alias("fx_text"),
        fmt.fixed_text("vision_score_raw", 1).alias("vision_raw_text"),
        fmt.fixed_text("vision_score_norm", 1).alias("vision_norm_text"),
    )


def format_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display text of the free-text fields: N/A for missing values, blank
    notes hidden."""
    return facts(spark, data_dir).select(
        "workbook",
        "sheet_row",
        text_or_missing("governance_type").alias("governance_text"),
        text_or_missing("data_source").alias("source_text"),
        visible_text("notes").alias("notes_text"),
    )


def facet_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter choices: distinct non-NULL values of each categorical column and
    of fiscal year."""
    return facet_values(facts(spark, data_dir), FACET_COLUMNS)


def range_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min and max of population and capex per capita per cohort country, with
    the page's default slider bounds (per capita rounded outward to cents; a
    constant range widened to min + 1)."""
    f = facts(spark, data_dir).filter(F.col("country").isin([p.country for p in BOTH]))
    ranges = column_ranges(f, ["country"], ["population", "capex_per_capita"])
    domain = preset_table(spark).select(
        "country", F.explode(F.array(F.lit("population"), F.lit("capex_per_capita"))).alias("column_name")
    )
    out = domain.join(ranges, ["country", "column_name"], "left")
    is_pc = F.col("column_name") == "capex_per_capita"
    lo = F.when(is_pc, F.floor(F.col("min_value") * 100) / 100).otherwise(F.col("min_value"))
    hi = F.when(is_pc, F.ceil(F.col("max_value") * 100) / 100).otherwise(F.col("max_value"))
    return out.select(
        "country",
        "column_name",
        "min_value",
        "max_value",
        lo.cast("double").alias("default_lo"),
        F.when(F.col("min_value") == F.col("max_value"), lo + 1).otherwise(hi).cast("double").alias("default_hi"),
    )


def infer_column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric or categorical for each contract column, from every row."""
    return column_kinds(facts(spark, data_dir), CONTRACT_COLUMNS).select("column_name", "kind", "n_numeric")
