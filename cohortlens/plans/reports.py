"""Cohort reports: every result of a country page from one filter state.

The page filter is applied once and the filtered cohort is written, so
the report's sections (KPIs, tier counts, rankings, map layer,
distribution, regional rollup, comparison cards, drill-down and, for
Canada, the score scatter) share one read of the fact rows.  Sections have
different shapes; ``report_table`` stacks them as (section, row_json) rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.text import cache_key
from cohortlens.operators.aggregates import count_text, kpi_columns, weighted_rollup
from cohortlens.operators.enrich import attach_coords
from cohortlens.operators.filters import cohort_filter, drop_incomplete, fact_projection, hide_columns
from cohortlens.operators.ranking import top_groups
from cohortlens.plans.cohort_jobs import (
    compare_cards,
    default_picks,
    distribution_of,
    facts,
    mixed_period_of,
    score_scatter_of,
    tier_domain,
    top_bottom_of,
)
from cohortlens.plans.geo_jobs import effective_lookup, map_points_of, scaled_radius
from cohortlens.presets import CANADA, US, CohortPreset
from cohortlens.sources.runs import written_once
from cohortlens.sources.tables import region_codes


def cohort_report(
    spark: SparkSession,
    data_dir: str,
    preset: CohortPreset,
    picks: Sequence[str] | None = None,
    metric: str = "total",
    **selection,
) -> dict[str, DataFrame]:
    """All sections of one country page for one filter state."""
    f = fact_projection(facts(spark, data_dir))
    country_rows = f.filter(F.col("country") == preset.country)
    cohort = written_once(cohort_filter(f, preset, **selection), "report")
    if picks is None:
        picks = default_picks(cohort)
    lookup = effective_lookup(spark, data_dir)

    sections: dict[str, DataFrame] = {}
    sections["kpis"] = cohort.agg(*kpi_columns())
    counts = cohort.groupBy("tier").agg(F.count(F.lit(1)).alias("n"))
    sections["tier_counts"] = (
        tier_domain(spark, [preset])
        .join(counts, "tier", "left")
        .select("tier", "tier_order", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    )
    sections["ranking"] = top_bottom_of(cohort, region_codes(spark, data_dir))
    mapped = drop_incomplete(attach_coords(cohort, lookup), ["lat", "lon"])
    sections["map"] = map_points_of(scaled_radius(mapped), metric)
    sections["coverage"] = cohort.agg(F.count(F.lit(1)).alias("n_kept")).select(
        "n_kept",
        country_rows.agg(F.count(F.lit(1))).scalar().alias("n_cohort"),
    ).select("n_cohort", "n_kept", (F.col("n_cohort") - F.col("n_kept")).alias("n_excluded"))
    usable = lookup.filter(F.col("lat").isNotNull()).select("cache_key")
    sections["unmapped"] = (
        cohort.select(cache_key().alias("cache_key"))
        .join(usable, "cache_key", "left_anti")
        .agg(F.count(F.lit(1)).alias("n_unmapped"))
    )
    panel = distribution_of(cohort, {preset.country: list(picks)})
    sections["distribution"] = panel.filter(F.col("country") == preset.country)
    rollup = weighted_rollup(cohort, ["state_province"])
    sections["rollup"] = top_groups(rollup).withColumn("count_text", count_text())
    sections["comparison"] = compare_cards(cohort, preset, picks)
    if preset.filter_fiscal_year:
        sections["mixed_years"] = mixed_period_of(cohort, picks)
        sections["score_scatter"] = score_scatter_of(cohort)
    sections["drill_down"] = hide_columns(cohort)
    return sections


def report_table(sections: dict[str, DataFrame]) -> DataFrame:
    """Stack report sections as (section, row_json)."""
    parts = [
        df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns)).alias("row_json"))
        for name, df in sections.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cohort_report_us(spark: SparkSession, data_dir: str) -> DataFrame:
    """The US page with its default filter state."""
    return report_table(cohort_report(spark, data_dir, US))


def cohort_report_canada(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Canada page with its default filter state, fiscal-year filter
    and score scatter included."""
    return report_table(cohort_report(spark, data_dir, CANADA))
