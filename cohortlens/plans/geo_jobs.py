"""Coordinate jobs: the effective lookup, enrichment, coverage and map layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import formatting as fmt
from cohortlens.functions.encode import fill_color
from cohortlens.functions.text import cache_key, strip_whitespace
from cohortlens.operators.enrich import (
    apply_overrides,
    attach_coords,
    cache_entries,
    missing_keys,
)
from cohortlens.operators.filters import cohort_condition, default_cohorts, drop_incomplete, fact_projection
from cohortlens.plans.cohort_jobs import BOTH, facts
from cohortlens.operators.spelling import similar_names
from cohortlens.presets import RADIUS_FLOOR, RADIUS_PER_CAPITA, RADIUS_TOTAL
from cohortlens.schema import PLACE_KEY
from cohortlens.session import run_dir
from cohortlens.sources import tables
from cohortlens.sources.gazetteer import update_lookup
from cohortlens.sources.literals import literal_table


def effective_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache entries with manual overrides replacing or adding keys."""
    entries = cache_entries(tables.coord_cache(spark, data_dir))
    return apply_overrides(entries, tables.coord_overrides(spark, data_dir))


def apply_overrides_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The effective coordinate lookup with each entry's source."""
    return effective_lookup(spark, data_dir).select("cache_key", "lat", "lon", "display", "source")


def attach_coords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact row with latitude and longitude from the effective lookup."""
    return attach_coords(fact_projection(facts(spark, data_dir)), effective_lookup(spark, data_dir))


def missing_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality keys without usable coordinates after overrides."""
    return missing_keys(facts(spark, data_dir), effective_lookup(spark, data_dir))


def _plain(text: F.Column) -> F.Column:
    return F.lower(strip_whitespace(text))


def nearest_places(keys: DataFrame, places: DataFrame, limit: int = 2) -> DataFrame:
    """For each municipality key the place of its region with the most similar
    name, at most ``limit`` edits away; ties go to the smallest query.

    Case and outer white space do not count.  Of a bilingual name such as
    ``Grand Lac / Big Lake`` the whole and each part are tried.  Without a
    similar place the proposal is NULL.
    """
    parts = r"^(?s)(.*), (.*), (.*)$"
    named = places.filter(F.col("query").rlike(parts)).select(
        *[_plain(F.regexp_extract("query", parts, i + 1)).alias(c) for i, c in enumerate(("name", "region", "nation"))],
        "query", "lat", "lon", "display",
    )
    municipality = F.col("municipality")
    names = F.array_distinct(F.concat(F.array(municipality), F.split(municipality, " / ")))
    nation = _plain(F.col("country"))
    wanted = keys.select(
        *PLACE_KEY,
        _plain(F.col("state_province")).alias("region"),
        F.when(nation == "us", F.lit("united states")).otherwise(nation).alias("nation"),
        F.explode(names).alias("name"),
    ).withColumn("name", _plain(F.col("name")))
    found = similar_names(wanted, named, "name", ["region", "nation"], limit)
    best = found.groupBy(*PLACE_KEY).agg(F.min(F.struct("distance", "query", "lat", "lon", "display")).alias("best"))
    return keys.join(best, list(PLACE_KEY), "left").select(*PLACE_KEY, "cache_key", "best.*")


def suggest_coordinates(spark: SparkSession, data_dir: str, limit: int = 2) -> DataFrame:
    """A draft for the manual overrides: for each municipality without usable
    coordinates, the most similarly spelled place of its region."""
    return nearest_places(missing_keys_job(spark, data_dir), tables.places(spark, data_dir), limit)


def coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort: rows in the country, rows kept by the default filter, rows
    it excludes, and kept rows that cannot be mapped.

    Kept keys are counted per key before the anti-join, so a key repeated
    across many rows is shuffled once per partition.
    """
    f = facts(spark, data_dir)
    kept_flag = F.lit(False)
    for p in BOTH:
        kept_flag = kept_flag | cohort_condition(f, p)
    counts = (
        f.filter(F.col("country").isin([p.country for p in BOTH]))
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("n_cohort"), F.count_if(kept_flag).alias("n_kept"))
    )
    usable = effective_lookup(spark, data_dir).filter(F.col("lat").isNotNull()).select("cache_key")
    kept_keys = default_cohorts(f, BOTH).groupBy("country", cache_key().alias("cache_key")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    unmapped = (
        kept_keys.join(usable, "cache_key", "left_anti").groupBy("country").agg(F.sum("rows").alias("n_unmapped"))
    )
    presets = literal_table(spark, [(p.country,) for p in BOTH], "country string")
    out = presets.join(counts, "country", "left").join(unmapped, "country", "left")
    n_cohort = F.coalesce("n_cohort", F.lit(0)).cast("bigint")
    n_kept = F.coalesce("n_kept", F.lit(0)).cast("bigint")
    return out.select(
        "country",
        n_cohort.alias("n_cohort"),
        n_kept.alias("n_kept"),
        (n_cohort - n_kept).alias("n_excluded"),
        F.coalesce("n_unmapped", F.lit(0)).cast("bigint").alias("n_unmapped"),
    )


def mappable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort rows of both presets that have coordinates."""
    cohort = default_cohorts(fact_projection(facts(spark, data_dir)), BOTH)
    return drop_incomplete(attach_coords(cohort, effective_lookup(spark, data_dir)), ["lat", "lon"])


def scaled_radius(mapped: DataFrame) -> DataFrame:
    """Bubble radius per row scaled to its cohort's maximum.

    ``max(v / M, 0.05) x R``: R is 60,000 for total capex and 40,000 per
    capita; a maximum of 0 or NULL counts as 1 and a NULL value gives a
    NULL radius.  The maxima table has one row per cohort and is broadcast,
    instead of a window that would gather a cohort into one task.
    """
    maxima = mapped.groupBy("country").agg(
        F.max("capex_local").alias("__m1"), F.max("capex_per_capita").alias("__m2")
    )

    def radius(value: str, m: str, full: float):
        denom = F.when(F.col(m).isNull() | (F.col(m) == 0), F.lit(1.0)).otherwise(F.col(m).cast("double"))
        share = F.col(value).cast("double") / denom
        return F.when(F.col(value).isNull(), F.lit(None)).otherwise(
            F.when(share > F.lit(RADIUS_FLOOR), share).otherwise(F.lit(RADIUS_FLOOR)) * F.lit(full)
        )

    joined = mapped.join(F.broadcast(maxima), "country", "inner")
    return joined.select(
        *mapped.columns,
        radius("capex_local", "__m1", RADIUS_TOTAL).alias("radius_total"),
        radius("capex_per_capita", "__m2", RADIUS_PER_CAPITA).alias("radius_per_capita"),
    )


def scale_to_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map bubble radius of each mappable cohort row, both metrics."""
    return scaled_radius(mappable_rows(spark, data_dir)).select(
        "workbook", "sheet_row", "country", "municipality", "radius_total", "radius_per_capita"
    )


def map_points_of(scaled: DataFrame, metric: str = "total") -> DataFrame:
    radius = "radius_total" if metric == "total" else "radius_per_capita"
    currency = fmt.preset_currency()
    return scaled.select(
        "workbook",
        "sheet_row",
        "municipality",
        "state_province",
        "tier",
        "lat",
        "lon",
        F.col(radius).alias("radius"),
        fill_color().alias("fill_color"),
        fmt.money_text("capex_local", currency).alias("capex_disp"),
        fmt.money_text("capex_per_capita", currency).alias("capex_pc_disp"),
        fmt.count_text("population").alias("population_disp"),
        fmt.plain_digits("fiscal_year").alias("fy_disp"),
    )


def map_points(spark: SparkSession, data_dir: str, metric: str = "total") -> DataFrame:
    """Map layer rows of both cohorts: position, radius, colour and text."""
    return map_points_of(scaled_radius(mappable_rows(spark, data_dir)), metric)


def refresh_gazetteer(
    spark: SparkSession,
    data_dir: str,
    lookup_table: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Bring the stored lookup up to date for every municipality of the fact rows.

    Each slice of resolved keys is written on its own, so with the same
    ``lookup_table`` a stopped run is taken up where it ended.
    """
    return update_lookup(
        facts(spark, data_dir),
        lookup_table or f"{run_dir(spark, 'gazetteer')}/lookup",
        tables.coord_cache(spark, data_dir),
        tables.coord_overrides(spark, data_dir),
        tables.places(spark, data_dir),
        force=force,
        slices=4,
    )
