"""Cohort-page jobs: each reads the stored tables and returns one result.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the tables as
``<name>.parquet``.  Fact rows are the raw workbook rows typed by the ingest
rule (``cohortlens.sources.ingest``), read from the typed table that
``cohortlens.sources.facts`` ingests once per version of the raw files.  A country cohort is the fact rows passing a
preset's default page filter (``cohortlens.operators.filters``); per-preset
results are computed for both presets in one pass, grouped by ``country``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import formatting as fmt
from cohortlens.functions.encode import fill_color, hex_color, jitter, score_quadrant
from cohortlens.functions.text import compare_label, rank_label, text_or_missing, with_region_abbrev
from cohortlens.operators.aggregates import kpi_columns, weighted_rollup
from cohortlens.operators.filters import (
    check_picks,
    cohort_filter,
    default_cohorts,
    drop_incomplete,
    fact_projection,
    select_entities,
)
from cohortlens.operators.keyed import latest_per_key
from cohortlens.operators.quantiles import approx_quantiles, exact_median
from cohortlens.operators.ranking import top_bottom, top_groups, with_positions
from cohortlens.presets import CANADA, HISTOGRAM_BINS, PRESETS, TOP_GROUPS, US, CohortPreset
from cohortlens.schema import SUBMISSION_KEY, SUBMISSION_ORDER
from cohortlens.sources.facts import stored_facts
from cohortlens.sources.literals import literal_table
from cohortlens.sources.tables import raw_rows, region_codes

BOTH = (US, CANADA)

LEADERBOARD_COLUMNS = (
    "state_province",
    "total_capex",
    "total_pop",
    "n",
    "weighted_avg",
    "display_label",
    "n_groups",
)


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fact rows: every workbook row, repeats kept (read from the typed
    table, which is ingested on first use)."""
    return stored_facts(spark, data_dir)


def preset_table(spark: SparkSession, presets: Sequence[CohortPreset] = BOTH) -> DataFrame:
    """One row per preset, so per-preset results list every preset."""
    return literal_table(spark, [(p.country,) for p in presets], "country string")


def tier_domain(spark: SparkSession, presets: Sequence[CohortPreset] = BOTH) -> DataFrame:
    """Each preset's fixed tier list with its display order."""
    rows = [(p.country, t, i + 1) for p in presets for i, t in enumerate(p.tiers)]
    return literal_table(spark, rows, "country string, tier string, tier_order int")


def cohort_labels(cohort: DataFrame) -> DataFrame:
    return cohort.select(compare_label().alias("label"), *cohort.columns)


def default_picks(cohort: DataFrame, k: int = 3) -> list[str]:
    """The ``k`` smallest distinct comparison labels of a cohort (by code
    point): a deterministic stand-in for a user's picks."""
    labels = cohort.select(compare_label().alias("label")).filter(F.col("label").isNotNull()).distinct()
    return [r.label for r in labels.orderBy("label").limit(k).collect()]


# --------------------------------------------------------------- counts, KPIs


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows for Canada, for the US, and in total (any spelling, NULL too)."""
    rows = raw_rows(spark, data_dir)
    return rows.agg(
        F.count_if(F.col("country") == "Canada").alias("canada_n"),
        F.count_if(F.col("country") == "US").alias("us_n"),
        F.count(F.lit(1)).alias("total_n"),
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per preset: rows, total capex and population-weighted capex per
    resident (0.0 for no rows or a zero population sum); both presets
    always listed."""
    per = default_cohorts(facts(spark, data_dir), BOTH).groupBy("country").agg(*kpi_columns())
    out = preset_table(spark).join(per, "country", "left")
    return out.select(
        "country",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("total_capex", F.lit(0)).cast("bigint").alias("total_capex"),
        F.coalesce("avg_per_capita", F.lit(0.0)).alias("avg_per_capita"),
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort rows per tier over each preset's tier list, zeros included."""
    counts = default_cohorts(facts(spark, data_dir), BOTH).groupBy("country", "tier").agg(F.count(F.lit(1)).alias("n"))
    out = tier_domain(spark).join(counts, ["country", "tier"], "left")
    return out.select("country", "tier", "tier_order", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def region_tier_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier counts per region of each cohort over the preset's tier list."""
    counts = default_cohorts(facts(spark, data_dir), BOTH).groupBy("country", "state_province", "tier").agg(
        F.count(F.lit(1)).alias("n")
    )
    regions = counts.select("country", "state_province").distinct()
    domain = regions.join(F.broadcast(tier_domain(spark)), "country", "inner")
    out = domain.join(counts, ["country", "state_province", "tier"], "left")
    return out.select(
        "country", "state_province", "tier", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


# ------------------------------------------------------------------- rollups


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and region over all rows: totals, member count and the
    population-weighted ratio.  Money is never added across countries."""
    f = facts(spark, data_dir)
    rows = f.filter(F.col("country").isin([p.country for p in BOTH]) & F.col("state_province").isNotNull())
    return weighted_rollup(rows, ["country", "state_province"]).select(
        "country", "state_province", "total_capex", "total_pop", "n", "weighted_avg", "display_label"
    )


def region_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regional rollup split by fiscal year, for trends across years."""
    f = facts(spark, data_dir)
    rows = f.filter(
        F.col("country").isin([p.country for p in BOTH])
        & F.col("state_province").isNotNull()
        & F.col("fiscal_year").isNotNull()
    )
    return weighted_rollup(rows, ["country", "state_province", "fiscal_year"], label=None).select(
        "country", "state_province", "fiscal_year", "total_capex", "total_pop", "n", "weighted_avg"
    )


def region_leaderboard(cohort: DataFrame, k: int = TOP_GROUPS) -> DataFrame:
    """Top ``k`` regions of a filtered cohort by weighted capex per resident."""
    rollup = weighted_rollup(cohort, ["state_province"])
    return top_groups(rollup, k=k).select(*LEADERBOARD_COLUMNS)


def us_region_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which 25 US regions invest most per resident?

    US rows of any listed tier with population in [75,000, 300,000] and
    capex per capita in [0, 100,000], rolled up by region.
    """
    cohort = cohort_filter(facts(spark, data_dir), US, population=(75000, 300000), per_capita=(0, 100000))
    return region_leaderboard(cohort)


def canada_region_leaderboard(spark: SparkSession, data_dir: str, fiscal_years: list[int] | None = None) -> DataFrame:
    """The 25 Canadian regions with the highest weighted capex per resident
    for the chosen fiscal years (default: every year present)."""
    cohort = cohort_filter(facts(spark, data_dir), CANADA, fiscal_years=fiscal_years)
    return region_leaderboard(cohort)


# -------------------------------------------------------------- distributions


def histogram_of(cohort: DataFrame, value: str = "capex_per_capita", bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins of ``value`` per country over [min, max].

    A value falls in bin ``min(bins-1, floor((v - lo) * bins / (hi - lo)))``;
    the last bin is closed.  A constant column gives one bin.  Empty bins are
    listed with n = 0.  The bounds table has one row per cohort and is
    broadcast.
    """
    bounds = cohort.groupBy("country").agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    spread = F.col("hi") - F.col("lo")
    binned = cohort.select("country", F.col(value).alias("v")).join(F.broadcast(bounds), "country", "inner")
    bin_expr = F.when(
        F.col("lo") < F.col("hi"),
        F.least(F.lit(bins - 1), F.floor((F.col("v") - F.col("lo")) * F.lit(bins) / spread)),
    ).otherwise(F.lit(0))
    counts = binned.groupBy("country", bin_expr.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    domain = bounds.select(
        "country",
        "lo",
        "hi",
        F.explode(F.sequence(F.lit(0), F.when(F.col("lo") < F.col("hi"), F.lit(bins - 1)).otherwise(F.lit(0)))).alias(
            "bin"
        ),
    )
    edges_lo = F.when(
        F.col("lo") < F.col("hi"), F.col("lo") + F.col("bin") * spread / F.lit(bins)
    ).otherwise(F.col("lo"))
    edges_hi = F.when(
        F.col("lo") < F.col("hi"), F.col("lo") + (F.col("bin") + 1) * spread / F.lit(bins)
    ).otherwise(F.col("hi"))
    out = domain.join(counts, ["country", "bin"], "left")
    return out.select(
        "country",
        F.col("bin").cast("int").alias("bin"),
        edges_lo.alias("bin_lo"),
        edges_hi.alias("bin_hi"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """25 equal-width bins of capex per capita per country cohort."""
    return histogram_of(default_cohorts(facts(spark, data_dir), BOTH))


def median_of(spark: SparkSession, cohort: DataFrame, value: str = "capex_per_capita") -> DataFrame:
    med = exact_median(cohort, ["country"], value, out="median_capex_per_capita")
    out = preset_table(spark).join(med, "country", "left")
    return out.select(
        "country", "median_capex_per_capita", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_values")
    )


def median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median capex per capita of each cohort; NULL for an empty one."""
    return median_of(spark, default_cohorts(facts(spark, data_dir), BOTH))


def approx_median_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median per cohort for very large inputs: rank error at
    most n / 10,000, in one aggregation of bounded state."""
    q = approx_quantiles(default_cohorts(facts(spark, data_dir), BOTH), ["country"], "capex_per_capita", [0.5])
    return q.select("country", F.col("quantiles")[0].alias("approx_median"), F.col("n").alias("n_values"))


def approx_region_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based 10th, 50th and 90th percentiles per cohort region."""
    q = approx_quantiles(
        default_cohorts(facts(spark, data_dir), BOTH), ["country", "state_province"], "capex_per_capita", [0.1, 0.5, 0.9]
    )
    return q.select(
        "country",
        "state_province",
        "n",
        F.col("quantiles")[0].alias("p10"),
        F.col("quantiles")[1].alias("p50"),
        F.col("quantiles")[2].alias("p90"),
    )


def approx_distinct_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct (region, municipality) pairs per
    country, with a 1% relative standard error."""
    f = facts(spark, data_dir)
    rows = f.filter(
        F.col("country").isin([p.country for p in BOTH])
        & F.col("state_province").isNotNull()
        & F.col("municipality").isNotNull()
    )
    return rows.groupBy("country").agg(
        F.approx_count_distinct(F.struct("state_province", "municipality"), 0.01).cast("bigint").alias("approx_keys")
    )


# ------------------------------------------------------------------ rankings


def top_bottom_of(cohort: DataFrame, codes: DataFrame) -> DataFrame:
    ranked = top_bottom(cohort, ["country"], "capex_per_capita")
    labelled = with_region_abbrev(ranked, codes)
    return labelled.select(
        "country",
        "rank",
        "group_tag",
        rank_label().alias("label"),
        "capex_per_capita",
        "workbook",
        "sheet_row",
    )


def top_bottom_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort by capex per capita: all rows if 20 or fewer, else the top
    10 and the bottom 10, labelled 'municipality, code'."""
    return top_bottom_of(default_cohorts(facts(spark, data_dir), BOTH), region_codes(spark, data_dir))


def entity_labels(spark: SparkSession, data_dir: str, country: str = "US") -> DataFrame:
    """Every comparison label of a cohort in ascending code-point order,
    repeats kept, numbered 1..n."""
    cohort = cohort_filter(facts(spark, data_dir), PRESETS[country])
    labels = cohort.select(compare_label().alias("label"), "workbook", "sheet_row")
    # The source key breaks ties, so a label shared by many rows still
    # splits across range partitions instead of landing in one task.
    order = [F.asc_nulls_last("label"), F.asc("workbook"), F.asc("sheet_row")]
    return with_positions(labels, order).select("position", "label")


# ---------------------------------------------------------------- selections


def valid_selection_of(cohort: DataFrame, picks: Sequence[str]) -> DataFrame:
    """Picks that are still labels of the cohort, with their 1-based
    position in the pick list; a repeated pick appears each time."""
    spark = cohort.sparkSession
    picks = list(picks)
    pick_rows = literal_table(
        spark,
        [(i + 1, p) for i, p in enumerate(picks)], "pick_position int, label string"
    )
    present = (
        cohort.select(compare_label().alias("label"))
        .filter(F.col("label").isin(picks) if picks else F.lit(False))
        .distinct()
    )
    return pick_rows.join(present, "label", "left_semi").select("pick_position", "label")


def valid_selection(spark: SparkSession, data_dir: str, country: str = "Canada", picks: Sequence[str] | None = None) -> DataFrame:
    """Keep earlier comparison picks that are still cohort labels, in order.

    Default picks: the cohort's two smallest labels, a label from the other
    country's cohort (never valid here) and the first label again.
    """
    f = facts(spark, data_dir)
    p = PRESETS[country]
    cohort = cohort_filter(f, p)
    if picks is None:
        own = default_picks(cohort, 2)
        other = default_picks(cohort_filter(f, US if p is CANADA else CANADA), 1)
        picks = own[:1] + other + own[1:] + own[:1]
    return valid_selection_of(cohort, picks)


def mixed_period_of(cohort: DataFrame, picks: Sequence[str]) -> DataFrame:
    picks = check_picks(picks)
    sel = cohort.filter(compare_label().isin(picks) if picks else F.lit(False))
    years = F.sort_array(F.collect_set(F.col("fiscal_year")))
    return sel.agg(years.alias("years")).select("years", (F.size("years") > 1).alias("mixed"))


def mixed_period_check(spark: SparkSession, data_dir: str, country: str = "Canada", picks: Sequence[str] | None = None) -> DataFrame:
    """Fiscal years of the picked municipalities and whether they mix years."""
    cohort = cohort_filter(facts(spark, data_dir), PRESETS[country])
    if picks is None:
        picks = default_picks(cohort)
    return mixed_period_of(cohort, picks)


# Comparison card fields per preset, in display order: (field, format, column).
COMPARE_FIELDS = {
    "Canada": (
        ("Population", "count", "population"),
        ("Fiscal year", "digits", "fiscal_year"),
        ("Capex", "money", "capex_local"),
        ("Capex per capita", "money", "capex_per_capita"),
        ("FX rate to USD", "fixed4", "fx_rate_to_usd"),
        ("Capex score (0-4)", "count", "capex_score"),
        ("Vision score raw (0-6)", "fixed1", "vision_score_raw"),
        ("Vision score norm (0-4)", "fixed1", "vision_score_norm"),
        ("Governance type", "text", "governance_type"),
        ("Data source", "text", "data_source"),
    ),
    "US": (
        ("Population", "count", "population"),
        ("Capex", "money", "capex_local"),
        ("Capex per capita", "money", "capex_per_capita"),
        ("Capex score (0-4)", "count", "capex_score"),
        ("Data source", "text", "data_source"),
    ),
}


def _card_value(kind: str, column: str, currency: str):
    if kind == "count":
        return fmt.count_text(column)
    if kind == "digits":
        return fmt.plain_digits(column)
    if kind == "money":
        return fmt.money_text(column, currency)
    if kind == "fixed4":
        return fmt.fixed_text(column, 4)
    if kind == "fixed1":
        return fmt.fixed_text(column, 1)
    return text_or_missing(column)


def compare_cards(cohort: DataFrame, preset: CohortPreset, picks: Sequence[str]) -> DataFrame:
    """Ordered (field, value) pairs for each cohort row matching a pick."""
    picks = check_picks(picks)
    sel = cohort_labels(cohort).filter(F.col("label").isin(picks) if picks else F.lit(False))
    pairs = [
        F.struct(
            F.lit(i + 1).alias("field_position"),
            F.lit(name).alias("field"),
            _card_value(kind, column, preset.currency).alias("value"),
        )
        for i, (name, kind, column) in enumerate(COMPARE_FIELDS[preset.country])
    ]
    return sel.select("label", "workbook", "sheet_row", F.inline(F.array(*pairs)))


def compare_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison cards for both cohorts, each with its three smallest labels
    as picks."""
    f = facts(spark, data_dir)
    parts = []
    for p in BOTH:
        cohort = cohort_filter(f, p)
        parts.append(compare_cards(cohort, p, default_picks(cohort)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(
        "label", "workbook", "sheet_row", F.col("field_position").cast("int"), "field", "value"
    )


def select_entities_job(spark: SparkSession, data_dir: str, picks: Sequence[str] | None = None) -> DataFrame:
    """Fact rows of up to three picked 'municipality, region' labels (any
    country); default picks are the US cohort's three smallest labels."""
    f = facts(spark, data_dir)
    if picks is None:
        picks = default_picks(cohort_filter(f, US))
    return select_entities(fact_projection(f), picks)


# -------------------------------------------------------------- chart layers


def distribution_of(cohort: DataFrame, picks_by_country: dict[str, list[str]]) -> DataFrame:
    """Histogram bins, median and a marker per picked row, per cohort."""
    spark = cohort.sparkSession
    bins = histogram_of(cohort).select(
        "country",
        F.lit("bin").alias("kind"),
        "bin",
        "bin_lo",
        "bin_hi",
        "n",
        F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("double").alias("value"),
        F.lit(None).cast("string").alias("tier"),
    )
    med = median_of(spark, cohort).select(
        "country",
        F.lit("median").alias("kind"),
        F.lit(None).cast("int").alias("bin"),
        F.lit(None).cast("double").alias("bin_lo"),
        F.lit(None).cast("double").alias("bin_hi"),
        F.lit(None).cast("bigint").alias("n"),
        F.lit(None).cast("string").alias("label"),
        F.col("median_capex_per_capita").alias("value"),
        F.lit(None).cast("string").alias("tier"),
    )
    cond = F.lit(False)
    for country, picks in picks_by_country.items():
        if picks:
            cond = cond | ((F.col("country") == country) & F.col("label").isin(check_picks(picks)))
    markers = cohort_labels(cohort).filter(cond).select(
        "country",
        F.lit("marker").alias("kind"),
        F.lit(None).cast("int").alias("bin"),
        F.lit(None).cast("double").alias("bin_lo"),
        F.lit(None).cast("double").alias("bin_hi"),
        F.lit(None).cast("bigint").alias("n"),
        "label",
        F.col("capex_per_capita").alias("value"),
        "tier",
    )
    return bins.unionByName(med).unionByName(markers)


def distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution panels of both cohorts, markers for each cohort's three
    smallest labels."""
    f = facts(spark, data_dir)
    picks = {p.country: default_picks(cohort_filter(f, p)) for p in BOTH}
    return distribution_of(default_cohorts(f, BOTH), picks)


def score_scatter_of(cohort: DataFrame) -> DataFrame:
    rows = drop_incomplete(cohort, ["capex_score", "vision_score_norm"])
    key = ("workbook", "sheet_row", "capex_score", "vision_score_norm")
    return rows.select(
        "workbook",
        "sheet_row",
        compare_label().alias("label"),
        "tier",
        "capex_score",
        "vision_score_norm",
        jitter("capex_score", "x", key).alias("x_jitter"),
        jitter("vision_score_norm", "y", key).alias("y_jitter"),
        score_quadrant().alias("quadrant"),
    )


def score_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canada's score scatter: fully scored cohort rows, true and jittered
    scores, one series per tier, with the score quadrant."""
    return score_scatter_of(cohort_filter(facts(spark, data_dir), CANADA))


def jitter_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scatter positions of every fully scored fact row."""
    rows = drop_incomplete(facts(spark, data_dir), ["capex_score", "vision_score_norm"])
    key = ("workbook", "sheet_row", "capex_score", "vision_score_norm")
    return rows.select(
        "workbook",
        "sheet_row",
        "capex_score",
        "vision_score_norm",
        jitter("capex_score", "x", key).alias("x_jitter"),
        jitter("vision_score_norm", "y", key).alias("y_jitter"),
    )


def score_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score quadrant of every fact row; the tier column is left as is."""
    return facts(spark, data_dir).select(
        "workbook", "sheet_row", "capex_score", "vision_score_norm", "tier", score_quadrant().alias("quadrant")
    )


def tier_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map and chart colour of every fact row's tier."""
    return facts(spark, data_dir).select(
        "workbook", "sheet_row", "tier", fill_color().alias("fill_color"), hex_color().alias("hex_color")
    )


# -------------------------------------------------------------- added reports


def usd_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and region: capex in US dollars per resident.

    Uses the precomputed ``capex_usd_equiv`` so regions of both countries
    read on one scale; totals stay per country.  Dollar amounts are summed
    as exact decimals, so the total does not depend on summation order.
    """
    f = facts(spark, data_dir)
    rows = f.filter(F.col("country").isin([p.country for p in BOTH]) & F.col("state_province").isNotNull())
    usd = F.col("capex_usd_equiv").cast("decimal(38,6)")
    out = rows.groupBy("country", "state_province").agg(
        F.coalesce(F.sum(usd), F.lit(0).cast("decimal(38,6)")).cast("double").alias("total_usd"),
        F.coalesce(F.sum("population"), F.lit(0)).cast("bigint").alias("total_pop"),
        F.count("capex_usd_equiv").alias("n_priced"),
    )
    ratio = F.when(F.col("total_pop") == 0, F.lit(None)).otherwise(F.col("total_usd") / F.col("total_pop").cast("double"))
    return out.select("country", "state_province", "total_usd", "total_pop", "n_priced", ratio.alias("usd_per_capita"))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and fiscal year of the latest submissions: weighted capex
    per resident and its change from the region's previous year present.

    Only the latest submitted row of each municipality-year counts, so a
    revision replaces the figures it corrects.  The window runs within one
    region over its fiscal years, a handful of rows per partition.
    """
    needed = dict.fromkeys([*SUBMISSION_KEY, *SUBMISSION_ORDER, "capex_local", "population"])
    submitted = stored_facts(spark, data_dir, with_lineage=True).select(*needed)
    current = latest_per_key(submitted, SUBMISSION_KEY, SUBMISSION_ORDER)
    rows = current.filter(F.col("country").isin([p.country for p in BOTH]))
    yearly = weighted_rollup(rows, ["country", "state_province", "fiscal_year"], label=None)
    w = Window.partitionBy("country", "state_province").orderBy("fiscal_year")
    prev_year = F.lag("fiscal_year").over(w)
    prev_avg = F.lag("weighted_avg").over(w)
    return yearly.select(
        "country",
        "state_province",
        "fiscal_year",
        "weighted_avg",
        prev_year.alias("previous_year"),
        prev_avg.alias("previous_avg"),
        (F.col("weighted_avg") - prev_avg).alias("change"),
    )
