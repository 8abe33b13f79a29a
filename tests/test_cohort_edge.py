"""Cohort operators on a hand-sized table of made-up rows with known answers."""

import pytest
from tables import edge_records, raw_frame, write_tables

from cohortlens.functions.encode import score_quadrant
from cohortlens.functions.text import with_region_abbrev
from cohortlens.operators.aggregates import kpi_columns, weighted_rollup
from cohortlens.operators.filters import cohort_filter, select_entities
from cohortlens.operators.quantiles import exact_median
from cohortlens.plans import cohort_jobs, fact_jobs, geo_jobs
from cohortlens.presets import CANADA, US
from cohortlens.sources.ingest import type_fact_rows


@pytest.fixture(scope="module")
def edge(spark):
    return type_fact_rows(raw_frame(spark, edge_records())).cache()


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory, small_dir):
    return write_tables(spark, str(tmp_path_factory.mktemp("edge")), edge_records(), small_dir)


def test_cohort_counts(spark, edge_dir):
    r = cohort_jobs.cohort_counts(spark, edge_dir).collect()[0]
    assert (r.canada_n, r.us_n, r.total_n) == (3, 5, 8)


def test_kpis(spark, edge):
    ca = edge.filter("country = 'Canada'").agg(*kpi_columns()).collect()[0]
    assert (ca.n, ca.total_capex) == (3, 355000600)
    assert ca.avg_per_capita == pytest.approx(710.0012)
    gum = edge.filter("sheet_row = 9").agg(*kpi_columns()).collect()[0]
    assert (gum.n, gum.total_capex, gum.avg_per_capita) == (1, 0, 0.0)
    none = edge.filter("false").agg(*kpi_columns()).collect()[0]
    assert (none.n, none.total_capex, none.avg_per_capita) == (0, 0, 0.0)


def test_kpi_summary_lists_both_presets(spark, edge_dir):
    rows = {r.country: r for r in cohort_jobs.kpi_summary(spark, edge_dir).collect()}
    assert set(rows) == {"US", "Canada"}
    assert rows["Canada"].n == 3


def test_category_counts(spark, edge_dir):
    rows = {(r.country, r.tier): r.n for r in cohort_jobs.category_counts(spark, edge_dir).collect()}
    # Fir has no region, Elm no per-capita value and Gum no tier, so the US
    # default cohort keeps only the two Dover rows.
    assert [rows[("US", t)] for t in US.tiers] == [2, 0, 0, 0]
    assert [rows[("Canada", t)] for t in CANADA.tiers] == [1, 2]


def test_weighted_rollup(spark, edge):
    ca = {r.state_province: r for r in weighted_rollup(edge.filter("country = 'Canada'"), ["state_province"]).collect()}
    assert ca["Ontario"].weighted_avg == pytest.approx(875.0)
    assert ca["Quebec"].display_label == "Quebec*"
    us = {r.state_province: r for r in weighted_rollup(edge.filter("country = 'US' and state_province is not null"), ["state_province"]).collect()}
    assert us["Texas"].weighted_avg == pytest.approx(2000.0)
    assert us["Ohio"].weighted_avg == 0.0
    assert us["Guam"].weighted_avg is None
    assert None not in us


def test_median(spark, edge):
    ca = exact_median(edge.filter("country = 'Canada'"), ["country"], "capex_per_capita").collect()[0]
    assert ca.median == 500.0
    us = exact_median(edge.filter("country = 'US'"), ["country"], "capex_per_capita").collect()[0]
    assert us.median == 1250.0


def test_median_job_empty_cohort_is_null(spark, tmp_path, small_dir):
    folder = write_tables(spark, str(tmp_path), [r for r in edge_records() if r["country"] == "US"], small_dir)
    rows = {r.country: r for r in cohort_jobs.median(spark, folder).collect()}
    assert rows["Canada"].median_capex_per_capita is None and rows["Canada"].n_values == 0


def test_default_bounds_keep_smallest_row(spark, edge_dir):
    rows = {(r.country, r.column_name): r for r in fact_jobs.range_bounds(spark, edge_dir).collect()}
    pc = rows[("Canada", "capex_per_capita")]
    assert pc.default_lo == 50.0 and pc.default_hi == 2000.0


def test_mixed_period(spark, edge):
    sel = cohort_jobs.mixed_period_of(cohort_filter(edge, CANADA), ["Alder, Ontario", "Birch, Ontario"]).collect()[0]
    assert sel.years == [2025, 2026] and sel.mixed


def test_scale_to_max(spark, edge):
    mapped = cohort_filter(edge, CANADA).withColumn("lat", edge.sheet_row * 1.0).withColumn("lon", edge.sheet_row * 1.0)
    radii = sorted(r.radius_total for r in geo_jobs.scaled_radius(mapped).collect())
    assert radii == pytest.approx([3000.0, 45000.0, 60000.0])


def test_select_entities_returns_every_match(spark, edge):
    rows = select_entities(edge, ["Dover, Texas"]).collect()
    assert sorted(r.sheet_row for r in rows) == [5, 6]
    with pytest.raises(ValueError):
        select_entities(edge, ["a", "b", "c", "d"])


def test_region_abbreviation(spark):
    codes = spark.createDataFrame([("Ontario", "ON", "Canada"), ("Texas", "TX", "US")], "region_name string, abbrev string, country string")
    names = spark.createDataFrame([("Ontario",), ("Guam",), (None,)], "state_province string")
    got = {r.state_province: r.abbrev for r in with_region_abbrev(names, codes).collect()}
    assert got == {"Ontario": "ON", "Guam": "Guam", None: ""}


def test_score_quadrant(spark, edge):
    got = {r.sheet_row: r.q for r in edge.filter("country = 'Canada'").select("sheet_row", score_quadrant().alias("q")).collect()}
    assert got == {2: "Leaders", 3: "Visionaries", 4: None}


def test_cohort_report_sections(spark, edge_dir):
    import json

    from cohortlens.plans import reports

    sections = reports.cohort_report(spark, edge_dir, CANADA)
    assert {"kpis", "tier_counts", "ranking", "map", "distribution", "rollup", "comparison", "mixed_years", "score_scatter", "drill_down"} <= set(sections)
    kpi = sections["kpis"].collect()[0]
    assert (kpi.n, kpi.total_capex) == (3, 355000600)
    assert "fx_rate_to_usd" not in sections["drill_down"].columns
    table = reports.report_table(sections)
    rows = table.filter("section = 'tier_counts'").collect()
    assert sorted((json.loads(r.row_json)["tier"], json.loads(r.row_json)["n"]) for r in rows) == [("Leaders", 1), ("Visionaries", 2)]
    us = reports.cohort_report(spark, edge_dir, US, tiers=["Leaders"], population=(150000, 300000))
    assert us["kpis"].collect()[0].n == 1
