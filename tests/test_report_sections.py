"""Every section of both country pages against values worked out by hand from
the made-up rows in ``tables.EDGE_ROWS``."""

import datetime

import pytest
from tables import edge_records, write_tables

from cohortlens.plans import reports
from cohortlens.presets import CANADA, US

WHEN = datetime.datetime(2025, 1, 1)
GREEN, PURPLE = [34, 197, 94, 180], [139, 92, 246, 180]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Alder and Dover have coordinates, Birch is a recorded miss, Érable is placed by hand."""
    out = write_tables(spark, str(tmp_path_factory.mktemp("pages")), edge_records())
    entry = "lat double, lon double, display string"
    tables = {
        "region_codes": ([("Ontario", "ON", "Canada"), ("Texas", "TX", "US")], "region_name string, abbrev string, country string"),
        "coord_cache": (
            [("Canada|Ontario|Alder", (45.0, -75.0, "Alder"), WHEN), ("Canada|Ontario|Birch", None, WHEN), ("US|Texas|Dover", (30.0, -97.0, "Dover"), WHEN)],
            f"cache_key string, coord struct<{entry}>, written_at timestamp"),
        "coord_overrides": ([("Canada|Quebec|Érable / Maple", 46.0, -71.0, "by hand")], f"cache_key string, {entry}"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{out}/{name}.parquet")
    return out


def rows(sections, name, *columns):
    return sorted((tuple(r[c] for c in columns) for r in sections[name].collect()), key=str)


def test_canada_page(spark, folder):
    page = reports.cohort_report(spark, folder, CANADA)
    erable = "Érable / Maple"
    # 355,000,600 dollars for 500,000 residents.
    assert rows(page, "kpis", "n", "total_capex", "avg_per_capita") == [(3, 355000600, 710.0012)]
    assert rows(page, "tier_counts", "tier_order", "tier", "n") == [(1, "Leaders", 1), (2, "Visionaries", 2)]
    assert rows(page, "ranking", "rank", "group_tag", "label") == [(1, "All", "Alder, ON"), (2, "All", "Birch, ON"), (3, "All", f"{erable}, Quebec")]
    # A fortieth of the largest amount is drawn at the least radius, a twentieth.
    assert rows(page, "map", "municipality", "lat", "lon", "radius", "fill_color", "capex_disp", "capex_pc_disp", "population_disp", "fy_disp") == [
        ("Alder", 45.0, -75.0, 60000.0, GREEN, "$200,000,000 CAD", "$2,000 CAD", "100,000", "2025"),
        (erable, 46.0, -71.0, 3000.0, PURPLE, "$5,000,600 CAD", "$50 CAD", "100,000", "2025"),
    ]
    assert rows(page, "coverage", "n_cohort", "n_kept", "n_excluded") == [(3, 3, 0)]
    assert rows(page, "unmapped", "n_unmapped") == [(1,)]
    # 25 bins of 77.99976 from 50.006 on.
    panel = page["distribution"].collect()
    assert [(r.bin, r.n) for r in panel if r.kind == "bin" and r.n] == [(0, 1), (5, 1), (24, 1)]
    assert sum(r.kind == "bin" for r in panel) == 25 and {r.country for r in panel} == {"Canada"}
    assert [r.value for r in panel if r.kind == "median"] == [500.0]
    assert sorted((r.label, r.value) for r in panel if r.kind == "marker") == [
        ("Alder, Ontario", 2000.0), ("Birch, Ontario", 500.0), (f"{erable}, Quebec", 50.006)]
    assert rows(page, "rollup", "display_label", "total_capex", "total_pop", "weighted_avg", "n_groups", "count_text") == [
        ("Ontario", 350000000, 400000, 875.0, 2, "n=2"), ("Quebec*", 5000600, 100000, 50.006, 2, "n=1")]
    cards = {(r.label, r.field): (r.field_position, r.value) for r in page["comparison"].collect()}
    assert len(cards) == 30
    assert [cards["Birch, Ontario", f] for f in ("Population", "Fiscal year", "Capex", "Capex per capita", "FX rate to USD")] == [
        (1, "300,000"), (2, "2026"), (3, "$150,000,000 CAD"), (4, "$500 CAD"), (5, "N/A")]
    assert cards["Birch, Ontario", "Vision score norm (0-4)"] == (8, "2.0")
    assert rows(page, "mixed_years", "years", "mixed") == [([2025, 2026], True)]
    assert rows(page, "score_scatter", "label", "capex_score", "vision_score_norm", "quadrant") == [
        ("Alder, Ontario", 4, 4.0, "Leaders"), ("Birch, Ontario", 1, 2.0, "Visionaries")]
    for r in page["score_scatter"].collect():
        assert abs(r.x_jitter - r.capex_score) <= 0.15 and abs(r.y_jitter - r.vision_score_norm) <= 0.15
    assert rows(page, "drill_down", "sheet_row", "municipality", "capex_local") == [(2, "Alder", 200000000), (3, "Birch", 150000000), (4, erable, 5000600)]
    assert not {"fx_rate_to_usd", "classification_method", "data_source"} & set(page["drill_down"].columns)


def test_us_page(spark, folder):
    """Of five rows only the two Dovers have a tier, a region and an amount per resident."""
    page = reports.cohort_report(spark, folder, US)
    assert rows(page, "kpis", "n", "total_capex", "avg_per_capita") == [(2, 600000000, 2000.0)]
    assert rows(page, "tier_counts", "tier_order", "tier", "n") == [(1, "Leaders", 2), (2, "Challengers", 0), (3, "Visionaries", 0), (4, "Niche Players", 0)]
    assert rows(page, "ranking", "rank", "label", "sheet_row") == [(1, "Dover, TX", 5), (2, "Dover, TX", 6)]
    assert rows(page, "map", "sheet_row", "lat", "lon", "radius") == [(5, 30.0, -97.0, 60000.0), (6, 30.0, -97.0, 30000.0)]
    assert rows(page, "coverage", "n_cohort", "n_kept", "n_excluded") == [(5, 2, 3)] and rows(page, "unmapped", "n_unmapped") == [(0,)]
    assert rows(page, "distribution", "kind", "n", "value") == [("bin", 2, None), ("marker", None, 2000.0), ("marker", None, 2000.0), ("median", None, 2000.0)]
    assert rows(page, "rollup", "display_label", "weighted_avg", "n") == [("Texas", 2000.0, 2)]
    assert len(page["comparison"].collect()) == 10 and {"mixed_years", "score_scatter"}.isdisjoint(page)
    assert rows(page, "drill_down", "sheet_row") == [(5,), (6,)]


def test_pages_leave_nothing_in_memory(spark, folder):
    spark.catalog.clearCache()
    reports.report_table(reports.cohort_report(spark, folder, US)).collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
