"""Physical plans: work stays on the JVM and filters reach the scan."""

import re

import pytest
from registry import ALL_JOBS

from cohortlens.plans import cohort_jobs

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|MapInArrow|FlatMapGroupsInPandas|PythonUDF")
STREAMS = {"stream_ingest_workbooks", "stream_region_rollup", "stream_gazetteer_refresh", "stream_reporting_progress"}
# Spark itself reads no .xlsx files.
DECODES_FILES = {"workbook_ingest_report"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(ALL_JOBS) - STREAMS - DECODES_FILES))
def test_no_python_evaluation(spark, small_dir, name):
    assert not PYTHON_NODES.search(_plan(ALL_JOBS[name](spark, small_dir)))


def test_leaderboard_filters_are_pushed(spark, small_dir):
    # Jobs that share one read persist it; start from an empty cache so the
    # plan shows the Parquet scan rather than a cached relation.
    spark.catalog.clearCache()
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = _plan(cohort_jobs.us_region_leaderboard(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = " ".join(line for line in plan.splitlines() if "PushedFilters" in line)
    for expected in ("EqualTo(country,US)", "GreaterThanOrEqual(population,75000)", "LessThanOrEqual(capex_per_capita,100000.0)"):
        assert expected in pushed
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "notes" not in schema and "data_source" not in schema


def test_top_bottom_limits_before_shuffle(spark, small_dir):
    plan = _plan(cohort_jobs.top_bottom_ranking(spark, small_dir))
    assert "WindowGroupLimit" in plan
