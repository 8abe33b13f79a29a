from conftest import assert_same_rows, duck_result

from cohortlens.plans import cohort_jobs
from cohortlens.plans.reference_sql import reference_sql


def test_us_leaderboard_matches_reference(spark, mid_dir):
    got = cohort_jobs.us_region_leaderboard(spark, mid_dir)
    assert got.columns == list(cohort_jobs.LEADERBOARD_COLUMNS)
    expected = duck_result(mid_dir, reference_sql("us_region_leaderboard"))
    assert_same_rows(got, expected)
    assert got.count() == 25


def test_us_leaderboard_presented_ascending(spark, small_dir):
    rows = cohort_jobs.us_region_leaderboard(spark, small_dir).collect()
    values = [r.weighted_avg for r in rows if r.weighted_avg is not None]
    assert values == sorted(values)
    assert len({r.n_groups for r in rows}) == 1
