import random

import pytest

from cohortlens.operators import quantiles
from cohortlens.operators.ranking import top_bottom, with_positions
from cohortlens.plans import cohort_jobs, learn_jobs
from cohortlens.plans.cohort_jobs import facts
from pyspark.sql import functions as F


def _brute_median(values):
    v = sorted(values)
    n = len(v)
    return (v[(n + 1) // 2 - 1] + v[n // 2]) / 2.0


@pytest.mark.parametrize("plateau, others", [(1500, 1499), (1000, 1000), (1001, 1000)])
def test_exact_median_beside_a_plateau(spark, plateau, others):
    values = [0.0] * plateau + [float(x) for x in range(1, others + 1)]
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double").repartition(5)
    assert quantiles.exact_median(df, ["g"], "v").collect()[0].median == _brute_median(values)


def test_exact_median_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [("hot", float(rnd.randint(0, 400))) for _ in range(5000)]
    rows += [("ties", 3.0)] * 999 + [("ties", 1.0)]
    rows += [("even", float(x)) for x in range(10)]
    rows += [("one", 42.0), ("nulls", None), ("nulls", 8.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r.g: (r.median, r.n) for r in quantiles.exact_median(df, ["g"], "v").collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert got == {g: (_brute_median(vs), len(vs)) for g, vs in groups.items()}


def test_positions_are_dense_and_ordered(spark):
    rnd = random.Random(3)
    values = [rnd.randint(0, 50) for _ in range(3000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long").repartition(9)
    rows = with_positions(df, [F.desc("v"), F.asc("id")]).collect()
    by_pos = sorted(rows, key=lambda r: r.position)
    assert [r.position for r in by_pos] == list(range(1, 3001))
    assert [(r.v, r.id) for r in by_pos] == sorted(((v, i) for i, v in enumerate(values)), key=lambda t: (-t[0], t[1]))


@pytest.mark.parametrize("n", [0, 1, 20, 21, 45])
def test_top_bottom_sizes(spark, n):
    rows = [("c", f"w{i:03d}", i, float(i % 7)) for i in range(n)]
    df = spark.createDataFrame(rows, "country string, workbook string, sheet_row long, v double")
    out = top_bottom(df, ["country"], "v").collect()
    if n <= 20:
        assert sorted(r.rank for r in out) == list(range(1, n + 1))
        assert {r.group_tag for r in out} <= {"All"}
    else:
        ranks = sorted(r.rank for r in out)
        assert ranks == list(range(1, 11)) + list(range(n - 9, n + 1))
        full = sorted(rows, key=lambda t: (-t[3], t[1], t[2]))
        expect = {i + 1: (full[i][1], full[i][2]) for i in range(n)}
        assert all(expect[r.rank] == (r.workbook, r.sheet_row) for r in out)
        assert len({(r.workbook, r.sheet_row) for r in out}) == 20


def test_histogram_constant_and_edges(spark):
    rows = [("A", 5.0)] * 4 + [("B", 0.0), ("B", 10.0), ("B", 0.4), ("B", 9.6)]
    df = spark.createDataFrame(rows, "country string, capex_per_capita double")
    out = {(r.country, r.bin): r for r in cohort_jobs.histogram_of(df).collect()}
    assert out[("A", 0)].n == 4 and out[("A", 0)].bin_lo == 5.0 and ("A", 1) not in out
    assert sum(r.n for (c, _), r in out.items() if c == "B") == 4
    # 0.4 sits on the lower edge of bin 1; the maximum joins the last bin.
    assert (out[("B", 0)].n, out[("B", 1)].n, out[("B", 24)].n) == (1, 1, 2)
    assert len([k for k in out if k[0] == "B"]) == 25


def test_approx_median_rank_within_one_percent(spark, mid_dir):
    cohort = cohort_jobs.default_cohorts(facts(spark, mid_dir), cohort_jobs.BOTH)
    approx = {r.country: r for r in cohort_jobs.approx_median_per_capita(spark, mid_dir).collect()}
    for country, r in approx.items():
        values = sorted(x.capex_per_capita for x in cohort.filter(F.col("country") == country).collect())
        n = len(values)
        assert r.n_values == n
        ranks = [i + 1 for i, v in enumerate(values) if v == r.approx_median]
        assert any(abs(k - n / 2) <= 0.01 * n for k in ranks)


def test_approx_region_quantiles_rank(spark, mid_dir):
    cohort = cohort_jobs.default_cohorts(facts(spark, mid_dir), cohort_jobs.BOTH).select(
        "country", "state_province", "capex_per_capita"
    )
    groups = {}
    for r in cohort.collect():
        groups.setdefault((r.country, r.state_province), []).append(r.capex_per_capita)
    for r in cohort_jobs.approx_region_quantiles(spark, mid_dir).collect():
        values = sorted(groups[(r.country, r.state_province)])
        n = len(values)
        assert r.n == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_approx_distinct_within_five_percent(spark, mid_dir):
    f = facts(spark, mid_dir)
    exact = {
        r.country: r.n
        for r in f.filter("country in ('US', 'Canada') and state_province is not null and municipality is not null")
        .select("country", "state_province", "municipality")
        .distinct()
        .groupBy("country")
        .count()
        .withColumnRenamed("count", "n")
        .collect()
    }
    for r in cohort_jobs.approx_distinct_municipalities(spark, mid_dir).collect():
        assert abs(r.approx_keys - exact[r.country]) <= 0.05 * exact[r.country]


def test_learned_score_thresholds(spark, mid_dir):
    out = learn_jobs.learn_us_tier_thresholds(spark, mid_dir).orderBy("capex_score").collect()
    assert [r.capex_score for r in out] == [1, 2, 3, 4]
    t = [r.min_capex_per_capita for r in out]
    assert t == sorted(t) and len(set(t)) == 4
    rows = learn_jobs.score_training_rows(facts(spark, mid_dir)).select("capex_per_capita", "capex_score").collect()
    hits = sum(1 for r in rows if sum(r.capex_per_capita >= x for x in t) == r.capex_score)
    assert hits >= 0.98 * len(rows)


def test_imputed_tier_holdout_accuracy(spark, mid_dir):
    f = facts(spark, mid_dir).filter("country in ('US', 'Canada')")
    labelled = learn_jobs.labelled_tier_rows(f)
    train, test = labelled.randomSplit([0.8, 0.2], seed=11)
    model = learn_jobs.fit_tier_model(train)
    scored = test.select("country", "tier", learn_jobs.predict_tier(test, model).alias("p")).collect()
    for country in ("US", "Canada"):
        rows = [r for r in scored if r.country == country]
        assert rows and sum(r.tier == r.p for r in rows) >= 0.95 * len(rows)


def test_impute_job_predicts_listed_tiers(spark, mid_dir):
    out = learn_jobs.impute_missing_tier(spark, mid_dir).collect()
    assert out
    for r in out:
        allowed = ("Leaders", "Visionaries") if r.country == "Canada" else ("Leaders", "Challengers", "Visionaries", "Niche Players")
        assert r.predicted_tier in allowed
