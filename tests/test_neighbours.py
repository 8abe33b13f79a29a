"""Nearest neighbours and ranks against all pairs, on made-up places."""

import math
import random
import re

from cohortlens.operators.neighbours import nearest_by_value, nearest_on_globe
from cohortlens.operators.ranking import with_group_rank


def km(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return round(2 * 6371.0 * math.asin(min(1.0, math.sqrt(h))), 3)


def nearest(rows, distance, k):
    """The first k others of the same group by distance, then name."""
    out = {}
    for g, name, at in rows:
        others = sorted((distance(at, b), n) for h, n, b in rows if h == g and n != name)
        out[g, name] = others[:k]
    return out


def test_nearest_on_globe_matches_all_pairs(spark):
    rng = random.Random(9)
    places = [(0.0, 179.9999), (0.0, -179.9999), (0.0, 180.0), (0.0, -180.0), (90.0, 10.0), (-90.0, 0.0), (89.9, -170.0), (89.9, 10.0), (0.0, 0.0)]
    places += [(51.0, 7.0)] * 12  # one position with more places than anyone needs
    places += [(51 + rng.gauss(0, 0.01), 7 + rng.gauss(0, 0.01)) for _ in range(80)]
    places += [(rng.uniform(-80, 80), rng.uniform(-180, 180)) for _ in range(60)]
    rows = [("A", f"{i:03d}", p) for i, p in enumerate(places)] + [("B", n, (1.0 * i, 0.0)) for i, n in enumerate("xyz")] + [("C", "only", (5.0, 5.0))]
    rng.shuffle(rows)
    table = spark.createDataFrame([(g, n, *p) for g, n, p in rows], "country string, name string, lat double, lon double")
    got = {}
    for r in nearest_on_globe(table, ["country"], ["name"], k=4).orderBy("rank").collect():
        got.setdefault((r.country, r.name), []).append((r.neighbour.distance, r.neighbour.name))
        assert r.rank == len(got[r.country, r.name])
    assert got == {k: v for k, v in nearest(rows, km, 4).items() if v}


def test_nearest_by_value_with_many_ties(spark):
    rng = random.Random(3)
    rows = [("A", f"{i:03d}", rng.choice([5, 5, 5, 6, 9, rng.randrange(60)])) for i in range(150)] + [("B", n, 10) for n in "xyz"] + [("C", "only", 1)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "g string, name string, size long")
    got = {}
    for r in nearest_by_value(table, ["g"], "size", ["name"], k=3).orderBy("rank").collect():
        got.setdefault((r.g, r.name), []).append((r.neighbour.distance, r.neighbour.name))
    assert got == {k: v for k, v in nearest(rows, lambda a, b: abs(a - b), 3).items() if v}


def test_equal_values_share_a_rank(spark):
    rows = [("A", 3.0), ("A", 1.0), ("A", 3.0), ("A", 2.0), ("B", 1.0)]
    got = with_group_rank(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", "rank", "n").collect()
    assert sorted(map(tuple, got)) == [("A", 1.0, 4, 4), ("A", 2.0, 3, 4), ("A", 3.0, 1, 4), ("A", 3.0, 1, 4), ("B", 1.0, 1, 1)]


def test_only_positions_within_reach_are_gathered(spark):
    """Made-up places on a grid: the search tells near from far before it gathers names."""
    table = spark.range(400).selectExpr("'A' country", "string(id) name", "id div 20 / 100D lat", "id % 20 / 100D lon")
    found = nearest_on_globe(table, ["country"], ["name"], k=4)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"<= within#", plan)
    assert found.count() == 1600
