from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from cohortlens.llm.centroids import Tournament, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster int, id string"


def plain_clusters(rows, k, rounds, dimensions, scale=64, seed=1):
    """The same clusters by all distances, with Python's integers."""
    kept = []
    for i, v in rows:
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v):
            kept.append((i, [math.floor(scale * x) for x in v]))
    order = lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1])
    centroids = [v for _, v in sorted(kept, key=order)[:k]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min((distance(v, c), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for j, members in groups.items():
            centroids[j] = [sum(c) // len(members) for c in zip(*members)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = {}
    for _, d, j in found:
        inertia[j] = inertia.get(j, 0) + d
    return sorted(((i, j, d, inertia[j], sum(inertia.values()), centroids[j]) for i, d, j in found), key=str)


def test_matches_all_distances_on_odd_rows(spark):
    rng = random.Random(5)
    # Few distinct values, so that ties and repeated vectors are common.
    rows = [(i, [rng.choice([-0.5, -0.01, 0.0, 0.25, 1.0]) for _ in range(3)]) for i in range(400)]
    rows += [(i, [float(np.float32(rng.gauss(0, 1))) for _ in range(3)]) for i in range(400, 700)]
    rows += [(7, rows[7][1]), (8, [9.0, 9.0, 9.0]), (None, [0.1875, 0.5, 0.25]), (None, None), (900, []), (901, [1.0, 2.0]),
             (902, [1.0, None, 0.0]), (903, [1.0, float("nan"), 0.0]), (904, [float("-inf"), 0.0, 0.0]), (905, [100.0, 0.0, -100.0])]
    table = spark.createDataFrame([(i, v, 3, "x") for i, v in rows], SCHEMA).repartition(5)
    for k, rounds in ((1, 1), (7, 3), (40, 2)):
        got = cluster_vectors(table, k, rounds, dimensions=3).collect()
        assert sorted(map(tuple, got), key=str) == plain_clusters(rows, k, rounds, 3)


def test_fewer_vectors_than_centroids_and_none(spark):
    got = cluster_vectors(spark.createDataFrame([(4, [1.0], 0, ""), (5, [1.0], 0, "")], SCHEMA), 16, 3, dimensions=1).collect()
    assert sorted(map(tuple, got)) == [(4, 0, 0, 0, 0, [64]), (5, 0, 0, 0, 0, [64])]
    for rows in ([], [(1, None, 0, "")]):
        none = cluster_vectors(spark.createDataFrame(rows, SCHEMA), 16, 3, dimensions=64)
        assert none.columns == ["id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"] and none.collect() == []


def test_huge_components_do_not_overflow(spark):
    rows = [(1, [3e38, -3e38], 0, ""), (2, [-3e38, 3e38], 0, ""), (3, [0.0, 0.0], 0, "")]
    got = {r.id: r for r in cluster_vectors(spark.createDataFrame(rows, SCHEMA), 2, 0, dimensions=2).collect()}
    assert len({got[1].cluster, got[2].cluster}) == 2 and all(0 <= r.distance <= 1 << 56 for r in got.values())


def test_a_vector_between_two_centroids_stays_with_the_smaller_number():
    planes = Tournament(np.array([[0, 0], [4, 0], [0, 4]]))
    best, distance = planes.nearest(np.array([[2, 0], [2, 2], [3, 3], [3, 0], [1, 3]]))
    assert best.tolist() == [0, 0, 1, 1, 2] and distance.tolist() == [4, 8, 10, 1, 2]
