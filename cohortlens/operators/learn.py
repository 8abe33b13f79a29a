"""Ordered thresholds on one numeric feature, learned at scale.

Tiers and capex scores are ordered classes laid out along capex per
capita: a row's class is the number of thresholds its value reaches.
Learning the thresholds is a one-dimensional decision problem, solved
without collecting rows:

1. one aggregation computes a dense grid of approximate quantiles of the
   feature (the candidate thresholds);
2. one aggregation counts rows per (group, class, grid cell), with the cell
   found by ``Bucketizer``'s binary search on the JVM;
3. the counts table (at most groups x classes x cells rows) is small, and
   the threshold between classes ``< s`` and ``>= s`` is the cell edge
   with the fewest misplaced rows, found with cumulative sums.

Thresholds are forced to increase with the class.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRID = 1000
ACCURACY = 10_000


def candidate_edges(df: DataFrame, value: str) -> list[float]:
    """Strictly increasing candidate thresholds from a quantile grid."""
    probs = F.lit([i / GRID for i in range(GRID + 1)])
    grid = df.agg(F.percentile_approx(F.col(value), probs, ACCURACY).alias("g")).collect()[0].g or []
    return sorted({float(x) for x in grid if x is not None})


def fit_ordinal_thresholds(
    df: DataFrame, group: Sequence[str], value: str, label: str, n_classes: int
) -> dict[tuple, list[float]]:
    """Thresholds per group separating classes 0..n_classes-1 of ``label``.

    ``df`` holds training rows with non-NULL ``value`` and an integer
    ``label`` in [0, n_classes).  Returns {group values: [t_1, ...,
    t_{n-1}]}, increasing.
    """
    group = list(group)
    edges = candidate_edges(df, value)
    if not edges:
        return {}
    splits = [float("-inf")] + edges + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="__v", outputCol="__cell", handleInvalid="skip").transform(
        df.select(*group, F.col(value).cast("double").alias("__v"), F.col(label).cast("int").alias("__y"))
    )
    counts = bucketed.groupBy(*group, "__y", F.col("__cell").cast("int").alias("__cell")).agg(
        F.count(F.lit(1)).alias("n")
    )
    n_cells = len(splits) - 1
    tables: dict[tuple, np.ndarray] = {}
    for r in counts.collect():
        key = tuple(r[g] for g in group)
        t = tables.setdefault(key, np.zeros((n_classes, n_cells), dtype=np.int64))
        if 0 <= r["__y"] < n_classes:
            t[r["__y"], r["__cell"]] += r["n"]
    out = {}
    for key, t in tables.items():
        thresholds = []
        low_cell = 1
        for s in range(1, n_classes):
            below = t[:s].sum(axis=0)
            above = t[s:].sum(axis=0)
            # Threshold at the lower edge of cell c: cells >= c predict >= s.
            below_at_or_after = np.concatenate([np.cumsum(below[::-1])[::-1], [0]])
            above_before = np.concatenate([[0], np.cumsum(above)])
            errors = below_at_or_after + above_before
            candidates = np.arange(low_cell, n_cells)
            best = int(candidates[np.argmin(errors[low_cell:n_cells])]) if len(candidates) else n_cells - 1
            thresholds.append(splits[best])
            low_cell = min(best + 1, n_cells - 1)
        out[key] = thresholds
    return out


def thresholds_reached(value: Column, thresholds: Sequence[float]) -> Column:
    """Number of thresholds ``value`` reaches (>=)."""
    total = F.lit(0)
    for t in thresholds:
        total = total + F.when(value >= F.lit(t), F.lit(1)).otherwise(F.lit(0))
    return total
