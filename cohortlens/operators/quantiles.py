"""Exact and approximate quantiles per group.

``exact_middle_values`` finds the two middle values of each group (equal for
an odd count) without holding a whole group in one task, which is what a
plain ``median`` aggregate does in its final merge:

1. one aggregation counts the rows of each distinct value, so a value shared
   by any number of rows is one row from here on;
2. the counts are dealt by group and value into ranges, and each range is
   added up; running totals over the ranges tell which hold the middle ranks;
3. only those ranges are searched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import ensure_checkpoint_dir


def exact_middle_values(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Per group with at least one non-NULL value: ``n``, and ``v1``, ``v2``,
    the values at 1-based ranks (n+1)//2 and n//2+1 in ascending order."""
    group = list(group)
    ensure_checkpoint_dir(df.sparkSession)
    values = df.select(*group, F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    counts = values.groupBy(*group, "v").agg(F.count(F.lit(1)).alias("c"))
    # The checkpoint fixes the range borders for the two reads that follow.
    dealt = counts.repartitionByRange(*group, "v").withColumn("range", F.spark_partition_id()).checkpoint()
    sums = dealt.groupBy(*group, "range").agg(F.sum("c").alias("c"))
    whole = Window.partitionBy(*group)
    before = F.coalesce(F.sum("c").over(whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    middle = (
        sums.select(*group, "range", "c", before.alias("before"), F.sum("c").over(whole).alias("n"))
        .withColumn("k1", F.expr("(n + 1) div 2"))
        .withColumn("k2", F.expr("n div 2 + 1"))
        .filter("before < k2 and before + c >= k1")
        .drop("c")
    )
    running = F.col("before") + F.sum("c").over(Window.partitionBy(*group, "range").orderBy("v"))
    ranked = dealt.join(middle, [*group, "range"]).withColumn("upto", running)
    return ranked.groupBy(*group, "n").agg(
        F.min(F.when(F.col("upto") >= F.col("k1"), F.col("v"))).alias("v1"),
        F.min(F.when(F.col("upto") >= F.col("k2"), F.col("v"))).alias("v2"),
    )


def exact_median(df: DataFrame, group: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Exact median per group: the middle value, or the mean of the two
    middle values for an even count.  Groups without values are absent."""
    mids = exact_middle_values(df, group, value)
    return mids.select(*group, ((F.col("v1") + F.col("v2")) / F.lit(2.0)).alias(out), "n")


def approx_quantiles(
    df: DataFrame, group: Sequence[str], value: str, probabilities: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles per group from a mergeable sketch.

    A returned value's rank is within n / ``accuracy`` of the target rank.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return df.groupBy(*group).agg(
        F.count(F.col(value)).alias("n"),
        F.percentile_approx(F.col(value), probs, accuracy).alias("quantiles"),
    )
