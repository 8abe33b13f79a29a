"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import ensure_checkpoint_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, member`` for every node of ``links`` (two columns of one type).

    Nodes that are linked in chains of any length get the same ``member``, one
    of them.  In each round every node joins its first neighbour in an order
    drawn anew, and links are rewritten to the joined nodes.  So even a long
    chain shrinks by a fixed share in each round, and a node with very many
    links only ever brings its first neighbour to a task.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    left = links.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a != b").distinct().checkpoint()
    nodes = left.select(F.col("a").alias("node")).union(left.select("b")).distinct()
    groups, turn = nodes.select("node", F.col("node").alias("member")), 0
    while not left.isEmpty():
        drawn = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("draw"), F.col(c).alias("node"))
        first = left.union(left.select("b", "a")).groupBy("a").agg(F.min(drawn("b")).alias("b"))
        joined = first.select(F.col("a").alias("old"), F.least(drawn("a"), "b").getField("node").alias("new")).checkpoint()
        groups = groups.join(joined, groups["member"] == joined["old"], "left").select(
            "node", F.coalesce("new", "member").alias("member")).checkpoint()
        ends = [joined.select(F.col("old").alias(c), F.col("new").alias(f"new_{c}")) for c in ("a", "b")]
        left = left.join(ends[0], "a").join(ends[1], "b").select(
            F.col("new_a").alias("a"), F.col("new_b").alias("b")).filter("a != b").distinct().checkpoint()
        turn += 1
    return groups
