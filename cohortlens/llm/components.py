"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``edges`` (two long columns).

    ``component`` is the smallest node that edges lead to.  In each round every
    node merges into its smallest neighbour, and the edges are rewritten to the
    merged nodes, until none is left; only minima are gathered for a node, so
    one with very many neighbours is no burden.
    """
    a, b = edges.columns
    links = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a != b").distinct().checkpoint()
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).checkpoint()
        if labels is None:
            labels = parents.select(F.col("a").alias("node"), F.col("to").alias("component"))
        else:
            labels = labels.join(parents, labels["component"] == parents["a"], "left").select(
                "node", F.coalesce("to", "component").alias("component"))
        ends = [parents.select(F.col("a").alias(c), F.col("to").alias(f"{c}_to")) for c in ("a", "b")]
        links = (
            links.join(ends[0], "a").join(ends[1], "b")
            .select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).filter("a != b").distinct().checkpoint()
        )
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels.checkpoint()
