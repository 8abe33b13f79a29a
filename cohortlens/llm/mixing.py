"""Mixing sources to target weights.

Documents are summed up by membership pattern, the set of sources they belong
to.  A min-cost flow routes each pattern's words to its sources' targets; each
further repetition of a pattern costs more, so new text is used before text is
repeated.  The flow network has one node per pattern and source and none per
document.  A seeded hash then picks the documents that get one more repetition
than the others of their pattern.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.llm.textarrays import word_counts
from cohortlens.session import ensure_checkpoint_dir
from cohortlens.sources.tables import read_table

REPEATS = 3
WEIGHTS = (5.0, 2.0, 1.0)
SLOTS = 1 << 14


def source_targets(sizes: dict, weights: Sequence[float] = WEIGHTS, total: float | None = None, repeats: int = REPEATS) -> dict:
    """Words wanted of each source.

    Sources in ascending order, None last, weigh ``weights`` in turn and share
    ``total`` (by default all words).  A target stops at ``repeats`` times its
    source's size; what is over goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left = float(sum(sizes.values()) if total is None else total)
    targets, open_ = {}, list(names)
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if share * weight[s] > repeats * sizes[s]]
        if not full:
            return targets | {s: share * weight[s] for s in open_}
        for s in full:
            targets[s] = float(repeats * sizes[s])
            left -= targets[s]
        open_ = [s for s in open_ if s not in targets]
    return targets


def route(patterns: dict[tuple, int], targets: dict, repeats: int = REPEATS) -> dict[tuple, dict]:
    """Min-cost flow of words from patterns to sources: words by pattern and source.

    A pattern offers its words ``repeats`` times, the k-th time at cost k.
    Sources that share documents, directly or through others, are routed
    together and all else apart, so most sources of a large corpus take a step
    or two.
    """
    leader = {s: s for s in targets}

    def find(s):
        while leader[s] != s:
            leader[s] = s = leader[leader[s]]
        return s

    for p in patterns:
        for s in p[1:]:
            leader[find(s)] = find(p[0])
    groups: dict = {}
    for p, size in patterns.items():
        groups.setdefault(find(p[0]), {})[p] = size
    flows: dict = {}
    for group in groups.values():
        flows |= _cheapest_flow(group, {s: targets[s] for p in group for s in p}, repeats)
    return flows


def _cheapest_flow(patterns: dict[tuple, int], targets: dict, repeats: int) -> dict[tuple, dict]:
    """Cheapest augmenting paths are taken until no source can get more."""
    arcs, out = [], {}

    def arc(a, b, room, cost):
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            out.setdefault(x, []).append(len(arcs))
            arcs.append([x, y, r, c])

    for p, size in patterns.items():
        for k in range(1, repeats + 1):
            arc("from", ("p", p), size, k)
        for s in p:
            arc(("p", p), ("s", s), repeats * size, 0)
    for s, target in targets.items():
        arc(("s", s), "to", round(target), 0)
    while True:
        cost, by, queue = {"from": 0}, {}, ["from"]
        while queue:
            x = queue.pop(0)
            for i in out.get(x, ()):
                _, y, room, c = arcs[i]
                if room > 0 and cost[x] + c < cost.get(y, 1 << 60):
                    cost[y], by[y] = cost[x] + c, i
                    queue.append(y)
        if "to" not in cost:
            break
        path, x = [], "to"
        while x != "from":
            path.append(by[x])
            x = arcs[by[x]][0]
        most = min(arcs[i][2] for i in path)
        for i in path:
            arcs[i][2] -= most
            arcs[i ^ 1][2] += most
    flows = {p: {} for p in patterns}
    for i in range(0, len(arcs), 2):
        a, b, _, _ = arcs[i]
        if a[0] == "p" and b[0] == "s":
            flows[a[1]][b[1]] = arcs[i + 1][2]
    return flows


def mix_sources(
    docs: DataFrame,
    sources: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    weights: Sequence[float] = WEIGHTS,
    repeats: int = REPEATS,
    seed: int = 1,
    carry: bool = False,
) -> DataFrame:
    """One row per document: ``id, size, sources, target, source_size, taken``.

    ``sources`` is an array of names; a document may belong to several.
    ``size`` counts its words and ``taken`` the words the mix takes from it,
    repeats counted, at most ``repeats * size``.  ``target`` and
    ``source_size`` add up those of its sources.  The words taken of a source
    equal its target but for rounding: all documents of a pattern are taken
    equally often, those with a low seeded hash once more, and those in the
    slot where the target is reached are taken in part.

    A null source is a source of its own; an empty or null array counts as
    one.  Null and empty texts have size 0.  The number of patterns, not of
    documents, bounds what the flow works on.

    With ``carry`` each row also has its own columns, as the struct ``doc``;
    ``docs`` is then read twice and must give the same rows both times.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    names = F.array_sort(F.array_distinct(sources))
    names = F.when(F.size(sources) > 0, names).otherwise(F.array(F.lit(None).cast("string")))
    slot = F.pmod(F.xxhash64(F.lit(seed), docs[id_col], docs[text_col]), F.lit(SLOTS)).cast("int")
    count = F.arrow_udf(lambda text: word_counts(text), "long")
    own = [F.struct(*(docs[c] for c in docs.columns)).alias("doc")] if carry else []
    rows = docs.select(
        docs[id_col].alias("id"), names.alias("sources"), count(docs[text_col].cast("string")).alias("size"), slot.alias("slot"), *own)
    sized = rows.drop("doc").checkpoint()
    rows, own = (rows, ["doc"]) if carry else (sized, [])
    by_slot = sized.groupBy("sources", "slot").agg(F.sum("size").alias("words"))
    patterns = {tuple(r.sources): r.words for r in by_slot.groupBy("sources").agg(F.sum("words").alias("words")).collect()}
    sizes: dict = {}
    for p, words in patterns.items():
        for s in p:
            sizes[s] = sizes.get(s, 0) + words
    if not sizes:
        return rows.select(
            "id", "size", "sources", F.lit(0.0).alias("target"), F.lit(0).cast("long").alias("source_size"), F.col("size").alias("taken"), *own)
    targets = source_targets(sizes, weights, sum(patterns.values()), repeats)
    flows = route(patterns, targets, repeats)
    planned = {}
    for p, words in patterns.items():
        whole, rest = divmod(sum(flows[p].values()), words) if words else (0, 0)
        planned[p] = (list(p), float(sum(targets[s] for s in p)), sum(sizes[s] for s in p), whole, rest)
    small = docs.sparkSession.createDataFrame(
        list(planned.values()), "sources array<string>, target double, source_size long, whole long, rest long")
    # The slot in which each pattern reaches its words, and the part of it that is taken.
    so_far = Window.partitionBy("sources").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    reached = (
        by_slot.withColumn("before", F.coalesce(F.sum("words").over(so_far), F.lit(0)))
        .join(small, by_slot["sources"].eqNullSafe(small["sources"]))
        .filter("before <= rest and rest < before + words")
        .select(by_slot["sources"], "slot", ((F.col("rest") - F.col("before")) / F.col("words")).alias("part"))
    )
    cuts = {tuple(r.sources): (r.slot, r.part) for r in reached.collect()}
    plan = docs.sparkSession.createDataFrame(
        [(*row[:4], *cuts.get(p, (0, 0.0))) for p, row in planned.items()],
        "sources array<string>, target double, source_size long, whole long, cut int, part double")
    extra = F.when(F.col("slot") < F.col("cut"), F.col("size")).when(
        F.col("slot") == F.col("cut"), F.round(F.col("size") * F.col("part")).cast("long")).otherwise(F.lit(0))
    return rows.join(F.broadcast(plan), "sources").select(
        "id", "size", "sources", "target", "source_size", (F.col("whole") * F.col("size") + extra).alias("taken"), *own
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mix_sources(docs, F.array(docs["source"]))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", F.col("sources")[0].alias("source"))
