"""Groups of documents linked by the Jaccard similarity of their word n-grams.

Documents with equal n-gram sets count as one.  Minhash bands deal the others
into neighbourhoods outside which no link can lie.  In each neighbourhood a
signature tree is built: its nodes hold the OR of their documents' n-gram
bitmaps and the range of their set sizes.  Two trees are walked together, and
a pair of nodes is left out when the largest overlap it can hold is too small
for a link.  A neighbourhood beyond the capacity of one tree splits into
several by size range, and only trees of near sizes meet.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.keyfilter import key_bitmap, may_contain
from cohortlens.llm.textarrays import mix, slices, text_buffers, windows, words_of
from cohortlens.session import ensure_checkpoint_dir
from cohortlens.sources.tables import read_table

BAND_ROWS = 4
MISS = 1e-9  # chance that a pair right at the threshold shares no band
CAPACITY = 1500
FANOUT = 16
LAST_ID = (1 << 63) - 1


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text end to end, ascending in a text, and offsets.

    A text of fewer than ``length`` words has its whole sequence as one n-gram.
    """
    words = words_of(data, offsets, lower=True)
    n = len(offsets) - 1
    at, h = windows(words, length)
    rows, hashes = [words.rows[at]], [h]
    count = np.bincount(words.rows, minlength=n)
    for short in range(1, length):
        at, h = windows(words, short)
        own = count[words.rows[at]] == short
        rows.append(words.rows[at[own]])
        hashes.append(h[own])
    r, h = np.concatenate(rows), np.concatenate(hashes)
    order = np.lexsort((h, r))
    r, h = r[order], h[order]
    new = np.append(True, (h[1:] != h[:-1]) | (r[1:] != r[:-1]))[:len(h)]
    return h[new], np.append(0, np.cumsum(np.bincount(r[new], minlength=n)))


def set_digests(sets: np.ndarray, offsets: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """128 bits for each set whatever its order, and 64 for the set with its document's id."""
    upto = [np.append(np.uint64(0), np.cumsum(mix(sets ^ np.uint64(k)))) for k in (0x5851F42D4C957F2D, 0x14057B7EF767814F)]
    high, low = (u[offsets[1:]] - u[offsets[:-1]] for u in upto)
    return high, low, mix(high ^ mix(ids.view(np.uint64)))


def _links(sizes: np.ndarray, sets: list, sides: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs of documents, by a walk over the signature trees of both sides.

    ``sides`` is 0 or 1; where both occur only pairs across them are wanted.
    """
    tokens = np.concatenate(sets)
    _, code, count = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = np.cumsum(count > 1) - 1
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    keep = count[code] > 1
    code, owner = shared[code[keep]], owner[keep]
    width = (int(shared[-1]) + 64) // 64
    bits = np.zeros((len(sets), max(1, width)), np.uint64)
    np.bitwise_or.at(bits, (owner, code >> 6), np.uint64(1) << (code & 63).astype(np.uint64))

    def tree(members: np.ndarray) -> list:
        """Levels from the leaves up: (bitmaps, smallest size, largest size, child ranges)."""
        members = members[np.argsort(sizes[members], kind="stable")]
        levels = [(bits[members], sizes[members], sizes[members], members)]
        while len(levels[-1][1]) > 1:
            b, low, high, _ = levels[-1]
            cuts = np.arange(0, len(low), FANOUT)
            levels.append((np.bitwise_or.reduceat(b, cuts), np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts), cuts))
        return levels

    split = len(np.unique(sides)) == 2
    left = tree(np.flatnonzero(sides == sides[0]))
    right = tree(np.flatnonzero(sides != sides[0])) if split else left
    top = max(len(left), len(right)) - 1
    at = lambda levels, depth: levels[min(depth, len(levels) - 1)]
    a, b = np.zeros(1, np.int64), np.zeros(1, np.int64)
    for depth in range(top, -1, -1):
        la, lb = at(left, depth), at(right, depth)
        keep = [np.zeros(0, bool)]
        for part in range(0, len(a), 1 << 14):
            x, y = a[part:part + (1 << 14)], b[part:part + (1 << 14)]
            most = np.bitwise_count(la[0][x] & lb[0][y]).sum(axis=1, dtype=np.int64)
            most = np.minimum(most, np.minimum(la[2][x], lb[2][y]))
            # overlap * 100 >= percent * (sizes - overlap), for the smallest sizes in the nodes
            keep.append(most * (100 + percent) >= percent * (la[1][x] + lb[1][y]))
        keep = np.concatenate(keep)
        a, b = a[keep], b[keep]
        if depth:
            a, b = _children(a, b, left, right, depth)
            if not split:
                a, b = a[a <= b], b[a <= b]
    i, j = left[0][3][a], right[0][3][b]
    return i[i != j], j[i != j]


def _children(a, b, left, right, depth) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of children of the node pairs; a tree that is less deep waits at its root."""
    for which, levels in ((0, left), (1, right)):
        if depth < len(levels):
            below = len(levels[depth - 1][1])
            node = b if which else a
            first = node * FANOUT
            n = np.minimum(first + FANOUT, below) - first
            again = np.repeat(np.arange(len(node)), n)
            child = first[again] + np.arange(len(again)) - np.repeat(np.cumsum(n) - n, n)
            a, b = (a[again], child) if which else (child, b[again])
    return a, b


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest index connected with each of ``n`` indices."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[i], root[j])
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
        root = root[root]
        if (root == before).all():
            return root


def linked_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 4, percent: int = 85
) -> DataFrame:
    """``id, n_shingles, component_id, n_links`` of every document.

    Two documents link when ``100 * intersection >= percent * union`` of their
    n-gram sets of lower-case words; ``component_id`` is the smallest id that
    links lead to.  Texts without words, and null texts, have no n-grams, link
    with nothing and are their own component.  A null id counts as the largest
    and is returned as null.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    share = (percent / 100) ** BAND_ROWS
    bands = math.ceil(math.log(MISS) / math.log(1 - share)) if share < 1 else 1
    factors = np.random.default_rng(7).integers(1, 1 << 62, bands * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    rows = docs.select(F.coalesce(docs[id_col].cast("long"), F.lit(LAST_ID)).alias("id"), docs[text_col].cast("string").alias("text"))

    def sets_of(batches):
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for a, b in slices(offsets):
                sets, at = shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], length)
                yield ids[a:b], sets, at, *set_digests(sets, at, ids[a:b])

    def sign(batches):
        for ids, sets, at, high, low, key in sets_of(batches):
            some = np.flatnonzero(np.diff(at))
            out = np.zeros((len(ids), bands), np.uint64)
            if len(some):
                for k in range(bands):
                    band = np.full(len(some), k, np.uint64)
                    for factor in factors[k * BAND_ROWS:(k + 1) * BAND_ROWS]:
                        band = mix(band + np.minimum.reduceat(sets * factor, at[some]))
                    out[some, k] = band
            yield pa.RecordBatch.from_arrays([
                pa.array(ids), pa.array(np.diff(at)), *(pa.array(x.view(np.int64)) for x in (high, low, key)),
                pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1, dtype=np.int32) * bands), pa.array(out.reshape(-1).view(np.int64))),
            ], ["id", "n", "high", "low", "key", "bands"])

    signed = rows.mapInArrow(sign, "id long, n long, high long, low long, key long, bands array<long>").checkpoint()
    nodes = (
        signed.filter("n > 0").groupBy("high", "low")
        .agg(F.min(F.struct("id", "key")).alias("first"), F.any_value("n").alias("n"), F.any_value("bands").alias("bands"), F.count(F.lit(1)).alias("copies"))
        .select(F.monotonically_increasing_id().alias("node"), "high", "low", "first.id", "first.key", "n", "copies", "bands")
        .checkpoint()
    )
    banded = nodes.select("node", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("members")).filter("members > 1")
    near = banded.join(hubs.select("band", "hub").checkpoint(), "band").filter("node != hub").select("node", "hub")
    hoods = connected_components(near).withColumnRenamed("component", "hood")
    wanted = nodes.join(hoods, "node").select("node", "hood", "key", "n", "copies").checkpoint()
    links = _tree_links(rows, wanted, sets_of, percent).checkpoint()
    joined = connected_components(links.select("node", "root"))
    degree = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    placed = nodes.select("node", "high", "low", "id", "copies").join(joined, "node", "left").join(degree, "node", "left").select(
        "high", "low", "id", F.coalesce("component", "node").alias("component"),
        (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links")).checkpoint()
    smallest = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    known = placed.join(smallest, "component").select("high", "low", "component_id", "n_links")
    result = signed.select("id", "n", "high", "low").join(known, ["high", "low"], "left")
    visible = lambda c: F.when(F.col(c) != LAST_ID, F.col(c))
    return result.withColumn("component_id", F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))).select(
        visible("id").alias("id"), F.col("n").alias("n_shingles"), visible("component_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def _tree_pairs(wanted: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Documents with their tree (``hood, range, part``), and trees with the pairs they are in and the task of each pair.

    Small neighbourhoods share tasks.  In a split one each pair of trees is a
    task of its own, so no task holds more than two full trees however large
    the neighbourhood is.
    """
    # A neighbourhood within capacity is one tree; a larger one has trees by size range and hash.
    level = F.floor(F.log("n") / math.log(100 / (percent - 0.1))).cast("int")
    crowd = wanted.groupBy("hood", level.alias("level")).agg(F.count(F.lit(1)).alias("here"))
    whole = crowd.groupBy("hood").agg(F.sum("here").alias("all"))
    trees = crowd.join(whole, "hood").select(
        "hood", "level", (F.col("all") > CAPACITY).alias("split"), F.when(F.col("all") <= CAPACITY, F.lit(0)).otherwise(F.col("level")).alias("range"),
        F.when(F.col("all") <= CAPACITY, F.lit(1)).otherwise(F.ceil(F.col("here") / CAPACITY)).cast("int").alias("parts"))
    placed = wanted.withColumn("level", level).join(trees, ["hood", "level"]).withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    one = trees.select("hood", "split", "range", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).distinct()
    other = one.select("hood", F.col("range").alias("range2"), F.col("part").alias("part2"))
    meet = one.join(other, "hood").filter("(range2 = range and part2 >= part) or range2 = range + 1")
    pair = F.xxhash64("hood", "range", "part", "range2", "part2").alias("pair")
    both = meet.select("hood", "split", "range", "part", pair, F.lit(0).alias("side")).union(
        meet.filter("range2 != range or part2 != part").select("hood", "split", "range2", "part2", pair, F.lit(1)))
    tasks = max(1, math.ceil(wanted.count() / CAPACITY)) * 4
    task = F.when(F.col("split"), F.col("pair")).otherwise(F.pmod("pair", F.lit(tasks)))
    return placed.drop("split"), both.withColumn("task", task).drop("split")


def _tree_links(rows: DataFrame, wanted: DataFrame, sets_of, percent: int) -> DataFrame:
    """``node, root, linked``: for each tree pair a node's smallest connected node, and the documents it links to."""
    bitmap = key_bitmap(wanted, "key")

    def fetch(batches):
        for ids, sets, at, _, _, key in sets_of(batches):
            for i in np.flatnonzero(may_contain(bitmap, key)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[i:i + 1].view(np.int64)), pa.array([sets[at[i]:at[i + 1]].tobytes()], pa.binary())], ["key", "shingles"])

    placed, both = _tree_pairs(wanted, percent)
    dealt = (
        placed.join(rows.mapInArrow(fetch, "key long, shingles binary"), "key")
        .join(both, ["hood", "range", "part"])
        .select("pair", "side", "node", "n", "copies", "shingles", "task")
    )

    def walk(table: pa.Table) -> pa.Table:
        table = table.sort_by([("pair", "ascending"), ("side", "ascending"), ("node", "ascending")])
        pairs, node, n, copies, sides = (table[c].to_numpy() for c in ("pair", "node", "n", "copies", "side"))
        blobs, out = table["shingles"], []
        cuts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        for a, b in zip(cuts, np.append(cuts[1:], len(pairs))):
            if b - a < 2:
                continue
            sets = [np.frombuffer(x, np.uint64) for x in blobs[a:b].to_pylist()]
            i, j = _links(n[a:b], sets, sides[a:b], percent)
            if len(i):
                own = node[a:b]
                order = np.argsort(own, kind="stable")
                place = np.empty_like(order)
                place[order] = np.arange(len(order))
                root = own[order][_roots(b - a, place[i], place[j])[place]]
                linked = np.bincount(i, copies[a:b][j], b - a) + np.bincount(j, copies[a:b][i], b - a)
                hit = np.flatnonzero(linked)
                out.append((own[hit], root[hit], linked[hit].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("node", "root", "linked"), columns)))

    return dealt.groupBy("task").applyInArrow(walk, "node long, root long, linked long")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return linked_documents(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
