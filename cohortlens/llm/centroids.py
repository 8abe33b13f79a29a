"""Clusters of vectors around centroids, in exact integer arithmetic.

A vector is nearer to centroid a than to centroid b exactly if it lies on a's
side of the plane halfway between them.  For every pair of centroids the
plane's normal and threshold are integers worked out beforehand.  Each vector
then runs a tournament: the best centroid so far meets the next one, and the
sign of one product of integers sends one of them out, so k centroids take
k - 1 tests and no distance.  A vector on the plane itself stays with the
smaller number.  Only the winner's distance is computed.

Since all sums are of integers, the result depends neither on the order of
rows nor on how they are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import ensure_checkpoint_dir
from cohortlens.sources.literals import literal_table
from cohortlens.sources.tables import read_table

SCALE = 64
# Larger components count as this one, so that no distance leaves 64 bits.
_LARGEST = 1 << 27
_SLICE_ROWS = 4096

CLUSTERED = "id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"


def integer_vectors(column: pa.Array, dimensions: int, scale: int = SCALE) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold ``dimensions`` finite components, and floor(scale * x) of each of theirs."""
    lists = column.cast(pa.large_list(pa.float64()))
    fits = np.asarray(pc.fill_null(pc.equal(pc.list_value_length(lists), dimensions), False))
    values = lists.filter(pa.array(fits)).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    finite = np.isfinite(values).all(axis=1)
    fits[fits] = finite
    scaled = np.floor(values[finite] * float(scale))
    return fits, np.clip(scaled, -_LARGEST, _LARGEST).astype(np.int64)


class Tournament:
    """The planes between all pairs of centroids; memory grows with the square of their number."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = np.square(centroids).sum(axis=1)
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each vector, and the squared distance to it."""
        best = np.zeros(len(vectors), np.int64)
        for other in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[best, other]) - self.thresholds[best, other]
            best[side > 0] = other
        return best, np.square(vectors - self.centroids[best]).sum(axis=1)


def _slices(batches: Iterator[pa.RecordBatch], dimensions: int, scale: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _SLICE_ROWS):
            part = batch.slice(start, _SLICE_ROWS)
            fits, vectors = integer_vectors(part.column(1), dimensions, scale)
            if len(vectors):
                yield part.column(0).filter(pa.array(fits)), vectors


def _first_centroids(rows: DataFrame, k: int, dimensions: int, scale: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids come first in the order of a seeded hash."""
    def kept(batches):
        for ids, vectors in _slices(batches, dimensions, scale):
            lists = pa.FixedSizeListArray.from_arrays(pa.array(vectors.ravel()), dimensions)
            yield pa.RecordBatch.from_arrays([ids, lists.cast(pa.list_(pa.int64()))], ["id", "vector"])

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = rows.mapInArrow(kept, "id long, vector array<long>").orderBy(order, "vector").limit(k)
    return np.array([r.vector for r in first.select("vector").collect()], np.int64).reshape(-1, dimensions)


def _moved(rows: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays.

    A partition adds its vectors up first and sends one row for each component
    of a centroid, whatever its size.
    """
    k, dimensions = centroids.shape

    def add_up(batches):
        planes = Tournament(centroids)
        sums, counts = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for _, vectors in _slices(batches, dimensions, scale):
            best, _ = planes.nearest(vectors)
            order = np.argsort(best, kind="stable")
            found, starts = np.unique(best[order], return_index=True)
            sums[found] += np.add.reduceat(vectors[order], starts)
            counts += np.bincount(best, minlength=k)
        at = np.repeat(counts > 0, dimensions)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(k * dimensions)[at]), pa.array(sums.ravel()[at]), pa.array(np.repeat(counts, dimensions)[at])],
            ["place", "total", "n"])

    parts = rows.mapInArrow(add_up, "place long, total long, n long")
    totals = parts.groupBy("place").agg(F.sum(F.col("total").cast("decimal(28,0)")), F.sum("n")).collect()
    moved = centroids.copy()
    for place, total, n in totals:
        moved[place // dimensions, place % dimensions] = int(total) // n
    return moved


def cluster_vectors(
    vectors: DataFrame, k: int, rounds: int, dimensions: int,
    id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE, seed: int = 1,
) -> DataFrame:
    """One row per vector: ``id, cluster, distance, cluster_inertia, inertia, centroid``.

    Components are taken as floor(scale * x).  The first centroids are the
    ``k`` vectors that a hash of seed and id puts first (all, if there are
    fewer); ``rounds`` times every vector joins the nearest one and every
    centroid moves to the mean of its vectors, rounded down.  ``distance`` is
    the squared distance to the final centroid, inertia its sum.

    Vectors that are null, of another length, or hold a null, NaN or infinite
    component are left out.  Equal vectors join the same cluster, on a tie the
    one with the smaller number.  Repeated rows count each time, rows without
    an id like others.  Scaled components beyond 2**27 count as 2**27, and an
    inertia beyond 64 bits is null.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].cast("array<double>").alias("vector"))
    centroids = _first_centroids(rows, k, dimensions, scale, seed)
    if not len(centroids):
        return literal_table(spark, [], CLUSTERED)
    for _ in range(rounds):
        centroids = _moved(rows, centroids, scale)

    def assign(batches):
        planes = Tournament(centroids)
        for ids, part in _slices(batches, dimensions, scale):
            best, distance = planes.nearest(part)
            yield pa.RecordBatch.from_arrays([ids, pa.array(best.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    joined = rows.mapInArrow(assign, "id long, cluster int, distance long").checkpoint()
    total = F.sum(F.col("distance").cast("decimal(28,0)"))
    inertia = {r[0]: int(r[1]) for r in joined.groupBy("cluster").agg(total).collect()}
    fitting = lambda n: n if n < 1 << 63 else None
    facts = [(c, fitting(n), fitting(sum(inertia.values())), centroids[c].tolist()) for c, n in sorted(inertia.items())]
    known = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return joined.join(F.broadcast(known), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding, with a digest of the cluster's centroid."""
    found = cluster_vectors(read_table(spark, data_dir, "embeddings"), k=16, rounds=3, dimensions=64)
    return found.select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )
