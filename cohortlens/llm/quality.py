"""Quality scores of texts from a regularised quadratic discriminant.

Each text is reduced to a few statistics of its whole length.  For either
class a Gaussian is fitted to the transformed statistics of labelled rows,
with its covariance shrunk towards its diagonal; the score is the logistic of
the difference of the two log densities plus the log odds of the classes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.textarrays import slices, text_buffers, words_of
from cohortlens.session import ensure_checkpoint_dir
from cohortlens.sources.tables import read_table

FEATURES = (
    "length", "word_length", "capitals", "symbols", "bars", "exclamations", "digits",
    "distinct", "doubled", "lines", "stops",
)
SHRINKAGE = 0.1
KEEP_FROM = 0.3

_SETS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "symbols": b"#$%&*+/<=>@[\\]^_`{}~",
    "bars": b"|",
    "exclamations": b"!",
    "digits": b"0123456789",
    "lines": b"\n",
    "stops": b".,;:?",
}


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Transformed statistics of each text, one row each in the order of ``FEATURES``."""
    words = words_of(data, offsets)
    n, first = len(offsets) - 1, words.first_of_row()
    count = np.diff(first)
    size = np.maximum(np.diff(offsets), 1)
    some = np.maximum(count, 1)
    letters = np.bincount(words.rows, words.ends - words.starts, n)
    order = np.lexsort((words.hashes, words.rows))
    h, r = words.hashes[order], words.rows[order]
    new = np.append(True, (h[1:] != h[:-1]) | (r[1:] != r[:-1]))[:len(h)]
    double = np.append(False, (words.hashes[1:] == words.hashes[:-1]) & (words.rows[1:] == words.rows[:-1]))[:len(h)]
    values = {
        "length": np.log1p(count),
        "word_length": np.log1p(letters / some),
        "distinct": np.log1p(np.bincount(r[new], minlength=n)) - np.log1p(count),
        "doubled": np.sqrt(np.bincount(words.rows[double], minlength=n) / some),
    }
    for name, members in _SETS.items():
        table = np.zeros(256, bool)
        table[np.frombuffer(members, np.uint8)] = True
        upto = np.append(0, np.cumsum(table[data]))
        values[name] = np.sqrt(np.diff(upto[offsets]) / size)
    return np.stack([values[k] for k in FEATURES], axis=1)


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and log offsets of classes 0 and 1."""

    means: list
    factors: list
    offsets: list

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        logs = [o - 0.5 * np.square((x - m) @ f.T).sum(axis=1) for m, f, o in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit(moments: dict[int, tuple[float, np.ndarray, np.ndarray]], shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit from count, sums and sums of products of the features of each class.

    A class without rows gets the other's Gaussian, so that the class odds
    (one row added to each) decide.
    """
    out = Discriminant([], [], [])
    some = next((m for m in moments.values() if m[0]), (1.0, np.zeros(len(FEATURES)), np.eye(len(FEATURES))))
    total = sum(m[0] for m in moments.values())
    for label in (0, 1):
        own = moments.get(label, (0.0, None, None))
        n, sums, products = own if own[0] else some
        mean = sums / n
        cov = products / n - np.outer(mean, mean)
        spread = np.diag(np.maximum(np.diag(cov), 1e-4))
        factor = np.linalg.inv(np.linalg.cholesky((1 - shrinkage) * cov + shrinkage * spread + 1e-5 * np.eye(len(mean))))
        out.means.append(mean)
        out.factors.append(factor)
        out.offsets.append(float(np.log(np.diag(factor)).sum() + np.log((own[0] + 1) / (total + 2))))
    return out


def score_quality(
    docs: DataFrame, labels: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """``id, score`` of every document: the probability that its label is 1.

    Learns from the rows of ``labels`` (``id_col``, ``label_col`` 0 or 1) where
    ``train``, a condition on ``id_col``, holds; rows with a null or other
    label teach nothing.  Only the text enters the score.  Null texts count as
    empty, and empty texts are scored like others.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    schema = "id long, " + ", ".join(f"{k} double" for k in FEATURES)

    def measure(batches):
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            for a, b in slices(offsets):
                found = text_statistics(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], *(pa.array(c) for c in found.T)], ["id", *FEATURES])

    rows = docs.select(docs[id_col].cast("long"), docs[text_col].cast("string"))
    stats = rows.mapInArrow(measure, schema).checkpoint()
    taught = labels.filter(train).select(labels[id_col].alias("id"), labels[label_col].alias("label")).filter("label in (0, 1)")
    pairs = [(i, j) for i in range(len(FEATURES)) for j in range(i, len(FEATURES))]
    sums = [F.sum(k) for k in FEATURES] + [F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])) for i, j in pairs]
    moments = {}
    for row in stats.join(taught, "id").groupBy("label").agg(F.count(F.lit(1)), *sums).collect():
        products = np.zeros((len(FEATURES),) * 2)
        for (i, j), v in zip(pairs, row[2 + len(FEATURES):]):
            products[i, j] = products[j, i] = v
        moments[row[0]] = (float(row[1]), np.array(row[2:2 + len(FEATURES)]), products)
    model = fit(moments)
    probability = F.arrow_udf(
        lambda *c: pa.array(model.probability(np.stack([x.to_numpy(zero_copy_only=False) for x in c], axis=1))), "double")
    return stats.select("id", probability(*FEATURES).alias("score"))


def document_quality(spark: SparkSession, data_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Quality score of every document; one labelled id in five is held out of learning."""
    docs = read_table(spark, data_dir, "documents") if docs is None else docs
    held_out = lambda c: F.crc32(F.col(c).cast("string")) % 5 == 0
    scored = score_quality(docs, read_table(spark, data_dir, "labels"), ~held_out("doc_id"))
    return scored.select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"),
    )
