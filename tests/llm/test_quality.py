from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cohortlens.llm.quality import FEATURES, document_quality, score_quality, text_statistics
from cohortlens.llm.textarrays import text_buffers

import pyarrow as pa


def test_statistics_by_hand():
    data, offsets = text_buffers(pa.array(["AB ab ab |\n", None]))
    got = dict(zip(FEATURES, text_statistics(data, offsets)[0]))
    assert np.isclose(got["length"], np.log(5)) and np.isclose(got["word_length"], np.log(1 + 7 / 4))
    assert np.isclose(got["capitals"] ** 2, 2 / 11) and np.isclose(got["bars"] ** 2, 1 / 11)
    assert np.isclose(got["distinct"], np.log(4 / 5)) and np.isclose(got["doubled"] ** 2, 1 / 4)


def test_held_out_accuracy(spark, mid_dir):
    scored = document_quality(spark, mid_dir)
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    rows = scored.filter("held_out").join(labels, "doc_id").collect()
    good, bad = [r.predicted for r in rows if r.quality == 1], [r.predicted for r in rows if r.quality == 0]
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.15, (np.mean(good), np.mean(bad), len(bad))
    assert scored.count() == spark.read.parquet(f"{mid_dir}/documents.parquet").count()


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (3, "a b", 0.5), (None, "x" * 10**6, 0.5)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None), (3, 1)], "doc_id long, quality int")
    for some in (labels, labels.limit(0)):
        got = score_quality(docs, some, F.lit(True)).collect()
        assert len(got) == 4 and all(0 <= r.score <= 1 for r in got)
    assert score_quality(docs.limit(0), labels, F.lit(True)).collect() == []
