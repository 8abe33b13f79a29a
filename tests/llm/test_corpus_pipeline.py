from __future__ import annotations

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from cohortlens.llm.decontamination import benchmark_leaks
from cohortlens.llm.exactdups import exact_duplicates


def test_each_decision_takes_effect(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = corpus_pipeline.run(spark, small_dir)
    assert set(docs.columns) | {"size", "taken"} == set(kept.columns)
    assert 0 < kept.count() < docs.count() and kept.filter("taken <= 0 or taken > 3 * size").isEmpty()
    assert exact_duplicates(kept).filter("not kept").isEmpty()
    assert benchmark_leaks(spark, small_dir, kept).isEmpty()


def test_filtering_stages_on_odd_rows(spark, small_dir):
    schema = spark.read.parquet(f"{small_dir}/documents.parquet").schema
    rows = spark.createDataFrame([(None, None, None, None, None), (10**9, "", "en", None, 0)], schema)
    for docs in (rows, rows.limit(0)):
        for _, stage in corpus_pipeline.STAGES[1:4]:
            assert stage(spark, docs, small_dir).columns == docs.columns
        assert stage(spark, docs, small_dir).count() == docs.count()


def test_mix_keeps_rows_without_an_id_and_each_repeated_row_once(spark, small_dir):
    rows = [(None, "one two three", "a"), (None, "four five", "a"), *[(7, "six seven eight nine", "a")] * 3, (8, "ten", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = corpus_pipeline.mix(spark, docs, small_dir)
    assert got.columns == ["doc_id", "text", "source", "size", "taken"]
    taken = [tuple(r)[:3] for r in got.collect()]
    assert sorted(map(str, taken)) == sorted(map(str, rows)) and got.agg({"taken": "sum"}).first()[0] == 18


def test_mix_replaces_columns_of_its_own_names(spark, small_dir):
    docs = spark.createDataFrame([(1, "one two", "a", "large", -5)], "doc_id long, text string, source string, Size string, taken long")
    got = corpus_pipeline.mix(spark, docs, small_dir)
    assert got.columns == ["doc_id", "text", "source", "size", "taken"] and tuple(got.first())[3:] == (2, 2)
