from __future__ import annotations

import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortlens.llm.mixing import mix_sources, route, source_mix, source_targets


def test_targets_share_by_weight_and_stop_at_three_times_the_size():
    got = source_targets({"a": 100, "b": 100, None: 600})
    assert got["a"] == 300.0 and got["b"] == 300.0 and got[None] == 200.0
    assert source_targets({"a": 0, "b": 10}) == {"a": 0.0, "b": 10.0}


def test_flow_uses_new_text_first_and_meets_targets():
    flows = route({("a",): 10, ("a", "b"): 10, ("b",): 10}, {"a": 5, "b": 25})
    assert sum(f.get("b", 0) for f in flows.values()) == 25 and sum(f.get("a", 0) for f in flows.values()) == 5
    # "a" leaves the shared documents to "b", which then repeats only five words.
    assert flows[("a",)] == {"a": 5} and flows[("a", "b")]["a"] == 0


def test_very_many_sources_are_routed_apart():
    patterns = {(f"s{i}",): 10 + i % 7 for i in range(100_000)} | {("s1", "s2"): 50, ("s2", "s3"): 50}
    sizes = defaultdict(int)
    for p, size in patterns.items():
        for s in p:
            sizes[s] += size
    start = time.perf_counter()
    targets = source_targets(sizes)
    flows = route(patterns, targets)
    assert time.perf_counter() - start < 60
    reached = defaultdict(int)
    for flow in flows.values():
        for s, words in flow.items():
            reached[s] += words
    assert all(reached[s] == round(targets[s]) for s in targets if s not in ("s1", "s2", "s3"))


def test_taken_words_meet_targets(spark):
    rows = [(i, "w " * (i % 40 + 1), ["x", "y", None][i % 3] if i % 7 else "x") for i in range(400)]
    rows += [(900, None, "y"), (901, "", None), (902, "long " * 4000, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs, F.array("source")).collect()
    assert len(got) == len(rows)
    taken, target = defaultdict(int), {}
    for r in got:
        taken[r.sources[0]] += r.taken
        target[r.sources[0]] = r.target
        assert 0 <= r.taken <= 3 * r.size
    assert sum(target.values()) == pytest.approx(sum(r.size for r in got))
    for s in taken:
        assert taken[s] == pytest.approx(target[s], abs=3)
    again = mix_sources(docs.repartition(5), F.array("source")).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_overlapping_sources_and_empty_table(spark):
    docs = spark.createDataFrame([(i, "a b c d", ["p", "q"] if i % 2 else ["p"]) for i in range(200)], "doc_id long, text string, of array<string>")
    got = mix_sources(docs, F.col("of"), weights=(1.0, 1.0)).collect()
    assert sum(r.taken for r in got) == pytest.approx(800, abs=4)
    assert mix_sources(docs.limit(0), F.col("of")).collect() == []


def test_sources_of_the_corpus(spark, small_dir):
    rows = source_mix(spark, small_dir).collect()
    by = defaultdict(list)
    for r in rows:
        by[r.source].append(r)
    for own in by.values():
        assert sum(r.size for r in own) == own[0].source_size
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=2)


def test_empty_corpus(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    mixed = mix_sources(docs, F.array("source"))
    assert mixed.columns == ["id", "size", "sources", "target", "source_size", "taken"] and mixed.count() == 0
