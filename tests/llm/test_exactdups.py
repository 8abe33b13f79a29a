from __future__ import annotations

import hashlib
import re

from cohortlens.llm.exactdups import exact_duplicates


def test_matches_brute_force_on_odd_rows(spark):
    texts = ["a b", "a\t\n b", " a b", "a b ", "", None, " ", "\x0b\x0c", "a b", "A b", "x" * 200_000, "x" * 200_000, "a b"]
    rows = [(100 - i, t, i) for i, t in enumerate(texts)] + [(100, "a b", 7)]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string, keep_id int")).collect()
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = {}
    for i, t, _ in rows:
        groups.setdefault(norm(t), []).append(i)
    want = [
        (i, min(groups[norm(t)]), len(groups[norm(t)]), i == min(groups[norm(t)]), hashlib.sha256(norm(t).encode()).hexdigest())
        for i, t, _ in rows
    ]
    assert sorted(map(tuple, got)) == sorted(want)


def test_null_ids_and_empty_table(spark):
    rows = [(None, "a"), (3, "a"), (None, "b"), (None, "b")]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 0, 2, True), (0, 0, 2, True), (0, 3, 2, False), (3, 3, 2, True)]
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
