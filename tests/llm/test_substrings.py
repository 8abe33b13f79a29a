from __future__ import annotations

import hashlib
import random
import re

from cohortlens.llm.substrings import drop_repeated_passages

SCHEMA = "doc_id long, text string, n_words string"


def brute_force(rows, window):
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or "")
    first = {}
    for i, t, _ in rows:
        w = split(t)
        for k in range(len(w) - window + 1):
            key = tuple(w[k:k + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, t, _ in rows:
        w = split(t)
        gone = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k:k + window])] < i:
                gone.update(range(k, k + window))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out.append((i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


def made_up_rows(seed=3, n=60):
    """Texts made up for the test: random words, shared passages, odd white space."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 3)))
    passages = [[word() for _ in range(rng.randint(5, 40))] for _ in range(6)]
    rows = []
    for i in range(n):
        w = []
        for _ in range(rng.randint(0, 4)):
            w += rng.choice(passages) if rng.random() < 0.6 else [word() for _ in range(rng.randint(1, 30))]
        rows.append((i * 7 % 61, rng.choice([" ", "\n", "\t \x0b"]).join(w) + rng.choice(["", " "]), "clash"))
    return rows + [(100, None, None), (101, "", None), (102, " \n ", None), (103, "x " * 5000, None), (104, rows[5][1], None), (105, rows[5][1], None)]


def check(spark, rows, **options):
    found = drop_repeated_passages(spark.createDataFrame(rows, SCHEMA), **options).collect()
    got = sorted((r.id, r.n_words, r.n_removed, hashlib.sha256(r.kept_text.encode()).hexdigest()) for r in found)
    assert got == brute_force(rows, options.get("window", 13))
    for r in found:
        assert sum(s.end - s.first for s in r.removed) == r.n_removed
        assert all(a.end < b.first for a, b in zip(r.removed, r.removed[1:]))


def test_matches_brute_force_in_one_block(spark):
    check(spark, made_up_rows())


def test_matches_brute_force_over_many_blocks(spark):
    check(spark, made_up_rows(seed=4, n=90), block_bytes=600, window=6)


def test_equal_ids_and_empty_table(spark):
    text = " ".join(str(i) for i in range(30))
    rows = [(5, text, None), (5, text, None), (None, text, None)]
    found = drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.id is None, r.n_removed) for r in found) == [(False, 0), (False, 0), (True, 30)]
    assert drop_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
