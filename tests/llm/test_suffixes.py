from __future__ import annotations

import random

import pytest

from cohortlens.llm.suffixes import drop_repeated_bytes


def brute_force(rows, length=50):
    first = {}
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    for i, t in texts:
        for k in range(len(t) - length + 1):
            first[t[k:k + length]] = min(first.get(t[k:k + length], i), i)
    out = []
    for i, t in texts:
        gone = [False] * len(t)
        for k in range(len(t) - length + 1):
            if first[t[k:k + length]] < i:
                gone[k:k + length] = [True] * length
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(t), sum(gone), runs, bytes(c for c, g in zip(t, gone) if not g)))
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [1 << 20, 4000])
def test_matches_brute_force(spark, block_bytes):
    """Texts made up for the test: shared passages cut anywhere, repetitive runs, odd rows."""
    rng = random.Random(6)
    noise = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    passages = [noise(300) for _ in range(5)] + ["ab" * 200, "x" * 500]
    rows = []
    for i in range(70):
        text = ""
        for _ in range(rng.randint(0, 4)):
            p = rng.choice(passages)
            a = rng.randint(0, 200)
            text += noise(rng.randint(0, 90)) + p[a:a + rng.randint(30, 200)]
        rows.append((i * 13 % 71, text, 0))
    rows += [(200, None, 0), (201, "", 0), (202, rows[3][1], 0), (203, rows[3][1], 0), (203, rows[3][1], 0), (203, noise(80), 0), (204, "x" * 30_000, 0)]
    got = drop_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string, key int"), block_bytes=block_bytes).collect()
    assert sorted((r.id, r.n_bytes, r.n_removed, len(r.removed), bytes(r.kept)) for r in got) == brute_force(rows)


@pytest.mark.parametrize("block_bytes", [1 << 20, 1000])
def test_paragraph_repeated_inside_a_document(spark, block_bytes):
    """Texts made up for the test: later documents repeat a known passage several times between the same words."""
    rng = random.Random(9)
    noise = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    rows = []
    for i, size in enumerate([50, 58, 66, 75, 120, 400]):
        passage, before, after = noise(size), noise(70), noise(70)
        rows += [(2 * i, noise(60) + passage + noise(60)), (2 * i + 1, (before + passage + after + "\n") * 3)]
        rows += [(2 * i + 1, noise(30) + before + passage + after)] * 2
    got = drop_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"), block_bytes=block_bytes).collect()
    assert sorted((r.id, r.n_bytes, r.n_removed, len(r.removed), bytes(r.kept)) for r in got) == brute_force(rows)


def test_empty_table_and_null_id(spark):
    docs = spark.createDataFrame([(None, "z" * 60), (3, "z" * 60)], "doc_id long, text string")
    assert sorted((r.id or 0, r.n_removed) for r in drop_repeated_bytes(docs).collect()) == [(0, 60), (3, 0)]
    assert drop_repeated_bytes(docs.limit(0)).collect() == []
