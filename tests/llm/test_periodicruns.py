from __future__ import annotations

import random
import re

import numpy as np

from cohortlens.llm.periodicruns import collapse_runs, periodic_runs


def plain_runs(words, repeats=4, length=6):
    """Runs by trying every period."""
    n, found = len(words), {}
    for q in range(1, n // repeats + 1):
        start = None
        for i in range(n - q + 1):
            if i < n - q and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                end = i + q
                if end - start >= max(length, repeats * q):
                    found.setdefault((start, end), q)
                start = None
    return sorted((s, e - s, q) for (s, e), q in found.items())


def test_runs_match_trying_every_period():
    rng = random.Random(2)
    for n in range(400):
        kinds = rng.choice([2, 3, 50])
        words = [rng.randrange(kinds) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            part = [rng.randrange(kinds) for _ in range(rng.randrange(1, 12))]
            at = rng.randrange(len(words) + 1)
            words[at:at] = (part * 7)[:rng.randrange(len(part) * 7)]
        got = periodic_runs(np.array(words, np.int64))
        assert [tuple(r) for r in got.tolist()] == plain_runs(words), words


def test_documents_match_plain_collapse(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "a", "a a a a a", "a a a a a a", "x " + "spam " * 9, "\x0b".join("ab" * 7), "Ab ab Ab ab Ab ab Ab ab Ab"]
    texts += ["go  on and on\n" * 5_000, "never twice " + " ".join(map(str, range(100_000)))]
    # Neighbouring documents that would form one run if they were one text.
    texts += ["z z z z", "z z z z"] + ["a a a a a a"] * 2
    for _ in range(300):
        part = " ".join(rng.choices("abc", k=rng.randrange(1, 9)))
        texts.append(" ".join([*rng.choices("abc", k=5), *[part] * rng.randrange(8), *rng.choices("abc", k=5)]))
    rows = [(i if i != 5 else None, t, -1, "r") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int, runs string").repartition(2)
    got = {r.id: r for r in collapse_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, t, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = plain_runs(words) if len(words) < 1000 else {9: [(0, 15_000, 3)], 10: []}[i]
        gone = {w for s, n, q in runs for w in range(s + q, s + n)}
        assert got[i].n_words == len(words) and [tuple(r) for r in got[i].runs] == runs, t and t[:80]
        assert got[i].text == " ".join(w for n, w in enumerate(words) if n not in gone)


def test_empty_table(spark):
    none = collapse_runs(spark.createDataFrame([], "doc_id long, text string"))
    assert none.columns == ["id", "n_words", "runs", "text"] and none.collect() == []
