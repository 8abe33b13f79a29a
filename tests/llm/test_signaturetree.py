from __future__ import annotations

import random
import re

import pytest

import cohortlens.llm.signaturetree as tree
from cohortlens.llm.signaturetree import linked_documents


def brute_force(rows, length=4, percent=85):
    sets, ids = [], []
    for i, t, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
        ids.append(i)
        sets.append({tuple(w[k:k + length]) for k in range(len(w) - length + 1)} if len(w) >= length else {tuple(w)} - {()})
    root, links = list(range(len(rows))), [0] * len(rows)

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                links[a] += 1
                links[b] += 1
                root[find(a)] = find(b)
    low = {}
    for k, i in enumerate(ids):
        low[find(k)] = min(low.get(find(k), i), i)
    return sorted((i, len(s), low[find(k)], links[k]) for k, (i, s) in enumerate(zip(ids, sets)))


def made_up_rows():
    """Families of near copies made up for the test, some far below and some right at the threshold."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    rows = []
    for family in range(12):
        base = [word() for _ in range(rng.choice([3, 5, 20, 60, 200]))]
        for _ in range(rng.choice([1, 2, 9, 25])):
            w = list(base)
            for _ in range(rng.randint(0, max(1, len(w) // (10 if family % 3 else 40)))):
                w[rng.randrange(len(w))] = word()
            rows.append((rng.randrange(10**6), rng.choice([" ", "\n"]).join(w).upper() if rng.random() < 0.2 else " ".join(w), 1))
    return list({r[0]: r for r in rows}.values()) + [(-1, None, 1), (-2, "", 1), (-3, " \t", 1), (-4, "one two", 1), (-5, "One two", 1), (-6, "two one", 1), (-7, "w " * 9000, 1)]


@pytest.mark.parametrize("capacity", [1500, 7])
def test_matches_brute_force(spark, monkeypatch, capacity):
    monkeypatch.setattr(tree, "CAPACITY", capacity)
    rows = made_up_rows()
    got = linked_documents(spark.createDataFrame(rows, "doc_id long, text string, node int")).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_a_task_holds_two_trees_however_large_the_neighbourhood(spark):
    wanted = spark.range(40_000).selectExpr("id as node", "if(id < 30000, 0L, id div 5) as hood", "id as key", "100L as n", "1L as copies")
    placed, both = tree._tree_pairs(wanted, 85)
    rows = placed.join(both, ["hood", "range", "part"]).groupBy("task").count()
    assert rows.agg({"count": "max"}).first()[0] <= 2.2 * tree.CAPACITY


def test_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (4, "a b c d e"), (4, "a b c d e"), (None, None)], "doc_id long, text string")
    got = sorted((r.id or 0, r.component_id or 0, r.n_links) for r in linked_documents(docs).collect())
    assert got == [(0, 0, 0), (0, 4, 2), (4, 4, 2), (4, 4, 2)]
    assert linked_documents(docs.limit(0)).collect() == []
