from __future__ import annotations

import random

from cohortlens.llm.decontamination import benchmark_leaks, find_leaks

ITEM = "A train leaves Boston at 9 with 120 km to go and Alice reads 30 pages in 2 hours while the train covers 120 km more"


def test_finds_exact_and_reworded_items_and_leaves_others(spark):
    rng = random.Random(2)
    noise = lambda n: " ".join("".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(n))
    other = ITEM.replace("Boston", "Lyon").replace("Alice", "Marie").replace("120", "75").replace("30", "44").replace("km", "miles")
    one_changed = ITEM.replace("120 km more", "999 km more")
    rows = [
        (1, noise(50) + " " + ITEM + " " + noise(50), 0), (2, noise(9) + ".\n" + other + "\n" + noise(900), 0),
        (3, noise(300), 0), (4, None, 0), (5, "", 0), (6, one_changed, 0), (7, " ".join(ITEM.split()[:10]), 0),
        (1, noise(3) + " " + ITEM, 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(8, ITEM), (8, ITEM), (9, None), (10, "too short"), (None, ITEM)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.reworded for r in find_leaks(docs, items).collect()}
    assert got == {(1, 8): False, (2, 8): True, (6, 8): False}
    assert find_leaks(docs.limit(0), items).collect() == [] and find_leaks(docs, items.limit(0)).collect() == []


def test_counts_equal_words_always_and_exchanged_values_by_run(spark):
    """Questions made up for the test."""
    sums = "12 + 7 = 19 and 8 + 5 = 13 so 19 + 13 = ?"
    fruit = "Tom has 5 red apples and 5 green pears and 5 ripe plums and 5 dried figs and 5 sweet dates"
    mixed = fruit
    for n in "12346":
        mixed = mixed.replace(" 5 ", f" {n} ", 1)
    late = ITEM.replace("Boston", "Lyon").replace("Alice", "Marie").replace("120 km to", "75 km to").replace("120 km more", "999 km more")
    docs = [(1, f"we know that {sums} is easy"), (2, sums.replace("1", "2").replace("7", "6")), (3, mixed), (4, f"so {late}")]
    items = spark.createDataFrame([(1, sums), (2, fruit), (3, ITEM)], "item_id long, text string")
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id, r.reworded) for r in got} == {(1, 1, False), (2, 1, True), (4, 3, True)}


def test_finds_all_planted_items(spark, mid_dir):
    squash = lambda t: " ".join((t or "").split())
    docs = [(r.doc_id, squash(r.text)) for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()]
    items = [(r.item_id, squash(r.text)) for r in spark.read.parquet(f"{mid_dir}/benchmark.parquet").collect()]
    planted = {(d, i) for i, q in items for d, t in docs if q in t}
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(spark, mid_dir).collect()}
    assert planted and planted <= found
    half = lambda q: [q[k:k + len(q) // 3] for k in (0, len(q) // 3, 2 * len(q) // 3)]
    texts = dict(docs)
    assert all(any(part in texts[d] for part in half(dict(items)[i])) for d, i in found)
