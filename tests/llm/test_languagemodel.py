from __future__ import annotations

import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cohortlens.llm.languagemodel import corpus_scores, score_texts
from cohortlens.llm.wordnetwork import CLASSES, NOISE, RATE, Network, Trainer, Vocabulary, _sums_by_row


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_counts_and_unigram_scores_match_brute_force(spark):
    rng = random.Random(1)
    words = ["the", "The", "Über", "über", "of", "a", "xyz", "one"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 30))), 1) for i in range(80)]
    rows += [(90, None, 1), (91, "", 1), (92, "never\tseen  ", 1), (93, "long " * 3000, 1)]
    held = {i for i in range(94) if i % 7 == 2} | {92}
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    got = {r.id: r for r in score_texts(docs, ~F.col("doc_id").isin(held), block_bytes=500).collect()}
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", lower(t)) + [None] for i, t, _ in rows}
    seen = Counter(t for i in tokens if i not in held for t in tokens[i])
    n, v = sum(seen.values()), len(seen)
    assert set(got) == set(tokens)
    for i, own in tokens.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in held, len(own), sum(t in seen for t in own), n)
        assert math.isclose(r.base_score, sum(math.log10((seen[t] + 1) / (n + v + 1)) for t in own), rel_tol=1e-9)
        assert r.score < 0


def test_network_is_normalised_and_follows_the_context():
    words = Vocabulary(np.array([CLASSES * k + k % 3 for k in range(5, 25)], np.uint64))
    n = len(words)
    assert n == CLASSES + 20 and list(words.items(np.array([CLASSES * 5 + 2, CLASSES * 99 + 2], np.uint64)) - words.first[2]) == [1, 0]
    rng = np.random.default_rng(3)
    first = Network.start(words, np.ones(n, np.int64))
    trainer = Trainer(words, first, first)
    a, b, c = words.items(np.array([CLASSES * 5 + 2, CLASSES * 6, CLASSES * 8 + 2], np.uint64))
    for _ in range(60):
        last = rng.choice([a, b], 4000)
        trainer.learn(rng.integers(0, n, 4000), last, np.where(last == a, c, a))
    net, every = trainer.network, np.arange(n)
    chance = np.exp(net.log_probabilities(words, np.full(n, 7), np.full(n, a), every))
    context = net.near[a] + net.far[7]
    plain = np.exp(context @ net.classes.T + net.class_bias)[words.kind] / np.exp(context @ net.classes.T + net.class_bias).sum()
    inner = np.exp(context @ net.items.T + net.item_bias)
    plain *= inner / np.bincount(words.kind, inner)[words.kind]
    assert np.allclose(chance, plain, atol=1e-5) and math.isclose(chance.sum(), 1, abs_tol=1e-4)
    assert chance[c] > 0.8 and np.exp(net.log_probabilities(words, np.array([7]), np.array([b]), np.array([a])))[0] > 0.8


def test_vectors_of_equal_rows_are_summed():
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(300, 24)).astype(np.float32)
    for rows in (rng.integers(0, 90, 300), rng.zipf(1.3, 600) % 5000, np.arange(300)[::-1], np.full(600, 7)):
        found, sums = _sums_by_row(rows, vectors)
        wanted = np.zeros((5000, 24))
        np.add.at(wanted, rows, np.resize(vectors, (len(rows), 24)))
        assert list(found) == sorted(set(rows.tolist())) and np.allclose(sums, wanted[found], atol=1e-3)


def test_very_large_and_very_small_scores_stay_normalised():
    words = Vocabulary(np.arange(1, 9, dtype=np.uint64) * np.uint64(CLASSES) + np.uint64(7))
    every = np.arange(len(words))
    for bias in (0, 300, -300):
        network = Network.start(words, np.ones(len(words), np.int64))
        network.near *= 500
        network.class_bias += np.float32(bias)
        network.item_bias += np.float32(bias)
        chance = network.log_probabilities(words, np.full(len(words), 3), np.full(len(words), 5), every)
        assert np.isfinite(chance).all() and math.isclose(np.exp(chance).sum(), 1, abs_tol=1e-3)


def test_a_training_step_follows_the_plain_gradient():
    words = Vocabulary(np.arange(1, 40, dtype=np.uint64) * np.uint64(CLASSES) + np.uint64(7))
    start = Network.start(words, np.arange(1, len(words) + 1))
    far, near, item = np.random.default_rng(6).integers(words.first[7], words.first[8], (3, 500))
    trainer = Trainer(words, start, start)
    own = slice(words.first[7], words.first[8])
    trainer._step(far, near, item - own.start, 3, own, start.item_bias[own])
    context = start.near[near].astype(float) + start.far[far]
    noise = NOISE * np.exp(start.item_bias[own].astype(float))
    odds = np.exp(context @ start.items[own].T + start.item_bias[own]) / noise
    chosen = item[:, None] == np.arange(own.start, own.stop)
    push = chosen / (1 + odds) - (noise * odds / (1 + odds))

    def moved(old, gradient):
        squares = 1e-3 + (gradient ** 2).mean(axis=1, keepdims=True)
        return old + RATE * gradient / np.sqrt(squares)

    assert np.allclose(trainer.network.items[own], moved(start.items[own], push.T @ context), atol=1e-4)
    assert np.allclose(trainer.network.item_bias[own], moved(start.item_bias[own][:, None], push.sum(axis=0)[:, None])[:, 0], atol=1e-4)
    for found, old, rows in ((trainer.network.near, start.near, near), (trainer.network.far, start.far, far)):
        gradient = np.zeros(old.shape)
        np.add.at(gradient, rows, push @ start.items[own])
        assert np.allclose(found, moved(old, gradient), atol=1e-4)


def test_scoring_many_places_of_a_large_class_takes_little_memory():
    words = Vocabulary(np.arange(1, 3001, dtype=np.uint64) * np.uint64(CLASSES) + np.uint64(7))
    network = Network.start(words, np.ones(len(words), np.int64))
    far, near, item = np.random.default_rng(5).integers(words.first[7], words.first[8], (3, 20_000))
    tracemalloc.start()
    chances = network.log_probabilities(words, far, near, item)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(chances) == 20_000 and peak < 30 << 20


def test_predicts_held_out_texts_from_the_order_of_their_words(spark, mid_dir):
    rows = corpus_scores(spark, mid_dir).collect()
    held = [r for r in rows if r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2) for r in rows)
    tokens = sum(r.n_tokens for r in held)
    model, unigram = sum(r.score for r in held) / tokens, sum(r.base_score for r in held) / tokens
    assert model > unigram + 0.25
    assert np.mean([r.score > r.base_score for r in held]) > 0.9
    rng = random.Random(4)
    texts = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text").collect()
    held_ids = {r.doc_id for r in held}
    mixed = [(-r.doc_id - 1, " ".join(rng.sample(r.text.split(), len(r.text.split())))) for r in texts if r.doc_id in held_ids and r.text]
    docs = spark.createDataFrame([tuple(r) for r in texts] + mixed, "doc_id long, text string")
    scores = score_texts(docs, (F.col("doc_id") >= 0) & (F.crc32(F.col("doc_id").cast("string")) % 7 != 2)).filter("id < 0").collect()
    assert sum(r.score for r in scores) / sum(r.n_tokens for r in scores) < model - 0.07


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(docs, F.lit(True)).collect() == []
