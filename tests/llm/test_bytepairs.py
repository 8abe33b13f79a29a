from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from cohortlens.llm.bytepairs import VOCABULARY, Vocabulary, decode_ids, encode_texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def odd_texts() -> list[str | None]:
    rng = random.Random(11)
    signs = [chr(c) for c in range(0x2100)] + list("ab \n\t 's't<|endoftext|>") * 200
    signs += [chr(c) for c in (0x1F600, 0x558, 0x4E00, 0x3000, 0x11DE1, 0x323B0, 0xFFFD)] * 20
    texts = ["".join(rng.choices(signs, k=rng.randrange(80))) for _ in range(3000)]
    texts += ["".join(rng.choices("ab", k=300)) for _ in range(200)]
    return [*texts, None, "", "a" * 50_000, " " * 3000 + "x", "it's  two\r\n\r\n words ", "ab" * 20_000 + "a", texts[0]]


def test_ids_equal_the_tokenizer_library_and_decode_to_the_text(spark, vocabulary_file):
    texts = odd_texts()
    # A third column of the same name as one of the result.
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    found = encode_texts(docs, vocabulary_file)
    got = {r.id: (np.frombuffer(r.ids, "<u4").tolist(), bytes(r.text)) for r in decode_ids(found, vocabulary_file).collect()}
    with open(vocabulary_file, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        assert got[i] == (library.encode_ordinary(t or ""), (t or "").encode()), i


def merged_one_by_one(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    if word in ranks:
        return [ranks[word]]
    parts = [word[i:i + 1] for i in range(len(word))]
    while True:
        found = min(((ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks), default=None)
        if found is None:
            return [ranks[p] for p in parts]
        i = found[1]
        parts[i:i + 2] = [parts[i] + parts[i + 1]]


def test_merges_in_any_order_of_ranks():
    """Vocabularies drawn at random, so that longer tokens often have lower ranks than their parts."""
    rng = random.Random(3)
    for _ in range(60):
        tokens = list({"".join(rng.choices("ab", k=rng.randrange(2, 6))).encode() for _ in range(12)})
        rng.shuffle(tokens)
        lines = [bytes([i]) for i in range(256)] + tokens
        file = b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(lines))
        words = ["".join(rng.choices("aab", k=rng.randrange(1, 25))).encode() for _ in range(60)]
        got = Vocabulary(file).encode_words(words)
        ranks = {t: i for i, t in enumerate(lines)}
        assert [np.frombuffer(g, "<u4").tolist() for g in got] == [merged_one_by_one(w, ranks) for w in words]


def test_empty_table_null_ids_and_broken_text(spark, vocabulary_file):
    none = encode_texts(spark.createDataFrame([], "doc_id long, text string"), vocabulary_file)
    assert none.columns == ["id", "ids"] and none.collect() == []
    # Made-up bytes that are not UTF-8.
    rows = spark.range(1).select(F.lit(None).cast("long").alias("doc_id"), F.expr("cast(X'61FF62' as string)").alias("text"))
    got = decode_ids(encode_texts(rows, vocabulary_file), vocabulary_file).first()
    assert got.id is None and bytes(got.text).decode() == "a�b"
