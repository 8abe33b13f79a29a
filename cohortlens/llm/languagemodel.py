"""Language-model scores of texts from a log-bilinear neural model.

Spark counts every training word.  Words that are frequent in the corpus get
vectors of their own in the network (see ``wordnetwork``); there are the more
of them the larger the corpus is.  The network is trained on the texts where
they lie: each partition follows the noise-contrastive gradient over all of
its texts, and the networks of all partitions are averaged, in ``ROUNDS``
rounds that share out the texts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import blocks as bl
from cohortlens.llm.textarrays import Words, mix, slices, text_buffers, words_of
from cohortlens.llm.wordnetwork import CLASS_BITS, CLASSES, END, Network, Trainer, Vocabulary
from cohortlens.session import ensure_checkpoint_dir
from cohortlens.sources.tables import read_table

ROUNDS = 2
PIECE = 1 << 18

RESULT = (
    "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)
PIECES = "piece int, part int, weight double, numbers binary"


def frequent_from(tokens: int) -> float:
    """Occurrences that make a word frequent: at most 200 times the cube root of ``tokens`` words have them."""
    return max(2.0, tokens ** (2 / 3) / 200)


def _keys(words: Words) -> np.ndarray:
    """Word keys: hashes whose last bits are the word's class, from its last two bytes."""
    tail = np.zeros(len(words.ends), np.uint64)
    for back in (1, 2):
        at = words.ends - back
        byte = np.where(at >= words.starts, words.data[np.maximum(at, 0)], 0)
        tail = tail * np.uint64(256) + byte.astype(np.uint64)
    return words.hashes >> np.uint64(CLASS_BITS) << np.uint64(CLASS_BITS) | mix(tail + np.uint64(1)) % np.uint64(END)


def _tokens(table: pa.Table | pa.RecordBatch):
    """Per slice of texts: first row, end row, words and word keys."""
    data, offsets = text_buffers(table["text"])
    for a, b in slices(offsets):
        words = words_of(data[offsets[a]:offsets[b]], offsets[a:b + 1], lower=True)
        yield a, b, words, _keys(words)


def _places(words: Words, items: np.ndarray, end: int) -> tuple[np.ndarray, ...]:
    """For all tokens, ends included: item before last, last item, item, and the text of each."""
    n_rows = len(words.offsets) - 1
    is_end = np.zeros(len(items) + n_rows, bool)
    is_end[words.first_of_row()[1:] + np.arange(n_rows)] = True
    stream = np.full(len(is_end), end)
    stream[~is_end] = items
    last = np.append(end, stream[:-1])
    before = np.append(end, last[:-1])
    before[last == end] = end
    return before, last, stream, np.cumsum(is_end) - is_end


def _average(table: pa.Table) -> pa.Table:
    """The weighted mean of one piece of several networks."""
    weights = table["weight"].to_numpy()
    mean = sum(w * np.frombuffer(x.as_buffer(), np.float32) for w, x in zip(weights, table["numbers"])) / weights.sum()
    return pa.table({"piece": table["piece"][:1], "part": pa.array([0], pa.int32()), "weight": pa.array([weights.sum()]),
                     "numbers": pa.array([mean.astype(np.float32).tobytes()], pa.binary())})


def train_on_partitions(texts: DataFrame, vocabulary: Vocabulary, network: Network, noise: Network) -> Network:
    """The average of the networks that the partitions of ``texts`` (one column, ``text``) arrive at from ``network``."""

    def learn(batches):
        trainer, weight = Trainer(vocabulary, network, noise), 0
        for batch in batches:
            for _, _, words, keys in _tokens(batch):
                before, last, item, _ = _places(words, vocabulary.items(keys), vocabulary.end)
                trainer.learn(before, last, item)
                weight += len(item)
        if weight:
            flat, part = trainer.network.flat(), TaskContext.get().partitionId()
            for k in range(0, len(flat), PIECE):
                yield pa.RecordBatch.from_pylist(
                    [{"piece": k // PIECE, "part": part, "weight": float(weight), "numbers": flat[k:k + PIECE].tobytes()}],
                    pa.schema([("piece", pa.int32()), ("part", pa.int32()), ("weight", pa.float64()), ("numbers", pa.binary())]))

    learnt = texts.mapInArrow(learn, PIECES)
    some = learnt.groupBy("piece", F.col("part") % 256).applyInArrow(_average, PIECES)
    found = some.groupBy("piece").applyInArrow(_average, PIECES).collect()
    flat = b"".join(r.numbers for r in sorted(found, key=lambda r: r.piece))
    return network.like(np.frombuffer(flat, np.float32)) if flat else network


def score_texts(
    docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text", block_bytes: int | None = None
) -> DataFrame:
    """Log10 probability of every text under a model of the rows where ``train`` holds.

    Returns ``id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``.  Tokens are the words with A-Z in lower case and one end for each
    text.  ``base_score`` is the add-one unigram score; both scores give
    unseen words the mass of one more word (in ``score``, one more rare word
    of their class).  Null and empty texts have the end as their only token.
    Where ``train`` is null the row is held out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    train = F.coalesce(train, F.lit(False))
    dealt, n = bl.id_blocks(docs, id_col, text_col, block_bytes, train=train)
    bits = bl.bucket_bits(n)
    end_key = np.array([END], np.uint64)

    def ask(table: pa.Table) -> pa.Table:
        learn = table["train"].to_numpy(zero_copy_only=False)
        keys, known = [np.repeat(end_key, len(table))], [learn]
        for a, _, words, k in _tokens(table):
            keys.append(k)
            known.append(learn[a + words.rows])
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.bincount(at, weights=np.concatenate(known), minlength=len(distinct)).astype(np.int64)
        return bl.questions(table["block"][0].as_py(), distinct, counts, bits)

    def settle(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        table, lengths, keys, order = bl.asked(table)
        counts = np.concatenate([np.frombuffer(c, np.int64) for c in table["counts"].to_pylist()])
        ordered = keys[order]
        first = np.append(True, ordered[1:] != ordered[:-1])
        totals = np.add.reduceat(counts[order], np.flatnonzero(first))
        replies = np.empty(len(keys), np.int64)
        replies[order] = totals[np.cumsum(first) - 1]
        seen = totals > 0
        words, totals = ordered[first][seen], totals[seen]
        kind = (words % np.uint64(CLASSES)).astype(np.int64)
        sums = np.stack([np.bincount(kind, totals, CLASSES), np.bincount(kind, minlength=CLASSES)]).astype(np.int64)
        packed = (pa.compress(x.tobytes(), "zstd", asbytes=True) for x in np.split(replies, np.cumsum(lengths)[:-1]))
        return pa.concat_tables([
            bl.answers(table, packed),
            bl.answers(pa.table({"block": [-1, -2], "bucket": [bucket] * 2}),
                       [sums.tobytes(), np.stack([words, totals.view(np.uint64)]).tobytes()]),
        ])

    def add(table: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(x, np.int64) for x in table["answers"].to_pylist())
        return bl.answers(pa.table({"block": [-1], "bucket": [0]}), [sums.tobytes()])

    asked = dealt.groupBy("block").applyInArrow(ask, bl.QUESTIONS)
    settled = asked.groupBy("bucket").applyInArrow(settle, bl.ANSWERS).checkpoint()
    in_class, distinct = np.zeros((2, CLASSES), np.int64)
    for row in settled.filter("block = -1").groupBy(F.col("bucket") % 64).applyInArrow(add, bl.ANSWERS).collect():
        in_class, distinct = np.stack([in_class, distinct]) + np.frombuffer(row.answers, np.int64).reshape(2, -1)
    all_tokens, all_distinct, ends = int(in_class.sum()), int(distinct.sum()), int(in_class[END])
    least = frequent_from(all_tokens)

    def frequent(batches):
        for batch in batches:
            for packed in batch.column(0).to_pylist():
                words, totals = np.frombuffer(packed, np.uint64).reshape(2, -1)
                often = (totals >= least) & (words != END)
                yield pa.RecordBatch.from_arrays([pa.array(x[often].view(np.int64)) for x in (words, totals)], ["word", "total"])

    found = settled.filter("block = -2").select("answers").mapInArrow(frequent, "word long, total long").toPandas()
    words = found["word"].to_numpy(np.int64).view(np.uint64)
    vocabulary = Vocabulary(words)
    items = vocabulary.items(words)
    counts = np.zeros(len(vocabulary), np.int64)
    counts[items] = found["total"]
    rare = vocabulary.first[:-1]
    counts[rare] = in_class - np.add.reduceat(counts, rare)
    # What a rare word's count is divided by; a frequent word is an item by itself.
    room = np.zeros(len(vocabulary))
    room[rare] = np.log10(counts[rare] + distinct - np.diff(vocabulary.first) + 2.0)
    noise = network = Network.start(vocabulary, counts)
    for k in range(ROUNDS):
        share = train & (F.pmod(F.xxhash64(docs[id_col], F.octet_length(docs[text_col].cast("string"))), F.lit(ROUNDS)) == k)
        network = train_on_partitions(docs.filter(share).select(docs[text_col].cast("string").alias("text")), vocabulary, network, noise)

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        parts = list(_tokens(table))
        distinct_keys, at = np.unique(np.concatenate([end_key, *(p[3] for p in parts)]), return_inverse=True)
        sizes = np.diff(bl.bucket_edges(distinct_keys, bits))
        known = np.concatenate([
            np.frombuffer(pa.decompress(r["answers"], int(sizes[r["bucket"]]) * 8, "zstd"), np.int64)
            for r in replies.sort_by("bucket").to_pylist()
        ])[at[1:]]
        own = np.split(vocabulary.items(distinct_keys)[at[1:]], np.cumsum([len(p[3]) for p in parts])[:-1])
        places = [_places(p[2], items, vocabulary.end) for p, items in zip(parts, own)]
        chances = network.log_probabilities(vocabulary, *(np.concatenate([p[k] for p in places]) for k in range(3))) / math.log(10)
        out, done, upto = {k: [] for k in ("n_tokens", "n_known", "base_score", "score")}, 0, 0
        space = math.log10(all_tokens + all_distinct + 1)
        for (a, b, words, keys), items, (*_, text) in zip(parts, own, places):
            c, chance, rows = known[done:done + len(keys)], chances[upto:upto + len(text)], b - a
            done, upto = done + len(keys), upto + len(text)
            count = np.log10(c + 1.0)
            per_row = lambda weights, at=words.rows, n=rows: np.bincount(at, weights, n)
            out["n_tokens"].append(per_row(None) + 1)
            out["n_known"].append(per_row(c > 0) + (ends > 0))
            out["base_score"].append(per_row(count - space) + math.log10(ends + 1) - space)
            out["score"].append(per_row(np.where(room[items] > 0, count - room[items], 0)) + np.bincount(text, chance, rows))
        joined = {k: np.concatenate(v) for k, v in out.items()}
        return pa.table({
            "id": table["id"],
            "held_out": pa.array(~table["train"].to_numpy(zero_copy_only=False)),
            "n_tokens": pa.array(joined["n_tokens"].astype(np.int64)),
            "n_known": pa.array(joined["n_known"].astype(np.int64)),
            "train_tokens": pa.array(np.full(len(table), all_tokens)),
            "base_score": pa.array(joined["base_score"]),
            "score": pa.array(joined["score"]),
        })

    replies = settled.filter("block >= 0")
    done = dealt.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(score, RESULT)
    return done.withColumn("id", F.when(F.col("id") != bl.LAST_ID, F.col("id")))


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and unigram scores of every document; one id in seven is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    train = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    return score_texts(docs, train).withColumnRenamed("id", "doc_id")
