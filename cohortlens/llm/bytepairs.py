"""Token ids of texts by byte-level pair encoding, and the texts of token ids.

A vocabulary lists byte strings by rank.  A text is split into words, and in
each word the adjacent pair of tokens that joins to the lowest rank is merged,
again and again.  Words are not merged one by one: the different words of some
megabytes of text are laid end to end, with an index from each pair to its
places in them, and the merges are replayed over all of them in rank order.  A
merge looks up only the pairs with its two neighbours.  So a word costs the
same however often it occurs, and a word of a million letters takes time in
proportion to its length.

How a word is encoded depends on nothing but the word, so every partition is
a corpus of its own and nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import count, islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# How a text falls into words; letters, numbers and white space as the tokenizer library sees them.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
    r"|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
)
_PIECE = 1 << 20
_SLICE = 1 << 23
_KNOWN_WORDS = 1 << 18


@lru_cache(maxsize=1)
def word_patterns() -> tuple[str, str]:
    """``WORD_PATTERN`` with its three classes written out: for texts of two-byte characters, and for all texts.

    Libraries follow different versions of Unicode, so the tokenizer library
    itself says which characters belong to a class.  Python's regular
    expressions look two-byte characters up in a bitmap and test all others
    range by range, hence the first pattern.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([i]): i for i in range(256)}
    short, full = {}, {}
    for name, pattern in (("letters", r"\p{L}+"), ("numbers", r"\p{N}+"), ("spaces", r"\s+")):
        matched = tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=single, special_tokens={}).encode_ordinary(every)
        codes = np.frombuffer(bytes(matched).decode().encode("utf-32-le"), np.uint32)
        new = np.flatnonzero(np.append(True, np.diff(codes) != 1))
        ranges = list(zip(codes[new].tolist(), codes[np.append(new[1:], len(codes)) - 1].tolist()))
        text = lambda some: "".join(f"{re.escape(chr(a))}-{re.escape(chr(b))}" for a, b in some)
        short[name], full[name] = text(r for r in ranges if r[1] < 1 << 16), text(ranges)
    return WORD_PATTERN.format(**short), WORD_PATTERN.format(**full)


class Vocabulary:
    """Ranks of byte strings, and of the pairs of tokens that join to one."""

    def __init__(self, file: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file.splitlines()) if a}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        # Stands for no token and no rank: above all ranks, and no pair has it.
        self.none = max(self.tokens) + 1
        pairs = []
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append((self._key(left, right), rank, max(left, right)))
        pairs.sort()
        self._pairs, joined, parts = np.array([*pairs, (1 << 62, self.none, 0)], np.int64).T.copy()
        self._joined = joined.astype(np.int32)
        # Tokens that may join to a lower rank than their own.
        self._hasty = set(parts[self._joined < parts].tolist())
        self._of_byte = np.array([self.ranks[bytes([i])] for i in range(256)], np.int32)

    def _key(self, left, right):
        return left * np.int64(self.none + 1) + right

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank that each pair of tokens joins to."""
        keys = self._key(left, right)
        at = np.searchsorted(self._pairs, keys)
        return np.where(self._pairs[at] == keys, self._joined[at], np.int32(self.none))

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as packed 32-bit integers.  A word that is a token is that token."""
        whole = [self.ranks.get(w) for w in words]
        merged = iter(self._replay([w for w, rank in zip(words, whole) if rank is None]))
        return [next(merged) if rank is None else rank.to_bytes(4, "little") for rank in whole]

    def _replay(self, words: list[bytes]) -> list[bytes]:
        """Every merge in rank order over all words at once.

        A word's tokens lie in a linked list, with an empty place after each
        word.  ``index`` has the places where a pair of each rank begins; a
        place whose pair has changed since is passed over.
        """
        if not words:
            return []
        data = np.frombuffer(b"\0".join([*words, b""]), np.uint8)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        token = self._of_byte[data]
        token[ends] = self.none
        after, before = np.arange(1, len(data) + 1, dtype=np.int32), np.arange(-1, len(data) - 1, dtype=np.int32)
        pair = np.append(self._rank_of(token[:-1], token[1:]), np.int32(self.none))
        index, queue = {}, []

        def note(places: np.ndarray) -> None:
            ranks = pair[places]
            order = np.argsort(ranks, kind="stable")
            ranks, places = ranks[order], places[order]
            starts = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1])).tolist()
            for rank, a, b in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
                if rank == self.none:
                    break
                if rank not in index:
                    index[rank] = []
                    heappush(queue, rank)
                index[rank].append(places[a:b])

        note(np.arange(len(data), dtype=np.int32))
        while queue:
            rank = heappop(queue)
            places = np.concatenate(index.pop(rank))
            places = np.sort(places[pair[places] == rank])
            if not len(places):
                continue
            places = places[np.append(True, places[1:] != places[:-1])]
            left = _every_second(places, after)
            if rank in self._hasty:
                left, late = self._until_lower(rank, places, left, token, after, before, ends)
                if len(late):
                    index[rank] = [late]
                    heappush(queue, rank)
            right = after[left]
            next_ = after[right]
            token[left], token[right], pair[right] = rank, self.none, self.none
            after[left], before[next_] = next_, left
            previous = before[left]
            pair[left] = self._rank_of(token[left], token[next_])
            pair[previous] = self._rank_of(token[previous], token[left])
            note(np.concatenate([left, previous]))
        kept = token != self.none
        packed = token[kept].astype("<u4").tobytes()
        stops = (np.cumsum(kept)[ends] * 4).tolist()
        return [packed[a:b] for a, b in zip([0, *stops[:-1]], stops)]

    def _until_lower(self, rank, places, left, token, after, before, ends) -> tuple[np.ndarray, np.ndarray]:
        """Merges to do now, and places to look at again later.

        Where a merge brings a pair of lower rank into a word, that pair goes
        before the word's further merges of this rank.
        """
        previous = token[before[left]]
        previous[1:][before[left[1:]] == after[left[:-1]]] = rank
        lower = np.minimum(self._rank_of(previous, rank), self._rank_of(rank, token[after[after[left]]])) < rank
        if not lower.any():
            return left, left[:0]
        words, first = np.unique(np.searchsorted(ends, left[lower]), return_index=True)
        last = np.full(len(ends), len(token))
        last[words] = left[lower][first]
        due = lambda at: at <= last[np.searchsorted(ends, at)]
        return left[due(left)], places[~due(places)]


def _every_second(places: np.ndarray, after: np.ndarray) -> np.ndarray:
    """``places`` without those whose first token the merge before them takes."""
    tied = np.append(False, after[places[:-1]] == places[1:])
    if not tied.any():
        return places
    at = np.arange(len(places))
    return places[(at - np.maximum.accumulate(np.where(tied, 0, at))) % 2 == 0]


@lru_cache(maxsize=2)
def _vocabulary(file: bytes) -> Vocabulary:
    return Vocabulary(file)


def _pieces(data: bytes, patterns: list[re.Pattern]) -> Iterator[list[str]]:
    """The words of a text, some megabytes at a time.

    No word goes on from another character to white space, so a text can be
    cut there.
    """
    text, border, start = data.decode("utf-8", "replace"), re.compile(r"\S\s"), 0
    words = patterns[int(np.frombuffer(data, np.uint8).max(initial=0) >= 0xF0)]
    while start < len(text):
        cut = border.search(text, start + _PIECE)
        end = cut.start() + 1 if cut else len(text)
        yield words.findall(text[start:end])
        start = end


class _Encoder:
    """Encodes the texts of one partition; words met before are not merged again."""

    def __init__(self, vocabulary: Vocabulary, patterns: list[re.Pattern]):
        self.vocabulary, self.patterns = vocabulary, patterns
        self._forget()

    def _forget(self) -> None:
        # A word gets the next number when it is first looked up.
        self.numbers, self.ids = defaultdict(count().__next__), []

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Packed ids of each text, given as bytes."""
        waiting, size = [], 0
        for n, text in enumerate(texts):
            words, text = array("I"), text.as_py() or b""
            for pieces in _pieces(text, self.patterns):
                words.extend(map(self.numbers.__getitem__, pieces))
            waiting.append(words)
            size += len(text)
            if size > _SLICE or n == len(texts) - 1:
                new = [w.encode() for w in islice(self.numbers, len(self.ids), None)]
                self.ids += self.vocabulary.encode_words(new)
                for words in waiting:
                    yield b"".join(map(self.ids.__getitem__, words))
                waiting, size = [], 0
                if len(self.ids) > _KNOWN_WORDS:
                    self._forget()


def _in_parts(results: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Lists of result rows of some megabytes each."""
    rows, size = [], 0
    for row in results:
        rows.append(row)
        size += sum(len(x) for x in row if x is not None)
        if size > _PIECE:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


def _batches(ids: pa.Array, results: Iterator[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Record batches of ``ids`` beside binary results."""
    done = 0
    for rows in _in_parts(results):
        columns = [pa.array(c, pa.binary()) for c in zip(*rows)]
        yield pa.RecordBatch.from_arrays([ids.slice(done, len(rows)), *columns], names)
        done += len(rows)


def encode_texts(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id`` and ``ids``, the token ids of its whole text.

    ``ids`` is packed: little-endian integers of 32 bits, one after the other.
    ``vocabulary_file`` has a byte string in base 64 and its rank on each line
    and is read by Spark's driver alone.  Names of special tokens are ordinary
    text.  Null and empty texts have no ids; bytes that are not UTF-8 count
    as the replacement character.
    """
    file, sources = _shared(docs.sparkSession, vocabulary_file), word_patterns()

    def encode(batches):
        encoder = _Encoder(_vocabulary(file.value), [re.compile(p) for p in sources])
        for batch in batches:
            yield from _batches(batch.column(0), ((ids,) for ids in encoder.encode(batch.column(1))), ["id", "ids"])

    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").cast("binary").alias("text"))
    return rows.mapInArrow(encode, "id long, ids binary")


def decode_ids(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """``id, ids, text`` for the result of ``encode_texts``; the text is given as bytes.

    Ids of which some are not in the vocabulary stop the job; null ids have a null text.
    """
    file = _shared(encoded.sparkSession, vocabulary_file)

    def decode(batches):
        token = _vocabulary(file.value).tokens.__getitem__
        text = lambda ids: None if ids is None else b"".join(map(token, np.frombuffer(ids, "<u4").tolist()))
        for batch in batches:
            packed = (x.as_py() for x in batch.column(1))
            yield from _batches(batch.column(0), ((ids, text(ids)) for ids in packed), ["id", "ids", "text"])

    return encoded.select("id", "ids").mapInArrow(decode, "id long, ids binary, text binary")


def _shared(spark: SparkSession, path: str) -> Broadcast:
    """A vocabulary file, some hundred kilobytes, sent to every executor."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def document_tokens(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Number and digest of the token ids of every document, and a digest of what they decode to.

    Without ``vocabulary_file`` the vocabulary is taken from the folder that
    TOKENIZER_DIR names.
    """
    file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    decoded = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), file), file)
    return decoded.select(
        F.col("id").alias("doc_id"), F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )
