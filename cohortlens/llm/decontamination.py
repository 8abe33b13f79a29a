"""Benchmark questions that leaked into a corpus, also with other numbers or names.

Texts are turned into templates: numbers, names and units become typed
placeholders and all other words lose case and outer punctuation.  Windows are
joined on the hash of their words and, where they hold enough other words, of
their template.  Windows with equal words always count.  The others count where
the words behind the placeholders are exchanged consistently, one new value for
each old one, along a whole alignment or a long enough run of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.keyfilter import key_bitmap, may_contain
from cohortlens.llm.textarrays import Words, slices, text_buffers, windows, words_of
from cohortlens.sources.tables import read_table

WINDOW = 8
MIN_WORDS = 13
MIN_LITERAL = 5

# Units of measure that may follow a number.
UNITS = (
    "mm cm m km mg g kg t ml l s min h ms hz khz mhz ghz w kw kwh v a c f k b kb mb gb tb usd eur gbp cad % $ € £ °c °f "
    "inch inches foot feet yard yards mile miles ounce ounces pound pounds second seconds minute minutes hour hours day "
    "days week weeks month months year years meter meters metre metres liter liters litre litres gram grams dollar dollars "
    "euro euros cent cents percent degree degrees"
).split()

SCHEMA = "id long, template long, position int, worded boolean, slots array<long>"


def _byte_set(members: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[np.frombuffer(members, np.uint8)] = True
    return out


_OUTER = _byte_set(b".,;:!?\"'()[]{}*#$%&|")
_SENTENCE_END = _byte_set(b".!?:")
_DIGIT, _CAPITAL, _SMALL = _byte_set(b"0123456789"), _byte_set(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _byte_set(b"abcdefghijklmnopqrstuvwxyz")


def _unit_hashes() -> np.ndarray:
    data, offsets = text_buffers(pa.array(UNITS))
    return np.sort(words_of(data, offsets).hashes)


def templates(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words whose hashes are template words, the value behind each placeholder (0: literal), and the words' own hashes."""
    raw = words_of(data, offsets)
    begins, ends = raw.starts.copy(), raw.ends.copy()
    for _ in range(4):
        ends -= _OUTER[data[ends - 1]] & (ends - begins > 1)
        begins += _OUTER[data[np.minimum(begins, len(data) - 1)]] & (ends - begins > 1)
    # Blank the stripped bytes, so that hashing again sees the bare words.
    edge = np.zeros(len(data) + 1, np.int8)
    np.add.at(edge, begins, 1)
    np.add.at(edge, ends, -1)
    bare = np.where(np.cumsum(edge[:-1]) > 0, data, 0x20).astype(np.uint8)
    words = words_of(bare, offsets, lower=True)
    ends_sentence = np.append(True, _SENTENCE_END[data[raw.ends[:-1] - 1]] | (raw.rows[1:] != raw.rows[:-1]))[:len(begins)]
    line_start = np.append(True, data[raw.starts[1:] - 1] == 0x0A)[:len(begins)]
    second = data[np.minimum(begins + 1, len(data) - 1)]
    number = _DIGIT[data[begins]]
    name = _CAPITAL[data[begins]] & _SMALL[second] & (ends - begins > 1) & ~ends_sentence & ~line_start
    units = _unit_hashes()
    is_unit = units[np.searchsorted(units, words.hashes).clip(max=len(units) - 1)] == words.hashes
    unit = is_unit & np.append(False, number[:-1] & (raw.rows[1:] == raw.rows[:-1]))[:len(begins)]
    slots = np.where(number | name | unit, words.hashes | np.uint64(1), np.uint64(0))
    plain = words.hashes
    for k, kind in enumerate((number, name, unit), 1):
        words.hashes = np.where(kind, np.uint64(k * 0x9E3779B97F4A7C15 % (1 << 64)), words.hashes)
    return words, slots, plain


def _template_windows(rows: DataFrame, bitmap: np.ndarray | None) -> DataFrame:
    """Windows of (id, text) rows; with ``bitmap`` only those that may be in it.

    Each window comes with the hash of its words and no slots, and those with
    placeholders and at least ``MIN_LITERAL`` other words (``worded``) also
    with the hash of their template.
    """

    def cut(batches):
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            for a, b in slices(offsets):
                if offsets[a] == offsets[b]:
                    continue
                words, slots, plain = templates(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                at, h = windows(words, WINDOW)
                literal = np.append(0, np.cumsum(slots == 0))
                literals = literal[at + WINDOW] - literal[at]
                worded = literals >= MIN_LITERAL
                open_ = worded & (literals < WINDOW)
                words.hashes = plain
                h = np.concatenate([windows(words, WINDOW)[1], h[open_]])
                n_slots = np.repeat([0, WINDOW], [len(at), open_.sum()])
                at, worded = np.concatenate([at, at[open_]]), np.concatenate([worded, worded[open_]])
                if bitmap is not None:
                    wanted = may_contain(bitmap, h)
                    at, h, worded, n_slots = at[wanted], h[wanted], worded[wanted], n_slots[wanted]
                rows_at = words.rows[at]
                values = slots[at[n_slots > 0][:, None] + np.arange(WINDOW)].view(np.int64).reshape(-1)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[a:b].take(pa.array(rows_at)),
                    pa.array(h.view(np.int64)),
                    pa.array((at - words.first_of_row()[rows_at]).astype(np.int32)),
                    pa.array(worded),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_slots)).astype(np.int32)), pa.array(values)),
                ], ["id", "template", "position", "worded", "slots"])

    return rows.mapInArrow(cut, SCHEMA)


def consistent_runs(windows: list | None, enough: int) -> list[int] | None:
    """Positions in runs of at least ``enough`` windows that exchange values one for one."""
    if windows is None:
        return None
    windows = sorted(windows, key=lambda w: w["position"])
    seen: dict = {}  # the last window in which a value stood for another, from both sides
    start, places, out = 0, [], set()
    for k, w in enumerate(windows):
        places.append(w["position"])
        sides = [(key, other) for p in w["pairs"] for key, other in (((0, p["item_slots"]), p["slots"]), ((1, p["slots"]), p["item_slots"]))]
        for key, other in sides:
            seen.setdefault(key, {})[other] = k
        for key, other in sides:
            start = max([start, *(at + 1 for value, at in seen[key].items() if value != other)])
        run = set(places[start:])
        if len(run) >= enough:
            out |= run
    return sorted(out)


def find_leaks(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Pairs of a document and a benchmark item it contains.

    Returns ``doc_id, item_id, matched_windows, item_windows, reworded``: how
    many of the item's windows the document holds as they are or consistently
    reworded, and whether only with other numbers, names or units.  A pair
    counts from ``MIN_WORDS`` words in a row, or half the item if that is
    shorter.

    Items of fewer than ``WINDOW`` words, and null or empty texts, match
    nothing; rows with a null id are not searched.  Repeated rows give one
    pair.
    """
    item_rows = items.select(items[item_col].cast("long"), items[item_text_col].cast("string")).filter(F.col(item_col).isNotNull()).distinct()
    item_windows = _template_windows(item_rows, None)
    bitmap = key_bitmap(item_windows, "template")
    doc_rows = docs.select(docs[id_col].cast("long"), docs[text_col].cast("string")).filter(F.col(id_col).isNotNull())
    found = _template_windows(doc_rows, bitmap).drop("worded")
    totals = item_windows.groupBy(F.col("id").alias("item_id")).agg(
        F.countDistinct("position").alias("item_windows"), F.countDistinct(F.when(F.col("worded"), F.col("position"))).alias("worded_windows"))
    wanted = item_windows.select(
        F.col("id").alias("item_id"), "template", F.col("position").alias("item_position"), "worded", F.col("slots").alias("item_slots")
    ).join(totals, "item_id")
    exchanged = F.array_except(F.arrays_zip("item_slots", "slots"), F.array(F.struct(F.lit(0).cast("long").alias("item_slots"), F.lit(0).cast("long").alias("slots"))))
    pair = ["id", "item_id", "item_windows", "worded_windows"]
    aligned = (
        found.join(wanted, "template")
        .select(*pair, (F.col("position") - F.col("item_position")).alias("shift"), F.struct(
            F.col("item_position").alias("position"), "worded", (F.col("item_slots") == F.col("slots")).alias("verbatim"), exchanged.alias("pairs")).alias("window"))
        .groupBy(*pair, "shift")
        .agg(F.collect_set("window").alias("windows"))
        .withColumn("pairs", F.array_distinct(F.flatten("windows.pairs")))
    )
    enough = lambda windows: F.least(F.lit(MIN_WORDS - WINDOW + 1), F.ceil(F.col(windows) / 2)).cast("int")
    distinct = lambda side: F.size(F.array_distinct(F.col(f"pairs.{side}")))
    consistent = (F.size("pairs") == distinct("item_slots")) & (F.size("pairs") == distinct("slots"))
    runs = F.udf(lambda windows, least: consistent_runs(windows, least), "array<int>")(F.when(~consistent, F.col("windows")), enough("worded_windows"))
    counted = F.filter("windows", lambda w: F.col("runs").isNull() | w["verbatim"] | F.array_contains("runs", w["position"]))

    def holds(windows: Column) -> Column:
        """Whether these are enough of all the item's windows, or of those with enough literals."""
        size = lambda kept: F.size(F.array_distinct(F.transform(kept, lambda w: w["position"])))
        worded = size(F.filter(windows, lambda w: w["worded"]))
        return (size(windows) >= enough("item_windows")) | (worded > 0) & (worded >= enough("worded_windows"))

    return (
        aligned.withColumn("runs", runs)
        .select(*pair, F.transform(counted, lambda w: w.dropFields("pairs")).alias("windows"))
        .groupBy(*pair)
        .agg(F.array_distinct(F.flatten(F.collect_set("windows"))).alias("windows"))
        .filter(holds(F.col("windows")))
        .select(
            F.col("id").alias("doc_id"), "item_id", F.size(F.array_distinct("windows.position")).alias("matched_windows"), "item_windows",
            (~holds(F.filter("windows", lambda w: w["verbatim"]))).alias("reworded"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Documents of the corpus that contain benchmark items, with the items."""
    docs = read_table(spark, data_dir, "documents") if docs is None else docs
    return find_leaks(docs, read_table(spark, data_dir, "benchmark"))
