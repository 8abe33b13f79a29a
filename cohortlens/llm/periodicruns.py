"""Stretches of a text that repeat the same few words over and over.

The dictionary of basic factors names every stretch of 1, 2, 4, 8, ... words:
equal stretches get equal names, each made from the names of its two halves.
Where a stretch next occurs at most its own length further on, and again at
the same distance, its occurrences form an arithmetic progression, and the
distance is proposed as a period.  Names also tell how far two places agree,
in as many steps as there are lengths, so each proposal is extended to the
whole run at once; equal results are one run.

A period that is proposed is the smallest of its run: with a smaller one the
stretch would have occurred earlier.  Stretches that occur once are left out of
all longer lengths, so ordinary text is done after a few of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlens.llm.textarrays import Words, joined_words, slices, text_buffers, words_of

LEAST_LENGTH = 6
LEAST_REPEATS = 4

RESULT = "id long, n_words long, runs array<struct<start:long,length:long,period:long>>, text string"


@dataclass
class Factors:
    """Names of the stretches of 1, 2, 4, ... words, and where each next occurs.

    ``names[k][i]`` names the 2**k words from word i on; one that occurs once
    has a negative name of its own.  ``gaps[k][i]`` is the distance to its
    next occurrence, 0 if there is none.
    """

    names: list[np.ndarray]
    gaps: list[np.ndarray]


def basic_factors(symbols: np.ndarray) -> Factors:
    """The dictionary of a sequence of numbers."""
    n, out = len(symbols), Factors([], [])
    at, keys, size = np.arange(n), symbols, 1
    alone = -1 - np.arange(n + 1, dtype=np.int64)
    while len(at):
        order = np.argsort(keys, kind="stable")
        at, keys = at[order], keys[order]
        same = np.append(keys[1:] == keys[:-1], False)
        group = np.cumsum(np.append(0, ~same[:-1]))
        shared = same | np.append(False, same[:-1])
        names, gaps = alone.copy(), np.zeros(n + 1, np.int64)
        names[at[shared]] = group[shared]
        gaps[at[same]] = at[1:][same[:-1]] - at[:-1][same[:-1]]
        out.names.append(names)
        out.gaps.append(gaps)
        at = np.sort(at[shared])
        at = at[at + size < n]
        at = at[names[at + size] >= 0]
        keys = names[at] * (n + 1) + names[at + size]
        size *= 2
    return out


def periodic_runs(symbols: np.ndarray, repeats: int = LEAST_REPEATS, length: int = LEAST_LENGTH) -> np.ndarray:
    """Start, length and smallest period of each maximal run, by start, then period.

    A run lasts ``length`` symbols and ``repeats`` periods at least, three or more.
    """
    n, factors = len(symbols), basic_factors(symbols)
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for k, gaps in enumerate(factors.gaps):
        # Shorter periods were proposed by shorter stretches.
        at = np.flatnonzero((gaps > (1 << k) // 2) & (gaps <= 1 << k))
        at = at[gaps[at + gaps[at]] == gaps[at]]
        new = np.append(True, (at[1:] != at[:-1] + 1) | (gaps[at[1:]] != gaps[at[:-1]]))[:len(at)]
        places.append(at[new])
        periods.append(gaps[at[new]])
    start, period = np.concatenate(places), np.concatenate(periods)
    end = start + period
    for k in range(len(factors.names) - 1, -1, -1):
        names, size = factors.names[k], 1 << k
        end += size * (names[np.minimum(end, n)] == names[np.minimum(end - period, n)])
    for k in range(len(factors.names) - 1, -1, -1):
        names, size = factors.names[k], 1 << k
        back = np.maximum(start - size, 0)
        start -= size * ((start >= size) & (names[back] == names[back + period]))
    runs = np.unique(np.stack([start, period, end - start], axis=1), axis=0)
    return runs[runs[:, 2] >= np.maximum(length, repeats * runs[:, 1])][:, [0, 2, 1]]


def _runs_of(words: Words, repeats: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of all texts, and the text of each.  Words of different texts are different symbols."""
    order = np.lexsort((words.hashes, words.rows))
    h, r = words.hashes[order], words.rows[order]
    symbols = np.empty(len(order), np.int64)
    symbols[order] = np.cumsum(np.append(0, (h[1:] != h[:-1]) | (r[1:] != r[:-1])))[:len(order)]
    runs = periodic_runs(symbols, repeats, length)
    return runs, words.rows[runs[:, 0]]


def collapse_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repeats: int = LEAST_REPEATS, length: int = LEAST_LENGTH
) -> DataFrame:
    """One row per document: ``id, n_words, runs, text`` with every periodic run cut to its first period.

    A run is a stretch of words in which every word equals the one ``period``
    words before, for the smallest such period; it lasts ``repeats`` periods
    and ``length`` words at least and no neighbouring word would go on with it.
    ``runs`` has start (from 0), length and period in words, by start, then
    period.  Runs may overlap; a word stays out of ``text`` if any of them has
    it after its first period.  The words that stay are joined by one space.

    Null and empty texts have no runs and an empty text.  Repeated rows and
    rows without an id are treated like others.  Two different words count as
    equal with a chance of 2**-64.
    """
    def collapse(batches):
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            for a, b in slices(offsets):
                words = words_of(data[offsets[a]:offsets[b]], offsets[a:b + 1])
                firsts = words.first_of_row()
                runs, rows = _runs_of(words, repeats, length)
                start, size, period = runs.T
                cover = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(cover, start + period, 1)
                np.add.at(cover, start + size, -1)
                columns = [start - firsts[rows], size, period]
                found = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
                ends = np.searchsorted(rows, np.arange(b - a + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.array(np.diff(firsts)), pa.ListArray.from_arrays(ends, found),
                     joined_words(words, np.cumsum(cover)[:-1] == 0)],
                    ["id", "n_words", "runs", "text"])

    rows = docs.select(docs[id_col].cast("long"), docs[text_col].cast("string"))
    return rows.mapInArrow(collapse, RESULT)
