"""Licence notices in texts, found by a trained paragraph classifier.

A logistic regression over sparse word n-grams gives each line, and overlapping
word windows of several widths over each paragraph, a licence family or none.
So wrapped notices and notices inside long lines are found as well.  It is trained on the notices below: whole, cut and
with words left out or put between, against ordinary sentences that share
their words.  Another class learns from notices with made-up names.  A
predicted family counts once the text also holds enough of one of the family's
notices, with the licence's name in one piece; otherwise the licence is
``unknown``.
"""

from __future__ import annotations

import re
from bisect import bisect, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.textarrays import slices, text_buffers, windows, words_of
from cohortlens.sources.tables import read_table

# Common notices by family.  A licence's name is in braces: a text that lacks it names another licence.
NOTICES = {
    "Apache": (
        "Licensed under the {Apache License, Version 2.0}",
        "Licensed under the {Apache License, Version 2.0} (the License); you may not use this file except in compliance with the License",
        "This project is released under the {Apache 2.0} license",
    ),
    "MIT": (
        "Released under the {MIT License}",
        "This project is licensed under the terms of the {MIT license}",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "ISC": (
        "Licensed under the {ISC License}",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ),
    "GPL": (
        "This work is licensed under the {GNU General Public License}, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the {GNU General Public License} as published by the Free Software Foundation",
        "Released under the {GPL} v2 or later",
    ),
    "AGPL": (
        "This work is licensed under the {GNU Affero General Public License}, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the {GNU Affero General Public License} as published by the Free Software Foundation",
        "Released under the {AGPL} v3 or later",
    ),
    "LGPL": (
        "Licensed under the {GNU Lesser General Public License}, version 2.1",
        "This library is free software; you can redistribute it under the terms of the {GNU Lesser General Public License}",
    ),
    "BSD": (
        "Licensed under the {BSD 3-Clause License}",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a {BSD-style} license",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. 2.0",
        "Licensed under the {Mozilla Public License}, version 2.0",
    ),
    "Boost": (
        "Distributed under the {Boost Software License}, Version 1.0",
        "Licensed under the {Boost Software License}",
    ),
    "Eclipse": (
        "This program and the accompanying materials are made available under the terms of the {Eclipse Public License} 2.0",
        "Licensed under the {Eclipse Public License}, version 2.0",
    ),
    "CC BY": (
        "Licensed under {CC BY 4.0}",
        "This work is licensed under a {Creative Commons Attribution 4.0} International License",
    ),
    "CC BY-SA": (
        "Licensed under {CC BY-SA 4.0}",
        "This work is licensed under a {Creative Commons Attribution-ShareAlike 4.0} International License",
    ),
    "CC BY-NC": (
        "Licensed under {CC BY-NC 4.0}",
        "This work is licensed under a {Creative Commons Attribution-NonCommercial 4.0} International License",
    ),
    "CC BY-NC-SA": (
        "Licensed under {CC BY-NC-SA 4.0}",
        "This work is licensed under a {Creative Commons Attribution-NonCommercial-ShareAlike 4.0} International License",
    ),
    "CC BY-NC-ND": (
        "Licensed under {CC BY-NC-ND 4.0}",
        "This work is licensed under a {Creative Commons Attribution-NonCommercial-NoDerivatives 4.0} International License",
    ),
    "CC BY-ND": (
        "Licensed under {CC BY-ND 4.0}",
        "This work is licensed under a {Creative Commons Attribution-NoDerivatives 4.0} International License",
    ),
    "Public domain": (
        "This work is dedicated to the public domain under {CC0 1.0}",
        "This is free and unencumbered software released into the public domain",
    ),
    "Reserved": (
        "All rights reserved. No part of this publication may be reproduced without prior written permission",
        "Copyright. All rights reserved",
    ),
}

# Sentences with words of the notices that grant nothing.
ORDINARY = (
    "the driver must renew the license every ten years",
    "she asked for permission to use the file",
    "the public version of the work was released in may",
    "this program is on air and you can listen free of charge",
    "the general foundation of the source is a matter of terms",
    "members of the public may not use this part without a copy of the form",
    "conditions are met in the following forms with or without modification",
    "he studied software at mit and published two papers",
    "version 2.0 of the report is under review",
    "the apache helicopter and the gnu are in the international news",
    "creative people in common rooms",
    "the right to reproduce a text is reserved to its author by law",
)

UNKNOWN = "unknown"
MIN_PROBABILITY = 0.5
MIN_OVERLAP = 0.6
WIDTHS = (8, 16, 32, 64)  # a notice of up to half a width lies whole in one of its windows
SCHEMA = "id long, paragraph int, family string, probability double, overlap double, text string"

_SPACED = np.arange(256, dtype=np.uint8)
_SPACED[[c for c in range(128) if not chr(c).isalnum()]] = 0x20


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of single words and word pairs, the text of each, and the words of each text."""
    words = words_of(_SPACED[data], offsets, lower=True)
    at, pairs = windows(words, 2)
    rows = np.concatenate([words.rows, words.rows[at]])
    return np.concatenate([words.hashes, pairs]), rows, np.bincount(words.rows, minlength=len(offsets) - 1)


_NAME = re.compile(r"\{([^}]*)\}")


def _plain(text: str) -> str:
    """Words in lower case, each between spaces; versions count as equal."""
    return f" {' '.join(re.sub(r'[0-9]+', '0', w) for w in re.findall(r'[^\W_]+', text.lower()))} "


def _hashed(texts: list[str]) -> list[np.ndarray]:
    h, rows, _ = _ngrams(*text_buffers(pa.array(texts, pa.string())))
    return [np.unique(h[rows == k]) for k in range(len(texts))]


class Classifier:
    """Weights of each known n-gram for no licence, for each family and for unknown licences.

    The last class learns from the same notices with made-up names in place of
    the licences' own.
    """

    def __init__(self, known: dict[str, tuple[str, ...]] = NOTICES, seed: int = 3, copies: int = 40, steps: int = 400) -> None:
        rng = np.random.default_rng(seed)
        self.families = [*known, UNKNOWN]
        self.names = {f: [_plain(m[1]) if (m := _NAME.search(n)) else None for n in notices] for f, notices in known.items()}
        plain = {f: [_NAME.sub(r"\1", n) for n in notices] for f, notices in known.items()}
        named = [n for notices in known.values() for n in notices if _NAME.search(n)]
        invented = [_NAME.sub(f"filler{k} filler{k + 1} License", n) for k, n in enumerate(named)]
        texts, labels = [], []
        for label, notices in enumerate([ORDINARY, *plain.values(), invented]):
            for notice in notices:
                words = re.findall(r"[^\W_]+", notice)
                texts.append(notice)
                labels.append(label)
                for _ in range(copies):
                    own = [w for w in words if rng.random() > 0.08]
                    fill = [f"filler{rng.integers(1000)}" for _ in range(rng.integers(0, len(words)))]
                    texts.append(" ".join(fill[: len(fill) // 2] + own + fill[len(fill) // 2:]))
                    labels.append(label)
            if label == 0:
                everything = [w for n in plain.values() for t in n for w in re.findall(r"[^\W_]+", t)]
                for size in rng.integers(1, 12, copies * 20):
                    texts.append(" ".join([*rng.choice(everything, max(1, size // 3)), *(f"filler{i}" for i in range(size))]))
                    labels.append(0)
        grams = _hashed(texts)
        self.known = np.unique(np.concatenate(_hashed([t for n in plain.values() for t in n] + list(ORDINARY))))
        x = np.zeros((len(texts), len(self.known)), np.float32)
        for k, g in enumerate(grams):
            x[k, np.searchsorted(self.known, g[np.isin(g, self.known)])] = 1
        x /= np.sqrt([[len(g) + 1] for g in grams])
        y = np.eye(len(self.families) + 1, dtype=np.float32)[labels]
        balance = (1 / y.sum(axis=0))[labels][:, None] / y.shape[1]
        self.weights, self.bias = np.zeros((len(self.known), y.shape[1]), np.float32), np.zeros(y.shape[1], np.float32)
        for _ in range(steps):
            error = (self._softmax(x @ self.weights + self.bias) - y) * balance
            self.weights -= 60 * (x.T @ error + 1e-5 * self.weights)
            self.bias -= 5 * error.sum(axis=0)
        self.notices = {f: _hashed(notices) for f, notices in plain.items()}

    @staticmethod
    def _softmax(z: np.ndarray) -> np.ndarray:
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class probabilities of the texts that hold any known n-gram, and their numbers."""
        h, rows, count = _ngrams(data, offsets)
        at = np.searchsorted(self.known, h).clip(max=len(self.known) - 1)
        hit = self.known[at] == h
        pairs = np.unique(np.stack([rows[hit], at[hit]]), axis=1)
        some, first = np.unique(pairs[0], return_index=True)
        if not len(some):
            return np.zeros((0, len(self.families) + 1)), some
        total = np.add.reduceat(self.weights[pairs[1]], first, axis=0)
        return self._softmax(total / np.sqrt(2 * count[some])[:, None] + self.bias), some

    def passages(self, data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray) -> list[tuple]:
        """``start, end, family, probability, overlap`` of notices in paragraphs: lines in a row that hold words."""
        words = words_of(_SPACED[data], offsets, lower=True)
        n = len(words.hashes)
        if not n:
            return []
        line = np.searchsorted(breaks, words.starts, side="right")
        new = np.append(True, (np.diff(line) > 1) | (np.diff(words.rows) > 0))
        words.rows = np.cumsum(new) - 1
        first = np.flatnonzero(new)[words.rows]
        at, h = windows(words, 2)
        pairs = np.zeros(n, np.uint64)
        pairs[at] = h
        grams, place = np.concatenate([words.hashes, h]), np.concatenate([np.arange(n), at])
        known = np.searchsorted(self.known, grams).clip(max=len(self.known) - 1)
        hit = self.known[known] == grams
        known, place, found = known[hit], place[hit], []
        for width, shift in ((w, s) for w in WIDTHS for s in (0, w // 2)):
            window = (np.arange(n) - first + shift) // width + first + words.rows
            codes = np.unique(window[place] * len(self.known) + known)
            some, cuts = np.unique(codes // len(self.known), return_index=True)
            if not len(some):
                continue
            a, b = (np.searchsorted(window, some, side=s) for s in ("left", "right"))
            total = np.add.reduceat(self.weights[codes % len(self.known)], cuts, axis=0)
            chance = self._softmax(total / np.sqrt(2 * (b - a))[:, None] + self.bias)
            for k in np.flatnonzero(1 - chance[:, 0] >= MIN_PROBABILITY):
                own = np.concatenate([words.hashes[a[k]:b[k]], pairs[a[k]:b[k] - 1]])
                text = data[words.starts[a[k]]:words.ends[b[k] - 1]].tobytes().decode("utf-8", "replace")
                family, share, best = self.confirmed(chance[k], own, text)
                if family == UNKNOWN:
                    continue
                inside = np.flatnonzero(np.isin(pairs[a[k]:b[k] - 1], self.notices[family][best]))
                if share >= MIN_OVERLAP and len(inside):
                    start, end = words.starts[a[k] + inside[0]], words.ends[a[k] + inside[-1] + 1]
                    found.append((int(start), int(end), family, float(1 - chance[k, 0]), share))
        return found

    def confirmed(self, chance: np.ndarray, own: np.ndarray, text: str) -> tuple[str, float, int]:
        """The family whose notice confirms the prediction, the share of that notice in the text, and its number.

        The likeliest families are compared in turn.  ``own`` are the n-grams
        of ``text``, which must also hold the licence's name as a whole.
        """
        words, most = _plain(text), 0.0
        for k in np.argsort(-chance[1:-1])[:3]:
            family = self.families[k]
            shares = sorted(((float(np.isin(x, own).mean()), i) for i, x in enumerate(self.notices[family])), reverse=True)
            for share, i in shares:
                most = max(most, share)
                if share >= MIN_OVERLAP and (self.names[family][i] is None or self.names[family][i] in words):
                    return family, share, i
        return UNKNOWN, most, 0


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per licence notice: ``id, paragraph, family, probability, overlap, text``.

    ``paragraph`` is the number of the notice's first line in its document,
    from 0; ``text`` is the line, or the notice where it is wrapped or inside a
    long line.  ``family`` is
    ``unknown`` where the words speak of a licence but no notice of the
    predicted family is in the line.  Null and empty texts hold none; repeated
    rows are reported each time, and a null id stays null.
    """
    model = Classifier()

    def scan(batches):
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            for a, b in slices(offsets):
                part, own = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                breaks = np.union1d(np.flatnonzero(part == 0x0A) + 1, own)
                chance, lines = model.probabilities(part, breaks)
                found, ranked = [], [(1, -p[4], p[1] - p[0], p) for p in model.passages(part, own, breaks)]
                for k in np.flatnonzero(1 - chance[:, 0] >= MIN_PROBABILITY):
                    start, end = breaks[lines[k]], breaks[lines[k] + 1]
                    text = part[start:end].tobytes().decode("utf-8").strip()
                    family, share, _ = model.confirmed(chance[k], _hashed([text])[0], text)
                    sure = family != UNKNOWN
                    ranked.append((0 if sure and len(text.split()) <= WIDTHS[-1] else 2, -share, int(end - start), (
                        int(start), int(end), family, float(1 - chance[k, 0]), share)))
                taken: list = []  # spans that do not overlap, whole short lines first
                for *_, notice in sorted(ranked):
                    k = bisect(taken, notice)
                    if (k == 0 or taken[k - 1][1] <= notice[0]) and (k == len(taken) or notice[1] <= taken[k][0]):
                        insort(taken, notice)
                for start, end, family, probability, share in taken:
                    row = int(np.searchsorted(own, start, side="right")) - 1
                    line = np.searchsorted(breaks, start, side="right") - 1 - np.searchsorted(breaks, own[row])
                    text = part[start:end].tobytes().decode("utf-8").strip()
                    found.append((batch.column(0)[a + row].as_py(), int(line), family, probability, share, text))
                if found:
                    kinds = (pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.float64(), pa.string())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*found), kinds)], [f.split()[0] for f in SCHEMA.split(", ")])

    return docs.select(docs[id_col].cast("long"), docs[text_col].cast("string")).mapInArrow(scan, SCHEMA)


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All licence notices in the corpus."""
    return find_licences(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
