from __future__ import annotations

import re
from collections import Counter

from cohortlens.llm import licences
from cohortlens.llm.licences import NOTICES, Classifier, find_licences, licence_notices


def test_families_unknown_and_ordinary_text(spark):
    lines = [
        "Some words first.", "This file is licensed under the Apache License, Version 2.0.", "",
        "released under the mit license", "He got his driving license in May and lost it in June.",
        "Licensed under the terms of the Example Corporation License, version 7",
    ]
    rows = [(1, "\n".join(lines), "x"), (2, None, "x"), (3, "", "x"), (4, "license " * 20000, "x"), (None, lines[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, family string")
    got = {(r.id, r.paragraph): r.family for r in find_licences(docs).collect()}
    assert got[(1, 1)] == "Apache" and got[(1, 3)] == "MIT" and got[(None, 0)] == "MIT"
    assert got.get((1, 5), "unknown") == "unknown" and (1, 0) not in got and (1, 4) not in got
    assert find_licences(docs.limit(0)).collect() == []


def test_wrapped_headers_and_a_notice_inside_a_long_line(spark):
    gpl = """/*
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */"""
    bsd = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions
# are met:"""
    long = "the river ran past old stone houses " * 300
    rows = [(1, gpl), (2, "x = 1\n\n" + bsd), (3, long + "Released under the MIT License " + long)]
    got = find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.id, r.paragraph, r.family) for r in got if r.family != "unknown"} == {(1, 1, "GPL"), (2, 2, "BSD"), (3, 0, "MIT")}


def test_finds_every_notice_of_the_corpus(spark, mid_dir):
    kinds = {"Apache License": "Apache", "MIT License": "MIT", "GNU General": "GPL", "CC BY-NC": "CC BY-NC", "ights reserved": "Reserved"}
    want = Counter()
    for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect():
        for line in r.text.split("\n"):
            for words, family in kinds.items():
                if re.search(words, line):
                    want[(r.doc_id, family)] += 1
    assert Counter((r.doc_id, r.family) for r in licence_notices(spark, mid_dir).collect()) == want


VARIANTS = {
    "AGPL": "This file is part of Example. It is licensed under the GNU Affero General Public License, version 3 or later.",
    "CC BY-NC-ND": "Text and pictures are licensed under CC BY-NC-ND 3.0.",
    "CC BY-NC-SA": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose is hereby granted",
    "Boost": "Distributed under the Boost Software License, Version 1.0. (See the accompanying file)",
    "Eclipse": "Licensed under the Eclipse Public License, version 1.0",
    "LGPL": "licensed under the GNU Lesser General Public License, version 3",
}


def test_names_related_licences_apart(spark):
    texts = {**VARIANTS, **{f"{f} {i}": n.replace("{", "").replace("}", "") for f, notices in NOTICES.items() for i, n in enumerate(notices)}}
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    got = {r.id: r.family for r in find_licences(docs).collect()}
    assert {name: got.get(i) for i, name in enumerate(texts)} == {name: name if name in VARIANTS else name[:-2] for name in texts}


def test_a_family_left_out_of_training_is_unknown():
    """No notice is taken for another family's, and those with a name are seen to be licences."""
    for family, notices in NOTICES.items():
        model = Classifier({f: n for f, n in NOTICES.items() if f != family}, steps=200)
        for notice in notices:
            text = notice.replace("{", "").replace("}", "")
            chance, _ = model.probabilities(*licences.text_buffers(licences.pa.array([text])))
            found = [model.confirmed(c, licences._hashed([text])[0], text)[0] for c in chance]
            assert set(found) <= {"unknown"}, (text, found)
            if "{" in notice:
                assert 1 - chance[0, 0] >= licences.MIN_PROBABILITY, text
