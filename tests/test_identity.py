"""Spellings of one municipality, and linked groups, against plain searches.  All names are made up."""

import random
import re
import unicodedata

from cohortlens.operators.components import linked_groups
from cohortlens.plans.identity_jobs import identify, municipality_identity
from cohortlens.schema import PLACE_KEY, SUBMISSION_ORDER
from cohortlens.sources.facts import stored_facts


def plain(text):
    bare = "".join(c for c in unicodedata.normalize("NFD", text.lower()) if unicodedata.category(c)[0] != "M")
    return re.sub(r"[\W_]", "", bare)


def plain_identity(rows):
    """The same ids by comparing all spellings of a region."""
    first = {}
    for *key, when, book, row in rows:
        if None not in key:
            first[tuple(key)] = min(first.get(tuple(key), (when, book, row)), (when, book, row))
    names = {k: (plain(k[0]), plain(k[1]), {n for n in map(plain, k[2].split(" / ")) if n}) for k in first}
    group, out = {k: k for k in first}, {}
    root = lambda k: k if group[k] == k else root(group[k])
    regions = {}
    for k, (c, r, s) in names.items():
        regions.setdefault((c, r), []).append((k, s))
    for members in regions.values():
        for a, s in members:
            for b, t in members:
                if s and s <= t and root(a) != root(b):
                    group[root(a)] = root(b)
    for k in first:
        same = [j for j in first if names[j][:2] == names[k][:2] and root(j) == root(k)]
        out[k] = ("|".join(min(same, key=first.get)), len(same))
    return out


def test_chains_of_spellings_are_one_municipality(spark):
    names = ["Grand Lac", "GRAND-LAC", "Grand Lac / Big Lake", "Big Lake", "Big Lake / Gros Lac", "Gros Làc", "Érable", "erable ", " / ", "--", "Big", "Lake / Big", "Lake"]
    rows = [("US", "Ohio", n, i, f"w{i % 4}", i) for i, n in enumerate(names)] + [("us ", "OHIO", "grand lac", 5, "a", 9), ("US", "Texas", "Big Lake", 0, "a", 1), ("US", None, "Big", 0, "a", 2)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "country string, state_province string, municipality string, file_modified_at long, workbook string, sheet_row long")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in identify(table).collect()}
    assert got == plain_identity(rows)
    assert got["US", "Ohio", "Gros Làc"] == got["US", "Ohio", "Grand Lac"] == ("US|Ohio|Grand Lac", 7)


def test_stored_rows_match_comparing_all_spellings(spark, odd_dir):
    rows = stored_facts(spark, odd_dir, with_lineage=True).select(*PLACE_KEY, *SUBMISSION_ORDER).collect()
    got = {tuple(r)[:3]: tuple(r)[3:] for r in municipality_identity(spark, odd_dir).collect()}
    assert got == plain_identity(map(tuple, rows))


def test_long_chain_is_one_group(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1001, 1000), (5000, 5000)]
    got = {r.node: r.member for r in linked_groups(spark.createDataFrame(links, "x long, y long")).collect()}
    assert len(got) == 303 and len({got[i] for i in range(301)}) == 1 and got[1000] == got[1001] != got[0]
