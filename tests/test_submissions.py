"""Workbook files, mended spellings, revisions and coordinate proposals on
small inputs.  All workbooks, places and amounts are made up for the tests."""

import datetime
import io
import zipfile

import pytest
from tables import raw_frame, raw_record

from cohortlens.operators.spelling import similar_names
from cohortlens.plans.geo_jobs import nearest_places
from cohortlens.plans.submission_jobs import mend_spellings, revisions
from cohortlens.schema import CONTRACT_COLUMNS
from cohortlens.sources import gazetteer
from cohortlens.sources.ingest import type_fact_rows
from cohortlens.sources.workbooks import accepted_rows, check_workbooks, decode_workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
DAY = datetime.datetime(2025, 1, 1)


def workbook(rows: dict[int, dict[str, str]], names=CONTRACT_COLUMNS, sheet: str = "Combined") -> bytes:
    """Bytes of a workbook with ``names`` in row 1; a cell is text, or XML that starts with '<'."""
    def cells(values):
        return "".join(
            v if v.startswith("<") else f'<c r="{chr(65 + i)}{{n}}" t="inlineStr"><is><t>{v}</t></is></c>'
            for i, v in values
        )

    xml = "<row r='1'>" + cells(enumerate(names)).replace("{n}", "1") + "</row>"
    for n, row in rows.items():
        body = []
        for i, name in enumerate(names):
            if name in row:
                v = row[name]
                body.append((i, v.replace("<c", f'<c r="{chr(65 + i)}{n}"', 1) if v.startswith("<") else v))
        xml += f"<row r='{n}'>" + cells(body).replace("{n}", str(n)) + "</row>"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} xmlns:r="{rel}"><sheets><sheet name="{sheet}" sheetId="1" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {NS}><sheetData>{xml}</sheetData></worksheet>")
    return out.getvalue()


def test_workbook_files_are_checked_and_read(spark):
    number, error = "<c><v>{}</v></c>", '<c t="e"><v>#VALUE!</v></c>'
    good = {
        2: {"country": " US ", "population": number.format("1.5E3"), "capex_local": "n/a"},
        4: {"country": "US", "population": error, "capex_per_capita": '<c t="str"><f>A1</f><v>2.5</v></c>'},
        5: {"country": "US", "notes": "  "},
        6: {"notes": "<c/>"},
    }
    books = {
        "good": workbook(good),
        "empty": workbook({}),
        "fraction": workbook({2: {"fiscal_year": number.format("2024.5")}, 3: {}}),
        "renamed": workbook({2: {"country": "US"}}, ["Tier" if c == "tier" else c for c in CONTRACT_COLUMNS if c != "notes"]),
        "other_sheet": workbook(good, sheet="combined"),
        "cut": workbook(good)[:300],
        "nothing": None,
    }
    files = spark.createDataFrame([(k, DAY, v) for k, v in books.items()], "workbook string, file_modified_at timestamp, content binary")
    decoded = decode_workbooks(files)
    checked = check_workbooks(decoded)
    report = {r.workbook: (r.n_rows, r.n_rejected_rows, r.missing_columns, r.reason) for r in checked.collect()}
    assert report == {
        "good": (4, 2, [], None),
        "empty": (0, 0, [], None),
        "fraction": (1, 1, [], "not a whole number in row 2: fiscal_year"),
        "renamed": (1, 0, ["tier", "notes"], "missing contract columns: tier, notes"),
        "other_sheet": (None, None, None, "no sheet named Combined"),
        "cut": (None, None, None, "not a readable workbook"),
        "nothing": (None, None, None, "not a readable workbook"),
    }
    rows = accepted_rows(decoded, checked).orderBy("sheet_row").collect()
    got = [(r.workbook, r.sheet_row, r.country, r.population, r.capex_local, r.capex_per_capita, r.notes) for r in rows]
    assert got == [
        ("good", 2, " US ", 1500, None, None, None),
        ("good", 3, None, None, None, None, None),
        ("good", 4, "US", None, None, 2.5, None),
        ("good", 5, "US", None, None, None, "  "),
    ]


def test_spellings_are_mended_once(spark):
    def rec(row, country, region, name, tier=None):
        return raw_record(workbook="w", sheet_row=row, country=country, state_province=region, municipality=name, tier=tier)

    raw = raw_frame(spark, [
        rec(2, "us ", "OHIO", "Elm", " leaders"), rec(3, "US", "Ohio", " elm"), rec(4, "US", "Ohio\n", "elm"),
        rec(5, "US", None, "ELM"), rec(6, None, "Ohio", None, "Other"), rec(7, "US", "Ohio", "Oak"), rec(8, "US", "Ohio", "OAK"),
    ])
    codes = spark.createDataFrame([("Ohio", "OH")], "region_name string, abbrev string")
    mended = mend_spellings(type_fact_rows(raw), codes)
    got = {r.sheet_row: (r.country, r.state_province, r.municipality, r.tier, r.repaired_columns) for r in mended.collect()}
    assert got == {
        2: ("US", "Ohio", "elm", "Leaders", ["country", "municipality", "state_province", "tier"]),
        3: ("US", "Ohio", "elm", None, ["municipality"]),
        4: ("US", "Ohio", "elm", None, ["state_province"]),
        5: ("US", None, "ELM", None, []),
        6: (None, "Ohio", None, "Other", []),
        7: ("US", "Ohio", "OAK", None, ["municipality"]),
        8: ("US", "Ohio", "OAK", None, []),
    }
    again = mend_spellings(mended.drop("repaired_columns"), codes)
    assert again.filter("size(repaired_columns) > 0").count() == 0


def test_revisions_name_what_changed(spark):
    def rec(book, row, days, **cells):
        when = DAY + datetime.timedelta(days=days)
        return raw_record(workbook=book, sheet_row=row, file_modified_at=when, country="US", state_province="Ohio",
                          **{"municipality": "Elm", "fiscal_year": "2024"} | cells)

    raw = raw_frame(spark, [
        rec("b", 2, 5, capex_local="30", tier="Leaders"), rec("a", 2, 0, capex_local="10"), rec("a", 2, 0, capex_local="10"),
        rec("a", 9, 0, capex_local="10"), rec("c", 2, 6), rec("c", 3, 6, municipality="Oak"), rec("c", 4, 6, fiscal_year=None),
    ])
    got = revisions(type_fact_rows(raw, ("file_modified_at",))).orderBy("revision").collect()
    assert [(r.revision, r.workbook, r.sheet_row, r.previous_capex_local, r.capex_local, r.capex_change, r.changed_columns) for r in got] == [
        (1, "a", 9, 10, 10, 0, []),
        (2, "b", 2, 10, 30, 20, ["capex_local", "tier"]),
        (3, "c", 2, 30, None, None, ["capex_local", "tier"]),
    ]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_match_brute_force(spark):
    left = ["", "a", "ab", "abcd", "éléa", "elea", "north elm", "nort elms", "south elm", "aaaaaa", "ababab", "xabcdy"]
    right = ["", "b", "abc", "bcda", "elea", "élé", "north elm", "nroth elm", "orth el", "aaaa", "bababa", "abcd", "aaaaaaaaa"]
    a = spark.createDataFrame([(x, "g", x) for x in left], "l string, g string, name string")
    b = spark.createDataFrame([(x, "g", x) for x in right] + [("abcd", "h", "abcd")], "r string, g string, name string")
    for limit in (0, 1, 2, 3):
        got = {(r.l, r.r, r.distance) for r in similar_names(a, b, "name", ["g"], limit).collect()}
        assert got == {(x, y, edits(x, y)) for x in left for y in right if edits(x, y) <= limit}


def test_nearest_place_of_the_region(spark):
    keys = spark.createDataFrame(
        [("US", "Ohio", n, f"US|Ohio|{n}") for n in ("Elmm", "Grand Lac / Big Lake", "Nowhere")],
        "country string, state_province string, municipality string, cache_key string",
    )
    queries = ["elm, Ohio, United States", "Elma, Ohio, United States", "Elmm, Texas, United States", "big lake, OHIO, United States", "Nowhere"]
    places = spark.createDataFrame([(q, 1.0, 2.0, q) for q in queries], "query string, lat double, lon double, display string")
    got = {r.municipality: (r.distance, r["query"], r.lat) for r in nearest_places(keys, places).collect()}
    assert got == {
        "Elmm": (1, "Elma, Ohio, United States", 1.0),
        "Grand Lac / Big Lake": (0, "big lake, OHIO, United States", 1.0),
        "Nowhere": (None, None, None),
    }


def test_stopped_lookup_refresh_is_taken_up(spark, tmp_path, monkeypatch):
    names = [f"Elm {i}" for i in range(40)]
    rows = spark.createDataFrame([("US", "Ohio", n) for n in names], "country string, state_province string, municipality string")
    entry = "lat double, lon double, display string"
    cache = spark.createDataFrame([("US|Ohio|Elm 0", None)], f"cache_key string, coord struct<{entry}>")
    overrides = spark.createDataFrame([("US|Ohio|Elm 1", 5.0, 5.0, "by hand")], f"cache_key string, {entry}")
    places = spark.createDataFrame([(f"{n}, Ohio, United States", 1.0, 2.0, n) for n in names[:30]], f"query string, {entry}")
    table, resolve, done = str(tmp_path / "lookup"), gazetteer.resolve_keys, []

    def stop_at_third(keys, directory):
        if len(done) == 2:
            raise KeyboardInterrupt
        done.append(keys.count())
        return resolve(keys, directory)

    monkeypatch.setattr(gazetteer, "resolve_keys", stop_at_third)
    with pytest.raises(KeyboardInterrupt):
        gazetteer.update_lookup(rows, table, cache, overrides, places, slices=4)
    monkeypatch.setattr(gazetteer, "resolve_keys", lambda keys, d: done.append(keys.count()) or resolve(keys, d))
    found = gazetteer.update_lookup(rows, table, cache, overrides, places, slices=4)
    got = {r.cache_key: r.lat for r in found.collect()}
    assert got == {f"US|Ohio|{n}": None if n == "Elm 0" or i >= 30 else 5.0 if i == 1 else 1.0 for i, n in enumerate(names)}
    assert sum(done) == 38 and done[0] and done[1]
    # In key order within and across files.
    files = [[r.cache_key for r in spark.read.parquet(f).collect()] for f in sorted(found.inputFiles())]
    assert sum(files, []) == sorted(got)
    n = len(done)
    assert gazetteer.update_lookup(rows, table, cache, overrides, places).count() == 40 and len(done) == n
