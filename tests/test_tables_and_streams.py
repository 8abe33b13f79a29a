"""Stored tables: keyed merges, lookups, exports and streams."""

import csv
import datetime
import glob
import os

import pytest
from tables import raw_frame, raw_record, write_tables

from cohortlens.functions.encode import jitter
from cohortlens.operators.enrich import apply_overrides, attach_coords, refresh_lookup
from cohortlens.operators.keyed import apply_view_changes, upsert_latest
from cohortlens.plans import geo_jobs, maintenance_jobs
from cohortlens.sources.ingest import MissingColumnsError, type_fact_rows
from cohortlens.sources.runs import read_run
from cohortlens.streaming.jobs import (
    start_gazetteer_refresh,
    start_ingest,
    start_reporting_progress,
    start_rollup,
    workbook_stream,
)
from pyspark.sql import functions as F

T0 = datetime.datetime(2026, 1, 1)


def _views(spark, rows):
    return spark.createDataFrame(rows, "id bigint, name string, config_json string, created_at timestamp")


def _changes(spark, rows):
    return spark.createDataFrame(rows, "change_id bigint, name string, op string, config_json string, changed_at timestamp")


def test_view_changes_in_time_order(spark):
    views = _views(spark, [(1, "keep", "{}", T0), (2, "edit", "{}", T0), (3, "drop", "{}", T0), (4, "redo", "{}", T0)])
    t = lambda h: T0 + datetime.timedelta(hours=h)
    changes = _changes(
        spark,
        [
            (10, " edit ", "save", '{"v": 1}', t(2)),
            (11, "edit", "save", '{"v": 2}', t(1)),
            (12, "drop", "delete", None, t(1)),
            (13, "ghost", "delete", None, t(1)),
            (14, "redo", "delete", None, t(1)),
            (15, "redo", "save", '{"v": 3}', t(2)),
            (16, "redo", "save", '{"v": 4}', t(3)),
            (17, "new", "save", '{"v": 5}', t(1)),
            (18, "new", "save", '{"v": 6}', t(1)),
        ],
    )
    out = apply_view_changes(views, changes)
    got = {r.name: (r.id, r.config_json, r.created_at) for r in out.collect()}
    assert got == {
        "keep": (1, "{}", T0),
        "edit": (2, '{"v": 1}', T0),
        "redo": (15, '{"v": 4}', t(2)),
        "new": (17, '{"v": 6}', t(1)),
    }
    again = {r.name: (r.id, r.config_json, r.created_at) for r in apply_view_changes(out, changes).collect()}
    assert again == got


def test_latest_submission_wins_and_replay_is_stable(spark):
    def rec(book, row, when, capex):
        return raw_record(workbook=book, sheet_row=row, file_modified_at=when, country="US", state_province="Ohio",
                          municipality="Elm", fiscal_year="2022", capex_local=capex)

    new = type_fact_rows(raw_frame(spark, [rec("b.xlsx", 2, T0 + datetime.timedelta(days=9), "20")]), ("file_modified_at",))
    old = type_fact_rows(raw_frame(spark, [rec("a.xlsx", 2, T0, "10"), rec("a.xlsx", 2, T0, "10")]), ("file_modified_at",))
    key = ("country", "state_province", "municipality", "fiscal_year")
    order = ("file_modified_at", "workbook", "sheet_row")
    current = upsert_latest(None, new, key, order)
    late = upsert_latest(current, old, key, order).collect()
    assert [(r.workbook, r.capex_local) for r in late] == [("b.xlsx", 20)]
    replay = upsert_latest(upsert_latest(None, old, key, order), old, key, order).collect()
    assert [(r.workbook, r.capex_local) for r in replay] == [("a.xlsx", 10)]


def test_lookup_refresh_is_idempotent_and_overrides_win(spark):
    facts = spark.createDataFrame(
        [("US", "Ohio", "Elm"), ("US", "Ohio", "Fir"), ("US", "Ohio", "Gum"), ("Canada", "Quebec", "Érable / Maple"), ("US", None, "Oak")],
        "country string, state_province string, municipality string",
    )
    entries = spark.createDataFrame(
        [("US|Ohio|Elm", 1.0, 2.0, "cached"), ("US|Ohio|Fir", None, None, None), ("US|Ohio|Old", 5.0, 5.0, "unused")],
        "cache_key string, lat double, lon double, display string",
    )
    overrides = spark.createDataFrame(
        [("US|Ohio|Elm", 9.0, 9.0, "Elm (manual override)"), ("Canada|Quebec|Érable / Maple", 7.0, 7.0, "Maple (manual override)")],
        "cache_key string, lat double, lon double, display string",
    )
    places = spark.createDataFrame([("Gum, Ohio, United States", 3.0, 4.0, "Gum"), ("Fir, Ohio, United States", 6.0, 6.0, "Fir")],
                                   "query string, lat double, lon double, display string")
    first = refresh_lookup(facts, entries, overrides, places)
    got = {r.cache_key: (r.lat, r.display) for r in first.collect()}
    assert got == {
        "US|Ohio|Elm": (9.0, "Elm (manual override)"),
        "US|Ohio|Fir": (None, None),
        "US|Ohio|Old": (5.0, "unused"),
        "US|Ohio|Gum": (3.0, "Gum"),
        "Canada|Quebec|Érable / Maple": (7.0, "Maple (manual override)"),
    }
    second = {r.cache_key: (r.lat, r.display) for r in refresh_lookup(facts, first, overrides, places).collect()}
    assert second == got
    forced = {r.cache_key for r in refresh_lookup(facts, first, overrides, places, force=True).collect()}
    assert "US|Ohio|Old" not in forced and got["US|Ohio|Fir"] == (None, None)

    lookup = apply_overrides(first, overrides)
    attached = attach_coords(facts.withColumn("workbook", F.lit("w")).withColumn("sheet_row", F.lit(1)), lookup)
    assert attached.count() == facts.count()
    assert {r.municipality: r.lat for r in attached.collect()}["Oak"] is None


def test_refresh_job_writes_versions(spark, small_dir, tmp_path):
    table = str(tmp_path / "lookup")
    first = {tuple(r) for r in geo_jobs.refresh_gazetteer(spark, small_dir, table).collect()}
    second = {tuple(r) for r in geo_jobs.refresh_gazetteer(spark, small_dir, table).collect()}
    assert first == second


def test_export_csv_round_trip(spark, tmp_path):
    # Made-up text with the characters CSV writers must escape.
    notes = ['a, b', 'say "hi"', "two\nlines", "  padded  ", "Érable", "", None]
    recs = [raw_record(workbook="w", sheet_row=i + 2, notes=n, country="US") for i, n in enumerate(notes)]
    df = type_fact_rows(raw_frame(spark, recs))
    path = str(tmp_path / "out")
    assert maintenance_jobs.export_csv(df, path) == len(notes)
    rows = []
    for part in sorted(glob.glob(os.path.join(path, "part-*.csv"))):
        with open(part, newline="", encoding="utf-8") as fh:
            reader = csv.reader(fh)
            header = next(reader)
            rows += [dict(zip(header, r)) for r in reader]
    assert header[:3] == ["workbook", "sheet_row", "country"] and "data_source" in header
    got = {int(r["sheet_row"]): r["notes"] for r in rows}
    assert [got[i + 2] for i in range(len(notes))] == [n if n is not None else "" for n in notes]


def test_jitter_is_bounded_and_stable(spark, mid_dir):
    from cohortlens.plans.cohort_jobs import facts

    f = facts(spark, mid_dir).dropna(subset=["capex_score", "vision_score_norm"])
    key = ("workbook", "sheet_row", "capex_score", "vision_score_norm")
    cols = ["workbook", "sheet_row", jitter("capex_score", "x", key).alias("x"), "capex_score"]
    a = {(r.workbook, r.sheet_row): (r.x, r.capex_score) for r in f.select(*cols).collect()}
    b = {(r.workbook, r.sheet_row): r.x for r in f.repartition(5).select(*cols).collect()}
    offsets = [x - s for x, s in a.values()]
    assert all(-0.15 <= o < 0.15 for o in offsets)
    assert {k: v[0] for k, v in a.items()} == b
    assert sum(1 for o in offsets if o < 0) == pytest.approx(len(offsets) / 2, rel=0.1)


def _arrival(spark, folder, name, records):
    raw_frame(spark, records).coalesce(1).write.parquet(os.path.join(folder, name))


def test_streams_resume_without_loss_or_doubles(spark, tmp_path):
    incoming = str(tmp_path / "incoming")
    os.makedirs(incoming)
    batch1 = [raw_record(workbook="a", sheet_row=i, country="US", state_province="Ohio", municipality=f"M{i}",
                         population="100", capex_local="1000") for i in range(2, 6)]
    batch2 = [raw_record(workbook="b", sheet_row=i, country="US", state_province="Ohio", municipality=f"M{i}",
                         population="100", capex_local="500", file_modified_at=datetime.datetime(2019, 1, 1))
              for i in range(2, 4)]
    _arrival(spark, incoming, "one.parquet", batch1)
    facts_table, rollup_table = str(tmp_path / "facts"), str(tmp_path / "rollup")
    ck1, ck2 = str(tmp_path / "ck_ingest"), str(tmp_path / "ck_rollup")

    start_ingest(workbook_stream(spark, incoming), facts_table, ck1).awaitTermination()
    start_rollup(workbook_stream(spark, incoming), rollup_table, ck2).awaitTermination()
    _arrival(spark, incoming, "two.parquet", batch2)
    start_ingest(workbook_stream(spark, incoming), facts_table, ck1).awaitTermination()
    start_rollup(workbook_stream(spark, incoming), rollup_table, ck2).awaitTermination()
    start_ingest(workbook_stream(spark, incoming), facts_table, ck1).awaitTermination()

    rows = spark.read.parquet(facts_table).collect()
    assert sorted((r.workbook, r.sheet_row) for r in rows) == sorted([("a", i) for i in range(2, 6)] + [("b", 2), ("b", 3)])
    r = read_run(spark, rollup_table).collect()[0]
    assert (r.total_capex, r.total_pop, r.n) == (5000, 600, 6)


def test_stream_rejects_missing_columns(spark, tmp_path):
    incoming = str(tmp_path / "bad")
    raw_frame(spark, [raw_record(workbook="a", sheet_row=2)]).drop("tier").write.parquet(os.path.join(incoming, "x.parquet"))
    with pytest.raises(MissingColumnsError):
        workbook_stream(spark, incoming)


def test_stream_gazetteer_matches_batch(spark, small_dir, tmp_path):
    incoming = str(tmp_path / "rows")
    src = spark.read.parquet(os.path.join(small_dir, "capex_rows.parquet"))
    src.filter("sheet_row % 2 = 0").write.parquet(os.path.join(incoming, "a.parquet"))
    src.filter("sheet_row % 2 = 1").write.parquet(os.path.join(incoming, "b.parquet"))
    from cohortlens.sources import tables

    query = start_gazetteer_refresh(
        workbook_stream(spark, incoming, max_files=1),
        str(tmp_path / "lookup"),
        str(tmp_path / "ck"),
        tables.coord_cache(spark, small_dir),
        tables.coord_overrides(spark, small_dir),
        tables.places(spark, small_dir),
    )
    query.awaitTermination()
    streamed = {tuple(r) for r in read_run(spark, str(tmp_path / "lookup")).collect()}
    batch = {tuple(r) for r in geo_jobs.refresh_gazetteer(spark, small_dir, str(tmp_path / "batch")).collect()}
    assert streamed == batch


def test_upsert_and_delete_by_key(spark):
    from cohortlens.operators.keyed import delete_by_key, upsert_by_key

    table = _views(spark, [(1, "a", "{}", T0), (2, "b", "{}", T0)])
    changes = _views(spark, [(9, "b", '{"v": 1}', T0 + datetime.timedelta(days=1)), (10, "c", '{"v": 2}', T0)])
    out = {r.name: (r.id, r.config_json, r.created_at) for r in upsert_by_key(table, changes, ["name"], ["config_json"]).collect()}
    assert out == {"a": (1, "{}", T0), "b": (2, '{"v": 1}', T0), "c": (10, '{"v": 2}', T0)}
    keys = spark.createDataFrame([("a",), ("zzz",)], "name string")
    assert {r.name for r in delete_by_key(table, keys, ["name"]).collect()} == {"b"}


def test_gazetteer_files(spark, tmp_path):
    from cohortlens.sources.gazetteer import read_cache_object, read_gazetteer, write_gazetteer

    good = tmp_path / "cache.json"
    # Made-up cache entries: one hit, one recorded miss.
    good.write_text('{"US|Ohio|Elm": {"lat": 1.5, "lon": -2.0, "display": "Elm"}, "US|Ohio|Fir": null}', encoding="utf-8")
    got = {r.cache_key: r.lat for r in read_cache_object(spark, str(good)).collect()}
    assert got == {"US|Ohio|Elm": 1.5, "US|Ohio|Fir": None}
    bad = tmp_path / "corrupt.json"
    bad.write_text('{"US|Ohio|Elm": {"lat": 1.5,', encoding="utf-8")
    assert read_cache_object(spark, str(bad)).count() == 0
    assert read_cache_object(spark, str(tmp_path / "absent.json")).count() == 0
    out = str(tmp_path / "lines")
    write_gazetteer(read_cache_object(spark, str(good)), out)
    back = {tuple(r) for r in read_gazetteer(spark, out).collect()}
    assert back == {("US|Ohio|Elm", 1.5, -2.0, "Elm"), ("US|Ohio|Fir", None, None, None)}


def _xlsx(path, header, rows, sheet="Combined", extra_sheet=True):
    """A minimal workbook written by hand; all cell values are made up."""
    import zipfile
    from xml.sax.saxutils import escape

    strings = []

    def s(v):
        if v not in strings:
            strings.append(v)
        return strings.index(v)

    def col(i):
        out = ""
        i += 1
        while i:
            i, r = divmod(i - 1, 26)
            out = chr(65 + r) + out
        return out

    def row_xml(n, values):
        cells = []
        for i, v in enumerate(values):
            ref = f"{col(i)}{n}"
            if v is None:
                continue
            if isinstance(v, (int, float)):
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            elif v.startswith("inline:"):
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(v[7:])}</t></is></c>')
            else:
                cells.append(f'<c r="{ref}" t="s"><v>{s(v)}</v></c>')
        return f'<row r="{n}">{"".join(cells)}</row>'

    body = row_xml(1, header) + "".join(row_xml(i + 2, r) for i, r in enumerate(rows))
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sheets = f'<sheet name="{sheet}" sheetId="1" r:id="rId1"/>' + ('<sheet name="Other" sheetId="2" r:id="rId2"/>' if extra_sheet else "")
    rels = '<Relationship Id="rId1" Type="ws" Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Type="ws" Target="worksheets/sheet2.xml"/>'
    sst = "".join(f"<si><t>{escape(x)}</t></si>" for x in strings)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f"<workbook {ns}><sheets>{sheets}</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
        z.writestr("xl/worksheets/sheet2.xml", f"<worksheet {ns}><sheetData>{row_xml(1, ['x'])}</sheetData></worksheet>")
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")


def test_read_workbooks(spark, tmp_path):
    from cohortlens.schema import CONTRACT_COLUMNS
    from cohortlens.sources.workbooks import read_workbooks

    folder = tmp_path / "books"
    folder.mkdir()
    header = list(CONTRACT_COLUMNS)
    _xlsx(folder / "a.xlsx", header + ["extra"], [["US", "Elm", "Ohio", 100000, "USD", 5000000] + [None] * 12 + ["x"]])
    reordered = list(reversed(header))
    _xlsx(folder / "b.xlsx", reordered, [[("inline:note" if c == "notes" else ("Canada" if c == "country" else None)) for c in reordered]])
    rows = {r.workbook: r for r in read_workbooks(spark, str(folder)).collect()}
    assert rows["a.xlsx"].municipality == "Elm" and rows["a.xlsx"].population == "100000" and rows["a.xlsx"].sheet_row == 2
    assert rows["b.xlsx"].country == "Canada" and rows["b.xlsx"].notes == "note" and rows["b.xlsx"].tier is None
    typed = type_fact_rows(read_workbooks(spark, str(folder))).filter("workbook = 'a.xlsx'").collect()[0]
    assert typed.capex_local == 5000000

    broken = tmp_path / "broken"
    broken.mkdir()
    _xlsx(broken / "c.xlsx", [c for c in header if c not in ("tier", "notes")], [["US"]])
    with pytest.raises(MissingColumnsError) as err:
        read_workbooks(spark, str(broken))
    assert err.value.missing == ["tier", "notes"]


def test_jobs_read_a_pinned_typed_table(spark, small_dir, tmp_path):
    from cohortlens.plans import cohort_jobs
    from cohortlens.sources.facts import TYPED_TABLE_KEY
    from cohortlens.sources.tables import raw_rows

    table = str(tmp_path / "facts")
    result = maintenance_jobs.ingest(raw_rows(spark, small_dir), table)
    assert result.rows_written == raw_rows(spark, small_dir).count() and result.run == 1
    expected = {tuple(r) for r in cohort_jobs.region_rollup(spark, small_dir).collect()}
    spark.conf.set(TYPED_TABLE_KEY, table)
    try:
        pinned = {tuple(r) for r in cohort_jobs.region_rollup(spark, "/nonexistent").collect()}
        latest = maintenance_jobs.latest_submissions(spark, "/nonexistent", str(tmp_path / "current")).count()
    finally:
        spark.conf.unset(TYPED_TABLE_KEY)
    assert pinned == expected and latest > 0


def test_reporting_progress_counts_late_rows_in_their_month(spark, tmp_path):
    """Made-up reports of one municipality; an earlier one and a copy come late."""
    incoming, table, checkpoint = (str(tmp_path / n) for n in ("rows", "progress", "ck"))

    def rec(book, month, row=2):
        when = datetime.datetime(2024, month, 28)
        return raw_record(workbook=book, sheet_row=row, file_modified_at=when, country="US", state_province="Ohio", municipality="Elm", fiscal_year="2023")

    def after(name, records):
        _arrival(spark, incoming, name, records)
        start_reporting_progress(workbook_stream(spark, incoming), table, checkpoint).awaitTermination()
        rows = read_run(spark, table).orderBy("month").collect()
        return [(r.month.month, r.new_municipalities, r.restatements, r.reported_so_far) for r in rows]

    assert after("one.parquet", [rec("b", 5), rec("b", 5), rec("c", 6)]) == [(5, 1, 0, 1), (6, 0, 1, 1)]
    assert after("two.parquet", [rec("a", 3), rec("c", 6), rec("c", 6, 3)]) == [(3, 1, 0, 1), (5, 0, 1, 1), (6, 0, 2, 1)]
