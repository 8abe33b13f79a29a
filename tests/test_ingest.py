import pytest
from pyspark.sql import functions as F
from tables import raw_frame, raw_record

from cohortlens.functions.numbers import plain_whole
from cohortlens.sources import facts
from cohortlens.sources.ingest import MissingColumnsError, rejected_cells, require_columns, type_fact_rows


def _typed(spark, column, values):
    recs = [raw_record(workbook="w", sheet_row=i + 2, **{column: v}) for i, v in enumerate(values)]
    return [r[column] for r in type_fact_rows(raw_frame(spark, recs)).orderBy("sheet_row").collect()]


def test_integer_cells(spark):
    values = [" 12 ", "12.0", "1e3", "1.234e+08", "1,000", "1d", "NaN", "", "   ", "n/a", "FY2022", None, "9007199254740993", "+7", ".0"]
    assert _typed(spark, "population", values) == [
        12, 12, 1000, 123400000, None, None, None, None, None, None, None, None, 9007199254740993, 7, 0,
    ]


def test_long_integer_cells(spark):
    values = ["999999999999999999", "-000000000000000007", "9223372036854775807", "9223372036854775808", "-0", "0" * 30 + "5", "12e0"]
    assert _typed(spark, "population", values) == [999999999999999999, -7, 9223372036854775807, None, 0, 5, 12]


def test_plain_whole_numbers_need_no_exact_arithmetic(spark):
    texts = spark.createDataFrame([(t,) for t in ("12", "+7", "-3", "12.0", "1e3", "9" * 19, None)], "t string")
    assert [r[0] for r in texts.select(plain_whole(F.col("t"))).collect()] == [12, 7, -3, None, None, None, None]


def test_large_tables_are_typed_where_they_are_read(spark, small_dir, monkeypatch):
    def plan():
        return type_fact_rows(facts.spread_raw_rows(spark, small_dir))._jdf.queryExecution().executedPlan().toString()

    assert "Exchange" in plan()  # a single row group is dealt out
    monkeypatch.setattr(facts, "ROW_GROUP_BYTES", 0)
    assert "Exchange" not in plan() and "Sort" not in plan()


def test_double_cells(spark):
    values = [" 12.5 ", "1e3", "1,000", "1d", "1f", "NaN", "Infinity", "1e400", "", None, "-0.25", " 5.5\t"]
    assert _typed(spark, "capex_per_capita", values) == [
        12.5, 1000.0, None, None, None, None, None, None, None, None, -0.25, 5.5,
    ]


def test_fraction_in_integer_column_fails(spark):
    df = type_fact_rows(raw_frame(spark, [raw_record(workbook="w", sheet_row=2, fiscal_year="2022.5")]))
    with pytest.raises(Exception, match="not a whole number"):
        df.collect()


def test_text_kept_exactly(spark):
    recs = [raw_record(workbook="w", sheet_row=2, country=" us ", notes="", tier="leaders"), raw_record(workbook="w", sheet_row=3)]
    rows = type_fact_rows(raw_frame(spark, recs)).orderBy("sheet_row").collect()
    assert (rows[0].country, rows[0].notes, rows[0].tier) == (" us ", "", "leaders")
    assert (rows[1].country, rows[1].notes) == (None, None)


def test_missing_columns_named(spark):
    df = raw_frame(spark, [raw_record(workbook="w", sheet_row=2)]).drop("tier", "notes")
    with pytest.raises(MissingColumnsError) as err:
        require_columns(df)
    assert err.value.missing == ["tier", "notes"]
    with pytest.raises(MissingColumnsError):
        type_fact_rows(df)


def test_extra_columns_dropped(spark):
    df = type_fact_rows(raw_frame(spark, [raw_record(workbook="w", sheet_row=2, unnamed_18="x")]))
    assert "unnamed_18" not in df.columns and "file_modified_at" not in df.columns
    assert df.columns[:2] == ["workbook", "sheet_row"]


def test_rejected_cells(spark):
    recs = [
        raw_record(workbook="w", sheet_row=2, population="152,340", capex_local="TBD", fiscal_year="2022.0"),
        raw_record(workbook="w", sheet_row=3, capex_per_capita="NaN", fx_rate_to_usd=" ", capex_score=""),
    ]
    got = sorted((r.sheet_row, r.column_name, r.raw_text) for r in rejected_cells(raw_frame(spark, recs)).collect())
    assert got == [(2, "capex_local", "TBD"), (2, "population", "152,340"), (3, "capex_per_capita", "NaN")]


def test_extreme_literals(spark):
    assert _typed(spark, "population", ["1e25", "-9223372036854775808", "9223372036854775808", "1.5e1"]) == [
        None, -9223372036854775808, None, 15,
    ]
    df = type_fact_rows(raw_frame(spark, [raw_record(workbook="w", sheet_row=2, population="1e-30")]))
    with pytest.raises(Exception, match="not a whole number"):
        df.collect()
