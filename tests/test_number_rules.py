"""The cell typing rules against a plain-Python statement of the same rules."""

import re
from decimal import Decimal, InvalidOperation

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tables import raw_frame, raw_record

from cohortlens.sources.ingest import type_fact_rows

LITERAL = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


def python_double(text):
    if text is None:
        return None
    t = text.strip()
    if not LITERAL.fullmatch(t):
        return None
    v = float(t)
    return None if v in (float("inf"), float("-inf")) else v


def python_whole(text):
    """Whole readable values; None for unreadable or fractional ones (the job
    fails on fractions, so the generator avoids them)."""
    if text is None:
        return None
    t = text.strip()
    if not LITERAL.fullmatch(t):
        return None
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None
    if not d:
        return 0
    if d.adjusted() > 18:  # beyond bigint; int() would write out every digit
        return None
    if d.adjusted() < 0 or d != d.to_integral_value():
        return "fraction"
    v = int(d)
    return v if -(2**63) <= v < 2**63 else None


pieces = st.sampled_from(["0", "7", "12", "2022", "123456789", ".", ",", "e", "E", "+", "-", " ", "\t", "x", "NaN", "1d", "inf", "00"])
cells = st.one_of(st.none(), st.lists(pieces, min_size=0, max_size=6).map("".join))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(cells, min_size=200, max_size=200))
def test_typing_matches_python_rules(spark, values):
    recs = [
        raw_record(workbook="w", sheet_row=i, capex_per_capita=v, capex_local=(v if python_whole(v) != "fraction" else None))
        for i, v in enumerate(values)
    ]
    rows = {r.sheet_row: r for r in type_fact_rows(raw_frame(spark, recs)).collect()}
    for i, v in enumerate(values):
        assert rows[i].capex_per_capita == python_double(v), v
        if python_whole(v) != "fraction":
            assert rows[i].capex_local == python_whole(v), v


@pytest.mark.parametrize("text", ["7e-12345678", "7e-400", "1e-30", "0.5"])
def test_fractions_stop_the_job_at_once(spark, text):
    with pytest.raises(Exception, match="not a whole number"):
        type_fact_rows(raw_frame(spark, [raw_record(workbook="w", sheet_row=1, capex_local=text)])).collect()


def test_far_exponents_of_zero_and_of_huge_numbers(spark):
    recs = [raw_record(workbook="w", sheet_row=i, capex_local=t) for i, t in enumerate(["0e-99999", "7e99999", "-0.0e12345"])]
    assert [r.capex_local for r in type_fact_rows(raw_frame(spark, recs)).orderBy("sheet_row").collect()] == [0, None, 0]
