"""Row filters and projections.

All filters are single ``DataFrame.filter`` calls over built-in predicates,
so Catalyst pushes what it can into the Parquet scan.  Text compares
exactly: case, accents and spaces matter, and NULL never matches.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.text import compare_label
from cohortlens.presets import MAX_PICKS, CohortPreset
from cohortlens.schema import FACT_COLUMNS, TECHNICAL_COLUMNS


def _dtype(df: DataFrame, column: str) -> T.DataType:
    return df.schema[column].dataType


def _integral(dt: T.DataType) -> bool:
    return isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def equals_condition(column: str, value) -> Column:
    return F.col(column) == F.lit(value)


def in_condition(column: str, values: Sequence) -> Column:
    """Membership; an empty list matches nothing and NULL never matches."""
    values = list(values)
    if not values:
        return F.lit(False)
    return F.col(column).isin(values)


def range_condition(df: DataFrame, column: str, lo, hi) -> Column:
    """Inclusive range.  On an integral column, fractional bounds are rounded
    inward so the literal keeps the column's type and still reaches the
    Parquet scan as a pushed filter."""
    if _integral(_dtype(df, column)):
        # A bound no bigint reaches either matches nothing or is no limit.
        if (lo is not None and lo >= 2**63) or (hi is not None and hi < -(2**63)):
            return F.lit(False)
        lo = None if lo is None else int(math.ceil(max(lo, -(2**63))))
        hi = None if hi is None else int(math.floor(hi)) if hi < 2**63 else 2**63 - 1
    c = F.col(column)
    if lo is None and hi is None:
        return c.isNotNull()
    if lo is None:
        return c <= F.lit(hi)
    if hi is None:
        return c >= F.lit(lo)
    return c.between(F.lit(lo), F.lit(hi))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    return df.filter(equals_condition(column, value))


def filter_in(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    return df.filter(in_condition(column, values))


def filter_range(df: DataFrame, column: str, lo, hi) -> DataFrame:
    return df.filter(range_condition(df, column, lo, hi))


def cohort_condition(
    df: DataFrame,
    preset: CohortPreset,
    tiers: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
    fiscal_years: Sequence[int] | None = None,
    population: tuple[float, float] | None = None,
    per_capita: tuple[float, float] | None = None,
) -> Column:
    """The page filter of one country preset as one predicate.

    ``None`` for a selection means its default: every listed tier, every
    region, every fiscal year and the full value ranges.  A default range or
    region list still drops rows whose value is NULL, as the page widgets
    do; an explicit empty selection keeps nothing.
    """
    cond = equals_condition("country", preset.country)
    cond = cond & in_condition("tier", preset.tiers if tiers is None else tiers)
    cond = cond & (F.col("state_province").isNotNull() if regions is None else in_condition("state_province", regions))
    if preset.filter_fiscal_year:
        cond = cond & (
            F.col("fiscal_year").isNotNull() if fiscal_years is None else in_condition("fiscal_year", fiscal_years)
        )
    cond = cond & (
        F.col("population").isNotNull() if population is None else range_condition(df, "population", *population)
    )
    cond = cond & (
        F.col("capex_per_capita").isNotNull()
        if per_capita is None
        else range_condition(df, "capex_per_capita", *per_capita)
    )
    return cond


def cohort_filter(df: DataFrame, preset: CohortPreset, **selection) -> DataFrame:
    """Rows of one country cohort that pass the page filter."""
    return df.filter(cohort_condition(df, preset, **selection))


def default_cohorts(df: DataFrame, presets: Sequence[CohortPreset]) -> DataFrame:
    """Rows passing the default filter of any preset.

    A passing row's ``country`` equals its preset's country, so the column
    identifies the cohort from here on.
    """
    cond = F.lit(False)
    for p in presets:
        cond = cond | cohort_condition(df, p)
    return df.filter(cond)


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is NULL."""
    return df.dropna(how="any", subset=list(columns))


def select_columns(df: DataFrame, names: Sequence[str] | None) -> DataFrame:
    """Project to the known names in the order given; no known name -> all."""
    known = [n for n in (names or []) if n in df.columns]
    return df.select(*known) if known else df


def hide_columns(df: DataFrame, show_all: bool = False, hidden: Sequence[str] = TECHNICAL_COLUMNS) -> DataFrame:
    """Drill-down projection: without the technical columns unless asked."""
    return df if show_all else df.drop(*hidden)


def check_picks(picks: Sequence[str]) -> list[str]:
    picks = list(picks)
    if len(picks) > MAX_PICKS:
        raise ValueError(f"at most {MAX_PICKS} picks are compared at a time, got {len(picks)}")
    return picks


def select_entities(df: DataFrame, picks: Sequence[str]) -> DataFrame:
    """Rows whose comparison label equals a pick; one pick may match many rows."""
    picks = check_picks(picks)
    labelled = df.select(compare_label().alias("label"), *df.columns)
    return labelled.filter(in_condition("label", picks))


def fact_projection(df: DataFrame) -> DataFrame:
    return df.select(*[c for c in FACT_COLUMNS if c in df.columns])
