"""Grouped and global aggregates.

Every aggregate here is algebraic (sum, count, min, max, mean), so Spark
runs it as a partial aggregation before the shuffle and a final one after:
a region holding a third of all rows costs one partial row per input
partition, not one task holding the region.

Rules shared by views and reports:

* ``sum`` skips NULLs and is 0 for an all-NULL group;
* ``mean``, ``min`` and ``max`` skip NULLs and are NULL for an all-NULL group;
* ``count`` counts non-NULL values;
* a weighted average is the ratio of two sums, NULL for a zero denominator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.numbers import parse_double

AGGREGATIONS: tuple[str, ...] = ("sum", "mean", "count", "min", "max")


def numeric_measure(df: DataFrame, column: str) -> Column:
    """A measure read as a number: numeric columns as they are, text through
    the lenient double rule."""
    dt = df.schema[column].dataType
    if isinstance(dt, T.NumericType):
        return F.col(column)
    if isinstance(dt, T.BooleanType):
        return F.col(column).cast("int")
    return parse_double(F.col(column))


def aggregate_expr(fn: str, value: Column) -> Column:
    if fn == "sum":
        return F.coalesce(F.sum(value), F.lit(0))
    if fn == "mean":
        return F.avg(value).cast("double")
    if fn == "count":
        return F.count(value)
    if fn == "min":
        return F.min(value)
    if fn == "max":
        return F.max(value)
    raise ValueError(f"unknown aggregation {fn!r}; expected one of {', '.join(AGGREGATIONS)}")


def measure_expr(df: DataFrame, fn: str, column: str) -> Column:
    return aggregate_expr(fn, numeric_measure(df, column)).alias(column)


def grouped_measures(df: DataFrame, keys: Sequence[str], measures: Sequence[str], fn: str) -> DataFrame:
    """One aggregate applied to every measure, grouped by ``keys``.

    NULL key values form their own group; outputs keep the measure names.
    """
    if fn not in AGGREGATIONS:
        raise ValueError(f"unknown aggregation {fn!r}; expected one of {', '.join(AGGREGATIONS)}")
    keys = list(keys)
    measures = list(measures)
    if not keys:
        raise ValueError("grouped measures need at least one key")
    clash = [m for m in measures if m in keys]
    if clash:
        raise ValueError(f"measures {clash} are also group keys")
    return df.groupBy(*keys).agg(*[measure_expr(df, fn, m) for m in measures])


def grouped_row_count(df: DataFrame, keys: Sequence[str], name: str = "row_count") -> DataFrame:
    """Group sizes; NULL keys form their own group."""
    keys = list(keys)
    if not keys:
        raise ValueError("grouped row count needs at least one key")
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def series_aggregate(
    df: DataFrame, x: str | None, y: str, color: str | None = None, fn: str = "none"
) -> DataFrame:
    """Chart series: ``y`` aggregated by ``x`` and ``color``.

    ``color`` is a key only when it differs from ``x``.  With ``fn`` 'none'
    or no key the raw x, y and colour columns come back, one row per input
    row.  ``y`` among the keys is an error.
    """
    keys = [k for k in [x] if k]
    if color and color != x:
        keys.append(color)
    raw_cols = list(dict.fromkeys([c for c in (x, y, color) if c]))
    if fn == "none" or not keys:
        return df.select(*raw_cols)
    if y in keys:
        raise ValueError(f"y column {y!r} is also a series key")
    return df.groupBy(*keys).agg(measure_expr(df, fn, y))


def weighted_rollup(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "capex_local",
    weight: str = "population",
    member: str = "municipality",
    label: str | None = "state_province",
) -> DataFrame:
    """Per group: Σvalue, Σweight, non-NULL member count and Σvalue / Σweight.

    The ratio of sums is the population-weighted average; it is NULL when the
    weight sum is 0.  With ``label`` set, ``display_label`` marks groups of a
    single member with '*'.
    """
    out = df.groupBy(*keys).agg(
        F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias("total_capex"),
        F.coalesce(F.sum(weight), F.lit(0)).cast("bigint").alias("total_pop"),
        F.count(member).alias("n"),
    )
    out = out.withColumn(
        "weighted_avg",
        F.try_divide(F.col("total_capex").cast("double"), F.col("total_pop").cast("double")),
    )
    out = out.withColumn(
        "weighted_avg", F.when(F.col("total_pop") == 0, F.lit(None)).otherwise(F.col("weighted_avg"))
    )
    if label:
        out = out.withColumn("display_label", small_group_label(label))
    return out


def small_group_label(label: str, count_col: str = "n") -> Column:
    """The label with '*' appended for groups of exactly one member."""
    return F.when(F.col(count_col) == 1, F.concat(F.col(label), F.lit("*"))).otherwise(F.col(label))


def count_text(count_col: str = "n") -> Column:
    return F.concat(F.lit("n="), F.col(count_col).cast("string"))


def kpi_columns(value: str = "capex_local", weight: str = "population") -> list[Column]:
    """Row count, total value and Σvalue / Σweight (0.0 for no rows or a zero
    weight sum), as aggregate expressions."""
    total = F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
    weight_sum = F.coalesce(F.sum(weight), F.lit(0))
    return [
        F.count(F.lit(1)).alias("n"),
        total.alias("total_capex"),
        F.coalesce(F.try_divide(total.cast("double"), weight_sum.cast("double")), F.lit(0.0)).alias(
            "avg_per_capita"
        ),
    ]
