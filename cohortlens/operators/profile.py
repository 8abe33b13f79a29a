"""Column profiling: facet values, value ranges and column kinds.

Each profile is one scan, however many columns it covers: columns are
aggregated side by side in one ``agg`` or unpivoted into (column, value)
rows and grouped once.  Results are rows, never driver-side lists, so a
column with millions of distinct values stays distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.numbers import parse_double


def facet_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values per column as text: integers as plain digits,
    text exactly as stored."""
    cols = list(columns)
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    long = as_text.unpivot([], cols, "column_name", "value")
    return long.filter(F.col("value").isNotNull()).distinct()


def column_ranges(df: DataFrame, group: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Min and max of numeric columns per group, as (group..., column_name,
    min_value, max_value) rows, from one aggregation."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).cast("double").alias(f"{c}__min"), F.max(c).cast("double").alias(f"{c}__max")]
    wide = df.groupBy(*group).agg(*aggs)
    parts = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__max").alias("max_value"))
            for c in columns
        ]
    )
    return wide.select(*group, F.inline(parts))


def numeric_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, n_numeric, min_value, max_value, n_rows): values that are
    numbers, or text that reads as one; NULLs count against."""
    exprs = [F.count(F.lit(1)).alias("__n")]
    for c in columns:
        dt = df.schema[c].dataType
        value = F.col(c) if isinstance(dt, T.NumericType) else parse_double(F.col(c).cast("string"))
        bounds = [F.min(value).cast("double").alias("min_value"), F.max(value).cast("double").alias("max_value")]
        exprs.append(F.struct(F.lit(c).alias("column_name"), F.count(value).alias("n_numeric"), *bounds).alias(c))
    wide = df.agg(*exprs)
    return wide.select(F.inline(F.array(*columns)), F.col("__n").alias("n_rows"))


def column_kinds(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """'numeric' when at least max(1, n // 2) values read as numbers, else
    'categorical'.  Also the least and greatest number of each column."""
    counts = numeric_counts(df, columns)
    threshold = F.greatest(F.lit(1), F.floor(F.col("n_rows") / 2))
    return counts.select(
        "column_name",
        F.when(F.col("n_numeric") >= threshold, F.lit("numeric")).otherwise(F.lit("categorical")).alias("kind"),
        F.col("n_numeric").cast("bigint").alias("n_numeric"),
        "min_value",
        "max_value",
    )
