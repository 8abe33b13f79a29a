"""Typed ingest of workbook rows.

Raw rows hold every cell as text.  Ingest checks the column contract, keeps
``workbook`` and ``sheet_row`` for lineage, drops columns outside the
contract and types each cell:

* integer columns read whole decimal or exponent literals; unreadable text is
  NULL and a readable fraction stops the job;
* double columns read decimal or exponent literals; ``NaN``, infinities and
  other text are NULL;
* text columns are kept exactly as typed, NULL staying NULL.

Typing is a projection of built-in expressions, so it fuses with the scan
and with whatever query reads the fact rows next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cohortlens.functions.numbers import (
    finite_or_null,
    number_text,
    parse_double,
    plain_whole,
    whole_number_parts,
    whole_reading,
)
from cohortlens.schema import (
    CONTRACT_COLUMNS,
    DOUBLE_COLUMNS,
    INTEGER_COLUMNS,
    NUMBER_COLUMNS,
    SOURCE_COLUMNS,
    TEXT_COLUMNS,
)


class MissingColumnsError(ValueError):
    """The input lacks contract columns."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__("missing contract columns: " + ", ".join(missing))


def require_columns(df: DataFrame, columns: tuple[str, ...] | list[str] = CONTRACT_COLUMNS) -> DataFrame:
    """Fail naming every missing column; otherwise return ``df`` unchanged."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(missing)
    return df


def type_fact_rows(raw: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Contract check plus typing: raw workbook rows to fact rows.

    Output columns are ``workbook``, ``sheet_row``, the 18 contract columns
    in contract order, then any ``extra_columns`` as they are.  Row count is
    unchanged.

    Typing runs in projections (number text, plain whole numbers, exact and
    double readings of the others, final value) so each cell's pattern match
    and casts are evaluated once; Catalyst keeps the stages apart because
    their outputs are referenced more than once.
    """
    require_columns(raw, CONTRACT_COLUMNS)
    lineage = [
        (F.col(c) if c in raw.columns else F.lit(None)).cast("bigint" if c == "sheet_row" else "string").alias(c)
        for c in SOURCE_COLUMNS
    ]
    texts = [F.col(c).cast("string").alias(c) for c in TEXT_COLUMNS]
    numbers = [number_text(c).alias(f"__t_{c}") for c in NUMBER_COLUMNS]
    raw_ints = [F.col(c).alias(f"__r_{c}") for c in INTEGER_COLUMNS]
    stage1 = raw.select(*lineage, *texts, *numbers, *raw_ints, *extra_columns)

    plain = [plain_whole(F.col(f"__t_{c}")).alias(f"__w_{c}") for c in INTEGER_COLUMNS]
    readings = []
    for c in INTEGER_COLUMNS:
        rest = F.when(F.col(f"__w_{c}").isNull(), F.col(f"__t_{c}"))
        readings += [rest.try_cast("decimal(38,18)").alias(f"__d_{c}"), rest.try_cast("double").alias(f"__x_{c}")]
    for c in DOUBLE_COLUMNS:
        readings.append(F.col(f"__t_{c}").try_cast("double").alias(f"__x_{c}"))
    keep = [*SOURCE_COLUMNS, *TEXT_COLUMNS, *extra_columns]
    given = [f"__{part}_{c}" for part in "trw" for c in INTEGER_COLUMNS]
    stage2 = stage1.select("*", *plain).select(*keep, *given, *readings)

    def final(c: str):
        if c in TEXT_COLUMNS:
            return F.col(c)
        if c in DOUBLE_COLUMNS:
            return finite_or_null(F.col(f"__x_{c}")).alias(c)
        readable = F.col(f"__t_{c}").isNotNull()
        fraction, value = whole_reading(F.col(f"__t_{c}"), F.col(f"__d_{c}"), F.col(f"__x_{c}"))
        message = F.concat(F.lit(f"column {c}: value is not a whole number: '"), F.col(f"__r_{c}"), F.lit("'"))
        return (
            F.when(F.col(f"__w_{c}").isNotNull(), F.col(f"__w_{c}"))
            .when(readable & fraction, F.raise_error(message).cast("bigint"))
            .when(readable, value)
            .otherwise(F.lit(None).cast("bigint"))
            .alias(c)
        )

    return stage2.select(*SOURCE_COLUMNS, *[final(c) for c in CONTRACT_COLUMNS], *extra_columns)


def rejected_cells(raw: DataFrame) -> DataFrame:
    """Number cells whose text is present but does not read as a number.

    One row per (raw row, number column) whose text is non-empty after
    trimming yet types to NULL.  Repeated raw rows give repeated output.
    """
    require_columns(raw, CONTRACT_COLUMNS)
    long = raw.select("workbook", "sheet_row", *NUMBER_COLUMNS).unpivot(
        ["workbook", "sheet_row"], list(NUMBER_COLUMNS), "column_name", "raw_text"
    )
    readable, fraction, value = whole_number_parts("raw_text")
    is_integer_col = F.col("column_name").isin(*INTEGER_COLUMNS)
    typed_null = F.when(is_integer_col, ~readable | value.isNull()).otherwise(
        parse_double("raw_text").isNull()
    )
    not_blank = F.regexp_replace("raw_text", r"(?U)^\s+|\s+$", "") != F.lit("")
    return long.filter(F.col("raw_text").isNotNull() & not_blank & typed_null).select(
        "workbook", F.col("sheet_row").cast("bigint"), "column_name", "raw_text"
    )


def write_counted(df: DataFrame, writer_fn) -> int:
    """Run ``writer_fn(observed_df)`` and return the number of rows written.

    The count is collected by ``DataFrame.observe`` during the write itself,
    so the data is scanned once.
    """
    obs = Observation("rows_written")
    observed = df.observe(obs, F.count(F.lit(1)).alias("n"))
    writer_fn(observed)
    return int(obs.get["n"])
