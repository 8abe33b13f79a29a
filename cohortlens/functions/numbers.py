"""Lenient number parsing as column expressions.

Workbook cells arrive as text.  A cell reads as a number when, after
trimming surrounding Unicode white space, it is a plain decimal or exponent
literal such as ``2022``, ``2022.0``, ``.5`` or ``1.234e+08``.  Grouped
digits (``152,340``), words (``n/a``, ``TBD``), ``NaN`` and infinities do
not read.  Everything here is a built-in Spark expression, so parsing runs
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or exponent literal with an optional sign.
NUMBER_LITERAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# The literal with optional surrounding white space; group 1 is the number.
_PADDED_NUMBER = r"(?U)^\s*(" + NUMBER_LITERAL + r")\s*$"

# Exponents of four and more digits all read as 999: the value is as much zero
# or out of range, and exact arithmetic stays fast.
_FAR_EXPONENT = r"([eE][+-]?)0*[1-9][0-9]{3,}$"

# Exact decimal used to test whole values before narrowing to bigint.
_EXACT = "decimal(38,18)"

_POS_INF = float("inf")
_NEG_INF = float("-inf")


def number_text(col: Column | str) -> Column:
    """The trimmed numeric literal of a text cell, or NULL when it does not read."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.nullif(F.regexp_extract(c, _PADDED_NUMBER, 1), F.lit(""))
    return F.regexp_replace(text, _FAR_EXPONENT, "$1999")


def finite_or_null(value: Column) -> Column:
    """NULL for infinite doubles, the value otherwise."""
    return F.when((value == F.lit(_POS_INF)) | (value == F.lit(_NEG_INF)), F.lit(None)).otherwise(value)


def parse_double(col: Column | str) -> Column:
    """Text to double: readable literals give their value; anything else,
    including overflow to infinity, gives NULL."""
    return finite_or_null(number_text(col).try_cast("double"))


def plain_whole(text: Column) -> Column:
    """The bigint of a literal of at most 18 digits, as nearly all whole cells are; NULL for any other."""
    return F.when(text.rlike("^[+-]?[0-9]{1,18}$"), text.try_cast("bigint"))


def whole_reading(text: Column, exact: Column, approx: Column) -> tuple[Column, Column]:
    """(fraction, value) of a readable integer cell from its literal and the
    literal's exact decimal and double readings.

    A literal too large for the exact decimal (magnitude 1e20 or more) is
    beyond bigint anyway and reads as NULL.  Otherwise it is a fraction when
    either reading has a remainder (the double catches digits below the
    decimal's 18 places, such as 1e-30) or when a literal with a digit other
    than 0 reads as zero, such as 7e-400, and its value is the bigint of the
    exact reading, NULL when out of range.
    """
    fits = exact.isNotNull()
    zero = ~text.rlike("^[^eE]*[1-9]")
    vanished = (exact == F.lit(0)) & ~zero
    fraction = fits & ((exact % F.lit(1) != F.lit(0)) | (approx % F.lit(1.0) != F.lit(0.0)) | vanished)
    value = F.when(zero, F.lit(0).cast("bigint")).when(fits, exact.try_cast("bigint"))
    return fraction, value


def whole_number_parts(col: Column | str) -> tuple[Column, Column, Column]:
    """(readable, fraction, value) for an integer cell."""
    text = number_text(col)
    fraction, value = whole_reading(text, text.try_cast(_EXACT), text.try_cast("double"))
    return text.isNotNull(), fraction, value


def parse_whole(col: Column | str, column_name: str) -> Column:
    """Text to bigint.

    A readable whole literal gives its value; unreadable text gives NULL.  A
    readable value with a fraction stops the job, because silently truncating
    a count or an amount would corrupt every total built on it.
    """
    c = F.col(col) if isinstance(col, str) else col
    readable, fraction, value = whole_number_parts(c)
    message = F.concat(
        F.lit(f"column {column_name}: value is not a whole number: '"),
        c,
        F.lit("'"),
    )
    return (
        F.when(readable & fraction, F.raise_error(message).cast("bigint"))
        .when(readable, value)
        .otherwise(F.lit(None).cast("bigint"))
    )
