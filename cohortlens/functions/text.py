"""Labels, lookup keys and display text as column expressions."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text that stands for a missing value on cards and tables.
MISSING_TEXT = "N/A"
# Separator of the parts of a coordinate lookup key.
KEY_SEPARATOR = "|"


def compare_label() -> Column:
    """'municipality, region'; NULL when either part is NULL."""
    return F.concat(F.col("municipality"), F.lit(", "), F.col("state_province"))


def cache_key() -> Column:
    """'country|region|municipality'; NULL when any part is NULL, so a
    partial key never matches a lookup entry."""
    sep = F.lit(KEY_SEPARATOR)
    return F.concat(F.col("country"), sep, F.col("state_province"), sep, F.col("municipality"))


def place_query(country_name: Column) -> Column:
    """'municipality, region, country name' as sent to the place directory."""
    return F.concat(F.col("municipality"), F.lit(", "), F.col("state_province"), F.lit(", "), country_name)


def country_display_name() -> Column:
    """Full country name for place queries: 'US' is 'United States'."""
    return F.when(F.col("country") == "US", F.lit("United States")).otherwise(F.col("country"))


def with_region_abbrev(df: DataFrame, codes: DataFrame, column: str = "state_province", out: str = "abbrev") -> DataFrame:
    """Add the two-letter code of each region name.

    Names match ``codes.region_name`` exactly; an unknown name passes through
    and NULL becomes ''.
    """
    lookup = codes.select(F.col("region_name").alias("__region"), F.col("abbrev").alias("__abbrev"))
    joined = df.join(lookup, F.col(column) == F.col("__region"), "left")
    return joined.withColumn(out, F.coalesce(F.col("__abbrev"), F.col(column), F.lit(""))).drop(
        "__region", "__abbrev"
    )


def rank_label(abbrev: str = "abbrev") -> Column:
    """'municipality, code' for rankings; NULL when the municipality is."""
    return F.concat(F.col("municipality"), F.lit(", "), F.col(abbrev))


def text_or_missing(column: str) -> Column:
    """The value exactly, or 'N/A' when NULL or empty."""
    c = F.col(column)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(MISSING_TEXT)).otherwise(c)


def has_visible_text(column: str) -> Column:
    """True when the text holds a character that is not Unicode white space."""
    return F.col(column).rlike(r"(?U)\S")


def visible_text(column: str) -> Column:
    """The value when it holds visible text, else NULL (blank notes hidden)."""
    return F.when(has_visible_text(column), F.col(column))


def strip_whitespace(col: Column) -> Column:
    """Remove surrounding Unicode white space."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


@lru_cache(maxsize=1)
def _accented_letters() -> tuple[str, str]:
    """Lower-case letters with accents, and the letters they are without."""
    accented, plain = [], []
    for code in range(0x80, 0x30000):
        first, *marks = unicodedata.normalize("NFD", chr(code))
        if marks and chr(code).lower() == chr(code) and all(unicodedata.category(m)[0] == "M" for m in marks):
            accented.append(chr(code))
            plain.append(first)
    return "".join(accented), "".join(plain)


def bare_letters(col: Column) -> Column:
    """Letters and digits alone, in lower case and without accents, for comparing names."""
    return F.regexp_replace(F.translate(F.lower(col), *_accented_letters()), r"[^\p{L}\p{Nd}]", "")


def words(col: Column) -> Column:
    """The longest runs of letters and digits, in lower case."""
    return F.regexp_extract_all(F.lower(col), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
