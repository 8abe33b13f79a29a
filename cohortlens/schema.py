"""Column contract of the capex fact table.

A workbook row carries 18 contract columns.  Ingest keeps the two source
columns ``workbook`` and ``sheet_row`` in front so every fact row can be
traced back to the sheet cell it came from.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 contract columns, in contract order.
CONTRACT_COLUMNS: tuple[str, ...] = (
    "country",
    "municipality",
    "state_province",
    "population",
    "currency",
    "capex_local",
    "capex_per_capita",
    "fx_rate_to_usd",
    "capex_usd_equiv",
    "capex_score",
    "vision_score_raw",
    "vision_score_norm",
    "tier",
    "classification_method",
    "fiscal_year",
    "data_source",
    "governance_type",
    "notes",
)

INTEGER_COLUMNS: tuple[str, ...] = ("population", "capex_local", "capex_score", "fiscal_year")

DOUBLE_COLUMNS: tuple[str, ...] = (
    "capex_per_capita",
    "fx_rate_to_usd",
    "capex_usd_equiv",
    "vision_score_raw",
    "vision_score_norm",
)

NUMBER_COLUMNS: tuple[str, ...] = INTEGER_COLUMNS + DOUBLE_COLUMNS

TEXT_COLUMNS: tuple[str, ...] = tuple(
    c for c in CONTRACT_COLUMNS if c not in INTEGER_COLUMNS and c not in DOUBLE_COLUMNS
)

# Lineage columns kept from the raw rows.
SOURCE_COLUMNS: tuple[str, ...] = ("workbook", "sheet_row")

FACT_COLUMNS: tuple[str, ...] = SOURCE_COLUMNS + CONTRACT_COLUMNS

# Columns the drill-down table hides unless every column is asked for.
TECHNICAL_COLUMNS: tuple[str, ...] = ("fx_rate_to_usd", "classification_method", "data_source")

# The columns offered as categorical facets, plus fiscal year.
FACET_COLUMNS: tuple[str, ...] = (
    "country",
    "municipality",
    "state_province",
    "currency",
    "tier",
    "classification_method",
    "fiscal_year",
    "data_source",
    "governance_type",
    "notes",
)

# A submission is one municipality-year; later workbooks revise earlier ones.
SUBMISSION_KEY: tuple[str, ...] = ("country", "state_province", "municipality", "fiscal_year")
SUBMISSION_ORDER: tuple[str, ...] = ("file_modified_at", "workbook", "sheet_row")

# Key of a municipality in the coordinate lookup.
PLACE_KEY: tuple[str, ...] = ("country", "state_province", "municipality")


def _field_type(name: str) -> T.DataType:
    if name == "sheet_row" or name in INTEGER_COLUMNS:
        return T.LongType()
    if name in DOUBLE_COLUMNS:
        return T.DoubleType()
    return T.StringType()


FACT_SCHEMA = T.StructType([T.StructField(c, _field_type(c), True) for c in FACT_COLUMNS])

# Raw workbook rows: lineage columns, then every contract cell as text.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("workbook", T.StringType(), True),
        T.StructField("sheet_row", T.LongType(), True),
        T.StructField("file_modified_at", T.TimestampType(), True),
    ]
    + [T.StructField(c, T.StringType(), True) for c in CONTRACT_COLUMNS]
)
