"""Small parameter tables built from literals.

Tier lists, presets, picks and similar parameters are a handful of rows.
Building them as literal expressions over a one-row range keeps them on the
JVM: no Python serialization, no RDD, and Catalyst sees their size, so a
join against them is planned as a broadcast of a few bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def literal_table(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """A table of ``rows`` with the DDL ``schema`` ('a string, b int')."""
    struct = T.DataType.fromDDL(schema)
    fields = struct.fields
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    records = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*records)))
