"""Rows as they were current at given moments."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_at(rows: DataFrame, key: Sequence[str], order: Sequence[str], dates: Sequence[datetime.date]) -> DataFrame:
    """For each date and complete key, the row that was the latest at the end of that day in UTC.

    The first column of ``order`` is the time of a row; ties go by the others.
    Adds ``as_of`` and ``superseded_at``, the time of the key's next row, NULL
    while there is none.

    Rows between two of the dates are reduced to one before they meet, so a
    key with very many rows brings at most one for each date to a task.
    """
    key, dates = list(key), sorted(set(dates))
    when = order[0]
    ends = [datetime.datetime.combine(d, datetime.time(), datetime.UTC) + datetime.timedelta(days=1) for d in dates]
    # Number of the first date that a row counts for.
    since = F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= F.col(when)))
    rest = [c for c in rows.columns if c not in key and c not in order]
    packed = F.struct(*order, *rest)
    spans = (
        rows.dropna(subset=[*key, when]).groupBy(*key, since.alias("__since"))
        .agg(F.max(packed).alias("__row"), F.min(when).alias("__begun"))
    )
    later = Window.partitionBy(*key).orderBy("__since")
    until = F.coalesce(F.lead("__since").over(later), F.lit(len(dates)))
    held = spans.withColumn("__until", until).withColumn("superseded_at", F.lead("__begun").over(later))
    days = F.expr("slice(__dates, __since + 1, __until - __since)")
    return (
        held.filter(F.col("__since") < len(dates)).withColumn("__dates", F.array(*map(F.lit, dates)))
        .select(F.explode(days).alias("as_of"), *key, "__row.*", "superseded_at")
        .select("as_of", *rows.columns, "superseded_at")
    )
