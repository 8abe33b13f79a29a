"""Pairs of similarly spelled names, found by equality joins.

Two names at most ``limit`` edits apart share an unedited piece: cut one of
them into ``limit + 1`` pieces and at least one piece occurs in the other,
moved by at most ``limit`` characters.  Both sides are joined on such pieces,
so names are compared only where a piece agrees, never all with all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _piece(length: Column, number: Column, count: int) -> tuple[Column, Column]:
    """(start, size) of a piece of a name of ``length`` characters."""
    start = F.floor(number * length / count).cast("int")
    return start, F.floor((number + 1) * length / count).cast("int") - start


def _own_pieces(name: Column, count: int) -> Column:
    length = F.length(name)

    def piece(number: Column) -> Column:
        start, size = _piece(length, number, count)
        return F.struct(length.alias("length"), number.alias("number"), F.substring(name, start + 1, size).alias("text"))

    return F.transform(F.sequence(F.lit(0), F.lit(count - 1)), piece)


def _possible_pieces(name: Column, limit: int) -> Column:
    """Every piece that a name within ``limit`` edits may share with ``name``."""
    length, count = F.length(name), limit + 1

    def of_length(other: Column) -> Column:
        def of_number(number: Column) -> Column:
            start, size = _piece(other, number, count)
            shifts = F.filter(
                F.sequence(start - limit, start + limit), lambda at: (at >= 0) & (at + size <= length)
            )
            return F.transform(
                shifts,
                lambda at: F.struct(other.alias("length"), number.alias("number"), F.substring(name, at + 1, size).alias("text")),
            )

        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(count - 1)), of_number))

    lengths = F.sequence(F.greatest(length - limit, F.lit(0)), length + limit)
    return F.array_distinct(F.flatten(F.transform(lengths, of_length)))


def similar_names(left: DataFrame, right: DataFrame, name: str, within: Sequence[str], limit: int) -> DataFrame:
    """Rows of ``left`` paired with the rows of ``right`` that are equal in the
    columns ``within`` and whose ``name`` is at most ``limit`` edits away.

    Adds ``distance``.  A pair can appear more than once.  The other columns
    of the two sides must have different names.
    """
    keys = [*within, "__piece"]
    probes = left.withColumn("__piece", F.explode(_possible_pieces(F.col(name), limit)))
    stored = right.withColumn("__piece", F.explode(_own_pieces(F.col(name), limit + 1))).withColumnRenamed(name, "__other")
    pairs = probes.join(stored, keys).withColumn("distance", F.levenshtein(name, "__other", limit))
    return pairs.filter(F.col("distance") >= 0).drop("__piece", "__other")
