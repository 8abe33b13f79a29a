"""Nearest neighbours, along a line and on the globe.

Both searches work on distinct places: of the rows at one place only the few
that can be anyone's neighbours are compared, so a place with very many rows
costs no more than others.  No task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.ranking import with_positions

EARTH_RADIUS_KM = 6371.0
# Cells are 16,384 km wide and halve 18 times, down to 63 m.
_WIDEST_KM = 16384.0
_LEVELS = 18


def _first_at_each_place(rows: DataFrame, place: Sequence[str], ties: Sequence[str], carried: Sequence[str], k: int) -> DataFrame:
    """One row per place with its first ``k + 1`` rows in the order of ``ties``: any row needs ``k`` others at most."""
    order = F.row_number().over(Window.partitionBy(*place).orderBy(*ties))
    first = rows.withColumn("__n", order).filter(F.col("__n") <= k + 1)
    return first.groupBy(*place).agg(F.collect_list(F.struct(*ties, *carried)).alias("__here"))


def _ranked_others(rows: DataFrame, found: DataFrame, place: Sequence[str], ties: Sequence[str], k: int, rank: str) -> DataFrame:
    """Each row beside the nearest ``k`` of its place's list that are not the row itself."""
    others = F.slice(F.filter("__near", lambda x: ~_all_equal(x, ties)), 1, k)
    return (
        rows.join(found, list(place))
        .select(*rows.columns, F.posexplode(others).alias("__at", "neighbour"))
        .withColumn(rank, F.col("__at") + 1).drop("__at")
    )


def _all_equal(item: Column, columns: Sequence[str]) -> Column:
    same = F.lit(True)
    for c in columns:
        same &= item.getField(c) == F.col(c)
    return same


def nearest_by_value(
    rows: DataFrame, group: Sequence[str], value: str, ties: Sequence[str], carried: Sequence[str] = (), k: int = 5, rank: str = "rank"
) -> DataFrame:
    """For each row the ``k`` others of its group whose ``value``, a whole number, is nearest to its own.

    ``ties`` tell rows of a group apart and order those that are equally near.
    Adds ``rank`` from 1 and the struct ``neighbour`` with ``distance``,
    ``ties``, ``value`` and ``carried``.  Distinct values are numbered in order
    over all groups, and each is compared with the ``k`` before and after it.
    """
    place = [*group, value]
    numbered = with_positions(_first_at_each_place(rows, place, ties, carried, k), [F.asc(c) for c in place], "__position")
    shift = F.explode(F.sequence(F.lit(-k), F.lit(k)))
    offered = numbered.select(
        *[F.col(c).alias(f"__of_{c}") for c in place], "__here", "__position", shift.alias("__shift")
    ).withColumn("__position", F.col("__position") + F.col("__shift"))
    same_group = F.lit(True)
    for c in group:
        same_group &= F.col(c).eqNullSafe(F.col(f"__of_{c}"))
    distance = F.abs(F.col(value) - F.col(f"__of_{value}"))
    near = F.transform("__here", lambda x: F.struct(
        distance.alias("distance"), *[x.getField(c).alias(c) for c in ties],
        F.col(f"__of_{value}").alias(value), *[x.getField(c).alias(c) for c in carried]))
    found = (
        numbered.select(*place, "__position").join(offered, "__position").filter(same_group)
        .groupBy(*place).agg(F.slice(F.sort_array(F.flatten(F.collect_list(near))), 1, k + 1).alias("__near"))
    )
    return _ranked_others(rows, found, place, ties, k, rank)


def _distance_km(a: str, b: str) -> Column:
    """Great-circle distance between positions whose columns begin with ``a`` and ``b``."""
    north, east = (F.radians(F.col(f"{b}{c}") - F.col(f"{a}{c}")) / 2 for c in ("lat", "lon"))
    part = F.pow(F.sin(north), 2) + F.cos(F.radians(f"{a}lat")) * F.cos(F.radians(f"{b}lat")) * F.pow(F.sin(east), 2)
    return F.round(2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(part))), 3)


def _cell(level: Column, at: Column) -> Column:
    return F.floor((at + EARTH_RADIUS_KM) * F.pow(F.lit(2.0), level) / _WIDEST_KM)


def _cube(level: Column, cells: Sequence[Column]) -> Column:
    """Level and cell numbers, each below 2 to the power of ``_LEVELS``, as one whole number."""
    packed = level.cast("bigint")
    for cell in cells:
        packed = packed * (1 << _LEVELS) + cell
    return packed.alias("cube")


def nearest_on_globe(rows: DataFrame, group: Sequence[str], ties: Sequence[str], k: int = 5, rank: str = "rank") -> DataFrame:
    """For each row the ``k`` others of its group at the smallest great-circle distance.

    ``rows`` have ``lat`` and ``lon`` in degrees, never NULL.  Distances are in
    km, rounded to three decimals; ``ties`` as in ``nearest_by_value``.  Adds
    ``rank`` and the struct ``neighbour`` with ``distance`` and ``ties``.

    Space is cut into cubes, so neither the date line nor a pole is special.
    Each position takes the smallest cube around it that holds ``k`` others.
    The farthest of these bounds the search, and only cubes of the same size
    that come within that distance are looked through.
    """
    place = [*group, "lat", "lon"]
    radius = F.lit(EARTH_RADIUS_KM) * F.cos(F.radians("lat"))
    axes = {"x": radius * F.cos(F.radians("lon")), "y": radius * F.sin(F.radians("lon")), "z": F.lit(EARTH_RADIUS_KM) * F.sin(F.radians("lat"))}
    here = _first_at_each_place(rows, place, ties, (), k).select("*", *[v.alias(a) for a, v in axes.items()]).checkpoint()
    level = F.explode(F.sequence(F.lit(0), F.lit(_LEVELS))).alias("level")
    cube = [*group, "cube"]
    own_cube = _cube(F.col("level"), [_cell(F.col("level"), F.col(a)) for a in axes])
    # Every position stands in a cube of each level, so these rows carry no names.
    celled = here.select("*", F.size("__here").alias("n"), level).select(*place, "n", own_cube)
    full = celled.groupBy(*cube).agg(F.sum("n").alias("held")).filter(F.col("held") > k).select(*cube)
    # Cubes of a deeper level have greater numbers.
    found = F.shiftright(F.max("cube"), len(axes) * _LEVELS).cast("int")
    deepest = celled.join(full, cube).groupBy(*place).agg(found.alias("level"))
    own = here.drop("__here").join(deepest, place, "left").withColumn("level", F.coalesce("level", F.lit(0)))

    targets = celled.withColumnsRenamed({"lat": "to_lat", "lon": "to_lon"})
    distance = _distance_km("", "to_").alias("distance")
    measured = own.select(*place, own_cube).join(targets, cube).select(*place, F.array_repeat(distance, F.col("n")).alias("d"))
    nearest = F.slice(F.sort_array(F.flatten(F.collect_list("d"))), 1, k + 1)
    bounds = measured.groupBy(*place).agg(F.element_at(nearest, -1).alias("within"))

    # A metre more, as distances are rounded; a chord is never longer than its arc.
    reach = F.col("within") + 0.002
    asked = own.join(bounds, place)
    last = F.pow(F.lit(2.0), F.col("level")).cast("bigint") - 1
    for a in axes:
        low, high = _cell(F.col("level"), F.col(a) - reach), _cell(F.col("level"), F.col(a) + reach)
        asked = asked.withColumn(f"c{a}", F.explode(F.sequence(F.greatest(low, F.lit(0)), F.least(high, last))))
    asked = asked.select(*place, "within", _cube(F.col("level"), [F.col(f"c{a}") for a in axes]))

    # Only positions within the distance are gathered and named, not all that the cubes hold.
    reached = asked.join(targets, cube).select(*place, "to_lat", "to_lon", "within", distance).filter(F.col("distance") <= F.col("within"))
    named = here.select(*group, F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), "__here")
    reached = reached.drop("within").join(named, [*group, "to_lat", "to_lon"])
    near = F.transform("__here", lambda x: F.struct(F.col("distance"), *[x.getField(c).alias(c) for c in ties]))
    closest = F.slice(F.sort_array(F.flatten(F.collect_list(near))), 1, k + 1)
    return _ranked_others(rows, reached.groupBy(*place).agg(closest.alias("__near")), place, ties, k, rank)
