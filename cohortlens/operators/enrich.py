"""Coordinate enrichment by keyed joins.

The coordinate lookup (the *gazetteer*) maps ``country|region|municipality``
to a position.  An entry has three states: a hit (lat, lon, display), a
recorded miss (NULL position: looked up once, not found, never retried), or
no entry at all (never looked up).  Manual overrides always win.

Every step is an equi-join on the lookup key.  The lookup grows with the
data, so no side is forced into a broadcast; adaptive execution picks a
broadcast at run time when a side turns out small and splits skewed keys.
Fact rows without a complete key cannot match, so they get a salted join
key that spreads them over partitions instead of piling them into the one
partition NULL would hash to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import cache_key, country_display_name, place_query
from cohortlens.schema import PLACE_KEY, SOURCE_COLUMNS

LOOKUP_COLUMNS = ("cache_key", "lat", "lon", "display")
_SALT_BUCKETS = 4096


def cache_entries(cache: DataFrame) -> DataFrame:
    """Stored cache rows as (cache_key, lat, lon, display)."""
    return cache.select(
        "cache_key",
        F.col("coord.lat").alias("lat"),
        F.col("coord.lon").alias("lon"),
        F.col("coord.display").alias("display"),
    )


def apply_overrides(entries: DataFrame, overrides: DataFrame) -> DataFrame:
    """The effective lookup: override entries replace or add keys.

    Adds ``source``: 'override' for manual entries, 'cache' otherwise.
    """
    ovr = overrides.select(*LOOKUP_COLUMNS).withColumn("source", F.lit("override"))
    kept = entries.select(*LOOKUP_COLUMNS).join(ovr.select("cache_key"), "cache_key", "left_anti")
    return kept.withColumn("source", F.lit("cache")).unionByName(ovr)


def _salted_key(df: DataFrame, key: F.Column) -> F.Column:
    """The key itself, or for a NULL key a value no lookup key can equal,
    spread over ``_SALT_BUCKETS`` buckets by a hash of the row."""
    rows = [c for c in SOURCE_COLUMNS if c in df.columns] or df.columns
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in rows]), F.lit(_SALT_BUCKETS))
    return F.coalesce(key, F.concat(F.lit("\u0000"), salt.cast("string")))


def attach_coords(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lon`` by exact three-part key; row count unchanged.

    A missing entry, a recorded miss or a NULL key part gives NULL
    coordinates.  ``lookup`` must hold one row per key.
    """
    right = lookup.select(F.col("cache_key").alias("__key"), F.col("lat").alias("__lat"), F.col("lon").alias("__lon"))
    left = df.withColumn("__key", _salted_key(df, cache_key()))
    joined = left.join(right, "__key", "left")
    return joined.select(*df.columns, F.col("__lat").alias("lat"), F.col("__lon").alias("lon"))


def distinct_keys(df: DataFrame) -> DataFrame:
    """Distinct complete (country, region, municipality) keys with cache_key."""
    rows = df.select(*PLACE_KEY).dropna(how="any").distinct()
    return rows.withColumn("cache_key", cache_key())


def lookup_keys(df: DataFrame) -> DataFrame:
    """The municipality behind each lookup key of ``df``; of several whose
    names join to the same key, the smallest."""
    complete = df.select(*PLACE_KEY).dropna(how="any")
    places = complete.groupBy(cache_key().alias("cache_key")).agg(F.min(F.struct(*PLACE_KEY)).alias("place"))
    return places.select("place.*", "cache_key")


def missing_keys(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Keys absent from the lookup or recorded there as misses."""
    usable = lookup.filter(F.col("lat").isNotNull()).select("cache_key")
    return distinct_keys(df).join(usable, "cache_key", "left_anti").select(*PLACE_KEY, "cache_key")


def resolve_keys(keys: DataFrame, places: DataFrame) -> DataFrame:
    """Look keys up in the place directory by exact query text.

    A key without a matching place becomes a recorded miss.
    """
    queries = keys.withColumn("__query", place_query(country_display_name()))
    found = places.select(
        F.col("query").alias("__query"), F.col("lat"), F.col("lon"), F.col("display")
    )
    return queries.join(found, "__query", "left").select(*LOOKUP_COLUMNS)


def refresh_lookup(
    facts: DataFrame,
    entries: DataFrame,
    overrides: DataFrame,
    places: DataFrame,
    force: bool = False,
) -> DataFrame:
    """The lookup brought up to date for every complete key of ``facts``.

    Overrides always apply.  Without ``force`` every existing entry is kept,
    recorded misses and unused keys included; with ``force`` old entries are
    discarded.  Keys still without an entry are resolved once against
    ``places``; unresolved keys are recorded as misses.  Running it again on
    its own output changes nothing.
    """
    base = overrides.select(*LOOKUP_COLUMNS)
    if not force:
        base = apply_overrides(entries, overrides).select(*LOOKUP_COLUMNS)
    todo = lookup_keys(facts).join(base.select("cache_key"), "cache_key", "left_anti")
    return base.unionByName(resolve_keys(todo, places))
