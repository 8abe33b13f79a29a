"""Sorting, numbering and top-k.

Spark has no row order of its own, so every ranking here names a complete
order, with ``workbook`` and ``sheet_row`` as the tie key for fact rows.

* Global numbering (``with_positions``) never uses an unpartitioned window,
  which would pull every row into one task.  It range-partitions with
  ``orderBy``, tags rows with ``monotonically_increasing_id`` (partition
  index in the high bits, row index in the low bits), checkpoints the tagged
  rows to the shared folder so the tags are fixed once, and adds each
  partition's offset from a table holding one count per partition.
* Top-k per group uses ``row_number() <= k`` over a partitioned window,
  which Spark turns into a map-side ``WindowGroupLimit``: every input
  partition keeps at most k rows per group before the shuffle, so a group
  holding a third of all rows ships only k rows per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.presets import SHOW_ALL_UP_TO, TOP_GROUPS, TOP_K
from cohortlens.session import ensure_checkpoint_dir

FACT_TIE_KEY: tuple[str, ...] = ("workbook", "sheet_row")

_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def with_positions(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Number rows 1..n in ``order`` without sending them to one task.

    The sorted, tagged rows are checkpointed (a reliable checkpoint in the
    shared folder): the range boundaries and tags are then computed once,
    the counts are taken from the very rows that get numbered, and a lost
    executor cannot change them.  The counts table holds one row per
    partition, so it stays small however large the input is; it is
    broadcast back.
    """
    rid = "__rid"
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order) if order else df
    tagged = ordered.withColumn(rid, F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col(rid), _ROW_BITS)
    counts = tagged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    numbered = tagged.join(F.broadcast(offsets), part == F.col("__part"), "inner")
    return numbered.select(
        (F.col("__offset") + F.col(rid).bitwiseAND(F.lit(_ROW_MASK)) + F.lit(1)).alias(position),
        *[F.col(c) for c in df.columns],
    )


def with_group_rank(df: DataFrame, group: Sequence[str], value: str, rank: str, size: str) -> DataFrame:
    """Add each row's rank by ``value`` within its group, the greatest first, and the group's size.

    Equal values share a rank and the next one is skipped.  Rows are numbered
    over all groups at once, so a group of any size spreads over tasks.
    """
    keys = list(group)
    numbered = with_positions(df.select(*keys, value), [*map(F.asc, keys), F.desc(value)], "__position")
    values = numbered.groupBy(*keys, value).agg(F.min("__position").alias("__first"))
    groups = numbered.groupBy(*keys).agg(F.min("__position").alias("__start"), F.count(F.lit(1)).alias(size))
    ranks = values.join(groups, keys).select(*keys, value, (F.col("__first") - F.col("__start") + 1).alias(rank), size)
    return df.join(ranks, [*keys, value]).select(*df.columns, rank, size)


def sort_order(column: str, direction: str = "asc") -> Column:
    """NULLs last either way; 'asc' ascends and any other value descends."""
    return F.asc_nulls_last(column) if direction == "asc" else F.desc_nulls_last(column)


def sort_nulls_last(
    df: DataFrame,
    column: str | None,
    direction: str = "asc",
    tie_key: Sequence[str] = FACT_TIE_KEY,
    position: str | None = "position",
) -> DataFrame:
    """Sort by one column, NULLs last; an unknown column leaves rows unsorted.

    With ``position`` set the result carries its 1-based rank, so the order
    survives any later shuffle.
    """
    ties = [F.asc(c) for c in tie_key if c in df.columns]
    if column and column in df.columns:
        order = [sort_order(column, direction), *ties]
    else:
        order = []
    if position is None:
        return df.orderBy(*order) if order else df
    return with_positions(df, order, position)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their 1-based rank."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def top_bottom(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    tie_key: Sequence[str] = FACT_TIE_KEY,
    k: int = TOP_K,
    all_up_to: int = SHOW_ALL_UP_TO,
    tags: tuple[str, str, str] = ("All", "Top 10", "Bottom 10"),
) -> DataFrame:
    """Rank rows by ``value`` descending within each group.

    A group of at most ``all_up_to`` rows comes back whole, tagged
    ``tags[0]``; a larger one gives ranks 1..k (``tags[1]``) and n-k+1..n
    (``tags[2]``).  Bottom rows come from the fully reversed order, so tied
    rows never land in both halves.  Ranks run 1..n over the whole group.
    """
    group = list(group)
    desc = [F.desc(value), *[F.asc(c) for c in tie_key]]
    asc = [F.asc(value), *[F.desc(c) for c in tie_key]]
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("__n"))
    head = top_k_per_group(df, group, desc, max(k, all_up_to), "rank")
    tail = top_k_per_group(df, group, asc, k, "__rev")
    head = head.join(sizes, group, "inner")
    tail = tail.join(sizes, group, "inner").filter(F.col("__n") > all_up_to)
    head = head.filter((F.col("__n") <= all_up_to) | (F.col("rank") <= k)).withColumn(
        "group_tag", F.when(F.col("__n") <= all_up_to, F.lit(tags[0])).otherwise(F.lit(tags[1]))
    )
    tail = tail.withColumn("rank", F.col("__n") - F.col("__rev") + 1).withColumn("group_tag", F.lit(tags[2]))
    cols = [c for c in df.columns]
    return head.select(*cols, F.col("rank").cast("bigint").alias("rank"), "group_tag").unionByName(
        tail.select(*cols, F.col("rank").cast("bigint").alias("rank"), "group_tag")
    )


def top_groups(
    rollup: DataFrame,
    value: str = "weighted_avg",
    key: str = "state_province",
    k: int = TOP_GROUPS,
    count_name: str = "n_groups",
) -> DataFrame:
    """The ``k`` groups with the highest ``value`` (NULL lowest, ties by key),
    presented ascending, with the number of groups counted before the cut."""
    n_groups = rollup.agg(F.count(F.lit(1))).scalar()
    top = rollup.orderBy(F.desc_nulls_last(value), F.asc(key)).limit(k)
    return top.withColumn(count_name, n_groups).orderBy(F.asc_nulls_first(value), F.desc(key))
