"""Keyed merges: latest row per key, and ordered batches of edits.

Both reduce each key with ``max`` over a struct whose leading fields are the
ordering, which Spark aggregates partially before the shuffle.  A key holding
a third of all rows therefore ships one partial row per input partition,
never the whole key into one task, and no window sorts a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import strip_whitespace


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per complete key: the row greatest in ``order`` (compared
    field by field).  Rows with a NULL key part are left out; exact repeats
    collapse into one."""
    key = list(key)
    rest = [c for c in df.columns if c not in key and c not in order]
    complete = df.dropna(how="any", subset=key)
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]).alias("__row")
    best = complete.groupBy(*key).agg(F.max(packed).alias("__row"))
    return best.select(*key, *[F.col(f"__row.{c}").alias(c) for c in list(order) + rest]).select(*df.columns)


def upsert_latest(current: DataFrame | None, incoming: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Merge ``incoming`` into ``current``: per key the greatest row wins, so
    late rows never replace newer ones and replaying a batch changes nothing."""
    rows = incoming if current is None else current.select(*incoming.columns).unionByName(incoming)
    return latest_per_key(rows, key, order)


def apply_view_changes(views: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply saves and deletes, in ``changed_at`` then ``change_id`` order.

    Per name (trimmed of surrounding white space): the last delete wins over
    everything before it.  Saves after it update the view: when the view
    existed before the batch and no delete intervened, ``id`` and
    ``created_at`` are kept and only ``config_json`` changes; otherwise the
    first save after the last delete inserts it (``id`` = change id,
    ``created_at`` = change time) and the last save sets the config.  A
    delete of an unknown name changes nothing.
    """
    c = changes.select(
        strip_whitespace(F.col("name")).alias("name"),
        F.lower(F.col("op")).alias("op"),
        "config_json",
        "changed_at",
        "change_id",
    )
    seq = F.struct("changed_at", "change_id")
    is_delete = F.col("op") == "delete"
    is_save = F.col("op") == "save"
    last_delete = c.groupBy("name").agg(F.max(F.when(is_delete, seq)).alias("last_delete"))
    tail = c.join(last_delete, "name", "inner").filter(
        is_save & (F.col("last_delete").isNull() | (seq > F.col("last_delete")))
    )
    saves = tail.groupBy("name").agg(
        F.min(F.struct("changed_at", "change_id")).alias("first_save"),
        F.max(F.struct("changed_at", "change_id", "config_json")).alias("last_save"),
    )
    edits = last_delete.join(saves, "name", "left")
    merged = views.join(edits, "name", "full_outer")
    existed = F.col("id").isNotNull()
    deleted = F.col("last_delete").isNotNull()
    saved = F.col("last_save").isNotNull()
    keep_identity = existed & ~deleted
    out = merged.select(
        F.when(keep_identity, F.col("id")).otherwise(F.col("first_save.change_id")).alias("id"),
        "name",
        F.when(saved, F.col("last_save.config_json")).otherwise(F.col("config_json")).alias("config_json"),
        F.when(keep_identity, F.col("created_at")).otherwise(F.col("first_save.changed_at")).alias("created_at"),
        (existed & ~deleted) | saved,
    )
    alive = out.columns[-1]
    return out.filter(F.col(alive)).select("id", "name", "config_json", "created_at")


def upsert_by_key(table: DataFrame, changes: DataFrame, key: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Insert rows of new keys; for existing keys replace only ``payload``
    columns and keep the rest (ids, creation times).  ``changes`` holds one
    row per key with every column of ``table``."""
    key = list(key)
    other = [c for c in table.columns if c not in key]
    incoming = changes.select(*key, *[F.col(c).alias(f"__new_{c}") for c in other], F.lit(True).alias("__changed"))
    merged = table.withColumn("__present", F.lit(True)).join(incoming, key, "full_outer")
    out = []
    for c in other:
        new, old = F.col(f"__new_{c}"), F.col(c)
        if c in payload:
            out.append(F.when(F.col("__changed").isNotNull(), new).otherwise(old).alias(c))
        else:
            out.append(F.when(F.col("__present").isNotNull(), old).otherwise(new).alias(c))
    return merged.select(*key, *out).select(*table.columns)


def delete_by_key(table: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Remove rows whose key is listed; unknown keys change nothing."""
    return table.join(keys.select(*key).distinct(), list(key), "left_anti")
