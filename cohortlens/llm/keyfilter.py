"""A bitmap of hashed keys that is small whatever the number of keys.

It tells which rows cannot have a partner in another table before they are
shuffled.  It never misses a key; with more keys than bits it lets more rows
pass, and the join that follows does the rest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 24  # two megabytes


def key_bitmap(keys: DataFrame, column: str) -> np.ndarray:
    """Bitmap over the leading ``BITS`` bits of a column of 64-bit hashes."""
    at = F.shiftrightunsigned(column, 64 - BITS)
    cells = keys.groupBy(F.shiftright(at, 6).alias("cell")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(`{column}`, {64 - BITS}) & 63 as int))")).alias("bits"))
    out = np.zeros(1 << (BITS - 6), np.uint64)
    found = cells.toPandas()
    out[found["cell"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def may_contain(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - BITS)
    return (bitmap[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) != 0
