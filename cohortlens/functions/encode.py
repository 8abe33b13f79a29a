"""Colour, quadrant and jitter columns for maps and charts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.presets import (
    FILL_ALPHA,
    JITTER_HALF_WIDTH,
    JITTER_SEED,
    QUADRANT_SPLIT,
    TIER_COLORS_HEX,
    TIER_COLORS_RGB,
    UNKNOWN_TIER_HEX,
    UNKNOWN_TIER_RGB,
)


def _rgba(rgb: tuple[int, int, int]) -> Column:
    return F.array(*[F.lit(v).cast("int") for v in (*rgb, FILL_ALPHA)])


def fill_color(tier: str = "tier") -> Column:
    """[r, g, b, 180] of the tier; grey for any other tier or NULL."""
    expr = None
    for name, rgb in TIER_COLORS_RGB.items():
        cond = F.col(tier) == F.lit(name)
        expr = F.when(cond, _rgba(rgb)) if expr is None else expr.when(cond, _rgba(rgb))
    return expr.otherwise(_rgba(UNKNOWN_TIER_RGB))


def hex_color(tier: str = "tier") -> Column:
    """Chart colour of the tier; grey-blue for any other tier or NULL."""
    expr = None
    for name, hx in TIER_COLORS_HEX.items():
        cond = F.col(tier) == F.lit(name)
        expr = F.when(cond, F.lit(hx)) if expr is None else expr.when(cond, F.lit(hx))
    return expr.otherwise(F.lit(UNKNOWN_TIER_HEX))


def score_quadrant(capex: str = "capex_score", vision: str = "vision_score_norm", split: float = QUADRANT_SPLIT) -> Column:
    """Quadrant of the two scores, split at ``split`` (at or above is high).

    Low/low 'Niche Players', high/low 'Challengers', low/high 'Visionaries',
    high/high 'Leaders'; NULL when either score is NULL.
    """
    x_high = F.col(capex) >= F.lit(split)
    y_high = F.col(vision) >= F.lit(split)
    return (
        F.when(F.col(capex).isNull() | F.col(vision).isNull(), F.lit(None).cast("string"))
        .when(x_high & y_high, F.lit("Leaders"))
        .when(x_high, F.lit("Challengers"))
        .when(y_high, F.lit("Visionaries"))
        .otherwise(F.lit("Niche Players"))
    )


_UNIT_BITS = 53


def unit_hash(axis: str, seed: int, *columns: str) -> Column:
    """A value in [0, 1) from a 64-bit hash of the seed, the axis and the
    row's values: the same on every run however the data are split."""
    h = F.xxhash64(F.lit(seed), F.lit(axis), *[F.col(c) for c in columns])
    return F.pmod(h, F.lit(1 << _UNIT_BITS)).cast("double") / F.lit(float(1 << _UNIT_BITS))


def jitter(value: str, axis: str, key: tuple[str, ...], seed: int = JITTER_SEED, half_width: float = JITTER_HALF_WIDTH) -> Column:
    """``value`` moved by a deterministic offset in [-half_width, half_width)."""
    offset = unit_hash(axis, seed, *key) * F.lit(2 * half_width) - F.lit(half_width)
    return F.col(value).cast("double") + offset
