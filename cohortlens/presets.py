"""Country presets and fixed display dimensions.

The two country cohorts run the same pipeline with different parameters.
They differ in currency, coverage and fiscal year and are never added
together.
"""

from __future__ import annotations

from dataclasses import dataclass

# The four tiers in display order.
TIER_ORDER: tuple[str, ...] = ("Leaders", "Challengers", "Visionaries", "Niche Players")

# Tier colours: RGB for map layers, hex for charts.
TIER_COLORS_RGB: dict[str, tuple[int, int, int]] = {
    "Leaders": (34, 197, 94),
    "Challengers": (37, 99, 235),
    "Visionaries": (139, 92, 246),
    "Niche Players": (107, 114, 128),
}
TIER_COLORS_HEX: dict[str, str] = {
    "Leaders": "#22c55e",
    "Challengers": "#2563eb",
    "Visionaries": "#8b5cf6",
    "Niche Players": "#6b7280",
}
# Colour of an unknown or missing tier.
UNKNOWN_TIER_RGB: tuple[int, int, int] = (160, 160, 160)
UNKNOWN_TIER_HEX = "#6b7280"
# Alpha channel of every map fill colour.
FILL_ALPHA = 180

# Map bubble sizes: full radius per metric and the smallest share of it.
RADIUS_TOTAL = 60000.0
RADIUS_PER_CAPITA = 40000.0
RADIUS_FLOOR = 0.05

# Ranking and rollup sizes shown on the cohort pages.
TOP_K = 10
SHOW_ALL_UP_TO = 20
TOP_GROUPS = 25
HISTOGRAM_BINS = 25
MAX_PICKS = 3

# Scores at or above this value count as high in the score quadrants.
QUADRANT_SPLIT = 2.0
# Half-width of the scatter jitter and its default seed.
JITTER_HALF_WIDTH = 0.15
JITTER_SEED = 42


@dataclass(frozen=True)
class CohortPreset:
    """Parameters of one country page."""

    country: str
    currency: str
    tiers: tuple[str, ...]
    filter_fiscal_year: bool
    country_name: str

    @property
    def tier_list(self) -> list[str]:
        return list(self.tiers)


US = CohortPreset(
    country="US",
    currency="USD",
    tiers=TIER_ORDER,
    filter_fiscal_year=False,
    country_name="United States",
)
CANADA = CohortPreset(
    country="Canada",
    currency="CAD",
    tiers=("Leaders", "Visionaries"),
    filter_fiscal_year=True,
    country_name="Canada",
)

PRESETS: dict[str, CohortPreset] = {"US": US, "Canada": CANADA}


def preset(country: str) -> CohortPreset:
    try:
        return PRESETS[country]
    except KeyError:
        raise ValueError(f"unknown cohort preset {country!r}; expected one of {sorted(PRESETS)}") from None
