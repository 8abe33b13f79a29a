"""Missing figures worked out from those that are given, and figures that contradict each other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.presets import CANADA, US
from cohortlens.schema import PLACE_KEY

FILLED = ("population", "capex_local", "capex_per_capita", "fx_rate_to_usd", "capex_usd_equiv")
CURRENCIES = {US.country: "USD", CANADA.country: "CAD"}


def _whole(value: Column) -> Column:
    """The nearest whole number, halves up; NULL beyond the range of bigint."""
    return F.floor(value + 0.5).cast("double").try_cast("bigint")


def _fill(rows: DataFrame, column: str, value: Column) -> DataFrame:
    return rows.withColumn(column, F.coalesce(F.col(column), value))


def rates_by_year(rows: DataFrame) -> DataFrame:
    """``fiscal_year, rate`` for every year of ``rows``: the commonest rate given, else that of the last year with any.

    Of equally common rates the smallest counts.  Only distinct years are sorted.
    """
    given = rows.groupBy("fiscal_year", "fx_rate_to_usd").agg(F.count("fx_rate_to_usd").alias("n"))
    usual = given.groupBy("fiscal_year").agg(
        F.min(F.when(F.col("n") > 0, F.struct(-F.col("n"), "fx_rate_to_usd"))).getField("fx_rate_to_usd").alias("usual"))
    years = Window.partitionBy(F.lit(0)).orderBy("fiscal_year")
    return usual.select("fiscal_year", F.last("usual", ignorenulls=True).over(years).alias("rate"))


def fill_figures(rows: DataFrame) -> DataFrame:
    """``rows``, one per municipality and fiscal year, with missing figures filled; ``filled_columns`` names them.

    In this order, each step using what the earlier ones filled: population
    from amount and amount per resident, then from the municipality's years
    around it; the amount; the amount per resident; Canadian exchange rates
    from the same year or the last one before; the amount in US dollars.
    Given figures never change.
    """
    given = rows.select("*", F.struct(*FILLED).alias("__given"))
    both = (F.col("capex_local") > 0) & (F.col("capex_per_capita") > 0)
    out = _fill(given, "population", F.when(both, _whole(F.col("capex_local") / F.col("capex_per_capita"))))

    # One row for each year, so a window holds a handful.
    years = Window.partitionBy(*PLACE_KEY).orderBy("fiscal_year")
    known = F.when(F.col("population").isNotNull(), F.struct("fiscal_year", "population"))
    around = {
        "__before": F.last(known, ignorenulls=True).over(years.rowsBetween(Window.unboundedPreceding, -1)),
        "__after": F.first(known, ignorenulls=True).over(years.rowsBetween(1, Window.unboundedFollowing)),
    }
    out = out.withColumns(around)
    y0, p0, y1, p1 = (F.col(f"{side}.{c}") for side in around for c in ("fiscal_year", "population"))
    line = (p0 * (y1 - y0) + (p1 - p0) * (F.col("fiscal_year") - y0)) / (y1 - y0)
    out = _fill(out, "population", F.when(y0.isNotNull() & y1.isNotNull(), _whole(line)).otherwise(F.coalesce(p0, p1)))

    out = _fill(out, "capex_local", _whole(F.col("capex_per_capita") * F.col("population")))
    out = _fill(out, "capex_per_capita", F.when(F.col("population") > 0, F.col("capex_local") / F.col("population")))
    canadian = F.col("country") == CANADA.country
    rates = rates_by_year(rows.filter(canadian))
    out = _fill(out.join(rates, "fiscal_year", "left"), "fx_rate_to_usd", F.when(canadian, F.col("rate")))
    dollars = F.when(F.col("country") == US.country, F.col("capex_local").cast("double")).otherwise(F.col("capex_local") * F.col("fx_rate_to_usd"))
    out = _fill(out, "capex_usd_equiv", dollars)
    marks = [F.when(F.col(f"__given.{c}").isNull() & F.col(c).isNotNull(), F.lit(c)) for c in FILLED]
    return out.select(*rows.columns, F.array_compact(F.array(*marks)).alias("filled_columns"))


def _differs(value: Column, expected: Column, share: float) -> Column:
    """Whether ``value`` is off by more than a share of ``expected``."""
    return F.abs(value - expected) > share * F.abs(expected)


def contradictions(rows: DataFrame, current: DataFrame) -> DataFrame:
    """``rows`` whose figures contradict each other or their scale, with the names of the ``failed`` checks.

    * ``sign``: a population below 1 or a negative amount;
    * ``per_capita``, ``usd``: an amount per resident or in US dollars that is over 1% off;
    * ``scale``: a score outside its range;
    * ``currency``: not the country's own;
    * ``jump``: against the municipality's last year before in ``current``, a
      population over 25% off, or an amount per resident over ten times as
      high or low.

    Nothing fails for a missing figure.  A municipality's years come as one
    row, so one with very many submissions is spread over tasks.
    """
    history = current.groupBy(*PLACE_KEY).agg(F.collect_list(F.struct("fiscal_year", "population", "capex_per_capita")).alias("__years"))
    year = F.col("fiscal_year")
    earlier = F.array_max(F.filter("__years", lambda y: y["fiscal_year"] < year))
    placed = rows.join(history, list(PLACE_KEY), "left").withColumn("__earlier", earlier)
    country, currency = (F.upper(F.btrim(F.col(c), F.lit(" \t\r\n"))) for c in ("country", "currency"))
    local, head = F.col("capex_local").cast("double"), F.col("capex_per_capita")
    dollars = F.when(country == US.country.upper(), local).when(country == CANADA.country.upper(), local * F.col("fx_rate_to_usd"))
    own = F.lit(None).cast("string")
    for name, code in CURRENCIES.items():
        own = F.when(country == name.upper(), F.lit(code)).otherwise(own)
    outside = lambda c, top: (F.col(c) < 0) | (F.col(c) > top)
    before = F.col("__earlier.capex_per_capita")
    checks = {
        "sign": (F.col("population") < 1, local < 0, head < 0),
        "per_capita": (_differs(head * F.col("population"), local, 0.01),),
        "usd": (_differs(F.col("capex_usd_equiv"), dollars, 0.01),),
        "scale": (outside("capex_score", 4), outside("vision_score_norm", 4), outside("vision_score_raw", 6)),
        "currency": (currency != own,),
        "jump": (_differs(F.col("population").cast("double"), F.col("__earlier.population"), 0.25), head > before * 10, head < before / 10),
    }
    failed = [F.when(_any(tests), F.lit(name)) for name, tests in checks.items()]
    return placed.withColumn("failed", F.array_compact(F.array(*failed))).filter(F.size("failed") > 0).select(*rows.columns, "failed")


def _any(tests: Sequence[Column]) -> Column:
    found = F.lit(False)
    for t in tests:
        found |= F.coalesce(t, F.lit(False))
    return found
