"""Jobs that learn what the source leaves unstated.

US capex scores and tiers arrive precomputed from per-capita thresholds
that are never published.  Because every score and tier is ordered along
capex per capita, the thresholds can be learned back from the rows
(``cohortlens.operators.learn``) and used to fill missing tiers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.learn import fit_ordinal_thresholds, thresholds_reached
from cohortlens.plans.cohort_jobs import BOTH, facts
from cohortlens.presets import US
from cohortlens.sources.literals import literal_table

SCORES = (0, 1, 2, 3, 4)


def score_training_rows(f: DataFrame) -> DataFrame:
    return f.filter(
        (F.col("country") == US.country)
        & F.col("capex_per_capita").isNotNull()
        & F.col("capex_score").isin(list(SCORES))
    )


def learn_score_thresholds(rows: DataFrame) -> list[float]:
    """Per-capita thresholds for scores 1..4 of scored rows."""
    fitted = fit_ordinal_thresholds(rows, [], "capex_per_capita", "capex_score", len(SCORES))
    return fitted.get((), [])


def learn_us_tier_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least capex per capita of each US capex score 1..4: a row's score
    is the number of these thresholds its value reaches."""
    thresholds = learn_score_thresholds(score_training_rows(facts(spark, data_dir)))
    rows = [(s, float(t)) for s, t in zip(range(1, len(SCORES)), thresholds)]
    return literal_table(spark, rows, "capex_score bigint, min_capex_per_capita double")


def tier_rank_column() -> F.Column:
    """Each country's tiers numbered from the lowest capex per capita up."""
    expr = None
    for p in BOTH:
        for rank, tier in enumerate(reversed(p.tiers)):
            cond = (F.col("country") == p.country) & (F.col("tier") == tier)
            expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr


def labelled_tier_rows(f: DataFrame) -> DataFrame:
    """Rows with a listed tier of their country and a per-capita value."""
    return f.withColumn("tier_rank", tier_rank_column()).filter(
        F.col("tier_rank").isNotNull() & F.col("capex_per_capita").isNotNull()
    )


def fit_tier_model(labelled: DataFrame) -> dict[str, list[float]]:
    """Per country: thresholds between its tiers along capex per capita,
    fitted for both countries in one pass."""
    most = max(len(p.tiers) for p in BOTH)
    fitted = fit_ordinal_thresholds(labelled, ["country"], "capex_per_capita", "tier_rank", most)
    return {p.country: fitted[(p.country,)][: len(p.tiers) - 1] for p in BOTH if (p.country,) in fitted}


def predict_tier(df: DataFrame, model: dict[str, list[float]]) -> F.Column:
    """The tier a country's thresholds assign to each row's capex per capita."""
    expr = None
    for p in BOTH:
        if p.country not in model:
            continue
        rank = thresholds_reached(F.col("capex_per_capita"), model[p.country])
        names = F.array(*[F.lit(t) for t in reversed(p.tiers)])
        value = F.element_at(names, rank + 1)
        cond = F.col("country") == p.country
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr if expr is not None else F.lit(None).cast("string")


def impute_missing_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted tier of each cohort-country row whose tier is missing, from
    thresholds learned on rows whose tier is given."""
    f = facts(spark, data_dir).filter(F.col("country").isin([p.country for p in BOTH]))
    model = fit_tier_model(labelled_tier_rows(f))
    targets = f.filter(F.col("tier").isNull() & F.col("capex_per_capita").isNotNull())
    return targets.select("workbook", "sheet_row", "country", predict_tier(targets, model).alias("predicted_tier"))
