"""One lasting id for each municipality, however its name is spelt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.text import bare_letters, cache_key
from cohortlens.operators.components import linked_groups
from cohortlens.schema import PLACE_KEY, SUBMISSION_ORDER
from cohortlens.sources.facts import stored_facts


def identify(rows: DataFrame) -> DataFrame:
    """Each spelling in ``rows`` with the id of its municipality and the number of its spellings.

    A bilingual spelling such as ``Grand Lac / Big Lake`` has several names.
    Two spellings of one region belong together if all names of one are names
    of the other; case, accents and punctuation don't count.  Spellings are
    compared through their rarest name, so a common name brings no two of its
    many spellings together needlessly.
    """
    spelt = rows.dropna(subset=list(PLACE_KEY)).groupBy(*PLACE_KEY).agg(F.min(F.struct(*SUBMISSION_ORDER)).alias("first"))
    names = F.transform(F.split("municipality", " / "), bare_letters)
    region = F.struct(bare_letters(F.col("country")).alias("country"), bare_letters(F.col("state_province")).alias("region"))
    spelt = spelt.select("*", region.alias("region"), F.sort_array(F.array_distinct(F.filter(names, lambda n: n != ""))).alias("names"))
    # Spellings without any name are nobody else's.
    node = F.when(F.size("names") > 0, F.to_json(F.struct("region", "names"))).otherwise(F.to_json(F.struct(*PLACE_KEY)))
    spelt = spelt.withColumn("node", node).checkpoint()

    sets = spelt.filter(F.size("names") > 0).select("node", "region", "names").distinct()
    named = sets.select("node", "region", "names", F.explode("names").alias("name"))
    common = named.groupBy("region", "name").agg(F.count(F.lit(1)).alias("n"))
    rarest = named.join(common, ["region", "name"]).groupBy("node", "region", "names").agg(F.min(F.struct("n", "name")).getField("name").alias("name"))
    wider = named.select("region", "name", F.col("node").alias("other"), F.col("names").alias("others"))
    links = rarest.join(wider, ["region", "name"]).filter(F.size(F.array_except("names", "others")) == 0).select("node", "other")

    grouped = spelt.join(linked_groups(links), "node", "left").withColumn("member", F.coalesce("member", "node"))
    ids = grouped.groupBy("member").agg(
        F.min(F.struct("first", cache_key().alias("id"))).getField("id").alias("municipality_id"), F.count(F.lit(1)).alias("n_spellings"))
    return grouped.join(ids, "member").select(*PLACE_KEY, "municipality_id", "n_spellings")


def municipality_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lasting id of every spelling of a municipality.

    It is the key of the municipality's earliest row, so later workbooks change
    it only where they show two municipalities to be one.
    """
    return identify(stored_facts(spark, data_dir, with_lineage=True).select(*PLACE_KEY, *SUBMISSION_ORDER))
