"""A corpus made ready for training, stage by stage.

Each stage takes the documents that the one before kept and returns those it
keeps, with the columns they came with; the last adds the ``size`` of each in
words and how many of them the mix has ``taken``, in place of columns of these
names.  Ids tell documents apart: rows without one are kept by every filtering
stage, and rows that share one stay or go together, so give different texts
different ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.decontamination import benchmark_leaks
from cohortlens.llm.exactdups import exact_duplicates
from cohortlens.llm.mixing import mix_sources
from cohortlens.llm.quality import document_quality
from cohortlens.llm.signaturetree import linked_documents
from cohortlens.session import run_dir
from cohortlens.sources.tables import read_table


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    return docs.join(gone.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return _without(docs, document_quality(spark, sf_dir, docs).filter("predicted = 0"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space: the one with the smallest id."""
    return _without(docs, exact_duplicates(docs).filter("not kept").withColumnRenamed("id", "doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by 80% equal five-word n-grams: the one with the smallest id."""
    groups = linked_documents(docs, length=5, percent=80)
    return _without(docs, groups.filter("id != component_id").withColumnRenamed("id", "doc_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return _without(docs, benchmark_leaks(spark, sf_dir, docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix uses, with the words it takes from each, repeats counted."""
    own = [F.col(f"doc.`{c}`") for c in docs.columns if c.lower() not in ("size", "taken")]
    return mix_sources(docs, F.array("source"), carry=True).filter("taken > 0").select(*own, "size", "taken")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("mixing sources", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written to the shared folder and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
