"""Session settings and the shared folder jobs write into.

Jobs that persist tables, checkpoints or exports write below the folder the
cluster names in ``spark.checkpoint.dir``.  That folder is shared by all
executors (HDFS, object storage or a network mount), so output survives the
loss of any single machine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings the jobs are designed around on a large cluster.  Adaptive
# execution coalesces small shuffle partitions, splits skewed join
# partitions (a municipality key holding a large share of rows) and turns a
# join into a broadcast at run time when one side proves small.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    # Let Spark remove checkpoint files of numbered results it no longer needs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def with_recommended_conf(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply ``RECOMMENDED_CONF`` to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a machine-local default would lose
    data when an executor goes away.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        current = spark.sparkContext.getCheckpointDir()
        configured = current if current else None
    if not configured:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/cohortlens/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable by wiring the configured folder."""
    shared_dir(spark)
