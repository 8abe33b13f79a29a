"""Reading the stored tables.

Each table is a Parquet file or folder named ``<name>.parquet`` inside a
data folder.  Reads are lazy, so Catalyst prunes columns and pushes filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of one stored table."""
    return spark.read.parquet(table_path(data_dir, name))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of the files at or below a path."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(hadoop_path).getLength()


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw workbook rows: every cell as text, plus file and row number."""
    return read_table(spark, data_dir, "capex_rows")


def region_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "region_codes")


def coord_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "coord_cache")


def coord_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "coord_overrides")


def places(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "places")


def saved_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_views")


def view_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "view_changes")


def workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workbook_files")
