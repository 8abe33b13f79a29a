"""View evaluation on awkward specs, and writers that start together."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import AnalysisException
from tables import raw_frame, raw_record

from cohortlens.operators.filters import fact_projection
from cohortlens.sources.facts import stored_facts
from cohortlens.sources.ingest import type_fact_rows
from cohortlens.sources.runs import newest_run, read_run, write_run


def made_up_facts(spark):
    rows = [
        raw_record(workbook="w", sheet_row=i, country="US", municipality=f"m{i % 3}", tier="Leaders", population=str(10 * i), notes=str(9 + 191 * (i % 2)))
        for i in range(1, 7)
    ]
    return fact_projection(type_fact_rows(raw_frame(spark, rows)))


def test_first_reads_that_start_together(spark, small_dir, tmp_path):
    """A copy of the raw table, so that nothing has typed it before."""
    spark.read.parquet(f"{small_dir}/capex_rows.parquet").write.parquet(f"{tmp_path}/capex_rows.parquet")
    n = spark.read.parquet(f"{tmp_path}/capex_rows.parquet").count()
    with ThreadPoolExecutor(4) as pool:
        counts = list(pool.map(lambda _: stored_facts(spark, str(tmp_path)).count(), range(4)))
    assert counts == [n] * 4 and stored_facts(spark, str(tmp_path)).count() == n


def test_second_merge_fails_and_loses_nothing(spark, tmp_path):
    """Two jobs that read the same run: only one of them can write the next."""
    table = str(tmp_path / "t")
    write_run(spark.range(3), table)
    last = newest_run(spark, table)
    write_run(spark.range(4), table, after=last)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_run(spark.range(9), table, after=last, takeover=True)
    assert read_run(spark, table).count() == 4


def test_stopped_run_blocks_no_reader(spark, tmp_path):
    table = str(tmp_path / "t")
    assert read_run(spark, table) is None
    write_run(spark.range(3), table)
    # What a job leaves behind that is stopped while it writes.
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/run-000002")
    assert read_run(spark, table).count() == 3
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_run(spark.range(6), table, after=1)
    assert write_run(spark.range(6), table, after=1, takeover=True) == (3, 6)
    assert write_run(spark.range(7), table) == (4, 7) and read_run(spark, table).count() == 7
