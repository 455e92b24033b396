"""Streaming jobs read split, shuffled input across restarts and end with the batch result."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from staffgrid import schemas
from staffgrid.plans import analytics
from staffgrid.sources.tables import Tables
from staffgrid.streaming import change_log
from staffgrid.streaming.common import run_until_caught_up
from tests.compare import rows_of


def split_into_files(df, folder, parts, seed):
    """Write ``df`` as ``parts`` Parquet files in a random order of rows, one file per part."""
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    for p in range(parts):
        shuffled.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p}")


def test_change_log_streams_across_restart(spark, sf001):
    t = Tables(spark, sf001)
    work = tempfile.mkdtemp(prefix="stream-test-")
    split_into_files(t.employee_change_log, f"{work}/all", 4, seed=3)
    src = f"{work}/src"
    # First run sees two of the four files, the restart sees all of them.
    for p in (0, 1):
        spark.read.schema(schemas.EMPLOYEE_CHANGE_LOG).parquet(f"{work}/all/part{p}").write.mode("append").parquet(src)
    run_until_caught_up(change_log.start_employment_state_stream(spark, src, f"{work}/state", f"{work}/ck1",
                                                                  max_files=1))
    run_until_caught_up(change_log.start_hourly_change_counts_stream(spark, src, f"{work}/hourly", f"{work}/ck2",
                                                                      max_files=1))
    for p in (2, 3):
        spark.read.schema(schemas.EMPLOYEE_CHANGE_LOG).parquet(f"{work}/all/part{p}").write.mode("append").parquet(src)
    run_until_caught_up(change_log.start_employment_state_stream(spark, src, f"{work}/state", f"{work}/ck1",
                                                                  max_files=1))
    run_until_caught_up(change_log.start_hourly_change_counts_stream(spark, src, f"{work}/hourly", f"{work}/ck2",
                                                                      max_files=1))
    state = change_log.read_employment_state(spark, f"{work}/state")
    status = analytics.status_transition_counts(t)
    expected = {r.employee_id_fk: (r.last_change, r.activations + r.deactivations) for r in status.collect()}
    got = {r.employee_id_fk: (r.since, r.changes) for r in state.collect()}
    assert got == expected
    hourly = change_log.read_hourly_change_counts(spark, f"{work}/hourly")
    batch = (t.employee_change_log.groupBy(F.date_trunc("hour", "create_datetime").cast("timestamp_ntz")
                                           .alias("window_start"), "type_of_change").agg(F.count("*").alias("c")))
    assert sorted(rows_of(hourly.collect())) == sorted(rows_of(batch.collect()))
