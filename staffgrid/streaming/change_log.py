"""Streams over the change log: current employment state and hourly change counts.

Both are streaming aggregations in update mode without a watermark: a late
row (an old timestamp arriving after newer ones) still updates its key, and
no row is ever dropped. State is one small row per employee, or per hour and
change type, kept in the checkpoint, so a restart neither loses nor double
counts rows. Each micro-batch's updated rows are written to their own folder;
reading the result takes the latest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staffgrid import schemas
from staffgrid.streaming.common import latest_by_key, read_batches, read_stream, write_batch

ACTIVATE = "ACTIVATE_EMPLOYMENT"
DEACTIVATE = "DEACTIVATE_EMPLOYMENT"

STATE_COLUMNS = ["employee_id_fk", "state", "since", "reason", "changes"]
HOURLY_COLUMNS = ["window_start", "type_of_change", "changes"]


def employment_state_updates(log_stream: DataFrame) -> DataFrame:
    """Streaming aggregate: each employee's latest status row (greatest time, then id) and row count."""
    status = log_stream.filter(F.col("type_of_change").isin(ACTIVATE, DEACTIVATE))
    agg = status.groupBy("employee_id_fk").agg(
        F.max(F.struct("create_datetime", "id", "type_of_change", "reason_of_change")).alias("_last"),
        F.count("*").alias("changes"))
    return agg.select(
        "employee_id_fk",
        F.when(F.col("_last.type_of_change") == ACTIVATE, F.lit("active")).otherwise(F.lit("inactive")).alias("state"),
        F.col("_last.create_datetime").alias("since"), F.col("_last.reason_of_change").alias("reason"), "changes")


def hourly_change_updates(log_stream: DataFrame) -> DataFrame:
    """Streaming aggregate: rows per hour (aligned, start inclusive) and change type."""
    return (log_stream.groupBy(F.window("create_datetime", "1 hour").start.alias("window_start"), "type_of_change")
            .agg(F.count("*").alias("changes")))


def _start_update_stream(updates: DataFrame, out_dir: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    writer = (updates.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_employment_state_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                                  available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Keep each employee's current employment state from a change-log stream."""
    stream = read_stream(spark, source, schemas.EMPLOYEE_CHANGE_LOG, max_files)
    return _start_update_stream(employment_state_updates(stream), out_dir, checkpoint, available_now)


def read_employment_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current employment-state table written by the stream."""
    schema = spark.createDataFrame([], "employee_id_fk bigint, state string, since timestamp_ntz, "
                                       "reason string, changes bigint").schema
    return latest_by_key(read_batches(spark, out_dir, schema), ["employee_id_fk"]).select(*STATE_COLUMNS)


def start_hourly_change_counts_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                                      available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Count change-log rows per hour and type from a stream, late rows into their own hour."""
    stream = read_stream(spark, source, schemas.EMPLOYEE_CHANGE_LOG, max_files)
    return _start_update_stream(hourly_change_updates(stream), out_dir, checkpoint, available_now)


def read_hourly_change_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The hourly counts table written by the stream."""
    schema = spark.createDataFrame([], "window_start timestamp_ntz, type_of_change string, changes bigint").schema
    return latest_by_key(read_batches(spark, out_dir, schema), ["window_start", "type_of_change"]).select(
        *HOURLY_COLUMNS)
