"""Streams that notice what did not happen: requests without a log row, suspensions without an end.

Rows may arrive in any order and however late. So neither stream decides anything for good: each keeps what it has seen,
and its reader derives the findings from that. A finding that a late row disproves is gone at the next reading.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staffgrid import schemas
from staffgrid.functions.dates import wall_time
from staffgrid.operators.relational import is_live
from staffgrid.operators.sequences import previous_value_in_order, with_neighbours
from staffgrid.sources.requests import parse_requests
from staffgrid.streaming.change_log import ACTIVATE, DEACTIVATE
from staffgrid.streaming.common import latest_by_key, read_batches, read_stream, write_batch
from staffgrid.streaming.ingest import read_ingested_requests

#: The change type that a request of each endpoint logs; a status request logs one of two.
LOGGED_AS = {"update_personal_details": "PERSONAL_DETAILS", "update_work_details": "WORKING_DETAILS",
             "update_salary_details": "SALARY_DETAILS", "delete": "DELETE_EMPLOYEE", "update_status": None}
TIME_TO_LOG = dt.timedelta(hours=1)
REMIND_AFTER = dt.timedelta(days=30)


def _start(rows: DataFrame, mode: str, out_dir: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: write_batch(batch, out_dir, batch_id))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def expected_log_rows(requests: DataFrame) -> DataFrame:
    """Accepted requests that should be logged: ``request_seq``, ``endpoint``, ``received_at``, ``employee_id``,
    ``actor`` and ``type_of_change``."""
    field = F.col("fields").getItem
    by_status = F.when(field("status") == "1", F.lit(ACTIVATE)).otherwise(F.lit(DEACTIVATE))
    kinds = F.create_map(*[F.lit(x) for pair in LOGGED_AS.items() if pair[1] for x in pair])
    return requests.where(F.col("quarantine_reason").isNull() & F.col("endpoint").isin(*LOGGED_AS)).select(
        "request_seq", "endpoint", "received_at", field("employee_id").alias("employee_id"), field("logedInEmpNo").alias("actor"),
        F.coalesce(F.try_element_at(kinds, F.col("endpoint")), by_status).alias("type_of_change"))


def start_logged_requests_stream(spark: SparkSession, requests: str, log: str, out_dir: str, checkpoint: str,
                                 available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Join the streams of requests and change log, and write the ``request_seq`` of every request that was logged.

    A request is logged if its change stands in the log under its employee and actor, from the time it was received to
    ``TIME_TO_LOG`` later. No watermark drops late rows, so the join keeps the keys of both streams in its state.
    """
    asked = expected_log_rows(parse_requests(read_stream(spark, requests, schemas.CHANGE_REQUESTS, max_files)))
    logged = read_stream(spark, log, schemas.EMPLOYEE_CHANGE_LOG, max_files).select(
        F.col("type_of_change").alias("_type"), F.col("employee_id_fk").cast("string").alias("_employee"),
        F.col("created_by").alias("_actor"), F.col("create_datetime").alias("_at"))
    same = ((F.col("type_of_change") == F.col("_type")) & (F.col("employee_id") == F.col("_employee")) & (F.col("actor") == F.col("_actor"))
            & (F.col("_at") >= F.col("received_at")) & (F.col("_at") <= F.col("received_at") + F.lit(TIME_TO_LOG)))
    return _start(asked.join(logged, same).select("request_seq"), "append", out_dir, checkpoint, available_now)


def read_unlogged_requests(spark: SparkSession, ingested_dir: str, logged_dir: str) -> DataFrame:
    """Requests of the ingest stream that the join of requests and log has not found logged so far."""
    schema = spark.createDataFrame([], "request_seq bigint").schema
    return expected_log_rows(read_ingested_requests(spark, ingested_dir)).drop("type_of_change").join(
        read_batches(spark, logged_dir, schema), "request_seq", "left_anti")


def start_status_history_stream(spark: SparkSession, log: str, out_dir: str, checkpoint: str,
                                available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Keep the activations and deactivations of every employee, month by month, from a change-log stream."""
    rows = read_stream(spark, log, schemas.EMPLOYEE_CHANGE_LOG, max_files).where(F.col("type_of_change").isin(ACTIVATE, DEACTIVATE))
    months = rows.groupBy("employee_id_fk", F.date_trunc("month", "create_datetime").cast("date").alias("month")).agg(
        F.collect_list(F.struct("create_datetime", "id", "type_of_change", "reason_of_change")).alias("changes"))
    return _start(months, "update", out_dir, checkpoint, available_now)


def read_status_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every activation and deactivation that the stream has seen."""
    schema = spark.createDataFrame([], "employee_id_fk bigint, month date, changes array<struct<create_datetime timestamp_ntz, "
                                       "id bigint, type_of_change string, reason_of_change string>>").schema
    return latest_by_key(read_batches(spark, out_dir, schema), ["employee_id_fk", "month"]).select(
        "employee_id_fk", F.explode("changes").alias("c")).select("employee_id_fk", "c.*")


def suspension_reminders(changes: DataFrame, employee: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Suspensions that lasted ``REMIND_AFTER`` without a reactivation, up to ``as_of``.

    A suspension runs from an employee's first deactivation, or the first after an activation, to the next activation.
    One without end counts only while the employee is live and has not left or retired.
    """
    active = lambda c: F.col(c) == ACTIVATE
    known = previous_value_in_order(changes, "employee_id_fk", "create_datetime", "id", "type_of_change", "before")
    turns = known.where(active("type_of_change") | F.col("before").isNull() | active("before")).select(
        "employee_id_fk", "create_datetime", "id", "type_of_change", "reason_of_change")
    ended: Column = F.col("next.create_datetime")
    remind: Column = F.col("create_datetime") + F.lit(REMIND_AFTER)
    found = with_neighbours(turns, ["employee_id_fk"], "create_datetime", ["id"], ["create_datetime"]).where(
        ~active("type_of_change")).select("employee_id_fk", F.col("create_datetime").alias("suspended_at"),
                                          F.col("reason_of_change").alias("reason"), remind.alias("remind_at"), ended.alias("reactivated_at"))
    due = found.where((F.col("remind_at") <= wall_time(as_of)) & F.coalesce(F.col("reactivated_at") > F.col("remind_at"), F.lit(True)))
    staying = employee.where(is_live() & ~F.coalesce(F.col("status").isin(3, 4), F.lit(False))).select(F.col("id").alias("employee_id_fk"))
    return due.where("reactivated_at is not null").unionByName(
        due.where("reactivated_at is null").join(staying, "employee_id_fk", "left_semi"))
