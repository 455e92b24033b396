"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructType

from staffgrid.session import require_checkpoint_dir


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    root = require_checkpoint_dir(spark).rstrip("/")
    return f"{root}/runs/{job}-{uuid.uuid4().hex}"


def read_stream(spark: SparkSession, source: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema over a folder or glob."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, surfacing its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_if_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet folder that a stream writes, or no rows while it does not exist yet. Other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch under ``path/batch_id=<id>``, replacing a previous attempt of it."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All micro-batches written by :func:`write_batch`, with their ``batch_id``; empty if none."""
    full = StructType([*schema.fields]).add("batch_id", IntegerType())
    return read_if_written(spark, path, full)


def latest_by_key(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Current rows of an update-mode result: for each key, the row of the latest batch."""
    value_cols = [c for c in updates.columns if c not in (*keys, "batch_id")]
    picked = updates.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols])
