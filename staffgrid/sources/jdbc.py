"""Relational database connector: parallel range reads and appends over JDBC.

Reads split a numeric key range into ``num_partitions`` strides so every
executor reads its own slice of the table; the bounds come from one
``min``/``max`` query pushed to the database. Appends write each partition
through its own connection in batches. The driver class and URL are the
caller's; the portal's own database is MySQL, whose driver jar must be on the
classpath.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from staffgrid import schemas


def _bounds(spark: SparkSession, url: str, table: str, column: str, props: dict[str, str]) -> tuple[int, int] | None:
    """Smallest and largest value of the partition column, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=props).first()
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def read_table(spark: SparkSession, url: str, table: str, partition_column: str | None = "id",
               num_partitions: int = 64, properties: dict[str, str] | None = None,
               fetch_size: int = 10000) -> DataFrame:
    """Read one table in parallel key ranges; columns are cast to the declared schema when known."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    bounds = _bounds(spark, url, table, partition_column, props) if partition_column else None
    if bounds:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=bounds[0], upperBound=bounds[1] + 1,
                             numPartitions=num_partitions, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    df = df.toDF(*[c.lower() for c in df.columns])
    schema = schemas.TABLES.get(table)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields if f.name in df.columns])


def snapshot_tables(spark: SparkSession, url: str, tables: Iterable[str], out_dir: str,
                    properties: dict[str, str] | None = None, num_partitions: int = 64) -> dict[str, str]:
    """Copy tables from the database to Parquet under a fresh ``out_dir``, one folder per table."""
    keys = {"employee": "id", "employee_change_log": "id", "organization": "id", "employee_location": "id",
            "config_master": "id"}
    paths = {}
    for table in tables:
        df = read_table(spark, url, table, keys.get(table, "employee_id_fk"), num_partitions, properties)
        paths[table] = f"{out_dir}/{table}"
        df.write.mode("errorifexists").parquet(paths[table])
    return paths


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 1000) -> None:
    """Append rows to a database table, each partition over its own connection in batches."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, table, mode="append", properties=props)
