"""Read the portal tables from a folder of Parquet files with declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from staffgrid import schemas


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema.

    Only the columns a plan uses are read (column pruning) and its filters are
    pushed into the Parquet reader; the declared schema makes a type drift in a
    file fail instead of silently changing results.
    """
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_glob(folder: str, name: str) -> str:
    """A glob matching exactly ``<folder>/<name>.parquet``.

    Streaming file sources read folders or globs, not single files; the
    bracket turns the path into a glob without matching anything else.
    """
    return f"{folder.rstrip('/')}/{name}[.]parquet"


class Tables:
    """Lazily opened set of portal tables that live in one folder.

    Each attribute is a DataFrame over one table; nothing is read until a job
    runs an action. Tables that a deployment keeps elsewhere can be swapped in
    with :meth:`with_table`.
    """

    def __init__(self, spark: SparkSession, folder: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._overrides = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return scan_table(self.spark, self.folder, name)

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy of this set in which ``name`` is replaced by ``df``."""
        return Tables(self.spark, self.folder, {**self._overrides, name: df})

    @cached_property
    def employee(self) -> DataFrame:
        return self.table("employee")

    @cached_property
    def organization(self) -> DataFrame:
        return self.table("organization")

    @cached_property
    def organization_time_table(self) -> DataFrame:
        return self.table("organization_time_table")

    @cached_property
    def organization_master_posting(self) -> DataFrame:
        return self.table("organization_master_posting")

    @cached_property
    def employee_location(self) -> DataFrame:
        return self.table("employee_location")

    @cached_property
    def config_master(self) -> DataFrame:
        return self.table("config_master")

    @cached_property
    def employee_location_mapping(self) -> DataFrame:
        return self.table("employee_location_mapping")

    @cached_property
    def employee_rule_mapping(self) -> DataFrame:
        return self.table("employee_rule_mapping")

    @cached_property
    def employee_leave_master(self) -> DataFrame:
        return self.table("employee_leave_master")

    @cached_property
    def user_login(self) -> DataFrame:
        return self.table("user_login")

    @cached_property
    def employee_change_log(self) -> DataFrame:
        return self.table("employee_change_log")

    @cached_property
    def change_requests(self) -> DataFrame:
        return self.table("change_requests")

    @cached_property
    def employee_payscale(self) -> DataFrame:
        return self.table("employee_payscale")

    @cached_property
    def organization_master_department(self) -> DataFrame:
        return self.table("organization_master_department")

    @cached_property
    def organization_master_designation(self) -> DataFrame:
        return self.table("organization_master_designation")

    @cached_property
    def organization_master_level(self) -> DataFrame:
        return self.table("organization_master_level")
