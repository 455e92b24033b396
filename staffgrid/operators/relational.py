"""Deduplication, latest-row, ordered-list and lookup helpers.

All of them are aggregations keyed on the entity, so Spark runs a partial
(map-side) aggregate before the shuffle and each key's state stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def is_live(prefix: str = "") -> Column:
    """A row that is not soft-deleted: ``is_deleted`` exactly 'N' (NULL and 'n' are not live)."""
    return F.col(f"{prefix}is_deleted") == "N"


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  columns: Sequence[str], largest: bool = False) -> DataFrame:
    """One row per key: the row with the smallest (or largest) ``order`` tuple.

    Runs as ``min_by``/``max_by`` on a struct, which aggregates partially on the
    map side; unlike a ranking window it never sorts a whole key group.
    """
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    value = F.struct(*[F.col(c) for c in columns])
    pick = F.max_by(value, order_struct) if largest else F.min_by(value, order_struct)
    return df.groupBy(*keys).agg(pick.alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in columns])


def sorted_distinct_list(values: Column, sep: str = ",") -> Column:
    """Aggregate: distinct non-NULL values in binary order joined by ``sep``; NULL for none."""
    items = F.array_sort(F.collect_set(values))
    return F.when(F.size(items) > 0, F.array_join(items, sep))


def rule_codes_by_employee(rule_mapping: DataFrame, alias: str = "rule_code") -> DataFrame:
    """Sorted distinct rule codes of each employee, ',' joined."""
    return rule_mapping.groupBy("employee_id_fk").agg(sorted_distinct_list(F.col("rule_code")).alias(alias))


def first_office_by_employee(location_mapping: DataFrame, locations: DataFrame) -> DataFrame:
    """The office each employee's mappings resolve to, case-sensitively by code.

    Among several matches the lowest ``location_code`` wins, then the lowest
    location id. The location dimension is a fixed-size table, so Spark
    broadcasts it under its size threshold.
    """
    loc = locations.select(F.col("location_code"), F.col("id").alias("_loc_id"), F.col("name").alias("_loc_name"))
    joined = location_mapping.select("employee_id_fk", "location_code").join(loc, "location_code")
    return joined.groupBy("employee_id_fk").agg(
        F.min(F.struct("location_code", "_loc_id", "_loc_name")).alias("_office")
    ).select(
        "employee_id_fk",
        F.col("_office._loc_name").alias("office_location"),
        F.col("_office.location_code").alias("location_code"),
    )


def people_by_number(employee: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (tenant, emp_no): the lowest-id employee holding that number.

    Deleted rows are included. Used to resolve manager and updater numbers,
    always within the tenant.
    """
    return first_per_key(
        employee.filter(F.col("emp_no").isNotNull()),
        ["organization_id_fk", "emp_no"], ["id"], ["id", *columns],
    )


def shift_by_code(time_table: DataFrame, columns: Sequence[str],
                  tie_break: Sequence[str] = ("shift_name",)) -> DataFrame:
    """One timetable row per (tenant, lower-cased shift code).

    Shift codes match ignoring case; among several rows the earliest
    ``create_datetime`` wins, then ``tie_break``.
    """
    keyed = time_table.withColumn("_shift_key", F.lower("shift_code"))
    return first_per_key(keyed, ["organization_id_fk", "_shift_key"],
                         ["create_datetime", *tie_break], list(columns))


def any_posting_state(postings: DataFrame) -> DataFrame:
    """Lowest state of each (tenant, posting value), whatever the posting's status."""
    return postings.groupBy("organization_id_fk", "value").agg(F.min("state").alias("posting_state"))


def active_posting_state(postings: DataFrame) -> DataFrame:
    """Lowest state of each (tenant, posting value) among active (status 1) postings."""
    return any_posting_state(postings.filter(F.col("status") == 1))


def latest_per_key(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                   ts: str = "create_datetime", tie: str = "id") -> DataFrame:
    """The latest row of each key: greatest ``ts``, ties to the greatest ``tie``."""
    return first_per_key(df, keys, [ts, tie], columns, largest=True)
