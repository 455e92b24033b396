"""Row comparison helpers for checking Spark results against reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ["employee", "organization", "organization_time_table", "organization_master_posting",
          "employee_location", "config_master", "employee_location_mapping", "employee_rule_mapping",
          "employee_leave_master", "user_login", "employee_change_log", "change_requests", "employee_payscale",
          "organization_master_department", "organization_master_level"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table registered as a view under its name."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in records]


def diff(spark_rows: list[tuple], sql_rows: list[tuple], ordered: bool) -> str:
    """'' when equal, else a short description of the first differences."""
    if ordered:
        if spark_rows == sql_rows:
            return ""
        for i, (a, b) in enumerate(zip(spark_rows, sql_rows)):
            if a != b:
                return f"row {i}: spark={a} sql={b}"
        return f"lengths differ: spark={len(spark_rows)} sql={len(sql_rows)}"
    a, b = Counter(spark_rows), Counter(sql_rows)
    if a == b:
        return ""
    only_spark = list((a - b).elements())[:3]
    only_sql = list((b - a).elements())[:3]
    return (f"spark={len(spark_rows)} sql={len(sql_rows)}; only in spark: {only_spark}; "
            f"only in sql: {only_sql}")
