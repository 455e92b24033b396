"""Tiny hand-built table sets for edge-case tests.

Rows are given as dicts; columns a row leaves out are NULL. Tables that a
test does not mention are empty, with their declared schema.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from staffgrid import schemas
from staffgrid.sources.tables import Tables


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = schemas.TABLES[name]
    unknown = {k for r in rows for k in r} - set(schema.fieldNames())
    assert not unknown, f"{name}: unknown columns {unknown}"
    data = [tuple(r.get(f) for f in schema.fieldNames()) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    overrides = {name: frame(spark, name, rows.get(name, [])) for name in schemas.TABLES}
    return Tables(spark, "/nonexistent", overrides)


def employee(id: int, org: int = 1, emp_no: str | None = None, **kw) -> dict:
    """An employee row with plausible defaults: live, active, valid contact data (made up for tests)."""
    row = {
        "id": id, "organization_id_fk": org, "emp_no": emp_no if emp_no is not None else f"{id:05d}",
        "fname": "Asha", "mname": None, "lname": "Rao", "status": 1, "isblocked": 0, "is_deleted": "N",
        "is_manager": 0, "mobile": f"9{id:09d}", "email": f"user{id}@example.com",
        "aadhaar_no": f"{100000000000 + id}", "create_datetime": dt.datetime(2020, 1, 1, 9, 0, 0),
    }
    row.update(kw)
    return row


def request(seq: int, endpoint: str, body: str, content_type: str = "application/json",
            received_at: dt.datetime | None = None) -> dict:
    return {"request_seq": seq, "endpoint": endpoint, "content_type": content_type,
            "received_at": received_at or dt.datetime(2025, 12, 1, 10, 0, 0) + dt.timedelta(minutes=seq),
            "body": body}
