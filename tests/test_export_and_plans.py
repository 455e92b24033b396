"""JSON export round trip, and the physical plans keep to built-in, pruned, pushed-down scans."""

from __future__ import annotations

import json
import tempfile

import pytest

from staffgrid import jobs
from staffgrid.sources.export import as_json_documents, export_json_lines
from staffgrid.sources.tables import Tables


def test_json_documents_keep_nulls_and_round_trip(spark, sf0001):
    t = Tables(spark, sf0001)
    docs = {r.id: json.loads(r.json) for r in as_json_documents(t.employee).collect()}
    rows = {r.id: r for r in t.employee.collect()}
    assert docs.keys() == rows.keys()
    for i, doc in docs.items():
        assert set(doc) == set(t.employee.columns)
        row = rows[i]
        assert doc["mname"] == row.mname and doc["status"] == row.status
        assert doc["dob"] == (row.dob.isoformat() if row.dob else None)
        assert doc["create_datetime"] == row.create_datetime.strftime("%Y-%m-%d %H:%M:%S")
    out = f"{tempfile.mkdtemp(prefix='export-')}/employees"
    export_json_lines(as_json_documents(t.employee).select("json"), out)
    back = spark.read.json(out)
    assert back.count() == len(docs)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["employee_roster", "employee_profiles", "roster_completeness", "change_history",
                                  "headcount_by_tenant", "dangling_manager_references", "next_employee_numbers"])
def test_plans_use_no_python_and_no_cartesian_product(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, (name, bad)


def test_roster_prunes_columns_and_pushes_the_live_filter(spark, sf0001):
    df = jobs.employee_roster(spark, sf0001)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(is_deleted), EqualTo(is_deleted,N)" in text
    assert "religion" not in text.split("employee.parquet")[0] or "ReadSchema" in text
    scans = [line for line in df._jdf.queryExecution().sparkPlan().toString().split("\n") if "employee.parquet" in line]
    assert scans and all("religion" not in s for s in scans)
