"""Change jobs, the request load and the export leave their tables behind, not only their outcomes."""

from __future__ import annotations

import json

import pytest

from staffgrid import jobs
from staffgrid.sources.tables import Tables


@pytest.fixture
def folder(monkeypatch, tmp_path):
    monkeypatch.setattr(jobs, "scratch_dir", lambda spark, job: str(tmp_path / job))
    return tmp_path


def test_removing_managers_writes_the_employee_table(spark, sf0001, folder):
    outcomes = {r.request_seq: r.outcome for r in jobs.unassign_managers(spark, sf0001).collect()}
    before = {r.id: r.manager_empid for r in Tables(spark, sf0001).employee.select("id", "manager_empid").collect()}
    written = spark.read.parquet(str(folder / "unassign_managers" / "employee")).select("id", "manager_empid").collect()
    after = {r.id: r.manager_empid for r in written}
    changed = {i for i in before if before[i] != after[i]}
    assert before.keys() == after.keys() and len(written) == len(after)
    assert len(changed) <= sum(o == "applied" for o in outcomes.values())
    assert all(not after[i] for i in changed)


def test_deletes_are_logged_under_new_ids(spark, sf0001, folder):
    applied = jobs.soft_delete_employees(spark, sf0001).where("outcome = 'applied'").count()
    log = spark.read.parquet(str(folder / "soft_delete_employees" / "employee_change_log"))
    stored = Tables(spark, sf0001).employee_change_log.count()
    assert log.count() == stored + applied == log.select("id").distinct().count()


def test_export_holds_one_object_per_line_with_every_column(spark, sf0001, folder):
    employee = Tables(spark, sf0001).employee
    assert jobs.export_employees_json(spark, sf0001).count() == employee.count()
    lines = [json.loads(r.value) for r in spark.read.text(str(folder / "employee_export")).collect()]
    assert len(lines) == employee.count()
    assert all(list(line) == employee.columns for line in lines)


def test_request_load_writes_endpoints_and_quarantine(spark, sf0001, folder):
    requests = jobs.load_change_requests_job(spark, sf0001).collect()
    written = folder / "change_requests"
    assert spark.read.parquet(str(written / "quarantine")).count() == sum(bool(r.quarantine_reason) for r in requests)
    for endpoint in {r.endpoint for r in requests}:
        accepted = sum(r.endpoint == endpoint and not r.quarantine_reason for r in requests)
        assert spark.read.parquet(str(written / endpoint)).count() == accepted
