"""Reminders and unlogged requests from streams that arrive in parts and out of order, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from staffgrid import jobs
from staffgrid.sources.tables import Tables
from staffgrid.streaming import follow_up
from staffgrid.streaming.common import run_until_caught_up
from tests import tiny
from tests.conftest import data_root

ON, OFF = "ACTIVATE_EMPLOYMENT", "DEACTIVATE_EMPLOYMENT"


def reminders_by_hand(changes, employees, as_of):
    by_employee, found = defaultdict(list), {}
    for c in changes:
        if c.type_of_change in (ON, OFF):
            by_employee[c.employee_id_fk].append((c.create_datetime, c.id, c.type_of_change, c.reason_of_change))
    for i, own in by_employee.items():
        begun = None
        for row in [*sorted(own, key=lambda r: r[:2]), (None, None, ON, None)]:
            if row[2] == OFF:
                begun = begun or row
            elif begun:
                remind = begun[0] + dt.timedelta(days=30)
                here = i in employees and employees[i].is_deleted == "N" and employees[i].status not in (3, 4)
                if remind <= as_of and (row[0] > remind if row[0] else here):
                    found[i, begun[0]] = (begun[3], remind, row[0])
                begun = None
    return found


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_reminders_equal_following_each_employee(spark, name):
    folder = data_root() / name
    if not folder.exists():
        pytest.skip(f"{folder} is not there")
    t = Tables(spark, str(folder))
    want = reminders_by_hand(t.employee_change_log.collect(), {e.id: e for e in t.employee.collect()}, jobs.AS_OF_TIME)
    rows = jobs.suspension_reminders_stream(spark, str(folder)).collect()
    assert want and len(rows) == len(want)
    assert {(r.employee_id_fk, r.suspended_at): (r.reason, r.remind_at, r.reactivated_at) for r in rows} == want


def test_a_late_reactivation_withdraws_the_reminder(spark, tmp_path):
    day = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(days=n)
    row = lambda i, kind, n: {"id": i, "employee_id_fk": 1, "type_of_change": kind, "create_datetime": day(n)}
    employee = tiny.frame(spark, "employee", [tiny.employee(1)])
    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    counts = []
    for rows in ([row(1, OFF, 0), row(2, OFF, 5)], [row(3, ON, 20)], []):
        tiny.frame(spark, "employee_change_log", rows).write.mode("append").parquet(log)
        run_until_caught_up(follow_up.start_status_history_stream(spark, log, out, str(tmp_path / "checkpoint")))
        counts.append(follow_up.suspension_reminders(follow_up.read_status_history(spark, out), employee, day(100)).count())
    assert counts == [1, 0, 0]
