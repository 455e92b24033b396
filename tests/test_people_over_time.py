"""Past employee tables, editing sessions, staff on duty and subtree payroll against plain Python over whole tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from staffgrid import jobs
from staffgrid.plans import history
from staffgrid.sources.requests import load_change_requests
from staffgrid.sources.tables import Tables
from tests import tiny
from tests.conftest import data_root
from tests.test_history_and_persons import read_entries

COLUMN_OF = {
    "MobileNumber": "mobile", "AadhaarNumber": "aadhaar_no", "Email": "email", "FirstName": "fname",
    "MiddleName": "mname", "LastName": "lname", "Gender": "gender", "DateOfBirth": "dob", "BloodGroup": "blood_group",
    "CurrentAddress": "address_current", "PermanentAddress": "address_permanent",
    "EmergencyContactName": "emerg_contact_name", "EmergencyContactNumber": "emerg_contact_number",
    "EmergencyContactRelation": "emerg_contact_relation", "OfficeEmail": "email_office", "Level": "level_code",
    "Shift": "shift", "DateOfJoining": "date_of_joining", "ProbationEndDate": "probation_period_end_date",
    "IsManager": "is_manager", "ManagerEmployeeID": "manager_empid", "Department": "department_code",
    "Designation": "designation_id_fk", "PostingLocation": "posting_location", "EmployeeType": "employee_type",
    "EmployeeNumber": "emp_no", "UAN": "uan_no", "ESIC": "esic_no", "BankName": "bank_name",
    "BankAccountNumber": "bank_accnt_no", "BankBranch": "bank_branch", "IFSC": "bank_ifsc", "PAN": "pan_no"}
STATES = {"ACTIVATE_EMPLOYMENT": "active", "DEACTIVATE_EMPLOYMENT": "inactive"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = data_root() / request.param
    if not path.exists():
        pytest.skip(f"{path} is not there")
    return str(path)


def test_past_employee_table_undoes_every_later_change(spark, folder):
    t, moment = Tables(spark, folder), dt.datetime(2024, 1, 1)
    undo, state = {}, {}
    for row in sorted(t.employee_change_log.collect(), key=lambda r: (r.create_datetime, r.id)):
        if row.create_datetime <= moment:
            state[row.employee_id_fk] = STATES.get(row.type_of_change, state.get(row.employee_id_fk))
        elif row.change_details is not None:
            for label, old, _ in read_entries(row.change_details) or []:
                undo.setdefault((row.employee_id_fk, COLUMN_OF.get(label)), None if old == "EMPTY" else old)
    want = {}
    for e in t.employee.collect():
        if e.create_datetime <= moment:
            then = {c: undo.get((e.id, c), None if e[c] is None else str(e[c])) or None for c in COLUMN_OF.values()}
            back = e.is_deleted == "Y" and e.deleted_datetime is not None and e.deleted_datetime > moment
            want[e.id] = then | {"is_deleted": "N" if back else e.is_deleted, "employment_state": state.get(e.id)}
    found = {r.id: r.asDict() for r in jobs.employee_table_as_of(spark, folder).collect()}
    assert {i: {k: v for k, v in r.items() if k not in ("id", "organization_id_fk")} for i, r in found.items()} == want
    assert any(c in COLUMN_OF.values() for _, c in undo)


def test_edit_sessions_follow_each_person_through_the_day(spark, folder):
    t = Tables(spark, folder)
    tenant = {e.id: e.organization_id_fk for e in t.employee.select("id", "organization_id_fk").collect()}
    edits = [(r.employee_id_fk, r.created_by, r.create_datetime) for r in t.employee_change_log.collect()]
    named = {str(i): i for i in tenant}
    for r in load_change_requests(t.change_requests).where("quarantine_reason is null").collect():
        edits.append((named.get(r.fields.get("employee_id")), r.fields.get("logedInEmpNo"), r.received_at))
    by_person = defaultdict(list)
    for employee, actor, time in edits:
        if employee in tenant and actor:
            by_person[tenant[employee], actor].append((time, employee))
    want = Counter()
    for who, own in by_person.items():
        own.sort()
        sessions = [[own[0]]]
        for before, edit in zip(own, own[1:]):
            if edit[0] - before[0] > dt.timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(edit)
        want.update((*who, s[0][0], s[-1][0], len(s), len({e for _, e in s})) for s in sessions)
    assert Counter(tuple(r) for r in jobs.edit_sessions(spark, folder).collect()) == want


def test_a_pause_of_exactly_the_limit_keeps_a_session_together(spark):
    # Made-up edits around midnight.
    at = lambda minutes: dt.datetime(2025, 1, 1, 23, 40) + dt.timedelta(minutes=minutes)
    log = [{"id": i, "employee_id_fk": 1 + i % 2, "type_of_change": "X", "created_by": "7", "create_datetime": at(m)}
           for i, m in enumerate([0, 30, 30, 60, 91])]
    t = tiny.tables(spark, employee=[tiny.employee(1), tiny.employee(2)], employee_change_log=log)
    found = history.edit_sessions(t, load_change_requests(t.change_requests)).orderBy("started_at").collect()
    assert [(r.started_at, r.ended_at, r.edits, r.employees) for r in found] == [(at(0), at(60), 4, 2), (at(91), at(91), 1, 1)]


def test_staff_on_duty_equals_walking_every_shift(spark, folder):
    t = Tables(spark, folder)
    offices = defaultdict(set)
    for m in t.employee_location_mapping.join(t.employee_location, "location_code").collect():
        offices[m.employee_id_fk].add((m.id, m.name))
    shifts = {r.id: r for r in jobs.shift_details_lookup(spark, folder).where("outcome = 'found'").collect()}
    days = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    seen = defaultdict(set)
    for e in t.employee.where("is_deleted = 'N' and status = 1").collect():
        if e.id in shifts and e.id in offices:
            s = shifts[e.id]
            start, end = (sum(int(x) * f for x, f in zip(v.split(":"), (60, 1, 1 / 60))) for v in (s.in_time, s.out_time))
            off = {d.strip().lower() for d in (s.weekly_off_day or "").split(",")}
            for day, name in enumerate(days):
                if name.lower() not in off:
                    minute = start // 30 * 30
                    while minute < (end if end > start else end + 1440):
                        weekday, half_hour = divmod(int(day * 1440 + minute) % 10080, 1440)
                        for office in offices[e.id]:
                            seen[(*office, days[weekday], f"{half_hour // 60:02}:{half_hour % 60:02}")].add(e.id)
                        minute += 30
    assert Counter(tuple(r) for r in jobs.staff_on_duty(spark, folder).collect()) == Counter((*k, len(v)) for k, v in seen.items())


def payroll_by_hand(t: Tables, as_of: dt.date) -> Counter:
    """Walk from every employee up the reporting line and count them at each manager on the way."""
    live = {e.id: e for e in t.employee.where("is_deleted = 'N'").collect()}
    holder, pay = {}, {}
    for i in sorted(live, reverse=True):
        holder[live[i].organization_id_fk, live[i].emp_no] = i
    up = {i: holder.get((e.organization_id_fk, e.manager_empid)) if e.manager_empid else None for i, e in live.items()}
    for p in sorted(t.employee_payscale.where("is_deleted = 'N'").collect(), key=lambda p: (p.effective_from, p.id)):
        if p.effective_from <= as_of:
            pay[p.employee_id_fk] = p.annual_salary
    below, direct = defaultdict(set), defaultdict(set)
    for i in live:
        if up[i] not in (None, i):
            direct[up[i]].add(i)
        at, passed = up[i], set()
        while at is not None and at not in passed:
            passed.add(at)
            if at != i:
                below[at].add(i)
            at = up[at]
    total = lambda ids: sum(p) if (p := [pay[i] for i in ids if pay.get(i) is not None and live[i].status in (1, 2)]) else None
    counted = lambda ids: [i for i in ids if live[i].status in (1, 2)]
    return Counter((m, live[m].organization_id_fk, len(counted(below[m])), sum(pay.get(i) is not None for i in counted(below[m])),
                    total(below[m]), total(direct[m])) for m in direct)


def test_subtree_payroll_equals_walking_every_reporting_line(spark, folder):
    want = payroll_by_hand(Tables(spark, folder), jobs.AS_OF_DATE)
    assert want and Counter(tuple(r) for r in jobs.subtree_payroll(spark, folder).collect()) == want
