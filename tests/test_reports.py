"""Report edge cases on tiny tables, and independence from the number of shuffle partitions."""

from __future__ import annotations

import datetime as dt

from staffgrid import jobs
from staffgrid.plans import reports
from staffgrid.sources.tables import Tables
from tests.compare import rows_of
from tests.tiny import employee, tables

# Employees and log rows below are made up for the tests.


def test_next_employee_numbers_edges(spark):
    orgs = [{"id": 7, "name": "Seven", "code": "ORG7"}, {"id": 1, "name": "One", "code": "ORG1"},
            {"id": 2, "name": "Two", "code": "ORG2"}]
    staff = [employee(1, org=1, emp_no="0100", date_of_joining=dt.date(2024, 1, 1))]
    staff += [employee(10 + i, org=1, emp_no=f"{101 + i:04d}", date_of_joining=dt.date(2020, 1, 1))
              for i in range(98)]
    staff += [employee(200, org=2, emp_no="0100", date_of_joining=dt.date(2024, 1, 1))]
    staff += [employee(300 + i, org=2, emp_no=f"{101 + i:04d}", date_of_joining=None) for i in range(99)]
    got = {r.organization_id_fk: (r.last_employee_no, r.new_employee_no, r.message)
           for r in reports.next_employee_numbers(tables(spark, organization=orgs, employee=staff)).collect()}
    assert got[7] == ("None", "710000001", None)
    assert got[1] == ("0100", "0199", None)
    assert got[2] == ("0100", None, "Unable to generate unique employee number after multiple attempts.")


def test_roster_pins_office_and_rules_and_filters_by_rule(spark):
    t = tables(spark, employee=[employee(1, mname=None), employee(2, mname="K")],
               employee_location=[{"id": 1, "location_code": "L01", "name": "One"},
                                  {"id": 2, "location_code": "L02", "name": "Two"}],
               employee_location_mapping=[{"employee_id_fk": 2, "location_code": "L02"},
                                          {"employee_id_fk": 2, "location_code": "L01"}],
               employee_rule_mapping=[{"employee_id_fk": 2, "rule_id_fk": 1, "rule_code": c} for c in "BAA"])
    rows = {r.id: r for r in reports.employee_roster(t).collect()}
    assert rows[1].name is None and rows[2].name == "ASHA K RAO"
    assert rows[2].office_location == "One" and rows[2].rule_code == "A,B"
    ids = [r.id for r in reports.roster_filter_selection(t, organization_id=1, rule="A").collect()]
    assert ids == [2]


def test_profile_of_deleted_employee_and_reason_sequence(spark):
    log = [("DEACTIVATE_EMPLOYMENT", "x", 1), ("ACTIVATE_EMPLOYMENT", "back", 2), ("PERSONAL_DETAILS", "edit", 3)]
    t = tables(spark, employee=[employee(1, is_deleted="Y", posting_location="Hub"), employee(2)],
               organization_master_posting=[{"organization_id_fk": 1, "value": "Hub", "state": "S", "status": 0}],
               employee_change_log=[{"id": 10 + i, "employee_id_fk": 1, "type_of_change": ty, "reason_of_change": r,
                                     "create_datetime": dt.datetime(2024, 1, d)} for i, (ty, r, d) in enumerate(log)])
    prof = {r.id: r for r in reports.employee_profiles(t).collect()}
    assert prof[1].posting_state is None and prof[1].deactivation_reason == "x"
    assert prof[2].deactivation_reason is None
    steps = []
    for k in range(len(log) + 1):
        tk = t.with_table("employee_change_log", t.employee_change_log.filter(f"id < {10 + k}"))
        steps.append({r.id: r.deactivation_reason for r in reports.deactivation_reasons(tk).collect()}[1])
    assert steps == [None, "x", "", "x"]


def test_month_filter_keeps_earlier_leavers(spark):
    leaving = [None, dt.date(2024, 5, 31), dt.date(2024, 6, 30), dt.date(2024, 7, 1)]
    t = tables(spark, employee=[employee(i + 1, date_of_leaving=d) for i, d in enumerate(leaving)])
    ids = sorted(r.id for r in reports.monthly_name_list(t, 2024, 6).collect())
    assert ids == [1, 2, 3]


def test_leave_record_of_any_year_counts(spark):
    t = tables(spark, employee=[employee(1), employee(2)],
               employee_leave_master=[{"employee_id_fk": 1, "organization_id_fk": 1, "year": 2021,
                                       "create_datetime": dt.datetime(2021, 1, 1)}])
    assert [r.id for r in reports.employees_without_leave_record(t).collect()] == [2]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    names = ["employee_roster", "employee_profiles", "status_transition_counts", "duplicate_change_log_rows",
             "stored_identifier_duplicates"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results[parts] = {n: sorted(rows_of(getattr(jobs, n)(spark, sf001).collect()), key=repr) for n in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results["1"] == results["13"]


def test_listing_rows_are_roster_rows_of_the_selection(spark, sf0001):
    t = Tables(spark, sf0001)
    filters = {"is_blocked": "0", "employee_type": "F"}
    listed = reports.employee_listing(t, **filters)
    roster = reports.employee_roster(t)
    wanted = roster.join(reports.filtered_employees(t, **filters).select("id"), "id", "left_semi")
    got = listed.select(*roster.columns).collect()
    assert len(got) > 10 and sorted(got, key=lambda r: r.id) == sorted(
        wanted.select(*roster.columns).collect(), key=lambda r: r.id)
    people = t.employee.collect()
    for r in listed.collect():
        tenant = [e for e in people if e.organization_id_fk == r.organization_id_fk]
        assert r.aadhaar_not_assigned_count == sum(e.status == 1 and not e.aadhaar_no for e in tenant)
        assert r.loc_not_assigned_count == sum(
            e.status in (1, 2, 3, 4) and e.isblocked == 0 and e.employee_type == "F"
            and e.posting_location in (None, "", " ") for e in tenant)
