"""Field rules of request validation: every rule has a passing and a failing row."""

from __future__ import annotations

import datetime as dt
import json

from staffgrid.plans import validation as V
from staffgrid.sources.requests import load_change_requests
from tests.tiny import employee, frame, request, tables


def requests_of(spark, endpoint, bodies):
    rows = [request(i + 1, endpoint, json.dumps(b)) for i, b in enumerate(bodies)]
    return load_change_requests(frame(spark, "change_requests", rows))


def results(df):
    return {r.request_seq: (r.valid, list(r.failed_fields), r.errors) for r in df.collect()}


# Made-up contact details for the tests.
PERSONAL_OK = {"employee_id": "5", "logedInEmpNo": "00001", "email": "asha.rao@example.com", "mobile": "9876543210",
               "aadhaar_no": "123412341234", "fname": "Asha", "lname": "Rao", "address_permanent": "12, Main Road",
               "address_current": "12, Main Road"}


def test_personal_rules(spark):
    bodies = [
        PERSONAL_OK,
        {**PERSONAL_OK, "mobile": "12ab"},
        {**PERSONAL_OK, "email": "no-at-sign", "fname": "asha", "mname": ""},
        {**PERSONAL_OK, "address_current": "12, O'Neil Road", "emerg_contact_number": "123"},
        {**PERSONAL_OK, "employee_id": "", "aadhaar_no": "+12341234123"},
        {**PERSONAL_OK, "fname": "A" + "a" * 30, "email_office": "x@y.co"},
    ]
    got = results(V.validate_personal_requests(requests_of(spark, "update_personal_details", bodies)))
    assert got[1] == (True, [], "")
    assert got[2][1] == ["mobile"] and "numeric" in got[2][2] and "10" in got[2][2]
    assert got[3][1] == ["email", "fname"]
    assert got[4][1] == ["emerg_contact_number", "address_current"]
    assert got[5][1] == ["employee_id"]
    assert got[6][1] == ["fname"]


def test_work_rules(spark):
    ok = {"employee_id": "5", "emp_no": "00005", "logedInEmpNo": "00001"}
    bodies = [
        ok,
        {**ok, "date_of_joining": "2024/02/29", "probation_period_end_date": "2024-06-31"},
        {**ok, "is_manager": "2", "level_code": "L3", "employee_type": "f"},
        {**ok, "office_location": "L01, L02", "rule": "A;B", "posting_location": "x" * 101},
        {**ok, "emp_no": ""},
    ]
    got = results(V.validate_work_requests(requests_of(spark, "update_work_details", bodies)))
    assert got[1] == (True, [], "")
    assert got[2][1] == ["probation_period_end_date"]
    assert got[3][1] == ["is_manager", "level_code", "employee_type"]
    assert got[4][1] == ["posting_location", "rule"]
    assert got[5][1] == ["emp_no"]


def test_bank_status_and_key_rules(spark):
    bank = [{"employee_id": "5", "logedInEmpNo": "1", "uan_no": "+12345678901", "esic_no": "1.5"},
            {"employee_id": "5", "logedInEmpNo": "1", "bank_ifsc": "ABCD-123456", "pan_no": "ABCDE1234F",
             "bank_name": "Bank 1"}]
    got = results(V.validate_bank_requests(requests_of(spark, "update_salary_details", bank)))
    assert got[1][:2] == (False, ["esic_no"])
    assert got[2][1] == ["bank_ifsc", "bank_name"]
    status = [{"employee_id": "5", "status": 3, "reason": "Left", "logedInEmpNo": "1", "your_emp_id": "5"},
              {"employee_id": "5", "status": "5", "reason": "", "logedInEmpNo": "1", "your_emp_id": "5",
               "date_of_leaving": "2025-02-30"}]
    got = results(V.validate_status_requests(requests_of(spark, "update_status", status)))
    assert got[1] == (True, [], "")
    assert got[2][1] == ["status", "reason", "date_of_leaving"]
    rows = [request(1, "assign_team_member", json.dumps({"organization_id": "7", "emp_no": "EMP001",
                                                         "manager_empid": "0012"})),
            request(2, "remove_team_member", json.dumps({"organization_id": "100", "emp_no": " 0012"})),
            request(3, "delete", json.dumps({"organization_id": "7", "employee_id": "12", "emp_no": "0012",
                                             "logedInEmpNo": "1"}))]
    got = results(V.validate_key_requests(load_change_requests(frame(spark, "change_requests", rows))))
    assert got[1][1] == ["emp_no"]
    assert got[2][1] == ["emp_no", "organization_id"]
    assert got[3] == (True, [], "")


def test_request_dates(spark):
    rows = [
        request(1, "add", json.dumps({"dob": "2030-01-01"})),
        request(2, "add", json.dumps({"dob": "not-a-date"})),
        request(3, "add", json.dumps({"date_of_joining": "2024-05-01", "probation_period_end_date": "2024-04-01"})),
        request(4, "update_work_details", json.dumps({"date_of_joining": "2024/05/01"})),
        request(5, "update_status", json.dumps({"status": "3", "date_of_leaving": "2026-06-01"})),
        request(6, "update_status", json.dumps({"status": "2", "date_of_leaving": "2026-06-01"})),
        request(7, "update_work_details", json.dumps({})),
    ]
    reqs = load_change_requests(frame(spark, "change_requests", rows))
    got = {r.request_seq: r.failed_check for r in V.check_request_dates(reqs, dt.date(2026, 1, 1)).collect()}
    assert got == {1: "dob_future", 2: "dob_invalid", 3: "probation_before_joining", 4: "joining_invalid",
                   5: "leaving_future", 6: None, 7: None}


def test_duplicate_claims_fold_case_and_include_deleted(spark):
    t = tables(spark, employee=[employee(1, org=1, emp_no="00001", email="Asha@Example.com", aadhaar_no="111"),
                                employee(2, org=1, emp_no="00002", is_deleted="Y", aadhaar_no="222"),
                                employee(3, org=2, emp_no="00003", mobile="9000000099")])
    rows = [request(1, "add", json.dumps({"organization_id": "1", "emp_no": "n1", "aadhaar_no": "222",
                                          "email": "asha@example.com"})),
            request(2, "add", json.dumps({"organization_id": "1", "emp_no": "n2", "mobile": "9000000099"})),
            request(3, "add", json.dumps({"organization_id": "1", "emp_no": "00001 "}))]
    reqs = load_change_requests(frame(spark, "change_requests", rows))
    got = {r.request_seq: (r.clash_field, r.holder_emp_no) for r in V.find_duplicate_claims(t, reqs).collect()}
    assert got == {1: ("email", "00001"), 2: (None, None), 3: (None, None)}


def test_code_lists(spark):
    t = tables(spark, employee_location=[{"id": 1, "location_code": "L01", "name": "One"},
                                         {"id": 9, "location_code": "L01", "name": "Dup"}],
               config_master=[{"id": 3, "code": "REMOTE_WORK", "name": "Remote", "type": "employee_rule"},
                              {"id": 17, "code": "REMOTE_WORK", "name": "Old", "type": "employee_rule_legacy"}])
    rows = [request(1, "add", json.dumps({"office_location": "L01, NOPE,L01", "rule": " REMOTE_WORK,,l01"}))]
    reqs = load_change_requests(frame(spark, "change_requests", rows))
    got = sorted(tuple(r) for r in V.resolve_code_lists(t, reqs).collect())
    assert got == [(1, "office_location", 1, "L01", 1), (1, "office_location", 3, "L01", 1),
                   (1, "rule", 1, "REMOTE_WORK", 3)]
