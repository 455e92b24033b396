"""Request validators equal plain-Python versions of their field rules on whole tables."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from staffgrid.plans import validation as V
from staffgrid.sources.requests import load_change_requests
from staffgrid.sources.tables import Tables
from tests.conftest import data_root

NUMERIC = r"[+-]?([0-9]*[.])?[0-9]+"
EMAIL = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"
NAME = r"[A-Z][a-zA-Z\s]*"
ADDRESS = r"[a-zA-Z0-9\s,.-]+"
BANK = r"[a-zA-Z\s]+"
ALNUM = r"[a-zA-Z0-9]+"
CODES = r"[A-Za-z0-9,_\s-]+"


def full(pattern, v):
    return re.fullmatch(pattern, v) is not None


def real_date(v):
    for fmt, pat in (("%Y-%m-%d", r"\d{4}-\d{2}-\d{2}"), ("%Y/%m/%d", r"\d{4}/\d{2}/\d{2}")):
        if re.fullmatch(pat, v, re.ASCII):
            try:
                dt.datetime.strptime(v, fmt)
                return True
            except ValueError:
                return False
    return False


def req(ok):
    return lambda v: v != "" and ok(v)


def opt(ok):
    return lambda v: v == "" or ok(v)


RULES = {
    "update_personal_details": [
        ("employee_id", req(lambda v: True)), ("logedInEmpNo", req(lambda v: True)),
        ("email", req(lambda v: full(EMAIL, v) and len(v) <= 50)),
        ("email_office", opt(lambda v: full(EMAIL, v) and len(v) <= 50)),
        ("mobile", req(lambda v: full(NUMERIC, v) and len(v) == 10)),
        ("emerg_contact_number", opt(lambda v: full(NUMERIC, v) and len(v) == 10)),
        ("aadhaar_no", req(lambda v: full(NUMERIC, v) and len(v) == 12)),
        ("fname", req(lambda v: full(NAME, v) and len(v) <= 30)),
        ("mname", opt(lambda v: full(NAME, v) and len(v) <= 30)),
        ("lname", req(lambda v: full(NAME, v) and len(v) <= 30)),
        ("address_permanent", req(lambda v: full(ADDRESS, v) and len(v) <= 150)),
        ("address_current", req(lambda v: full(ADDRESS, v) and len(v) <= 150)),
        ("emerg_contact_name", opt(lambda v: full(NAME, v) and len(v) <= 30)),
        ("emerg_contact_relation", opt(lambda v: full(NAME, v) and len(v) <= 30)),
    ],
    "update_work_details": [
        ("employee_id", req(lambda v: True)), ("emp_no", req(lambda v: True)), ("logedInEmpNo", req(lambda v: True)),
        ("date_of_joining", opt(real_date)), ("probation_period_end_date", opt(real_date)),
        ("is_manager", opt(lambda v: full(NUMERIC, v) and v in ("0", "1"))),
        ("level_code", opt(lambda v: full(NUMERIC, v))), ("designation_code", opt(lambda v: full(NUMERIC, v))),
        ("shift", opt(lambda v: len(v) <= 50)), ("department_code", opt(lambda v: len(v) <= 50)),
        ("posting_location", opt(lambda v: len(v) <= 100)),
        ("employee_type", opt(lambda v: len(v) == 1 and v in "FPCT")),
        ("manager_empid", opt(lambda v: len(v) <= 20)),
        ("office_location", opt(lambda v: full(CODES, v))), ("rule", opt(lambda v: full(CODES, v))),
    ],
    "update_salary_details": [
        ("employee_id", req(lambda v: True)), ("logedInEmpNo", req(lambda v: True)),
        ("uan_no", opt(lambda v: len(v) == 12 and full(NUMERIC, v))),
        ("esic_no", opt(lambda v: len(v) == 10 and full(NUMERIC, v))),
        ("bank_accnt_no", opt(lambda v: 9 <= len(v) <= 18 and full(NUMERIC, v))),
        ("bank_ifsc", opt(lambda v: len(v) == 11 and full(ALNUM, v))),
        ("bank_name", opt(lambda v: full(BANK, v) and len(v) <= 50)),
        ("bank_branch", opt(lambda v: full(BANK, v) and len(v) <= 50)),
        ("pan_no", opt(lambda v: len(v) == 10 and full(ALNUM, v))),
    ],
    "update_status": [
        ("employee_id", req(lambda v: full(NUMERIC, v) and len(v) <= 11)),
        ("status", req(lambda v: full(NUMERIC, v) and len(v) <= 2 and v in ("1", "2", "3", "4"))),
        ("reason", req(lambda v: len(v) <= 50)), ("logedInEmpNo", req(lambda v: len(v) <= 20)),
        ("your_emp_id", req(lambda v: full(NUMERIC, v) and len(v) <= 11)),
        ("date_of_leaving", opt(real_date)),
    ],
}
KEYS = {
    "emp_no": req(lambda v: full(NUMERIC, v) and len(v) <= 20),
    "manager_empid": req(lambda v: full(NUMERIC, v) and len(v) <= 20),
    "employee_id": req(lambda v: full(NUMERIC, v) and len(v) <= 11),
    "organization_id": req(lambda v: full(NUMERIC, v) and len(v) <= 2),
    "logedInEmpNo": req(lambda v: len(v) <= 20),
}
KEY_ORDER = {"assign_team_member": ["emp_no", "manager_empid", "organization_id"],
             "remove_team_member": ["emp_no", "organization_id"],
             "delete": ["employee_id", "emp_no", "logedInEmpNo", "organization_id"]}
JOBS = {"update_personal_details": V.validate_personal_requests, "update_work_details": V.validate_work_requests,
        "update_salary_details": V.validate_bank_requests, "update_status": V.validate_status_requests}


def expected_failures(endpoint, fields):
    if endpoint in RULES:
        rules = RULES[endpoint]
    else:
        rules = [(k, KEYS[k]) for k in KEY_ORDER[endpoint]]
    return [name for name, ok in rules if not ok(fields.get(name) or "")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validators_match_python(spark, folder):
    reqs = load_change_requests(Tables(spark, str(data_root() / folder)).change_requests)
    parsed = {r.request_seq: (r.endpoint, r.fields) for r in reqs.filter("quarantine_reason IS NULL").collect()}
    results = {}
    for job in [*JOBS.values(), V.validate_key_requests]:
        results.update({r.request_seq: list(r.failed_fields) for r in job(reqs).collect()})
    checked = 0
    for seq, (endpoint, fields) in parsed.items():
        if endpoint in JOBS or endpoint in KEY_ORDER:
            assert results[seq] == expected_failures(endpoint, fields), (seq, endpoint, fields)
            checked += 1
    assert checked > 0
