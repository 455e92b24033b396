"""Completeness profiles, number collisions and text clean-up against plain Python over whole tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from staffgrid import jobs
from staffgrid.plans import quality
from staffgrid.sources.requests import load_change_requests
from staffgrid.sources.tables import Tables
from tests import tiny
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = data_root() / request.param
    if not path.exists():
        pytest.skip(f"{path} is not there")
    return str(path)


def test_missing_values_are_counted_per_tenant_and_column(spark, folder):
    employee = Tables(spark, folder).employee
    columns = [c for c, kind in employee.dtypes if kind == "string"]
    rows, empty, blank = Counter(), Counter(), Counter()
    for e in employee.collect():
        for c in columns:
            key = e.organization_id_fk, c
            rows[key] += 1
            empty[key] += e[c] is None
            blank[key] += e[c] is not None and not e[c].strip()
    found = jobs.missing_values_by_tenant(spark, folder).collect()
    assert Counter(tuple(r) for r in found) == Counter((*k, n, empty[k], blank[k]) for k, n in rows.items())


def collisions(employees):
    holders = defaultdict(lambda: defaultdict(set))
    for e in employees:
        if e.emp_no is not None:
            holders[e.organization_id_fk, e.emp_no.strip().upper()][e.emp_no].add(e.id)
    return {k: (sorted(set().union(*own.values())), any(len(ids) > 1 for ids in own.values()))
            for k, own in holders.items() if len(set().union(*own.values())) > 1}


def test_number_collisions_fold_case_and_outer_spaces(spark):
    numbers = ["e1", "E1 ", "\u00a0E2", "E2", "E2", "E3", "", " ", "\u00e97", "\u00c97"]
    people = [tiny.employee(i, emp_no=n) for i, n in enumerate(numbers)] + [
        tiny.employee(50, org=2, emp_no="E3"), tiny.employee(51, is_deleted="Y", emp_no="E3") | {"emp_no": None}]
    t = tiny.tables(spark, employee=people)
    found = quality.employee_number_collisions(t).collect()
    assert {(r.organization_id_fk, r.emp_no_normal): (r.holder_ids, r.exact_duplicate) for r in found} == collisions(t.employee.collect())
    assert len(found) == 4


def test_new_hire_text_is_trimmed_and_quotes_replaced(spark, folder):
    accepted = load_change_requests(Tables(spark, folder).change_requests, ["add"]).where("quarantine_reason is null")
    trimmed = lambda v: None if v is None else v.strip()
    quoted = lambda v: None if v is None else v.replace("'", '"')
    want = {r.request_seq: (*[trimmed(r.fields.get(c)) for c in ("fname", "mname", "lname", "bank_ifsc")],
                            *[quoted(r.fields.get(c)) for c in ("address_current", "address_permanent")]) for r in accepted.collect()}
    found = jobs.normalize_new_hire_text(spark, folder).collect()
    assert want and len(found) == len(want) and {r.request_seq: tuple(r)[1:] for r in found} == want
