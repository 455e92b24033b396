"""Stand-ins for personal values: their shape, their laws, and the same ones in every table."""

from __future__ import annotations

import json
import re
from urllib.parse import parse_qs

import pytest
from hypothesis import given, settings, strategies as st

from staffgrid import jobs
from staffgrid.functions.stand_ins import stand_ins
from staffgrid.plans import pseudonyms, quality
from staffgrid.sources.requests import FORM, load_change_requests
from staffgrid.sources.tables import Tables
from tests import tiny

KEY = "key of the tests"


def shape(text: str) -> str:
    for pattern, mark in ((r"[0-9]", "0"), (r"[A-Z]", "A"), (r"[a-z]", "a"), (r"[^\x00-\x7f]", "é")):
        text = re.sub(pattern, mark, text)
    return text


def plain(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text.replace(" ", ""))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(st.sampled_from("aAbB01 -.é　𝄞"), max_size=5)))
def test_values_meet_exactly_if_their_stand_ins_do(values):
    found = stand_ins(values, KEY)
    assert [shape(v) for v in found] == [shape(v) for v in values]
    assert found == [stand_ins([v], KEY)[0] for v in values]
    pairs = {(plain(v), plain(s)) for v, s in zip(values, found)}
    assert len(pairs) == len({v for v, _ in pairs}) == len({s for _, s in pairs})


def test_no_two_values_of_a_small_shape_share_a_stand_in():
    every = [f"{n:04d}" for n in range(10_000)]
    assert sorted(stand_ins(every, KEY)) == every
    assert stand_ins(every, KEY) != stand_ins(every, "another key")


def test_one_character_changes_the_whole_stand_in():
    values = [f"{n:010d}" for n in range(0, 20_000, 10)]
    near = [v[:5] + str((int(v[5]) + 1) % 10) + v[6:] for v in values]
    equal = [sum(a == b for a, b in zip(*pair)) for pair in zip(stand_ins(values, KEY), stand_ins(near, KEY))]
    assert 0.8 < sum(equal) / len(equal) < 1.2
    assert sum(v == s for v, s in zip(values, stand_ins(values, KEY))) == 0


def one(value: str) -> str:
    return stand_ins([value], KEY)[0]


def test_all_tables_hold_the_same_stand_ins(spark, tmp_path):
    # Names, numbers and addresses are made up for the test.
    details = ("MobileNumber: [Previous: EMPTY, Current: 9876543210], Shift: [Previous: A1, Current: B2], "
               "DateOfBirth: [Previous: 1990-02-03, Current: 1991-02-30]")
    bodies = [
        '{"employee_id": "1", "mobile": 9876543210, "fname":"Zo\\u00eb \\"Z\\"", "dob": "1990/02/03", "tall": 1.50, "lname": null}',
        "employee_id=1&email=Ann%40mail.example&lname=O%27Neil+Ray&mname=&reason=a%2Bb",
        '{"employee_id": "1", "fname": "Zoë", "mobile": "98765',
        '{"fname": {"first": "Zelda"}}', "", None]
    kinds = ["application/json", FORM] + ["application/json"] * 4
    t = tiny.tables(
        spark, employee=[tiny.employee(1, mobile="9876543210", email="ann@mail.example", fname="Zoë", mname="", lname=None)],
        user_login=[{"employee_id_fk": 1, "username": "9876543210"}, {"employee_id_fk": 2}],
        employee_change_log=[{"id": 1, "change_details": details}, {"id": 2}, {"id": 3, "change_details": "called Zelda"},
                             {"id": 4, "change_details": ""}],
        change_requests=[tiny.request(i, "add", b, k) for i, (b, k) in enumerate(zip(bodies, kinds))])
    employee = pseudonyms.write_pseudonymized_tables(t, KEY, str(tmp_path)).first()
    new = Tables(spark, str(tmp_path))
    mobile = one("9876543210")
    assert (employee.mobile, employee.email, employee.fname) == (mobile, one("ann@mail.example"), one("Zoë"))
    assert (employee.mname, employee.lname, employee.emp_no) == ("", None, "00001")
    assert {r.employee_id_fk: r.username for r in new.user_login.collect()} == {1: mobile, 2: None}
    assert {r.id: r.change_details for r in new.employee_change_log.collect()} == {
        1: details.replace("9876543210", mobile).replace("1990-02-03", "1990-12-31"), 2: None, 3: one("called Zelda"), 4: ""}

    sent = {r.request_seq: r.body for r in new.change_requests.collect()}
    assert '"tall": 1.50' in sent[0] and sent[0].isascii()
    first = json.loads(sent[0])
    assert (str(first["mobile"]), first["fname"], first["dob"], first["lname"]) == (mobile, one('Zoë "Z"'), "1990/12/31", None)
    form = parse_qs(sent[1], keep_blank_values=True)
    assert form == {"employee_id": ["1"], "email": [one("Ann@mail.example")], "lname": [one("O'Neil Ray")], "mname": [""],
                    "reason": ["a+b"]}
    assert form["email"][0].lower() == employee.email
    assert (sent[2], sent[3], sent[4], sent[5]) == (one(bodies[2]), one(bodies[3]), "", None)


@pytest.fixture(scope="module")
def copied(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("copy"))
    pseudonyms.write_pseudonymized_tables(Tables(spark, sf001), KEY, folder)
    return Tables(spark, folder)


def test_checks_and_duplicate_searches_find_the_same(spark, sf001, copied):
    old = Tables(spark, sf001)

    def ids(rows):
        return sorted(map(tuple, rows.collect()))

    assert ids(quality.stored_employee_field_checks(old)) == ids(quality.stored_employee_field_checks(copied))
    duplicates = [quality.stored_identifier_duplicates(t).drop("value") for t in (old, copied)]
    assert sorted(map(str, duplicates[0].collect())) == sorted(map(str, duplicates[1].collect()))
    reasons = [load_change_requests(t.change_requests).select("request_seq", "quarantine_reason") for t in (old, copied)]
    assert sorted(map(str, reasons[0].collect())) == sorted(map(str, reasons[1].collect()))


def test_no_long_personal_value_is_left(spark, sf001, copied):
    for column in pseudonyms.PERSONAL_COLUMNS:
        old, new = [{r[0] for r in t.employee.select(column).collect() if r[0] and len(re.findall("[A-Za-z0-9]", r[0])) >= 8}
                    for t in (Tables(spark, sf001), copied)]
        assert len(old) == len(new) and len(old & new) <= len(old) / 1000
    assert jobs.pseudonymized_tables(spark, sf001).columns[2:] == pseudonyms.PERSONAL_COLUMNS
