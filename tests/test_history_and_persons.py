"""Field histories against a plain reader of the log text; duplicate records and filtered messages on built rows."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from staffgrid.plans import history, persons, reports
from staffgrid.session import reliable_checkpoint
from staffgrid.sources.tables import Tables
from tests import tiny
from tests.conftest import data_root

START = re.compile(r"([A-Za-z]+): \[Previous: ")
END = re.compile(r"\](?=\Z|, [A-Za-z]+: \[Previous: )")


def read_entries(details: str) -> list[tuple[str, str, str]] | None:
    """Entries read from the left, or None if the text is not wholly a list of them."""
    found, at = [], 0
    while True:
        start = START.match(details, at)
        middle = details.find(", Current: ", start.end()) if start else -1
        end = END.search(details, middle + 11) if middle >= 0 else None
        if not end:
            return None
        found.append((start[1], details[start.end():middle], details[middle + 11:end.start()]))
        if end.end() == len(details):
            return found
        at = end.end() + 2


def expected_history(log) -> tuple[list[tuple], set[int]]:
    chains, bad = {}, set()
    for row in log:
        if row.change_details is None:
            continue
        entries = read_entries(row.change_details)
        if entries is None:
            bad.add(row.id)
        for position, (label, old, new) in enumerate(entries or [], 1):
            chains.setdefault((row.employee_id_fk, label), []).append(
                (row.create_datetime, row.id, position, *(None if v == "EMPTY" else v for v in (old, new))))
    rows = []
    for (employee, label), chain in chains.items():
        chain.sort(key=lambda e: e[:3])
        for i, (time, log_id, position, old, new) in enumerate(chain):
            rows.append((log_id, position, employee, label, old, new, time,
                         chain[i + 1][0] if i + 1 < len(chain) else None, old == chain[i - 1][4] if i else None))
    return sorted(rows, key=lambda r: r[:2]), bad


def check_history(t: Tables) -> set[int]:
    expected, bad = expected_history(t.employee_change_log.collect())
    assert sorted((tuple(r) for r in history.field_value_history(t).collect()), key=lambda r: r[:2]) == expected
    assert {r.id for r in history.unreadable_change_details(t).collect()} == bad
    return bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_of_stored_log(spark, folder):
    check_history(Tables(spark, str(data_root() / folder)))


def test_history_of_awkward_details(spark):
    # Log texts made up for this test.
    details = [
        "City: [Previous: EMPTY, Current: Pune]",
        "City: [Previous: Pune, Current: a], b], Shift: [Previous: , Current: G]",
        "City: [Previous: a], b, Current: x, Current: y]",
        "City: [Previous: other, Current: line\nbreak [1]]",
        "", "City", "City: [Previous: a, Current: b", "City: [Previous: a, Current: b] ", " City: [Previous: a, Current: b]",
        "City: [Previous: a, Current: b], Shift: [Previous: c]", "C1: [Previous: a, Current: b]", None,
    ]
    day = dt.datetime(2025, 3, 1, 23, 59, 59)
    rows = [{"id": 100 - i, "employee_id_fk": 1, "type_of_change": "WORKING_DETAILS", "change_details": text,
             "create_datetime": day + dt.timedelta(seconds=i // 2)} for i, text in enumerate(details)]
    bad = check_history(tiny.tables(spark, employee_change_log=rows))
    assert len(bad) == 6 + 1
    assert not history.field_value_history(tiny.tables(spark)).collect()


def test_duplicate_records_follow_chains_within_a_tenant(spark):
    chain = [tiny.employee(i, mobile=f"m{i // 2}", email=f"E {(i + 1) // 2}".swapcase() if i % 4 else f"e{(i + 1) // 2}",
                           aadhaar_no=None) for i in range(10, 60)]
    others = [tiny.employee(1, 2, mobile="m5", email="", aadhaar_no=" "), tiny.employee(2, 2, mobile="x", email=" ", aadhaar_no=" "),
              tiny.employee(3, 2, mobile=" X", email=None, pan_no="p", is_deleted="Y"), tiny.employee(4, 2, pan_no="P ")]
    found = {r.id: r for r in persons.duplicate_person_groups(tiny.tables(spark, employee=chain + others)).collect()}
    assert sorted(found) == [2, 3, 4, *range(10, 60)]
    assert {(found[i].group_id, found[i].group_size) for i in range(10, 60)} == {(10, 50)}
    assert [(found[i].group_id, found[i].group_size, found[i].linked_fields) for i in (2, 3, 4)] == [
        (2, 3, ["mobile"]), (2, 3, ["mobile", "pan_no"]), (2, 3, ["pan_no"])]
    assert not persons.duplicate_person_groups(tiny.tables(spark)).collect()


def test_misspelt_names_meet_without_a_row_for_each_shortened_form(spark, monkeypatch):
    # Made-up names with up to three wrong characters, on two birth dates.
    people = [tiny.employee(i, fname=f"Name{i % 7}{'x' * (i % 4)}", lname=f"Family{i % 5}", dob=dt.date(1990, 1, 1 + i % 2))
              for i in range(1, 61)]
    t = tiny.tables(spark, employee=people)
    written = []

    def counted(df):
        out = reliable_checkpoint(df)
        written.append(out.count())
        return out

    monkeypatch.setattr(persons, "reliable_checkpoint", counted)
    found = sorted(map(tuple, persons.misspelt_person_matches(t).collect()))
    pairs = len(people) * (len(people) - 1) // 2
    assert found and max(written) < pairs
    # The way for dates that many names share finds the same.
    monkeypatch.setattr(persons, "FEW_NAMES", 1)
    assert sorted(map(tuple, persons.misspelt_person_matches(t).collect())) == found


def test_completeness_messages_under_filters(spark):
    rows = [tiny.employee(1, aadhaar_no="", employee_type="F"), tiny.employee(2, aadhaar_no=None, employee_type="P"),
            tiny.employee(3, posting_location="Pune", employee_type="F"), tiny.employee(4, 2, employee_type="P")]
    found = reports.roster_completeness(tiny.tables(spark, employee=rows), employee_type="F").collect()
    assert [tuple(r) for r in found] == [
        (1, 2, "2 employee (00001) don't have an Aadhaar number assigned.",
         1, "1 employee (00001) don't have a Posting Location assigned.")]
