"""Discovered keys against trying every column set, and a refreshed roster against computing it anew."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from staffgrid import jobs, schemas
from staffgrid.plans import reports, roster_refresh, table_keys
from staffgrid.sources.tables import Tables
from tests import tiny
from tests.conftest import data_root


def keys_by_hand(names, rows):
    different = set(rows)
    for size in range(1, len(names) + 1) if rows else ():
        found = [own for own in combinations(range(len(names)), size)
                 if len({tuple(r[i] for i in own) for r in different}) == len(different)]
        if found:
            return Counter((tuple(names[i] for i in own), any(r[i] is None for r in different for i in own), len(rows) - len(different))
                           for own in found)
    return Counter()


def test_smallest_keys_of_built_and_stored_tables(spark):
    built = [(1, None, "a", "x"), (1, "", "b", "x"), (2, None, "b", "X"), (2, None, "b", "X"), (2, "", "a", "x")]
    frames = [spark.createDataFrame(rows, "i int, s string, `t.u` string, v string") for rows in (built, built[:1], [])]
    t = Tables(spark, str(data_root() / "sf0.001"))
    for frame in (*frames, *[t.table(n) for n in ("organization_master_posting", "user_login", "employee_rule_mapping", "change_requests")]):
        found = table_keys.smallest_keys(frame).collect()
        assert Counter((tuple(r.key_columns), r.has_nulls, r.repeated_rows) for r in found) == keys_by_hand(
            frame.columns, [tuple(r) for r in frame.collect()])


def test_refreshed_roster_equals_a_new_one(spark):
    # Made-up changes: a renamed manager, a new number, a deletion, a return, and other rules.
    named = lambda *a, **kw: tiny.employee(*a, mname="K", **kw)
    before = [named(1, emp_no="M1", is_manager=1), named(2, manager_empid="M1"), named(3, manager_empid="M9"),
              named(4), named(5, is_deleted="Y"), named(6), named(7, manager_empid="00004")]
    after = [dict(e) for e in before]
    after[0] |= {"fname": "Usha"}
    after[3] |= {"emp_no": "M9"}
    after[4] |= {"is_deleted": "N"}
    after[5] |= {"is_deleted": "Y"}
    rule = lambda i, code: {"employee_id_fk": i, "rule_id_fk": 1, "rule_code": code}
    old = tiny.tables(spark, employee=before, employee_rule_mapping=[rule(2, "A"), rule(7, "A")])
    new = tiny.tables(spark, employee=after, employee_rule_mapping=[rule(2, "A"), rule(7, "B")])
    stored = reports.employee_roster(old)
    changes = roster_refresh.roster_changes(stored, old, new)
    assert {r.id: r.change for r in changes.collect()} == {
        1: "update", 2: "update", 3: "update", 4: "update", 5: "insert", 6: "delete", 7: "update"}
    assert Counter(roster_refresh.refreshed_roster(stored, changes).collect()) == Counter(reports.employee_roster(new).collect())
    assert roster_refresh.roster_changes(stored, old, old).isEmpty()


def test_the_refresh_job_changes_some_rows(spark, sf0001):
    found = jobs.refresh_roster(spark, sf0001).collect()
    assert {"update", "delete"} <= {r.change for r in found} and len({r.id for r in found}) == len(found)


def test_every_table_has_a_key(spark, sf0001):
    found = jobs.discover_table_keys(spark, sf0001).collect()
    assert {r.table_name for r in found} == set(schemas.TABLES)
