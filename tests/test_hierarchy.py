"""Reporting-line graph jobs against a brute-force walk on random graphs with cycles."""

from __future__ import annotations

import random

from staffgrid.plans import hierarchy
from tests.tiny import employee, tables


def random_staff(seed: int, n: int = 60):
    """Employees of two tenants with random manager numbers: chains, self-loops, cycles,
    dangling and cross-tenant numbers, deleted managers and repeated numbers."""
    rnd = random.Random(seed)
    rows = []
    for i in range(1, n + 1):
        org = 1 if i <= n // 2 else 2
        emp_no = f"N{rnd.randint(1, n // 2 + 3):03d}" if rnd.random() < 0.15 else f"N{i:03d}"
        pick = rnd.random()
        if pick < 0.15:
            mgr = None
        elif pick < 0.2:
            mgr = ""
        elif pick < 0.25:
            mgr = emp_no
        else:
            mgr = f"N{rnd.randint(1, n + 5):03d}"
        rows.append(employee(i, org=org, emp_no=emp_no, manager_empid=mgr,
                             is_deleted="Y" if rnd.random() < 0.08 else "N"))
    return rows


def brute_force(rows):
    live = [r for r in rows if r["is_deleted"] == "N"]
    holder = {}
    for r in sorted(live, key=lambda r: r["id"]):
        holder.setdefault((r["organization_id_fk"], r["emp_no"]), r["id"])
    up = {}
    for r in live:
        m = r["manager_empid"]
        up[r["id"]] = holder.get((r["organization_id_fk"], m)) if m not in (None, "") else None
    chains, on_cycle = {}, set()
    for v in up:
        seen, cur, depth = {v}, v, 0
        while up[cur] is not None and up[cur] not in seen:
            cur = up[cur]
            seen.add(cur)
            depth += 1
        if up[cur] is None:
            chains[v] = (depth, cur, False)
        else:
            chains[v] = (None, None, True)
    for v in up:
        cur = v
        for _ in range(len(up) + 1):
            cur = up[cur]
            if cur is None:
                break
            if cur == v:
                on_cycle.add(v)
                break
    cycles = {}
    for v in on_cycle:
        members, cur = {v}, up[v]
        while cur != v:
            members.add(cur)
            cur = up[cur]
        cycles[v] = (min(members), len(members))
    reach = {}
    for v in up:
        cur, seen = up[v], set()
        while cur is not None and cur not in seen:
            seen.add(cur)
            cur = up[cur]
        for a in seen - {v}:
            reach.setdefault(a, set()).add(v)
    direct = {}
    for v, m in up.items():
        if m is not None and m != v:
            direct[m] = direct.get(m, 0) + 1
    totals = {m: (direct[m], len(reach.get(m, set()))) for m in direct}
    return chains, cycles, totals


def test_graph_jobs_match_brute_force(spark):
    for seed in (1, 2, 3):
        rows = random_staff(seed)
        t = tables(spark, employee=rows)
        chains, cycles, totals = brute_force(rows)
        got = {r.id: (r.depth, r.top_manager_id, r.reaches_cycle) for r in hierarchy.reporting_chains(t).collect()}
        assert got == chains
        got = {r.id: (r.cycle_id, r.cycle_length) for r in hierarchy.reporting_cycles(t).collect()}
        assert got == cycles
        got = {r.id: (r.direct_reports, r.total_reports)
               for r in hierarchy.total_reports_under_manager(t).collect()}
        assert got == totals


def test_long_chain_needs_few_rounds(spark):
    rows = [employee(1, emp_no="E1")] + [employee(i, emp_no=f"E{i}", manager_empid=f"E{i - 1}") for i in range(2, 41)]
    t = tables(spark, employee=rows)
    got = {r.id: (r.depth, r.top_manager_id) for r in hierarchy.reporting_chains(t).collect()}
    assert got[40] == (39, 1) and got[1] == (0, 1)
    totals = {r.id: r.total_reports for r in hierarchy.total_reports_under_manager(t).collect()}
    assert totals[1] == 39 and totals[39] == 1
