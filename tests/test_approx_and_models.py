"""Approximate analytics within their error bounds, and the attrition model on held-out rows."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from staffgrid.plans import analytics, attrition
from staffgrid.sources.tables import Tables
from tests import tiny

AS_OF = dt.date(2026, 1, 1)


def test_approx_distinct_within_five_percent(spark, sf001):
    t = Tables(spark, sf001)
    got = {r.organization_id_fk: r for r in analytics.approx_distinct_identifiers(t).collect()}
    for col, out in (("mobile", "distinct_mobile"), ("email", "distinct_email"), ("aadhaar_no", "distinct_aadhaar")):
        v = F.lower(F.col(col))
        exact = (t.employee.filter(F.col(col).isNotNull() & (F.col(col) != "")).groupBy("organization_id_fk")
                 .agg(F.countDistinct(v).alias("n")).collect())
        exact = {r.organization_id_fk: r.n for r in exact}
        for org, row in got.items():
            n = exact.get(org, 0)
            est = row[out]
            assert (est == 0) if n == 0 else abs(est - n) <= 0.05 * n, (org, col, n, est)


def test_approx_quantiles_close_to_exact(spark, sf001):
    t = Tables(spark, sf001)
    exact = {r.organization_id_fk: r for r in analytics.tenure_percentiles(t, AS_OF).collect()}
    tenures = (t.employee.filter((F.col("is_deleted") == "N") & (F.col("status") == 1)
                                 & F.col("date_of_joining").isNotNull())
               .groupBy("organization_id_fk")
               .agg(F.sort_array(F.collect_list(F.datediff(F.lit(AS_OF), "date_of_joining"))).alias("v")).collect())
    values = {r.organization_id_fk: r.v for r in tenures}
    for r in analytics.approx_tenure_quantiles(t, AS_OF).collect():
        v = values[r.organization_id_fk]
        for q, est in ((0.5, r.p50_days), (0.9, r.p90_days)):
            true = v[math.ceil(q * len(v)) - 1]
            ranks = [i for i, x in enumerate(v) if x == est]
            ok_rank = ranks and min(abs(i - (math.ceil(q * len(v)) - 1)) for i in ranks) <= 0.01 * len(v)
            assert ok_rank or abs(est - true) <= 0.02 * abs(true), (r.organization_id_fk, q, est, true)
        assert exact[r.organization_id_fk].employees == len(v)


def test_heavy_hitters_exact_enough(spark, sf001):
    t = Tables(spark, sf001)
    n = t.employee_change_log.count()
    counts = {r.employee_id_fk: r["count"] for r in t.employee_change_log.groupBy("employee_id_fk").count().collect()}
    got = {r.employee_id_fk: r for r in analytics.approx_most_changed_employees(t).collect()}
    for emp, c in counts.items():
        if c >= 0.005 * n:
            assert emp in got
        if c < 0.0025 * n:
            assert emp not in got
    for emp, r in got.items():
        assert abs(r.approx_changes - counts[emp]) <= 0.0005 * n
        assert abs(r.share - r.approx_changes / n) < 1e-12


def test_attrition_scores_cover_active_employees(spark, sf001):
    t = Tables(spark, sf001)
    out = attrition.attrition_risk_scores(t, AS_OF)
    active = t.employee.filter((F.col("is_deleted") == "N") & (F.col("status") == 1)).count()
    assert out.count() == active
    assert out.filter((F.col("risk_score") < 0) | (F.col("risk_score") > 1)).count() == 0


def attrition_tables(spark, people: int, cleared: bool):
    """Made-up employees of whom mostly those with recent work changes left during 2025."""
    past, rng = dt.datetime(2024, 6, 1), random.Random(5)
    employees, log = [], []
    for i in range(people):
        busy = rng.random() < 0.5
        left = rng.random() < (0.7 if busy else 0.1)
        employees.append(tiny.employee(
            i, status=3 if left else 1, date_of_joining=dt.date(2015, 1, 1), is_manager=0 if left and cleared else 1,
            date_of_leaving=dt.date(2025, 5, 1) if left else None, manager_empid=None if left and cleared else "1"))
        log += [{"id": 10 * i + k, "employee_id_fk": i, "type_of_change": "WORKING_DETAILS", "create_datetime": past}
                for k in range(3 * busy)]
        if left:
            log.append({"id": 10 * i + 9, "employee_id_fk": i, "type_of_change": "DEACTIVATE_EMPLOYMENT",
                        "create_datetime": dt.datetime(2025, 5, 1)})
    return tiny.tables(spark, employee=employees, employee_change_log=log)


def test_attrition_model_beats_chance_on_held_out_rows(spark):
    features = attrition.labelled_features(attrition_tables(spark, 400, True), dt.date(2025, 1, 1), AS_OF)
    train, test = features.filter("id % 3 > 0"), features.filter("id % 3 = 0")
    scored = attrition.score(attrition.fit_attrition_model(train), test).select("label", "risk_score").collect()
    pos = [r.risk_score for r in scored if r.label == 1.0]
    neg = [r.risk_score for r in scored if r.label == 0.0]
    assert pos and neg
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert wins / (len(pos) * len(neg)) > 0.6


def test_attrition_features_ignore_what_leaving_changes(spark):
    at = dt.date(2025, 1, 1)
    kept, cleared = (sorted(attrition.labelled_features(attrition_tables(spark, 40, c), at, AS_OF).collect())
                     for c in (False, True))
    assert kept == cleared
    assert {r.recent_deactivations for r in cleared} == {0.0}
    assert {r.label for r in cleared} == {0.0, 1.0}


def test_distinct_counts_of_small_and_large_tenants(spark):
    sizes = {1: 0, 2: 1, 3: 13, 4: 3000}
    rows = [tiny.employee(org * 10_000 + i, org, mobile=f"9{i:09d}" if i < n else "")
            for org, n in sizes.items() for i in range(max(n, 1))]
    found = analytics.approx_distinct_identifiers(tiny.tables(spark, employee=rows)).collect()
    for row in found:
        assert abs(row.distinct_mobile - sizes[row.organization_id_fk]) <= 0.05 * sizes[row.organization_id_fk]
