"""Headcount, movement, tenure, leave and change-volume analytics.

Every job here is one or two aggregations keyed on a tenant or an employee.
Spark aggregates partially on the map side, so a large tenant or a very
active record (such as a shared kiosk account in the change log) becomes one
partial row per input partition before the shuffle, not a hot reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgrid.functions.names import full_name
from staffgrid.operators.relational import active_posting_state, is_live, shift_by_code
from staffgrid.operators.sequences import previous_value_in_order
from staffgrid.sources.tables import Tables

ACTIVATE = "ACTIVATE_EMPLOYMENT"
DEACTIVATE = "DEACTIVATE_EMPLOYMENT"
LEAVE_KINDS = ("cl", "el", "sl", "lta")


def headcount_by_tenant(t: Tables) -> DataFrame:
    """Live employees per tenant and status (NULL status its own group), with managers."""
    return (t.employee.filter(is_live()).groupBy("organization_id_fk", "status")
            .agg(F.count("*").alias("employees"), F.count_if(F.col("is_manager") == 1).alias("managers")))


def joiners_and_leavers_by_month(t: Tables) -> DataFrame:
    """Per tenant and month, live employees who joined and who left (any status)."""
    emp = t.employee.filter(is_live()).select("organization_id_fk", "date_of_joining", "date_of_leaving")
    events = emp.select(
        "organization_id_fk",
        F.explode(F.array(
            F.struct(F.date_format("date_of_joining", "yyyy-MM").alias("month"), F.lit(1).alias("j"),
                     F.lit(0).alias("l")),
            F.struct(F.date_format("date_of_leaving", "yyyy-MM").alias("month"), F.lit(0).alias("j"),
                     F.lit(1).alias("l")),
        )).alias("e"),
    ).filter(F.col("e.month").isNotNull())
    return (events.groupBy("organization_id_fk", F.col("e.month").alias("month"))
            .agg(F.sum("e.j").cast("bigint").alias("joiners"), F.sum("e.l").cast("bigint").alias("leavers")))


def probation_due(t: Tables, as_of: dt.date, horizon_days: int = 90) -> DataFrame:
    """Live active employees whose probation ends within ``horizon_days`` of ``as_of``."""
    start = F.lit(as_of)
    end = F.date_add(start, horizon_days)
    emp = t.employee.filter(is_live() & (F.col("status") == 1)
                            & F.col("probation_period_end_date").between(start, end))
    return emp.select("id", "organization_id_fk", "emp_no", full_name().alias("name"), "probation_period_end_date",
                      F.datediff("probation_period_end_date", start).alias("days_left"))


def leave_balances(t: Tables) -> DataFrame:
    """Remaining leave of each kind per leave-master row, with an overdrawn flag."""
    lm = t.employee_leave_master
    remaining = {k: (F.col(f"{k}_this_year") - F.col(f"{k}_taken")).cast("decimal(6,1)") for k in LEAVE_KINDS}
    overdrawn = F.lit(False)
    for r in remaining.values():
        overdrawn = overdrawn | F.coalesce(r < 0, F.lit(False))
    return lm.select("employee_id_fk", "organization_id_fk", "year",
                     *[r.alias(f"{k}_remaining") for k, r in remaining.items()], overdrawn.alias("overdrawn"))


def change_volume_by_month(t: Tables) -> DataFrame:
    """Change-log rows per tenant, month and type; rows of unknown employees count under NULL.

    The log is pre-aggregated by employee, month and type before it meets the
    employee table, so the join sees one row per employee and month, not
    every log row.
    """
    per_emp = (t.employee_change_log
               .groupBy("employee_id_fk", F.date_format("create_datetime", "yyyy-MM").alias("month"),
                        "type_of_change")
               .agg(F.count("*").alias("n")))
    emp = t.employee.select(F.col("id").alias("_e_id"), "organization_id_fk")
    joined = per_emp.join(emp, per_emp["employee_id_fk"] == emp["_e_id"], "left")
    return (joined.groupBy("organization_id_fk", "month", "type_of_change")
            .agg(F.sum("n").cast("bigint").alias("changes")))


def manager_span_of_control(t: Tables) -> DataFrame:
    """Direct and active reports of every live flagged manager (zero included).

    Reports are counted once per (tenant, manager number) and then attached
    to each manager holding that number, less the manager's own row when it
    names itself.
    """
    live = t.employee.filter(is_live())
    reports = (live.filter(F.col("manager_empid").isNotNull())
               .groupBy("organization_id_fk", "manager_empid")
               .agg(F.count("*").alias("_all"), F.count_if(F.col("status") == 1).alias("_active")))
    managers = live.filter(F.col("is_manager") == 1).select("id", "organization_id_fk", "emp_no", "manager_empid",
                                                            "status")
    r = reports.withColumnRenamed("organization_id_fk", "_r_org").withColumnRenamed("manager_empid", "_r_no")
    joined = managers.join(r, (managers["organization_id_fk"] == r["_r_org"]) & (managers["emp_no"] == r["_r_no"]),
                           "left")
    self_ref = F.coalesce(F.col("manager_empid") == F.col("emp_no"), F.lit(False))
    direct = F.coalesce(F.col("_all"), F.lit(0)) - F.when(self_ref, 1).otherwise(0)
    active = F.coalesce(F.col("_active"), F.lit(0)) - F.when(self_ref & (F.col("status") == 1), 1).otherwise(0)
    return joined.select("id", "organization_id_fk", "emp_no", direct.cast("bigint").alias("direct_reports"),
                         active.cast("bigint").alias("active_reports"))


def employees_by_posting_state(t: Tables) -> DataFrame:
    """Live employees of status 1-4 per tenant and state of their active posting."""
    emp = t.employee.filter(is_live() & F.col("status").isin(1, 2, 3, 4)).select("organization_id_fk",
                                                                                  "posting_location")
    states = active_posting_state(t.organization_master_posting).withColumnRenamed("organization_id_fk", "_p_org")
    joined = emp.join(states, (emp["organization_id_fk"] == states["_p_org"])
                      & (emp["posting_location"] == states["value"]), "left")
    return joined.groupBy("organization_id_fk", "posting_state").agg(F.count("*").alias("employees"))


def status_transition_counts(t: Tables) -> DataFrame:
    """Per employee: activations, deactivations, reactivations and the last status change.

    A reactivation is an activation whose previous status row (by time, then
    id) is a deactivation. The previous row is found with a skew-safe ordered
    lag that splits each employee's history into day buckets.
    """
    rows = t.employee_change_log.filter(F.col("type_of_change").isin(ACTIVATE, DEACTIVATE)).select(
        "employee_id_fk", "id", "create_datetime", "type_of_change")
    with_prev = previous_value_in_order(rows, "employee_id_fk", "create_datetime", "id", "type_of_change")
    return with_prev.groupBy("employee_id_fk").agg(
        F.count_if(F.col("type_of_change") == ACTIVATE).alias("activations"),
        F.count_if(F.col("type_of_change") == DEACTIVATE).alias("deactivations"),
        F.count_if((F.col("type_of_change") == ACTIVATE) & (F.col("prev_value") == DEACTIVATE)).alias(
            "reactivations"),
        F.max(F.struct("create_datetime", "id", "type_of_change")).alias("_last"),
    ).select("employee_id_fk", "activations", "deactivations", "reactivations",
             F.col("_last.create_datetime").alias("last_change"), F.col("_last.type_of_change").alias("last_type"))


def _tenure(t: Tables, as_of: dt.date) -> DataFrame:
    return (t.employee.filter(is_live() & (F.col("status") == 1) & F.col("date_of_joining").isNotNull())
            .select("organization_id_fk", F.datediff(F.lit(as_of), F.col("date_of_joining")).alias("tenure_days")))


def tenure_percentiles(t: Tables, as_of: dt.date) -> DataFrame:
    """Exact nearest-rank median and 90th percentile, and the longest tenure, per tenant.

    ``percentile_disc`` keeps a value-to-frequency map per group. Tenures in
    days have a bounded number of distinct values, so the map stays small
    however many employees a tenant has, and it merges partially.
    """
    return _tenure(t, as_of).groupBy("organization_id_fk").agg(
        F.count("*").alias("employees"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY tenure_days)").cast("int").alias("p50_days"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY tenure_days)").cast("int").alias("p90_days"),
        F.max("tenure_days").alias("max_days"),
    )


def approx_tenure_quantiles(t: Tables, as_of: dt.date, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile tenure per tenant (rank error about 1/accuracy)."""
    q = F.percentile_approx("tenure_days", [0.5, 0.9], accuracy)
    return _tenure(t, as_of).groupBy("organization_id_fk").agg(q.alias("_q")).select(
        "organization_id_fk", F.col("_q")[0].cast("double").alias("p50_days"),
        F.col("_q")[1].cast("double").alias("p90_days"))


def approx_distinct_identifiers(t: Tables, lg_buckets: int = 14) -> DataFrame:
    """Approximate number of distinct mobiles, emails and Aadhaar numbers per tenant, in one scan.

    Values are lower-cased, untrimmed; NULL and '' are left out. Every tenant gets one HyperLogLog sketch of
    ``2^lg_buckets`` buckets per identifier, merged partially; its standard error is below one percent.
    """
    fields = {"mobile": "distinct_mobile", "email": "distinct_email", "aadhaar_no": "distinct_aadhaar"}
    return t.employee.groupBy("organization_id_fk").agg(*[
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col(c) != "", F.lower(c)), F.lit(lg_buckets))),
                   F.lit(0)).cast("double").alias(out) for c, out in fields.items()])


def approx_most_changed_employees(t: Tables, support: float = 0.005) -> DataFrame:
    """Employees holding at least ``support`` of all change-log rows, with their counts.

    Counts come from a partially aggregated ``groupBy``: each input partition
    ships one (employee, count) pair per employee, so even a record holding a
    third of all rows costs one small row per partition. The total is a
    one-row aggregate joined back by broadcast (its size is one row).
    """
    counts = t.employee_change_log.groupBy("employee_id_fk").agg(F.count("*").alias("approx_changes"))
    total = t.employee_change_log.agg(F.count("*").alias("_n")).withColumn("_one", F.lit(1))
    joined = counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return joined.filter(F.col("approx_changes") >= F.col("_n") * support).select(
        "employee_id_fk", "approx_changes", (F.col("approx_changes") / F.col("_n")).alias("share"))


def pay_in_force(t: Tables, as_of: dt.date) -> DataFrame:
    """``employee_id_fk`` and yearly ``pay`` (which may be NULL) of the undeleted pay row in force at a date."""
    return t.employee_payscale.filter((F.col("is_deleted") == "N") & (F.col("effective_from") <= F.lit(as_of))).groupBy(
        "employee_id_fk").agg(F.max(F.struct("effective_from", "id", "annual_salary")).alias("_pay")).select(
        "employee_id_fk", F.col("_pay.annual_salary").alias("pay"))


def payroll_cost_by_department(t: Tables, as_of: dt.date) -> DataFrame:
    """Yearly pay of live employees of status 1 or 2 per tenant and department, and how many are paid outside the
    salary band of their level.

    An employee's pay is the undeleted pay row in force at ``as_of``. Pay rows, departments and bands are reduced to
    one row per key before they meet the employees.
    """
    pay = pay_in_force(t, as_of)
    bands = t.organization_master_level.groupBy(
        F.col("organization_id_fk").alias("_b_org"), F.col("level_code").alias("_b_level")).agg(
        F.min(F.struct("min_salary", F.col("max_salary").isNull(), "max_salary")).alias("band"))
    names = t.organization_master_department.groupBy("code").agg(F.min_by("value", "id").alias("department_name"))
    emp = t.employee.filter(is_live() & F.col("status").isin(1, 2)).select(
        "id", "organization_id_fk", "department_code", "level_code")
    paid = emp.join(pay, F.col("id") == F.col("employee_id_fk"), "left").join(
        bands, (F.col("organization_id_fk") == F.col("_b_org")) & (F.col("level_code") == F.col("_b_level")), "left")
    cost = paid.groupBy("organization_id_fk", "department_code").agg(
        F.count("*").alias("headcount"), F.count("pay").alias("paid_count"),
        F.sum("pay").cast("decimal(22,2)").alias("annual_cost"),
        F.count_if(F.col("pay") < F.col("band.min_salary")).alias("below_band"),
        F.count_if(F.col("pay") > F.col("band.max_salary")).alias("above_band"))
    return cost.join(names, F.col("department_code") == F.col("code"), "left").select(
        "organization_id_fk", "department_code", "department_name", "headcount", "paid_count", "annual_cost",
        "below_band", "above_band")


HALF_HOURS = 48
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
_TIME = r"^(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _seconds(time: str) -> Column:
    part = lambda start: F.substring(time, start, 2).cast("int")
    return part(1) * 3600 + part(4) * 60 + part(7)


def staff_on_duty(t: Tables) -> DataFrame:
    """How many active employees are on duty in each office at every half hour of the week.

    A shift runs from ``in_time`` to ``out_time``, into the next day if that is not later, on every weekday that is not
    off. Employees are counted by office and shift first; only these few counts are spread over the half hours.
    """
    shifts = shift_by_code(t.organization_time_table, ["in_time", "out_time", "weekly_off_day", "shift_code", "in_grace_time"],
                           tie_break=("in_grace_time", "shift_code")).where(F.col("in_time").rlike(_TIME) & F.col("out_time").rlike(_TIME))
    staff = t.employee.filter(is_live() & (F.col("status") == 1)).select(
        "id", "organization_id_fk", F.lower("shift").alias("_shift_key"))
    offices = t.employee_location_mapping.join(t.employee_location, "location_code").select(
        "employee_id_fk", F.col("id").alias("location_id"), F.col("name").alias("location_name")).distinct()
    times = ["in_time", "out_time", "weekly_off_day"]
    groups = staff.join(shifts, ["organization_id_fk", "_shift_key"]).join(
        offices, staff["id"] == offices["employee_id_fk"]).groupBy("location_id", "location_name", *times).agg(
        F.count("*").alias("staff"))

    start, end = _seconds("in_time"), _seconds("out_time")
    end = F.when(end > start, end).otherwise(end + 86_400)
    first, last = F.floor(start / 1800), F.ceil(end / 1800) - 1
    off = F.transform(F.split(F.lower(F.coalesce("weekly_off_day", F.lit(""))), ","), lambda d: F.trim(d))
    days = F.filter(F.sequence(F.lit(0), F.lit(6)), lambda d: ~F.array_contains(off, F.lower(F.get(F.lit(WEEKDAYS), d))))
    # A shift of a whole day may meet itself in a half hour, where its staff count once.
    slots = F.array_distinct(F.flatten(F.transform(days, lambda d: F.transform(
        F.sequence(first, last), lambda s: (s + d * HALF_HOURS) % (7 * HALF_HOURS)))))
    on_duty = groups.select("location_id", "location_name", "staff", F.explode(slots).alias("slot")).groupBy(
        "location_id", "location_name", "slot").agg(F.sum("staff").alias("staff"))
    in_day = F.col("slot") % HALF_HOURS
    return on_duty.select(
        "location_id", "location_name", F.get(F.lit(WEEKDAYS), F.floor(F.col("slot") / HALF_HOURS).cast("int")).alias("weekday"),
        F.format_string("%02d:%02d", F.floor(in_day / 2), in_day % 2 * 30).alias("half_hour"), "staff")
