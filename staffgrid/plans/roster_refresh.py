"""Bring a stored employee roster up to date after a batch of changes.

Only employees that the changes can reach are looked up again: those whose own row, offices or rules changed, and those
who name a changed employee as their manager. All others keep their stored roster row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffgrid.operators.relational import is_live
from staffgrid.plans.reports import STATUSES, employee_roster
from staffgrid.session import reliable_checkpoint
from staffgrid.sources.tables import Tables

MAPPINGS = ("employee_location_mapping", "employee_rule_mapping")


def reached_employees(before: Tables, after: Tables) -> DataFrame:
    """Ids of employees whose roster row may differ between two states of the employee and mapping tables."""
    row = F.struct(*[F.col(c) for c in before.employee.columns])
    old = before.employee.select("id", row.alias("old"))
    new = after.employee.select(F.col("id").alias("new_id"), row.alias("new"))
    changed = reliable_checkpoint(old.join(new, F.col("id") == F.col("new_id"), "full").where(~F.col("old").eqNullSafe(F.col("new"))).select(
        F.coalesce("id", "new_id").alias("id"), F.explode(F.array("old", "new")).alias("one")).select(
        "id", F.col("one.organization_id_fk").alias("organization_id_fk"), F.col("one.emp_no").alias("manager_empid")))
    numbers = changed.where("manager_empid is not null").select("organization_id_fk", "manager_empid").distinct()
    # A changed employee's reports count whether they named the old number or name the new one.
    reports = after.employee.join(reliable_checkpoint(numbers), ["organization_id_fk", "manager_empid"], "left_semi").select("id")
    reached = changed.select("id").unionByName(reports)
    for name in MAPPINGS:
        one, other = before.table(name), after.table(name)
        rows = one.exceptAll(other).unionByName(other.exceptAll(one))
        reached = reached.unionByName(rows.select(F.col("employee_id_fk").alias("id")))
    return reached.distinct()


def roster_changes(stored: DataFrame, before: Tables, after: Tables) -> DataFrame:
    """The roster rows that differ after a batch of changes, with ``change``: ``insert``, ``update`` or ``delete``.

    ``stored`` is the roster of the tables ``before``. A deleted row is given as stored, others as they are now. Tables
    that describe tenants, shifts, postings, offices and rules must be the same before and after.
    """
    reached = reliable_checkpoint(reached_employees(before, after))
    again = after.employee.where(is_live() & F.col("status").isin(*STATUSES)).join(reached, "id", "left_semi")
    row = F.struct(*[F.col(c) for c in stored.columns])
    new = employee_roster(after, again).select(F.col("id").alias("new_id"), row.alias("new"))
    old = stored.join(reached, "id", "left_semi").select(F.col("id").alias("old_id"), row.alias("old"))
    change = F.when(F.col("old_id").isNull(), F.lit("insert")).when(F.col("new_id").isNull(), F.lit("delete")).otherwise(F.lit("update"))
    return old.join(new, F.col("old_id") == F.col("new_id"), "full").where(~F.col("old").eqNullSafe(F.col("new"))).select(
        change.alias("change"), F.coalesce("new", "old").alias("row")).select("change", "row.*")


def refreshed_roster(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored roster with the changes applied."""
    return stored.join(changes.select("id"), "id", "left_anti").select(*stored.columns).unionByName(
        changes.where("change != 'delete'").drop("change"))
