"""Fold the employee records of one person into one record."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgrid.functions.dates import wall_time
from staffgrid.operators.changes import append_rows, with_new_ids
from staffgrid.operators.relational import is_live
from staffgrid.plans.persons import duplicate_person_groups
from staffgrid.session import reliable_checkpoint
from staffgrid.sources.tables import Tables

#: What the surviving record keeps even where it is empty.
KEPT = ("id", "organization_id_fk", "status", "is_deleted")
#: Tables whose rows belong to an employee through ``employee_id_fk``.
OWNED_TABLES = ("employee_location_mapping", "employee_rule_mapping", "employee_leave_master", "user_login",
                "employee_payscale", "employee_change_log")


def _filled(column: str, kind: str) -> Column:
    """The value, or NULL if it is empty or only spaces."""
    return F.when(F.trim(F.col(column)) != "", F.col(column)) if kind == "string" else F.col(column)


def merged_employees(t: Tables) -> DataFrame:
    """One employee row per person, with the ids folded into it (``folded_ids``, ascending).

    Records are one person where :func:`duplicate_person_groups` groups them. The lowest id survives, live records
    first. Its empty fields are filled from the others in the same order. Managers named by a number that vanished are
    named by the number of the record they were folded into.
    """
    groups = reliable_checkpoint(duplicate_person_groups(t).select(F.col("id").alias("_member"), "group_id"))
    rows = t.employee.join(groups, F.col("id") == F.col("_member"), "left").drop("_member")
    kinds = dict(t.employee.dtypes)
    alone = rows.where("group_id is null").select(
        *[F.col(c) if c in KEPT else _filled(c, kind).alias(c) for c, kind in kinds.items()],
        F.array().cast("array<bigint>").alias("folded_ids"))
    turn = F.struct(F.coalesce(~is_live(), F.lit(True)), "id")
    picked = [F.min_by(c, turn if c in KEPT else F.when(_filled(c, kind).isNotNull(), turn)).alias(c)
              for c, kind in kinds.items()]
    folded = rows.where("group_id is not null").groupBy("group_id").agg(
        *picked, F.array_sort(F.collect_list("id")).alias("_ids"))
    folded = folded.withColumn("folded_ids", F.array_remove("_ids", F.col("id"))).drop("group_id", "_ids")
    people = reliable_checkpoint(alone.unionByName(folded))

    numbers = people.select("organization_id_fk", "emp_no")
    heirs = people.select(F.explode("folded_ids").alias("_member"), F.col("emp_no").alias("_new_no"))
    gone = t.employee.select("id", "organization_id_fk", "emp_no").join(heirs, F.col("id") == F.col("_member")).groupBy(
        "organization_id_fk", "emp_no").agg(F.min_by("_new_no", "id").alias("_new_no")).join(
        numbers, ["organization_id_fk", "emp_no"], "left_anti")
    # Written out, so that the join can split a manager number that many employees name.
    gone = reliable_checkpoint(gone.select(F.col("organization_id_fk").alias("_org"), F.col("emp_no").alias("_old_no"), "_new_no"))
    renamed = people.join(gone, (F.col("organization_id_fk") == F.col("_org")) & (F.col("manager_empid") == F.col("_old_no")), "left")
    return renamed.withColumn("manager_empid", F.coalesce("_new_no", "manager_empid")).select(*people.columns)


def merge_duplicate_employees(t: Tables, out_dir: str, as_of: dt.datetime, actor: str | None = None) -> DataFrame:
    """Write the employee table with one row per person and all tables that point at it; return the merged rows.

    ``out_dir`` must be fresh. Rows of the other tables move to the surviving id. Each folded record is logged as
    deleted under its own id, since that id is the one that vanishes.
    """
    merged = reliable_checkpoint(merged_employees(t))
    merged.drop("folded_ids").write.parquet(f"{out_dir}/employee")
    moved = reliable_checkpoint(merged.select(F.explode("folded_ids").alias("_folded"), F.col("id").alias("_heir")))
    for name in OWNED_TABLES:
        table = t.table(name)
        now = table.join(moved, F.col("employee_id_fk") == F.col("_folded"), "left").withColumn(
            "employee_id_fk", F.coalesce("_heir", "employee_id_fk")).select(*table.columns)
        if name == "employee_change_log":
            deletions = moved.select(
                F.col("_folded").alias("employee_id_fk"), F.lit("DELETE_EMPLOYEE").alias("type_of_change"),
                F.lit("Duplicate Entry").alias("reason_of_change"), wall_time(as_of).alias("create_datetime"),
                F.lit(actor).cast("string").alias("created_by"))
            now = append_rows(now, with_new_ids(deletions, table, seq="employee_id_fk"))
        now.write.parquet(f"{out_dir}/{name}")
    return merged
