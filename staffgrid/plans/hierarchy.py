"""Reporting-line jobs: chain tops and depths, cycles, and total reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffgrid.operators.hierarchy import descendant_counts, descendant_sums, manager_edges, walk_chains
from staffgrid.plans.analytics import pay_in_force
from staffgrid.session import reliable_checkpoint
from staffgrid.sources.tables import Tables


def reporting_chains(t: Tables) -> DataFrame:
    """Every live employee's chain to its top: depth and top manager, or a cycle flag."""
    walk = walk_chains(manager_edges(t.employee))
    out = walk.edges.select("id", "organization_id_fk").join(walk.chains, "id")
    return out.select("id", "organization_id_fk", F.col("depth").cast("int").alias("depth"),
                      F.col("root_id").alias("top_manager_id"), F.col("root_id").isNull().alias("reaches_cycle"))


def reporting_cycles(t: Tables) -> DataFrame:
    """Members of every reporting cycle (self-management included) with the cycle's
    smallest id and its length."""
    walk = walk_chains(manager_edges(t.employee))
    return walk.cycles().join(walk.edges.select("id", "organization_id_fk"), "id").select(
        "id", "organization_id_fk", "cycle_id", "cycle_length")


def total_reports_under_manager(t: Tables) -> DataFrame:
    """Direct and total (any depth) reports of every live employee that others report to.

    A node never counts itself; members of a cycle reach each other, and
    everyone below any member reaches every member.
    """
    walk = walk_chains(manager_edges(t.employee))
    edges = walk.edges
    cycles = walk.cycles()
    below = descendant_counts(edges, cycles.select("id"))
    direct = (edges.filter(F.col("manager_id").isNotNull() & (F.col("manager_id") != F.col("id")))
              .groupBy(F.col("manager_id").alias("id")).agg(F.count("*").alias("direct_reports")))
    per_cycle = (cycles.join(below, "id", "left").groupBy("cycle_id")
                 .agg(F.sum(F.coalesce("below", F.lit(0))).alias("_cycle_below")))
    j = (direct.join(edges.select("id", "organization_id_fk"), "id")
         .join(below, "id", "left").join(cycles, "id", "left").join(per_cycle, "cycle_id", "left"))
    total = F.when(F.col("cycle_id").isNotNull(), F.col("cycle_length") - 1 + F.col("_cycle_below")).otherwise(
        F.coalesce(F.col("below"), F.lit(0)))
    return j.select("id", "organization_id_fk", "direct_reports", total.cast("bigint").alias("total_reports"))


def subtree_payroll(t: Tables, as_of: dt.date) -> DataFrame:
    """Headcount and yearly pay of everybody below each employee that others report to, through all levels.

    Employees of status 1 or 2 count; others do not, but those below them do. The members of a reporting cycle are all
    below each other, and nobody is below themselves.
    """
    walk = walk_chains(manager_edges(t.employee))
    cycles = walk.cycles()
    counted = t.employee.filter(F.col("status").isin(1, 2)).select("id")
    pay = pay_in_force(t, as_of).select(F.col("employee_id_fk").alias("id"), F.col("pay").cast("decimal(22,2)").alias("cost"))
    own = reliable_checkpoint(walk.edges.join(counted, "id").join(pay, "id", "left").select(
        "id", F.lit(1).cast("bigint").alias("heads"), F.col("cost").isNotNull().cast("bigint").alias("paid"), "cost"))
    below = descendant_sums(walk.edges, cycles.select("id"), own)
    sums = ["heads", "paid", "cost"]
    direct = walk.edges.where("manager_id != id").join(own.select("id", "cost"), "id", "left").groupBy(
        F.col("manager_id").alias("id")).agg(F.sum("cost").cast("decimal(22,2)").alias("direct_cost"))
    # Below a cycle member are the other members and everybody below any member.
    members = cycles.select("id", "cycle_id")
    shares = members.join(own, "id").unionByName(members.join(below, "id"))
    around = shares.groupBy("cycle_id").agg(*[F.sum(c).alias(f"all_{c}") for c in sums])
    in_cycle = members.join(around, "cycle_id").join(own, "id", "left").select(
        "id", *[(F.coalesce(f"all_{c}", F.lit(0)) - F.coalesce(c, F.lit(0))).alias(c) for c in sums])
    total = below.join(members, "id", "left_anti").select("id", *sums).unionByName(in_cycle)
    paid = F.coalesce("paid", F.lit(0)).cast("bigint")
    return (direct.join(walk.edges.select("id", "organization_id_fk"), "id").join(total, "id", "left").select(
        "id", "organization_id_fk", F.coalesce("heads", F.lit(0)).cast("bigint").alias("headcount"), paid.alias("paid_count"),
        F.when(paid > 0, F.col("cost").cast("decimal(22,2)")).alias("annual_cost"), "direct_cost"))
