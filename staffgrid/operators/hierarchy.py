"""Reporting lines as a functional graph, walked by pointer doubling.

Each live employee has at most one edge, to their manager, so the graph is a
set of trees whose roots have no manager, plus trees that drain into cycles.
Pointer doubling (each round replaces a node's pointer ``f^(2^k)`` by
``f^(2^(k+1))``) resolves chain tops and depths in ``log2(depth)`` rounds of
one equi-join each, instead of one round per level, and never materialises
(employee, ancestor) pairs.

Rounds stop as soon as they provably cannot change the answer:

* Depths along a chain are contiguous, so a round that resolves no new node
  means every chain to a root is resolved.
* The set of pointer targets of unresolved nodes shrinks until only cycle
  members remain; once a round leaves it unchanged, it is exactly the set of
  nodes on cycles.

Each round's state is checkpointed to the session's checkpoint folder, so
lineage stays short and a lost executor only recomputes the last round.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffgrid.operators.relational import is_live
from staffgrid.session import reliable_checkpoint, require_checkpoint_dir


def manager_edges(employee: DataFrame) -> DataFrame:
    """``id, organization_id_fk, manager_id`` of every live employee.

    The manager is the live employee of the same tenant whose ``emp_no`` equals
    ``manager_empid`` exactly (lowest id if several); NULL when the number is
    NULL, '' or unmatched. Edges never cross tenants.
    """
    nodes = employee.filter(is_live()).select("id", "organization_id_fk", "emp_no", "manager_empid")
    # Written out, so that the join can split a number that most employees name.
    holders = reliable_checkpoint(nodes.filter(F.col("emp_no").isNotNull() & (F.col("emp_no") != ""))
                                  .groupBy(F.col("organization_id_fk").alias("_h_org"), F.col("emp_no").alias("_h_no"))
                                  .agg(F.min("id").alias("manager_id")))
    # Employees without a manager number would all share one join key.
    named = F.coalesce(F.col("manager_empid") != "", F.lit(False))
    reports = nodes.filter(named)
    j = reports.join(holders, (reports["organization_id_fk"] == holders["_h_org"])
                     & (reports["manager_empid"] == holders["_h_no"]), "left")
    return j.select("id", "organization_id_fk", "manager_id").unionByName(
        nodes.filter(~named).select("id", "organization_id_fk", F.lit(None).cast("bigint").alias("manager_id")))


class _Rounds:
    """Materialises the state of each round of an iterative walk.

    Each round joins its state with itself, so the state is checkpointed to
    the shared checkpoint folder every round: persisting alone would keep the
    whole walk in the plan, which doubles in size each round. Checkpoint
    files of earlier rounds are released to Spark's cleaner once they are no
    longer referenced.
    """

    def __init__(self) -> None:
        self.held: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        require_checkpoint_dir(df.sparkSession)
        out = df.checkpoint(eager=True)
        self.held.append(out)
        return out

    def release(self, keep_last: int = 2) -> None:
        while len(self.held) > keep_last:
            self.held.pop(0)


@dataclass
class Walk:
    """Result of walking every node's chain.

    ``chains``: ``id, root_id, depth`` for nodes whose chain ends at a node
    without a manager, and ``id`` with NULLs for nodes that run into a cycle.
    :meth:`cycles` labels the nodes on a cycle (computed on demand).
    """

    edges: DataFrame
    state: DataFrame

    @property
    def chains(self) -> DataFrame:
        return self.state.select("id", "root_id", F.col("depth").cast("int").alias("depth"))

    def on_cycle(self) -> DataFrame:
        """Ids of the nodes on a cycle: the pointer targets left once the walk settled."""
        return self.state.filter(F.col("root_id").isNull()).select(F.col("ptr").alias("id")).distinct()

    def cycles(self) -> DataFrame:
        """``id, cycle_id, cycle_length`` of every node on a cycle."""
        return _cycle_labels(self.edges, self.on_cycle())


def walk_chains(edges: DataFrame) -> Walk:
    """Resolve chain tops and depths, and find cycles, by pointer doubling.

    State per node: ``ptr``/``dist`` while unresolved (the node ``2^k`` steps
    up, and that distance), ``root_id``/``depth`` once the chain reached a node
    without manager. One self-join, one checkpoint and one aggregate per round.
    """
    rounds = _Rounds()
    edges = rounds.keep(edges)
    state = edges.select(
        "id", F.col("manager_id").alias("ptr"), F.when(F.col("manager_id").isNotNull(), 1).otherwise(0).alias("dist"),
        F.when(F.col("manager_id").isNull(), F.col("id")).alias("root_id"),
        F.when(F.col("manager_id").isNull(), F.lit(0)).alias("depth"))
    state = rounds.keep(state)
    targets = state.filter(F.col("root_id").isNull()).select(F.countDistinct("ptr")).first()[0]
    while targets:
        look = state.select(F.col("id").alias("_w"), F.col("ptr").alias("_p"), F.col("dist").alias("_d"),
                            F.col("root_id").alias("_r"), F.col("depth").alias("_rd"))
        # Resolved nodes have no pointer; only open ones look further.
        open_nodes = state.filter(F.col("root_id").isNull())
        reached = F.col("_r").isNotNull()
        nxt = open_nodes.join(look, open_nodes["ptr"] == look["_w"], "left").select(
            "id",
            F.when(~reached, F.col("_p")).alias("ptr"),
            F.when(~reached, F.col("dist") + F.col("_d")).otherwise(F.col("dist")).alias("dist"),
            F.col("_r").alias("root_id"),
            F.when(reached, F.col("dist") + F.col("_rd")).otherwise(F.col("depth")).alias("depth"),
            reached.alias("_new")).unionByName(
            state.filter(F.col("root_id").isNotNull()).withColumn("_new", F.lit(False)))
        nxt = rounds.keep(nxt)
        newly, new_targets = nxt.select(F.count_if("_new"), F.countDistinct(
            F.when(F.col("root_id").isNull(), F.col("ptr")))).first()
        state = nxt.drop("_new")
        rounds.release(keep_last=3)
        settled = newly == 0 and new_targets == targets
        targets = new_targets
        if settled:
            break
    return Walk(edges=edges, state=state)


def _cycle_labels(edges: DataFrame, on_cycle: DataFrame) -> DataFrame:
    """Smallest member id and size of each cycle, by min-label doubling along the cycle."""
    members = edges.join(on_cycle, "id", "left_semi")
    rounds = _Rounds()
    state = rounds.keep(members.select("id", F.col("manager_id").alias("ptr"), F.col("id").alias("label")))
    while True:
        look = state.select(F.col("id").alias("_w"), F.col("ptr").alias("_p"), F.col("label").alias("_l"))
        nxt = rounds.keep(state.join(look, state["ptr"] == look["_w"]).select(
            "id", F.col("_p").alias("ptr"), F.least("label", "_l").alias("label"), (F.col("_l") < F.col("label"))
            .alias("_changed")))
        changed = not nxt.filter("_changed").isEmpty()
        state = nxt.drop("_changed")
        rounds.release()
        if not changed:
            break
    sizes = state.groupBy("label").agg(F.count("*").cast("int").alias("cycle_length"))
    return state.join(sizes, "label").select("id", F.col("label").alias("cycle_id"), "cycle_length")


def descendant_sums(edges: DataFrame, on_cycle: DataFrame, values: DataFrame) -> DataFrame:
    """``id`` and the sums of ``values`` (a row per ``id``, numbers or NULL) over the nodes below each node that has
    any, in the forest left after removing the edges that leave cycle members.

    Uses ``x_(k+1)(u) = x_k(u) + sum of x_k(v) over v whose ancestor at
    distance 2^k is u``, with ``x_0`` the direct children, so ``log2(depth)``
    rounds suffice; the sums are partial aggregates keyed on the ancestor.
    """
    names = [c for c in values.columns if c != "id"]
    sums = [F.sum(c).cast(dict(values.dtypes)[c]).alias(c) for c in names]
    cyc = on_cycle.select(F.col("id").alias("_c")).withColumn("_on", F.lit(True))
    forest = edges.join(cyc, edges["id"] == cyc["_c"], "left").select(
        "id", F.when(F.col("_on").isNull(), F.col("manager_id")).alias("up"))
    rounds = _Rounds()
    ptr = rounds.keep(forest.filter(F.col("up").isNotNull()).select("id", F.col("up").alias("ptr")))
    x = rounds.keep(ptr.join(values, "id", "left").groupBy(F.col("ptr").alias("id")).agg(*sums))
    while True:
        pushed = ptr.join(x, "id").select(F.col("ptr").alias("id"), *names)
        x = rounds.keep(x.unionByName(pushed).groupBy("id").agg(*sums))
        look = ptr.select(F.col("id").alias("_w"), F.col("ptr").alias("_p"))
        ptr = rounds.keep(ptr.join(look, ptr["ptr"] == look["_w"]).select("id", F.col("_p").alias("ptr")))
        rounds.release(keep_last=4)
        if ptr.isEmpty():
            break
    return x


def descendant_counts(edges: DataFrame, on_cycle: DataFrame) -> DataFrame:
    """``id, below``: number of nodes below each node that has any (see :func:`descendant_sums`)."""
    return descendant_sums(edges, on_cycle, edges.select("id", F.lit(1).cast("bigint").alias("below")))
