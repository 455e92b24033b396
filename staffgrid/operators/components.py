"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from staffgrid.session import reliable_checkpoint


def _summary(edges: DataFrame) -> tuple:
    """Number and combined hashes of the edges, which tell whether a round changed any."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node of edges ``a`` - ``b``.

    Each round links every node to the smallest node next to it, then lets linked nodes look one step further.
    Chains shrink by a constant factor a round at least, and each round's edges are written to the shared
    checkpoint folder. A node with most edges is reduced before the shuffle, since only a minimum is kept of it.
    """
    edges = reliable_checkpoint(edges.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                             F.least("a", "b").alias("b")).distinct())
    before = _summary(edges)
    while True:
        # Larger neighbours of each node go to its smallest neighbour, then smaller ones do.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Both minima are written out, so that the joins can split a node that most edges have.
        smallest = reliable_checkpoint(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low")))
        large = reliable_checkpoint(both.where("b > a").join(smallest, "a").select(
            F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        down = reliable_checkpoint(large.groupBy("a").agg(F.min("b").alias("low")))
        small = (large.join(down, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(down.select("a", F.col("low").alias("b"))).distinct())
        edges = reliable_checkpoint(small)
        before, last = _summary(edges), before
        if before == last:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
