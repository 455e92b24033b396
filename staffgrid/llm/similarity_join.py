"""Link documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

A document's shingles are hashed into groups, and the number in each group makes it a point. Two sets share at
most the sum of the smaller counts, group by group, so most pairs are refuted from their points alone. Points lie
in small trees whose inner nodes hold the largest count of each group below them.

Count vectors of unlike documents are too alike for one tree over the corpus to separate them, so points are
first dealt to blocks: a document joins the block of the smallest shingle of each of 16 hash groups (of every
shingle, if it has 16 or fewer). Sets of similarity 0.8 miss all common blocks with a chance under 0.2^16, about
one link in 10^11. Pairs that the bound lets pass form candidate clusters, and every cluster's sets are then
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from staffgrid.llm.ordering import shuffle_partitions
from staffgrid.llm.text_arrays import (ASCII_LOWER, TextSlice, group_starts, hash_spans, hash_windows, mix, text_slices,
                                       whole_groups)
from staffgrid.operators.components import connected_components
from staffgrid.session import reliable_checkpoint

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
BLOCK_GROUPS = 16
#: Mean number of shingles in a group of the count vector.
_GROUP_SIZE = 4
_LEAF = 32
#: Members of a block or cluster that one task compares; larger ones are cut into tiles that meet pairwise.
TILE_MEMBERS = 2_000


def shingle_sets(texts: TextSlice) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text. With fewer than five words, all of them are one shingle."""
    starts, ends, firsts = texts.words()
    words = hash_spans(ASCII_LOWER[texts.data], starts, ends)
    shingles = hash_windows(words, SHINGLE_WORDS)
    sets = []
    for a, b in zip(firsts, firsts[1:]):
        if b - a >= SHINGLE_WORDS:
            own = np.sort(shingles[a:b - SHINGLE_WORDS + 1])
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            sets.append(mix(hash_windows(words[a:b], b - a) + np.uint64(b - a)) if b > a else words[:0])
    return sets


def block_shingles(shingles: np.ndarray) -> np.ndarray:
    """The shingles whose blocks a set joins."""
    if len(shingles) <= BLOCK_GROUPS:
        return shingles
    # Sets are sorted, and the highest bits name the group, so a group's first member is its smallest.
    group = shingles >> np.uint64(60)
    return shingles[np.append(True, group[1:] != group[:-1])]


def count_vector(shingles: np.ndarray) -> np.ndarray:
    """How many shingles fall in each of a power of two of groups, about four in each."""
    groups = 1 << max(4, int(np.ceil(np.log2(max(len(shingles), 1) / _GROUP_SIZE))))
    counts = np.bincount((mix(shingles) & np.uint64(groups - 1)).astype(np.int64), minlength=groups)
    return counts.astype(np.uint16)


def least_overlap(one: np.ndarray | int, other: np.ndarray | int) -> np.ndarray | int:
    """The smallest intersection of two sets of these sizes that links them."""
    return -(-SIMILAR_PERCENT * (one + other) // (100 + SIMILAR_PERCENT))


def _describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            sets = shingle_sets(texts)
            digests = [(int(mix(s).sum(dtype=np.uint64)), int(mix(s ^ np.uint64(0xA5A5A5A5)).sum(dtype=np.uint64)))
                       for s in sets]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").slice(texts.first_row, len(texts)),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "digest": pa.array([np.array(d, np.uint64).tobytes() for d in digests], pa.binary()),
                "blocks": pa.array([block_shingles(s).view(np.int64) for s in sets], pa.list_(pa.int64())),
                "counts": pa.array([count_vector(s).tobytes() for s in sets], pa.binary())})


def _tiled(members: DataFrame, listed: DataFrame, group: str, node: str, seed: int) -> DataFrame:
    """Cut large groups into tiles such that any two members meet in one. Adds ``tile``; small groups have one.
    ``listed`` has a row for each member, too."""
    # Written out, so that the join can split a group with very many members.
    sizes = reliable_checkpoint(listed.groupBy(group).agg(F.count("*").alias("members")).where("members > 1"))
    parts = F.ceil(F.col("members") / TILE_MEMBERS).cast("int")
    part = F.pmod(F.xxhash64(F.lit(seed), node), F.col("parts")).cast("int")

    def meeting(other: Column) -> Column:
        return F.least(F.col("part"), other) * F.col("parts") + F.greatest(F.col("part"), other)

    return (members.join(sizes, group).withColumn("parts", parts).withColumn("part", part)
            .withColumn("tile", F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), meeting)))
            .drop("members", "parts", "part"))


class Forest:
    """Which members of a group are known to be connected."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, one: int, others: np.ndarray) -> None:
        """Connect ``one`` with all ``others``."""
        roots = np.unique(np.append(self.root[others], self.root[one]))
        if len(roots) > 1:
            self.root[np.isin(self.root, roots)] = roots[0]


def _may_link(sizes: np.ndarray, vectors: list[np.ndarray]) -> np.ndarray:
    """Roots of the members (sorted by size) joined by pairs that their count vectors do not refute."""
    forest, widths = Forest(len(sizes)), np.array([len(v) for v in vectors])
    for width in np.unique(widths):
        # Sizes of linked sets differ by a quarter at most, so vectors differ by one doubling at most.
        members = np.flatnonzero((widths == width) | (widths == 2 * width))
        points = np.stack([vectors[i].reshape(-1, width).sum(axis=0) for i in members]).astype(np.uint16)
        own = sizes[members]
        leaves = np.arange(0, len(members), _LEAF)
        largest = np.maximum.reduceat(points, leaves, axis=0)
        ends = np.searchsorted(own, own * 100 // SIMILAR_PERCENT, "right")
        for i in np.flatnonzero(widths[members] == width):
            if ends[i] <= i + 1:
                continue
            near = np.arange(i + 1, ends[i])
            near = near[forest.root[members[near]] != forest.root[members[i]]]
            if len(near) > 2 * _LEAF:
                first = near[0] // _LEAF
                inner = np.minimum(largest[first:near[-1] // _LEAF + 1], points[i]).sum(axis=1)
                near = near[(inner >= least_overlap(own[i], own[i]))[near // _LEAF - first]]
            shared = np.minimum(points[near], points[i]).sum(axis=1)
            near = near[shared >= least_overlap(own[near], own[i])]
            if len(near):
                forest.join(members[i], members[near])
    return forest.root


def _links(sets: list[np.ndarray]) -> np.ndarray:
    """Roots of the members joined by pairs that are similar, found by exact intersections."""
    sizes, forest = np.array([len(s) for s in sets]), Forest(len(sets))
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    mine = np.zeros(len(values), bool)
    for i in range(len(sets) - 1):
        others = i + 1 + np.flatnonzero(forest.root[i + 1:] != forest.root[i])
        fits = np.minimum(sizes[others], sizes[i]) >= least_overlap(sizes[others], sizes[i])
        others = others[fits]
        if not len(others):
            continue
        own = place[starts[i]:starts[i + 1]]
        mine[own] = True
        if 2 * len(others) > len(sets):
            shared = np.add.reduceat(mine[place].astype(np.int64), starts[:-1])[others]
        else:
            shared = np.array([np.count_nonzero(mine[place[starts[j]:starts[j + 1]]]) for j in others])
        mine[own] = False
        linked = others[shared >= least_overlap(sizes[others], sizes[i])]
        if len(linked):
            forest.join(i, linked)
    return forest.root


def _edges(ids: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    inner = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch({"a": pa.array(ids[inner]), "b": pa.array(ids[roots[inner]])})


def _candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, ["block", "tile"]):
        ids, sizes = table.column("set_id").to_numpy(), table.column("n_shingles").to_numpy()
        vectors = [np.frombuffer(v, np.uint16) for v in table.column("counts").to_pylist()]
        bounds = group_starts(table, ["block", "tile"])
        for a, b in zip(bounds, bounds[1:]):
            if b - a > 1:
                yield _edges(ids[a:b], _may_link(sizes[a:b], vectors[a:b]))


def _verified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, ["cluster", "tile"]):
        bounds = group_starts(table, ["cluster", "tile"])
        for a, b in zip(bounds, bounds[1:]):
            part = table.slice(a, b - a)
            sets = [np.frombuffer(s, np.uint64) for s in part.column("shingles").to_pylist()]
            if b - a > 1:
                yield _edges(part.column("set_id").to_numpy(), _links(sets))


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            rows = slice(texts.first_row, texts.first_row + len(texts))
            yield pa.record_batch({"set_id": batch.column("set_id")[rows], "cluster": batch.column("cluster")[rows],
                                   "shingles": pa.array([s.tobytes() for s in shingle_sets(texts)], pa.binary())})


def similar_documents(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` it reaches over
    links, itself included.

    Documents without words are linked with nothing. A row with a NULL ``doc_id`` has no component and links
    nothing. Rows with equal ``doc_id`` but other texts are one node with the links of all. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    points = reliable_checkpoint(texts.mapInArrow(
        _describe, "doc_id long, n_shingles long, digest binary, blocks array<long>, counts binary"))
    named = points.where("doc_id is not null and n_shingles > 0")
    # Equal sets are one point, named by its smallest document.
    sets = reliable_checkpoint(named.groupBy("digest", "n_shingles", "blocks", "counts").agg(
        F.min("doc_id").alias("set_id")))
    order = ["block", "tile", "n_shingles", "set_id"]
    in_blocks = sets.select(F.explode("blocks").alias("block"), "set_id")
    blocks = _tiled(in_blocks, in_blocks, "block", "set_id", 1)
    dealt = (blocks.join(sets.select("set_id", "n_shingles", "counts"), "set_id")
             .repartition(shuffle_partitions(docs), "block", "tile").sortWithinPartitions(*order))
    clusters = connected_components(dealt.select(*order, "counts").mapInArrow(_candidates, "a long, b long"))
    clusters = reliable_checkpoint(clusters.select(F.col("node").alias("set_id"), F.col("component").alias("cluster")))
    members = (texts.join(clusters.hint("shuffle_hash"), F.col("doc_id") == F.col("set_id"))
               .select("set_id", "cluster", "text").mapInArrow(_sets, "set_id long, cluster long, shingles binary"))
    compared = (_tiled(members, clusters, "cluster", "set_id", 2)
                .repartition(shuffle_partitions(docs), "cluster", "tile").sortWithinPartitions("cluster", "tile", "set_id"))
    links = compared.select("cluster", "tile", "set_id", "shingles").mapInArrow(_verified, "a long, b long")
    same_set = named.join(sets.select("digest", "n_shingles", "set_id"), ["digest", "n_shingles"]).select(
        "doc_id", "set_id")
    groups = connected_components(links).select(F.col("node").alias("set_id"), "component")
    found = same_set.join(groups, "set_id", "left").groupBy("doc_id").agg(
        F.min(F.coalesce("component", "set_id")).alias("component_id"))
    return (points.select("doc_id", "n_shingles").join(found, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
