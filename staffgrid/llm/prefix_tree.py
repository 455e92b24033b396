"""The tree of conversations that begin alike, with what a cache of shared beginnings would save.

A node stands for one beginning: the first turns that some conversations have in common. Conversations are dealt to
ranges of their turns' digests, so those that begin alike lie together. A task puts its range in a matrix of turn
numbers, a row for each conversation, sorts the rows and marks where a column or one before it changes. Every mark
starts a node, and sums between the marks of a column describe all nodes of that depth.

Only the beginnings of a range's first and last conversation can go on in the ranges beside it. Those few nodes are put
together from the ranges' shares, in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from staffgrid.llm.ordering import shuffle_partitions
from staffgrid.session import reliable_checkpoint

#: Turns in one range on average, at most.
RANGE_TURNS = 4_000_000
#: Columns of the matrix. Longer conversations go on in another one that holds them alone.
_COLUMNS = 32
_DIGEST_BYTES = 16

_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, node_key binary, parent_key binary")
_SHARE = _NODE + ", part int, at_end boolean, goes_on boolean, last_chars long, ends string"


@dataclass
class _Range:
    """Conversations of a range: ids, lengths in turns, and turn numbers and characters back to back."""

    ids: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray
    keys: np.ndarray
    turns: np.ndarray
    chars: np.ndarray


def _read(batches: Iterable[pa.RecordBatch]) -> _Range | None:
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return None
    rows = pa.Table.from_batches(batches)
    keys = b"".join(rows.column("key").to_pylist())
    lengths = np.asarray(pc.binary_length(rows.column("key"))).astype(np.int64) // _DIGEST_BYTES
    digests = np.frombuffer(keys, f"V{_DIGEST_BYTES}")
    # Turns are numbered in the order of their digests, which is the order of the ranges.
    return _Range(np.asarray(rows.column("conv_id")), lengths, np.cumsum(lengths) - lengths, digests,
                  np.unique(digests, return_inverse=True)[1], np.asarray(pc.list_flatten(rows.column("chars"))))


def _sorted_nodes(own: _Range, width: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The order of the rows, and for each depth the places of the rows that reach it and where its nodes start."""
    order = np.argsort(own.ids, kind="stable")
    group = np.zeros(len(order), np.int64)
    nodes = [(np.arange(len(order)), np.zeros(1, np.int64))]
    for first in range(0, int(own.lengths.max()), width):
        # Conversations that end here stay in, so that they come before those that go on.
        places = np.flatnonzero(own.lengths[order] >= first)
        rows, columns = order[places], first + np.arange(width)
        inside = columns < own.lengths[rows][:, None]
        matrix = np.full(inside.shape, -1)
        matrix[inside] = own.turns[(own.offsets[rows][:, None] + columns)[inside]]
        by = np.lexsort((*matrix.T[::-1], group[places]))
        order[places], matrix = rows[by], matrix[by]
        changes = matrix[1:] != matrix[:-1]
        changes[:, 0] |= np.diff(group[places]) != 0
        starts = np.vstack([np.ones(width, bool), np.logical_or.accumulate(changes, axis=1)])
        group[places] = np.cumsum(starts[:, -1])
        for column in range(min(width, int(own.lengths.max()) - first)):
            reached = matrix[:, column] >= 0
            nodes.append((places[reached], np.flatnonzero(starts[reached, column])))
    return order, nodes


def _beginnings(own: _Range, row: int) -> list[bytes]:
    """A name for each beginning of a conversation, the empty one first."""
    digest = hashlib.sha256()
    names = [digest.digest()]
    for turn in own.keys[own.offsets[row]:own.offsets[row] + own.lengths[row]]:
        digest.update(turn.tobytes())
        names.append(digest.digest())
    return names


def _range_nodes(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """All nodes of a range. Those that may go on in other ranges have a ``node_key`` and only this range's share."""
    own = _read(batches)
    if own is None:
        return
    order, nodes = _sorted_nodes(own, width)
    ids, lengths, last = own.ids[order], own.lengths[order], len(order) - 1
    names = _beginnings(own, order[0]), _beginnings(own, order[last])
    leaves, saved, children = (np.zeros(len(order), np.int64) for _ in range(3))
    found: list[dict] = []
    for depth in range(len(nodes) - 1, -1, -1):
        places, starts = nodes[depth]
        ends = np.append(starts[1:], len(places))
        begin = places[starts]
        shared = (begin == 0) | (places[ends - 1] == last)
        goes_on = np.maximum.reduceat(lengths[places], starts) > depth
        chars = own.chars[own.offsets[order[begin]] + depth - 1].astype(np.int64) if depth else np.zeros(1, np.int64)
        n_children = np.add.reduceat(children[places], starts)
        children[places] = 0
        children[begin[~shared]] = 1
        leaves[begin] += ~goes_on & ~shared
        saved[begin] += (ends - starts - 1) * chars * ~shared
        node = {"conv_id": np.minimum.reduceat(ids[places], starts), "n_convs": ends - starts, "n_children": n_children,
                "n_leaves": np.add.reduceat(leaves[places], starts), "saved_tokens": np.add.reduceat(saved[places], starts),
                "begin": begin, "shared": shared, "goes_on": goes_on, "last_chars": chars}
        for i in np.flatnonzero(shared):
            # What lies below a shared node is handed up when the ranges are put together.
            leaves[places[starts[i]:ends[i]]] = saved[places[starts[i]:ends[i]]] = 0
        # Conversations that end at a node come first in it, by id.
        ending = np.add.reduceat((lengths[places] == depth).astype(np.int64), starts)
        node["ends"] = [",".join(map(str, ids[a:a + n].tolist())) for a, n in zip(begin.tolist(), ending.tolist())]
        found.append(node)
    found.reverse()
    for depth, node in enumerate(found):
        shared, at_end = node["shared"], node["begin"] > 0
        name = lambda which, d: [names[int(late)][d] if s else None for s, late in which]
        columns = {"conv_id": node["conv_id"], "depth": np.full(len(shared), depth)}
        parent_key, parent_id = [None] * len(shared), pa.nulls(len(shared), pa.int64())
        if depth:
            above = found[depth - 1]
            parent = np.searchsorted(above["begin"], node["begin"], "right") - 1
            parent_key = name(zip(above["shared"][parent], above["begin"][parent] > 0), depth - 1)
            parent_id = pa.array(above["conv_id"][parent], mask=above["shared"][parent])
        digests = [None if s else hashlib.sha256(e.encode()).hexdigest() for s, e in zip(shared, node["ends"])]
        columns |= {"parent_conv_id": parent_id}
        columns |= {c: node[c] for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
        columns |= {"ends_sha256": pa.array(digests, pa.string()),
                    "node_key": pa.array(name(zip(shared, at_end), depth), pa.binary()),
                    "parent_key": pa.array(parent_key, pa.binary()),
                    "part": np.full(len(shared), TaskContext.get().partitionId(), np.int32), "at_end": at_end,
                    "goes_on": node["goes_on"], "last_chars": node["last_chars"],
                    "ends": pa.array([e if s else None for s, e in zip(shared, node["ends"])], pa.string())}
        yield pa.record_batch(columns)


@dataclass
class _Open:
    """A node whose conversations may go on in the next range."""

    key: bytes
    last_chars: int
    conv_id: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    goes_on: bool = False
    ended: bool = False
    ends: hashlib._Hash = field(default_factory=hashlib.sha256)

    def add(self, share: dict) -> None:
        self.conv_id = min(self.conv_id, share["conv_id"])
        self.goes_on |= share["goes_on"]
        for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
            setattr(self, name, getattr(self, name) + share[name])
        if share["ends"]:
            self.ends.update((("," if self.ended else "") + share["ends"]).encode())
            self.ended = True


def _put_together(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole nodes from the ranges' shares, which come by range, its first conversation's before its last one's, and
    from the root down. Memory follows the longest conversation."""
    path: list[_Open] = []
    done: list[dict] = []

    def close() -> None:
        node = path.pop()
        node.n_leaves += not node.goes_on
        node.saved_tokens += (node.n_convs - 1) * node.last_chars
        if path:
            path[-1].n_children += 1
            path[-1].n_leaves += node.n_leaves
            path[-1].saved_tokens += node.saved_tokens
        done.append({"conv_id": node.conv_id, "depth": len(path), "n_convs": node.n_convs, "n_children": node.n_children,
                     "n_leaves": node.n_leaves, "saved_tokens": node.saved_tokens, "ends_sha256": node.ends.hexdigest(),
                     "node_key": node.key, "parent_key": path[-1].key if path else None})

    schema = pa.schema([(n, {"string": pa.string(), "binary": pa.binary()}.get(t, pa.int64()))
                        for n, t in (c.split() for c in _NODE.split(", "))])
    for batch in batches:
        for share in batch.to_pylist():
            depth = share["depth"]
            if len(path) <= depth or path[depth].key != share["node_key"]:
                while len(path) > depth:
                    close()
                path.append(_Open(share["node_key"], share["last_chars"], share["conv_id"]))
            path[depth].add(share)
        yield pa.RecordBatch.from_pylist(done, schema)
        done.clear()
    while path:
        close()
    yield pa.RecordBatch.from_pylist(done, schema)


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row for every distinct beginning of the conversations, from the empty one, the root, to whole ones.

    ``conversations`` has a row each: ``conv_id`` and ``turns``, an array of structs with ``role`` and ``text``; other
    columns are ignored. NULL turns are none, and a NULL role or text is empty. A conversation without ``conv_id`` takes
    no part; rows that repeat one are conversations of their own. Without conversations there is no node.

    A node has ``depth`` (its number of turns), ``conv_id`` (the smallest that begins so), ``parent_conv_id`` (that of
    the node one turn shorter), ``n_convs`` (conversations that begin so), ``n_children``, ``n_leaves`` (nodes below it,
    or itself, without children), ``saved_tokens`` (characters that need not be read again if each beginning from here
    on is read once) and ``ends_sha256`` (of the ids of the conversations that end here, ascending, joined by commas).
    """
    part = lambda turn, name: F.coalesce(turn[name], F.lit(""))
    digest = lambda turn: F.md5(F.concat(F.length(part(turn, "role")).cast("string"), F.lit(":"), part(turn, "role"),
                                         part(turn, "text")).cast("binary"))
    turns = F.coalesce("turns", F.array())
    rows = reliable_checkpoint(conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(F.transform(turns, digest), "")).alias("key"),
        F.transform(turns, lambda turn: F.length(part(turn, "text"))).alias("chars")))
    many = rows.agg(F.sum(F.size("chars"))).first()[0] or 0
    ranges, width = max(shuffle_partitions(rows), -(-many // RANGE_TURNS)), _COLUMNS
    nodes = reliable_checkpoint(rows.repartitionByRange(ranges, "key", "conv_id").mapInArrow(
        lambda batches: _range_nodes(batches, width), _SHARE))
    inner, shares = nodes.where("node_key is null"), nodes.where("node_key is not null")
    whole = reliable_checkpoint(shares.repartition(1).sortWithinPartitions("part", "at_end", "depth").mapInArrow(
        _put_together, _NODE))
    names = [c.split()[0] for c in _NODE.split(", ")]
    every = inner.select(*names).unionByName(whole)
    parents = whole.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    below = every.where("parent_key is not null").drop("parent_conv_id").join(parents, "parent_key")
    return every.where("parent_key is null").unionByName(below).select(*names[:-2])
