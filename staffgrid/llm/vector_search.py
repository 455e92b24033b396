"""Exact nearest vectors by inner product, for a set of query rows against all rows.

Query rows and candidate rows are dealt to blocks, and every block of queries meets every block of candidates once.
Inside such a meeting the candidates are turned into postings, one list per component that names the candidates where
it is not zero. Each component of the queries is then scattered over its list into an array of scores. The best of
every meeting are picked by partial selection and merged by query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from staffgrid.llm.best_rows import BestRows
from staffgrid.llm.ordering import shuffle_partitions

#: Rows of a block, of queries or candidates, at most on average. Larger blocks copy fewer rows but need more memory.
BLOCK_ROWS = 32_768
#: Candidates and queries whose scores are held at a time.
_CANDIDATES, _QUERIES = 128, 256


def whole_components(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; NULL if the vector or a component is NULL or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(rows: pa.Table) -> np.ndarray:
    """The vectors of some rows as one matrix; shorter ones end in zeros."""
    lists = rows.column("vector").combine_chunks()
    sizes = np.diff(np.asarray(lists.offsets))
    out = np.zeros((len(sizes), max(1, sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.asarray(lists.flatten())
    return out


def inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Scores by candidate and query, accumulated component by component over the candidates where it is not zero."""
    width = min(queries.shape[1], candidates.shape[1])
    # The shorter type, if it holds every score exactly.
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * width
    kind = np.int32 if most < 2**31 else np.int64
    weights, postings = np.ascontiguousarray(queries.T, kind), np.ascontiguousarray(candidates.T, kind)
    scores = np.zeros((len(candidates), len(queries)), kind)
    part = np.empty_like(scores)
    for own, posting in zip(weights, postings):
        listed = np.flatnonzero(posting)
        if 2 * len(listed) > len(posting):
            # A list of most rows is read whole, with its zeros, which is faster than to follow it.
            scores += np.multiply(posting[:, None], own, out=part)
        else:
            scores[listed] += posting[listed, None] * own
    return scores


def _meet(top: int):
    def meet(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        wanted, offered = _matrix(queries), _matrix(candidates)
        names, others = np.asarray(queries.column("vec_id")), np.asarray(candidates.column("vec_id"))
        for q in range(0, len(names), _QUERIES):
            own = names[q:q + _QUERIES]
            best = BestRows(len(own), top, least=np.iinfo(np.int64).min)
            for c in range(0, len(others), _CANDIDATES):
                scores = inner_products(wanted[q:q + _QUERIES], offered[c:c + _CANDIDATES])
                near, query = np.nonzero(scores >= best.least)
                vec = others[c + near]
                other = vec != own[query]
                best.add(query[other], vec[other], scores[near, query][other].astype(np.int64))
            query, vec, score = best.best()
            found.append(pa.table({"query_id": own[query], "vec_id": vec, "score": score}))
        return pa.concat_tables(found) if found else pa.schema(
            [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]).empty_table()

    return meet


def nearest_vectors(vectors: DataFrame, is_query: Column, top: int = 20) -> DataFrame:
    """The ``top`` rows with the largest inner product for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; other columns are ignored. ``is_query`` is a
    condition on these two. Rows where either is NULL take no part. A query is compared with every row of another ``vec_id``, and equal scores go by ``vec_id``.
    Missing components of a shorter vector are zeros. Where several rows share a query's ``vec_id``, the smallest
    vector is the query; as candidates, all rows count. Scores beyond 64 bits wrap around.
    """
    rows = vectors.where("vec_id is not null and vector is not null")
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"))
    queries = rows.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    many, asked = rows.agg(F.count("*"), F.count_if(is_query)).first()
    # At least one block of candidates for each task that can run.
    blocks = max(shuffle_partitions(vectors), -(-many // BLOCK_ROWS))
    query_blocks = max(1, -(-asked // BLOCK_ROWS))
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    wanted = queries.withColumn("query_block", own(query_blocks)).withColumn("block", every(blocks))
    offered = rows.withColumn("block", own(blocks)).withColumn("query_block", every(query_blocks))
    met = wanted.groupBy("query_block", "block").cogroup(offered.groupBy("query_block", "block")).applyInArrow(
        _meet(top), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score")
