"""Find the documents that match each item's words best, for a batch of items in one pass.

A document's score for an item is the sum of one part per shared word: the word's weight, larger the fewer documents
hold it, times how often the document has it, damped by the document's length. Items of a batch share many words, so
word sets that several items have in common are found first. For every document each such set is added up once, and
the items' scores are put together from the sets. All arithmetic is in whole numbers, so reruns agree to the unit.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window, functions as F

from staffgrid.llm.best_rows import BestRows
from staffgrid.llm.text_arrays import ASCII_LOWER, TextSlice, hash_spans, per_text, text_slices
from staffgrid.session import reliable_checkpoint

#: Items scored in one pass over the documents. It bounds what is sent to the tasks, not what is searched.
ITEMS_PER_PASS = 1_000
#: Sums that a task holds at a time; it takes as many documents together as fit.
_SUMS = 1 << 21
_FOUND = "item_id long, doc_id long, score long"

#: Bytes of a term: ASCII letters and digits, and everything beyond ASCII.
TERM_BYTES = np.zeros(256, bool)
TERM_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def term_hashes(texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term of some texts, A-Z in lower case, and for each text (and the end) its first term."""
    starts, ends, firsts = texts.spans(TERM_BYTES[texts.data])
    return hash_spans(ASCII_LOWER[texts.data], starts, ends), firsts


@dataclass
class ScorePlan:
    """How to add up the items' scores from the parts that terms contribute.

    Numbers below ``terms`` are terms. Each round adds pairs of earlier numbers and gives the sums the next numbers.
    An item's score is the sum over its slice of ``parts``, which starts at its entry of ``firsts``.
    """

    terms: int
    rounds: list[np.ndarray]
    parts: np.ndarray
    firsts: np.ndarray

    def totals(self, sums: np.ndarray) -> np.ndarray:
        """Scores by item and document; ``sums`` holds the terms' parts and has room for all pairs."""
        filled = self.terms
        for pairs in self.rounds:
            np.add(sums[pairs[:, 0]], sums[pairs[:, 1]], out=sums[filled:filled + len(pairs)])
            filled += len(pairs)
        return np.add.reduceat(sums[self.parts], self.firsts, axis=0)


def plan_scores(items: list[np.ndarray], terms: int) -> ScorePlan:
    """Join neighbouring terms that several items share, then neighbouring pairs of those, until no pair is shared.

    Every item lists the terms that most items have first, so common sets stand side by side.
    """
    held_by = np.bincount(np.concatenate(items), minlength=terms)
    lists = [sorted(own.tolist(), key=lambda t: (-held_by[t], t)) for own in items]
    rounds, following = [], terms
    while True:
        counts = Counter(pair for own in lists for pair in pairwise(own))
        shared: dict[tuple[int, int], int] = {}
        for place, own in enumerate(lists):
            joined, at = [], 0
            while at < len(own):
                pair = tuple(own[at:at + 2])
                if counts[pair] > 1:
                    joined.append(shared.setdefault(pair, following + len(shared)))
                    at += 2
                else:
                    joined.append(own[at])
                    at += 1
            lists[place] = joined
        if not shared:
            firsts = np.cumsum([0, *map(len, lists[:-1])])
            return ScorePlan(terms, rounds, np.concatenate(lists).astype(np.int64), firsts)
        rounds.append(np.array(list(shared)))
        following += len(shared)


def _postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Every document with a term: its number of terms, and which of the (sorted) vocabulary it holds how often."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                hashes, firsts = term_hashes(texts)
                term = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[term] == hashes
                held, times = np.unique(per_text(firsts)[known] * len(vocabulary) + term[known], return_counts=True)
                offsets = np.searchsorted(held, np.arange(len(texts) + 1) * len(vocabulary))
                as_lists = lambda values: pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))
                rows = pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(texts.first_row, len(texts)).cast(pa.int64()),
                    "n_terms": pa.array(np.diff(firsts), pa.int64()),
                    "terms": as_lists(held % len(vocabulary)), "times": as_lists(times)})
                yield rows.filter(pa.array(np.diff(firsts) > 0))

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_terms long, terms array<int>, times array<int>")


def _search(docs: DataFrame, items: list[Row], top: int) -> DataFrame | None:
    """The best documents of some items within each task's share of the documents; None if no item has a term."""
    own = [np.unique(np.concatenate([term_hashes(t)[0] for t in text_slices(pa.array(item["texts"], pa.string()))]))
           if item["texts"] else np.zeros(0, np.uint64) for item in items]
    ids, own = [i["item_id"] for i, terms in zip(items, own) if len(terms)], [terms for terms in own if len(terms)]
    if not own:
        return None
    vocabulary = np.unique(np.concatenate(own))
    plan = plan_scores([np.searchsorted(vocabulary, terms) for terms in own], len(vocabulary))
    postings = reliable_checkpoint(_postings(docs, vocabulary))
    documents, all_terms = postings.agg(F.count("*"), F.sum("n_terms")).first()
    held_by = np.zeros(len(vocabulary), np.int64)
    # One row a term of the items at most.
    for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held_by[term] = count
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held_by.tolist()], np.int64)
    numbers = len(vocabulary) + sum(map(len, plan.rounds))
    step = max(1, _SUMS // numbers)

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestRows(len(ids), top, least=1)
        for batch in (b.slice(i, step) for b in batches for i in range(0, b.num_rows, step)):
            length = 50 + 50 * np.asarray(batch.column("n_terms")) * documents // all_terms
            lists = batch.column("terms")
            doc = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(lists.offsets)))
            term, times = np.asarray(lists.flatten()), np.asarray(batch.column("times").flatten()).astype(np.int64)
            sums = np.zeros((numbers, batch.num_rows), np.int64)
            sums[term, doc] = weight[term] * (1_000_000_000 * times // (1000 * times + 20 * length[doc]))
            scores = plan.totals(sums)
            item, doc = np.nonzero(scores >= best.least[:, None])
            best.add(item, np.asarray(batch.column("doc_id"))[doc], scores[item, doc])
        item, doc_id, score = best.best()
        yield pa.record_batch({"item_id": pa.array(ids, pa.int64()).take(pa.array(item)),
                               "doc_id": pa.array(doc_id), "score": pa.array(score)})

    return postings.where("doc_id is not null").mapInArrow(rank, _FOUND)


def best_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents of every item by score: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are ignored. Equal scores
    go by ``doc_id``. Only scores above 0 count, so an item without terms, or whose terms no document holds, has no
    rows. The texts of rows with one ``item_id`` (NULL is one too) are read together as one item. A document without
    ``doc_id`` counts in all statistics but cannot be named, so it is not ranked. Rows that repeat a ``doc_id`` are
    documents of their own.
    """
    batches = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(
        F.collect_set("text").alias("texts")).toLocalIterator()
    found = [_search(docs, list(batch), top) for batch in batched(batches, ITEMS_PER_PASS)]
    none = docs.sparkSession.createDataFrame([], _FOUND)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionByName, [f for f in found if f is not None] or [none])
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))
