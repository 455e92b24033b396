"""Remove every word that lies in a passage of ``WINDOW`` words found more than once in the corpus.

Each window of words has a minimiser: the smallest hash among its runs of ``SEED`` words. Consecutive windows mostly
share it, and travel to the minimiser's bucket as one packed string of word hashes, where sorting the windows
counts them exactly. Two observations keep the traffic small. A minimiser that occurs once has no repeated
window, so only the others travel. If all strings of a minimiser are equal, all their windows are repeated, and
none needs to travel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from staffgrid.llm.ordering import shuffle_partitions
from staffgrid.llm.text_arrays import (TextSlice, group_starts, hash_ranges, hash_spans, hash_windows, per_text,
                                       text_slices, whole_groups)
from staffgrid.session import reliable_checkpoint

WINDOW = 35
SEED = 8
#: A minimiser with more strings than this is counted window by window, by as many tasks as it takes.
LARGE_BUCKET = 20_000


@dataclass
class PackedWindows:
    """Runs of windows of a slice that share a minimiser: the text, first window in it and number of windows of each
    run, its minimiser, where its words begin in ``words``, and a digest of them."""

    owner: np.ndarray
    first: np.ndarray
    count: np.ndarray
    minimiser: np.ndarray
    begin: np.ndarray
    digest: np.ndarray
    words: np.ndarray


def pack_windows(texts: TextSlice, window: int = WINDOW, seed: int = SEED) -> PackedWindows:
    """Group the windows of all texts of a slice by minimiser. Equal windows give equal places to theirs."""
    starts, ends, firsts = texts.words()
    words, owner = hash_spans(texts.data, starts, ends), per_text(firsts)
    none = np.zeros(0, np.int64)
    if len(words) < window:
        return PackedWindows(none, none, none, none.astype(np.uint64), none, none.astype(np.uint64), words)
    seeds = hash_windows(words, seed)
    places = np.flatnonzero(owner[: len(words) - window + 1] == owner[window - 1:])
    chosen = np.lib.stride_tricks.sliding_window_view(seeds, window - seed + 1)[places].argmin(axis=1) + places
    new = np.ones(len(places), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (places[1:] != places[:-1] + 1)
    runs = np.flatnonzero(new)
    count = np.diff(np.append(runs, len(places)))
    begin = places[runs]
    return PackedWindows(owner[begin], begin - firsts[owner[begin]], count, seeds[chosen[runs]], begin,
                         hash_ranges(words, begin, begin + count + window - 1), words)


def _minimisers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            p = pack_windows(texts)
            yield pa.record_batch({"minimiser": pa.array(p.minimiser.view(np.int64)),
                                   "digest": pa.array(p.digest.view(np.int64)),
                                   "key": batch.column("key").take(pa.array(texts.first_row + p.owner))})


#: How a minimiser's windows are judged.
_REPEATED, _COMPARE, _COUNT_APART = 0, 1, 2
_SPAN = "key long, check long, first long, count long"
_ROWS = f"{_SPAN}, minimiser long, how int, packed binary, window long"


def _travelling(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of windows whose minimiser is shared, with packed words where they must be compared."""
    for batch in batches:
        shared = batch.column("shared")
        for texts in text_slices(batch.column("text")):
            p = pack_windows(texts)
            lists = shared.slice(texts.first_row, len(texts))
            values = lists.flatten()
            sizes = np.diff(np.asarray(lists.offsets)) if len(lists) else np.zeros(0, np.int64)
            sizes = np.where(np.asarray(lists.is_null()), 0, sizes)
            known, how = values.field("minimiser").to_numpy(), values.field("how").to_numpy()
            # One lookup for all texts: a minimiser is looked up together with the text it lies in.
            salt = np.uint64(0x9E3779B97F4A7C15)
            have = known.view(np.uint64) ^ np.repeat(np.arange(len(texts)), sizes).astype(np.uint64) * salt
            want = p.minimiser ^ p.owner.astype(np.uint64) * salt
            order = np.argsort(have)
            at = np.minimum(np.searchsorted(have[order], want), max(len(have) - 1, 0))
            found = np.flatnonzero(have[order][at] == want) if len(have) else np.zeros(0, np.int64)
            kinds = how[order][at[found]] if len(have) else np.zeros(0, np.int64)
            apart = kinds == _COUNT_APART
            singles = np.repeat(found[apart], p.count[found[apart]])
            inner = np.arange(len(singles)) - np.repeat(np.cumsum(p.count[found[apart]]) - p.count[found[apart]],
                                                        p.count[found[apart]])
            window = hash_ranges(p.words, p.begin[singles] + inner, p.begin[singles] + inner + WINDOW)
            runs = found[~apart]
            packed = [p.words[p.begin[i]:p.begin[i] + p.count[i] + WINDOW - 1].tobytes() if k == _COMPARE else None
                      for i, k in zip(runs, kinds[~apart])]
            rows = np.concatenate((runs, singles))
            owner = pa.array(texts.first_row + p.owner[rows])
            yield pa.record_batch({
                "key": batch.column("key").take(owner), "check": batch.column("check").take(owner),
                "first": pa.array(np.concatenate((p.first[runs], p.first[singles] + inner))),
                "count": pa.array(np.concatenate((p.count[runs], np.ones(len(singles), np.int64)))),
                "minimiser": pa.array(p.minimiser[rows].view(np.int64)),
                "how": pa.array(np.concatenate((kinds[~apart], np.full(len(singles), _COUNT_APART))).astype(np.int32)),
                "packed": pa.array(packed + [None] * len(singles), pa.binary()),
                "window": pa.array(np.concatenate((np.zeros(len(runs), np.int64), window.view(np.int64))))})


def _count_in_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of strings sorted by minimiser, the windows that occur twice or more in their bucket."""
    for table in whole_groups(batches, ["minimiser"]):
        starts = group_starts(table, ["minimiser"])
        bucket = per_text(starts)
        packed = table.column("packed").combine_chunks()
        words = np.frombuffer(b"".join(packed.to_pylist()), np.uint64)
        count = table.column("count").to_numpy()
        begin = np.concatenate(([0], np.cumsum(count + WINDOW - 1)[:-1]))
        row = np.repeat(np.arange(len(count)), count)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        place = begin[row] + inner
        hashes = hash_ranges(words, place, place + WINDOW)
        order = np.lexsort((hashes, bucket[row]))
        same = (hashes[order[1:]] == hashes[order[:-1]]) & (bucket[row[order[1:]]] == bucket[row[order[:-1]]])
        repeated = np.zeros(len(row), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        found = np.flatnonzero(repeated)
        # Neighbouring windows of one string go back as one span.
        opens = np.ones(len(found), bool)
        opens[1:] = (found[1:] != found[:-1] + 1) | (row[found[1:]] != row[found[:-1]])
        heads = np.flatnonzero(opens)
        own = row[found[heads]]
        yield pa.record_batch({
            "key": table.column("key").combine_chunks().take(pa.array(own)),
            "check": table.column("check").combine_chunks().take(pa.array(own)),
            "first": pa.array(table.column("first").to_numpy()[own] + inner[found[heads]]),
            "count": pa.array(np.diff(np.append(heads, len(found))))})


def _placed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with two hashes of both, dealt by ``key``. Every use of it in a plan reads one shuffle."""
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"),
                       F.xxhash64("text", F.lit(1), "doc_id").alias("check")).repartition(shuffle_partitions(docs), "key")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Spans of windows that occur more than once: ``key`` and ``check`` of the document, the ``first`` window (its
    first word in the document, from 0) and ``count`` of consecutive windows."""
    strings = docs.select(F.xxhash64("doc_id", "text").alias("key"), "text").mapInArrow(
        _minimisers, "minimiser long, digest long, key long")
    # Written out, so that the join below can split a minimiser that most documents hold.
    shared = reliable_checkpoint(
        strings.groupBy("minimiser").agg(F.count("*").alias("times"), F.min("digest").alias("low"),
                                         F.max("digest").alias("high")).where("times > 1")
        .select("minimiser", F.when(F.col("low") == F.col("high"), _REPEATED)
                .when(F.col("times") > LARGE_BUCKET, _COUNT_APART).otherwise(_COMPARE).alias("how")))
    by_document = (strings.select("minimiser", "key").join(shared, "minimiser").groupBy("key")
                   .agg(F.collect_set(F.struct("minimiser", "how")).alias("shared")))
    # All columns of the texts are taken along, since only equal shuffles are shared.
    rows = (_placed_texts(docs).join(by_document.hint("shuffle_hash"), "key")
            .select("doc_id", "text", "key", "check", "shared").mapInArrow(_travelling, _ROWS))
    span = ["key", "check", "first", "count"]
    compared = (rows.where(F.col("how") == _COMPARE).select(*span, "minimiser", "packed")
                .repartition(shuffle_partitions(docs), "minimiser").sortWithinPartitions("minimiser")
                .mapInArrow(_count_in_buckets, _SPAN))
    apart = rows.where(F.col("how") == _COUNT_APART).select(*span, "minimiser", "window")
    twice = apart.groupBy("minimiser", "window").count().where("count > 1").drop("count")
    return (rows.where(F.col("how") == _REPEATED).select(*span).unionByName(compared)
            .unionByName(apart.join(twice, ["minimiser", "window"]).select(*span)))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """What is left of every document: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (kept words joined by one
    space) and its ``kept_sha256``.

    Windows are judged on the input, so all copies of a passage go. A document shorter than a window stays whole; a
    NULL text has no words. A repeated row is a copy of the first. Other columns are ignored.
    """
    spans = repeated_windows(docs).groupBy("key").agg(F.collect_list(F.struct("check", "first", "count")).alias("spans"))
    rows = _placed_texts(docs).join(spans.hint("shuffle_hash"), "key", "left")
    return rows.select("doc_id", "text", "check", "spans").mapInArrow(
        _keep_rest, "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string")


def _keep_rest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            part = batch.slice(first, 500)
            totals, removed, kept = [], [], []
            for text, check, spans in zip(part.column("text").to_pylist(), part.column("check").to_pylist(),
                                          part.column("spans")):
                words = (text or "").encode().split()
                totals.append(len(words))
                if spans.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    own = spans.values.field("check").to_numpy() == check
                    begin = spans.values.field("first").to_numpy()[own]
                    np.add.at(edges, begin, 1)
                    np.add.at(edges, begin + spans.values.field("count").to_numpy()[own] + WINDOW - 1, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "n_words": pa.array(totals, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
                "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())})
