"""Locality-sensitive fingerprints of whole texts, and a bounded score of how alike two of them are.

A fingerprint counts hashed triplets of nearby bytes in 256 buckets and keeps, per bucket, only the quartile in
which its count lies, plus the text's length on a logarithmic scale. Texts that share most passages share most
quartiles. Equal texts have equal fingerprints; texts under three bytes differ by length alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from staffgrid.llm.ordering import shuffle_partitions, with_key_range
from staffgrid.llm.text_arrays import per_text, text_slices

BUCKETS = 256
_TRIPLETS = ((1, 2), (1, 3), (2, 3))
#: Steps of the length code; one step is about a tenth more bytes.
_LENGTH_STEPS = 255
#: A length difference counts as much as this share of all buckets at most.
_LENGTH_WEIGHT = 0.1


def fingerprints(texts: pa.Array) -> np.ndarray:
    """A row of ``BUCKETS`` quartiles (0 to 3) and the length code for each text; NULL is an empty text."""
    return np.concatenate([_digest(s.data, s.offsets) for s in text_slices(texts)] or
                          [np.zeros((0, BUCKETS + 1), np.uint8)])


def _digest(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    owner, value = per_text(offsets), data.astype(np.uint32)
    count = len(offsets) - 1
    counts = np.zeros(count * BUCKETS, np.int64)
    for kind, (second, third) in enumerate(_TRIPLETS):
        size = max(0, len(data) - third)
        h = (value[:size] * np.uint32(0x9E3779B1) ^ value[second:second + size] * np.uint32(0x85EBCA6B)
             ^ value[third:third + size] * np.uint32(0xC2B2AE35)) + np.uint32(kind * 0x27D4EB2F)
        h ^= h >> np.uint32(15)
        bucket = ((h * np.uint32(0x2C1B3C6D)) >> np.uint32(24)).astype(np.int64) + owner[:size] * BUCKETS
        counts += np.bincount(bucket[owner[:size] == owner[third:third + size]], minlength=len(counts))
    counts = counts.reshape(count, BUCKETS)
    limits = np.sort(counts, axis=1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = (counts[:, :, None] > limits[:, None, :]).sum(axis=2).astype(np.uint8)
    length = np.minimum(np.round(np.log1p(np.diff(offsets)) / np.log(1.1)), _LENGTH_STEPS).astype(np.uint8)
    return np.column_stack((codes, length))


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How alike fingerprints are, row by row: 1 for equal ones, 0 for the largest difference possible."""
    one, other = one.astype(np.int16), other.astype(np.int16)
    buckets = np.abs(one[:, :-1] - other[:, :-1]).mean(axis=1) / 3
    length = np.minimum(np.abs(one[:, -1] - other[:, -1]) / 20, 1)
    return 1 - (buckets + _LENGTH_WEIGHT * length) / (1 + _LENGTH_WEIGHT)


def as_text(prints: np.ndarray) -> list[str]:
    """Fingerprints in hexadecimal: four quartiles a byte, then the length code."""
    four = prints[:, :-1].reshape(len(prints), -1, 4)
    packed = (four << np.array([6, 4, 2, 0], np.uint8)).sum(axis=2, dtype=np.uint8)
    return [row.tobytes().hex() for row in np.column_stack((packed, prints[:, -1]))]


def edit_with_next(text: str, following: str) -> str:
    """The text with its last half (rounded down) replaced by as many first characters of the following text."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def fingerprint_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and a copy spliced with the next document, to show how the digest reacts to edits.

    The next document is the one with the next smaller ``doc_id``; after the smallest comes the largest. NULL ids
    count as smallest, equal ids follow each other by text, and NULL texts are empty. Other columns are ignored.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``.

    Texts move once, into ranges of ids; a range also receives the first document of the range that follows it.
    """
    ranges = shuffle_partitions(docs)
    lowest = F.lit(-(2**63))
    keyed = with_key_range(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                                       F.coalesce("doc_id", lowest).alias("place")), "place", ranges, "key_range")
    # One row per range at most.
    heads = [(r["key_range"], r["head"]) for r in keyed.groupBy("key_range").agg(F.max("place").alias("head"))
             .orderBy(F.desc("key_range")).collect()]
    guests = docs.sparkSession.createDataFrame(
        [(head, to) for (to, _), (_, head) in zip(heads, heads[1:] + heads[:1])], "place long, key_range int")
    extra = keyed.drop("key_range").join(F.broadcast(guests), "place").withColumn("guest", F.lit(True))
    ordered = (keyed.withColumn("guest", F.lit(False)).unionByName(extra)
               .repartitionById(ranges + 2, F.col("key_range"))
               .sortWithinPartitions("guest", F.desc("place"), "text"))
    return ordered.select("doc_id", "text", "guest").mapInArrow(
        _with_next, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                    "edited_fingerprint string, near_edited double, near_next double")


def _with_next(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch])
        guests = np.flatnonzero(table.column("guest").to_numpy())
        if len(guests):
            table = table.slice(0, guests[0] + 1)
        for start in range(0, table.num_rows - 1, 500):
            yield _compare(table.slice(start, 501))
        if len(guests):
            return
        held = table.slice(table.num_rows - 1).combine_chunks().to_batches()[0]


def _compare(table: pa.Table) -> pa.RecordBatch:
    """Results for all rows but the last, which only follows."""
    column = table.column("text").combine_chunks()
    texts = column.to_pylist()
    edited = [edit_with_next(a, b) for a, b in zip(texts, texts[1:])]
    own, other = fingerprints(column), fingerprints(pa.array(edited, pa.string()))
    return pa.record_batch({
        "doc_id": table.column("doc_id").combine_chunks()[:-1],
        "n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
        "fingerprint": pa.array(as_text(own[:-1])), "edited_fingerprint": pa.array(as_text(other)),
        "near_edited": pa.array(likeness(own[:-1], other)), "near_next": pa.array(likeness(own[:-1], own[1:]))})
