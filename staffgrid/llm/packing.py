"""Pack tokenised documents into sequences of a fixed length with little padding.

Documents are cut into pieces of at most ``max_tokens``. Only the histogram of piece lengths decides the packing:
lengths are placed longest first, each into the shortest packs so far, and equal packs are handled as one pattern
with a count. The patterns, whose number depends on ``max_tokens`` and not on the data, are then joined back to
the pieces by length and rank. Every piece keeps its token ids, so that the sequences can be put together from the
result alone.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from staffgrid.llm.ordering import with_running_total
from staffgrid.llm.tokenization import encoded_texts
from staffgrid.session import reliable_checkpoint


def pack_histogram(counts: dict[int, int], max_tokens: int) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns for ``counts`` pieces of each length: (lengths in a sequence, number of such sequences)."""
    packs: list[tuple[int, tuple[int, ...], int]] = []
    done = []
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if packs and packs[0][0] + length <= max_tokens:
                used, pattern, copies = heapq.heappop(packs)
                if copies > left:
                    heapq.heappush(packs, (used, pattern, copies - left))
                taken = min(copies, left)
            else:
                used, pattern, taken = 0, (), left
            left -= taken
            if used + length == max_tokens:
                done.append(((*pattern, length), taken))
            else:
                heapq.heappush(packs, (used + length, (*pattern, length), taken))
    return done + [(pattern, copies) for _, pattern, copies in sorted(packs)]


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int, max_tokens: int) -> DataFrame:
    """Each document's ids (with ``end_id`` after them) cut into pieces: ``doc_id``, ``start``, ``length``,
    ``doc_tokens`` and the piece's ``ids``. A NULL text is empty."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, ids, offsets in encoded_texts(batch.column("text"), tokenizer, end_id):
                sizes = np.diff(offsets)
                pieces = -(-sizes // max_tokens)
                owner = np.repeat(np.arange(len(sizes)), pieces)
                start = max_tokens * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
                length = np.minimum(max_tokens, sizes[owner] - start)
                # Pieces follow each other without a gap, so each ends where the next begins.
                borders = np.append(offsets[owner] + start, len(ids)).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(pa.array(row + owner)), "start": pa.array(start),
                    "length": pa.array(length), "doc_tokens": pa.array(sizes[owner]),
                    "ids": pa.ListArray.from_arrays(pa.array(borders), pa.array(ids.astype(np.int32)))})

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids array<int>")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, max_tokens: int = 4096) -> DataFrame:
    """Pack all documents: one row per piece with its ``ids``, ``sequence_id`` and ``offset`` in that sequence.

    Rows with equal ``doc_id`` are packed as documents of their own, NULL ids too. An empty table gives no rows.
    Other columns are ignored.
    """
    pieces = reliable_checkpoint(document_pieces(docs, tokenizer, end_id, max_tokens).withColumn(
        "piece", F.monotonically_increasing_id()))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, given, first = [], dict.fromkeys(counts, 0), 0
    for pattern, copies in pack_histogram(counts, max_tokens):
        offset = 0
        for length in pattern:
            slots.append((length, given[length], given[length] + copies, first, offset))
            given[length] += copies
            offset += length
        first += copies
    slots = docs.sparkSession.createDataFrame(
        slots, "slot_length long, from_rank long, to_rank long, first_sequence long, offset long")
    # Ids are left out of the ranking and join their piece once it has a place.
    ranked = with_running_total(pieces.drop("ids"), ["length"], ["doc_id", "start", "piece"], F.lit(1), "rank")
    fits = ((F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("from_rank"))
            & (F.col("rank") < F.col("to_rank")))
    placed = ranked.join(F.broadcast(slots), fits).withColumn(
        "sequence_id", F.col("first_sequence") + F.col("rank") - F.col("from_rank"))
    return placed.join(pieces.select("piece", "ids"), "piece").select(
        "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")


def piece_checksums(packed: DataFrame) -> DataFrame:
    """Packed pieces with ``ids_crc32``, the checksum of their ids as little-endian unsigned 32-bit integers, in place
    of ``ids``."""
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ids, borders = lists.flatten().to_numpy().astype("<u4"), np.asarray(lists.offsets)
            borders = borders - borders[0]
            sums = pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(borders, borders[1:])], pa.int64())
            yield pa.record_batch({"ids_crc32" if c == "ids" else c: sums if c == "ids" else batch.column(c)
                                   for c in batch.schema.names})

    return packed.mapInArrow(digest, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                     "sequence_id long, offset long")
