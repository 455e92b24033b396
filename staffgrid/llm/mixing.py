"""Mix sources to target weights.

The words of each source are laid end to end and cut into blocks of fixed length. A source's target says how
many blocks the mix takes from it: whole passes over the source, then part of one more. How many of them fall to
each output shard is drawn from a multinomial distribution, and every slot of the mix is mapped through a
pseudorandom permutation of the source's block indexes, so that blocks are joined to documents by index alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from staffgrid.llm.ordering import shuffle_partitions, with_running_total
from staffgrid.llm.text_arrays import text_slices
from staffgrid.session import reliable_checkpoint

BLOCK_WORDS = 256
#: Parts of the mix, each with its own draw from the sources.
SHARDS = 64
#: No source gives more words than this many times its size.
MOST_PASSES = 3
_ROUNDS = 4


def word_count(text: Column) -> Column:
    """Number of words (runs of characters other than ASCII white space) in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add ``target`` to rows of ``source`` and ``source_size``: each source's share, by weight, of all words.

    Weights repeat over the sources in code-point order with NULL last. A target stops at ``MOST_PASSES`` times its
    source's size; the excess is shared anew by weight among the rest, until none is above. In one pass: sources
    fill up in order of size per weight, and the level of those that never do follows from running sums.
    """
    ranked = sources.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    rows = ranked.withColumns({"weight": weight, "most": F.lit(float(MOST_PASSES)) * F.col("source_size")})
    rows = rows.withColumn("fills_at", F.col("most") / F.col("weight"))
    order = Window.orderBy("fills_at", "rank")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy("fills_at", "rank").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before),
                                                                                       F.lit(0.0)))
                           / F.sum("weight").over(onward))
    # The first source that the level at its turn does not fill sets the level of all after it.
    rows = rows.withColumn("final", F.first(F.when(F.col("fills_at") > F.col("level"), F.col("level")), True)
                           .over(everything))
    return rows.select("source", "source_size", "rank", F.when(F.col("final").isNull(), F.col("most")).otherwise(
        F.least("most", F.col("weight") * F.col("final"))).alias("target"))


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A keyed pseudorandom permutation of 0 to size - 1, evaluated at ``index``: a Feistel network over the next
    power of four, walked until the value lies in range."""
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.int64) + 1) // 2).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    value, todo = index.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():
        left, right = value[todo] >> half[todo], value[todo] & low[todo]
        for turn in range(_ROUNDS):
            mixed = (right + key[todo] + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
                                         >> np.uint64(33)) & low[todo]
        value[todo] = left << half[todo] | right
        todo[todo] = value[todo] >= size[todo].astype(np.uint64)
    return value.astype(np.int64)


def mix_slots(targets: DataFrame, shards: int, seed: int, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: ``source``, ``block``, ``words`` taken from it, ``passes`` before it, and ``shard``.

    Whole passes take every block; the last pass takes permuted blocks until the target is met, the last of them
    in part. A source's last, shorter block comes last in the permutation. Each source's slots fall to the shards
    by a multinomial draw. Needs ``source``, ``source_size``, ``rank`` and ``target``.
    """
    def draw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                size, target, rank, part, parts = (int(batch.column(c)[i].as_py()) for c in
                                                   ("source_size", "goal", "rank", "part", "parts"))
                blocks, full = -(-size // block_words), size // block_words
                passes, rest = divmod(target, size)
                slots = passes * blocks + -(-rest // block_words)
                first, last = slots * part // parts, slots * (part + 1) // parts
                for a in range(first, last, 1 << 18):
                    slot = np.arange(a, min(last, a + (1 << 18)))
                    turn, index = slot // blocks, slot % blocks
                    key = np.uint64(seed + 7919 * rank) + turn.astype(np.uint64) * np.uint64(104729)
                    inner = index < full
                    block = index.copy()
                    block[inner] = permuted(index[inner], np.full(inner.sum(), full), key[inner])
                    words = np.where(inner, block_words, size - full * block_words)
                    partly = turn == passes
                    words[partly] = np.minimum(words[partly], rest - index[partly] * block_words)
                    rng = np.random.default_rng((seed, rank, a))
                    shard = rng.permutation(np.repeat(np.arange(shards), rng.multinomial(
                        len(slot), np.full(shards, 1 / shards))))
                    yield pa.record_batch({
                        "source": pa.array([batch.column("source")[i].as_py()] * len(slot), pa.string()),
                        "block": pa.array(block), "words": pa.array(words), "passes": pa.array(turn),
                        "shard": pa.array(shard.astype(np.int32))})

    # A part holds about a million slots at most, so that a source's slots can be made by many tasks.
    parts = F.ceil(F.col("target") / (block_words * 1_000_000)).cast("long")
    work = (targets.where("source_size > 0 and target >= 1").withColumn("goal", F.round("target").cast("long"))
            .withColumn("parts", F.greatest(parts, F.lit(1)))
            .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    return work.repartition("rank", "part").mapInArrow(
        draw, "source string, block long, words long, passes long, shard int")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), shards: int = SHARDS, seed: int = 11,
                block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of all documents. Returns the documents and the pieces of them that the mix takes.

    Documents: ``doc_id``, ``text_hash``, ``source``, ``size`` in words, ``source_size``, ``target`` and
    ``position``, the source's words before it. Pieces: ``doc_id``, ``text_hash``, ``first_word``, ``words``,
    ``passes`` and ``shard``. A NULL source is a source; NULL texts have no words and no pieces. Rows equal in
    ``doc_id``, text and source are one document.
    """
    sized = reliable_checkpoint(docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.col("source").cast("string").alias("source"),
        word_count(F.col("text")).alias("size")).distinct())
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = reliable_checkpoint(source_targets(sources, weights))
    laid = reliable_checkpoint(with_running_total(sized, ["source"], ["doc_id", "text_hash"], F.col("size"), "position"))
    about = targets.select(F.col("source").alias("of"), "source_size", "target")
    planned = laid.join(about, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    slots = mix_slots(targets, shards, seed, block_words).select(
        F.col("source").alias("of"), F.col("block").alias("at"), "words", "passes", "shard")
    first, last = F.col("position"), F.col("position") + F.col("size") - 1
    in_blocks = laid.where("size > 0").withColumn(
        "block", F.explode(F.sequence(F.floor(first / block_words), F.floor(last / block_words))))
    begin = F.greatest("position", F.col("block") * block_words)
    end = F.least(F.col("position") + F.col("size"), F.col("block") * block_words + F.col("words"))
    # Slots grow with the corpus, though they are made from a few rows: they must not be broadcast.
    pieces = (in_blocks.join(slots.hint("merge"), F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
              .select("doc_id", "text_hash", (begin - F.col("position")).alias("first_word"),
                      (end - begin).alias("taken_words"), "passes", "shard")
              .where("taken_words > 0").withColumnRenamed("taken_words", "words"))
    return planned, pieces


def _same_document() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("of")) & F.col("text_hash").eqNullSafe(F.col("of_text"))


def taken_words(planned: DataFrame, pieces: DataFrame) -> DataFrame:
    """Each document with ``taken``: how many of its words the mix takes, repeats counted."""
    taken = pieces.groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_text")).agg(
        F.sum("words").alias("taken"))
    return (planned.join(taken, _same_document(), "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_texts(docs: DataFrame, pieces: DataFrame, shards: int = SHARDS, seed: int = 11) -> DataFrame:
    """The mix as rows of ``docs``: each stretch of a document that a pass takes without a gap is a row with that
    stretch as ``text``; other columns are repeated. Copies of a row all give the same stretches.

    Rows are dealt by the shard that was drawn for a stretch's first block and stand in random order there, so that
    every part of the mix holds all sources in the drawn numbers.
    """
    # Whole rows travel as one column, so that no name of theirs can clash.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("doc_id").alias("own_id"),
                       F.xxhash64("text").alias("own_text"))
    spans = pieces.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_list(F.struct("passes", "first_word", "words", "shard"))).alias("spans"))
    matched = rows.join(spans.hint("shuffle_hash"), F.col("own_id").eqNullSafe(F.col("doc_id"))
                        & F.col("own_text").eqNullSafe(F.col("text_hash"))).select("row", "spans")
    stretch = StructType([StructField("row", docs.schema), *[StructField(c, LongType()) for c in ("shard", "pass", "first_word")]])
    place = F.xxhash64(F.lit(seed), F.col("row.doc_id"), "pass", "first_word")
    # A shard is split over several tasks where there are more tasks than shards.
    tasks = shuffle_partitions(docs)
    parts = -(-tasks // shards)
    task = (F.col("shard") * parts + F.pmod("place", F.lit(parts))) % tasks
    return (matched.mapInArrow(_cut_stretches, stretch).withColumn("place", place)
            .repartitionById(tasks, task.cast("int")).sortWithinPartitions("shard", "place")
            .select(*[F.col(f"row.`{c}`") for c in docs.columns]))


def _cut_stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = pa.RecordBatch.from_struct_array(batch.column("row"))
        at = own.schema.get_field_index("text")
        for texts in text_slices(own.column("text")):
            starts, ends, firsts = texts.words()
            lists = batch.column("spans").slice(texts.first_row, len(texts))
            spans = lists.flatten()
            owner = np.repeat(np.arange(len(texts)), np.diff(np.asarray(lists.offsets)))
            turn, first, words = (spans.field(c).to_numpy() for c in ("passes", "first_word", "words"))
            new = np.ones(len(owner), bool)
            new[1:] = (owner[1:] != owner[:-1]) | (turn[1:] != turn[:-1]) | (first[1:] != first[:-1] + words[:-1])
            heads = np.flatnonzero(new)
            tails = np.append(heads[1:], len(owner)) - 1
            begin = starts[firsts[owner[heads]] + first[heads]]
            end = ends[firsts[owner[tails]] + first[tails] + words[tails] - 1]
            rows = own.take(pa.array(texts.first_row + owner[heads]))
            stretches = pa.array([texts.data[a:b].tobytes().decode() for a, b in zip(begin, end)], pa.string())
            rows = rows.set_column(at, own.schema.field(at), stretches)
            shard = spans.field("shard").to_numpy()
            yield pa.record_batch({"row": rows.to_struct_array(), **{name: pa.array(values[heads].astype(np.int64)) for name, values in
                                                                     (("shard", shard), ("pass", turn), ("first_word", first))}})
