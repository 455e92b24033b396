"""Deal a table to shards in random order by a two-pass external shuffle, and write them.

The first pass scatters whole rows to shards by a seeded hash of ``doc_id``, and within a shard to buckets small
enough for memory. The second shuffles each bucket (Spark's ``shuffle`` swaps elements as Fisher and Yates do),
numbers the shard's rows bucket by bucket and writes them in that order. A table of more buckets than one job should
have tasks is scattered to a written table first and goes through the second pass in turns. A row's shard depends on its ``doc_id`` and the number of shards
alone, and one more shard takes rows from the others without moving any row between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from staffgrid.session import reliable_checkpoint

#: Bytes of text in a bucket.
BUCKET_BYTES = 64 << 20
#: Buckets that one job shuffles, and the most rows of bucket sizes that are broadcast.
BUCKETS_AT_ONCE = 4000
#: Files of the scattered table for each turn.
_FILES_A_TURN = 64
#: Jumps after which a row stays. A row jumps about log(shards) times; no number of shards needs as many as this.
_MOST_JUMPS = 80


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard (from 0) of a key, by jumps: from shard b a key goes on to floor((b + 1) / u) for a uniform u that
    the seeded hash of key and b gives, and settles before it would leave the range."""
    def jump(state: Column, _: Column) -> Column:
        uniform = (F.pmod(F.xxhash64(F.lit(seed), key, state["next"]), F.lit(1 << 52)) + 1) / float(1 << 52)
        onward = F.least(F.floor((state["next"] + 1) / uniform), F.lit(shards)).cast("long")
        return F.when(state["next"] < shards, F.struct(state["next"].alias("shard"), onward.alias("next"))).otherwise(
            state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_MOST_JUMPS)), start, jump)["shard"].cast("int")


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 17, bucket_bytes: int = BUCKET_BYTES,
                 buckets_at_once: int = BUCKETS_AT_ONCE) -> DataFrame:
    """Write all rows to a new folder with one folder per shard, and return them as read from there.

    Every row keeps its columns and gets ``shard`` and ``slot`` (gapless from 0 in each shard); columns with these
    names, or named ``turn``, are replaced or left out. A shard's files, by path, hold its rows in order of ``slot``.
    NULL and repeated ids are rows like others; equal ids share a shard. Columns must be of types that can be sorted.
    """
    docs = docs.drop("shard", "slot", "turn")
    total = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    piles = shards * buckets
    turns = -(-piles // buckets_at_once)
    bucket = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.lit(buckets))
    pile = (shard_of(F.col("doc_id"), shards, seed) * buckets + bucket).cast("int").alias("pile")
    row = F.struct(F.xxhash64(F.lit(seed + 2), "doc_id").alias("draw"), F.struct(*[F.col(f"`{c}`") for c in docs.columns])
                   .alias("record"))
    scattered = docs.select(pile, row.alias("row"))
    # One row per bucket.
    before = Window.partitionBy(F.floor(F.col("of") / buckets)).orderBy("of").rowsBetween(Window.unboundedPreceding, -1)
    bases = docs.select(pile.alias("of")).groupBy("of").count().select(
        "of", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    if turns > 1:
        files = turns * _FILES_A_TURN
        scattered = reliable_checkpoint(scattered.repartitionById(files, F.floor(F.col("pile") * F.lit(files) / piles).cast("int")))
        bases = reliable_checkpoint(bases)
    for turn in range(turns):
        first = turn * buckets_at_once
        count = min(buckets_at_once, piles - first)
        rows, sizes = scattered, bases
        if turns > 1:
            rows, sizes = [t.where(F.col(c).between(first, first + count - 1)).withColumn(c, F.col(c) - first)
                           for t, c in ((scattered, "pile"), (bases, "of"))]
        # With a bucket's rows sorted first, reruns draw the same order, whatever order the rows arrived in.
        filled = (rows.repartitionById(count, F.col("pile")).groupBy("pile")
                  .agg(F.sort_array(F.collect_list("row")).alias("rows")).withColumn("rows", F.shuffle("rows", seed)))
        placed = filled.join(F.broadcast(sizes), F.col("pile") == F.col("of")).select(
            "base", "pile", F.posexplode("rows").alias("place", "row")).select(
            "row.record.*", (F.col("base") + F.col("place")).alias("slot"),
            F.floor((F.col("pile") + first) / buckets).cast("int").alias("shard"), F.lit(f"{turn:06d}").alias("turn"))
        placed.sortWithinPartitions("shard", "slot").write.mode("append" if turn else "errorifexists").partitionBy(
            "shard", "turn").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path).drop("turn")


def shard_places(written: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """Where each written row lies: ``doc_id``, ``size`` (UTF-8 bytes of ``text`` plus 16), ``text_crc32``, ``shard``,
    ``slot`` and ``grown_shard``, its shard if there were one more. A NULL text has no bytes."""
    return written.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "shard", "slot",
        shard_of(F.col("doc_id"), shards + 1, seed).alias("grown_shard"))
