"""A global order over a large table without sorting it in one task."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, functions as F


def shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions, which sets how finely ordered work is cut."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_key_range(df: DataFrame, key: str, ranges: int, name: str) -> DataFrame:
    """Number consecutive ranges of a numeric key that hold about equally many rows: all keys of range 3 lie
    below those of range 4. NULL keys fall into the range after the last; numbers stay below ``ranges + 2``.

    The limits come from an approximate quantile sketch of the key column alone; equal keys always share a range.
    """
    shares = [i / ranges for i in range(1, ranges)]
    limits = sorted(set(df.approxQuantile(key, shares, 1 / (4 * ranges)))) if shares else []
    splits = [float("-inf"), *(limits or [0.0]), float("inf")]
    as_double = f"{name}_double"
    bucketed = Bucketizer(splits=splits, inputCol=as_double, outputCol=name, handleInvalid="keep").transform(
        df.withColumn(as_double, F.col(key).cast("double")))
    return bucketed.withColumn(name, F.col(name).cast("int")).drop(as_double)


def with_running_total(df: DataFrame, group: list[str], order: list[str], value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows before each row of its group, in an order that reruns repeat.

    A group's rows are dealt to parts by a hash of the ``order`` columns and follow each other part by part, so
    even a group that holds most rows is summed by many tasks. The part sums are one small row each. ``df`` is
    read twice. NULL groups are groups of their own.
    """
    part, before = f"{name}_part", f"{name}_before"
    df = df.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(shuffle_partitions(df))).cast("int"))
    sums = df.groupBy(*group, part).agg(F.sum(value).alias(before))
    earlier = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*[F.col(g).alias(f"{name}_{g}") for g in group], F.col(part).alias(f"{name}_p"),
                       F.coalesce(F.sum(before).over(earlier), F.lit(0)).alias(before))
    same = F.col(part) == F.col(f"{name}_p")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"{name}_{g}"))
    inside = Window.partitionBy(*group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(sums, same).withColumn(name, (F.col(name) + F.col(before)).cast("long"))
            .drop(part, before, f"{name}_p", *[f"{name}_{g}" for g in group]))
