"""Find out which columns identify a row of a table that comes without declared keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgrid.session import reliable_checkpoint

#: Column sets tested in one pass over the rows, by estimate and exactly. An exact test moves the rows once for each set.
ESTIMATED, COUNTED = 64, 16


def _counts(rows: DataFrame, sets: list[tuple[int, ...]], together: int, count: Callable[[Column], Column]) -> Iterator[int]:
    """How many different values the columns of each set have; ``rows`` has the columns as ``c0``, ``c1`` and so on."""
    for part in batched(sets, together):
        yield from rows.agg(*[count(F.struct(*[f"c{i}" for i in own])).alias(f"s{k}") for k, own in enumerate(part)]).first()


def _identifying(rows: DataFrame, sets: list[tuple[int, ...]], many: int) -> list[tuple[int, ...]]:
    """The sets in whose columns no two of ``many`` rows agree."""
    estimates = _counts(rows, sets, ESTIMATED, lambda own: F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(own))))
    # The estimate of a key lies further off with a chance under one in a billion.
    likely = [own for own, n in zip(sets, estimates) if n >= 0.8 * many]
    return [own for own, n in zip(likely, _counts(rows, likely, COUNTED, F.count_distinct)) if n == many]


def smallest_keys(table: DataFrame) -> DataFrame:
    """The smallest column sets that identify the table's distinct rows: ``key_columns``, ``has_nulls``, ``repeated_rows``.

    Sets are tested by size, smallest first, and the search ends with the first size that has a key. Rows equal in
    all columns count as one, and NULL equals NULL. ``repeated_rows`` says how many rows repeat an earlier one. A table
    without rows has no keys.
    """
    names, total = table.columns, table.count()
    # Values are compared by digests of their text, so that wide texts are read and moved once. NULL is b"".
    digest = lambda c: F.coalesce(F.unhex(F.md5(F.col(f"`{c}`").cast("string").cast("binary"))), F.lit(b""))
    rows = reliable_checkpoint(table.select(*[digest(c).alias(f"c{i}") for i, c in enumerate(names)]).distinct())
    count = rows.count()
    keys: list[tuple[int, ...]] = []
    size = 0
    while count and not keys:
        size += 1
        keys = _identifying(rows, list(combinations(range(len(names)), size)), count)
    nulls = rows.agg(*[F.bool_or(F.col(f"c{i}") == b"").alias(f"n{i}") for i in range(len(names))]).first()
    found = [([names[i] for i in own], any(nulls[i] for i in own), total - count) for own in keys]
    return table.sparkSession.createDataFrame(found, "key_columns array<string>, has_nulls boolean, repeated_rows bigint")
