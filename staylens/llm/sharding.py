"""Repeatable shuffling of documents into shards."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.common import numbered, packed, unpacked

ROUNDS = 6
WALKS = 64


def shuffled_number(number: Column, n: int, seed: int) -> Column:
    """Where a keyed pseudo-random permutation of 0 .. n-1 sends ``number``.

    A Feistel network over a grid of a x b cells, the smallest near-square one
    with at least n cells: each round shifts one coordinate by a hash of the
    other.  A result outside 0 .. n-1 is put through again until it falls inside
    (cycle walking).  Fewer than a cells lie outside, so a walk ends within a
    steps, and one of over 64 steps has a chance below 64 ** -64.
    """
    a = isqrt(max(n - 1, 0)) + 1
    b = -(-max(n, 1) // a)

    def one_round(at: Column, i: Column) -> Column:
        row, column = at["row"], at["column"]
        even = i % 2 == 0
        return F.struct(F.when(even, F.pmod(row + F.pmod(F.xxhash64(F.lit(seed), i, column), F.lit(a)), F.lit(a)))
                        .otherwise(row).alias("row"),
                        F.when(even, column)
                        .otherwise(F.pmod(column + F.pmod(F.xxhash64(F.lit(seed), i, row), F.lit(b)), F.lit(b)))
                        .alias("column"))

    def once(x: Column) -> Column:
        start = F.struct(F.floor(x / b).cast("long").alias("row"), (x % b).cast("long").alias("column"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, one_round,
                           lambda at: at["row"] * b + at["column"])

    return F.aggregate(F.sequence(F.lit(1), F.lit(WALKS)), once(number),
                       lambda x, _: F.when(x < n, x).otherwise(once(x)))


def assign_shards(docs: DataFrame, n_shards: int = 16, seed: int = 7,
                  keys: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """Documents with ``shard`` (0 .. n_shards-1) and ``slot`` (their place in it, from 0 without gaps).

    Rows are numbered in a repeatable order of ``keys``, the numbers are permuted,
    and the permuted number gives shard and slot by division.  So shard sizes
    differ by one row at most, the result does not depend on partitioning, and the
    place of any row number can be computed alone.  Nulls are values like others;
    rows equal in all ``keys`` get different places in any order.  An empty table
    stays empty.  Columns named shard or slot are replaced.
    """
    n = docs.count()
    rows = numbered(packed(docs, **{f"k{i}": F.col(k) for i, k in enumerate(keys)}),
                    [f"k{i}" for i in range(len(keys))], "number", n)
    placed = rows.withColumn("place", shuffled_number(F.col("number"), n, seed))
    return unpacked(placed, docs.columns, shard=(F.col("place") % n_shards).cast("int"),
                    slot=F.floor(F.col("place") / n_shards).cast("long"))
