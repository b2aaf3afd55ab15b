"""Helpers shared by the corpus operators."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.session import col, run_folder


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df``'s columns under the names _0, _1 ... beside ``columns``, so that no names can clash.

    They stay columns of their own, so those that a query does not use are not shuffled.
    """
    return df.select(*[col(c).alias(f"_{i}") for i, c in enumerate(df.columns)],
                     *[c.alias(name) for name, c in columns.items()])


def unpacked(df: DataFrame, names: list[str], **columns: Column) -> DataFrame:
    """The packed columns under their ``names``, then ``columns``; one of the same name is replaced in place."""
    old = [columns[n].alias(n) if n in columns else F.col(f"_{i}").alias(n) for i, n in enumerate(names)]
    return df.select(*old, *[c.alias(n) for n, c in columns.items() if n not in names])


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table under the session's shared folder and read back.

    This cuts the lineage in a way that survives lost executors, and gives the
    planner the table's true size.  The folder can go once the result is stored.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def likely_in(df: DataFrame, wanted: DataFrame, keys: list[str], words: int = 2 ** 19) -> DataFrame:
    """``df`` without most of the rows whose ``keys`` are not in ``wanted``, found before anything of ``df`` is shuffled.

    Every wanted row sets one bit, chosen by hash, of a map that goes to all tasks and
    has at most ``words`` rows of 64 bits.  No wanted row is lost; others stay when they
    hit a set bit, so a join has to follow.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(64 * words))
    bits = (wanted.select(F.shiftright(place, 6).alias("_word"), place.bitwiseAND(F.lit(63)).cast("int").alias("_bit"))
            .groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits")))
    return (df.withColumn("_place", place).withColumn("_word", F.shiftright("_place", 6)).join(F.broadcast(bits), "_word")
            .filter(F.getbit("_bits", F.col("_place").bitwiseAND(F.lit(63)).cast("int")) == 1).select(df.columns))


def unit_draw(seed: int, *keys: Column) -> Column:
    """A repeatable draw in [0, 1) from a seed and key columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) * F.lit(2.0 ** -53)


def numbered(df: DataFrame, keys: list[str], name: str, rows: int, group: list[str] | None = None) -> DataFrame:
    """Number the rows of each ``group`` (or of the whole table) from 0 in a repeatable, hashed order of ``keys``.

    Rows fall into hash buckets, as many as the square root of ``rows``; the buckets'
    counts give each its first number and a window numbers the rows inside.  So no
    task sorts a whole group, however large, and the order does not depend on how
    the rows are partitioned.  Rows equal in ``keys`` are numbered in any order.
    ``rows`` is the row count of ``df``.
    """
    group = group or []
    buckets = isqrt(rows) + 1
    df = df.withColumn("_order", F.xxhash64(*[F.col(k) for k in keys]))
    df = df.withColumn("_bucket", F.pmod("_order", F.lit(buckets)))
    sizes = df.groupBy(*group, "_bucket").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select(*group, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first"))
    inside = Window.partitionBy(*group, "_bucket").orderBy("_order", *keys)
    return (df.withColumn("_in", F.row_number().over(inside)).join(first, [*group, "_bucket"])
            .withColumn(name, F.col("_first") + F.col("_in") - 1).drop("_order", "_bucket", "_in", "_first"))
