"""Column profiles of wide stay tables: missingness, cardinality, frequencies, code coverage.

Wide profiles use one aggregate over all columns (missingness, approximate
distinct counts) or the distinct (column, value) pairs, of which each Arrow
batch leaves only its own distinct ones before they are compared over all rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.columns import slot_columns, strip_ws
from staylens.session import col


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls and null share.  Empty text and NaN count as present."""
    names = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_n"),
                  *[F.count_if(col(c).isNull()).alias(f"_c{i}") for i, c in enumerate(names)])
    long = wide.unpivot("_n", [f"_c{i}" for i in range(len(names))], "_i", "n_null")
    labels = df.sparkSession.createDataFrame([(f"_c{i}", c) for i, c in enumerate(names)],
                                             "_i string, column string")
    out = long.join(F.broadcast(labels), "_i")
    return out.select("column", F.col("_n").alias("n"), F.col("n_null").cast("bigint").alias("n_null"),
                      F.when(F.col("_n") > 0, F.col("n_null") / F.col("_n")).alias("ratio"))


def _as_text(df: DataFrame) -> tuple[DataFrame, list[str]]:
    alias = [f"_c{i}" for i in range(len(df.columns))]
    return df.select(*[col(c).cast("string").alias(a) for c, a in zip(df.columns, alias)]), alias


def cardinality_profile(df: DataFrame) -> DataFrame:
    """Exact distinct non-null values per column; text compares exactly; all-null columns give 0."""
    # Whole numbers differ exactly when their texts do, so they become text after their repeats are gone.
    plain = [col(f.name) if isinstance(f.dataType, T.IntegralType) else col(f.name).cast("string") for f in df.schema.fields]

    def values(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        batches = iter(batches)
        while held := [[column.unique() for column in batch.columns] for batch in islice(batches, 16)]:
            found = [pa.chunked_array(parts).unique().drop_null().cast(pa.string()) for parts in zip(*held, strict=True)]
            places = pa.array(np.repeat(np.arange(len(found), dtype=np.int32), [len(f) for f in found]))
            yield pa.record_batch([places, pa.concat_arrays(found)], names=["_i", "v"])

    long = df.select(*[c.alias(f"_c{i}") for i, c in enumerate(plain)]).mapInArrow(values, "_i int, v string")
    counts = long.distinct().groupBy("_i").agg(F.count(F.lit(1)).alias("n_distinct"))
    labels = df.sparkSession.createDataFrame(list(enumerate(df.columns)), "_i int, column string")
    return (F.broadcast(labels).join(counts, "_i", "left")
            .select("column", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct")))


def approx_cardinality_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts per column (relative standard deviation ``rsd``).

    The table is unpivoted to (column, value) so each row feeds one sketch per
    column group; partial sketches merge after the shuffle on the column name.
    """
    text, alias = _as_text(df)
    long = text.unpivot([], alias, "_i", "v")
    counts = long.groupBy("_i").agg(F.approx_count_distinct("v", rsd).alias("n_distinct"))
    labels = df.sparkSession.createDataFrame([(a, c) for a, c in zip(alias, df.columns)],
                                             "_i string, column string")
    return (F.broadcast(labels).join(counts, "_i", "left")
            .select("column", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct")))


def frequency_table(df: DataFrame, name: str) -> DataFrame:
    """Rows per level of ``name`` (null as its own level) and the share of all rows."""
    g = df.groupBy(col(name)).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return g.select(col(name), "n", (F.col("n") / total).alias("share"))


def code_slot_coverage(stays: DataFrame, prefix: str = "DX", key: str = "KEYCSV") -> DataFrame:
    """Per code: slot positions it occupies somewhere (``n_slots``) and stays holding it.

    Slot sets are bit masks, so both counts are plain partial aggregates.
    """
    slots = slot_columns(stays.columns, prefix)
    pairs = F.array(*[F.struct(F.lit(i).alias("slot"), strip_ws(col(n)).alias("code")) for i, n in slots])
    long = stays.select(col(key).alias("_k"), F.inline(pairs)).filter(F.col("code").isNotNull())
    per_stay = long.groupBy("code", "_k").agg(F.bit_or(F.expr("shiftleft(1, slot)")).alias("m"))
    per_code = per_stay.groupBy("code").agg(F.count(F.lit(1)).alias("n_stays"), F.bit_or("m").alias("m"))
    return per_code.select("code", F.bit_count("m").cast("int").alias("n_slots"), "n_stays")
