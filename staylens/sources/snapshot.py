"""Typed snapshots and result stores as Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from staylens.session import col


def _column_counts(df: DataFrame) -> DataFrame:
    names = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_n"),
                  *[F.count_if(col(c).isNull()).alias(f"_c{i}") for i, c in enumerate(names)])
    long = wide.unpivot("_n", [f"_c{i}" for i in range(len(names))], "_i", "n_null")
    labels = df.sparkSession.createDataFrame(
        [(f"_c{i}", c, f.dataType.simpleString()) for i, (c, f) in enumerate(zip(names, df.schema.fields))],
        "_i string, colname string, type string")
    return long.join(F.broadcast(labels), "_i").select("colname", "type", F.col("_n").alias("n_rows"),
                                                       F.col("n_null").cast("bigint").alias("n_null"))


def table_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, reload it and compare rows and nulls per column.

    The rows are counted on their way to the writer, so ``df`` is derived only once.
    """
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("_n"), *[F.count(col(c)).alias(f"_c{i}") for i, c in enumerate(df.columns)]
               ).write.mode("overwrite").parquet(path)
    counts, back = seen.get, df.sparkSession.read.parquet(path)
    before = df.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString(), counts["_n"], counts["_n"] - counts[f"_c{i}"]) for i, f in enumerate(df.schema.fields)],
        "colname string, type string, n_rows long, n_null long")
    after = _column_counts(back)
    j = before.alias("b").join(after.alias("a"), "colname", "full")
    same = (F.col("b.n_rows").eqNullSafe(F.col("a.n_rows")) & F.col("b.n_null").eqNullSafe(F.col("a.n_null"))
            & F.col("b.type").eqNullSafe(F.col("a.type")))
    return j.select("colname", F.col("a.type").alias("type"), F.col("a.n_rows").alias("n_rows"),
                    F.col("a.n_null").alias("n_null"), same.alias("same"))


def save_results(spark: SparkSession, prefix: str, module: str, results: dict[str, DataFrame]) -> DataFrame:
    """Write each result at ``prefix/module/name`` (replacing earlier runs) and list what was saved."""
    rows = []
    for name, df in results.items():
        path = f"{prefix.rstrip('/')}/{module}/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((module, name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "module string, result string, n_rows bigint")
