"""Table snapshots."""

from __future__ import annotations

from pyspark.sql import functions as F

from staylens.sources.snapshot import table_snapshot


def test_snapshot_derives_the_table_once(spark, tmp_path):
    derived = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def noted(i):
        derived.add(1)
        return i if i % 4 else None

    rows = spark.range(40).select("id", noted("id").alias("value.x"))
    got = {tuple(r) for r in table_snapshot(rows, str(tmp_path / "table")).collect()}
    assert got == {("id", "bigint", 40, 0, True), ("value.x", "int", 40, 10, True)}
    assert derived.value == 40
