"""Splits are exact, disjoint and repeatable under any partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from staylens.operators import sampling as S


def _keys(spark, n, parts=3):
    return spark.range(1, n + 1).select(F.col("id").alias("KEYCSV"),
                                        (F.col("id") % 17 == 0).cast("int").alias("died")).repartition(parts)


def test_holdout_exact_and_repeatable(spark):
    df = _keys(spark, 1003)
    a = S.holdout_split(df, 0.3, 123)
    test_a = {r[0] for r in a.filter("is_test").select("KEYCSV").collect()}
    assert len(test_a) == 300            # floor(0.3 * 1003)
    assert a.count() == 1003
    b = S.holdout_split(_keys(spark, 1003, parts=7).orderBy(F.desc("KEYCSV")), 0.3, 123)
    assert {r[0] for r in b.filter("is_test").select("KEYCSV").collect()} == test_a
    c = S.holdout_split(df, 0.3, 124)
    assert {r[0] for r in c.filter("is_test").select("KEYCSV").collect()} != test_a


def test_kfold_sizes_differ_by_at_most_one(spark):
    out = S.kfold_assign(_keys(spark, 1001), 10, 7)
    sizes = [r["count"] for r in out.groupBy("fold").count().collect()]
    assert sorted({r["fold"] for r in out.select("fold").distinct().collect()}) == list(range(1, 11))
    assert sum(sizes) == 1001 and max(sizes) - min(sizes) <= 1


def test_stratified_split_per_group(spark):
    out = S.stratified_split(_keys(spark, 1000), 0.3, 5, ["died"])
    got = {r["died"]: (r["n"], r["t"]) for r in
           out.groupBy("died").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("is_test").cast("int")).alias("t")).collect()}
    for n, t in got.values():
        assert t == int(0.3 * n)


def test_case_control_takes_all_events(spark):
    df = _keys(spark, 1000)
    out = S.case_control_sample(df, "died", 100, 1)
    assert out.filter("died = 1").count() == df.filter("died = 1").count()
    assert out.filter("died = 0").count() == 100
    assert out.select("KEYCSV").distinct().count() == out.count()
    small = S.case_control_sample(df, "died", 5000, 1)
    assert small.count() == 1000


def test_approx_split_keeps_side_when_rows_are_added(spark):
    a = S.approx_holdout_split(_keys(spark, 500), 0.3, 9)
    b = S.approx_holdout_split(_keys(spark, 2000), 0.3, 9)
    j = a.join(b.withColumnRenamed("is_test", "t2").select("KEYCSV", "t2"), "KEYCSV")
    assert j.filter(F.col("is_test") != F.col("t2")).count() == 0


def test_controls_come_from_both_sides_of_the_holdout(spark):
    df = _keys(spark, 1000)
    sides = S.holdout_split(df, 0.3, 4).select("KEYCSV", "is_test")
    controls = S.case_control_sample(df, "died", 200, 4).filter("died = 0").join(sides, "KEYCSV")
    tested = controls.filter("is_test").count()
    assert 30 < tested < 90
