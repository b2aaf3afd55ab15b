"""Row-wise functions, renaming rules, text readers and stay-level laws on the odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from staylens.functions.columns import capitalize_words, null_safe_add
from staylens.plans import prep_jobs as P


def test_capitalize_words_keeps_other_letters_and_is_idempotent(spark):
    # comments made up for the test, with quotes, a line break and doubled blanks
    df = spark.createDataFrame([("length of stay, dAYS",), ('"quoted" word\nnext  line',), ("émile éclair",)], "s string")
    once = df.select(capitalize_words(F.col("s")).alias("s"))
    twice = once.select(capitalize_words(F.col("s")).alias("s"))
    got = [r[0] for r in once.collect()]
    assert got == ["Length Of Stay, DAYS", '"quoted" Word\nnext  Line', "Émile Éclair"]
    assert [r[0] for r in twice.collect()] == got


def test_null_safe_add_never_null(spark):
    df = spark.createDataFrame([(1, None), (None, 2), (None, None), (3, 4)], "a int, b int")
    assert [r[0] for r in df.select(null_safe_add(F.col("a"), F.col("b"))).collect()] == [1, 2, 0, 7]


def test_rename_plan_first_match_and_clash():
    plan = P.rename_plan(["LOS.x", "LOS.y", "a.y.y"], r"\.y", "_full")
    assert [p[2] for p in plan] == ["LOS.x", "LOS_full", "a_full.y"]
    with pytest.raises(ValueError):
        P.rename_plan(["a.y", "a_full"], r"\.y$", "_full")


def test_odd_tables_keep_laws(spark, data_root):
    odd = os.path.join(data_root, "odd")
    cm = P.comorbidity_count(spark, odd)
    assert cm.filter((F.col("N_CM") < 0) | (F.col("N_CM") > 29)).count() == 0
    assert cm.select("KEYCSV").distinct().count() == cm.count()
    ranks = P.mid_rank(spark, odd).agg(F.sum("rank"), F.count(F.lit(1))).first()
    n = ranks[1]
    assert abs(ranks[0] - n * (n + 1) / 2) < 1e-6
    died = P.derive_died(spark, odd)
    excl = P.cohort_exclusion(spark, odd)
    assert died.count() == excl.count()
    assert died.filter("died = 1").count() == excl.filter("DISPUNIFORM = 20").count()
    rep = P.coercion_report(spark, odd)
    assert rep.filter(F.col("n_null_in") + F.col("n_lost") > F.col("n_rows")).count() == 0
