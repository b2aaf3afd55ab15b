"""Charges of intensive-care patients: linked rows, and errors of median regression."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from staylens.models import glm as G
from staylens.plans.icu_charges import charges_rows


def test_charges_rows_are_complete_and_linked(spark):
    # Made-up stays: 1 is complete, 2 lacks a comorbidity flag, 3 has no intensive-care stay.
    facts = ["TOTCHG", "AGE", "FEMALE", "RACE", "DISPUNIFORM", "NDX", "NPR", "PAY1", "PAY2", "PL_UR_CAT4", "ZIPINC_QRTL"]
    stays = spark.createDataFrame([(k, *range(100, 100 + len(facts)), 1, None if k == 2 else 1, 2011) for k in (1, 2, 3)],
                                  ", ".join(f"{c} long" for c in ["KEYCSV", *facts, "CM_A", "CM_B", "YEAR"]))
    icu = spark.createDataFrame([(1, 7, " 0.5 ", "-1", 2008), (1, 8, "0.1", "2", 2009), (1, 9, "bad", "2", 2009),
                                 (2, 7, "0.5", "2", 2008), (None, 7, "0.5", "2", 2008), (9, 7, "0.5", "2", 2008)],
                                "pairID long, apacheScore int, predictedHospitalMortality string, "
                                "predictedHospitalLOS string, year int")
    got = charges_rows(icu, stays).orderBy("apacheScore").collect()
    assert [(r["TOTCHG"], r["apacheScore"], r["predictedHospitalMortality"], r["predictedHospitalLOS"], r["year"], r["N_CM"])
            for r in got] == [(100, 7, 0.5, -1.0, 2008, 2), (100, 8, 0.1, 2.0, 2009, 2)]


def test_refined_quantiles_are_optimal_with_few_rows_on_the_driver(spark):
    random = np.random.default_rng(3)
    x, y = random.integers(0, 9, 300).astype(float), random.standard_t(2, 300) * 10
    compressed, p, _ = G.compress(spark.createDataFrame(pd.DataFrame({"x": x, "y": y})), [F.lit(1.0), F.col("x")], [F.col("y")])
    for tau in (0.5, 0.8):
        # An optimal line meets two rows, so trying the lines through all pairs finds it.
        i, j = np.triu_indices(len(x), 1)
        i, j = i[x[i] != x[j]], j[x[i] != x[j]]
        slope = (y[j] - y[i]) / (x[j] - x[i])
        r = y - (y[i] - slope * x[i])[:, None] - slope[:, None] * x
        least = G.check_loss(r, tau).sum(1).min()
        for near in (60, 1000):
            start = G.quantile_mm(compressed, p, tau, max_iter=8)[0]
            assert G.quantile_refined(compressed, p, start, tau, near)[1] <= least * (1 + 1e-5)


def test_median_regression_errors(spark):
    random = np.random.default_rng(8)
    n, planted = 4000, np.array([5.0, 2.0, -1.0, 0.0])
    X = np.column_stack([np.ones(n), random.normal(size=(n, 2)), np.arange(n) < 6])
    y = X @ planted + 3 * random.normal(size=n)
    df = spark.createDataFrame(pd.DataFrame({"a": X[:, 1], "b": X[:, 2], "rare": X[:, 3], "y": y}))
    x = [F.lit(1.0), F.col("a"), F.col("b"), F.col("rare")]
    compressed, p, _ = G.compress(df, x, [F.col("y")])
    beta, _, _ = G.quantile_mm(compressed, p)
    errors = G.quantile_errors(df, x, F.col("y"), beta)
    # Theory for normal residuals: the median is pi / 2 times as variable as the mean.
    assert np.allclose(errors[:3], 3 * math.sqrt(math.pi / 2 / n), rtol=0.12)
    assert np.isnan(errors[3])
    assert (np.abs(beta - planted)[:3] < 4 * errors[:3]).all()
    assert np.isnan(G.quantile_errors(df.limit(30), x, F.col("y"), beta)).all()
