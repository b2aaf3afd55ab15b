"""Spearman screening agrees with a direct computation on pairwise-complete rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from staylens.functions.stats import t_two_sided
from staylens.operators.screening import mid_rank, spearman_screen


def _midrank(v):
    return pd.Series(v).rank(method="average").to_numpy()


def _expected(y, x):
    m = ~(np.isnan(x) | np.isnan(y))
    a, b = _midrank(x[m]), _midrank(y[m])
    n = m.sum()
    rho = np.corrcoef(a, b)[0, 1]
    d = n * (n * n - 1) / 6.0
    r = 1 - d * (1 - rho) / (d + 1)
    t = r * math.sqrt((n - 2) / (1 - r * r))
    return n, rho, t, t_two_sided(t, n - 2)


def test_spearman_matches_direct_computation(spark):
    rng = np.random.default_rng(3)
    n = 300
    y = rng.integers(0, 12, n).astype(float)
    x1 = y + rng.integers(0, 5, n)                   # ties, strong association
    x2 = rng.integers(0, 3, n).astype(float)         # unrelated codes
    x2[rng.random(n) < 0.2] = np.nan                 # pairwise deletion
    y[5] = np.nan
    pdf = pd.DataFrame({"y": y, "x1": x1, "x2": x2, "c": np.ones(n)})
    df = spark.createDataFrame(pdf)
    res = {r["feature"]: r for r in spearman_screen(df, "y", ["x1", "x2", "c"]).collect()}
    for f, x in (("x1", x1), ("x2", x2)):
        en, erho, et, ep = _expected(y, x)
        assert res[f]["n"] == en
        assert abs(res[f]["rho"] - erho) < 1e-9
        assert abs(res[f]["t"] - et) < 1e-6 * max(1, abs(et))
        assert abs(res[f]["p_value"] - ep) < 1e-9
    assert res["c"]["rho"] is None and res["c"]["p_value"] is None and not res["c"]["kept"]
    assert res["x1"]["rank"] == 1 and res["x1"]["kept"]


def test_mid_rank_ties_share_average(spark):
    df = spark.createDataFrame([(1, 5), (2, 3), (3, 5), (4, None), (5, 1)], "KEYCSV long, v int")
    got = {r["KEYCSV"]: r["rank"] for r in mid_rank(df, "v").collect()}
    assert got == {5: 1.0, 2: 2.0, 1: 3.5, 3: 3.5}


def test_screening_agrees_for_a_response_of_many_values_and_mostly_equal_features(spark):
    rng = np.random.default_rng(5)
    n = 400
    y = rng.permutation(n).astype(float)
    flag = (rng.random(n) < 0.1 + 0.2 * (y > 200)).astype(float)
    gaps = np.where(rng.random(n) < 0.1, np.nan, -flag)
    df = spark.createDataFrame(pd.DataFrame({"y": y, "flag": flag, "gaps": gaps, "same": y}))
    res = {r["feature"]: r for r in spearman_screen(df, "y", ["flag", "gaps", "same"]).collect()}
    for f, x in (("flag", flag), ("gaps", gaps)):
        en, erho, et, _ = _expected(y, x)
        assert res[f]["n"] == en and abs(res[f]["rho"] - erho) < 1e-12 and abs(res[f]["t"] - et) < 1e-9
    assert res["same"]["rho"] == 1
