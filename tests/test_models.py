"""Model fits checked against NumPy, brute force and optimality conditions."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from staylens.models import glm as G
from staylens.models import linear as L
from staylens.models import penalized as PZ
from staylens.operators.design import fit_design


def _frame(spark, n=400, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 30, n).astype(float)
    g = rng.integers(1, 4, n)
    y = 2 + 0.5 * x + np.where(g == 2, 3.0, 0.0) + rng.normal(0, 2, n)
    pdf = pd.DataFrame({"KEYCSV": np.arange(n), "x": x, "x2": 2 * x, "g": g.astype(int), "y": y})
    return spark.createDataFrame(pdf), pdf


def test_ols_matches_numpy_and_marks_aliased(spark):
    df, pdf = _frame(spark)
    d = fit_design(df, [("x", "continuous", "knowledge"), ("g", "categorical", "data"),
                        ("x2", "continuous", "data")])
    fit = L.ols_fit(df, d, "y")
    X = np.column_stack([np.ones(len(pdf)), pdf.x, pdf.g == 2, pdf.g == 3])
    b, *_ = np.linalg.lstsq(X, pdf.y, rcond=None)
    tab = {r[0]: r for r in fit.table()}
    assert [r[0] for r in fit.table()] == ["(Intercept)", "x", "g_2", "g_3", "x2"]
    for name, want in zip(["(Intercept)", "x", "g_2", "g_3"], b):
        assert abs(tab[name][1] - want) < 1e-8
    assert tab["x2"][1] is None                         # a multiple of x: aliased
    resid = pdf.y - X @ b
    s2 = resid @ resid / (len(pdf) - 4)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(X.T @ X)))
    assert abs(tab["x"][2] - se[1]) < 1e-8


def _brute_lad(x, y, c):
    best = math.inf
    for i, j in itertools.combinations(range(len(x)), 2):
        if x[i] == x[j]:
            continue
        s = (y[j] - y[i]) / (x[j] - x[i])
        a = y[i] - s * x[i]
        best = min(best, float(c @ np.abs(y - a - s * x)) / 2)
    return best


def test_median_regression_reaches_brute_force_minimum(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 20, 40).astype(float)
    y = 1 + 0.7 * x + rng.standard_t(2, 40)
    y[[3, 8]] = [60.0, -40.0]                           # gross outliers
    df = spark.createDataFrame(pd.DataFrame({"x": x, "y": y}))
    comp, p, _ = G.compress(df, [F.lit(1.0), F.col("x")], [F.col("y")])
    beta, obj, _ = G.quantile_mm(comp, p, 0.5, max_iter=200, tol=1e-12)
    want = _brute_lad(x, y, np.ones(40))
    assert obj <= want * (1 + 1e-4) + 1e-9
    assert abs(obj - 0.5 * np.abs(y - beta[0] - beta[1] * x).sum()) < 1e-6


def test_probit_score_vanishes_at_optimum(spark):
    rng = np.random.default_rng(2)
    n = 2000
    x = rng.normal(size=n)
    y = (0.3 + 0.8 * x + rng.normal(size=n) > 0).astype(float)
    df = spark.createDataFrame(pd.DataFrame({"x": x, "y": y}))
    comp, p, _ = G.compress(df, [F.lit(1.0), F.col("x")], [F.col("y")])
    fit = G.probit_newton(comp, p)
    assert fit["converged"]
    eta = fit["beta"][0] + fit["beta"][1] * x
    P = G.normal_cdf(eta)
    phi = G.normal_pdf(eta)
    score = np.array([np.sum((y - P) * phi / (P * (1 - P))), np.sum(x * (y - P) * phi / (P * (1 - P)))])
    assert np.max(np.abs(score)) < 1e-6
    assert abs(fit["beta"][1] - 0.8) < 0.15


def test_elastic_net_kkt_and_knowledge_kept():
    rng = np.random.default_rng(4)
    n, p = 500, 5
    X = rng.normal(size=(n, p))
    y = X @ np.array([1.0, 0.0, 0.5, 0.0, -0.3]) + rng.normal(size=n)
    Z = np.column_stack([np.ones(n), X, y])
    m = PZ.moments(Z.T @ Z)
    v = PZ.rescale_penalty([0.0, 1.0, 1.0, 1.0, 1.0])
    lams = PZ.lambda_grid(PZ.lambda_max(m, v, 0.5), n, p)
    B, a0, _ = PZ.enet_path(m, v, lams, 0.5)
    assert np.all(B[0, 1:] == 0) and B[0, 0] != 0      # data terms 0 at lambda max, knowledge term fitted
    for i in (10, 50, 99):
        b, lam = B[i], lams[i]
        grad = m.c - m.C @ b                             # x_j' r / n on centred data
        for j in range(p):
            if v[j] == 0:
                assert abs(grad[j]) < 1e-6
            elif b[j] == 0:
                assert abs(grad[j]) <= lam * 0.5 * v[j] + 1e-6
            else:
                want = lam * v[j] * (0.5 * np.sign(b[j]) + 0.5 * b[j])
                assert abs(grad[j] - want) < 1e-5


def _brute_c(t, e, r):
    num = den = 0.0
    for i in range(len(t)):
        if e[i] != 1:
            continue
        m = t > t[i]
        den += m.sum()
        num += (r[m] < r[i]).sum() + 0.5 * (r[m] == r[i]).sum()
    return num / den


def _breslow_mle(X, t, e, iters=30):
    b = np.zeros(X.shape[1])
    for _ in range(iters):
        w = np.exp(X @ b)
        g = np.zeros_like(b)
        H = np.zeros((len(b), len(b)))
        for s in np.unique(t[e == 1]):
            risk = t >= s
            d = np.sum((t == s) & (e == 1))
            S0 = w[risk].sum()
            m = (w[risk, None] * X[risk]).sum(0) / S0
            S2 = (X[risk].T * w[risk]) @ X[risk] / S0
            g += X[(t == s) & (e == 1)].sum(0) - d * m
            H += d * (S2 - np.outer(m, m))
        b = b + np.linalg.solve(H, g)
    return b


def test_cox_path_reaches_partial_likelihood_optimum(spark):
    from staylens.models.cox import CoxData, cox_path
    rng = np.random.default_rng(11)
    n = 400
    X = np.column_stack([rng.normal(size=n), rng.integers(0, 2, n)])
    t = np.ceil(rng.exponential(5 / np.exp(0.7 * X[:, 0] - 0.5 * X[:, 1]))).astype(float)   # tied day counts
    e = (rng.random(n) < 0.7).astype(int)
    times = np.unique(t)
    k = np.searchsorted(times, t)
    fold = 1 + (np.arange(n) % 2)
    pdf = pd.DataFrame({"_x0": X[:, 0], "_x1": X[:, 1], "_y0": k.astype(float), "_y1": e.astype(float),
                        "_y2": fold.astype(float), "_c": np.ones(n)})
    data = CoxData(spark.createDataFrame(pdf), 2, times, 2)
    lams, path, dev = cox_path(data, np.array([0.0, 2.0]), alpha=0.5, nlambda=30)
    assert path[0, 0, 1] == 0                                    # penalised term is 0 at the first lambda
    want = _breslow_mle(X, t, e)
    assert np.max(np.abs(path[-1, 0] - want)) < 0.001
    for i in (3, 12, 20, 29):                                    # optimality along the path
        b = path[i, 0]
        w, g = np.exp(X @ b), np.zeros(2)
        for s in t[e == 1]:
            g -= (w[t >= s, None] * X[t >= s]).sum(0) / w[t >= s].sum()
        g = (g + X[e == 1].sum(0)) / n
        assert abs(g[0]) < 1e-4
        assert b[1] != 0 and abs(g[1] - lams[i] * 2 * (0.5 * np.sign(b[1]) + 0.5 * b[1])) < 1e-4
    assert np.all(np.isfinite(dev))


@pytest.mark.parametrize("penalty", ["cMCP", "grLasso"])
def test_group_path_starts_at_zero_and_is_optimal(penalty):
    rng = np.random.default_rng(9)
    n, groups, alpha, gamma = 400, [0, 1, 1, 2, 2, 2], 0.5, 3.0
    X = rng.normal(size=(n, 6))
    X[:, 1] += 0.6 * X[:, 0]
    y = X @ np.array([1.0, 0.8, 0.0, 0.3, -0.2, 0.0]) + rng.normal(size=n)
    Z = np.column_stack([np.ones(n), X, y])
    m = PZ.moments(Z.T @ Z)
    top = PZ.group_lambda_max(m, groups, penalty, alpha)
    lams = np.array([top * 1.001, top * 0.98, top * 0.5, top * 0.2, top * 0.05])
    B, _, converged = PZ.group_descent(m, groups, lams, penalty, gamma, alpha)
    assert all(converged)
    assert np.all(B[0, 1:] == 0) and B[0, 0] != 0 and np.any(B[1, 1:] != 0)
    if penalty == "grLasso":
        return
    sd = np.sqrt(np.diag(m.C))
    for lam, b in zip(lams, B * sd, strict=True):
        grad = m.c / sd - (m.C / np.outer(sd, sd)) @ b
        l1 = lam * alpha
        size = np.minimum(np.abs(b), gamma * l1)
        inner = l1 * size - size ** 2 / (2 * gamma)
        for j, k in enumerate(groups):
            if k == 0:
                assert abs(grad[j]) < 1e-7
                continue
            own = np.asarray(groups) == k
            slope = (1 - inner[own].sum() / (own.sum() * gamma * l1 ** 2 / 2)) * (l1 - size[j] / gamma)
            if b[j] == 0:
                assert abs(grad[j]) <= slope + 1e-7
            else:
                assert abs(grad[j] - np.sign(b[j]) * slope - lam * (1 - alpha) * b[j]) < 1e-7
