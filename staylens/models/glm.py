"""Iterative fits (quantile regression, probit) as repeated distributed summation passes.

Rows are first reduced to distinct (design row, response) tuples with counts
(one shuffle); the design of stay tables is mostly integers and dummies, so
this shrinks the data that every later iteration scans.  Each iteration is
one pass: every partition sums model-sized statistics (a p x p matrix, a
p-vector, a few scalars) with NumPy on Arrow batches, and Spark adds the
partial sums.  Only those sums reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.stats import normal_quantile

_erfc = np.frompyfunc(math.erfc, 1, 1)


def normal_cdf(x: np.ndarray) -> np.ndarray:
    """Standard normal CDF, accurate in both tails."""
    return _erfc(-np.asarray(x, dtype=float) / math.sqrt(2.0)).astype(float) / 2.0


def normal_pdf(x: np.ndarray) -> np.ndarray:
    return np.exp(-0.5 * np.asarray(x, dtype=float) ** 2) / math.sqrt(2 * math.pi)


def compress(df: DataFrame, x: list[Column], y: list[Column]) -> tuple[DataFrame, int, int]:
    """Distinct (x, y) rows with their multiplicity ``_c``; returns (frame, p, number of y columns)."""
    xs = [c.cast("double").alias(f"_x{i}") for i, c in enumerate(x)]
    ys = [c.cast("double").alias(f"_y{i}") for i, c in enumerate(y)]
    names = [f"_x{i}" for i in range(len(x))] + [f"_y{i}" for i in range(len(y))]
    out = df.select(*xs, *ys).groupBy(*names).agg(F.count(F.lit(1)).cast("double").alias("_c"))
    return out.persist(), len(x), len(y)


def sum_pass(rows: DataFrame, size: int, stat: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum ``stat(batch)`` (a vector of ``size``) over all Arrow batches of ``rows`` on the executors."""

    def run(batches):
        acc = np.zeros(size)
        for b in batches:
            if b.num_rows == 0:
                continue
            arr = np.column_stack([b.column(i).to_numpy(zero_copy_only=False).astype(float)
                                   for i in range(b.num_columns)])
            acc += stat(arr)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(acc)],
                                         names=["e", "v"])

    got = rows.mapInArrow(run, "e int, v double").groupBy("e").agg(F.sum("v").alias("v")).collect()
    out = np.zeros(size)
    for r in got:
        out[r["e"]] = r["v"]
    return out


def check_loss(r: np.ndarray, tau: float) -> np.ndarray:
    """Quantile check loss r (tau - 1[r < 0])."""
    return r * (tau - (r < 0))


def quantile_mm(rows: DataFrame, p: int, tau: float = 0.5, penalty: np.ndarray | None = None,
                lam: float = 0.0, max_iter: int = 60, tol: float = 1e-8) -> tuple[np.ndarray, float, int]:
    """Minimise sum c * check(y - x b) [+ lam * sum penalty_j |b_j|] by majorise-minimise (Hunter-Lange).

    ``rows`` is a compressed frame (x columns with an intercept column first, y, count).
    Each iteration is one pass; the weighted normal equations are solved on the driver.
    Returns (coefficients, objective, iterations); the best iterate seen is kept.
    """
    pen = np.zeros(p) if penalty is None else np.asarray(penalty, dtype=float)
    b = np.zeros(p)
    best = (None, math.inf)
    eps = None
    for it in range(1, max_iter + 1):
        bb = b.copy()
        e_now = eps if eps is not None else 0.0

        def stat(a, bb=bb, e_now=e_now):
            X, y, c = a[:, :p], a[:, p], a[:, p + 1]
            r = y - X @ bb
            ar = np.abs(r)
            w = c / (e_now + ar) if e_now > 0 else c
            A = X.T @ (X * w[:, None])
            return np.concatenate([A.ravel(), X.T @ (w * y), X.T @ c,
                                   [float(c @ check_loss(r, tau)), float(c @ ar), float(c.sum())]])

        s = sum_pass(rows, p * p + 2 * p + 3, stat)
        A = s[:p * p].reshape(p, p)
        rhs_y, g1 = s[p * p:p * p + p], s[p * p + p:p * p + 2 * p]
        obj, sabs, n = s[-3], s[-2], s[-1]
        obj += lam * float(pen @ np.abs(bb))
        if obj < best[1] - 1e-15 * max(1.0, abs(obj)):
            prev = best[1]
            best = (bb, obj)
            if math.isfinite(prev) and prev - obj <= tol * max(1.0, abs(obj)):
                break
        elif it > 3:
            eps = eps / 10 if eps is not None else None
            if eps is not None and eps < 1e-12:
                break
        if eps is None:
            # Start from a least-squares fit (first pass is unweighted), then perturb by a scale.
            eps = max(sabs / max(n, 1.0), 1e-8) * 1e-3
        D = np.diag(lam * pen / (1e-8 + np.abs(bb))) if lam > 0 else np.zeros((p, p))
        lhs = (A / 2 + D) if it > 1 else A
        rhs = (rhs_y / 2 + (tau - 0.5) * g1) if it > 1 else rhs_y
        b = np.linalg.lstsq(lhs + 1e-12 * np.eye(p) * max(1.0, np.trace(lhs) / p), rhs, rcond=None)[0]
    return best[0], best[1], it


def quantile_refined(rows: DataFrame, p: int, beta: np.ndarray, tau: float = 0.5, near: int = 5_000,
                     rounds: int = 20) -> tuple[np.ndarray, float]:
    """A quantile fit brought to its optimum, and its objective; ``rows`` as for ``quantile_mm``.

    Only rows close to the fitted plane can change sides.  The others add a linear term,
    which one pass sums; the ``near`` closest rows are solved on the driver.  Steps towards
    that solution are measured over all rows, and the best is taken, until none is better.
    """
    def losses(tried: np.ndarray) -> np.ndarray:
        return sum_pass(rows, len(tried), lambda a: a[:, p + 1] @ check_loss(a[:, p, None] - a[:, :p] @ tried.T, tau))

    best = losses(beta[None])[0]
    for _ in range(rounds):
        residual = F.col("_y0")
        for i, b in enumerate(beta):
            residual = residual - F.lit(float(b)) * F.col(f"_x{i}")
        measured = rows.withColumn("_r", residual)
        close = measured.withColumn("_d", F.abs("_r")).orderBy("_d", *rows.columns).limit(near).toPandas().to_numpy(float)
        edge = close[-1, -1] if len(close) == near else math.inf
        close = close[close[:, -1] < edge]
        if not len(close):
            break
        pull = sum_pass(measured, p, lambda a, edge=edge: a[:, :p].T @ (
            a[:, p + 1] * (np.abs(a[:, -1]) >= edge) * (tau - (a[:, -1] < 0))))
        found = _least_near(close[:, :p], close[:, p], close[:, p + 1], pull, beta, tau)
        tried = beta + 0.5 ** np.arange(12)[:, None] * (found - beta)
        values = losses(tried)
        now, found = values.min(), tried[values.argmin()]
        if now >= best:
            break
        gain, best, beta = best - now, now, found
        if gain <= 1e-7 * best:
            break
    return beta, best


def _least_near(X: np.ndarray, y: np.ndarray, c: np.ndarray, pull: np.ndarray, b: np.ndarray, tau: float,
                steps: int = 400) -> np.ndarray:
    """Coefficients of least check loss less ``pull`` times them, by ever sharper smooth bounds of the loss."""
    size = np.sqrt(c @ X ** 2)
    size[size == 0] = 1.0
    X, pull, b = X / size, pull / size, b * size
    width = max(float(c @ np.abs(y - X @ b)) / c.sum(), 1e-12)
    best, least = b, math.inf
    for step in range(steps + 1):
        r = y - X @ b
        value = float(c @ check_loss(r, tau) - pull @ b)
        if value < least:
            best, least = b, value
        w = c / np.hypot(r, width * 0.95 ** step)
        b = np.linalg.lstsq(X.T @ (X * w[:, None]), X.T @ (w * y + (2 * tau - 1) * c) + 2 * pull, rcond=None)[0]
    return best / size


# Rows that a coefficient needs for an error: non-zero ones in its column, and all rows per coefficient.
ERROR_ROWS = 10


def quantile_errors(df: DataFrame, x: list[Column], y: Column, beta: np.ndarray, tau: float = 0.5) -> np.ndarray:
    """Standard errors of quantile-regression coefficients; NaN where too few rows tell.

    The sandwich tau (1 - tau) A B A: B sums xx' over rows, A inverts the same sum weighted
    by the density of residuals at 0, a normal kernel estimate with Hall-Sheather
    bandwidth.  Columns ``x`` must be independent.  Two passes over the rows; only sums
    of the model's size and the residuals' quartiles and deviation reach the driver.
    """
    p = len(x)
    residual = y.cast("double")
    for b, c in zip(beta, x, strict=True):
        residual = residual - F.lit(float(b)) * c.cast("double")
    rows = df.select(*[c.cast("double").alias(f"_x{i}") for i, c in enumerate(x)], residual.alias("_r"))
    n, deviation, quartiles = rows.agg(F.count("*"), F.stddev("_r"),
                                       F.percentile_approx("_r", [0.25, 0.75], 100_000)).first()
    none = np.full(p, np.nan)
    if n < ERROR_ROWS * p:
        return none
    q = normal_quantile(tau)
    reach = n ** (-1 / 3) * normal_quantile(0.975) ** (2 / 3) * (1.5 * float(normal_pdf(q)) ** 2 / (2 * q * q + 1)) ** (1 / 3)
    if not reach < min(tau, 1 - tau):
        return none
    width = (normal_quantile(tau + reach) - normal_quantile(tau - reach)) * min(
        deviation, (quartiles[1] - quartiles[0]) / 1.34)
    if width <= 0:
        return none

    def stat(a):
        X = a[:, :p]
        density = normal_pdf(a[:, p] / width) / width
        return np.concatenate([(X.T @ X).ravel(), (X.T @ (X * density[:, None])).ravel(), (X != 0).sum(0)])

    sums = sum_pass(rows, 2 * p * p + p, stat)
    B, D = sums[:p * p].reshape(p, p), sums[p * p:2 * p * p].reshape(p, p)
    scale = np.sqrt(np.diag(B))  # columns of like size keep the inverse exact
    A = np.linalg.pinv(D / np.outer(scale, scale))
    errors = np.sqrt(tau * (1 - tau) * np.diag(A @ (B / np.outer(scale, scale)) @ A)) / scale
    return np.where(sums[2 * p * p:] < ERROR_ROWS, np.nan, errors)


def probit_newton(rows: DataFrame, p: int, active: list[int] | None = None, max_iter: int = 30,
                  tol: float = 1e-10) -> dict:
    """Maximum-likelihood probit by Newton steps on the observed information.

    ``rows``: compressed frame of x columns (intercept first), y in {0, 1} and count.
    Returns coefficients (NaN outside ``active``), covariance of the active ones,
    the log-likelihood, iterations and whether it converged.
    """
    act = list(range(p)) if active is None else list(active)
    q = len(act)
    b = np.zeros(q)
    ll_old = -math.inf
    converged = False
    for it in range(1, max_iter + 1):
        bb = b.copy()

        def stat(a, bb=bb):
            X = a[:, act]
            y, c = a[:, p], a[:, p + 1]
            eta = X @ bb
            P1 = np.clip(normal_cdf(eta), 1e-300, 1.0)
            P0 = np.clip(normal_cdf(-eta), 1e-300, 1.0)
            ph = normal_pdf(eta)
            l1 = np.where(eta < -30, -eta, ph / P1)
            l0 = np.where(eta > 30, eta, ph / P0)
            n1, n0 = c * y, c * (1 - y)
            score = X.T @ (n1 * l1 - n0 * l0)
            h = n1 * l1 * (l1 + eta) + n0 * l0 * (l0 - eta)
            info = X.T @ (X * h[:, None])
            ll = float(n1 @ np.log(P1) + n0 @ np.log(P0))
            return np.concatenate([info.ravel(), score, [ll]])

        s = sum_pass(rows, q * q + q + 1, stat)
        info = s[:q * q].reshape(q, q)
        score, ll = s[q * q:q * q + q], s[-1]
        if abs(ll - ll_old) <= tol * max(1.0, abs(ll)) and it > 1:
            converged = True
            b = bb
            break
        ll_old = ll
        step = np.linalg.solve(info, score)
        b = bb + step
    cov = np.linalg.inv(info)
    full = np.full(p, np.nan)
    full[act] = b
    return {"beta": full, "cov": cov, "active": act, "loglik": ll, "iterations": it, "converged": converged}
