"""Penalised Gaussian paths solved in covariance form from Gram matrices.

The objective is RSS/(2n) + lambda * sum_j v_j P(b_j) with an unpenalised
intercept; knowledge-driven columns have v_j = 0 and are never shrunk.
Coordinate descent runs on the centred covariance (model-sized, on the
driver); the rows were reduced to it by one Gram pass, and cross-validation
folds come from the same pass (training Gram = total minus fold).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from staylens.operators.design import Design


@dataclass
class Moments:
    """Centred second moments of a Gram matrix over [1, X, y]."""

    n: float
    xbar: np.ndarray
    ybar: float
    C: np.ndarray   # X_c'X_c / n
    c: np.ndarray   # X_c'y_c / n
    yy: float       # y_c'y_c / n


def moments(G: np.ndarray) -> Moments:
    n = G[0, 0]
    sx = G[0, 1:-1]
    sy = G[0, -1]
    xbar, ybar = sx / n, sy / n
    C = G[1:-1, 1:-1] / n - np.outer(xbar, xbar)
    c = G[1:-1, -1] / n - xbar * ybar
    yy = G[-1, -1] / n - ybar * ybar
    return Moments(n, xbar, ybar, C, c, yy)


def soft(z: float, t: float) -> float:
    return math.copysign(max(abs(z) - t, 0.0), z)


def _threshold(z: float, lam: float, pen: str, gamma: float, ridge: float, cjj: float) -> float:
    """Coordinate minimiser for one column with curvature ``cjj``."""
    if pen == "enet":
        return soft(z, lam) / (cjj + ridge)
    if pen == "lasso":
        return soft(z, lam) / cjj
    if pen == "mcp":
        if abs(z) <= gamma * lam * cjj:
            return soft(z, lam) / (cjj - 1.0 / gamma) if cjj - 1.0 / gamma > 0 else soft(z, lam) / cjj
        return z / cjj
    if pen == "scad":
        if abs(z) <= lam * (cjj + 1):
            return soft(z, lam) / cjj
        if abs(z) <= gamma * lam * cjj:
            den = cjj - 1.0 / (gamma - 1)
            return soft(z, gamma * lam / (gamma - 1)) / den if den > 0 else soft(z, lam) / cjj
        return z / cjj
    raise ValueError(pen)


def coordinate_descent(C: np.ndarray, c: np.ndarray, v: np.ndarray, lam: float, alpha: float = 1.0,
                       pen: str = "enet", gamma: float = 3.0, b0: np.ndarray | None = None,
                       tol: float = 1e-12, max_iter: int = 100_000) -> tuple[np.ndarray, bool]:
    """Minimise b'Cb/2 - c'b + lam * sum v_j P(b_j) by cyclic coordinate descent."""
    p = len(c)
    b = np.zeros(p) if b0 is None else b0.copy()
    grad = c - C @ b
    diag = np.diag(C).copy()
    for it in range(max_iter):
        delta = 0.0
        for j in range(p):
            if diag[j] <= 0:
                continue
            z = grad[j] + diag[j] * b[j]
            if v[j] == 0:
                nb = z / diag[j]
            else:
                nb = _threshold(z, lam * alpha * v[j], pen, gamma, lam * (1 - alpha) * v[j], diag[j])
            d = nb - b[j]
            if d != 0.0:
                grad -= C[:, j] * d
                b[j] = nb
                delta = max(delta, abs(d) * math.sqrt(diag[j]))
        if delta < tol:
            return b, True
    return b, False


def polish_enet(C, c, v, lam, alpha, b):
    """Solve the elastic-net optimality equations on the active set exactly, if consistent."""
    act = np.where((b != 0) | (v == 0))[0]
    if len(act) == 0:
        return b
    s = np.sign(b[act])
    M = C[np.ix_(act, act)] + np.diag(lam * (1 - alpha) * v[act])
    rhs = c[act] - lam * alpha * v[act] * s
    try:
        sol = np.linalg.solve(M, rhs)
    except np.linalg.LinAlgError:
        return b
    pen = v[act] > 0
    if np.any(np.sign(sol[pen]) != s[pen]):
        return b
    nb = np.zeros_like(b)
    nb[act] = sol
    g = c - C @ nb
    inactive = np.setdiff1d(np.arange(len(b)), act)
    if np.all(np.abs(g[inactive]) <= lam * alpha * v[inactive] * (1 + 1e-9) + 1e-14):
        return nb
    return b


def rescale_penalty(penalty: list[float]) -> np.ndarray:
    v = np.asarray(penalty, dtype=float)
    return v * len(v) / v.sum() if v.sum() > 0 else v


def lambda_max(m: Moments, v: np.ndarray, alpha: float) -> float:
    """Smallest lambda at which every penalised coefficient is zero."""
    k = np.where(v == 0)[0]
    g = m.c.copy()
    if len(k):
        bk = np.linalg.lstsq(m.C[np.ix_(k, k)], m.c[k], rcond=None)[0]
        g = m.c - m.C[:, k] @ bk
    pen = v > 0
    return float(np.max(np.abs(g[pen]) / (alpha * v[pen]))) if pen.any() else 0.0


def lambda_grid(lmax: float, n: float, p: int, count: int = 100) -> np.ndarray:
    ratio = 1e-4 if n >= p else 1e-2
    return np.exp(np.linspace(math.log(lmax), math.log(lmax * ratio), count))


def enet_path(m: Moments, v: np.ndarray, lambdas: np.ndarray, alpha: float = 0.5,
              pen: str = "enet", gamma: float = 3.0) -> tuple[np.ndarray, np.ndarray, list[bool]]:
    """Coefficients (slopes) and intercepts along ``lambdas`` with warm starts.

    A few rough sweeps mostly find which elastic-net coefficients are in use; those are then
    solved for exactly, and only if that is no optimum do the sweeps go on.
    """
    B = np.zeros((len(lambdas), len(m.c)))
    conv = []
    b = None
    for i, lam in enumerate(lambdas):
        for tol in (1e-3, 1e-6, 1e-12) if pen == "enet" else (1e-12,):
            b, ok = coordinate_descent(m.C, m.c, v, lam, alpha, pen, gamma, b, tol)
            rough = b
            b = polish_enet(m.C, m.c, v, lam, alpha, b) if pen == "enet" else b
            if b is not rough:
                break
        B[i] = b
        conv.append(ok)
    a0 = m.ybar - B @ m.xbar
    return B, a0, conv


def original_intercepts(a0: np.ndarray, B: np.ndarray, design: Design) -> np.ndarray:
    """Intercepts in original coordinates from ones fitted on mean-shifted columns."""
    s = np.array([design.means.get(t.variable, 0.0) if t.level is None else 0.0 for t in design.terms])
    return a0 + design.means.get("__y__", 0.0) - B @ s


def heldout_sse(Gf: np.ndarray, a0: np.ndarray, B: np.ndarray) -> np.ndarray:
    """Squared error on the rows of Gram ``Gf`` for each (intercept, slopes) row: u'Gu."""
    U = np.column_stack([-a0, -B, np.ones(len(a0))])
    return np.einsum("ij,jk,ik->i", U, Gf, U)


def cv_curve(grams: dict[int, np.ndarray], v: np.ndarray, lambdas: np.ndarray, alpha: float = 0.5,
             pen: str = "enet", gamma: float = 3.0, standardize: bool = False):
    """K-fold error curve: per fold fit on the total minus the fold Gram, score on the fold.

    Returns (cv_mean, cv_se, fold models {fold: (a0, B)}) over ``lambdas``.
    """
    total = sum(grams.values())
    errs, models = [], {}
    for f, Gf in sorted(grams.items()):
        m = moments(total - Gf)
        if standardize:
            B, a0 = standardized_path(m, v, lambdas, alpha, pen, gamma)
        else:
            B, a0, _ = enet_path(m, v, lambdas, alpha, pen, gamma)
        errs.append(heldout_sse(Gf, a0, B) / Gf[0, 0])
        models[f] = (a0, B)
    E = np.array(errs)
    k = E.shape[0]
    return E.mean(axis=0), E.std(axis=0, ddof=1) / math.sqrt(k), models


def pick_lambdas(lambdas: np.ndarray, cv_mean: np.ndarray, cv_se: np.ndarray) -> tuple[int, int]:
    """Index of least CV error (ties: larger lambda) and of the one-standard-error lambda."""
    best = min(range(len(lambdas)), key=lambda i: (cv_mean[i], -lambdas[i]))
    lim = cv_mean[best] + cv_se[best]
    one_se = min(i for i in range(len(lambdas)) if cv_mean[i] <= lim)
    return best, one_se


def standardized_path(m: Moments, v: np.ndarray, lambdas: np.ndarray, alpha: float = 1.0,
                      pen: str = "mcp", gamma: float = 3.0):
    """Path on standardised columns (unit variance), mapped back to the original scale."""
    sd = np.sqrt(np.maximum(np.diag(m.C), 0))
    sd[sd == 0] = 1.0
    Cs = m.C / np.outer(sd, sd)
    cs = m.c / sd
    ms = Moments(m.n, np.zeros_like(m.xbar), m.ybar, Cs, cs, m.yy)
    Bs, _, _ = enet_path(ms, v, lambdas, alpha, pen, gamma)
    B = Bs / sd
    return B, m.ybar - B @ m.xbar


def criteria(G: np.ndarray, a0: np.ndarray, B: np.ndarray, df: np.ndarray) -> dict[str, np.ndarray]:
    """Gaussian log-likelihood at sigma^2 = RSS/n, AIC, BIC and GCV per path point."""
    n = G[0, 0]
    rss = heldout_sse(G, a0, B)
    ll = -n / 2 * (np.log(2 * math.pi * rss / n) + 1)
    return {"rss": rss, "loglik": ll, "aic": -2 * ll + 2 * df, "bic": -2 * ll + math.log(n) * df,
            "gcv": (rss / n) / (1 - df / n) ** 2}


def group_lambda_max(m: Moments, groups: list[int], penalty: str = "cMCP", alpha: float = 1.0) -> float:
    """Smallest lambda at which every penalised group is 0, with the terms of group 0 fitted."""
    sd = np.sqrt(np.maximum(np.diag(m.C), 0))
    sd[sd == 0] = 1.0
    C, z, g = m.C / np.outer(sd, sd), m.c / sd, np.asarray(groups)
    free = np.flatnonzero(g == 0)
    z = z - C[:, free] @ np.linalg.lstsq(C[np.ix_(free, free)], z[free], rcond=None)[0]
    if not (g > 0).any():
        return 1.0
    if penalty == "cMCP":
        return float(np.max(np.abs(z[g > 0])) / alpha)
    most = 0.0
    for k in set(groups) - {0}:
        idx = np.flatnonzero(g == k)
        L = np.linalg.cholesky(C[np.ix_(idx, idx)] + 1e-12 * np.eye(len(idx)))
        most = max(most, float(np.linalg.norm(np.linalg.solve(L, z[idx]))) / math.sqrt(len(idx)) / alpha)
    return most


def group_descent(m: Moments, groups: list[int], lambdas: np.ndarray, penalty: str = "cMCP",
                  gamma: float = 3.0, alpha: float = 1.0, tol: float = 1e-10, max_iter: int = 10_000):
    """Group-penalised path on standardised columns; group 0 is unpenalised.

    ``grLasso`` orthonormalises each group and keeps or drops it whole, with
    weight sqrt(group size).  ``cMCP`` (composite MCP) applies an outer MCP to
    the sum of the group's inner MCPs, so it selects groups and members.
    ``alpha`` is the share of lambda that goes to these penalties; the rest is ridge.
    """
    sd = np.sqrt(np.maximum(np.diag(m.C), 0))
    sd[sd == 0] = 1.0
    C = m.C / np.outer(sd, sd)
    c = m.c / sd
    g = np.asarray(groups)
    ids, sizes = sorted(set(groups) - {0}), np.bincount(g)
    p = len(c)
    out = np.zeros((len(lambdas), p))
    b = np.zeros(p)
    conv = []
    if penalty == "grLasso":
        # orthonormalise each group: x_g -> x_g R_g^{-1} with R_g'R_g = C_gg
        Rinv = np.eye(p)
        for k in ids:
            idx = np.where(g == k)[0]
            L = np.linalg.cholesky(C[np.ix_(idx, idx)] + 1e-12 * np.eye(len(idx)))
            Rinv[np.ix_(idx, idx)] = np.linalg.inv(L.T)
        Ct = Rinv.T @ C @ Rinv
        ct = Rinv.T @ c
    for li, lam in enumerate(lambdas):
        ok = False
        for it in range(max_iter):
            delta = 0.0
            if penalty == "grLasso":
                for k in [0] + ids:
                    idx = np.where(g == k)[0]
                    if len(idx) == 0:
                        continue
                    z = ct[idx] - Ct[idx] @ b + Ct[np.ix_(idx, idx)] @ b[idx]
                    if k == 0:
                        nb = np.linalg.solve(Ct[np.ix_(idx, idx)], z)
                    else:
                        norm = np.linalg.norm(z)
                        shrink = max(0.0, 1 - lam * alpha * math.sqrt(len(idx)) / norm) if norm > 0 else 0.0
                        nb = shrink * z / (1 + lam * (1 - alpha) * math.sqrt(len(idx)))
                    d = np.max(np.abs(nb - b[idx]))
                    b[idx] = nb
                    delta = max(delta, d)
            else:
                # The gradient and each group's penalty follow the coefficients as they change.
                l1, rest = lam * alpha, c - C @ b
                inner = np.bincount(g, [_mcp(abs(x), l1, gamma) for x in b], len(sizes))
                for j, k in enumerate(groups):
                    z = rest[j] + C[j, j] * b[j]
                    if k == 0:
                        nb = z / C[j, j]
                    else:
                        # Soft threshold at the slope of the whole group's penalty, taken at the current coefficients
                        outer = max(0.0, 1 - inner[k] / (gamma * sizes[k] * l1 * l1 / 2))
                        slope = outer * max(0.0, l1 - abs(b[j]) / gamma)
                        nb = math.copysign(max(abs(z) - slope, 0.0), z) / (C[j, j] + lam * (1 - alpha))
                    if nb != b[j]:
                        rest -= C[j] * (nb - b[j])
                        inner[k] += _mcp(abs(nb), l1, gamma) - _mcp(abs(b[j]), l1, gamma)
                        delta = max(delta, abs(nb - b[j]))
                        b[j] = nb
            if delta < tol:
                ok = True
                break
        conv.append(ok)
        out[li] = (Rinv @ b) if penalty == "grLasso" else b
    B = out / sd
    return B, m.ybar - B @ m.xbar, conv


def _mcp(x: float, lam: float, gamma: float) -> float:
    return lam * x - x * x / (2 * gamma) if x <= gamma * lam else gamma * lam * lam / 2
