"""Cox proportional-hazards elastic net (Breslow ties) by distributed proximal-Newton passes.

The full-data model and every cross-validation fold model advance together:
one pass computes, per model and distinct time, the risk-set sums
S0 = sum exp(x b) and S1 = sum exp(x b) x over that model's training rows
(and S0 over all rows, for the cross-validated partial likelihood).  The
driver turns these into reverse running sums over time, the gradient and the
log partial likelihood.  A second pass gives the information matrix
X' diag(w H) X - sum_t d_t m_t m_t' (H the cumulative hazard at each row's
time), so no p x p matrix per time is ever formed.  Times are day counts, so
the per-time tables stay small.
"""

from __future__ import annotations

import math
import warnings

import numpy as np
from pyspark.sql import DataFrame

from staylens.models.glm import sum_pass


class CoxData:
    """Compressed rows: columns x_0..x_{p-1}, time index, event, fold, count."""

    def __init__(self, rows: DataFrame, p: int, times: np.ndarray, folds: int):
        self.rows, self.p, self.times, self.K = rows, p, times, folds
        T = len(times)
        # event totals per time (and fold): independent of the coefficients
        size = (folds + 1) * T * (1 + p)

        def stat(a):
            X, k, e, f, c = a[:, :p], a[:, p].astype(int), a[:, p + 1], a[:, p + 2].astype(int), a[:, p + 3]
            out = np.zeros((folds + 1, T, 1 + p))
            ce = c * e
            np.add.at(out[0], k, np.column_stack([ce, X * ce[:, None]]))
            np.add.at(out, (f, k), np.column_stack([ce, X * ce[:, None]]))
            return out.ravel()

        ev = sum_pass(rows, size, stat).reshape(folds + 1, T, 1 + p)
        self.d_all, self.e_all = ev[0, :, 0], ev[0, :, 1:]
        self.d_fold, self.e_fold = ev[1:, :, 0], ev[1:, :, 1:]
        self.n_all = None

    def risk_sums(self, B: np.ndarray):
        """Per model m (0 full, k fold k's training rows): S0, S1 per time; and S0 over all rows."""
        p, K, T = self.p, self.K, len(self.times)
        size = (K + 1) * T * (1 + p) + K * T + (K + 1)

        def stat(a, B=B):
            X, k, f, c = a[:, :p], a[:, p].astype(int), a[:, p + 2].astype(int), a[:, p + 3]
            eta = X @ B.T                                       # rows x models
            w = np.exp(np.clip(eta, -700, 700)) * c[:, None]
            train = np.zeros((K + 1, T, 1 + p))
            allk = np.zeros((K, T))
            for m in range(K + 1):
                wm = w[:, m] if m == 0 else w[:, m] * (f != m)
                np.add.at(train[m], k, np.column_stack([wm, X * wm[:, None]]))
                if m > 0:
                    np.add.at(allk[m - 1], k, w[:, m])
            n = np.array([c.sum()] + [c[f != m].sum() for m in range(1, K + 1)])
            return np.concatenate([train.ravel(), allk.ravel(), n])

        s = sum_pass(self.rows, size, stat)
        a = (K + 1) * T * (1 + p)
        train = s[:a].reshape(K + 1, T, 1 + p)
        allk = s[a:a + K * T].reshape(K, T)
        return train, allk, s[a + K * T:]

    def information(self, B: np.ndarray, H: np.ndarray) -> np.ndarray:
        """Per model: X' diag(w H(time)) X over its training rows (H per model and time index)."""
        p, K = self.p, self.K

        def stat(a, B=B, H=H):
            X, k, f, c = a[:, :p], a[:, p].astype(int), a[:, p + 2].astype(int), a[:, p + 3]
            w = np.exp(np.clip(X @ B.T, -700, 700)) * c[:, None]
            out = np.zeros((K + 1, p, p))
            for m in range(K + 1):
                wm = w[:, m] * H[m, k] * (1.0 if m == 0 else (f != m))
                out[m] = X.T @ (X * wm[:, None])
            return out.ravel()

        return sum_pass(self.rows, (K + 1) * p * p, stat).reshape(K + 1, p, p)


def _rev_cumsum(a: np.ndarray, axis: int) -> np.ndarray:
    return np.flip(np.cumsum(np.flip(a, axis), axis), axis)


def _model_terms(train, d, E, B):
    """Log partial likelihood, gradient, risk-set means and cumulative hazard for one model."""
    S0 = _rev_cumsum(train[:, 0], 0)
    S1 = _rev_cumsum(train[:, 1:], 0)
    ok = S0 > 0
    m = np.zeros_like(S1)
    m[ok] = S1[ok] / S0[ok][:, None]
    ll = float(E.sum(axis=0) @ B - np.sum(d[ok] * np.log(S0[ok])))
    grad = E.sum(axis=0) - (d[:, None] * m).sum(axis=0)
    haz = np.cumsum(np.where(ok, d / np.where(ok, S0, 1.0), 0.0))
    return ll, grad, m, haz, S0


def _cd(Hm: np.ndarray, g: np.ndarray, b0: np.ndarray, n: float, lam: float, alpha: float,
        v: np.ndarray, sweeps: int = 200, tol: float = 1e-10) -> np.ndarray:
    """Minimise -(g'(b-b0) - (b-b0)'Hm(b-b0)/2)/n + lam sum v(alpha|b| + (1-alpha) b^2/2).

    Sweeps visit the coefficients in use; others join when their gradient exceeds the penalty.
    """
    b, A = b0.copy(), Hm / n
    rest, size = g / n, np.diag(A)
    l1, l2 = lam * alpha * v, lam * (1 - alpha) * v
    live = (size > 0) & ((b != 0) | (v == 0))
    while True:
        for _ in range(sweeps):
            delta = 0.0
            for j in np.flatnonzero(live):
                z = rest[j] + size[j] * b[j]
                new = math.copysign(max(abs(z) - l1[j], 0.0), z) / (size[j] + l2[j])
                if new != b[j]:
                    rest = rest - A[j] * (new - b[j])
                    delta = max(delta, abs(new - b[j]))
                    b[j] = new
            if delta < tol:
                break
        joining = (size > 0) & ~live & (np.abs(rest) > l1 + tol)
        if not joining.any():
            return b
        live |= joining


def cox_path(data: CoxData, v: np.ndarray, alpha: float = 0.5, nlambda: int = 100, ratio: float = 1e-4,
             hessian_every: int = 4, start_iters: int = 6,
             max_steps: int = 25, tol: float = 1e-4):
    """Elastic-net path of the full model and the fold models; returns lambdas, betas and CV deviance.

    At each lambda all models take Newton steps until none moves by more than ``tol``
    in units of its own curvature.  The information matrix is renewed every
    ``hessian_every`` lambdas and whenever steps stop shrinking quickly.
    """
    p, K = data.p, data.K
    M = K + 1
    Bm = np.zeros((M, p))
    free = v == 0

    def terms(B):
        train, allk, n = data.risk_sums(B)
        out = []
        for m in range(M):
            d = data.d_all if m == 0 else data.d_all - data.d_fold[m - 1]
            E = data.e_all if m == 0 else data.e_all - data.e_fold[m - 1]
            out.append(_model_terms(train[m], d, E, B[m]))
        return out, allk, n

    def info(B, tl):
        H = np.array([t[3] for t in tl])
        X = data.information(B, H)
        out = []
        for m in range(M):
            d = data.d_all if m == 0 else data.d_all - data.d_fold[m - 1]
            mm = tl[m][2]
            out.append(X[m] - (mm * d[:, None]).T @ mm)
        return out

    # unpenalised fit of the knowledge columns, all models together
    for _ in range(start_iters):
        tl, _, n = terms(Bm)
        Hs = info(Bm, tl)
        for m in range(M):
            if free.any():
                idx = np.flatnonzero(free)
                step = np.linalg.lstsq(Hs[m][np.ix_(idx, idx)], tl[m][1][idx], rcond=None)[0]
                Bm[m, idx] += step
    tl, _, n = terms(Bm)
    g0 = tl[0][1]
    pen = ~free
    lmax = float(np.max(np.abs(g0[pen]) / (n[0] * alpha * v[pen]))) if pen.any() else 1.0
    lams = lmax * np.exp(np.linspace(0, math.log(ratio), nlambda))
    path = np.zeros((nlambda, M, p))
    dev = np.zeros((nlambda, K))

    def record(i, tl, allk, n):
        # cross-validated partial likelihood per fold: full-data minus training log likelihood
        for k in range(1, M):
            S0 = _rev_cumsum(allk[k - 1], 0)
            ok = S0 > 0
            ll_full = float(data.e_all.sum(axis=0) @ path[i, k] - np.sum(data.d_all[ok] * np.log(S0[ok])))
            dev[i, k - 1] = -2 * (ll_full - tl[k][0]) / max(n[0] - n[k], 1.0)

    Hs = None
    for i, lam in enumerate(lams):
        stale, last = i % hessian_every == 0, math.inf
        for step in range(max_steps):
            tl, allk, n = terms(Bm)
            if i > 0 and step == 0:
                record(i - 1, tl, allk, n)
            if stale:
                Hs = info(Bm, tl)
            new = np.array([_cd(Hs[m], tl[m][1], Bm[m], n[m], lam, alpha, v) for m in range(M)])
            scale = np.sqrt([np.maximum(np.diag(Hs[m]), 0) / n[m] for m in range(M)])
            moved = float(np.max(np.abs(new - Bm) * scale))
            Bm = new
            if moved < tol:
                break
            stale, last = moved > 0.3 * last, moved
        else:
            warnings.warn(f"Cox path: lambda {lam:.3g} stopped after {max_steps} steps", stacklevel=2)
        path[i] = Bm
    tl, allk, n = terms(Bm)
    record(nlambda - 1, tl, allk, n)
    return lams, path, dev
