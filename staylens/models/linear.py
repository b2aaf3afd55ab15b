"""Least squares and stepwise selection from one Gram pass.

Columns are mean-shifted before the pass (means come with the design), which
keeps the cross-products well conditioned; estimates are shifted back.  A
column that is a linear combination of earlier ones is aliased: it gets null
results, and earlier (knowledge) columns win because pivoting follows design
order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from staylens.functions.stats import t_two_sided
from staylens.models.gram import gram_pass
from staylens.operators.design import INTERCEPT, Design
from staylens.session import col

ALIAS_TOL = 1e-10


def independent_columns(G: np.ndarray, cols: list[int], tol: float = ALIAS_TOL) -> list[int]:
    """Columns of ``cols`` (in order) not in the span of earlier kept ones, judged on the Gram."""
    kept: list[int] = []
    for j in cols:
        d = G[j, j]
        if d <= 0:
            continue
        if kept:
            S = np.array(kept)
            sol = np.linalg.solve(G[np.ix_(S, S)], G[S, j])
            r = d - G[j, S] @ sol
        else:
            r = d
        if r > tol * d:
            kept.append(j)
    return kept


@dataclass
class LeastSquares:
    """A least-squares fit in shifted coordinates, with helpers to report it."""

    names: list[str]
    beta: np.ndarray        # intercept first, NaN for aliased, original coordinates
    cov: np.ndarray         # covariance of non-aliased estimates (original coordinates)
    active: list[int]
    rss: float
    n: float
    sigma2: float

    @property
    def rank(self) -> int:
        return len(self.active)

    def table(self) -> list[tuple]:
        rows = []
        pos = {j: k for k, j in enumerate(self.active)}
        df = self.n - self.rank
        for j, name in enumerate(self.names):
            if j not in pos:
                rows.append((name, None, None, None, None))
                continue
            est = float(self.beta[j])
            se = math.sqrt(max(self.cov[pos[j], pos[j]], 0.0))
            t = est / se if se > 0 else None
            rows.append((name, est, se, t, t_two_sided(float(t), float(df)) if t is not None else None))
        return rows


def solve_gram(G: np.ndarray, shifts: np.ndarray, y_shift: float, cols: list[int] | None = None,
               tol: float = ALIAS_TOL) -> tuple[np.ndarray, np.ndarray, list[int], float]:
    """Least squares on Gram ``G`` of [1, X(shifted), y(shifted)], restricted to ``cols``.

    Returns (beta in original coordinates with NaN for aliased/unused, covariance
    of the active estimates scaled by 1 (multiply by sigma^2), active, RSS).
    """
    q = G.shape[0]
    p = q - 1                       # intercept + design columns
    cols = list(range(p)) if cols is None else cols
    active = independent_columns(G, cols, tol)
    A = np.array(active)
    XtX = G[np.ix_(A, A)]
    Xty = G[A, q - 1]
    inv = np.linalg.inv(XtX)
    b = inv @ Xty
    rss = float(G[q - 1, q - 1] - Xty @ b)
    rss = max(rss, 0.0)
    beta = np.full(p, np.nan)
    beta[A] = b
    # back to original coordinates: x_j = x'_j + s_j, y = y' + s_y
    T = np.eye(len(A))
    if 0 in active:
        i0 = active.index(0)
        for k, j in enumerate(active):
            if j != 0:
                T[i0, k] = -shifts[j]
        beta[0] = b[i0] + y_shift - sum(b[k] * shifts[j] for k, j in enumerate(active) if j != 0)
    cov = T @ inv @ T.T
    return beta, cov, active, rss


def gram_for(df: DataFrame, design: Design, response: str, group=None, weight=None) -> dict[int, np.ndarray]:
    """Gram pass over [1, shifted design columns, shifted response]."""
    ymean = design.means.get("__y__", 0.0)
    cols = design.columns(shifted=True) + [col(response).cast("double") - ymean]
    return gram_pass(df, cols, group, weight)


def shifts_of(design: Design) -> np.ndarray:
    """Shift of each Gram column (intercept first) used by :func:`gram_for`."""
    return np.array([0.0] + [design.means.get(t.variable, 0.0) if t.level is None else 0.0
                             for t in design.terms])


def with_response_mean(df: DataFrame, design: Design, response: str) -> Design:
    """Record the response mean in the design so the Gram pass can shift it."""
    from pyspark.sql import functions as F
    m = df.agg(F.avg(col(response).cast("double"))).first()[0]
    design.means["__y__"] = float(m or 0.0)
    return design


def ols_from_gram(G: np.ndarray, design: Design, cols: list[int] | None = None) -> LeastSquares:
    """Fit least squares from a Gram matrix produced by :func:`gram_for`."""
    beta, cov, active, rss = solve_gram(G, shifts_of(design), design.means.get("__y__", 0.0), cols)
    n = G[0, 0]
    sigma2 = rss / (n - len(active)) if n > len(active) else float("nan")
    return LeastSquares([INTERCEPT] + design.names, beta, cov * sigma2, active, rss, n, sigma2)


def ols_fit(df: DataFrame, design: Design, response: str) -> LeastSquares:
    """Least squares of ``response`` on the design over complete rows of ``df`` (one scan)."""
    design = with_response_mean(df, design, response)
    G = gram_for(df, design, response)[0]
    return ols_from_gram(G, design)


def aic_gaussian(rss: float, n: float, rank: int) -> float:
    """AIC of a Gaussian linear model: n ln(RSS/n) + n + n ln(2 pi) + 2 (rank + 1)."""
    return n * math.log(rss / n) + n + n * math.log(2 * math.pi) + 2 * (rank + 1)


def sweep(A: np.ndarray, k: int, enter: bool) -> None:
    """Let column ``k`` enter or leave the model held in the swept Gram matrix ``A``, in place."""
    pivot, c = A[k, k], A[:, k].copy()
    A -= np.outer(c, c / pivot)
    A[k, :] = A[:, k] = c / pivot if enter else -c / pivot
    A[k, k] = -1 / pivot


def swap_columns(A: np.ndarray, cols: list[int], enter: bool, least: np.ndarray) -> int:
    """Move ``cols`` into or out of the model of ``A``; returns how many moved, as dependent ones stay out."""
    moved = 0
    for k in cols:
        if A[k, k] > least[k] if enter else A[k, k] < 0:
            sweep(A, k, enter)
            moved += 1
    return moved


def stepwise_aic(G: np.ndarray, design: Design) -> list[tuple]:
    """Bidirectional stepwise search over whole data variables by AIC, from the knowledge model.

    Every candidate model comes from the same Gram matrix, swept by the columns of the
    current model: the rows of one variable and the response tell what moving it would do.
    Returns step rows (step, action, variable, df, rss, resid_df, aic); the knowledge
    variables are never dropped.
    """
    n, y = G[0, 0], len(G) - 1
    least = ALIAS_TOL * np.diag(G)
    cols_of = {v: [j + 1 for j in design.term_index(v)] for v in design.variables("data")}
    A = G.astype(float).copy()
    rank = swap_columns(A, [0] + [j + 1 for j, t in enumerate(design.terms) if t.role == "knowledge"], True, least)
    chosen: set[str] = set()
    aic = aic_gaussian(A[y, y], n, rank)
    rows = [(0, None, None, None, float(A[y, y]), int(n - rank), float(aic))]
    while True:
        best = None
        for v, cols in cols_of.items():
            part = np.array([*cols, y])
            trial, enter = A[np.ix_(part, part)], v not in chosen
            moved = swap_columns(trial, range(len(cols)), enter, least[part])
            a = aic_gaussian(max(trial[-1, -1], 1e-300), n, rank + moved if enter else rank - moved)
            if best is None or a < best[0] - 1e-9:
                best = (a, v, enter)
        if best is None or best[0] >= aic - 1e-9:
            return rows
        aic, v, enter = best
        moved = swap_columns(A, cols_of[v], enter, least)
        rank += moved if enter else -moved
        chosen ^= {v}
        rows.append((len(rows), "add" if enter else "drop", v, len(cols_of[v]), float(A[y, y]), int(n - rank), float(aic)))
