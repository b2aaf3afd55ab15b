"""Bayesian quantile regression by consensus Monte Carlo over bounded shards of rows.

Each shard (a seeded hash bucket of at most ``shard_rows`` rows on average)
runs its own Gibbs sampler for the asymmetric-Laplace likelihood written as a
normal-exponential mixture (Kozumi and Kobayashi 2011), with the prior
raised to the power 1/S so the S shard posteriors multiply to the full one.
The shard draws are combined draw by draw with precision weights (Scott et
al. 2016): theta_t = (sum_s W_s)^-1 sum_s W_s theta_st, W_s the inverse
covariance of shard s's draws.  The combination is a Spark aggregation by
draw index; only draws x terms numbers reach the driver.  Consensus is exact
for Gaussian shard posteriors and approximate otherwise, notably for rare
category levels that few shards see.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import col


def gibbs_shard(X: np.ndarray, y: np.ndarray, tau: float, draws: int, burn: int, prior_var: float,
                seed: int) -> np.ndarray:
    """Draws of the coefficients for one shard (rows x p design with intercept).

    Row-sized products use ``einsum`` loops rather than threaded BLAS, so the
    concurrent tasks of an executor do not oversubscribe its cores.
    """
    rng = np.random.default_rng(seed)
    n, p = X.shape
    theta = (1 - 2 * tau) / (tau * (1 - tau))
    psi2 = 2 / (tau * (1 - tau))
    V0inv = np.eye(p) / prior_var
    beta = np.linalg.solve(np.einsum("ij,ik->jk", X, X) + np.eye(p) * 1e-8, np.einsum("ij,i->j", X, y))
    sigma = max(float(np.mean(np.abs(y - np.einsum("ij,j->i", X, beta)))), 1e-6)
    z = np.full(n, sigma)
    n0, s0 = 0.02, 0.02
    out = np.empty((draws, p))
    for it in range(burn + draws):
        w = 1.0 / (psi2 * sigma * z)
        prec = np.einsum("ij,ik->jk", X * w[:, None], X) + V0inv
        L = np.linalg.cholesky(prec)
        rhs = np.einsum("ij,i->j", X, w * (y - theta * z))
        mean = np.linalg.solve(L.T, np.linalg.solve(L, rhs))
        beta = mean + np.linalg.solve(L.T, rng.standard_normal(p))
        r = y - np.einsum("ij,j->i", X, beta)
        delta2 = r * r / (psi2 * sigma)
        gamma2 = theta * theta / (psi2 * sigma) + 2 / sigma
        mu = np.sqrt(gamma2 / np.maximum(delta2, 1e-12))
        z = 1.0 / rng.wald(mu, gamma2)
        resid = r - theta * z
        shape = n0 / 2 + 1.5 * n
        scale = s0 / 2 + float(np.sum(resid * resid / (2 * psi2 * z)) + np.sum(z))
        sigma = scale / rng.gamma(shape)
        if it >= burn:
            out[it - burn] = beta
    return out


def consensus_draws(df: DataFrame, names: list[str], response: str, shard: F.Column, n_shards: int,
                    tau: float = 0.5, draws: int = 2000, burn: int = 500, prior_var: float = 1e4,
                    seed: int = 123) -> np.ndarray:
    """Consensus draws (draws x p) of the coefficients of ``response`` on [1, names]."""
    p = len(names) + 1

    def run(pdf):
        s = int(pdf["_shard"].iloc[0])
        X = np.column_stack([np.ones(len(pdf))] + [pdf[f"_x{i}"].to_numpy(dtype=float) for i in range(len(names))])
        y = pdf["_y"].to_numpy(dtype=float)
        if len(pdf) <= p:
            return pd.DataFrame({"t": [], "j": [], "v": []}).astype({"t": "int32", "j": "int32", "v": float})
        D = gibbs_shard(X, y, tau, draws, burn, prior_var * n_shards, seed * 1000 + s)
        Dc = D - D.mean(axis=0)
        W = np.linalg.inv(np.einsum("ti,tj->ij", Dc, Dc) / (draws - 1) + 1e-12 * np.eye(p))
        WD = np.einsum("ti,ij->tj", D, W)              # W symmetric: rows are W theta_t
        t = np.repeat(np.arange(draws, dtype=np.int32), p)
        j = np.tile(np.arange(p, dtype=np.int32), draws)
        # the weight matrix itself rides along as draw index -1, entry j*p + k
        tw = np.full(p * p, -1, dtype=np.int32)
        jw = np.arange(p * p, dtype=np.int32)
        return pd.DataFrame({"t": np.concatenate([t, tw]), "j": np.concatenate([j, jw]),
                             "v": np.concatenate([WD.ravel(), W.ravel()])})

    sel = df.select(shard.alias("_shard"), col(response).cast("double").alias("_y"),
                    *[col(n).cast("double").alias(f"_x{i}") for i, n in enumerate(names)])
    parts = sel.groupBy("_shard").applyInPandas(run, "t int, j int, v double")
    sums = parts.groupBy("t", "j").agg(F.sum("v").alias("v")).collect()
    Wsum = np.zeros(p * p)
    S = np.zeros((draws, p))
    for r in sums:
        if r["t"] < 0:
            Wsum[r["j"]] = r["v"]
        else:
            S[r["t"], r["j"]] = r["v"]
    Wt = Wsum.reshape(p, p)
    return np.linalg.solve(Wt, S.T).T


def summarise(draws: np.ndarray, names: list[str]) -> list[tuple]:
    """(term, mean, sd, median, 2.5%, 97.5%) per coefficient."""
    out = []
    for j, name in enumerate(names):
        d = draws[:, j]
        q = np.quantile(d, [0.5, 0.025, 0.975])
        out.append((name, float(d.mean()), float(d.std(ddof=1)), float(q[0]), float(q[1]), float(q[2])))
    return out


def shard_count(n: int, shard_rows: int) -> int:
    return max(1, math.ceil(n / shard_rows))
