"""Pairwise-complete moments of many columns in one scan (for correlations with missing values)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import col

_KINDS = ("n", "sx", "sxx", "sxy")


def _partial(p: int):
    def run(batches):
        acc = {k: np.zeros((p, p)) for k in _KINDS}
        for b in batches:
            if b.num_rows == 0:
                continue
            X = np.column_stack([b.column(j).to_numpy(zero_copy_only=False).astype(float) for j in range(p)])
            M = (~np.isnan(X)).astype(float)
            X0 = np.where(M > 0, X, 0.0)
            acc["n"] += M.T @ M
            acc["sx"] += X0.T @ M          # [i, j] = sum of x_i over rows where both i and j present
            acc["sxx"] += (X0 * X0).T @ M
            acc["sxy"] += X0.T @ X0
        for kind, mat in acc.items():
            ii, jj = np.indices((p, p))
            yield pa.RecordBatch.from_arrays([pa.array([kind] * (p * p)), pa.array(ii.ravel().astype(np.int32)),
                                              pa.array(jj.ravel().astype(np.int32)), pa.array(mat.ravel())],
                                             names=["k", "i", "j", "v"])
    return run


def pairwise_moments(df: DataFrame, names: list[str]) -> dict[str, np.ndarray]:
    """Per pair (i, j): complete-row count and sums needed for Pearson correlation."""
    p = len(names)
    sel = df.select(*[F.coalesce(col(n).cast("double"), F.lit(float("nan"))).alias(f"_x{i}")
                      for i, n in enumerate(names)])
    parts = sel.mapInArrow(_partial(p), "k string, i int, j int, v double")
    out = {k: np.zeros((p, p)) for k in _KINDS}
    for r in parts.groupBy("k", "i", "j").agg(F.sum("v").alias("v")).collect():
        out[r["k"]][r["i"], r["j"]] = r["v"]
    return out


def pairwise_correlation(m: dict[str, np.ndarray]) -> np.ndarray:
    """Pearson correlation per pair on pairwise-complete rows; NaN when a side is constant."""
    n, sx, sxx, sxy = m["n"], m["sx"], m["sxx"], m["sxy"]
    sy, syy = sx.T, sxx.T
    with np.errstate(all="ignore"):
        cov = n * sxy - sx * sy
        vx = n * sxx - sx * sx
        vy = n * syy - sy * sy
        r = cov / np.sqrt(vx * vy)
    r[(vx <= 1e-9 * np.maximum(n * sxx, 1)) | (vy <= 1e-9 * np.maximum(n * syy, 1))] = np.nan
    return r
