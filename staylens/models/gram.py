"""The Gram pass: Z'WZ per group in one scan, with Z = [1, X, y].

Each partition accumulates its partial cross-products with NumPy on Arrow
batches and emits the upper triangle in long form; Spark sums the partials
by (group, entry).  One scan serves every candidate model, lambda and fold,
since a fold's training Gram is the total minus its own.  State is
groups x q^2 doubles, independent of the row count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest Gram size (entries per group) accepted, about 100 MB per group.
MAX_ENTRIES = 12_500_000


def _partial_gram(q: int, weighted: bool):
    iu = np.triu_indices(q)

    def run(batches):
        acc: dict[int, np.ndarray] = {}
        for b in batches:
            if b.num_rows == 0:
                continue
            g = b.column(0).to_numpy(zero_copy_only=False)
            off = 2 if weighted else 1
            w = b.column(1).to_numpy(zero_copy_only=False).astype(float) if weighted else None
            z = np.empty((b.num_rows, q))
            z[:, 0] = 1.0
            for j in range(q - 1):
                z[:, j + 1] = b.column(off + j).to_numpy(zero_copy_only=False)
            for key in np.unique(g):
                m = g == key
                zk = z[m]
                part = (zk * w[m][:, None]).T @ zk if weighted else zk.T @ zk
                acc[int(key)] = acc.get(int(key), 0) + part
        for key, mat in acc.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(iu[0]), key, dtype=np.int32)),
                 pa.array(np.arange(len(iu[0]), dtype=np.int32)),
                 pa.array(mat[iu])], names=["g", "e", "v"])
    return run


def gram_pass(df: DataFrame, columns: list[Column], group: Column | None = None,
              weight: Column | None = None) -> dict[int, np.ndarray]:
    """Return {group: Z'WZ} with Z = [1, columns...] (the last column is usually the response).

    Rows must be complete (no nulls in ``columns``).
    """
    q = len(columns) + 1
    if q * q > MAX_ENTRIES:
        raise MemoryError(f"Gram of {q} columns exceeds the memory budget")
    g = (group if group is not None else F.lit(0)).cast("int").alias("_g")
    sel = [g] + ([weight.cast("double").alias("_w")] if weight is not None else []) + \
          [c.cast("double").alias(f"_z{i}") for i, c in enumerate(columns)]
    parts = df.select(*sel).mapInArrow(_partial_gram(q, weight is not None), "g int, e int, v double")
    sums = parts.groupBy("g", "e").agg(F.sum("v").alias("v")).collect()
    iu = np.triu_indices(q)
    out: dict[int, np.ndarray] = {}
    for r in sums:
        m = out.setdefault(r["g"], np.zeros((q, q)))
        m[iu[0][r["e"]], iu[1][r["e"]]] = r["v"]
    for k, m in out.items():
        out[k] = m + np.triu(m, 1).T
    return out
