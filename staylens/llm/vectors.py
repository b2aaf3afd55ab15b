"""Near-duplicate vectors by rotated binary codes and multi-index Hamming tables."""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.common import saved
from staylens.llm.components import components

BITS = 64
SAMPLE = 20_000
BLOCK = 1_000
MISSED = 0.005


def fit_rotation(sample: np.ndarray, rounds: int = 50, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Centre and projection whose signs are balanced binary codes of unit vectors.

    Iterative quantisation: after a principal-component projection, turn by turn take
    the nearest corners of the cube and the rotation that brings the points closest to them.
    """
    centre = sample.mean(0)
    _, _, axes = np.linalg.svd(sample - centre, full_matrices=False)
    axes = axes[:BITS].T
    points = (sample - centre) @ axes
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(points @ turn >= 0, 1.0, -1.0).T @ points)
        turn = (u @ v).T
    return centre, axes @ turn


def table_masks(rows: int, bits: int, cosine: float, seed: int = 5) -> list[int]:
    """Which code bits each Hamming table compares.

    A table's width grows with the logarithm of the row count, so buckets stay small.
    There are as many tables as it takes for a pair at ``cosine`` to miss all of them
    once in 1 / ``MISSED`` times, when bits differ as often as random planes part the pair.
    """
    width = min(bits, max(4, ceil(log2(max(rows, 1) / BITS + 1))))
    equal = (1 - acos(cosine) / pi) ** width
    random = np.random.default_rng(seed)
    return [sum(1 << int(i) for i in random.permutation(bits)[:width])
            for _ in range(ceil(log(MISSED) / log(1 - equal)) if equal < 1 else 1)]


def _compare(vectors: np.ndarray, codes: np.ndarray, side: np.ndarray, copies: np.ndarray, earlier: np.ndarray,
             cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links in one part of a bucket: the copies each row is linked to, and the first row of its component.

    ``side`` is 0 where a block meets itself, else 1 and 2 for the rows of the two blocks.
    """
    counts, root = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
    near = vectors @ vectors.T >= cosine
    near = near & (side[:, None] < side[None, :]) if side[0] else np.triu(near, 1)
    i, j = near.nonzero()
    differ = codes[i] ^ codes[j]
    for mask in earlier:  # a pair counts in the first table that it shares
        new = (differ & mask) != 0
        i, j, differ = i[new], j[new], differ[new]
    np.add.at(counts, i, copies[j])
    np.add.at(counts, j, copies[i])
    while (root[i] != root[j]).any():
        least = np.minimum(root[i], root[j])
        np.minimum.at(root, i, least)
        np.minimum.at(root, j, least)
    return counts, root


def link_vectors(vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """Per vector ``n_links``, the ``component_id`` it belongs to, and ``kept`` for the component's smallest id.

    Vectors of one label are linked when their cosine, in double precision, is at least
    ``cosine``.  Codes are learned on at most ``SAMPLE`` vectors, the ones of lowest
    hash; every vector is indexed.  Vectors that agree in all bits of a Hamming table are
    compared by their original values.  Large buckets are split into blocks and compared
    block by block in separate tasks, which return sums and not pairs.  Equal vectors of
    a label are indexed once.  A null label, and a vector that is null, zero or has null
    or non-finite components, links with nothing.  A shorter vector counts as padded with
    zeros.  Ids must be unique and not null.
    """
    v = F.col(vector_col)
    usable = (F.col(label_col).isNotNull() & v.isNotNull()
              & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(v, lambda x: x != 0))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), v.alias("vector"),
                          F.coalesce(usable, F.lit(False)).alias("usable"))
    same = saved(rows.filter("usable").groupBy("label", "vector").agg(F.min("id").alias("id"),
                                                                      F.count("*").alias("copies")), "vectors")
    n, size = same.agg(F.count("*"), F.max(F.size("vector"))).first()
    everything = vectors.select(F.col(id_col))
    if not n:
        return everything.select(id_col, F.lit(0).cast("long").alias("n_links"), F.col(id_col).alias("component_id"),
                                 F.lit(True).alias("kept"))

    def unit(column: pd.Series) -> np.ndarray:
        x = np.zeros((len(column), size))
        for row, values in zip(x, column, strict=True):
            row[:len(values)] = values
        x /= np.abs(x).max(1, keepdims=True)
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    sample = same.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toPandas()
    centre, projection = fit_rotation(unit(sample["vector"]))
    masks = np.array(table_masks(n, projection.shape[1], cosine), np.uint64)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = np.uint64(1) << np.arange(projection.shape[1], dtype=np.uint64)
        for batch in batches:
            if len(batch):
                signs = (unit(batch["vector"]) - centre) @ projection >= 0
                batch["code"] = (signs * weights).sum(1, dtype=np.uint64).view(np.int64)
                yield batch

    coded = saved(same.mapInPandas(encode, same.schema.simpleString()[7:-1] + ",code:bigint"), "codes")
    tables = F.array(*[F.struct(F.lit(t).alias("table"), F.lit(int(m.view(np.int64))).alias("mask"))
                       for t, m in enumerate(masks)])
    placed = coded.select("*", F.inline(tables)).withColumn(
        "bucket", F.xxhash64("label", "table", F.col("code").bitwiseAND(F.col("mask"))))
    blocks = (placed.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
              .select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    spread = (placed.drop("mask").join(blocks, "bucket")
              .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("part", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")))
              .withColumn("side", F.when(F.col("block") == F.col("other"), 0)
                          .when(F.col("block") < F.col("other"), 1).otherwise(2)))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = int(np.searchsorted(batch["part"].to_numpy(), batch["part"].iloc[-1])) if len(batch) else 0
            rest = batch.iloc[last:]
            yield linked(batch.iloc[:last])
        if rest is not None:
            yield linked(rest)

    def linked(batch: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(batch):
            x, part = unit(batch["vector"]), batch["part"].to_numpy()
            codes, copies = batch["code"].to_numpy().view(np.uint64), batch["copies"].to_numpy()
            ids, side, table = batch["id"].to_numpy(), batch["side"].to_numpy(), batch["table"].to_numpy()
            edges = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True])
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if b - a > 1:
                    counts, root = _compare(x[a:b], codes[a:b], side[a:b], copies[a:b], masks[:table[a]], cosine)
                    hit = counts.nonzero()[0]
                    out.append(pd.DataFrame({"id": ids[a:b][hit], "n": counts[hit], "other": ids[a:b][root[hit]]}))
        return pd.concat(out) if out else pd.DataFrame({"id": [], "n": [], "other": []}).astype("int64")

    links = saved(spread.repartition("part").sortWithinPartitions("part")
                  .select("id", "copies", "code", "vector", "table", "part", "side")
                  .mapInPandas(compare, "id long, n long, other long"), "vector-links")
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    groups = components(links.select(F.col("id").alias("a"), F.col("other").alias("b")))
    found = same.join(counts, "id", "left").join(groups, "id", "left")
    found = found.select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "id").alias("component"))
    alone = rows.filter("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    every = rows.filter("usable").join(found, ["label", "vector"]).select("id", "n_links", "component").union(alone)
    return every.select(F.col("id").alias(id_col), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))
