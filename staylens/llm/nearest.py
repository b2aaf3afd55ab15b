"""Nearest vectors by cosine, found with cross-polytope hashing and several probes a table."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.common import saved

TABLES = 2
SAMPLE = 20_000
SAMPLE_QUERIES = 500
# Rows and queries of a bucket that one task compares at once, and rows that a bucket should hold.
BLOCK, BUCKET_ROWS = 5_000, 100_000


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of every row; the row length is a power of two."""
    rows, size = x.shape
    half = 1
    while half < size:
        x = x.reshape(rows, size // (2 * half), 2, half)
        x = np.concatenate([x[:, :, :1] + x[:, :, 1:], x[:, :, :1] - x[:, :, 1:]], 2)
        half *= 2
    return x.reshape(rows, size) / np.sqrt(size)


class CrossPolytope:
    """Hashes of unit vectors: the nearest signed axis after a pseudo-random rotation, ``parts`` of them a table."""

    def __init__(self, size: int, parts: int, tables: int = TABLES, seed: int = 11):
        self.size, self.parts, self.tables = size, parts, tables
        self.width = 1 << max(1, (size - 1).bit_length())
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, parts, 3, self.width))

    def _along_axes(self, unit: np.ndarray, table: int, part: int) -> np.ndarray:
        """How far each vector reaches along every signed axis: the first half are the positive ones."""
        turned = np.pad(unit, ((0, 0), (0, self.width - self.size)))
        for signs in self.signs[table, part]:
            turned = hadamard(turned * signs)
        return np.hstack([turned, -turned])

    def buckets(self, unit: np.ndarray, table: int) -> np.ndarray:
        """The bucket of each vector."""
        at = np.zeros(len(unit), np.int64)
        for part in range(self.parts):
            at = at * 2 * self.width + self._along_axes(unit, table, part).argmax(1)
        return at

    def probes(self, unit: np.ndarray, table: int, count: int) -> np.ndarray:
        """The ``count`` buckets likeliest to hold neighbours of each vector, best first."""
        at, reach = np.zeros((len(unit), 1), np.int64), np.zeros((len(unit), 1))
        for part in range(self.parts):
            # The best sums over all parts are made of the best sums over the first ones.
            along = self._along_axes(unit, table, part)
            reach = (reach[:, :, None] + along[:, None, :]).reshape(len(unit), -1)
            at = (at[:, :, None] * 2 * self.width + np.arange(2 * self.width)).reshape(len(unit), -1)
            best = np.argsort(-reach, axis=1, kind="stable")[:, :count]
            reach, at = np.take_along_axis(reach, best, 1), np.take_along_axis(at, best, 1)
        return at


def probes_needed(hashes: CrossPolytope, unit: np.ndarray, count: int, recall: float) -> int:
    """Probes a table with which sample queries find the share ``recall`` of their nearest sample vectors."""
    queries = unit[:SAMPLE_QUERIES]
    near = queries @ unit.T
    near[np.arange(len(queries)), np.arange(len(queries))] = -2
    near = np.argsort(-near, axis=1)[:, :min(count, len(unit) - 1)]
    limit = (2 * hashes.width) ** hashes.parts
    if not near.size:
        return limit
    # The first probe, over all tables, that meets each neighbour.
    met = np.full(near.shape, limit)
    for table in range(hashes.tables):
        order, home = hashes.probes(queries, table, min(limit, 4096)), hashes.buckets(unit, table)[near]
        for i, (probed, homes) in enumerate(zip(order, home, strict=True)):
            hit = probed[None, :] == homes[:, None]
            met[i] = np.where(hit.any(1), np.minimum(met[i], hit.argmax(1) + 1), met[i])
    return int(np.sort(met, axis=None)[ceil(recall * met.size) - 1])


def unit_rows(column: pd.Series) -> np.ndarray:
    """Vectors of equal length as rows of length 1, in double precision."""
    x = np.array(column.tolist(), float)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def cosines(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Cosine of a vector with each row of others; equal rows get equal values, wherever they stand."""
    return (one * others).sum(1) / np.sqrt((one * one).sum() * (others * others).sum(1))


def _best(count: int):
    def best(part: pd.DataFrame) -> pd.DataFrame:
        """The ``count`` nearest rows of a part to each of its queries, ties to smaller ids."""
        asked = part["asks"].to_numpy()
        rows, queries = part[~asked].sort_values("id"), part[asked]
        found = []
        if len(rows) and len(queries):
            x, y = (np.array(p["vector"].tolist(), float) for p in (rows, queries))
            ids = rows["id"].to_numpy()
            near = unit_rows(queries["vector"]) @ unit_rows(rows["vector"]).T
            near[queries["id"].to_numpy()[:, None] == ids[None, :]] = -2
            least = np.partition(near, -min(count, len(ids)), axis=1)[:, -min(count, len(ids))]
            for query, vector, row, limit in zip(queries["id"], y, near, least, strict=True):
                # The product only preselects; what may be among the nearest is measured again, pair by pair.
                close = np.flatnonzero((row >= limit - 1e-9) & (row > -2))
                score = cosines(vector, x[close])
                top = np.argsort(-score, kind="stable")[:count]
                found.append(pd.DataFrame({"query_id": query, "id": ids[close[top]], "score": score[top]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    return best


def _search(rows: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """The nearest ``rows`` in each bucket to the ``queries`` that probe it.

    Buckets are cut into blocks of at most about BLOCK rows and BLOCK queries, and each
    pair of blocks is one task's group, so a bucket of many copies is spread.
    """
    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    sizes = blocks(rows, "row_blocks").join(blocks(queries, "query_blocks"), "bucket")

    def spread(df: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("id", "bucket"), F.col(own)).cast("int").alias(own)
        met = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        return df.join(sizes, "bucket").select("bucket", "id", "vector", F.lit(asks).alias("asks"), mine, met)

    both = spread(rows, "row_blocks", "query_blocks", False).unionByName(
        spread(queries, "query_blocks", "row_blocks", True))
    return (both.groupBy("bucket", "row_blocks", "query_blocks")
            .applyInPandas(_best(count), "query_id long, id long, score double"))


def nearest_vectors(vectors: DataFrame, queries: Column, count: int = 5, recall: float = 0.95, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``count`` nearest other vectors of every row where ``queries`` holds: ``query_id``, ``rank``, id and ``score``.

    Nearness is the cosine in double precision, ties go to smaller ids.  Every vector lies in
    one bucket of each hash table.  Queries are few next to the rows, so recall comes from
    probing many buckets and not from many copies of the rows.  The number of probes is
    fitted on at most SAMPLE vectors, those of lowest hash, to reach ``recall`` there; the
    nearest of a sample are farther than those of all rows and so harder to find.  Queries
    that met fewer than ``count`` vectors are compared with all of them.

    Vectors that are null, zero or hold null or non-finite components take no part, nor do
    rows without an id or of another length than most of the sample.  Rows that repeat an id
    are one vector in several versions, and its nearest version counts.
    """
    v = F.col(vector_col)
    usable = (F.col(id_col).isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(v, lambda x: x != 0))
    rows = vectors.filter(usable).select(F.col(id_col).cast("long").alias("id"), v.cast("array<double>").alias("vector"),
                                         F.coalesce(queries, F.lit(False)).alias("asks"))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toPandas()["vector"]
    result = f"query_id long, rank int, {id_col} long, score double"
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], result)
    size = int(sample.map(len).mode()[0])
    rows = rows.filter(F.size("vector") == size)
    parts = max(1, ceil(log(max(rows.count() / BUCKET_ROWS, 1)) / log(4 * size)))
    hashes = CrossPolytope(size, parts)
    probes = probes_needed(hashes, unit_rows(sample[sample.map(len) == size]), count, recall)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                unit, asks = unit_rows(batch["vector"]), batch["asks"].to_numpy()
                names = [[(t, b) for b in hashes.buckets(unit, t)] for t in range(TABLES)]
                batch["buckets"] = [[b * TABLES + t for t, b in places] for places in zip(*names, strict=True)]
                batch["probes"] = None
                if asks.any():
                    probed = np.hstack([hashes.probes(unit[asks], t, probes) * TABLES + t for t in range(TABLES)])
                    batch.loc[asks, "probes"] = pd.Series(list(probed), index=batch.index[asks], dtype=object)
                yield batch

    indexed = saved(rows.mapInPandas(hashed, "id long, vector array<double>, asks boolean, buckets array<long>, "
                                             "probes array<long>"), "hashed-vectors")
    found = saved(_search(indexed.select("id", "vector", F.explode("buckets").alias("bucket")),
                          indexed.select("id", "vector", F.explode("probes").alias("bucket")), count), "near-vectors")
    enough = found.groupBy("query_id").agg(F.count_distinct("id").alias("n")).filter(F.col("n") >= count)
    short = indexed.filter("asks").join(enough, F.col("id") == F.col("query_id"), "left_anti")
    one = F.lit(0).alias("bucket")
    rest = _search(indexed.select("id", "vector", one), short.select("id", "vector", one), count)
    every = found.union(rest).groupBy("query_id", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (every.withColumn("rank", rank).filter(F.col("rank") <= count)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
