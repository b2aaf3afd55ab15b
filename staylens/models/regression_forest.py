"""Regression forest whose trees are split on counts of binned features.

Each feature is cut at a few places of its distribution, so a row is a handful of small
numbers, several of which share one byte.  The rows and the sums of the response per node and
byte value give every candidate split of a level at once.  Tasks hold a block of trees and a
slice of these packed rows.  When one slice holds all rows a task grows its trees to the end;
otherwise the sums of the slices are added after every level.

How often a tree draws a row is a hash of the row's key and the tree, as in the survival forest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.models.survival_forest import drawn, mixed
from staylens.operators.screening import prefix_counts
from staylens.session import col, run_folder

# Packed rows in one record and, about, in one task; tasks that share the trees of a small table.
PACKED_ROWS = 250_000
TASK_ROWS = 2_000_000
TASKS = 24
NODES = "tree int, node int, depth int, var int, cut double, prediction double, pick int"


class Cuts:
    """The candidate splits of all features, ``x <= cut``, and the packing of rows into bytes."""

    def __init__(self, places: list[list[float]]):
        self.places = [np.array(p, float) for p in places]
        self.var = np.repeat(np.arange(len(places)), [len(p) for p in places])
        self.cut = np.concatenate([*self.places, np.empty(0)])
        self.byte, self.unit, used, size = [], [], 0, 1
        for p in places:
            if size * (len(p) + 1) > 256:
                used, size = used + 1, 1
            self.byte.append(used)
            self.unit.append(size)
            size *= len(p) + 1
        self.bytes = used + 1
        self.owner = np.array(self.byte)[self.var]
        # Per split and value of its byte: whether the row goes right.
        place = np.concatenate([np.arange(len(p)) for p in places] or [[]])
        bins = np.array([len(p) + 1 for p in places])[self.var]
        self.right = np.arange(256) // np.array(self.unit)[self.var][:, None] % bins[:, None] > place[:, None]

    def packed(self, columns: Iterable[np.ndarray]) -> np.ndarray:
        """A row of bytes per byte position, from the values of each feature."""
        first, *others = columns
        out = np.zeros((self.bytes, len(first)), np.uint8)
        for x, places, byte, unit in zip([first, *others], self.places, self.byte, self.unit, strict=True):
            out[byte] += (np.searchsorted(places, x) * unit).astype(np.uint8)
        return out


@dataclass
class Growth:
    """How trees grow; nodes of a level are numbered from the left, with gaps where a branch has ended."""

    cuts: Cuts
    node_size: int
    depth: int
    tries: int

    def grown(self, tree: int, x: np.ndarray, y: np.ndarray, draw: np.ndarray) -> Iterator[pd.DataFrame]:
        """All nodes of a tree, level by level."""
        found: list[np.ndarray] = []
        for level in range(self.depth):
            state = self._start(tree, x, y, draw) if level == 0 else self._below(*state, found[-1])
            nodes = self.split(tree, level, self.sums(*state, level))
            found.append(_picks(nodes, level))
            yield nodes
            if (found[-1] < 0).all():
                return

    def level_sums(self, tree: int, x: np.ndarray, y: np.ndarray, draw: np.ndarray, found: list[np.ndarray]) -> np.ndarray:
        """The sums of the level below those whose splits are ``found``."""
        state = self._start(tree, x, y, draw)
        for picks in found:
            state = self._below(*state, picks)
        return self.sums(*state, len(found))

    def _start(self, tree: int, x: np.ndarray, y: np.ndarray, draw: np.ndarray) -> tuple[np.ndarray, ...]:
        weight = drawn(draw, tree)
        rows = np.flatnonzero(weight)
        weight = weight[rows].astype(float)
        return x[:, rows], weight, weight * y[rows], np.zeros(len(rows), np.int64)

    def _below(self, x: np.ndarray, weight: np.ndarray, total: np.ndarray, at: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, ...]:
        """The rows of the nodes that split, each at its child."""
        if (picks < 0).any():
            on = np.flatnonzero(picks[at] >= 0)
            x, weight, total, at = x[:, on], weight[on], total[on], at[on]
        value = x.ravel()[self.cuts.owner[picks][at] * len(at) + np.arange(len(at))]
        return x, weight, total, 2 * at + self.cuts.right[picks].ravel()[256 * at + value]

    def sums(self, x: np.ndarray, weight: np.ndarray, total: np.ndarray, at: np.ndarray, level: int) -> np.ndarray:
        """Per node: rows and response left of each candidate split, and last those of the whole node."""
        nodes, cuts = 2 ** level, self.cuts
        out, cell = np.empty((2, nodes, len(cuts.var) + 1)), 256 * at
        for byte, values in enumerate(x):
            here, left = cuts.owner == byte, ~cuts.right[cuts.owner == byte].T
            place = cell + values
            for i, amount in enumerate((weight, total)):
                held = np.bincount(place, amount, 256 * nodes).reshape(nodes, 256)
                out[i, :, :-1][:, here] = held @ left.astype(float)
                if byte == 0:
                    out[i, :, -1] = held.sum(1)
        return out

    def split(self, tree: int, level: int, sums: np.ndarray) -> pd.DataFrame:
        """The nodes of a level with the split that lowers the squared error most; below the last level, its leaves too."""
        (count, total), cuts = sums[:, :, -1], self.cuts
        n, s = sums[:, :, :-1]
        others, rest = count[:, None] - n, total[:, None] - s
        whole = total ** 2 / np.maximum(count, 1)
        gain = s ** 2 / np.maximum(n, 1) + rest ** 2 / np.maximum(others, 1) - whole[:, None]
        fits = (n >= self.node_size) & (others >= self.node_size) & (gain > 1e-9 * np.maximum(whole, 1)[:, None])
        if self.tries < len(cuts.places):
            ids = mixed((np.uint64(tree + 1) << np.uint64(32)) + np.arange(2 ** level, 2 ** (level + 1), dtype=np.uint64))
            order = np.argsort(mixed(ids[:, None] + np.arange(1, len(cuts.places) + 1, dtype=np.uint64)), axis=1)
            tried = np.zeros(order.shape, bool)
            np.put_along_axis(tried, order[:, :self.tries], True, axis=1)
            fits &= tried[:, cuts.var]
        gain = np.c_[np.where(fits, gain, 0), np.zeros(len(count))]
        best = gain.argmax(1)
        picks = np.where(gain[np.arange(len(best)), best] > 0, best, -1)
        levels = [self._table(tree, level, count, total, picks)]
        if level + 1 == self.depth:
            at = np.arange(len(best)), np.minimum(best, max(len(cuts.var) - 1, 0))
            pairs = [np.where(picks[:, None] >= 0, np.stack([a[at], b[at]], 1), 0).ravel() if len(cuts.var) else np.zeros(2 * len(best))
                     for a, b in ((n, others), (s, rest))]
            levels.append(self._table(tree, level + 1, *pairs, np.full(2 * len(best), -1)))
        return pd.concat(levels)

    def _table(self, tree: int, level: int, count: np.ndarray, total: np.ndarray, picks: np.ndarray) -> pd.DataFrame:
        held = np.flatnonzero(count)
        picks = picks[held]
        return pd.DataFrame({"tree": tree, "node": 2 ** level + held, "depth": level, "var": np.r_[self.cuts.var, -1][picks],
                             "cut": np.r_[self.cuts.cut, 0.0][picks], "prediction": total[held] / count[held], "pick": picks})


def _picks(nodes: pd.DataFrame, level: int) -> np.ndarray:
    """The split of each node of a level, -1 for leaves and gaps."""
    out, nodes = np.full(2 ** level, -1), nodes[nodes["depth"] == level]
    out[nodes["node"].to_numpy() - 2 ** level] = nodes["pick"]
    return out


@dataclass
class RegressionForest:
    """A saved forest: ``nodes`` numbers the root of a tree 1 and the children of node i 2i and 2i + 1; leaves have var -1."""

    nodes: DataFrame
    features: list[str]
    trees: int
    path: str

    def prediction(self) -> Column:
        """Mean over all trees of the response in a row's leaf."""
        table = self.nodes.select("tree", "node", "depth", "var", "cut", "prediction").toPandas()  # at most 2 ** depth leaves a tree
        depth = int(table["depth"].max())
        shape = (self.trees, 2 ** (depth + 1))
        var, cut, value = np.zeros(shape, np.int32), np.full(shape, np.inf), np.zeros(shape)
        at = table["tree"].to_numpy(), table["node"].to_numpy()
        inner = table["var"].to_numpy() >= 0
        var[at], cut[at], value[at] = np.maximum(table["var"], 0), np.where(inner, table["cut"], np.inf), table["prediction"]
        early = table[~inner & (table["depth"] < depth)]  # rows of an early leaf keep to the left
        value[early["tree"], early["node"] * 2 ** (depth - early["depth"])] = early["prediction"]
        value = value[:, 2 ** depth:]

        @F.pandas_udf("double")
        def predict(features: pd.DataFrame) -> pd.Series:
            x = features.to_numpy(float)
            flat, start, sums = x.ravel(), np.arange(len(x)) * x.shape[1], np.zeros(len(x))
            for v, c, leaves in zip(var, cut, value, strict=True):
                node = np.ones(len(x), np.int64)
                for _ in range(depth):
                    node = 2 * node + (flat[start + v[node]] > c[node])
                sums += leaves[node - 2 ** depth]
            return pd.Series(sums / len(var))

        return predict(F.struct(*[col(f).cast("double").alias(f"x{i}") for i, f in enumerate(self.features)]))


def load_regression_forest(spark: SparkSession, path: str, features: list[str]) -> RegressionForest:
    """A forest that ``grow_regression_forest`` saved at ``path``."""
    nodes = spark.read.parquet(f"{path}/nodes")
    return RegressionForest(nodes, features, nodes.agg(F.max("tree")).first()[0] + 1, path)


def feature_cuts(rows: DataFrame, features: list[str], points: int) -> Cuts:
    """At most ``points`` cuts per feature: after every value if there are few, else at even shares of the rows.

    A value that holds more than its share of the rows counts as one share, so that rare values are told apart too.
    """
    def counted(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for batch in batches:
            for i, f in enumerate(features):
                value, n = np.unique(batch[f].to_numpy(), return_counts=True)
                yield pd.DataFrame({"var": i, "value": value, "n": n})

    counts = (rows.select(*features).mapInPandas(counted, "var int, value double, n long")
              .groupBy("var", "value").agg(F.sum("n").alias("n")).persist())
    sizes = counts.groupBy("var").agg(F.count("*").alias("values"), F.sum("n").alias("rows"), F.max("value").alias("top"))
    shares = counts.join(F.broadcast(sizes), "var").withColumn("share", F.least("n", F.ceil(F.col("rows") / (points + 1))))
    placed = prefix_counts(shares, ["var"], "value", "share")
    before, after = (F.floor(c * (points + 1) / F.col("_total")) for c in (F.col("_before"), F.col("_before") + F.col("share")))
    chosen = placed.filter((F.col("value") < F.col("top")) & ((F.col("values") <= points + 1) | (after > before)))
    places: list[list[float]] = [[] for _ in features]
    for r in chosen.select("var", "value").orderBy("var", "value").collect():  # at most ``points`` values a feature
        places[r["var"]].append(r["value"])
    counts.unpersist()
    return Cuts(places)


def grow_regression_forest(train: DataFrame, features: list[str], key: str, response: str, trees: int = 1000, node_size: int = 3,
                           points: int = 5, depth: int = 8, tries: int | None = None, seed: int = 0,
                           task_rows: int = TASK_ROWS) -> RegressionForest:
    """Grow a forest on ``train`` (no nulls in the used columns) and save it in the shared folder.

    Each tree draws a bootstrap sample.  A node tries ``tries`` features, all by default, each at
    up to ``points`` cuts, and takes the split that lowers the squared error most and leaves
    ``node_size`` rows on either side.
    """
    spark, path = train.sparkSession, run_folder(train.sparkSession, "regression_forest")
    names = [f"x{i}" for i in range(len(features))]
    train.select(F.xxhash64(F.lit(seed), col(key)).alias("draw"), col(response).cast("double").alias("y"),
                 *[col(f).cast("double").alias(n) for f, n in zip(features, names, strict=True)]).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    cuts = feature_cuts(rows, names, points)
    growth = Growth(cuts, node_size, depth, tries or len(features))
    slices = max(1, ceil(rows.count() / task_rows))
    blocks = min(trees, ceil(TASKS / slices))

    def pack(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append((cuts.packed(batch[n].to_numpy() for n in names), batch["y"].to_numpy(), batch["draw"].to_numpy()))
            size += len(batch)
            if size >= min(PACKED_ROWS, task_rows):
                yield record(held)
                held, size = [], 0
        if size:
            yield record(held)

    def record(held: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        x, y, draw = (np.concatenate(part, axis=-1) for part in zip(*held, strict=True))
        return pd.DataFrame({"slice": [int(draw[0] % slices)], "x": [x.tobytes()], "y": [y.tobytes()], "draw": [draw.tobytes()]})

    rows.mapInPandas(pack, "slice int, x binary, y binary, draw binary").write.parquet(f"{path}/packed")
    packed = spark.read.parquet(f"{path}/packed").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    packed = packed.repartitionById(slices * blocks, F.col("slice") * blocks + F.col("block"))

    def tasks(batches: Iterable[pd.DataFrame]) -> Iterable[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Each tree of a task with the task's rows."""
        held = [batch for batch in batches if len(batch)]
        for (_, block), part in pd.concat(held).groupby(["slice", "block"]) if held else ():
            x = np.concatenate([np.frombuffer(b, np.uint8).reshape(cuts.bytes, -1) for b in part["x"]], axis=1)
            y, draw = (np.concatenate([np.frombuffer(b, kind) for b in part[c]]) for c, kind in (("y", float), ("draw", np.uint64)))
            for tree in range(block, trees, blocks):
                yield tree, x, y, draw

    if slices == 1:
        def grow(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
            for task in tasks(batches):
                yield from growth.grown(*task)

        packed.mapInPandas(grow, NODES).write.parquet(f"{path}/nodes")
    else:
        _grow_by_level(packed, growth, tasks, trees, f"{path}/nodes")
    return RegressionForest(spark.read.parquet(f"{path}/nodes"), features, trees, path)


def _grow_by_level(packed: DataFrame, growth: Growth, tasks, trees: int, path: str) -> None:
    """The forest of a table of several slices; the splits found so far, at most 2 ** depth a tree, go to every task."""
    found: list[np.ndarray] = []
    for level in range(growth.depth):
        def summed(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
            for tree, *rows in tasks(batches):
                sums = growth.level_sums(tree, *rows, [picks[tree] for picks in found])
                yield pd.DataFrame({"tree": [tree], "sums": [sums.tobytes()]})

        def split(part: pd.DataFrame) -> pd.DataFrame:
            total = sum(np.frombuffer(b) for b in part["sums"])
            return growth.split(int(part["tree"].iloc[0]), level, total.reshape(2, 2 ** level, -1))

        nodes = packed.mapInPandas(summed, "tree int, sums binary").groupBy("tree").applyInPandas(split, NODES)
        nodes.write.mode("append").parquet(path)
        splits = packed.sparkSession.read.parquet(path).filter((F.col("depth") == level) & (F.col("pick") >= 0)).select("tree", "node", "pick").toPandas()
        picks = np.full((trees, 2 ** level), -1)
        picks[splits["tree"], splits["node"] - 2 ** level] = splits["pick"]
        found.append(picks)
        if splits.empty:
            return
