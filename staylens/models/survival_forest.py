"""Random survival forest: trees split by the log-rank statistic, with Nelson-Aalen hazards in their leaves.

Every random choice is a hash: how often a tree draws a row comes from the row's key and the
tree, and a node's candidate splits from the node's id.  So a lost task grows the same trees
again, and what a tree left out is known without storing it.

Nodes with many rows are split level by level with Spark aggregations; once a node is small
enough for one task, its whole subtree is grown there, a level of all its nodes at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from math import ceil, exp, factorial, sqrt
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.session import col, run_folder

# Trees that one task grows or scores; rows of a node from which it is split by aggregations; rows scored by one task.
BLOCK_TREES = 12
TASK_ROWS = 1_000_000
SCORED_ROWS = 500_000
# Rows, over all trees and nodes, that are split together.
GROWN_ROWS = 250_000
# A row's weight counts from here as well when it died, so one sum gives the rows at risk and the deaths.
DEATH = np.int64(1) << 32
# Risks are summed as whole numbers of this fraction, so that the order of the sums does not matter.
UNIT = 1e-9
# Chances, as 64-bit numbers, that a bootstrap sample of many rows draws a row at most 0, 1, 2 ... times.
DRAWN = np.array([min(2 ** 64 - 1, int(2 ** 64 * sum(exp(-1) / factorial(j) for j in range(k + 1)))) for k in range(16)],
                 np.uint64)
NODES = "tree int, node long, depth int, var int, cut double, time int, at_risk long, events long"


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def drawn(keys: np.ndarray, tree: int) -> np.ndarray:
    """How often the bootstrap sample of a tree holds each row; ``keys`` are hashes of the row keys."""
    return np.searchsorted(DRAWN, mixed(keys ^ mixed(np.array([tree + 1], np.uint64))), side="right")


def root_of(tree: int) -> np.ndarray:
    """The id of a tree's root."""
    return mixed(np.array([tree + 1], np.uint64) << np.uint64(20))


def children(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the left and right children of nodes."""
    return mixed(nodes ^ np.uint64(0x5555)), mixed(nodes ^ np.uint64(0xAAAA))


def candidates(nodes: np.ndarray, size: int, tries: int, points: int) -> tuple[np.ndarray, np.ndarray]:
    """Per node the ``tries`` variables that may split it, and for each the places of ``points`` cuts in its range."""
    draws = mixed(nodes[:, None] + np.arange(1, size + 1, dtype=np.uint64))
    variables = np.argsort(draws, axis=1)[:, :tries]
    steps = np.arange(1, tries * points + 1, dtype=np.uint64) << np.uint64(32)
    places = (mixed(nodes[:, None] + steps) >> np.uint64(11)) * 2.0 ** -53
    return variables, places.reshape(len(nodes), tries, points)


def log_rank(at_risk: np.ndarray, events: np.ndarray, left_at_risk: np.ndarray, left_events: np.ndarray,
             starts: np.ndarray) -> np.ndarray:
    """Log-rank statistic (chi-square) of a split per node, from counts by node and day; ``starts`` begin the nodes."""
    share = left_at_risk / at_risk
    difference = np.add.reduceat(left_events - events * share, starts)
    variance = np.add.reduceat(events * share * (1 - share) * (at_risk - events) / np.maximum(at_risk - 1, 1), starts)
    return np.where(variance > 1e-12, difference ** 2 / np.maximum(variance, 1e-12), 0.0)


def copied(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of several runs one after the other, and where each run begins there."""
    begins = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - begins, lengths), begins


def running(counts: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Running sums inside each run."""
    total = np.cumsum(counts)
    return total - np.repeat((total - counts)[begins], lengths)


@dataclass
class Growth:
    """How trees grow: rows a child needs, variables tried per split and cuts tried per variable."""

    node_size: int
    tries: int
    points: int

    def grown(self, x: np.ndarray, time: np.ndarray, died: np.ndarray, samples: list[tuple[int, np.ndarray, np.ndarray]],
              depth: int = 0) -> pd.DataFrame:
        """All nodes of several trees: a row per split, and per leaf one for each day with a death.

        ``samples`` has the tree, the id of the node to start from and the weight of each row.
        All nodes of a level are split at once, those of many rows in parts.
        """
        held = [np.flatnonzero(weight) for _, _, weight in samples]
        rows, node = np.concatenate(held), np.repeat(np.arange(len(held)), [len(h) for h in held])
        weight = np.concatenate([w[h] for h, (_, _, w) in zip(held, samples, strict=True)]).astype(np.int64)
        order = np.lexsort((-time[rows], node))
        rows, weight = rows[order], weight[order]
        tree, ids = np.array([s[0] for s in samples]), np.concatenate([s[1] for s in samples])
        start = Level(x[rows], time[rows], weight + weight * died[rows] * DEATH, tree, ids, np.bincount(node, minlength=len(ids)), depth)
        found: list[tuple] = []
        todo = [start.without_calm(found)]
        while todo:
            level = todo.pop()
            if len(level.ids):
                below = self._split(level, found).without_calm(found)
                todo += below.parts() if len(below.time) > GROWN_ROWS else [below]
        kinds = dict(zip((c.split()[0] for c in NODES.split(", ")), (np.int32, np.int64, np.int32, np.int32, float, np.int32, np.int64, np.int64),
                         strict=True))
        found = [(part[0], part[1].view(np.int64), *part[2:]) for part in found]
        return pd.DataFrame({name: np.concatenate([np.empty(0, kind), *[np.broadcast_to(np.asarray(part[i], kind), len(part[0]))
                                                                         for part in found]])
                             for i, (name, kind) in enumerate(kinds.items())})

    def _split(self, level: Level, found: list[tuple]) -> Level:
        """The next level; splits and leaves of this one are added to ``found``."""
        x, day, weight, ids, sizes = level.x, level.time, level.weight, level.ids, level.sizes
        starts, node = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(ids)), sizes)
        # Cells hold a node's rows from one day with a death to the next, latest first, so running sums are the rows at risk.
        fresh = np.r_[True, node[1:] != node[:-1]]
        runs = np.flatnonzero(fresh | np.r_[True, day[1:] != day[:-1]])
        fatal = np.add.reduceat(weight, runs) >= DEATH
        cells = runs[fresh[runs] | np.r_[True, fatal[:-1]]]
        owner, total = node[cells], np.add.reduceat(weight, cells)
        days = np.bincount(owner, minlength=len(ids))
        first = np.cumsum(days) - days
        at_risk, events = running(total % DEATH, first, days), total // DEATH
        drawn_rows = at_risk[first + days - 1]

        variables, places = candidates(ids, x.shape[1], self.tries, self.points)
        value = _picked(x, variables, starts, sizes)
        low, high = (f.reduceat(value, starts, axis=1).ravel() for f in (np.minimum, np.maximum))
        span, whole = high.astype(float) - low, value.dtype.kind == "i"
        # Two neighbouring whole numbers part in one way only, equal values in none.
        several = span > (1 if whole else 0)
        asks = np.r_[np.flatnonzero(several), np.flatnonzero((span > 0) & ~several)]
        score = np.zeros((len(ids), self.tries, self.points))
        if len(asks):
            attempt, mine = np.divmod(asks, len(ids))
            at, begins = copied(attempt * len(day) + starts[mine], sizes[mine])
            value, weight = value.ravel()[at], np.tile(weight, self.tries)[at]
            cell, heads = copied(first[mine], days[mine])
            edges = cells[cell] + np.repeat(begins - starts[mine], days[mine])
            place = low[asks][:, None] + places[mine, attempt] * span[asks][:, None]
            place = np.floor(place).astype(value.dtype) if whole else place
            for k in range(self.points):
                if k == 1:  # only the variables with several cuts, which come first, go on
                    mine, attempt = mine[:several.sum()], attempt[:several.sum()]
                    value, weight = value[:sizes[mine].sum()], weight[:sizes[mine].sum()]
                    cell, edges, heads = cell[:days[mine].sum()], edges[:days[mine].sum()], heads[:len(mine)]
                if not len(mine):
                    break
                left = np.add.reduceat((value <= np.repeat(place[:len(mine), k], sizes[mine])) * weight, edges)
                left_at_risk = running(left % DEATH, heads, days[mine])
                count = left_at_risk[heads + days[mine] - 1]
                fits = (count >= self.node_size) & (drawn_rows[mine] - count >= self.node_size)
                score[mine, attempt, k] = np.where(
                    fits, log_rank(at_risk[cell], events[cell], left_at_risk, left // DEATH, heads), 0)
        # Scores that differ by rounding are ties, the first wins.
        score = np.round(score.reshape(len(ids), -1), 8)
        best = score.argmax(1)
        var, cut = np.full(len(ids), -1), np.zeros(len(ids))
        split = score[np.arange(len(ids)), best] > 0
        good = np.flatnonzero(split)
        attempt, k = np.divmod(best[good], self.points)
        var[good], asked = variables[good, attempt], attempt * len(ids) + good
        cut[good] = low[asked] + places[good, attempt, k] * span[asked]

        shown = ~split[owner] & (events > 0)
        last = np.r_[cells[1:], len(day)] - 1
        found += [(level.tree[split], ids[split], level.depth, var[split], cut[split], 0, 0, 0),
                  (level.tree[owner[shown]], ids[owner[shown]], level.depth, -1, 0.0, day[last[shown]], at_risk[shown], events[shown])]
        rows = np.flatnonzero(split[node])
        node = node[rows]
        node = 2 * node + (x.ravel()[rows * x.shape[1] + var[node]] > cut[node])
        rows, sizes = rows[np.argsort(node, kind="stable")], np.bincount(node, minlength=2 * len(ids))
        used = np.flatnonzero(sizes)
        return Level(x[rows], day[rows], level.weight[rows], np.repeat(level.tree, 2)[used],
                     np.stack(children(ids), 1).ravel()[used], sizes[used], level.depth + 1)


@dataclass
class Level:
    """Nodes of one depth, of one or more trees, and their rows: node by node, the latest day first."""

    x: np.ndarray
    time: np.ndarray
    weight: np.ndarray
    tree: np.ndarray
    ids: np.ndarray
    sizes: np.ndarray
    depth: int

    def without_calm(self, found: list[tuple]) -> Level:
        """The nodes with a death; each of the others is a leaf that shows its size at day 0."""
        if not len(self.time):
            return Level(self.x, self.time, self.weight, self.tree[:0], self.ids[:0], self.sizes[:0], self.depth)
        total = np.add.reduceat(self.weight, np.cumsum(self.sizes) - self.sizes)
        calm = total < DEATH
        found.append((self.tree[calm], self.ids[calm], self.depth, -1, 0.0, 0, total[calm], 0))
        rows = np.flatnonzero(np.repeat(~calm, self.sizes))
        return Level(self.x[rows], self.time[rows], self.weight[rows], self.tree[~calm], self.ids[~calm], self.sizes[~calm], self.depth)

    def parts(self) -> list[Level]:
        """Groups of nodes with few rows each, as far as the nodes allow."""
        ends = np.cumsum(self.sizes)
        group = (ends - self.sizes) // GROWN_ROWS
        edges = np.r_[np.flatnonzero(np.r_[True, group[1:] != group[:-1]]), len(ends)]
        found = []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            rows = slice(ends[a] - self.sizes[a], ends[b - 1])
            found.append(Level(self.x[rows], self.time[rows], self.weight[rows], self.tree[a:b], self.ids[a:b], self.sizes[a:b], self.depth))
        return found


def _picked(x: np.ndarray, variables: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The values, by attempt and row, of the variables that each row's node tries."""
    if len(x) <= 500 * len(starts):
        return x.ravel()[np.arange(0, x.size, x.shape[1]) + np.repeat(variables, sizes, axis=0).T]
    value = np.empty((variables.shape[1], len(x)), x.dtype)
    for start, size, tried in zip(starts, sizes, variables, strict=True):
        for i, v in enumerate(tried):
            value[i, start:start + size] = x[start:start + size, v]
    return value


def first_best(groups: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Per group the place of its largest positive score; scores that differ by rounding are ties, the first wins."""
    scores = np.round(scores, 8)
    order = np.lexsort((-scores, groups))
    order = order[np.r_[True, groups[order][1:] != groups[order][:-1]]]
    return order[scores[order] > 0]


def _matrix(column: pd.Series) -> np.ndarray:
    return np.concatenate(column.to_numpy()).reshape(len(column), -1)


def _narrowed(rows: DataFrame, features: list[Column]) -> tuple[int, str]:
    """Number of rows, and the narrowest type of an array that holds all features exactly."""
    whole = reduce(and_, [x == F.floor(x) for x in features])
    count, exact, top = rows.agg(F.count("*"), F.bool_and(whole), F.max(F.greatest(F.lit(0.0), *[F.abs(x) for x in features]))).first()
    fits = [kind for kind, bits in (("tinyint", 7), ("smallint", 15), ("int", 31)) if exact and top < 2 ** bits]
    return count, f"array<{(fits or ['double'])[0]}>"


@dataclass
class SurvivalForest:
    """A saved forest: ``nodes`` has a row per split and, per leaf, one for each day with a death."""

    nodes: DataFrame
    features: list[str]
    trees: int
    path: str

    def hazards(self) -> DataFrame:
        """``tree`` (from 1), ``leaf``, ``time``, ``at_risk``, ``events`` and the ``hazard`` up to that time."""
        leaf = Window.partitionBy("tree", "node").orderBy("time")
        return self.nodes.filter("var < 0").select(
            (F.col("tree") + 1).alias("tree"), F.col("node").alias("leaf"), "time", "at_risk", "events",
            F.sum(F.col("events") / F.col("at_risk")).over(leaf).alias("hazard"))

    def risk(self, rows: DataFrame, key: str, left_out: bool = False,
             changes: list[tuple[int, float | None]] | None = None, other: Column | None = None) -> DataFrame:
        """Per row ``key`` and its risk: the mean over trees of its leaf's hazard, summed over all days with a death.

        ``left_out`` uses only trees that did not draw the row.  The risk of the row as it is
        stands in risk_0.  Each of ``changes`` sets the feature at a place to a value, or to that of the
        row's ``other`` features where the value is None; the risks then are risk_1, risk_2 and so on.
        Rows are scored in slices against blocks of trees.
        """
        changes, own = changes or [], other is None
        blocks = self._walked()
        names = [f"risk_{i}" for i in range(1 + len(changes))]
        x = [col(f).cast("double") for f in self.features]
        values = [F.lit(float(new)) for _, new in changes if new is not None] if own else [F.get(other, F.lit(i)) for i in range(len(x))]
        total, kind = _narrowed(rows, x + values)
        slices = max(1, ceil(total / SCORED_ROWS))
        spread = rows.select(col(key).alias("key"), F.xxhash64(col(key)).alias("draw"), F.array(*x).cast(kind).alias("x"),
                             (F.lit(None) if other is None else other).cast(kind).alias("other")).withColumn(
            "slice", F.pmod("draw", F.lit(slices)).cast("int")).withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit((self.trees - 1) // BLOCK_TREES))))
        blocks = blocks.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))

        def score(part: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
            if not len(part):
                return pd.DataFrame(columns=["key", "trees", *names])
            matrix, draw = _matrix(part["x"]), part["draw"].to_numpy().view(np.uint64)
            dealt = None if own else _matrix(part["other"])
            sums, used = np.zeros((len(names), len(part))), np.zeros(len(part), np.int64)
            for tree, mine in nodes.groupby("tree"):
                votes = np.flatnonzero(drawn(draw, tree) == 0) if left_out else np.arange(len(part))
                used[votes] += 1
                walk = _walker(tree, mine)
                value, seen = walk(matrix[votes])
                sums[0, votes] += value
                for total, (v, new) in zip(sums[1:], changes, strict=True):
                    # Only a row whose way to its leaf asks for the feature can end elsewhere.
                    total[votes] += value
                    asked = np.flatnonzero(seen >> np.uint64(v % 64) & np.uint64(1))
                    rows = votes[asked]
                    values = np.full(len(rows), new, matrix.dtype) if dealt is None else dealt[rows, v]
                    moved = np.flatnonzero(values != matrix[rows, v])
                    changed = matrix[rows[moved]]
                    changed[:, v] = values[moved]
                    total[rows[moved]] += walk(changed)[0] - value[asked[moved]]
            whole = np.rint(sums / UNIT).astype(np.int64)
            return pd.DataFrame({"key": part["key"], "trees": used, **dict(zip(names, whole, strict=True))})

        kind = rows.schema[key].dataType.simpleString()
        sums = (spread.groupBy("block", "slice").cogroup(blocks.groupBy("block", "slice"))
                .applyInPandas(score, f"key {kind}, trees long, " + ", ".join(f"{n} long" for n in names)))
        total = sums.groupBy("key").agg(F.sum("trees").alias("trees"), *[F.sum(n).alias(n) for n in names])
        return total.filter("trees > 0").select(F.col("key").alias(key),
                                                *[(F.col(n) * UNIT / F.col("trees")).alias(n) for n in names])

    def _walked(self) -> DataFrame:
        """Nodes with what they add to the value of a leaf: its hazard summed over all days with a death in the training rows."""
        later = self.nodes.sparkSession.read.parquet(f"{self.path}/days")
        value = F.coalesce(F.try_divide("events", "at_risk") * F.col("later"), F.lit(0.0))
        return self.nodes.join(F.broadcast(later), "time", "left").select(
            "tree", "node", "var", "cut", value.alias("value"), F.floor(F.col("tree") / BLOCK_TREES).cast("int").alias("block"))


def _walker(tree: int, nodes: pd.DataFrame) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A function that gives each row of a matrix the value of its leaf, and the features asked on the way as bits modulo 64."""
    ids = nodes["node"].to_numpy().view(np.uint64)
    order = np.argsort(ids)
    ids = ids[order]
    starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    value, ids = np.add.reduceat(nodes["value"].to_numpy()[order], starts), ids[starts]
    var, cut = (nodes[c].to_numpy()[order[starts]] for c in ("var", "cut"))
    child = np.stack([np.searchsorted(ids, side) for side in children(ids)], 1).ravel()
    root = int(np.searchsorted(ids, root_of(tree))[0])

    bit = np.uint64(1) << (var % 64).astype(np.uint64)

    def walk(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found, rows, flat, seen = np.full(len(x), root), np.arange(len(x)), x.ravel(), np.zeros(len(x), np.uint64)
        at = found
        while len(rows):
            tried = var[at]
            inner = np.flatnonzero(tried >= 0)
            if len(inner) < len(rows):
                found[rows] = at
                rows, at, tried = rows[inner], at[inner], tried[inner]
            seen[rows] |= bit[at]
            at = child[2 * at + (flat[rows * x.shape[1] + tried] > cut[at])]
        return value[found], seen

    return walk


def grow_forest(train: DataFrame, features: list[str], key: str, time: str, event: str, trees: int = 1000,
                node_size: int = 3, points: int = 5, task_rows: int = TASK_ROWS) -> SurvivalForest:
    """Grow a forest on ``train`` (no nulls in the used columns) and save it in the shared folder.

    Each tree draws a bootstrap sample.  A node tries the square root of the number of
    features, each cut at ``points`` random places of its range, and takes the cut with the
    largest log-rank statistic that leaves ``node_size`` rows on either side.  It becomes a
    leaf when it has no death or no such cut.
    """
    spark = train.sparkSession
    path = run_folder(spark, "survival_forest")
    growth = Growth(node_size, ceil(sqrt(len(features))), points)
    x = [col(f).cast("double") for f in features]
    count, kind = _narrowed(train, x)
    rows = train.select(F.xxhash64(col(key)).alias("draw"), col(time).cast("int").alias("time"),
                        col(event).cast("int").alias("died"), F.array(*x).cast(kind).alias("x"))
    rows.write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    if count <= task_rows:
        def grow(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
            held = [batch for batch in batches if len(batch)]
            for block, part in pd.concat(held).groupby("block") if held else ():
                x, time, draw = _matrix(part["x"]), part["time"].to_numpy(), part["draw"].to_numpy().view(np.uint64)
                mine, few = range(block * BLOCK_TREES, min((block + 1) * BLOCK_TREES, trees)), max(1, GROWN_ROWS // len(x))
                for i in range(0, len(mine), few):
                    yield growth.grown(x, time, part["died"].to_numpy(), [(t, root_of(t), drawn(draw, t)) for t in mine[i:i + few]])

        blocks = (trees - 1) // BLOCK_TREES + 1
        grown = (rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
                 .repartitionById(blocks, F.col("block")).mapInPandas(grow, NODES))
    else:
        grown = _grown_by_level(rows, growth, len(features), trees, task_rows, path)
    grown.write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")
    days = rows.filter("died = 1").groupBy("time").agg(F.lit(1).alias("one"))
    days.alias("a").join(days.alias("b"), F.col("b.time") >= F.col("a.time")).groupBy("a.time").agg(
        F.count("*").alias("later")).write.parquet(f"{path}/days")
    return SurvivalForest(nodes, features, trees, path)


def load_forest(spark: SparkSession, path: str, features: list[str]) -> SurvivalForest:
    """A forest that ``grow_forest`` saved at ``path``."""
    nodes = spark.read.parquet(f"{path}/nodes")
    return SurvivalForest(nodes, features, nodes.agg(F.max("tree")).first()[0] + 1, path)


def _leaves(rows: DataFrame, depth: int) -> DataFrame:
    """Leaves of large nodes that no cut may split, from their counts by day."""
    node = Window.partitionBy("tree", "node")
    days = rows.groupBy("tree", "node", "time").agg(F.sum("weight").alias("n"),
                                                    F.sum(F.col("weight") * F.col("died")).alias("events"))
    first = (F.sum("events").over(node) == 0) & (F.row_number().over(node.orderBy("time")) == 1)
    days = days.withColumn("first", first).withColumn("at_risk", F.sum("n").over(node.orderBy(F.desc("time"))))
    return days.filter("first or events > 0").select(
        "tree", "node", F.lit(depth).alias("depth"), F.lit(-1).alias("var"), F.lit(0.0).alias("cut"),
        F.when(F.col("first"), 0).otherwise(F.col("time")).alias("time"), "at_risk", "events")


def _grown_by_level(rows: DataFrame, growth: Growth, size: int, trees: int, task_rows: int, path: str) -> DataFrame:
    """The forest of a table too large for one task.

    Per level, the rows of every large node are counted by candidate cut and day, at risk and
    dead, left and in all; the counts of a node decide its split.  Nodes of at most
    ``task_rows`` rows leave the loop and are grown to the end in tasks of their own.
    """
    spark = rows.sparkSession

    def spread(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for batch in batches:
            draw = batch["draw"].to_numpy().view(np.uint64)
            for t in range(trees):
                weight = drawn(draw, t)
                part = batch[weight > 0].drop(columns="draw")
                yield part.assign(tree=t, node=root_of(t).view(np.int64)[0], weight=weight[weight > 0])

    def tried(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                variables, places = candidates(np.array([row.node]).view(np.uint64), size, growth.tries, growth.points)
                for i, v in enumerate(variables[0]):
                    low, high = row.low[v], row.high[v]
                    out += [(row.tree, row.node, i * growth.points + k, int(v), low + p * (high - low))
                            for k, p in enumerate(places[0, i])]
            yield pd.DataFrame(out, columns=["tree", "node", "attempt", "var", "cut"])

    def chosen(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["attempt", "time"], ascending=[True, False], ignore_index=True)
        n, d, left, left_dead = (part[c].to_numpy() for c in ("n", "d", "left", "left_dead"))
        begins = np.flatnonzero(part["attempt"].diff() != 0)
        days = np.diff(np.r_[begins, len(part)])
        score = log_rank(running(n, begins, days), d, running(left, begins, days), left_dead, begins)
        count, size = np.add.reduceat(left, begins), np.add.reduceat(n, begins)
        fits = (count >= growth.node_size) & (size - count >= growth.node_size)
        best = first_best(np.zeros(len(begins)), np.where(fits, score, 0))
        return part.loc[begins[best], ["tree", "node", "var", "cut"]]

    def grow(part: pd.DataFrame) -> pd.DataFrame:
        sample = (part["tree"].iloc[0], part["node"].to_numpy()[:1].view(np.uint64), part["weight"].to_numpy())
        return growth.grown(_matrix(part["x"]), part["time"].to_numpy(), part["died"].to_numpy(), [sample],
                            int(part["depth"].iloc[0]))

    def child(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for batch in batches:
            left, right = children(batch["node"].to_numpy().view(np.uint64))
            yield batch.assign(node=np.where(batch["right"], right, left).view(np.int64)).drop(columns="right")

    node = ["tree", "node"]
    held = f"time int, died int, x {rows.schema['x'].dataType.simpleString()}, tree int, node long, weight long"
    now, depth, done = rows.mapInPandas(spread, held), 0, []
    while True:
        now.write.parquet(f"{path}/levels/{depth}")
        now = spark.read.parquet(f"{path}/levels/{depth}")
        large = now.groupBy(*node).agg(F.count("*").alias("rows")).filter(F.col("rows") > task_rows).select(*node)
        ranges = now.join(large, node, "left_semi").groupBy(*node).agg(
            *[F.array(*[f(F.col("x")[i]).cast("double") for i in range(size)]).alias(name) for f, name in ((F.min, "low"), (F.max, "high"))])
        cuts = ranges.mapInPandas(tried, "tree int, node long, attempt int, var int, cut double")
        left = (F.get("x", F.col("var")) <= F.col("cut")).cast("long") * F.col("weight")
        counts = now.join(cuts, node).groupBy(*node, "attempt", "var", "cut", "time").agg(
            F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("died")).alias("d"), F.sum(left).alias("left"),
            F.sum(left * F.col("died")).alias("left_dead"))
        splits = counts.groupBy(*node).applyInPandas(chosen, "tree int, node long, var int, cut double")
        splits.write.parquet(f"{path}/splits/{depth}")
        splits = spark.read.parquet(f"{path}/splits/{depth}")
        small = now.join(large, node, "left_anti").withColumn("depth", F.lit(depth))
        done += [small.groupBy(*node).applyInPandas(grow, NODES),
                 _leaves(now.join(large, node, "left_semi").join(splits, node, "left_anti"), depth),
                 splits.select(*node, F.lit(depth).alias("depth"), "var", "cut", F.lit(0).alias("time"),
                               F.lit(0).cast("long").alias("at_risk"), F.lit(0).cast("long").alias("events"))]
        if splits.isEmpty():
            break
        right = (F.get("x", F.col("var")) > F.col("cut")).alias("right")
        now = now.join(splits, node).select(*now.columns, right).mapInPandas(child, held)
        depth += 1
    grown = done[0]
    for part in done[1:]:
        grown = grown.unionByName(part)
    return grown
