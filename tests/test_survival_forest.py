"""The survival forest: splits against brute force, and risks rebuilt from leaf hazards."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.models import survival_forest as SF

FEATURES = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def stays():
    """Made-up stays whose deaths depend on the first feature."""
    random = np.random.default_rng(6)
    x = np.stack([random.integers(0, 60, 400), random.integers(0, 2, 400), random.random(400), random.integers(0, 5, 400)], 1)
    time = random.geometric(0.2, 400)
    return x.astype(float), time, (random.random(400) < np.where(x[:, 0] > 40, 0.5, 0.05)).astype(int)


@pytest.fixture(scope="module")
def table(spark, stays):
    x, time, died = stays
    return spark.createDataFrame([(i, *map(float, row), int(t), int(e)) for i, (row, t, e) in enumerate(zip(*stays))],
                                 "KEYCSV long, a double, b double, c double, d double, days int, died int")


def plain_log_rank(time, died, weight, left):
    difference = variance = 0.0
    for day in set(time[(died > 0) & (weight > 0)]):
        at_risk, now = time >= day, (time == day) & (died > 0)
        n, n_left, d, d_left = (weight[m].sum() for m in (at_risk, at_risk & left, now, now & left))
        difference += d_left - d * n_left / n
        if n > 1:
            variance += d * n_left / n * (1 - n_left / n) * (n - d) / (n - 1)
    return difference ** 2 / variance if variance > 1e-12 else 0.0


def test_every_split_is_the_best_of_its_candidates(stays):
    x, time, died = stays
    growth, keys = SF.Growth(3, 2, 5), np.arange(400, dtype=np.uint64)
    weight = SF.drawn(keys, 0)
    nodes = growth.grown(x, time, died, [(t, SF.root_of(t), SF.drawn(keys, t)) for t in range(3)])
    splits = {n: (v, c) for t, n, v, c in zip(nodes["tree"], nodes["node"].to_numpy().view(np.uint64), nodes["var"], nodes["cut"])
              if t == 0 and v >= 0}
    leaves = nodes[(nodes["tree"] == 0) & (nodes["var"] < 0)]
    todo, checked = [(SF.root_of(0), np.ones(400, bool))], 0
    while todo:
        node, rows = todo.pop()
        variables, places = SF.candidates(node, 4, 2, 5)
        scores = {}
        for i, v in enumerate(variables[0]):
            low, high = (f(x[rows & (weight > 0), v]) for f in (np.min, np.max))
            for at in low + places[0, i] * (high - low):
                left = x[:, v] <= at
                if min(weight[rows & left].sum(), weight[rows & ~left].sum()) >= 3:
                    scores[v, at] = plain_log_rank(time, died, weight * rows, left)
        best = max(scores.values(), default=0)
        if node[0] in splits:
            v, at = splits[node[0]]
            assert scores[v, at] == pytest.approx(best)
            todo += zip(SF.children(node), (rows & (x[:, v] <= at), rows & (x[:, v] > at)), strict=True)
            checked += 1
        else:
            mine = leaves[leaves["node"] == node.view(np.int64)[0]]
            dead = died[rows] * weight[rows]
            assert best < 1e-6 or dead.sum() == 0 or weight[rows].sum() < 6
            assert mine["events"].sum() == dead.sum()
            assert mine["at_risk"].max() <= weight[rows].sum()
    assert checked == len(splits) > 10


def test_large_nodes_grow_the_same_trees(table):
    one, other = (SF.grow_forest(table, FEATURES, "KEYCSV", "days", "died", trees=3, task_rows=rows) for rows in (1000, 120))
    columns = ["tree", "node", "depth", "var", "time", "at_risk", "events"]
    assert sorted(one.nodes.select(columns).collect()) == sorted(other.nodes.select(columns).collect())


def test_risks_follow_from_leaf_hazards(table, stays):
    x, time, died = stays
    forest = SF.grow_forest(table, FEATURES, "KEYCSV", "days", "died", trees=50)
    got = {r["KEYCSV"]: r["risk_0"] for r in forest.risk(table, "KEYCSV").collect()}
    nodes, hazards = forest.nodes.toPandas(), forest.hazards().toPandas()
    splits = {(t, n): (v, c) for t, n, v, c in zip(nodes["tree"], nodes["node"], nodes["var"], nodes["cut"]) if v >= 0}
    steps = {k: g.sort_values("time") for k, g in hazards.groupby(["tree", "leaf"])}
    grid = sorted(set(time[died > 0]))
    for i in (0, 7, 200):
        total = 0.0
        for tree in range(50):
            node = SF.root_of(tree)
            while (key := (tree, node.view(np.int64)[0])) in splits:
                v, cut = splits[key]
                node = SF.children(node)[int(x[i, v] > cut)]
            leaf = steps[tree + 1, key[1]]
            total += sum(leaf["hazard"][leaf["time"] <= day].max() if (leaf["time"] <= day).any() else 0 for day in grid)
        assert got[i] == pytest.approx(total / 50, abs=1e-6)
    high, low = (np.mean([got[i] for i in np.flatnonzero(m)]) for m in (x[:, 0] > 40, x[:, 0] <= 40))
    assert high > 2 * low


def test_left_out_risks_use_other_trees(spark, table):
    forest = SF.grow_forest(table, FEATURES, "KEYCSV", "days", "died", trees=2)
    keys = {r["KEYCSV"]: r["h"] for r in table.selectExpr("KEYCSV", "xxhash64(KEYCSV) h").collect()}
    held = {k for k, h in keys.items() if all(SF.drawn(np.array([h]).view(np.uint64), t)[0] for t in range(2))}
    risks = forest.risk(table, "KEYCSV", left_out=True)
    assert {r["KEYCSV"] for r in risks.collect()} == set(keys) - held


def test_whole_numbers_grow_the_same_trees_in_a_narrow_type(stays):
    x, time, died = stays
    samples = [(t, SF.root_of(t), SF.drawn(np.arange(400, dtype=np.uint64), t)) for t in range(3)]
    wide, narrow = (SF.Growth(3, 2, 5).grown(x[:, [0, 1, 3]].astype(kind), time, died, samples) for kind in (float, np.int8))
    order = ["tree", "node", "time"]
    assert wide.sort_values(order).to_numpy().tolist() == narrow.sort_values(order).to_numpy().tolist()


def test_a_changed_feature_scores_like_a_changed_row(table):
    forest = SF.grow_forest(table, FEATURES, "KEYCSV", "days", "died", trees=15)
    both = {r["KEYCSV"]: r for r in forest.risk(table, "KEYCSV", changes=[(0, 50.0), (1, 1.0)]).collect()}
    for name, column, value in (("risk_1", "a", 50.0), ("risk_2", "b", 1.0)):
        changed = forest.risk(table.withColumn(column, F.lit(value)), "KEYCSV").collect()
        assert {r["KEYCSV"]: r["risk_0"] for r in changed} == pytest.approx({k: r[name] for k, r in both.items()}, abs=1e-7)
