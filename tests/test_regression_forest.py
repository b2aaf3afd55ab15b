"""The regression forest: its splits, its growth in slices, and its predictions."""

from __future__ import annotations

import numpy as np
import pytest

from staylens.models.regression_forest import Cuts, Growth, feature_cuts, grow_regression_forest, load_regression_forest
from staylens.models.survival_forest import drawn


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    data = [(i, int(rng.integers(0, 40)), int(rng.integers(0, 3)), float(rng.normal()), int(rng.random() < 0.05)) for i in range(3000)]
    return spark.createDataFrame([(k, a, b, c, d, float(a // 10 + 4 * d + rng.integers(0, 3))) for k, a, b, c, d in data],
                                 "id long, a int, b int, c double, d int, y double").repartition(5).persist()


def _nodes(forest):
    return sorted(tuple(r) for r in forest.nodes.select("tree", "node", "depth", "var", "cut", "prediction").collect())


@pytest.mark.parametrize("tries", [None, 2])
def test_trees_grown_in_slices_equal_those_grown_whole(rows, tries):
    grow = lambda size: grow_regression_forest(rows, ["a", "b", "c", "d"], "id", "y", 5, depth=4, tries=tries, task_rows=size)
    whole, sliced = _nodes(grow(10_000)), _nodes(grow(400))
    assert len(whole) > 5 * 9
    assert [n[:5] for n in whole] == [n[:5] for n in sliced]
    assert np.allclose([n[5] for n in whole], [n[5] for n in sliced])


def test_first_split_lowers_the_squared_error_most():
    rng = np.random.default_rng(1)
    x, draw = rng.integers(0, 6, (500, 7)), rng.integers(0, 2 ** 63, 500).astype(np.uint64)
    y = (x[:, 3] > 2) * 2.0 + rng.integers(0, 3, 500)
    cuts = Cuts([[0.0, 1.0, 2.0, 3.0, 4.0]] * 7)
    root = next(Growth(cuts, 3, 4, 7).grown(2, cuts.packed(x.T.astype(float)), y, draw)).iloc[0]
    rows = np.repeat(np.arange(500), drawn(draw, 2))
    error = {(v, c): sum(((part - part.mean()) ** 2).sum() for part in (y[rows][x[rows, v] <= c], y[rows][x[rows, v] > c]))
             for v in range(7) for c in range(5)}
    assert (root["var"], root["cut"]) == min(error, key=error.get)
    assert root["prediction"] == pytest.approx(y[rows].mean())


def test_rare_values_of_a_feature_get_cuts(spark):
    rows = spark.createDataFrame([(float(max(0, i - 900)), float(i % 3), 1.0) for i in range(1000)], "a double, b double, c double")
    a, b, c = feature_cuts(rows, ["a", "b", "c"], 5).places
    assert a[0] == 0 and 2 <= len(a) <= 5 and max(a) > 20
    assert b.tolist() == [0, 1] and not len(c)


def test_saved_forest_predicts_better_than_the_mean_within_the_range(spark, rows):
    names = ["a", "b", "c", "d"]
    path = grow_regression_forest(rows, names, "id", "y", 20).path
    got = rows.select("y", load_regression_forest(spark, path, names).prediction().alias("p")).toPandas()
    assert ((got.y - got.p) ** 2).mean() < 0.5 * got.y.var()
    assert got.y.min() <= got.p.min() and got.p.max() <= got.y.max()


def test_response_without_any_feature_to_split_on_gives_its_mean(spark):
    rows = spark.createDataFrame([(i, 1.0, 4.0) for i in range(20)], "id long, a double, y double")
    forest = grow_regression_forest(rows, ["a"], "id", "y", 3)
    assert {r[0] for r in rows.select(forest.prediction()).collect()} == {4.0}
