"""Nearest vectors against a comparison with all rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from staylens.llm.nearest import CrossPolytope, hadamard, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def plain(rows, queries, count=5):
    """Nearest (query, rank, id) by comparing every query with every row."""
    found = []
    for q, x in rows:
        if q in queries:
            near = sorted((-np.dot(x, y) / np.sqrt(np.dot(x, x) * np.dot(y, y)), i) for i, y in rows if i != q)
            found += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(near[:count])]
    return found


def test_most_of_the_nearest_are_found(spark):
    random = np.random.default_rng(2)
    x = random.normal(size=(3000, 24)).astype("float32")
    x[::3] = x[5] + 0.05 * random.normal(size=(1000, 24))  # a third of all rows are near copies
    rows = list(enumerate(x.astype(float)))
    want = plain(rows, {i for i, _ in rows if i % 50 == 0})
    table = spark.createDataFrame([(i, v.tolist(), "") for i, v in rows], SCHEMA)
    got = [tuple(r) for r in nearest_vectors(table, F.col("vec_id") % 50 == 0).collect()]
    assert sorted(r[:2] for r in got) == sorted(r[:2] for r in want)
    assert len({(q, i) for q, _, i, _ in got} & {(q, i) for q, _, i, _ in want}) >= 0.9 * len(want)
    exact = {(q, i): np.dot(x[q].astype(float), x[i].astype(float)) / np.linalg.norm(x[q].astype(float))
             / np.linalg.norm(x[i].astype(float)) for q, _, i, _ in got}
    assert all(abs(exact[q, i] - s) < 1e-12 for q, _, i, s in got)


def test_odd_and_few_vectors(spark):
    rows = [(0, [1, 0]), (1, [2, 0]), (2, [3, 0]), (3, [0, 1]), (4, None), (5, [0, 0]), (6, [1, None]), (7, [float("nan"), 1]),
            (8, [float("inf"), 1]), (None, [1, 1]), (3, [0, 1]), (9, []), (10, [1, 2, 3]), (11, [-1, 0])]
    table = spark.createDataFrame([(i, v and [None if c is None else float(c) for c in v], "") for i, v in rows], SCHEMA)
    got = sorted(tuple(r) for r in nearest_vectors(table, F.col("vec_id") % 2 == 0).collect())
    assert got == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 0.0), (0, 4, 11, -1.0),
                   (2, 1, 0, 1.0), (2, 2, 1, 1.0), (2, 3, 3, 0.0), (2, 4, 11, -1.0)]
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_hashes():
    x = np.eye(8)
    assert np.allclose(hadamard(hadamard(x)), x)
    unit = np.random.default_rng(0).normal(size=(40, 7))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    for parts in (1, 2):
        hashes = CrossPolytope(7, parts)
        assert (hashes.probes(unit, 0, 9)[:, 0] == hashes.buckets(unit, 0)).all()
        assert len(set(hashes.probes(unit[:1], 1, 16 ** parts)[0])) == 16 ** parts
