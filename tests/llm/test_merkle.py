"""The dataset manifest against a tree built level by level in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from staylens.llm.merkle import dataset_manifest, folded_root, record_digest

FIELDS = ["doc_id", "text", "source"]
SCHEMA = "doc_id long, text string, source string, block int, `left` string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return digest(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def tree(nodes):
    """The root, and per node the siblings on its way there."""
    ways, above = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for at in run:
                for i in above[at]:
                    ways[i] += [nodes[j] for j in run if j != at]
        above = [[i for at in run for i in above[at]] for run in runs]
        nodes = [digest(*[nodes[j] for j in run]) for run in runs]
    return nodes[0], ways


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_proofs_equal_a_plain_tree(spark, levels):
    sizes = {None: 1, "": 2, "a": 29, "b": 9, "z": 3, "é": 10}
    rows = [(i * 7 % 1000, None if i % 5 == 0 else f"text {i}\n", source, 1, "x")
            for source, n in sizes.items() for i in range(n)]
    got = {(r["source"], r["doc_id"]): r for r in dataset_manifest(
        spark.createDataFrame(rows, SCHEMA).repartition(5), FIELDS, keep=["source", "left"], levels=levels).collect()}
    assert len(got) == len(rows)
    groups = {s: sorted(r for r in rows if r[2] == s) for s in sizes}
    trees = {s: tree([leaf(*r[:3]) for r in g]) for s, g in groups.items()}
    root, tops = tree([trees[s][0] for s in sizes])
    for top, (source, group) in zip(tops, groups.items(), strict=True):
        for row, way in zip(group, trees[source][1], strict=True):
            r = got[source, row[0]]
            assert (r["leaf"], r["subroot"], r["root"], r["left"]) == (leaf(*row[:3]), trees[source][0], root, "x")
            assert "".join(s["left"] + s["right"] for s in r["proof"]) == "".join(way + top)


def test_only_true_copies_reach_the_root(spark):
    rows = [(None, None, None), (1, "a", "s"), (1, "a", "s"), (1, "b", "s"), (2, "", None)]
    docs = spark.createDataFrame([(*r, 0, "") for r in rows], SCHEMA)
    docs = docs.withColumn("copy", record_digest(F.col("doc_id"), F.upper("text"), F.col("source")))
    manifest = dataset_manifest(docs, FIELDS, keep=["copy", "text"])
    proved = manifest.select("text", (folded_root(F.col("leaf"), F.col("proof")) == F.col("root")).alias("same"),
                             (folded_root(F.col("copy"), F.col("proof")) == F.col("root")).alias("copy"))
    assert sorted(map(str, proved.collect())) == sorted(
        f"Row(text={t!r}, same=True, copy={not t})" for _, t, _ in rows)
    assert dataset_manifest(docs.limit(0), FIELDS).count() == 0
