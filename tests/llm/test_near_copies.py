"""Groups of near copies against a comparison of all pairs; all texts are made up."""

from __future__ import annotations

import re
from collections import Counter
from math import log

import numpy as np

from staylens.llm.common import likely_in
from staylens.llm.near_copies import mark_near_copies


def _weights(text: str) -> dict[tuple, float]:
    words = re.findall(r"[a-z0-9]+", text.lower())
    return {s: 1 + log(n) for s, n in Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4)).items()}


def _groups(texts: list[str]) -> list[int]:
    """The smallest row that each text is linked to, over any number of links."""
    weights, group = [_weights(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(weights):
        for j in range(i):
            both = sum(min(w, weights[j].get(s, 0)) for s, w in a.items())
            if both >= 0.8 * (sum(a.values()) + sum(weights[j].values()) - both):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_groups_equal_those_of_all_pairs(spark):
    random = np.random.default_rng(2)
    texts = []
    for copies in (70, 25, 6, 3, 2, 2, 1, 1, 1):  # the first two share their bands so often that these are split
        words = [f"w{i}" for i in random.integers(0, 5000, 200)]
        for _ in range(copies):
            new = list(words)
            for i in random.integers(0, 200, random.integers(0, 8)):
                new[i] = f"x{random.integers(0, 5000)}"
            texts += [" ".join(new)] * (1 + int(random.integers(0, 6) == 0))
    order = random.permutation(len(texts))
    texts = [texts[i] for i in order]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = [r["group_id"] for r in mark_near_copies(docs).orderBy("doc_id").collect()]
    assert got == _groups(texts)


def test_no_wanted_row_is_lost_before_a_join(spark):
    rows = spark.range(20_000).selectExpr("id", "id % 7 as version", "'text' as text")
    wanted = rows.filter("id % 100 = 3").select("id", "version")
    for words in (1, 2 ** 10):
        found = likely_in(rows, wanted, ["id", "version"], words)
        assert found.columns == rows.columns
        assert found.join(wanted, ["id", "version"]).count() == 200
    assert found.count() < 400
    assert likely_in(rows, wanted.limit(0), ["id", "version"]).count() == 0
