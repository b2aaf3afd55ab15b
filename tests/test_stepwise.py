"""Stepwise selection against refitting every candidate model."""

from __future__ import annotations

import numpy as np

from staylens.models.linear import aic_gaussian, stepwise_aic
from staylens.operators.design import Design, Term


def test_steps_equal_refitting_every_candidate():
    random = np.random.default_rng(1)
    x = random.normal(size=(300, 9))
    x[:, 3] = random.integers(0, 2, 300)
    x[:, 8] = x[:, 1] + x[:, 2]  # depends on two others
    y = 1 + x[:, 0] + 0.4 * x[:, 2] - 0.5 * x[:, 4] + 0.2 * x[:, 6] + random.normal(size=300)
    variables = ["k", "a", "b", "c", "c", "d", "e", "f", "g"]
    terms = [Term(f"{v}{i}", v, None, "knowledge" if v == "k" else "data") for i, v in enumerate(variables)]
    predictors = [(v, "continuous", "knowledge" if v == "k" else "data") for v in dict.fromkeys(variables)]
    full = np.column_stack([np.ones(300), x, y])

    def fit(chosen):
        part = full[:, [0, *[i + 1 for i, v in enumerate(variables) if v == "k" or v in chosen]]]
        _, _, rank, _ = np.linalg.lstsq(part, y)
        rest = y - part @ np.linalg.lstsq(part, y)[0]
        return aic_gaussian(rest @ rest, 300, rank), rest @ rest, 300 - rank

    chosen, (now, rss, df) = set(), fit(set())
    want = [(None, None, rss, df, now)]
    while True:
        best = min(((fit(chosen ^ {v}), v) for v in "abcdefg"), key=lambda found: round(found[0][0], 9))
        if best[0][0] >= now - 1e-9:
            break
        (now, rss, df), v = best
        want.append(("drop" if v in chosen else "add", v, rss, df, now))
        chosen ^= {v}
    got = stepwise_aic(full.T @ full, Design(predictors, {}, {}, terms))
    assert [(r[1], r[2], r[5]) for r in got] == [(w[0], w[1], w[3]) for w in want]
    assert np.allclose([(r[4], r[6]) for r in got], [(w[2], w[4]) for w in want])
    assert len(want) > 3
