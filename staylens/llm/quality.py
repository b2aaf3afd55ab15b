"""Quality scores of documents, learned from preferences between pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.common import numbered, saved
from staylens.llm.text_features import STYLE_NAMES, style_features

PAIRS = 8
CUTOFF = 0.3


def preference_sums(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Number, gradient and curvature of the loss of preferences with feature differences ``x``, in one matrix."""
    total = np.zeros((len(w) + 1, len(w) + 1))
    p = 1 / (1 + np.exp(np.clip(x @ w, -30, 30)))
    total[0, 0], total[0, 1:] = len(x), x.T @ p
    total[1:, 1:] = (x * (p * (1 - p))[:, None]).T @ x
    return total


def least_loss(sums: Callable[[np.ndarray], np.ndarray], size: int, penalty: float = 1e-4, rounds: int = 100) -> np.ndarray:
    """Weights of the Bradley-Terry model, from ``preference_sums`` over all preferences.

    The chance of a preference is the logistic function of the difference of two
    scores, so the model is a logistic regression on feature differences, without an
    intercept.  Newton's method minimises its mean loss plus a small ridge penalty.
    """
    w = np.zeros(size)
    for _ in range(rounds):
        total = sums(w)
        gradient = penalty * w - total[0, 1:] / total[0, 0]
        curve = total[1:, 1:] / total[0, 0] + penalty * np.eye(size)
        step = np.linalg.solve(curve, gradient)
        w = w - step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_preferences(good: np.ndarray, bad: np.ndarray, penalty: float = 1e-4, rounds: int = 100) -> np.ndarray:
    """Weights of the model in which ``good[i]`` is preferred to ``bad[i]``; see ``least_loss``."""
    return least_loss(lambda w: preference_sums(good - bad, w), good.shape[1], penalty, rounds)


def _sums_over(pairs: DataFrame, w: np.ndarray) -> np.ndarray:
    """``preference_sums`` over a table of feature differences ``d``, in one pass that returns sums only."""
    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(w) + 1, len(w) + 1))
        for batch in batches:
            total += preference_sums(np.stack(batch["d"]).astype(float), w)
        yield pd.DataFrame({"i": np.arange(total.size), "v": total.ravel()})

    rows = pairs.mapInPandas(part, "i int, v double").groupBy("i").agg(F.sum("v").alias("v")).orderBy("i").collect()
    return np.array([r["v"] for r in rows]).reshape(len(w) + 1, len(w) + 1)


def _pairs(known: DataFrame, counts: dict[bool, int], spread: np.ndarray) -> DataFrame:
    """Each document beside ``PAIRS`` drawn ones of the other label, as differences of scaled features."""
    ranked = saved(numbered(known, ["id"], "place", sum(counts.values()), ["good"]), "ranked-examples")
    others = F.when(F.col("good"), counts[False]).otherwise(counts[True])
    asks = (ranked.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(PAIRS))))
            .select(F.col("x").alias("own"), (~F.col("good")).alias("good"),
                    F.pmod(F.xxhash64("good", "place", "k"), others).alias("place")))
    sign = F.when(F.col("good"), -1.0).otherwise(1.0)
    scaled = F.transform(F.arrays_zip("own", "x", F.array(*[F.lit(float(v)) for v in spread]).alias("s")),
                         lambda e: ((e["own"] - e["x"]) / e["s"] * sign).cast("float"))
    return saved(asks.join(ranked, ["good", "place"]).select(scaled.alias("d")), "preferences")


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column | None = None, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """``id_col``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``CUTOFF``) of every document.

    The model learns from all labelled documents for which ``learn`` holds: each is paired
    with ``PAIRS`` documents of the other label.  The learned score is cut at the quantile that parts the labelled
    documents as their labels do, and a logistic curve puts the cut at ``CUTOFF``.

    Only the way a text is written counts (see ``style_features``); whole texts are read.  Null,
    empty and blank texts have a feature of their own, so they get a score too.  Repeated
    rows get equal scores.  Without documents of both labels to learn from, all score 0.5.
    """
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "x": [style_features(t) for t in batch["text"]]})

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    measured = saved(texts.mapInPandas(measure, f"id {docs.schema[id_col].dataType.simpleString()}, x array<float>"),
                     "text-features")
    known = labels.filter(F.col(label_col).isNotNull() & (F.lit(True) if learn is None else learn))
    known = known.select(F.col(id_col).alias("id"), (F.col(label_col) > 0).alias("good"))
    known = saved(measured.join(known, "id").select("id", "good", "x"), "examples")
    counts = {r["good"]: r["count"] for r in known.groupBy("good").count().collect()}
    score = F.lit(0.5)
    if len(counts) > 1:
        size = range(len(STYLE_NAMES))
        spread = np.array(known.agg(*[F.stddev_pop(F.col("x")[i]) for i in size]).first()) + 1e-6
        pairs = _pairs(known, counts, spread)
        weights = least_loss(lambda w: _sums_over(pairs, w), len(spread))
        plain = F.aggregate(F.zip_with("x", F.array(*[F.lit(float(v)) for v in weights / spread]), lambda a, b: a * b),
                            F.lit(0.0), lambda total, v: total + v)
        # The cut lies between the scores next to the quantile, so that it parts labels that can be parted.
        bad, n = counts[False], sum(counts.values())
        low, high = known.agg(F.percentile_approx(plain, [(bad - 0.5) / n, (bad + 0.5) / n], 100_000)).first()[0]
        cut = low + (high - low) * (1 - bad / n)
        offset = np.log(CUTOFF / (1 - CUTOFF)) - cut
        raw = F.aggregate(F.zip_with("x", F.array(*[F.lit(float(v)) for v in weights / spread]), lambda a, b: a * b),
                          F.lit(float(offset)), lambda total, v: total + v)
        score = 1 / (1 + F.exp(-raw))
    return measured.select(F.col("id").alias(id_col), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= CUTOFF).cast("int"))
