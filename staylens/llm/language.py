"""Language identification that weighs text against what is declared about a document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.common import saved
from staylens.llm.text_features import trigram_counts

BINS = 8192
# Codes that stand for a language however few documents declare them; any other needs this share of the documents.
LANGUAGES = """
aa ab ae af ak am an ar as av ay az ba be bg bh bi bm bn bo br bs ca ce ch co cr cs cu cv cy da de dv dz ee el en eo es
et eu fa ff fi fj fo fr fy ga gd gl gn gu gv ha he hi ho hr ht hu hy hz ia id ie ig ii ik io is it iu ja jv ka kg ki kj
kk kl km kn ko kr ks ku kv kw ky la lb lg li ln lo lt lu lv mg mh mi mk ml mn mr ms mt my na nb nd ne ng nl nn no nr nv
ny oc oj om or os pa pi pl ps pt qu rm rn ro ru rw sa sc sd se sg sh si sk sl sm sn so sq sr ss st su sv sw ta te tg th
ti tk tl tn to tr ts tt tw ty ug uk ur uz ve vi vo wa wo xh yi yo za zh zu
arz ast azb ceb ckb dsb fil fur haw hmn hsb kab lmo mai nds pms sah scn sco szl tyv vec war yue
""".split()
LEAST_SHARE = 0.001
UNKNOWN = "und"
EFFECTIVE = 100  # trigrams overlap and repeat, so a text counts as this many independent ones at most
SMOOTHING = 10.0


def language_code(declared: Column) -> Column:
    """``en`` for ``en-GB`` or `` EN_us``; null for a blank."""
    return F.nullif(F.lower(F.regexp_extract(declared, r"^\s*([A-Za-z]+)", 1)), F.lit(""))


def trigram_model(texts: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Declared languages, log shares of their trigrams, and log shares of their documents.

    A declared code counts if it is one of ``LANGUAGES`` or stands on at least ``LEAST_SHARE`` of the documents.
    Every task sums its own documents, so what is shuffled does not depend on their length.
    The last row is the even distribution, which stands for any other language.  It weighs
    as much as if all languages were equally common.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(batch["declared"], batch["text"], strict=True):
                sums.setdefault(language, np.zeros(BINS, np.int64))
                sums[language] += trigram_counts(text, BINS)
        for language, n in sums.items():
            yield pd.DataFrame({"language": language, "bin": np.flatnonzero(n), "n": n[n > 0]})

    known = texts.filter("declared is not null")
    shares = known.groupBy("declared").agg(F.count("*").alias("n"))
    least = LEAST_SHARE * known.count()
    sizes = {r["declared"]: r["n"] for r in
             shares.filter(F.col("declared").isin(LANGUAGES) | (F.col("n") >= least)).collect()}
    usual = sorted(sizes)
    sums = np.full((len(usual) + 1, BINS), 0.5)
    known = known.filter(F.col("declared").isin(usual)).select("declared", "text")
    for r in (known.mapInPandas(count, "language string, bin int, n long").groupBy("language", "bin")
              .agg(F.sum("n").alias("n")).toLocalIterator()):
        sums[usual.index(r["language"]), r["bin"]] += r["n"]
    common = np.array([*[sizes[x] * len(usual) / sum(sizes.values()) for x in usual], 1.0])
    return [*usual, UNKNOWN], np.log(sums / sums.sum(1, keepdims=True)), np.log(common / common.sum())


def _normal(scores: Column) -> Column:
    """Logarithms as probabilities that add up to 1."""
    raised = F.transform(scores, lambda x: F.exp(x - F.array_max(scores)))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text: Column | None = None,
                       declared: Column | None = None, suffix: Column | None = None, host: Column | None = None,
                       domain: Column | None = None) -> DataFrame:
    """``id_col``, ``language``, its ``probability`` and ``accepted`` for every document.

    Evidence is added up by Bayes' rule: the trigrams of the whole text, the language
    ``declared`` in the markup, the ``suffix`` of the address, and the ``host``.  How much
    a declared value, a suffix or a host tells is counted over all documents, from the
    languages that their texts suggest.  A host's shares are smoothed towards those of its
    ``domain``, those of domains, declarations and suffixes towards the shares of all documents.
    Evidence that is null or not given is left out.

    A document is accepted when a known language has a probability of at least one half.
    Texts that are null, empty or without letters have the language ``und`` and are not accepted.
    Repeated rows get equal results.  Languages are learned from ``declared``.
    """
    none = F.lit(None).cast("string")
    text = F.coalesce(F.col("text") if text is None else text, F.lit(""))
    evidence = {"declared": none if declared is None else language_code(declared), "suffix": none if suffix is None
                else suffix, "domain": none if domain is None else domain, "host": none if host is None else host}
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), *[c.alias(n) for n, c in evidence.items()])
    languages, shares, common = trigram_model(texts)
    n = len(languages)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = []
            for t in batch.pop("text"):
                counts = trigram_counts(t, BINS)
                scores.append(shares @ counts * min(1.0, EFFECTIVE / max(counts.sum(), 1)) if counts.any() else None)
            yield batch.assign(score=scores)

    schema = texts.drop("text").schema.simpleString()[7:-1] + ",score:array<double>"
    rows = saved(texts.mapInPandas(weigh, schema), "language-scores")
    # Without these shares, a rare code declared on texts of a common language would take half of that language.
    common = F.array(*[F.lit(float(x)) for x in common])
    rows = rows.withColumn("first", _normal(F.zip_with("score", common, lambda a, b: a + b)))

    def sums(prefix: str) -> list[Column]:
        return [F.coalesce(F.sum(F.col("first")[i]), F.lit(0.0)).alias(f"{prefix}{i}") for i in range(n)]

    everywhere = np.array(rows.agg(*sums("n")).first(), float) + 1
    everywhere = F.array(*[F.lit(float(x)) for x in everywhere / everywhere.sum()])
    rows = rows.withColumn("prior", everywhere)
    for name, column in evidence.items():
        if column is none:
            continue
        counted = rows.filter(F.col(name).isNotNull()).groupBy(name).agg(*sums("n"))
        counted = saved(counted.select(F.col(name).alias("value"), F.array(*[f"n{i}" for i in range(n)]).alias("sums")),
                        name)
        rows = rows.join(counted, F.col(name) == F.col("value"), "left").drop("value")
        # The document itself does not count among those that speak for its language.
        others = F.zip_with("sums", F.coalesce("first", F.array(*[F.lit(0.0)] * n)), lambda a, b: F.greatest(a - b, F.lit(0.0)))
        rows = rows.withColumn("others", others)
        size = F.aggregate("others", F.lit(0.0), lambda a, b: a + b)
        base = F.col("prior") if name == "host" else everywhere
        rows = rows.withColumn("given", F.coalesce(F.zip_with(
            "others", base, lambda a, b: (a + SMOOTHING * b) / (size + SMOOTHING)), base)).drop("others", "sums")
        if name in ("domain", "host"):
            rows = rows.withColumn("prior", F.col("given"))
        else:
            lift = F.zip_with(F.transform("given", F.ln), everywhere, lambda a, b: a - F.ln(b))
            rows = rows.withColumn("score", F.zip_with("score", lift, lambda a, b: a + b))
        rows = rows.drop("given")
    chance = _normal(F.zip_with("score", F.transform("prior", F.ln), lambda a, b: a + b))
    names = F.array(*[F.lit(x) for x in languages])
    best = F.array_max(F.arrays_zip(chance.alias("probability"), names.alias("language")))
    found = rows.select("id", best.alias("best"))
    language = F.coalesce(F.col("best.language"), F.lit(UNKNOWN))
    return found.select(F.col("id").alias(id_col), language.alias("language"),
                        F.coalesce("best.probability", F.lit(1.0)).alias("probability"),
                        ((language != UNKNOWN) & (F.coalesce("best.probability", F.lit(0.0)) >= 0.5)).alias("accepted"))
