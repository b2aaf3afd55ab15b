"""Intensive-care stays: numbers that arrive as text, outcome labels and the link to hospital stays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.columns import parse_decimal, strip_ws
from staylens.session import col

# Predictions and actuals delivered as text.
TEXT_NUMBERS = ["predictedICUMortality", "predictedICULOS", "actualICULOS",
                "predictedHospitalMortality", "predictedHospitalLOS", "actualHospitalLOS"]
# Vital-status text columns and the label that means death.
STATUS_COLUMNS = ["actualICUMortality", "actualHospitalMortality"]
DEATH_LABEL = "expired"
ALIVE_LABEL = "alive"
# Value meaning "not computed" in the numeric text.
SENTINEL = -1.0


def coerce_numbers(icu: DataFrame, names: list[str] = TEXT_NUMBERS) -> DataFrame:
    """Replace each text column by its decimal reading; unreadable text becomes null."""
    return icu.withColumns({n: parse_decimal(col(n)) for n in names})


def status_flags(icu: DataFrame, names: list[str] = STATUS_COLUMNS) -> DataFrame:
    """Map vital status text to 1 (expired) / 0 (alive), case-insensitively; else null."""
    def flag(c):
        t = F.lower(strip_ws(c))
        return F.when(t == DEATH_LABEL, 1).when(t == ALIVE_LABEL, 0)
    return icu.withColumns({n: flag(col(n)) for n in names})


def coercion_report(icu: DataFrame, names: list[str] = TEXT_NUMBERS) -> DataFrame:
    """Per coerced column: rows, null text, text lost in reading, and -1 sentinels."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, n in enumerate(names):
        v = parse_decimal(col(n))
        aggs += [F.count_if(col(n).isNull()).alias(f"a{i}"),
                 F.count_if(col(n).isNotNull() & v.isNull()).alias(f"b{i}"),
                 F.count_if(v == SENTINEL).alias(f"c{i}")]
    wide = icu.agg(*aggs)
    stack = ", ".join(f"'{n}', a{i}, b{i}, c{i}" for i, n in enumerate(names))
    return wide.selectExpr(f"stack({len(names)}, {stack}) AS (column, n_null_in, n_lost, n_sentinel)",
                           "n_rows").select("column", "n_rows", "n_null_in", "n_lost", "n_sentinel")


def link_icu_stays(icu: DataFrame, stays: DataFrame, pair: str = "pairID", key: str = "KEYCSV",
                   facts: tuple[str, ...] = ("AGE", "FEMALE", "RACE", "LOS", "TOTCHG", "DISPUNIFORM")) -> DataFrame:
    """Left-join each ICU stay to its hospital stay; unmatched ICU stays keep null facts.

    ICU stays without a pair id match nothing, so they skip the join instead of
    meeting in one of its tasks.
    """
    right = stays.select(col(key).alias("_k"), *[col(f) for f in facts])
    own = ["patientUnitStayID", pair, "acutePhysiologyScore", "apacheScore"]
    paired = icu.filter(col(pair).isNotNull()).select(*own)
    linked = paired.join(right, paired[pair] == right["_k"], "left").withColumn("matched", F.col("_k").isNotNull())
    alone = icu.filter(col(pair).isNull()).select(*own, F.lit(False).alias("matched"))
    return linked.drop("_k").unionByName(alone, allowMissingColumns=True).select(
        "patientUnitStayID", pair, "matched", "acutePhysiologyScore", "apacheScore", *facts)
