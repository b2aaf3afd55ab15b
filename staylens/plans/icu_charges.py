"""What drives the charges of intensive-care patients: chosen variables, and their effect on the median."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.models import glm as G
from staylens.models import linear as L
from staylens.operators.cohort import comorbidity_count
from staylens.operators.design import INTERCEPT, Design, complete_rows, fit_design, single_valued
from staylens.operators.icu import coerce_numbers
from staylens.plans.stays import KEY, StayData
from staylens.session import col, run_folder

CHARGES = "TOTCHG"
# Predictors as (name, kind, role), in the order in which ties are settled.
PREDICTORS = [("AGE", "continuous", "knowledge"), ("FEMALE", "categorical", "knowledge"), ("RACE", "categorical", "knowledge"),
              ("DISPUNIFORM", "categorical", "data"), ("NDX", "continuous", "data"), ("NPR", "continuous", "data"),
              ("PAY1", "categorical", "data"), ("PAY2", "categorical", "data"), ("PL_UR_CAT4", "categorical", "data"),
              ("ZIPINC_QRTL", "categorical", "data"), ("apacheScore", "continuous", "data"),
              ("predictedHospitalMortality", "continuous", "data"), ("predictedHospitalLOS", "continuous", "data"),
              ("year", "categorical", "data"), ("N_CM", "continuous", "data")]
OF_ICU = ["apacheScore", "predictedHospitalMortality", "predictedHospitalLOS", "year"]


def charges_rows(icu: DataFrame, stays: DataFrame) -> DataFrame:
    """Charges and predictors of every intensive-care stay whose hospital stay is known, complete rows only."""
    names = [CHARGES] + [n for n, _, _ in PREDICTORS]
    facts = comorbidity_count(stays).select(col(KEY), *[col(n) for n in names if n not in OF_ICU])
    scores = coerce_numbers(icu, ["predictedHospitalMortality", "predictedHospitalLOS"]).select("pairID", *OF_ICU)
    linked = scores.filter("pairID is not null").join(facts, F.col("pairID") == col(KEY))
    return complete_rows(linked.select(*names), names)


def _rows_and_design(spark: SparkSession, root: str) -> tuple[DataFrame, Design]:
    """The rows, saved so that later passes need not link them again, and the design without single-valued predictors."""
    sd = StayData(spark, root)
    path = run_folder(spark, "icu-charges")
    charges_rows(sd.icu, sd.current).write.parquet(path)
    rows = spark.read.parquet(path)
    single = single_valued(rows, [n for n, _, _ in PREDICTORS])
    return rows, L.with_response_mean(rows, fit_design(rows, [p for p in PREDICTORS if p[0] not in single]), CHARGES)


def icu_charges_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares model of charges on the variables that a stepwise search by AIC keeps.

    Age, sex and race always stay.  A coefficient that others determine is null.  Without
    complete rows the result is empty.
    """
    schema = "term string, estimate double, std_error double, t_value double, p_value double"
    rows, design = _rows_and_design(spark, root)
    gram = L.gram_for(rows, design, CHARGES).get(0)
    if gram is None:
        return spark.createDataFrame([], schema)
    chosen = set(design.variables("knowledge"))
    for _, _, variable, *_ in L.stepwise_aic(gram, design)[1:]:
        chosen ^= {variable}  # each step adds the variable or drops it
    columns = [0] + [j + 1 for j, t in enumerate(design.terms) if t.variable in chosen]
    table = L.ols_from_gram(gram, design, columns).table()
    return spark.createDataFrame([table[j] for j in columns], schema)


def icu_charges_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Median regression of charges on all predictors, with standard errors and 95% bounds.

    Errors are null for columns that are non-zero in under ten rows, and for all when there
    are under ten rows per coefficient.  A column that others determine has neither estimate
    nor error.  Without complete rows the result is empty.
    """
    schema = "term string, estimate double, std_error double, lower double, upper double, objective double"
    rows, design = _rows_and_design(spark, root)
    gram = L.gram_for(rows, design, CHARGES).get(0)
    if gram is None:
        return spark.createDataFrame([], schema)
    names, columns = [INTERCEPT, *design.names], [F.lit(1.0), *design.columns()]
    kept = L.independent_columns(gram, list(range(len(names))))
    used = [columns[j] for j in kept]
    compressed, p, _ = G.compress(rows, used, [col(CHARGES)])
    beta, objective = G.quantile_refined(compressed, p, G.quantile_mm(compressed, p, max_iter=20)[0])
    compressed.unpersist()
    errors = G.quantile_errors(rows, used, col(CHARGES), beta)
    found = {names[j]: (float(b), None, None, None) if math.isnan(e) else (float(b), float(e), float(b - 1.96 * e), float(b + 1.96 * e))
             for j, b, e in zip(kept, beta, errors, strict=True)}
    return spark.createDataFrame([(n, *found.get(n, (None,) * 4), float(objective)) for n in names], schema)
