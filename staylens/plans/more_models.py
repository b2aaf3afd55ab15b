"""Quantile, probit and joint models of length of stay and in-hospital death.

Each job builds the default design (knowledge AGE, FEMALE, RACE; data NDX,
NPR, N_CM, ATYPE, PAY1, HCUP_ED) over complete cohort stays, reduces the rows
to distinct design tuples with counts, and iterates model-sized passes over
them.  Median regression is robust to the heavy right tail of stays and
charges; the probit and the joint model relate death to length of stay.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.stats import normal_two_sided
from staylens.models import glm as G
from staylens.models import linear as L
from staylens.models.cox import CoxData, cox_path
from staylens.models.gram import gram_pass
from staylens.models.penalized import rescale_penalty
from staylens.operators import sampling as S
from staylens.operators.design import INTERCEPT, Design, fit_design
from staylens.plans import model_jobs as M
from staylens.plans.prep_jobs import SEED, test_rows, training_rows
from staylens.plans.stays import DATA, KNOWLEDGE, RESPONSE, StayData
from staylens.session import col

EVENT = "died"
TAU = 0.5
COEF_SCHEMA = "term string, estimate double, objective double"
PROBIT_SCHEMA = "term string, estimate double, std_error double, z_value double, p_value double"


def _x_columns(d: Design):
    return [F.lit(1.0)] + d.columns()


def _quantile(rows: DataFrame, d: Design, response: str, tau: float, lam: float = 0.0):
    comp, p, _ = G.compress(rows, _x_columns(d), [col(response)])
    pen = np.array([0.0] + d.penalty) if lam > 0 else None
    beta, obj, _ = G.quantile_mm(comp, p, tau, pen, lam)
    return beta, obj


def _coef_rows(d: Design, beta, obj) -> list[tuple]:
    names = [INTERCEPT] + d.names
    return [(n, float(b), float(obj)) for n, b in zip(names, beta)]


def quantile_regression(spark: SparkSession, root: str, tau: float = TAU) -> DataFrame:
    """Linear quantile regression (median by default) of length of stay; objective on every row."""
    rows = M.model_rows(StayData(spark, root))
    d = fit_design(rows, M.PREDICTORS)
    beta, obj = _quantile(rows, d, RESPONSE, tau)
    return spark.createDataFrame(_coef_rows(d, beta, obj), COEF_SCHEMA)


def quantile_lasso(spark: SparkSession, root: str, tau: float = TAU, lam: float | None = None) -> DataFrame:
    """L1-penalised median regression; intercept and knowledge terms unpenalised.

    The objective is sum check(r) + lam * sum |b_j| over data columns; by
    default lam is 1% of the row count, which shrinks weak data terms.
    """
    rows = M.model_rows(StayData(spark, root))
    d = fit_design(rows, M.PREDICTORS)
    if lam is None:
        lam = 0.01 * rows.count()
    beta, obj = _quantile(rows, d, RESPONSE, tau, lam)
    return spark.createDataFrame(_coef_rows(d, beta, obj), COEF_SCHEMA)


def charges_median_regression(spark: SparkSession, root: str) -> DataFrame:
    """Median regression of total charges on AGE, FEMALE, RACE and length of stay."""
    sd = StayData(spark, root)
    names = ["TOTCHG", "AGE", "FEMALE", "RACE", RESPONSE]
    cond = None
    for n in names:
        cond = col(n).isNotNull() if cond is None else cond & col(n).isNotNull()
    rows = sd.cohort.filter(cond).select(*[col(n) for n in names]).persist()
    preds = [("AGE", "continuous", "knowledge"), ("FEMALE", "categorical", "knowledge"),
             ("RACE", "categorical", "knowledge"), (RESPONSE, "continuous", "knowledge")]
    d = fit_design(rows, preds)
    beta, obj = _quantile(rows, d, "TOTCHG", 0.5)
    return spark.createDataFrame(_coef_rows(d, beta, obj), COEF_SCHEMA)


# ---------------------------------------------------------------- probit and joint model

PROBIT_PREDICTORS = ([(n, k, "knowledge") for n, k in KNOWLEDGE] + [(RESPONSE, "continuous", "data")]
                     + [(n, k, "data") for n, k in DATA])


def _probit(rows: DataFrame, d: Design) -> dict:
    xs = _x_columns(d)
    Gm = gram_pass(rows, xs[1:])[0]
    active = L.independent_columns(Gm, list(range(len(xs))))
    comp, p, _ = G.compress(rows, xs, [col(EVENT)])
    return G.probit_newton(comp, p, active)


def _probit_table(d: Design, fit: dict) -> list[tuple]:
    names = [INTERCEPT] + d.names
    pos = {j: k for k, j in enumerate(fit["active"])}
    out = []
    for j, n in enumerate(names):
        if j not in pos:
            out.append((n, None, None, None, None))
            continue
        est = float(fit["beta"][j])
        se = math.sqrt(max(fit["cov"][pos[j], pos[j]], 0.0))
        z = est / se if se > 0 else None
        out.append((n, est, se, z, normal_two_sided(z)))
    return out


def probit_fit(spark: SparkSession, root: str) -> DataFrame:
    """Probit of in-hospital death on the predictors and length of stay, observed-information errors."""
    rows = M.model_rows(StayData(spark, root), extra=[EVENT])
    d = fit_design(rows, PROBIT_PREDICTORS)
    return spark.createDataFrame(_probit_table(d, _probit(rows, d)), PROBIT_SCHEMA)


def probit_holdout_misclassification(spark: SparkSession, sd: StayData) -> tuple[int, float]:
    """Probit fitted on training stays; share of test stays misclassified at probability 0.5."""
    rows = M.model_rows(sd, extra=[EVENT])
    train = training_rows(sd, rows)
    d = fit_design(train, PROBIT_PREDICTORS)
    fit = _probit(train, d)
    beta = np.nan_to_num(fit["beta"])
    eta = F.lit(float(beta[0]))
    for b, e in zip(beta[1:], d.columns()):
        eta = eta + F.lit(float(b)) * e
    wrong = ((eta >= 0).cast("int") != col(EVENT)).cast("double")
    r = test_rows(sd, rows).agg(F.count(F.lit(1)).alias("n"), F.avg(wrong).alias("m")).first()
    return int(r["n"]), float(r["m"]) if r["m"] is not None else float("nan")


def joint_normal_probit(spark: SparkSession, root: str) -> DataFrame:
    """Joint model of length of stay and death: beta = lambda + lambda_Y alpha and their correlation rho.

    alpha, sigma^2 come from least squares of time on the design; lambda and
    lambda_Y from the probit of death on the design plus time.  Errors by the
    delta method over a block-diagonal covariance of (alpha, sigma^2, lambda).
    """
    rows = M.model_rows(StayData(spark, root), extra=[EVENT])
    base = [p for p in PROBIT_PREDICTORS if p[0] != RESPONSE]
    d_lin = fit_design(rows, base)
    d_lin = L.with_response_mean(rows, d_lin, RESPONSE)
    Gm = L.gram_for(rows, d_lin, RESPONSE)[0]
    ols = L.ols_from_gram(Gm, d_lin)
    N = Gm[0, 0]
    sigma2 = ols.rss / N
    # covariance of alpha scaled by sigma^2 = RSS/N (ols.cov is scaled by RSS/(N - rank))
    cov_a = ols.cov / ols.sigma2 * sigma2
    d_pr = fit_design(rows, PROBIT_PREDICTORS)
    pr = _probit(rows, d_pr)
    names = [INTERCEPT] + d_pr.names
    iy = names.index(RESPONSE)
    lam_y = float(pr["beta"][iy])
    pos_pr = {j: k for k, j in enumerate(pr["active"])}
    lin_names = [INTERCEPT] + d_lin.names
    pos_a = {lin_names[j]: k for k, j in enumerate(ols.active)}
    na, npr = len(ols.active), len(pr["active"])
    # parameter vector: alpha (active), sigma^2, probit (active)
    size = na + 1 + npr
    Sigma = np.zeros((size, size))
    Sigma[:na, :na] = cov_a
    Sigma[na, na] = 2 * sigma2 ** 2 / N
    Sigma[na + 1:, na + 1:] = pr["cov"]
    out = []
    for j, n in enumerate(names):
        if j == iy:
            continue
        if n not in pos_a or j not in pos_pr or iy not in pos_pr:
            out.append((n, None, None, None, None))
            continue
        ia = pos_a[n]
        alpha = float(ols.beta[lin_names.index(n)])
        est = float(pr["beta"][j]) + lam_y * alpha
        J = np.zeros(size)
        J[ia] = lam_y
        J[na + 1 + pos_pr[j]] = 1.0
        J[na + 1 + pos_pr[iy]] = alpha
        se = math.sqrt(max(J @ Sigma @ J, 0.0))
        z = est / se if se > 0 else None
        out.append((n, est, se, z, normal_two_sided(z)))
    if iy in pos_pr:
        u = lam_y ** 2 * sigma2
        rho = math.copysign(math.sqrt(u / (1 + u)), lam_y) if lam_y != 0 else 0.0
        q = (1 + u) ** 2
        J = np.zeros(size)
        if rho != 0:
            J[na] = lam_y ** 2 / (2 * rho * q)
            J[na + 1 + pos_pr[iy]] = lam_y * sigma2 / (rho * q)
        se = math.sqrt(max(J @ Sigma @ J, 0.0))
        z = rho / se if se > 0 else None
        out.append(("rho", rho, se, z, normal_two_sided(z)))
    return spark.createDataFrame(out, PROBIT_SCHEMA)


# ---------------------------------------------------------------- Cox elastic net

def cox_fit(rows: DataFrame, d: Design, alpha: float = 0.5, folds: int = 10, **path):
    """Lambdas, coefficients (all rows first, then each fold's model) and held-out deviance per fold of a Cox path."""
    spark = rows.sparkSession
    times = sorted(r[0] for r in rows.select(col(RESPONSE).cast("double")).distinct().collect())
    if len(times) > 200_000:
        raise ValueError("too many distinct times; round times to a grid first")
    tindex = spark.createDataFrame([(t, i) for i, t in enumerate(times)], "_t double, _k int")
    folded = S.kfold_assign(rows, folds, SEED)
    folded = folded.join(F.broadcast(tindex), col(RESPONSE).cast("double") == F.col("_t"))
    xs = d.columns(shifted=True)
    comp, _, _ = G.compress(folded, xs, [F.col("_k"), col(EVENT), F.col("fold")])
    data = CoxData(comp, len(xs), np.array(times), folds)
    return cox_path(data, rescale_penalty(d.penalty), alpha, **path)


def cox_elastic_net_path(spark: SparkSession, root: str, alpha: float = 0.5, folds: int = 10) -> DataFrame:
    """Cox elastic-net path for time to in-hospital death with ten-fold cross-validated deviance.

    Time is the length of stay, survivors are censored at it; no intercept,
    columns not standardised, knowledge terms unpenalised.
    """
    rows = M.model_rows(StayData(spark, root), extra=[EVENT])
    d = fit_design(rows, M.PREDICTORS)
    lams, path, dev = cox_fit(rows, d, alpha, folds)
    cv = dev.mean(axis=1)
    out = [(i + 1, float(lam), t.name, float(path[i, 0, j]), float(cv[i]))
           for i, lam in enumerate(lams) for j, t in enumerate(d.terms)]
    return spark.createDataFrame(out, "lambda_index int, lambda double, term string, coefficient double, "
                                      "cv_mean double")


# ---------------------------------------------------------------- Bayesian quantile regression

def bayesian_quantile(spark: SparkSession, root: str, tau: float = TAU, draws: int = 2000,
                      shard_rows: int = 5000) -> DataFrame:
    """MCMC median regression of length of stay: posterior mean, sd, median and 95% interval per term.

    Gibbs chains run on seeded hash shards of at most about ``shard_rows``
    stays each and are merged by consensus weights, so no task holds more
    than one shard whatever the table size.
    """
    from staylens.models import bayes_quantile as BQ
    rows = M.model_rows(StayData(spark, root))
    d = fit_design(rows, M.PREDICTORS)
    table = rows.select(col("KEYCSV"), col(RESPONSE), *d.columns())
    shards = BQ.shard_count(table.count(), shard_rows)
    shard = F.pmod(F.xxhash64(F.lit(SEED), col("KEYCSV")), F.lit(shards))
    D = BQ.consensus_draws(table, d.names, RESPONSE, shard, shards, tau, draws, seed=SEED)
    rows_out = [r + (draws, shards) for r in BQ.summarise(D, [INTERCEPT] + d.names)]
    return spark.createDataFrame(rows_out, "term string, mean double, sd double, median double, q025 double, "
                                           "q975 double, n_draws int, n_shards int")
