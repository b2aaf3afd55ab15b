"""Model-fitting jobs on the stay cohort: design, least squares, stepwise and penalised paths.

Default predictors are the knowledge-driven AGE, FEMALE, RACE and the
data-driven NDX, NPR, N_CM, ATYPE, PAY1, HCUP_ED; rows are cohort stays
complete in length of stay and every predictor.  Each job reduces the rows
with one or a few distributed passes and solves on model-sized state.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.stats import normal_quantile_udf
from staylens.models import linear as L
from staylens.models import penalized as PZ
from staylens.models.gram import gram_pass
from staylens.models.moments import pairwise_correlation, pairwise_moments
from staylens.operators import sampling as S
from staylens.operators.design import INTERCEPT, Design, design_long, fit_design, term_table
from staylens.operators.ranking import row_rank
from staylens.plans.prep_jobs import FOLDS, SEED, test_rows, training_rows
from staylens.plans.stays import DATA, KEY, KNOWLEDGE, RESPONSE, StayData
from staylens.session import col, run_folder

ALPHA = 0.5
PREDICTORS = [(n, k, "knowledge") for n, k in KNOWLEDGE] + [(n, k, "data") for n, k in DATA]


def model_rows(sd: StayData, extra: list[str] | None = None) -> DataFrame:
    """Complete cohort rows with only the columns the default models use, kept in memory."""
    names = [KEY, RESPONSE] + [n for n, _, _ in PREDICTORS] + (extra or [])
    return sd.default_rows(extra).select(*[col(n) for n in dict.fromkeys(names)]).persist()


def fitted_design(rows: DataFrame, response: str = RESPONSE) -> Design:
    d = fit_design(rows, PREDICTORS)
    return L.with_response_mean(rows, d, response)


def design_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Non-zero design values per stay: continuous columns and treatment dummies."""
    rows = model_rows(StayData(spark, root))
    return design_long(rows, fit_design(rows, PREDICTORS))


def term_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Source variable, level, penalty factor and group of each design column."""
    rows = model_rows(StayData(spark, root))
    d = fit_design(rows, PREDICTORS)
    return spark.createDataFrame(term_table(d), "position int, term string, variable string, level string, "
                                                "penalty double, grp int")


def _ols(rows: DataFrame, design: Design) -> L.LeastSquares:
    G = L.gram_for(rows, design, RESPONSE)[0]
    return L.ols_from_gram(G, design)


def ols_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least squares of length of stay with standard errors, t statistics and p-values."""
    rows = model_rows(StayData(spark, root))
    fit = _ols(rows, fitted_design(rows))
    return spark.createDataFrame(fit.table(), "term string, estimate double, std_error double, "
                                              "t_value double, p_value double")


def stepwise_aic(spark: SparkSession, root: str) -> DataFrame:
    """Stepwise add/drop of whole data variables by AIC, never below the knowledge model."""
    rows = model_rows(StayData(spark, root))
    d = fitted_design(rows)
    G = L.gram_for(rows, d, RESPONSE)[0]
    return spark.createDataFrame(L.stepwise_aic(G, d), "step int, action string, variable string, df int, "
                                                       "rss double, resid_df bigint, aic double")


def _path(rows: DataFrame, d: Design):
    G = L.gram_for(rows, d, RESPONSE)[0]
    m = PZ.moments(G)
    v = PZ.rescale_penalty(d.penalty)
    lmax = PZ.lambda_max(m, v, ALPHA)
    lams = PZ.lambda_grid(lmax, m.n, len(v))
    B, a0, conv = PZ.enet_path(m, v, lams, ALPHA)
    return G, v, lams, B, a0


def _path_rows(d: Design, lams, B, a0) -> list[tuple]:
    icpt = PZ.original_intercepts(a0, B, d)
    rows = []
    for i, lam in enumerate(lams):
        rows.append((i + 1, float(lam), INTERCEPT, float(icpt[i])))
        for j, t in enumerate(d.terms):
            rows.append((i + 1, float(lam), t.name, float(B[i, j])))
    return rows


def elastic_net_path(spark: SparkSession, root: str) -> DataFrame:
    """Elastic-net path (alpha 0.5, 100 lambdas), knowledge terms unpenalised, not standardised."""
    rows = model_rows(StayData(spark, root))
    d = fitted_design(rows)
    _, _, lams, B, a0 = _path(rows, d)
    return spark.createDataFrame(_path_rows(d, lams, B, a0),
                                 "lambda_index int, lambda double, term string, coefficient double")


def fold_grams(rows: DataFrame, d: Design, k: int = FOLDS, seed: int = SEED) -> tuple[DataFrame, dict]:
    folded = S.kfold_assign(rows, k, seed)
    ymean = d.means.get("__y__", 0.0)
    cols = d.columns(shifted=True) + [col(RESPONSE).cast("double") - ymean]
    return folded, gram_pass(folded, cols, F.col("fold"))


def out_of_fold_predictions(folded: DataFrame, d: Design, models: dict, path: str) -> None:
    """Write per stay and lambda the prediction of the model that did not see its fold."""
    coef = {f: (PZ.original_intercepts(a0, B, d), B) for f, (a0, B) in models.items()}
    names = [t.name for t in d.terms]

    def score(it):
        for pdf in it:
            X = pdf[names].to_numpy(dtype=float)
            preds = np.empty((len(pdf), len(next(iter(coef.values()))[0])))
            for f in np.unique(pdf["fold"]):
                m = (pdf["fold"] == f).to_numpy()
                a, B = coef[int(f)]
                preds[m] = a[None, :] + X[m] @ B.T
            yield pd.DataFrame({KEY: pdf[KEY], "fold": pdf["fold"], "predictions": list(preds)})
    sel = folded.select(col(KEY), "fold", *d.columns())
    (sel.mapInPandas(score, f"{KEY} long, fold int, predictions array<double>")
     .write.mode("overwrite").parquet(path))


def elastic_net_cv(spark: SparkSession, root: str) -> DataFrame:
    """Ten-fold CV curve of the elastic-net path with lambda.min and lambda.1se marked."""
    rows = model_rows(StayData(spark, root))
    d = fitted_design(rows)
    G, v, lams, B, a0 = _path(rows, d)
    folded, grams = fold_grams(rows, d)
    mean, se, models = PZ.cv_curve(grams, v, lams, ALPHA)
    out_of_fold_predictions(folded, d, models, run_folder(spark, "enet_oof"))
    best, one = PZ.pick_lambdas(lams, mean, se)
    out = [(i + 1, float(l), float(mean[i]), float(se[i]), i == best, i == one) for i, l in enumerate(lams)]
    return spark.createDataFrame(out, "lambda_index int, lambda double, cv_mean double, cv_se double, "
                                      "is_min boolean, is_1se boolean")


def select_by_criterion(spark: SparkSession, root: str) -> DataFrame:
    """AIC, BIC and GCV along the elastic-net path; the least GCV is chosen."""
    rows = model_rows(StayData(spark, root))
    d = fitted_design(rows)
    G, v, lams, B, a0 = _path(rows, d)
    df = 1 + (B != 0).sum(axis=1)
    cr = PZ.criteria(G, a0, B, df.astype(float))
    best = min(range(len(lams)), key=lambda i: (cr["gcv"][i], -lams[i]))
    out = [(i + 1, float(l), int(df[i]), float(cr["aic"][i]), float(cr["bic"][i]), float(cr["gcv"][i]), i == best)
           for i, l in enumerate(lams)]
    return spark.createDataFrame(out, "lambda_index int, lambda double, df int, aic double, bic double, "
                                      "gcv double, chosen boolean")


# Share of the group penalty against ridge.
GROUP_ALPHA = 0.5


def group_penalized_path(spark: SparkSession, root: str) -> DataFrame:
    """Composite-MCP and group-lasso paths with each variable's dummies as one group."""
    rows = model_rows(StayData(spark, root))
    d = fitted_design(rows)
    G = L.gram_for(rows, d, RESPONSE)[0]
    m = PZ.moments(G)
    groups = d.groups
    out = []
    for pen in ("cMCP", "grLasso"):
        lm = PZ.group_lambda_max(m, groups, pen, GROUP_ALPHA)
        lams = PZ.lambda_grid(lm * 1.0001, m.n, len(groups))
        B, a0, conv = PZ.group_descent(m, groups, lams, pen, alpha=GROUP_ALPHA)
        icpt = PZ.original_intercepts(a0, B, d)
        df = 1 + (B != 0).sum(axis=1)
        cr = PZ.criteria(G, a0, B, df.astype(float))
        best = min(range(len(lams)), key=lambda i: (cr["gcv"][i], -lams[i]))
        for i, lam in enumerate(lams):
            out.append((pen, i + 1, float(lam), INTERCEPT, None, float(icpt[i]), float(cr["gcv"][i]), i == best,
                        bool(conv[i])))
            for j, t in enumerate(d.terms):
                out.append((pen, i + 1, float(lam), t.name, groups[j], float(B[i, j]), float(cr["gcv"][i]),
                            i == best, bool(conv[i])))
    return spark.createDataFrame(out, "penalty string, lambda_index int, lambda double, term string, grp int, "
                                      "coefficient double, gcv double, chosen boolean, converged boolean")


def nonconvex_cv(spark: SparkSession, root: str, penalty: str = "mcp") -> DataFrame:
    """MCP (or SCAD, lasso) path on standardised columns with ten-fold CV; knowledge unpenalised."""
    gamma = {"mcp": 3.0, "scad": 3.7, "lasso": 1.0}[penalty]
    pen = "enet" if penalty == "lasso" else penalty
    rows = model_rows(StayData(spark, root))
    d = fitted_design(rows)
    G = L.gram_for(rows, d, RESPONSE)[0]
    m = PZ.moments(G)
    v = (np.array(d.penalty) > 0).astype(float)
    sd = np.sqrt(np.maximum(np.diag(m.C), 1e-300))
    ms = PZ.Moments(m.n, m.xbar, m.ybar, m.C / np.outer(sd, sd), m.c / sd, m.yy)
    lmax = PZ.lambda_max(ms, v, 1.0)
    lams = PZ.lambda_grid(lmax, m.n, len(v))
    B, a0 = PZ.standardized_path(m, v, lams, 1.0, pen, gamma)
    folded, grams = fold_grams(rows, d)
    mean, se, _ = PZ.cv_curve(grams, v, lams, 1.0, pen, gamma, standardize=True)
    best, one = PZ.pick_lambdas(lams, mean, se)
    icpt = PZ.original_intercepts(a0, B, d)
    out = []
    for i, lam in enumerate(lams):
        out.append((penalty, i + 1, float(lam), INTERCEPT, float(icpt[i]), float(mean[i]), float(se[i]), i == best))
        for j, t in enumerate(d.terms):
            out.append((penalty, i + 1, float(lam), t.name, float(B[i, j]), float(mean[i]), float(se[i]), i == best))
    return spark.createDataFrame(out, "penalty string, lambda_index int, lambda double, term string, "
                                      "coefficient double, cv_mean double, cv_se double, is_min boolean")


def adaptive_lasso(spark: SparkSession, root: str) -> DataFrame:
    """Standard-error-adjusted adaptive lasso: weights se_j/|b_j| from least squares, chosen by BIC."""
    rows = model_rows(StayData(spark, root))
    d = fitted_design(rows)
    G = L.gram_for(rows, d, RESPONSE)[0]
    fit = L.ols_from_gram(G, d)
    tab = fit.table()[1:]
    w = []
    for (name, est, se, _, _), t in zip(tab, d.terms):
        if t.role == "knowledge":
            w.append(0.0)
        elif est is None or est == 0 or se is None:
            w.append(1e6)
        else:
            w.append(se / abs(est))
    v = np.array(w)
    m = PZ.moments(G)
    lmax = PZ.lambda_max(m, v, 1.0)
    lams = PZ.lambda_grid(lmax, m.n, len(v))
    B, a0, _ = PZ.enet_path(m, v, lams, 1.0)
    df = 1 + (B != 0).sum(axis=1)
    cr = PZ.criteria(G, a0, B, df.astype(float))
    best = min(range(len(lams)), key=lambda i: (cr["bic"][i], -lams[i]))
    icpt = PZ.original_intercepts(a0, B, d)
    out = [(INTERCEPT, float(icpt[best]), None, float(lams[best]), float(cr["bic"][best]))]
    out += [(t.name, float(B[best, j]), float(v[j]), float(lams[best]), float(cr["bic"][best]))
            for j, t in enumerate(d.terms)]
    return spark.createDataFrame(out, "term string, estimate double, weight double, lambda double, bic double")


def regression_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """Fitted values, residuals, leverage, standardised residuals, Cook's distance and normal quantiles."""
    rows = model_rows(StayData(spark, root))
    d = fitted_design(rows)
    fit = _ols(rows, d)
    names = [INTERCEPT] + d.names
    act = fit.active
    beta = np.nan_to_num(fit.beta)
    M = fit.cov / fit.sigma2            # (X'X)^-1 over active columns, original coordinates
    sigma, rank = math.sqrt(fit.sigma2), fit.rank

    def diag(it):
        for pdf in it:
            X = np.column_stack([np.ones(len(pdf))] + [pdf[n].to_numpy(dtype=float) for n in d.names])
            yhat = X @ beta
            res = pdf["_y"].to_numpy(dtype=float) - yhat
            Xa = X[:, act]
            lev = np.einsum("ij,jk,ik->i", Xa, M, Xa)
            sr = res / (sigma * np.sqrt(1 - lev))
            cooks = sr ** 2 * lev / (rank * (1 - lev))
            yield pd.DataFrame({KEY: pdf[KEY], "fitted": yhat, "residual": res, "leverage": lev,
                                "std_resid": sr, "cooks": cooks})
    sel = rows.select(col(KEY), col(RESPONSE).cast("double").alias("_y"), *d.columns())
    out = sel.mapInPandas(diag, f"{KEY} long, fitted double, residual double, leverage double, "
                                f"std_resid double, cooks double")
    ranked = row_rank(out, "std_resid", KEY)
    q = normal_quantile_udf((F.col("_rank") - 0.5) / F.col("_n"))
    _ = names
    return ranked.select(KEY, "fitted", "residual", "leverage", "std_resid", "cooks", q.alias("normal_q"))


def partial_dependence(spark: SparkSession, root: str, variable: str = "AGE", grid_size: int = 50) -> DataFrame:
    """Average least-squares prediction with ``variable`` set to each grid value, others as observed."""
    rows = model_rows(StayData(spark, root))
    d = fitted_design(rows)
    G = L.gram_for(rows, d, RESPONSE)[0]
    fit = L.ols_from_gram(G, d)
    n = G[0, 0]
    shifts = L.shifts_of(d)
    means = G[0, :-1] / n + shifts        # mean of [1, design columns] in original units
    beta = np.nan_to_num(fit.beta)
    idx = [j + 1 for j in d.term_index(variable)]
    base = float(beta @ means - sum(beta[j] * means[j] for j in idx))
    kind = dict((p[0], p[1]) for p in d.predictors)[variable]
    distinct = rows.select(col(variable)).distinct().count()
    if distinct <= grid_size:
        grid = sorted(float(r[0]) for r in rows.select(col(variable).cast("double")).distinct().collect())
    else:
        qs = [(i - 0.5) / grid_size for i in range(1, grid_size + 1)]
        vals = rows.agg(F.percentile_approx(col(variable).cast("double"), qs, 1_000_000)).first()[0]
        grid = sorted(set(float(v) for v in vals))
    out = []
    for g in grid:
        if kind == "categorical":
            add = sum(beta[j + 1] for j in d.term_index(variable) if float(d.terms[j].value) == g)
        else:
            add = beta[idx[0]] * g
        out.append((variable, g, base + float(add)))
    return spark.createDataFrame(out, "variable string, value double, mean_pred double")


def collinearity_report(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Highly correlated pairs among NDX, NPR, N_CM, AGE and the comorbidity flags, with the one to drop."""
    sd = StayData(spark, root)
    cohort = sd.cohort
    names = ["NDX", "NPR", "N_CM", "AGE"] + [c for c in cohort.columns if c.startswith("CM_")]
    knowledge = {"AGE"}
    m = pairwise_moments(cohort, names)
    r = pairwise_correlation(m)
    out = []
    for i in range(len(names)):
        for j in range(i + 1, len(names)):
            if not np.isnan(r[i, j]) and abs(r[i, j]) >= threshold:
                drop = names[j] if names[j] not in knowledge else names[i]
                if drop in knowledge:
                    drop = None
                out.append((names[i], names[j], int(m["n"][i, j]), float(r[i, j]), drop))
    return spark.createDataFrame(out, "a string, b string, n bigint, r double, drop string")


def _saved_ols(spark: SparkSession, sd: StayData):
    rows = model_rows(sd)
    train = training_rows(sd, rows)
    d = fitted_design(train)
    fit = _ols(train, d)
    path = run_folder(spark, "ols_model")
    spark.createDataFrame([(d.to_json(), [None if np.isnan(b) else float(b) for b in fit.beta])],
                          "design string, beta array<double>").write.mode("overwrite").parquet(path)
    return rows, path


def score_with_saved(spark: SparkSession, rows: DataFrame, path: str, unseen_as_baseline: bool = False) -> DataFrame:
    """Score complete rows with a saved least-squares model; unseen levels fail unless mapped to baseline."""
    saved = spark.read.parquet(path).first()
    d = Design.from_json(saved["design"])
    beta = [0.0 if b is None else b for b in saved["beta"]]
    if not unseen_as_baseline:
        bad = d.unseen_levels(rows).limit(5).collect()
        if bad:
            raise ValueError(f"levels absent from training: {[(r['variable'], r['value']) for r in bad]}")
    pred = F.lit(beta[0])
    for b, e in zip(beta[1:], d.columns()):
        pred = pred + F.lit(b) * e
    return rows.select(col(KEY), pred.alias("prediction"))


def score_rows(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares model fitted on training stays, saved, reloaded and applied to test stays."""
    sd = StayData(spark, root)
    rows, path = _saved_ols(spark, sd)
    return score_with_saved(spark, test_rows(sd, rows), path)
