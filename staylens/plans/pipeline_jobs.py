"""The modelling command and its steps: sparse and constant drops, screening, fitting, saving.

A modelling run applies a named variable spec to the stay cohort, splits the
stays, drops data variables with too many missing training values, optionally
screens the rest, fits a chosen model and saves every result table under a
run prefix.  Each step is also a job of its own, so a run can be traced.
Screeners and models are looked up by name in a registry that users extend
with their own stages and settings.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.models import linear as L
from staylens.models import penalized as PZ
from staylens.models.fitted import (REGRESSION_FOREST, SURVIVAL_FOREST, design_features, forest_model,
                                    linear_model, score_model)
from staylens.models.regression_forest import grow_regression_forest
from staylens.models.survival_forest import grow_forest
from staylens.operators import sampling as S
from staylens.operators.evaluation import concordance
from staylens.operators.design import INTERCEPT, complete_rows, fit_design
from staylens.operators.profile import cardinality_profile
from staylens.operators.screening import spearman_screen as screen_by_spearman
from staylens.plans import forest_jobs as FJ
from staylens.plans import model_jobs as M
from staylens.plans.more_models import EVENT, cox_fit
from staylens.plans.prep_jobs import FOLDS, SEED, TEST_SHARE, training_rows
from staylens.plans.screen import kept_data_features, sparse_feature_decision
from staylens.plans.stays import KEY, RESPONSE, StayData
from staylens.session import col, run_folder
from staylens.sources.snapshot import save_results

SPEC = "stay_los"
MAX_NA_RATIO = 0.15
CUTOFF = 0.05


# ---------------------------------------------------------------- step jobs

def _training_table(sd: StayData, spec_name: str = SPEC):
    table, vs = sd.model_table(spec_name)
    train = training_rows(sd, table).persist()
    return train, vs


def _sparse_decision(train: DataFrame, vs) -> DataFrame:
    return sparse_feature_decision(train, [n for n, _ in vs.knowledge], [n for n, _ in vs.data], MAX_NA_RATIO)


def drop_sparse_features(spark: SparkSession, root: str) -> DataFrame:
    """Null share of each spec predictor over training stays; data ones above 0.15 are dropped."""
    train, vs = _training_table(StayData(spark, root))
    return _sparse_decision(train, vs)


def _complete_training(sd: StayData):
    train, vs = _training_table(sd)
    decision = _sparse_decision(train, vs)
    data = kept_data_features(decision, [n for n, _ in vs.data])
    predictors = [n for n, _ in vs.knowledge] + data
    complete = complete_rows(train, [RESPONSE] + predictors)
    return train, complete, vs, predictors, data


def complete_cases(spark: SparkSession, root: str) -> DataFrame:
    """Training stays complete in length of stay and every surviving predictor, with before/after counts."""
    train, complete, _, _, _ = _complete_training(StayData(spark, root))
    before = train.count()
    after = complete.count()
    return complete.select(col(KEY), F.lit(before).cast("bigint").alias("n_before"),
                           F.lit(after).cast("bigint").alias("n_after"))


def drop_constant_features(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of each predictor over the complete training stays; single-valued ones are dropped."""
    _, complete, _, predictors, _ = _complete_training(StayData(spark, root))
    prof = cardinality_profile(complete.select(*[col(p) for p in predictors]))
    return prof.select(F.col("column").alias("variable"), "n_distinct",
                       (F.col("n_distinct") > 1).alias("kept"))


def spearman_screen(spark: SparkSession, root: str) -> DataFrame:
    """Spearman test of each kept data variable against length of stay over the training stays."""
    train, vs = _training_table(StayData(spark, root))
    data = kept_data_features(_sparse_decision(train, vs), [n for n, _ in vs.data])
    return screen_by_spearman(train, RESPONSE, data, CUTOFF)


# ---------------------------------------------------------------- stage registry

@dataclass
class Stage:
    """A named screener or model with default settings; ``run(rows, context, **settings)``."""

    name: str
    kind: str                     # "screen" or "model"
    run: Callable
    defaults: dict = field(default_factory=dict)


REGISTRY: dict[str, Stage] = {}


def register_stage(name: str, kind: str, run: Callable, **defaults) -> Stage:
    """Add (or replace) a screener or model that modelling runs can choose by name."""
    if kind not in ("screen", "model"):
        raise ValueError("kind must be 'screen' or 'model'")
    REGISTRY[name] = Stage(name, kind, run, defaults)
    return REGISTRY[name]


@dataclass
class RunContext:
    """What a stage sees: the response, knowledge and data predictors (name, kind)."""

    spark: SparkSession
    response: str
    knowledge: list[tuple[str, str]]
    data: list[tuple[str, str]]


def _spearman_stage(rows: DataFrame, ctx: RunContext, cutoff: float = CUTOFF) -> tuple[list[str], DataFrame]:
    res = screen_by_spearman(rows, ctx.response, [n for n, _ in ctx.data], cutoff).persist()
    keep = {r["feature"] for r in res.filter("kept").select("feature").collect()}
    return [n for n, _ in ctx.data if n in keep], res


def _design_for(rows: DataFrame, ctx: RunContext):
    preds = [(n, k, "knowledge") for n, k in ctx.knowledge] + [(n, k, "data") for n, k in ctx.data]
    d = fit_design(rows, preds)
    return L.with_response_mean(rows, d, ctx.response)


def _ols_stage(rows: DataFrame, ctx: RunContext) -> dict[str, DataFrame]:
    d = _design_for(rows, ctx)
    fit = L.ols_from_gram(L.gram_for(rows, d, ctx.response)[0], d)
    tab = ctx.spark.createDataFrame(fit.table(), "term string, estimate double, std_error double, "
                                                 "t_value double, p_value double")
    return {"coefficients": tab, "model": linear_model(ctx.spark, d, fit.beta)}


def _stepwise_stage(rows: DataFrame, ctx: RunContext) -> dict[str, DataFrame]:
    d = _design_for(rows, ctx)
    gram = L.gram_for(rows, d, ctx.response)[0]
    steps = L.stepwise_aic(gram, d)
    chosen: set[str] = set()
    for _, _, variable, *_ in steps[1:]:
        chosen ^= {variable}  # each step adds the variable or drops it
    fit = L.ols_from_gram(gram, d, [0, *[j + 1 for j, t in enumerate(d.terms) if t.role == "knowledge" or t.variable in chosen]])
    coefficients = [row for row in fit.table() if row[1] is not None]
    return {"coefficients": ctx.spark.createDataFrame(coefficients, "term string, estimate double, std_error double, "
                                                                    "t_value double, p_value double"),
            "model": linear_model(ctx.spark, d, fit.beta), "steps": ctx.spark.createDataFrame(steps, "step int, action string, variable string, df int, "
                                                      "rss double, resid_df bigint, aic double")}


def _enet_stage(rows: DataFrame, ctx: RunContext, alpha: float = 0.5, folds: int = FOLDS,
                seed: int = SEED) -> dict[str, DataFrame]:
    d = _design_for(rows, ctx)
    G = L.gram_for(rows, d, ctx.response)[0]
    m = PZ.moments(G)
    v = PZ.rescale_penalty(d.penalty)
    lams = PZ.lambda_grid(PZ.lambda_max(m, v, alpha), m.n, len(v))
    B, a0, _ = PZ.enet_path(m, v, lams, alpha)
    folded = S.kfold_assign(rows, folds, seed)
    cols = d.columns(shifted=True) + [col(ctx.response).cast("double") - d.means["__y__"]]
    from staylens.models.gram import gram_pass
    grams = gram_pass(folded, cols, F.col("fold"))
    mean, se, _ = PZ.cv_curve(grams, v, lams, alpha)
    best, one = PZ.pick_lambdas(lams, mean, se)
    icpt = PZ.original_intercepts(a0, B, d)
    coefs = [(INTERCEPT, float(icpt[best]))] + [(t.name, float(B[best, j])) for j, t in enumerate(d.terms)]
    curve = [(i + 1, float(l), float(mean[i]), float(se[i]), i == best, i == one) for i, l in enumerate(lams)]
    return {"coefficients": ctx.spark.createDataFrame(coefs, "term string, estimate double"),
            "model": linear_model(ctx.spark, d, np.r_[icpt[best], B[best]]), "cv_curve": ctx.spark.createDataFrame(curve, "lambda_index int, lambda double, cv_mean double, "
                                                         "cv_se double, is_min boolean, is_1se boolean")}


def _group_stage(rows: DataFrame, ctx: RunContext, penalty: str = "cMCP", alpha: float = M.GROUP_ALPHA,
                 lambdas: int = 100) -> dict[str, DataFrame]:
    """Group-penalised path of which the least GCV chooses the model."""
    d = _design_for(rows, ctx)
    gram = L.gram_for(rows, d, ctx.response)[0]
    m, groups = PZ.moments(gram), d.groups
    lams = PZ.lambda_grid(PZ.group_lambda_max(m, groups, penalty, alpha) * 1.0001, m.n, len(groups), lambdas)
    B, a0, _ = PZ.group_descent(m, groups, lams, penalty, alpha=alpha, tol=1e-6)
    gcv = PZ.criteria(gram, a0, B, (1 + (B != 0).sum(axis=1)).astype(float))["gcv"]
    best = int(np.argmin(gcv))
    beta = np.r_[PZ.original_intercepts(a0, B, d)[best], B[best]]
    path = [(i + 1, float(lam), float(g), i == best) for i, (lam, g) in enumerate(zip(lams, gcv, strict=True))]
    return {"coefficients": _coefficient_table(ctx, d, beta), "model": linear_model(ctx.spark, d, beta),
            "criterion": ctx.spark.createDataFrame(path, "lambda_index int, lambda double, gcv double, chosen boolean")}


def _coefficient_table(ctx: RunContext, d, beta: np.ndarray) -> DataFrame:
    return ctx.spark.createDataFrame(list(zip([INTERCEPT, *d.names], map(float, beta), strict=True)),
                                     "term string, estimate double")


def _cox_stage(rows: DataFrame, ctx: RunContext, alpha: float = 0.5, folds: int = 3, lambdas: int = 10,
               ratio: float = 0.1) -> dict[str, DataFrame]:
    """Cox path of which the least held-out deviance chooses the model; the prediction is the log hazard ratio."""
    d = _design_for(rows, ctx)
    lams, path, deviance = cox_fit(rows, d, alpha, folds, nlambda=lambdas, ratio=ratio)
    mean = deviance.mean(axis=1)
    beta = np.r_[0.0, path[int(np.argmin(mean)), 0]]
    curve = [(i + 1, float(lam), float(m)) for i, (lam, m) in enumerate(zip(lams, mean, strict=True))]
    return {"coefficients": _coefficient_table(ctx, d, beta), "model": linear_model(ctx.spark, d, beta),
            "cv_curve": ctx.spark.createDataFrame(curve, "lambda_index int, lambda double, cv_mean double")}


def _random_forest_stage(rows: DataFrame, ctx: RunContext, trees: int = 1000, seed: int = SEED) -> dict[str, DataFrame]:
    d = _design_for(rows, ctx)
    # A third of the features is tried at each split.  The whole row tells which trees draw it, since a run may name no key.
    keyed = rows.withColumn("_draw", F.xxhash64(*[col(c) for c in rows.columns]))
    features, names = design_features(keyed, d, "_draw", ctx.response)
    forest = grow_regression_forest(features, names, "_draw", ctx.response, trees, tries=math.ceil(len(names) / 3), seed=seed)
    return {"model": forest_model(ctx.spark, REGRESSION_FOREST, d, forest.path)}


def _survival_forest_stage(rows: DataFrame, ctx: RunContext, trees: int = 1000) -> dict[str, DataFrame]:
    d = _design_for(rows, ctx)
    features, names = design_features(rows, d, KEY, ctx.response, EVENT)
    forest = grow_forest(features, names, KEY, ctx.response, EVENT, trees)
    return {"model": forest_model(ctx.spark, SURVIVAL_FOREST, d, forest.path)}


register_stage("spearman", "screen", _spearman_stage, cutoff=CUTOFF)
register_stage("ols", "model", _ols_stage)
register_stage("stepwise_aic", "model", _stepwise_stage)
register_stage("stepwise", "model", _stepwise_stage)
register_stage("group_penalized", "model", _group_stage)
register_stage("cox_elastic_net", "model", _cox_stage)
register_stage("random_forest", "model", _random_forest_stage)
register_stage("survival_forest", "model", _survival_forest_stage)
register_stage("elastic_net", "model", _enet_stage, alpha=0.5, folds=FOLDS, seed=SEED)


# ---------------------------------------------------------------- the modelling command

def modelling_run(spark: SparkSession, root: str, spec_name: str = SPEC, model: str = "ols",
                  screener: str | None = "spearman", prefix: str | None = None, module: str | None = None,
                  test_share: float = TEST_SHARE, seed: int = SEED, settings: dict | None = None) -> DataFrame:
    """Spec, coercion, split, sparse drop, optional screen, fit, save; returns what was saved.

    ``settings`` maps a stage name to settings that override its defaults.
    Results are written at ``prefix/module/<result>``, replacing earlier runs.
    """
    settings = settings or {}
    rows, _, ctx, results = prepared_rows(spark, root, spec_name, screener, test_share, seed, settings)
    rows = rows.persist()
    st = REGISTRY[model]
    results.update(st.run(rows, ctx, **{**st.defaults, **settings.get(model, {})}))
    prefix = prefix or run_folder(spark, "runs")
    return save_results(spark, prefix, module or f"{screener or 'none'}_{model}", results)


def prepared_rows(spark: SparkSession, root: str, spec_name: str, screener: str | None, test_share: float, seed: int,
                  settings: dict, extra: list[str] | None = None) -> tuple[DataFrame, DataFrame, RunContext, dict]:
    """What every model of a run starts from: complete training and test rows, the predictors, and results so far."""
    sd = StayData(spark, root)
    if spec_name == "icu_los":
        from staylens.operators import icu as I
        vs = sd.variable_spec(spec_name)
        table = I.status_flags(I.coerce_numbers(sd.icu))
        key = "patientUnitStayID"
    else:
        table, vs = sd.model_table(spec_name, extra)
        key = KEY
    if not vs.responses:
        raise ValueError(f"spec {spec_name!r} names no response")
    response = vs.responses[0]
    kinds = dict(vs.knowledge + vs.data)
    cont = [n for n, k in kinds.items() if k == "continuous"]
    table = table.select(*[col(c).try_cast("double").alias(c) if c in cont + [response] else col(c)
                           for c in table.columns])
    split = S.holdout_split(table.select(col(key).alias(key)), test_share, seed, key)
    train = table.join(split.filter(~F.col("is_test")).select(key), key, "left_semi").persist()
    knowledge = [n for n, _ in vs.knowledge]
    data = [n for n, _ in vs.data if n != response]
    decision = sparse_feature_decision(train, knowledge, data, MAX_NA_RATIO).persist()
    kept = kept_data_features(decision, data)
    ctx = RunContext(spark, response, vs.knowledge, [(n, kinds[n]) for n in kept])
    results: dict[str, DataFrame] = {"sparse_features": decision}
    if screener:
        st = REGISTRY[screener]
        chosen, screen_table = st.run(train, ctx, **{**st.defaults, **settings.get(screener, {})})
        results["screening"] = screen_table
        ctx.data = [(n, kinds[n]) for n in chosen]
    names = [response] + [n for n, _ in ctx.knowledge + ctx.data]
    rows = _drop_constants(complete_rows(train, names), ctx)
    test = table.join(split.filter("is_test").select(key), key, "left_semi")
    return rows, complete_rows(test, names), ctx, results


# The catalogued models and the measure that fits what they predict.
CATALOGUE = {"random_forest": "mse", "survival_forest": "concordance", "stepwise": "mse", "group_penalized": "mse",
             "cox_elastic_net": "concordance", "elastic_net": "mse"}


def compare_models(spark: SparkSession, root: str, prefix: str | None = None, settings: dict | None = None) -> DataFrame:
    """Every catalogued model, fitted on the same training stays, saved, and measured on the same held-out stays.

    Models of length of stay show their squared error beside that of the training mean,
    models of time to death their concordance beside 0.5.  Unless ``settings`` say otherwise, the
    regression forest has 100 trees and the group-penalised path 20 lambdas.
    """
    settings = {"random_forest": {"trees": 100}, "group_penalized": {"lambdas": 20}, **(settings or {})}
    prefix = prefix or run_folder(spark, "comparison")
    rows, test, ctx, results = prepared_rows(spark, root, SPEC, "spearman", TEST_SHARE, SEED, settings, [EVENT])
    used = [col(n) for n in dict.fromkeys([KEY, ctx.response, EVENT, *[n for n, _ in ctx.knowledge + ctx.data]])]
    for name, part in (("train", rows), ("test", test)):
        part.select(*used).write.parquet(f"{prefix}/rows/{name}")
    rows, test = (spark.read.parquet(f"{prefix}/rows/{name}").persist() for name in ("train", "test"))
    counts = rows.count(), test.count()
    mean = rows.agg(F.avg(col(ctx.response))).first()[0] or 0.0
    found = []
    for name, metric in CATALOGUE.items():
        stage = REGISTRY[name]
        fitted = stage.run(rows, ctx, **{**stage.defaults, **settings.get(name, {})})
        save_results(spark, prefix, name, {**results, **fitted})
        scores = score_model(spark.read.parquet(f"{prefix}/{name}/model"), test, KEY).join(
            test.select(KEY, col(ctx.response).alias("time"), EVENT), KEY)
        if metric == "concordance":
            value, baseline = concordance(scores, "time", EVENT, "prediction")[0], 0.5
        else:
            errors = [F.avg((F.col("time") - p) ** 2) for p in (F.col("prediction"), F.lit(mean))]
            value, baseline = scores.agg(*errors).first()
        found.append((name, metric, *counts, value, baseline))
    return spark.createDataFrame(found, "model string, metric string, n_train long, n_test long, value double, baseline double")


def _drop_constants(rows: DataFrame, ctx: RunContext) -> DataFrame:
    names = [n for n, _ in ctx.knowledge + ctx.data]
    if not names:
        return rows
    row = rows.agg(*[F.min(col(n).cast("string")).alias(f"a{i}") for i, n in enumerate(names)],
                   *[F.max(col(n).cast("string")).alias(f"b{i}") for i, n in enumerate(names)]).first()
    single = {n for i, n in enumerate(names) if row[f"a{i}"] == row[f"b{i}"]}
    ctx.knowledge = [p for p in ctx.knowledge if p[0] not in single]
    ctx.data = [p for p in ctx.data if p[0] not in single]
    return rows


def run_modelling(spark: SparkSession, root: str) -> DataFrame:
    """Default run: 'stay_los' spec, 30% holdout, sparse drop, Spearman screen, least squares."""
    return modelling_run(spark, root, model="ols", screener="spearman")


def _pearson_stage(rows: DataFrame, ctx: RunContext, min_abs_r: float = 0.05) -> tuple[list[str], DataFrame]:
    """Example user screener: keep data variables whose |Pearson r| with the response is large enough."""
    names = [n for n, _ in ctx.data]
    y = col(ctx.response).cast("double")
    long = rows.select(y.alias("_y"), *[col(n).cast("double").alias(n) for n in names]) \
        .unpivot("_y", names, "feature", "_x").filter(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    res = long.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.corr("_x", "_y").alias("r"))
    res = res.withColumn("kept", F.coalesce(F.abs("r") >= min_abs_r, F.lit(False))).persist()
    keep = {r["feature"] for r in res.filter("kept").select("feature").collect()}
    return [n for n in names if n in keep], res


def custom_stage(spark: SparkSession, root: str) -> DataFrame:
    """A user's own screener, registered by name with a setting overridden, driving a modelling run."""
    register_stage("pearson_abs", "screen", _pearson_stage, min_abs_r=0.05)
    return modelling_run(spark, root, model="ols", screener="pearson_abs",
                         settings={"pearson_abs": {"min_abs_r": 0.02}})


def result_store(spark: SparkSession, root: str, prefix: str | None = None, module: str = "spearman_ols") -> DataFrame:
    """Length-of-stay screening and least-squares coefficients saved under prefix/module/result."""
    from staylens.plans.prep_jobs import _screen
    sd = StayData(spark, root)
    screening = _screen(sd, RESPONSE, [])
    rows = M.model_rows(sd)
    fit = M._ols(rows, M.fitted_design(rows))
    coefs = spark.createDataFrame(fit.table(), "term string, estimate double, std_error double, "
                                               "t_value double, p_value double")
    prefix = prefix or run_folder(spark, "results")
    return save_results(spark, prefix, module, {"screening": screening, "coefficients": coefs})


# ---------------------------------------------------------------- reports

def path_report(spark: SparkSession, root: str) -> DataFrame:
    """Coefficient paths, CV curve and GCV by log lambda with the CV and GCV choices marked."""
    rows = M.model_rows(StayData(spark, root))
    d = M.fitted_design(rows)
    G, v, lams, B, a0 = M._path(rows, d)
    _, grams = M.fold_grams(rows, d)
    mean, se, _ = PZ.cv_curve(grams, v, lams, M.ALPHA)
    best, _ = PZ.pick_lambdas(lams, mean, se)
    df = 1 + (B != 0).sum(axis=1)
    cr = PZ.criteria(G, a0, B, df.astype(float))
    gbest = min(range(len(lams)), key=lambda i: (cr["gcv"][i], -lams[i]))
    data_idx = [j for j, t in enumerate(d.terms) if t.role == "data"]
    out = []
    for i, lam in enumerate(lams):
        nz = int(sum(1 for j in data_idx if B[i, j] != 0))
        for j in data_idx:
            out.append((i + 1, math.log(lam), d.terms[j].name, float(B[i, j]), nz, float(mean[i]),
                        float(cr["gcv"][i]), i == best, i == gbest))
    return spark.createDataFrame(out, "lambda_index int, log_lambda double, term string, coefficient double, "
                                      "n_nonzero int, cv_mean double, gcv double, is_min boolean, is_gcv boolean")


def screen_and_fit_cv(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """K-fold CV of screening plus least squares: each fold screens and fits on the other folds only."""
    sd = StayData(spark, root)
    train, vs = _training_table(sd)
    kinds = dict(vs.knowledge + vs.data)
    decision = _sparse_decision(train, vs)
    data = kept_data_features(decision, [n for n, _ in vs.data])
    folded = S.kfold_assign(train, k, SEED).persist()
    out = []
    for f in range(1, k + 1):
        fit_rows = folded.filter(F.col("fold") != f)
        ctx = RunContext(spark, RESPONSE, list(vs.knowledge), [(n, kinds[n]) for n in data])
        chosen, _ = _spearman_stage(fit_rows, ctx)
        ctx.data = [(n, kinds[n]) for n in chosen]
        names = [RESPONSE] + [n for n, _ in ctx.knowledge + ctx.data]
        rows = complete_rows(fit_rows, names)
        rows = _drop_constants(rows, ctx)
        d = _design_for(rows, ctx)
        fit = L.ols_from_gram(L.gram_for(rows, d, RESPONSE)[0], d)
        beta = np.nan_to_num(fit.beta)
        held = complete_rows(folded.filter(F.col("fold") == f), names)
        # Levels unseen in the fitting folds score as the baseline.
        pred = F.lit(float(beta[0]))
        for b, e in zip(beta[1:], d.columns()):
            pred = pred + F.lit(float(b)) * e
        err = held.agg(F.count(F.lit(1)).alias("n"),
                       F.avg((col(RESPONSE).cast("double") - pred) ** 2).alias("mse")).first()
        out.append((f, int(rows.count()), int(err["n"]), len(ctx.data), float(err["mse"] or float("nan"))))
    return spark.createDataFrame(out, "fold int, n_fit bigint, n_heldout bigint, n_features int, mse double")


def holdout_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Held-out MSE and R^2 of least squares, probit misclassification and survival-forest concordance."""
    from staylens.operators.evaluation import regression_metrics
    from staylens.plans import more_models as X
    sd = StayData(spark, root)
    rows, path = M._saved_ols(spark, sd)
    from staylens.plans.prep_jobs import test_rows
    test = test_rows(sd, rows)
    scored = M.score_with_saved(spark, test, path).join(test.select(col(KEY), col(RESPONSE)), KEY)
    n, mse, r2 = regression_metrics(scored, RESPONSE, "prediction")
    out = [("ols", "mse", n, mse), ("ols", "r2", n, r2)]
    pn, miss = X.probit_holdout_misclassification(spark, sd)
    out.append(("probit", "misclassification", pn, miss))
    risk, test_rows_sf = FJ.survival_forest_scores(spark, sd)
    c, cn = concordance(risk.join(test_rows_sf, KEY), "time", "died", "risk")
    out.append(("survival_forest", "concordance", cn, c))
    return spark.createDataFrame(out, "model string, metric string, n bigint, value double")
