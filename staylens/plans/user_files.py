"""A modelling run on a user's own data file and variable spec file."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.columns import parse_decimal, strip_ws
from staylens.operators.design import complete_rows, single_valued
from staylens.operators.spec import apply_variable_spec
from staylens.plans.pipeline_jobs import MAX_NA_RATIO, REGISTRY, RunContext
from staylens.session import col, run_folder
from staylens.sources.snapshot import save_results
from staylens.sources.text import scan_delimited, scan_ragged_tsv

log = logging.getLogger(__name__)

FATE = "variable string, role string, data_type string, n_null bigint, n_lost bigint, null_ratio double, status string"


def _field(name: str):
    """A text field without surrounding blanks; NA and empty fields are null."""
    text = strip_ws(col(name))
    return F.when(~text.isin("", "NA"), text)


def _rounded_ratio(part: int, whole: int) -> float:
    """``part`` / ``whole`` with three decimals, halves rounded up; 0 for an empty table."""
    return (2000 * part + whole) // (2 * whole) / 1000 if whole else 0.0


def model_user_files(spark: SparkSession, data_path: str, spec_path: str, prefix: str | None = None,
                     module: str = "user_files", max_null_ratio: float = MAX_NA_RATIO) -> DataFrame:
    """Stepwise model of the spec's response, and what became of each included variable.

    The data is delimited text with a header, the spec tab-separated text; both must end
    in a known suffix.  Continuous variables are read as decimal numbers, and a warning
    tells how many values of each could not be read.  In order, data variables that miss
    more than ``max_null_ratio`` of their values are dropped, then rows with a null in a
    remaining variable, then predictors with a single value.  ``status`` says where each
    variable ended: response, id, sparse, constant, selected or not selected.

    The table, the fitted model, its coefficients and its steps are saved at
    ``prefix/module``.  When no rows are left, or the response has one value, there is no
    model to save, and no variable is selected.  Variables without a known role take no part.
    """
    data = scan_delimited(spark, data_path, infer=False)
    spec = scan_ragged_tsv(spark, spec_path, any_suffix=False).withColumn("spec_name", F.lit("user"))
    order = {c: i for i, c in enumerate(data.columns)}
    applied = apply_variable_spec(spec, "user", data.columns).collect()
    absent = [v["colname"] for v in applied if not v["present"]]
    if absent:
        log.warning("included variables absent from the data: %s", ", ".join(sorted(absent)))
    variables = sorted((v for v in applied if v["present"]), key=lambda v: order[v["colname"]])
    role = {v["colname"]: v["role"] for v in variables}
    kind = {v["colname"]: "categorical" if v["data_type"] == "categorical" else "continuous" for v in variables}
    responses = [n for n in role if role[n] == "response"]
    if len(responses) != 1:
        raise ValueError(f"the spec must include one response, not {len(responses)}")

    read = {n: parse_decimal(_field(n)) if kind[n] == "continuous" else _field(n) for n in role}
    counts = data.agg(F.count("*").alias("rows"), *[
        F.count_if(c).alias(f"{what}{i}") for i, n in enumerate(role)
        for what, c in (("null", _field(n).isNull()), ("lost", _field(n).isNotNull() & read[n].isNull()))]).first()
    missing = {n: (counts[f"null{i}"], counts[f"lost{i}"]) for i, n in enumerate(role)}
    for n, (_, lost) in missing.items():
        if lost:
            log.warning("%s: %d values could not be read as numbers", n, lost)
    ratio = {n: _rounded_ratio(sum(missing[n]), counts["rows"]) for n in role}
    status = {n: role[n] if role[n] in ("response", "id") else "not selected" for n in role}
    status |= {n: "sparse" for n in role if role[n] == "data" and ratio[n] > max_null_ratio}

    left = [n for n in role if role[n] in ("id", "response", "knowledge", "data") and status[n] != "sparse"]
    path = run_folder(spark, "user-rows")
    complete_rows(data.select(*[read[n].alias(n) for n in left]), left).write.parquet(path)
    rows = spark.read.parquet(path)
    single = single_valued(rows, left)
    status |= {n: "constant" for n in single if role[n] in ("knowledge", "data")}

    results = {}
    if responses[0] not in single:
        known, free = ([(n, kind[n]) for n in left if role[n] == r and n not in single] for r in ("knowledge", "data"))
        results = REGISTRY["stepwise"].run(rows, RunContext(spark, responses[0], known, free))
        chosen = {n for n, _ in known}
        for step in results["steps"].filter("variable is not null").orderBy("step").collect():
            chosen ^= {step["variable"]}
        status |= {n: "selected" for n in chosen}
    table = spark.createDataFrame([(v["colname"], v["role"], v["data_type"], *missing[v["colname"]], ratio[v["colname"]],
                                    status[v["colname"]]) for v in variables], FATE)
    save_results(spark, prefix or run_folder(spark, "runs"), module, {"variables": table, **results})
    return table
