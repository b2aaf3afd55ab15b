"""Cohort-preparation and profiling jobs over a folder of raw stay extracts.

Each job takes a Spark session and the folder holding the extracts as
``<name>.parquet`` and returns a DataFrame.  Jobs that write results put them
under a fresh folder below the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.columns import capitalize_words as cap_words
from staylens.functions.columns import null_safe_add as add0
from staylens.operators import cohort as C
from staylens.operators import icu as I
from staylens.operators import profile as P
from staylens.operators import records as R
from staylens.operators import sampling as S
from staylens.operators.screening import mid_rank as rank_by
from staylens.plans.screen import screen_after_sparse_drop
from staylens.plans.stays import KEY, RESPONSE, StayData
from staylens.session import col, run_folder
from staylens.sources import snapshot, text

# Default split settings of the modelling runs.
TEST_SHARE = 0.3
SEED = 123
FOLDS = 10
CONTROLS = 3000
REPEATED = ["VisitLink", "DaysToEvent", "LOS", "DISPUNIFORM"]


def ingest_stay_core(spark: SparkSession, root: str) -> DataFrame:
    """Validate the short extract and write one row per stay (conflicting keys left out)."""
    sd = StayData(spark, root)
    table, _report = R.ingest_stay_core(sd.core, run_folder(spark, "stay_core"))
    return table


def prepare_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Whole preparation: merge, exclude, count, crosswalk, multi-hot, died; export names and table."""
    sd = StayData(spark, root)
    out = run_folder(spark, "prepared")
    prepared = sd.full_model_table
    R.write_variable_list(prepared, out + "/variables")
    prepared.write.mode("overwrite").parquet(out + "/table")
    return spark.read.parquet(out + "/table")


def cohort_exclusion(spark: SparkSession, root: str) -> DataFrame:
    """Merged stays whose core disposition is neither 2 (transfer) nor 7 (left against advice)."""
    c = C.cohort_filter(StayData(spark, root).merged, "DISPUNIFORM.x")
    return c.select(KEY, col("DISPUNIFORM.x").alias("DISPUNIFORM"), col("LOS.x").alias("LOS_core"),
                    col("LOS.y").alias("LOS_full"))


def derive_died(spark: SparkSession, root: str) -> DataFrame:
    """In-hospital death (core disposition 20) and the core length of stay per cohort stay."""
    c = StayData(spark, root).cohort
    return c.select(KEY, col("LOS.x").alias("time"), "died")


def comorbidity_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of comorbidity flags per current stay; null when any flag is null."""
    return C.comorbidity_count(StayData(spark, root).current).select(KEY, "N_CM")


def crosswalk_codes(spark: SparkSession, root: str) -> DataFrame:
    """Condition category of every coded diagnosis slot of every current stay."""
    sd = StayData(spark, root)
    return C.crosswalk_codes(sd.current, sd.crosswalk)


def code_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct secondary codes per family with the stays holding them."""
    sd = StayData(spark, root)
    return C.code_vocabulary(sd.current, sd.crosswalk)


def secondary_code_sets(spark: SparkSession, root: str) -> DataFrame:
    """Per current stay and family, the sorted distinct secondary codes."""
    sd = StayData(spark, root)
    return C.secondary_code_sets(sd.current, sd.crosswalk)


def multi_hot_codes(spark: SparkSession, root: str) -> DataFrame:
    """One 0/1 column per secondary code of the learned vocabulary, per current stay."""
    sd = StayData(spark, root)
    return C.multi_hot(sd.current.select(KEY), sd.code_sets, sd.vocabulary)


def apply_variable_spec(spark: SparkSession, root: str, spec_name: str = "stay_los") -> DataFrame:
    """Included variables of a spec with normalised roles and types and presence in the data."""
    return StayData(spark, root).applied_spec(spec_name)


def coerce_icu_numbers(spark: SparkSession, root: str) -> DataFrame:
    """ICU predictions and actuals read from text as doubles."""
    icu = I.coerce_numbers(StayData(spark, root).icu)
    return icu.select("patientUnitStayID", *I.TEXT_NUMBERS)


def coercion_report(spark: SparkSession, root: str) -> DataFrame:
    """Per coerced ICU column: null text, unreadable text and sentinel counts."""
    return I.coercion_report(StayData(spark, root).icu)


def link_icu_stays(spark: SparkSession, root: str) -> DataFrame:
    """ICU stays with the facts of their current hospital stay (null when unmatched)."""
    sd = StayData(spark, root)
    return I.link_icu_stays(sd.icu, sd.current)


def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per column of the current stays."""
    return P.missing_profile(StayData(spark, root).current)


def cardinality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct non-null values per column of the current stays."""
    return P.cardinality_profile(StayData(spark, root).current)


def approx_cardinality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct values per column of the full extract as read."""
    return P.approx_cardinality_profile(StayData(spark, root).detail)


def disposition_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Stays per disposition level of the short extract (exact repeats once)."""
    return P.frequency_table(StayData(spark, root).core.dropDuplicates(), "DISPUNIFORM")


def code_slot_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per diagnosis code: the slot positions it occupies and the stays holding it."""
    return P.code_slot_coverage(StayData(spark, root).current)


def columns_identical(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of the columns repeated in both extracts across merged stays."""
    return R.repeated_column_agreement(StayData(spark, root).merged, REPEATED)


def export_variable_list(spark: SparkSession, root: str) -> DataFrame:
    """Column names and types of the merged table, also written as a text file."""
    merged = StayData(spark, root).merged
    return R.write_variable_list(merged, run_folder(spark, "variables"))


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Exact seeded 30% test share of cohort stays."""
    c = StayData(spark, root).cohort.select(KEY)
    return S.holdout_split(c, TEST_SHARE, SEED)


def approx_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Per-stay seeded test draw with probability 0.3."""
    c = StayData(spark, root).cohort.select(KEY)
    return S.approx_holdout_split(c, TEST_SHARE, SEED)


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Exact 30% test share inside the died and survived groups."""
    c = StayData(spark, root).cohort.select(KEY, "died")
    return S.stratified_split(c, TEST_SHARE, SEED, ["died"]).select(KEY, "died", "is_test")


def training_rows(sd: StayData, df: DataFrame) -> DataFrame:
    """Rows of ``df`` whose stay is on the training side of the holdout split."""
    split = S.holdout_split(sd.cohort.select(KEY), TEST_SHARE, SEED)
    return df.join(split.filter(~F.col("is_test")).select(KEY), KEY, "left_semi")


def test_rows(sd: StayData, df: DataFrame) -> DataFrame:
    """Rows of ``df`` whose stay is on the test side of the holdout split."""
    split = S.holdout_split(sd.cohort.select(KEY), TEST_SHARE, SEED)
    return df.join(split.filter(F.col("is_test")).select(KEY), KEY, "left_semi")


def kfold_assign(spark: SparkSession, root: str) -> DataFrame:
    """Ten seeded near-equal folds over the training stays."""
    sd = StayData(spark, root)
    train = training_rows(sd, sd.cohort.select(KEY))
    return S.kfold_assign(train, FOLDS, SEED).select(KEY, "fold")


def case_control_sample(spark: SparkSession, root: str) -> DataFrame:
    """Every death plus 3,000 seeded random survivors."""
    c = StayData(spark, root).cohort.select(KEY, "died")
    return S.case_control_sample(c, "died", CONTROLS, SEED).select(KEY, "died")


def mid_rank(spark: SparkSession, root: str) -> DataFrame:
    """Average-tie ranks of cohort stays by core length of stay."""
    return rank_by(StayData(spark, root).cohort, "LOS.x")


def fill_missing_procedure(spark: SparkSession, root: str) -> DataFrame:
    """Primary procedure category of each current stay, 0 where none is recorded."""
    cur = StayData(spark, root).current
    return C.fill_missing(cur.select(KEY, "PRCCS1"), {"PRCCS1": 0})


def rename_plan(names: list[str], pattern: str, replacement: str) -> list[tuple[int, str, str]]:
    """(position, old, new) with only the first match of ``pattern`` replaced; fails on clashes."""
    rx = re.compile(pattern)
    plan = [(i + 1, n, rx.sub(replacement, n, count=1)) for i, n in enumerate(names)]
    new = [p[2] for p in plan]
    if len(set(new)) != len(new):
        dup = sorted({n for n in new if new.count(n) > 1})
        raise ValueError(f"renaming makes duplicate names: {dup}")
    return plan


def rename_columns(spark: SparkSession, root: str, pattern: str = r"\.y$",
                   replacement: str = "_full") -> DataFrame:
    """Rename merged-table columns by pattern (first match per name) and list old and new names."""
    merged = StayData(spark, root).merged
    plan = rename_plan(merged.columns, pattern, replacement)
    return spark.createDataFrame(plan, "position int, old_name string, new_name string")


def null_safe_add(spark: SparkSession, root: str) -> DataFrame:
    """Diagnoses plus procedures per current stay, a missing side counting as zero."""
    cur = StayData(spark, root).current
    return cur.select(KEY, add0(col("NDX"), col("NPR")).cast("int").alias("n_codes"))


def capitalize_words(spark: SparkSession, root: str) -> DataFrame:
    """Spec comments with each word's first letter upper-cased."""
    spec = StayData(spark, root).spec.filter(F.col("comment").isNotNull())
    return spec.select("spec_name", "colname", cap_words(F.col("comment")).alias("comment"))


def attrition_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows left after each preparation step, from raw extracts to the cohort."""
    sd = StayData(spark, root)
    complete = F.count("N_CM").alias("complete")
    cohort = sd.cohort.agg(F.count("*").alias("n"), F.count_if(F.col("died") == 1).alias("events"), complete).first()
    steps = [
        ("core_rows", sd.core.count(), False),
        ("core_stays", sd.core.dropDuplicates().count(), True),
        ("detail_rows", sd.detail.count(), False),
        ("current_stays", sd.current.count(), True),
        ("merged", sd.merged.count(), True),
        ("cohort", cohort["n"], True),
        ("events", cohort["events"], False),
        ("complete_n_cm", cohort["complete"], True),
    ]
    rows = []
    for i, (name, n, chained) in enumerate(steps):
        lost = steps[i - 1][1] - n if chained else None
        rows.append((i + 1, name, n, lost))
    return spark.createDataFrame(rows, "step int, name string, n_rows bigint, n_lost bigint")


def resubmission_changes(spark: SparkSession, root: str) -> DataFrame:
    """Stays submitted more than once and the columns their latest submission changed."""
    return R.resubmission_changes(StayData(spark, root).detail)


def table_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Merged table written as Parquet and reloaded; per column the before/after counts."""
    return snapshot.table_snapshot(StayData(spark, root).merged, run_folder(spark, "snapshot"))


def _screen(sd: StayData, response: str, exclude: list[str]) -> DataFrame:
    mt, vs = sd.model_table("stay_los", extra=[response])
    mt = mt.persist()
    return screen_after_sparse_drop(mt, response, [n for n, _ in vs.knowledge],
                                    [n for n, _ in vs.data], exclude=exclude)


def los_screen(spark: SparkSession, root: str) -> DataFrame:
    """Candidate factors ranked by Spearman association with length of stay; result saved."""
    res = _screen(StayData(spark, root), RESPONSE, [])
    out = run_folder(spark, "los_screen")
    res.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def mortality_screen(spark: SparkSession, root: str) -> DataFrame:
    """Candidate factors ranked by Spearman association with in-hospital death."""
    return _screen(StayData(spark, root), "died", ["DISPUNIFORM.x"])


def charges_screen(spark: SparkSession, root: str) -> DataFrame:
    """Candidate factors ranked by Spearman association with total charges."""
    return _screen(StayData(spark, root), "TOTCHG", ["LOS.x", "LOS.y"])


def icu_los_screen(spark: SparkSession, root: str) -> DataFrame:
    """ICU features screened against ICU length of stay after reading numbers from text."""
    from staylens.operators.screening import spearman_screen
    sd = StayData(spark, root)
    icu = I.status_flags(I.coerce_numbers(sd.icu))
    vs = sd.variable_spec("icu_los")
    response = vs.responses[0] if vs.responses else "actualICULOS"
    feats = [n for n, _ in vs.data if n != response]
    return spearman_screen(icu, response, feats)


def sink_delimited(spark: SparkSession, root: str) -> DataFrame:
    """The length-of-stay screen written as tab-separated text and read back."""
    res = _screen(StayData(spark, root), RESPONSE, [])
    out = run_folder(spark, "screen_tsv")
    text.sink_delimited(res, out, "feature")
    return text.read_sunk(spark, out)


def set_difference(spark: SparkSession, root: str) -> DataFrame:
    """Core stays that the full extract does not confirm: distinct rows equal to none of its rows; nulls are equal."""
    shared = ["KEYCSV", "VisitLink", "DaysToEvent", "LOS", "DISPUNIFORM"]
    data = StayData(spark, root)
    return data.core.select(shared).subtract(data.detail.select(shared))


def sorted_preview(spark: SparkSession, root: str, by: str = "VisitLink", rows: int = 6, columns: int = 6) -> DataFrame:
    """The first ``rows`` rows and ``columns`` columns of the distinct core stays by ``by``, missing values first."""
    core = StayData(spark, root).core.dropDuplicates()
    order = [col(by).asc_nulls_first(), col(KEY).asc()]
    first = core.orderBy(*order).limit(rows)
    position = F.row_number().over(Window.orderBy(*order)).alias("position")
    return first.select(position, *[col(c) for c in core.columns[:columns]])
