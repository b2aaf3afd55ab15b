"""Plan checks: stay-level jobs keep row work in the JVM or in Arrow batches."""

from __future__ import annotations

import pytest

from staylens.plans import model_jobs as M
from staylens.plans import prep_jobs as P


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [P.cohort_exclusion, P.holdout_split, P.kfold_assign, P.mid_rank,
                                 P.comorbidity_count, P.crosswalk_codes, P.missing_profile, M.design_matrix])
def test_no_row_at_a_time_python(spark, small, job):
    plan = _plan(job(spark, small))
    assert "BatchEvalPython" not in plan


def test_scan_prunes_columns(spark, small):
    plan = _plan(P.coercion_report(spark, small))
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read
    assert all("apacheScore" not in line and "patientID" not in line for line in read)


def test_current_stays_read_only_used_columns(spark, small):
    from staylens.operators.records import current_stays
    from staylens.sources.tables import load
    plan = current_stays(load(spark, small, "stay_detail")).select("KEYCSV", "AGE")
    text = plan._jdf.queryExecution().executedPlan().toString()
    read = text[text.index("ReadSchema: struct<") + 19:].split(">")[0]
    assert {f.split(":")[0] for f in read.split(",")} == {"KEYCSV", "AGE", "received_at", "PKEYCSV"}


def test_current_stay_is_the_latest_submission_with_its_nulls(spark):
    from staylens.operators.records import current_stays
    rows = spark.createDataFrame([(1, 1, 10, 5), (1, 2, 20, None), (2, 3, 10, 7), (2, 4, 10, 8), (2, 4, 10, 8)],
                                 "KEYCSV long, PKEYCSV long, received_at int, AGE int")
    got = {tuple(r) for r in current_stays(rows).collect()}
    assert got == {(1, 2, 20, None), (2, 4, 10, 8)}


def test_current_stays_limit_rows_before_the_shuffle_without_an_aggregate_per_column(spark, small):
    from staylens.operators.records import current_stays
    from staylens.sources.tables import load
    plan = _plan(current_stays(load(spark, small, "stay_detail")))
    assert "WindowGroupLimit" in plan and "Aggregate" not in plan


def test_wide_stays_are_sorted_apart_from_their_scan(spark, small):
    from staylens.plans.stays import StayData
    current = StayData(spark, small).current
    rows = current.select(*current.columns[:40])
    rows.collect()
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert " Sort [" in plan and ") Sort [" not in plan
