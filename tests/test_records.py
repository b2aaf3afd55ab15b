"""Stay records, intensive-care columns, specs and profiles on small tables made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from staylens.operators.cohort import wide_code_sets
from staylens.operators.icu import coerce_numbers, coercion_report, link_icu_stays, status_flags
from staylens.operators.profile import cardinality_profile, code_slot_coverage, frequency_table, missing_profile
from staylens.operators.records import (CORE_SCHEMA, current_stays, ingest_stay_core, resubmission_changes,
                                        variable_list)
from staylens.operators.spec import apply_variable_spec
from staylens.session import run_folder


def _rows(df, *names):
    return sorted((tuple(r[n] for n in names or df.columns) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def detail(spark):
    day = [datetime(2010, 1, d) for d in range(1, 5)]
    rows = [(1, 10, 5, 100.0, day[0]), (1, 11, None, 120.0, day[1]),    # corrected later, its LOS became null
            (2, 20, 3, 50.0, day[0]), (2, 20, 3, 50.0, day[0]),         # an exact repeat is no resubmission
            (3, 30, 1, 10.0, day[2]), (3, 31, 2, 10.0, day[2]),         # a tie goes to the greater record key
            (4, 40, 7, 1.0, day[0]), (4, 41, 8, 2.0, day[1]), (4, 42, 8, 3.0, day[3])]
    return spark.createDataFrame(rows, "KEYCSV long, PKEYCSV long, LOS int, TOTCHG double, received_at timestamp")


def test_current_stay_is_the_latest_submission_with_its_nulls(detail):
    assert _rows(current_stays(detail), "KEYCSV", "PKEYCSV", "LOS", "TOTCHG") == [
        (1, 11, None, 120.0), (2, 20, 3, 50.0), (3, 31, 2, 10.0), (4, 42, 8, 3.0)]


def test_resubmissions_report_what_the_latest_one_changed(detail):
    found = resubmission_changes(detail)
    assert [(k, n, sorted(c)) for k, n, c in _rows(found, "KEYCSV", "n_versions", "changed")] == [
        (1, 2, ["LOS", "TOTCHG"]), (3, 2, ["LOS"]), (4, 3, ["TOTCHG"])]


def test_ingestion_drops_repeats_and_names_conflicting_keys(spark):
    rows = [(1, None, None, 3, 2009, 1), (1, None, None, 3, 2009, 1), (2, 5, 7, 4, 2009, 1), (2, 5, 7, 5, 2009, 1),
            (3, 6, 1, -1, 2010, 99)]
    path = run_folder(spark, "core")
    table, report = ingest_stay_core(spark.createDataFrame(rows, CORE_SCHEMA), path)
    assert _rows(table) == [rows[0], rows[4]]
    assert dict(_rows(report)) == {"los_negative": 1, "disposition_unknown": 1, "conflicting_keys": 1}
    assert _rows(spark.read.parquet(path + "_conflicts")) == [(2,)]


def test_icu_text_becomes_numbers_and_flags(spark):
    icu = spark.createDataFrame([(" 0.25", "EXPIRED"), ("-1", "alive"), ("NULL", None), ("NA", "unknown"), (None, "ALIVE")],
                                "p string, s string")
    read = status_flags(coerce_numbers(icu, ["p"]), ["s"])
    assert [tuple(r) for r in read.collect()] == [(0.25, 1), (-1.0, 0), (None, None), (None, None), (None, 0)]
    assert _rows(coercion_report(icu, ["p"])) == [("p", 5, 1, 2, 1)]


def test_icu_stays_without_a_partner_stay_in_the_result(spark):
    icu = spark.createDataFrame([(1, 100, 50, 60), (2, None, 51, 61), (3, 999, None, None), (4, 100, 52, 62)],
                                "patientUnitStayID long, pairID long, acutePhysiologyScore int, apacheScore int")
    stays = spark.createDataFrame([(100, 70), (200, 71)], "KEYCSV long, AGE int")
    assert _rows(link_icu_stays(icu, stays, facts=("AGE",))) == [
        (1, 100, True, 50, 60, 70), (2, None, False, 51, 61, None), (3, 999, False, None, None, None),
        (4, 100, True, 52, 62, 70)]


def test_spec_reads_roles_in_any_case_and_tells_absent_columns(spark):
    spec = spark.createDataFrame(
        [("a", " LOS.x", "Response ", "continuous", "yes"), ("a", "AGE", "KNOWLEDGE", "Continuous", None),
         ("a", "AGE", "knowledge", "continuous", ""), ("a", "RACE", "data", "categorical", " No "),
         ("a", "GONE", "data", "categorical", "Yes"), ("b", "AGE", "data", "continuous", "yes")],
        "spec_name string, colname string, drivenType string, dataType string, includedInAnalysis string")
    assert _rows(apply_variable_spec(spec, "a", ["LOS.x", "AGE", "RACE"])) == [
        ("a", "AGE", "knowledge", "continuous", True), ("a", "GONE", "data", "categorical", False),
        ("a", "LOS.x", "response", "continuous", True)]


def test_profiles_of_a_small_table(spark):
    df = spark.createDataFrame([(1, "E1", "E2", ""), (2, "E1 ", None, None), (3, "E2", "E2", "x"), (4, None, None, None)],
                               "KEYCSV long, DX1 string, DX2 string, `a.b` string")
    assert _rows(missing_profile(df)) == [("DX1", 4, 1, 0.25), ("DX2", 4, 2, 0.5), ("KEYCSV", 4, 0, 0.0), ("a.b", 4, 2, 0.5)]
    assert dict(_rows(cardinality_profile(df))) == {"KEYCSV": 4, "DX1": 3, "DX2": 1, "a.b": 2}
    assert _rows(code_slot_coverage(df)) == [("E1", 1, 2), ("E2", 2, 2)]
    assert _rows(frequency_table(df, "DX2")) == [("E2", 2, 0.5), (None, 2, 0.5)]
    assert _rows(variable_list(df))[3] == (4, "a.b", "string")


def test_secondary_codes_come_from_the_row_itself(spark):
    slots = "KEYCSV long, DX1 string, DX2 string, DX3 string, DXCCS1 int, DXCCS2 int, DXCCS3 int, PRCCS1 int, PRCCS2 int"
    stays = spark.createDataFrame([(1, "a", " b\t", "c", 9, 7, 3, 5, None), (2, "b", None, "x", 1, 4, 4, None, 6),
                                   (3, "b", "b", "b", 1, None, None, None, None)], slots)
    crosswalk = spark.createDataFrame([("b", 20), ("b", 10), ("c", 20), ("c", 5), ("a", 1), ("x", None), ("b", 10)],
                                      "ICD9CM string, CC int")
    sets = wide_code_sets(stays, crosswalk)
    assert {tuple(r) for r in sets.select("KEYCSV", *[F.col(f).cast("string") for f in ("DXCCS", "PRCCS", "CC")]).collect()} == {
        (1, "[3, 7]", "[]", "[5, 10, 20]"), (2, "[4]", "[6]", "[]"), (3, "[]", "[]", "[10, 20]")}
    # Stays are not exchanged to gather their codes.
    assert "Exchange" not in sets._jdf.queryExecution().executedPlan().toString()
