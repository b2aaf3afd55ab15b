"""The preparation jobs agree with their reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from staylens.plans import prep_jobs as P
from staylens.plans.prep_sql import PREP_SQL

TABLES = ["stay_core", "stay_detail", "icu_stays", "code_crosswalk"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(PREP_SQL))
def test_job_matches_sql(spark, small, duck, name):
    df = getattr(P, name)(spark, small)
    got = _rows(df.collect())
    want = _rows(duck.execute(PREP_SQL[name]).fetchall())
    assert len(got) == len(want)
    assert got == want
