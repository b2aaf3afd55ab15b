"""Reference SQL for the preparation jobs, as plain SQL over the raw tables.

Each constant states in SQL what the Spark job of the same name returns, so
an independent engine (DuckDB in the tests) can check the Spark plans.
Tables are referenced by their names: stay_core, stay_detail, icu_stays,
code_crosswalk.
"""

# Current stays (exact repeats once, latest received_at per KEYCSV, ties by the
# greatest PKEYCSV), the distinct short extract, and their inner merge.
_STAYS = """
WITH d AS (SELECT DISTINCT * FROM stay_detail),
cur AS (
  SELECT * FROM d
  QUALIFY row_number() OVER (PARTITION BY KEYCSV ORDER BY received_at DESC, PKEYCSV DESC) = 1
),
core AS (SELECT DISTINCT * FROM stay_core),
merged AS (
  SELECT core.KEYCSV, core.DISPUNIFORM AS disp_core, core.LOS AS los_core, cur.LOS AS los_full,
         core.VisitLink AS vl_x, cur.VisitLink AS vl_y, core.DaysToEvent AS de_x, cur.DaysToEvent AS de_y,
         cur.DISPUNIFORM AS disp_full
  FROM core JOIN cur ON core.KEYCSV = cur.KEYCSV
)
"""

COHORT_EXCLUSION_SQL = _STAYS + """
SELECT KEYCSV, disp_core AS DISPUNIFORM, los_core AS LOS_core, los_full AS LOS_full
FROM merged WHERE disp_core NOT IN (2, 7)
"""

DERIVE_DIED_SQL = _STAYS + """
SELECT KEYCSV, los_core AS time, CASE WHEN disp_core = 20 THEN 1 ELSE 0 END AS died
FROM merged WHERE disp_core NOT IN (2, 7)
"""

MID_RANK_SQL = _STAYS + """
SELECT KEYCSV, los_core AS value,
       rank() OVER (ORDER BY los_core) + (count(*) OVER (PARTITION BY los_core) - 1) / 2.0 AS rank
FROM merged WHERE disp_core NOT IN (2, 7) AND los_core IS NOT NULL
"""

DISPOSITION_FREQUENCY_SQL = """
SELECT DISPUNIFORM, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT DISTINCT * FROM stay_core) GROUP BY DISPUNIFORM
"""

FILL_MISSING_PROCEDURE_SQL = _STAYS + """
SELECT KEYCSV, coalesce(PRCCS1, 0) AS PRCCS1 FROM cur
"""

NULL_SAFE_ADD_SQL = _STAYS + """
SELECT KEYCSV, CAST(coalesce(NDX, 0) + coalesce(NPR, 0) AS INTEGER) AS n_codes FROM cur
"""

COLUMNS_IDENTICAL_SQL = _STAYS + """
SELECT "column", n_differ, n_differ = 0 AS identical FROM (
  SELECT 'VisitLink' AS "column", count(*) FILTER (WHERE vl_x IS DISTINCT FROM vl_y) AS n_differ FROM merged
  UNION ALL
  SELECT 'DaysToEvent', count(*) FILTER (WHERE de_x IS DISTINCT FROM de_y) FROM merged
  UNION ALL
  SELECT 'LOS', count(*) FILTER (WHERE los_core IS DISTINCT FROM los_full) FROM merged
  UNION ALL
  SELECT 'DISPUNIFORM', count(*) FILTER (WHERE disp_core IS DISTINCT FROM disp_full) FROM merged
)
"""

LINK_ICU_STAYS_SQL = _STAYS + """
SELECT i.patientUnitStayID, i.pairID, cur.KEYCSV IS NOT NULL AS matched,
       i.acutePhysiologyScore, i.apacheScore, cur.AGE, cur.FEMALE, cur.RACE, cur.LOS, cur.TOTCHG,
       cur.DISPUNIFORM
FROM icu_stays i LEFT JOIN cur ON i.pairID = cur.KEYCSV
"""

_DX_LONG = """,
dx AS (
  SELECT KEYCSV, CAST(substr(slot, 3) AS INTEGER) AS slot, trim(code) AS code
  FROM (UNPIVOT cur ON DX1, DX2, DX3, DX4, DX5, DX6, DX7, DX8, DX9, DX10, DX11, DX12, DX13, DX14, DX15
        INTO NAME slot VALUE code)
)
"""

CODE_SLOT_COVERAGE_SQL = _STAYS + _DX_LONG + """
SELECT code, CAST(count(DISTINCT slot) AS INTEGER) AS n_slots, count(DISTINCT KEYCSV) AS n_stays
FROM dx GROUP BY code
"""

CROSSWALK_CODES_SQL = _STAYS + _DX_LONG + """
SELECT DISTINCT dx.KEYCSV, dx.slot, dx.code, cw.CC AS cc
FROM dx LEFT JOIN (SELECT DISTINCT ICD9CM, CC FROM code_crosswalk) cw ON dx.code = cw.ICD9CM
"""

INGEST_STAY_CORE_SQL = """
WITH core AS (SELECT DISTINCT * FROM stay_core)
SELECT * FROM core WHERE KEYCSV IN (SELECT KEYCSV FROM core GROUP BY KEYCSV HAVING count(*) = 1)
"""

SET_DIFFERENCE_SQL = """
SELECT KEYCSV, VisitLink, DaysToEvent, LOS, DISPUNIFORM FROM stay_core
EXCEPT
SELECT KEYCSV, VisitLink, DaysToEvent, LOS, DISPUNIFORM FROM stay_detail
"""

SORTED_PREVIEW_SQL = """
SELECT row_number() OVER (ORDER BY VisitLink ASC NULLS FIRST, KEYCSV) AS position,
       KEYCSV, VisitLink, DaysToEvent, LOS, Year, DISPUNIFORM
FROM (SELECT DISTINCT * FROM stay_core) ORDER BY position LIMIT 6
"""

PREP_SQL = {
    "set_difference": SET_DIFFERENCE_SQL,
    "sorted_preview": SORTED_PREVIEW_SQL,
    "cohort_exclusion": COHORT_EXCLUSION_SQL,
    "derive_died": DERIVE_DIED_SQL,
    "mid_rank": MID_RANK_SQL,
    "disposition_frequency": DISPOSITION_FREQUENCY_SQL,
    "fill_missing_procedure": FILL_MISSING_PROCEDURE_SQL,
    "null_safe_add": NULL_SAFE_ADD_SQL,
    "columns_identical": COLUMNS_IDENTICAL_SQL,
    "link_icu_stays": LINK_ICU_STAYS_SQL,
    "code_slot_coverage": CODE_SLOT_COVERAGE_SQL,
    "crosswalk_codes": CROSSWALK_CODES_SQL,
    "ingest_stay_core": INGEST_STAY_CORE_SQL,
}
