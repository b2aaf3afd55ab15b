"""Stay records: latest submissions, the merged extract and extract validation.

The full extract can hold several submissions of one stay (a later corrected
resubmission) and exact repeated rows.  The *current* stay is the submission
with the latest ``received_at`` (ties: greatest ``PKEYCSV``).  The merged
table inner-joins the deduplicated short extract with the current stays on the
record key; names present in both extracts gain ``.x`` (short) and ``.y``
(full) suffixes, as the downstream variable specs expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.session import col

KEY = "KEYCSV"

CORE_SCHEMA = T.StructType([
    T.StructField("KEYCSV", T.LongType()),
    T.StructField("VisitLink", T.LongType()),
    T.StructField("DaysToEvent", T.IntegerType()),
    T.StructField("LOS", T.IntegerType()),
    T.StructField("Year", T.IntegerType()),
    T.StructField("DISPUNIFORM", T.IntegerType()),
])

# Disposition codes of the extracts: unknown, home, other hospital, other
# facility, home care, left against advice, died.
DISPOSITION_CODES = [-8, 1, 2, 5, 6, 7, 20]


def current_stays(detail: DataFrame, key: str = KEY, received: str = "received_at",
                  record: str = "PKEYCSV") -> DataFrame:
    """One row per stay: the submission with the latest ``received`` (ties: greatest ``record``).

    The window keeps only the columns that a job uses.  Its limit of one row also
    holds before the shuffle, so a stay with many submissions stays cheap.
    """
    latest = Window.partitionBy(col(key)).orderBy(col(received).desc(), col(record).desc())
    return detail.withColumn("_place", F.row_number().over(latest)).filter("_place = 1").drop("_place")


def merge_stay_records(core: DataFrame, detail: DataFrame, key: str = KEY,
                       suffixes: tuple[str, str] = (".x", ".y"),
                       current: DataFrame | None = None) -> DataFrame:
    """Inner-join the short extract (exact repeats once) with the current full-extract stays.

    Column order is the key, then the short extract's columns, then the full
    extract's; names present in both gain ``suffixes``.
    """
    core = core.dropDuplicates()
    cur = current if current is not None else current_stays(detail, key)
    clash = [c for c in core.columns if c in cur.columns and c != key]
    left = core.select(col(key), *[col(c).alias(c + suffixes[0] if c in clash else c)
                                   for c in core.columns if c != key])
    right = cur.select(col(key), *[col(c).alias(c + suffixes[1] if c in clash else c)
                                   for c in cur.columns if c != key])
    return left.join(right, key, "inner")


def repeated_column_agreement(merged: DataFrame, names: list[str],
                              suffixes: tuple[str, str] = (".x", ".y")) -> DataFrame:
    """Per repeated column: how many merged stays disagree between the two copies.

    Two nulls agree; one null against a value disagrees.
    """
    aggs = [F.count_if(~col(n + suffixes[0]).eqNullSafe(col(n + suffixes[1]))).alias(n) for n in names]
    wide = merged.agg(*aggs)
    long = wide.unpivot([], names, "column", "n_differ")
    return long.select("column", F.col("n_differ").cast("bigint").alias("n_differ"),
                       (F.col("n_differ") == 0).alias("identical"))


def variable_list(df: DataFrame) -> DataFrame:
    """Column names in table order with position (from 1) and Spark type name."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, colname string, type string")


def write_variable_list(df: DataFrame, path: str) -> DataFrame:
    """Write the column list as tab-separated text (position, name, type) and return it."""
    listing = variable_list(df)
    (listing.coalesce(1).write.mode("overwrite")
     .option("sep", "\t").option("header", True).csv(path))
    return listing


def validate_core(core: DataFrame) -> DataFrame:
    """Validation report of the short extract: one row per check with its failing-row count.

    Checks: declared schema (fails loudly when a column is missing or has the
    wrong type), negative length of stay, and dispositions outside the code list.
    """
    have = {f.name: f.dataType for f in core.schema.fields}
    for f in CORE_SCHEMA.fields:
        if f.name not in have:
            raise ValueError(f"stay extract lacks column {f.name}")
        if have[f.name] != f.dataType:
            raise ValueError(f"column {f.name} is {have[f.name].simpleString()}, "
                             f"expected {f.dataType.simpleString()}")
    checks = core.agg(
        F.count_if(F.col("LOS") < 0).alias("los_negative"),
        F.count_if(F.col("DISPUNIFORM").isNotNull()
                   & ~F.col("DISPUNIFORM").isin(DISPOSITION_CODES)).alias("disposition_unknown"),
    )
    return checks.unpivot([], ["los_negative", "disposition_unknown"], "check", "n_rows")


def stay_core_conflicts(core: DataFrame, key: str = KEY) -> DataFrame:
    """Per record key: whether its rows disagree, from one grouped min/max of the whole row.

    Rows of a key are all alike exactly when the lexicographic minimum and
    maximum of the row agree field by field (nulls agreeing with nulls).
    """
    others = [c for c in core.columns if c != key]
    row = F.struct(*[col(c) for c in others])
    g = core.groupBy(col(key)).agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    same = None
    for c in others:
        e = F.col(f"lo.`{c}`").eqNullSafe(F.col(f"hi.`{c}`"))
        same = e if same is None else same & e
    return g.select(col(key), (~same).alias("conflict"), "lo")


def ingest_stay_core(core: DataFrame, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Validate the short extract and write one row per stay to ``out_path``.

    Exact repeats count once; a key whose rows differ is reported as a
    conflict and kept out of the table.  Out-of-range values are reported but
    kept.  Returns the written table (read back) and the validation report; the
    conflicting keys themselves are written next to them, under ``_conflicts``.
    """
    report = validate_core(core)
    spark = core.sparkSession
    g = stay_core_conflicts(core)
    clean = g.filter(~F.col("conflict")).select(col(KEY), *[F.col(f"lo.`{c}`").alias(c)
                                                             for c in core.columns if c != KEY])
    clean = clean.select(*[col(c) for c in core.columns])
    clean.write.mode("overwrite").parquet(out_path)
    conflicts_path = out_path.rstrip("/") + "_conflicts"
    g.filter("conflict").select(col(KEY)).write.mode("overwrite").parquet(conflicts_path)
    conflicts = spark.read.schema(core.select(col(KEY)).schema).parquet(conflicts_path).agg(
        F.count("*").alias("n_rows")).select(F.lit("conflicting_keys").alias("check"), "n_rows")
    full_report = report.unionByName(conflicts)
    full_report.write.mode("overwrite").parquet(out_path.rstrip("/") + "_validation")
    return spark.read.parquet(out_path), spark.read.parquet(out_path.rstrip("/") + "_validation")


def resubmission_changes(detail: DataFrame, key: str = KEY, received: str = "received_at",
                         record: str = "PKEYCSV") -> DataFrame:
    """For stays with two or more distinct submissions: the columns the latest one changed.

    ``latest`` is the submission with the latest ``received`` (ties: greatest
    ``record``), ``previous`` the next in that order.  Distinct submissions are
    distinct ``record`` values (repeated rows share it).  Stays with a single
    submission leave before any whole row is sorted.  The top two of the others
    come from a dense-rank window with a group limit, which Spark applies
    before the shuffle as well, so a stay with many rows stays cheap.
    """
    skip = {key, record, received}
    compare = [c for c in detail.columns if c not in skip]
    versions = (detail.groupBy(col(key)).agg(F.count_distinct(col(record)).alias("n_versions"))
                .filter(F.col("n_versions") >= 2))
    w = Window.partitionBy(col(key)).orderBy(col(received).desc(), col(record).desc())
    several = detail.join(versions.select(col(key)), key, "left_semi")
    top = several.withColumn("_dr", F.dense_rank().over(w)).filter(F.col("_dr") <= 2)
    row = F.struct(*[col(c) for c in detail.columns])
    pair = top.groupBy(col(key)).agg(F.min_by(row, F.col("_dr")).alias("l"),
                                     F.max_by(row, F.col("_dr")).alias("p"))
    flags = [F.when(~F.col(f"l.`{c}`").eqNullSafe(F.col(f"p.`{c}`")), F.lit(c)) for c in compare]
    changed = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return (pair.join(versions, key, "inner")
            .select(col(key), F.col("n_versions").cast("int").alias("n_versions"),
                    changed.alias("changed"), F.col(f"l.`{received}`").alias("latest_received_at")))
