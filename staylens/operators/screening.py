"""Rank statistics and univariate screening of data-driven features.

All features are screened in one set of Spark jobs, partitioned by rows:
the wide table is turned into (feature, x, y), reduced to counts per
distinct (feature, x, y), and ranks come from distributed prefix sums over
distinct values.  Knowledge-driven features are never tested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.stats import t_pvalue_udf
from staylens.session import col


# Largest number of distinct values per group ranked by one window partition.
WINDOW_LIMIT = 200_000


def prefix_counts(counts: DataFrame, groups: list[str], value: str, weight: str,
                  buckets: int = 256, window_limit: int = WINDOW_LIMIT) -> DataFrame:
    """Add ``_before`` (weight of strictly smaller values in the group) and ``_total`` per group.

    ``counts`` has one row per (groups, value).  When every group has at most
    ``window_limit`` distinct values (codes, flags, day counts), one window per
    group does the job.  Otherwise values are cut into ``buckets`` ranges per
    group at approximate quantiles, so each window covers one range of one
    group; range totals (groups x buckets rows) supply the offsets.
    """
    widest = counts.groupBy(*groups).count().agg(F.max("count")).first()[0] or 0
    if widest <= window_limit:
        w = Window.partitionBy(*groups).orderBy(value)
        return counts.select(
            "*",
            F.coalesce(F.sum(weight).over(w.rowsBetween(Window.unboundedPreceding, -1)),
                       F.lit(0)).alias("_before"),
            F.sum(weight).over(Window.partitionBy(*groups)).alias("_total"))
    qs = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*groups).agg(F.percentile_approx(value, qs, 1000).alias("_bounds"))
    d = counts.join(bounds, groups, "inner")
    v = F.col(value)
    d = d.withColumn("_bk", F.size(F.filter("_bounds", lambda b: b < v))).drop("_bounds")
    sums = d.groupBy(*groups, "_bk").agg(F.sum(weight).alias("_bsum"))
    wg = Window.partitionBy(*groups).orderBy("_bk")
    offs = sums.select(*groups, "_bk",
                       F.coalesce(F.sum("_bsum").over(wg.rowsBetween(Window.unboundedPreceding, -1)),
                                  F.lit(0)).alias("_off"),
                       F.sum("_bsum").over(wg.rowsBetween(Window.unboundedPreceding,
                                                          Window.unboundedFollowing)).alias("_total"))
    wb = Window.partitionBy(*groups, "_bk").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    d = d.join(offs, [*groups, "_bk"], "inner")
    return (d.withColumn("_before", F.col("_off") + F.coalesce(F.sum(weight).over(wb), F.lit(0)))
            .drop("_bk", "_off"))


def mid_ranks(counts: DataFrame, groups: list[str], value: str, weight: str = "c") -> DataFrame:
    """Mid-rank of each distinct value: 1 + smaller + (ties - 1) / 2, plus the group size."""
    p = prefix_counts(counts, groups, value, weight)
    return p.select(*groups, value, weight,
                    (F.col("_before") + (F.col(weight) + 1) / 2.0).alias("rank"),
                    F.col("_total").alias("n"))


def mid_rank(df: DataFrame, value: str, key: str = "KEYCSV") -> DataFrame:
    """Rank rows by ``value`` with ties sharing the average rank; null values are left out."""
    base = df.select(col(key).alias(key), col(value).alias("value")).filter(F.col("value").isNotNull())
    counts = base.groupBy("value").agg(F.count(F.lit(1)).alias("c")).withColumn("_g", F.lit(0))
    ranks = mid_ranks(counts, ["_g"], "value").select("value", "rank")
    return base.join(ranks, "value", "inner").select(key, "value", "rank")


def spearman_screen(df: DataFrame, response: str, features: list[str], cutoff: float = 0.05) -> DataFrame:
    """Two-sided Spearman test of each feature against ``response`` on pairwise-complete rows.

    Ranks are mid-ranks recomputed within each feature's complete rows.  With
    d = n(n^2-1)/6 and S = d(1-rho): r = 1 - S/(d+1), t = r sqrt((n-2)/(1-r^2)),
    p two-sided on n-2 degrees of freedom.  A constant feature gets null rho
    and p; text that is no number counts as missing.  ``kept`` is p <= cutoff; ``rank`` orders by p, larger |t|, name.
    """
    if not features:
        raise ValueError("no features to screen")
    def num(name):
        # NaN and text that is no number count as missing, like null
        e = col(name).try_cast("double")
        return F.when(~F.isnan(e), e)

    wide = df.select(num(response).alias("_y"), *[num(f).alias(f) for f in features])
    wide = wide.filter(F.col("_y").isNotNull())
    facts = wide.agg(F.count("*").alias("n"), *[F.count(col(f)).alias(f"n{i}") for i, f in enumerate(features)],
                     *[F.min(col(f)).alias(f"low{i}") for i, f in enumerate(features)]).first()
    rows = facts["n"]
    lowest = {i: facts[f"low{i}"] for i in range(len(features)) if rows and facts[f"n{i}"] == rows}
    gaps = [i for i in range(len(features)) if i not in lowest]

    # Centred ranks of the response sum to zero.  So a feature without missing values needs no rows of its
    # lowest value, and all such features share one ranking of the response, that of number -1.
    entries = F.array(*[F.when(col(f) != lowest[i], col(f)) if i in lowest else col(f) for i, f in enumerate(features)])
    long = wide.select("_y", F.posexplode(entries).alias("_f", "_x")).filter(F.col("_x").isNotNull())
    ranking = F.when(F.col("_f").isin(gaps), F.col("_f")).otherwise(-1)
    cxy = long.groupBy("_f", "_x", "_y").agg(F.count(F.lit(1)).alias("c")).persist()
    cx = cxy.groupBy("_f", "_x").agg(F.sum("c").alias("c"))
    low = df.sparkSession.createDataFrame(list(lowest.items()), "_f int, _x double")
    others = cx.groupBy("_f").agg(F.sum("c").alias("c"))
    cx = cx.unionByName(low.join(others, "_f", "left")
                        .select("_f", "_x", (F.lit(rows) - F.coalesce("c", F.lit(0))).alias("c")))
    cy = (cxy.filter(F.col("_f").isin(gaps)).groupBy(F.col("_f").alias("_of"), "_y").agg(F.sum("c").alias("c"))
          .unionByName(wide.groupBy("_y").agg(F.count("*").alias("c")).withColumn("_of", F.lit(-1))))
    centred = F.col("rank") - (F.col("n") + 1) / 2.0
    rx = mid_ranks(cx, ["_f"], "_x").withColumn("_a", centred)
    ry = mid_ranks(cy, ["_of"], "_y").withColumn("_b", centred)
    above = F.col("_a") - F.min("_a").over(Window.partitionBy("_f"))
    sab = (cxy.withColumn("_of", ranking).join(rx.select("_f", "_x", above.alias("_above")), ["_f", "_x"])
           .join(ry.select("_of", "_y", "_b"), ["_of", "_y"])
           .groupBy("_f").agg(F.sum(F.col("c") * F.col("_above") * F.col("_b")).alias("sab")))
    saa = rx.groupBy("_f").agg(F.sum("c").alias("n"), F.sum(F.col("c") * F.col("_a") * F.col("_a")).alias("saa"))
    sbb = ry.groupBy("_of").agg(F.sum(F.col("c") * F.col("_b") * F.col("_b")).alias("sbb"))
    names = df.sparkSession.createDataFrame(list(enumerate(features)), "_f int, feature string")
    s = (names.withColumn("_of", ranking).join(saa, "_f", "left").join(sab, "_f", "left").join(sbb, "_of", "left")
         .fillna({"n": 0, "sab": 0.0}))
    n = F.col("n").cast("double")
    rho = F.when((F.col("saa") > 0) & (F.col("sbb") > 0),
                 F.col("sab") / F.sqrt(F.col("saa") * F.col("sbb")))
    s = s.withColumn("rho", rho)
    d = n * (n * n - 1) / 6.0
    r = 1 - d * (1 - F.col("rho")) / (d + 1)
    t = F.when(F.col("rho").isNotNull() & (n > 2),
               F.when(r * r >= 1, F.signum(r) * F.lit(float("inf")))
               .otherwise(r * F.sqrt((n - 2) / (1 - r * r))))
    s = s.withColumn("t", t)
    s = s.withColumn("p_value", t_pvalue_udf(F.col("t"), (n - 2)))
    w = Window.orderBy(F.col("p_value").asc_nulls_last(), F.abs("t").desc_nulls_last(), "feature")
    out = s.select("feature", F.col("n").cast("bigint").alias("n"), "rho", "t", "p_value",
                   F.coalesce(F.col("p_value") <= cutoff, F.lit(False)).alias("kept"))
    return out.withColumn("rank", F.row_number().over(w).cast("int"))
