"""Repeatable splits and samples: exact holdout, per-key draws, strata, folds, case-control.

Randomness comes from a seeded hash of the row key, ``md5("<seed>:<key>")``,
so results depend only on the seed and the key set: never on partitioning,
row order or retried tasks.  Exact-size splits need the global rank of that
hash; it is computed without a global sort.  The hash is uniform, so its
leading hex digits cut the rows into equal buckets; bucket sizes (a small
table) give each bucket's offset, and a window inside each bucket finishes
the rank.
"""

from __future__ import annotations

from decimal import Decimal
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.session import col

KEY = "KEYCSV"


def seeded_hash(seed: int, key: Column, salt: str = "") -> Column:
    """Hex md5 of ``"<seed>:<salt><key>"``: a uniform, repeatable per-key draw."""
    return F.md5(F.concat(F.lit(f"{seed}:{salt}"), key.cast("string")))


def unit_draw(h: Column) -> Column:
    """Map a hex hash to a number in [0, 1) from its first 8 hex digits."""
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("double") / float(2 ** 32)


def exact_floor(p: float, n: int) -> int:
    """``floor(p * n)`` computed exactly from the decimal text of ``p``."""
    return int(math.floor(Decimal(str(p)) * n))


def hash_rank(df: DataFrame, h: Column, key: str = KEY, strata: list[str] | None = None,
              digits: int = 3) -> DataFrame:
    """Add ``_rank`` (1..n per stratum) by ascending ``(h, key)`` and ``_n``, the stratum size.

    ``digits`` leading hex digits of the hash form 16**digits buckets; only the
    bucket-size table (strata x buckets rows) is windowed globally.
    """
    strata = strata or []
    d = df.withColumn("_h", h).withColumn("_b", F.conv(F.substring("_h", 1, digits), 16, 10).cast("int"))
    sizes = d.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_c"))
    ws = Window.partitionBy(*strata).orderBy("_b") if strata else Window.orderBy("_b")
    offsets = sizes.select(*strata, "_b",
                           (F.sum("_c").over(ws.rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
                           F.sum("_c").over(ws.rowsBetween(Window.unboundedPreceding,
                                                           Window.unboundedFollowing)).alias("_n"))
    offsets = F.broadcast(offsets.fillna({"_off": 0}))
    w = Window.partitionBy(*strata, "_b").orderBy("_h", col(key))
    ranked = d.join(offsets, [*strata, "_b"], "inner")
    return ranked.withColumn("_rank", F.col("_off") + F.row_number().over(w)).drop("_h", "_b", "_off")


def holdout_split(df: DataFrame, p: float, seed: int, key: str = KEY) -> DataFrame:
    """Add ``is_test``: exactly ``floor(p * n)`` rows, those with the smallest seeded hash."""
    n = df.count()
    k = exact_floor(p, n)
    r = hash_rank(df, seeded_hash(seed, col(key)), key)
    return r.withColumn("is_test", F.col("_rank") <= k).drop("_rank", "_n")


def approx_holdout_split(df: DataFrame, p: float, seed: int, key: str = KEY) -> DataFrame:
    """Add ``is_test`` from an independent per-key draw with probability ``p`` (no shuffle)."""
    return df.withColumn("is_test", unit_draw(seeded_hash(seed, col(key))) < p)


def stratified_split(df: DataFrame, p: float, seed: int, strata: list[str], key: str = KEY) -> DataFrame:
    """Add ``is_test`` with exactly ``floor(p * n_g)`` test rows inside each stratum."""
    r = hash_rank(df, seeded_hash(seed, col(key), "strata:"), key, strata)
    # rank <= floor(p * n) exactly when rank * scale <= p * scale * n: whole numbers, for p of up to 9 decimals
    scale = 10 ** 9
    wide = "decimal(19,0)"
    at = F.col("_rank").cast(wide) * F.lit(scale).cast(wide)
    share = F.col("_n").cast(wide) * F.lit(int(Decimal(str(p)) * scale)).cast(wide)
    return r.withColumn("is_test", at <= share).drop("_rank", "_n")


def kfold_assign(df: DataFrame, k: int, seed: int, key: str = KEY) -> DataFrame:
    """Add ``fold`` in 1..k: shuffle by seeded hash and cut into near-equal consecutive blocks."""
    r = hash_rank(df, seeded_hash(seed, col(key), "fold:"), key)
    fold = F.floor((F.col("_rank") - 1) * k / F.col("_n")).cast("int") + 1
    return r.withColumn("fold", fold).drop("_rank", "_n")


def case_control_sample(df: DataFrame, event: str, m: int, seed: int, key: str = KEY) -> DataFrame:
    """Every row with ``event`` = 1 plus ``min(m, controls)`` seeded random rows with ``event`` = 0."""
    r = hash_rank(df, seeded_hash(seed, col(key), "control:"), key, [event])
    keep = (F.col(event) == 1) | ((F.col(event) == 0) & (F.col("_rank") <= m))
    return r.filter(keep).drop("_rank", "_n")
