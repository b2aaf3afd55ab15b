"""Cohort preparation: exclusions, derived outcomes, code crosswalks and multi-hot encoding.

Code slots are the numbered columns of a family (``DX1..DX15``,
``DXCCS1..15``, ``PRCCS1..15``).  Slot 1 is the primary code; slots 2..N form
an unordered set of secondary codes.  Everything here is a lazy Spark plan;
the only values brought to the driver are code vocabularies, whose size is
bounded by the code system, not by the number of stays.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.columns import flag_count, slot_columns, strip_ws
from staylens.session import col

KEY = "KEYCSV"
# Dispositions excluded from the cohort: transfer to another hospital, left against advice.
EXCLUDED_DISPOSITIONS = (2, 7)
# Disposition meaning the patient died in hospital.
DEATH_DISPOSITIONS = (20,)
# Families of secondary codes, and what stands for an empty slot: no code is as large.
FAMILIES = ("DXCCS", "PRCCS", "CC")
NO_CODE = np.int64(1) << 40
BLANKS = " \t\n\v\f\r"
SECONDARY_NAME = "{family}_secondary_value{code}"


def cohort_filter(df: DataFrame, disposition: str = "DISPUNIFORM.x",
                  excluded: tuple[int, ...] = EXCLUDED_DISPOSITIONS) -> DataFrame:
    """Drop stays whose disposition is excluded; a null disposition drops the stay too."""
    d = col(disposition)
    return df.filter(d.isNotNull() & ~d.isin(list(excluded)))


def derive_event(df: DataFrame, disposition: str = "DISPUNIFORM.x", name: str = "died",
                 codes: tuple[int, ...] = DEATH_DISPOSITIONS) -> DataFrame:
    """Add ``name`` = 1 when the disposition is one of ``codes``, else 0 (null included).

    Skipped when a column whose name contains ``name`` (any case) exists.
    """
    if any(name.lower() in c.lower() for c in df.columns):
        return df
    return df.withColumn(name, F.when(col(disposition).isin(list(codes)), 1).otherwise(0))


def comorbidity_count(df: DataFrame, prefix: str = "CM_", name: str = "N_CM") -> DataFrame:
    """Add the count of comorbidity flags (columns starting with ``prefix``); null if any flag is."""
    flags = [c for c in df.columns if c.startswith(prefix)]
    return df.withColumn(name, flag_count(flags).cast("int"))


def fill_missing(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace nulls column by column, e.g. a missing primary procedure by 0 (no procedure)."""
    return df.fillna(values)


def _slot_long(stays: DataFrame, prefix: str, first_slot: int, as_code) -> DataFrame:
    slots = [(i, n) for i, n in slot_columns(stays.columns, prefix) if i >= first_slot]
    pairs = F.array(*[F.struct(F.lit(i).alias("slot"), as_code(col(n)).alias("code")) for i, n in slots])
    return stays.select(col(KEY), F.inline(pairs)).filter(F.col("code").isNotNull())


def crosswalk_table(crosswalk: DataFrame, code: str = "ICD9CM", category: str = "CC") -> DataFrame:
    """Distinct (code, category) pairs of the crosswalk."""
    return crosswalk.select(col(code).alias("code"), col(category).cast("int").alias("cc")).distinct()


def crosswalk_codes(stays: DataFrame, crosswalk: DataFrame, prefix: str = "DX",
                    first_slot: int = 1) -> DataFrame:
    """Category of every coded diagnosis slot: one row per (stay, slot, category).

    Codes are trimmed; matching is exact.  An unmapped code keeps its row with
    a null category; a code mapped to several categories gives one row each.
    """
    long = _slot_long(stays, prefix, first_slot, strip_ws)
    return long.join(crosswalk_table(crosswalk), "code", "left").select(KEY, "slot", "code", "cc")


def secondary_codes_long(stays: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Distinct (stay, family, code) of secondary slots 2..N for the DXCCS, PRCCS and CC families."""
    as_int = lambda c: c.cast("int")
    parts = []
    for fam in ("DXCCS", "PRCCS"):
        parts.append(_slot_long(stays, fam, 2, as_int).select(KEY, F.lit(fam).alias("family"), "code"))
    cc = crosswalk_codes(stays, crosswalk, "DX", 2).filter(F.col("cc").isNotNull())
    parts.append(cc.select(KEY, F.lit("CC").alias("family"), F.col("cc").alias("code")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def code_vocabulary(stays: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Distinct secondary codes per family with the number of stays holding each."""
    long = secondary_codes_long(stays, crosswalk)
    return long.groupBy("family", "code").agg(F.count(F.lit(1)).alias("n_stays"))


def _distinct_codes(codes: np.ndarray) -> pa.ListArray:
    """Per row of a matrix, its distinct codes in ascending order without ``NO_CODE``."""
    codes = np.sort(codes, axis=1)
    fresh = codes != NO_CODE
    fresh[:, 1:] &= codes[:, 1:] != codes[:, :-1]
    ends = np.r_[0, np.cumsum(fresh.sum(axis=1))]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(codes[fresh], pa.int32()))


def wide_code_sets(stays: DataFrame, crosswalk: DataFrame, *keep: str) -> DataFrame:
    """One row per row of ``stays`` with an array of its distinct secondary codes per family.

    The arrays ``DXCCS``, ``PRCCS`` and ``CC`` ascend and are empty, never null, without a code.  They come from
    the slots of the row itself, so no stay is exchanged.  ``keep`` names columns to carry along.
    """
    known: dict[str, list[int]] = {}
    for r in crosswalk_table(crosswalk).dropna().collect():  # bounded by the code system
        known.setdefault(r["code"], []).append(r["cc"])
    names = pa.array(list(known), pa.string())
    categories = np.full((len(known) + 1, max(map(len, known.values()), default=1)), NO_CODE)
    for i, found in enumerate(known.values()):
        categories[i, :len(found)] = found
    kept = [KEY, *keep]
    slots = {f: [n for i, n in slot_columns(stays.columns, f) if i >= 2] for f in ("DXCCS", "PRCCS", "DX")}
    schema = T.StructType([stays.schema[n] for n in kept] + [T.StructField(f, T.ArrayType(T.IntegerType())) for f in FAMILIES])

    def collected(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            columns, sets = iter(batch.columns[len(kept):]), []
            for family, used in slots.items():
                codes = [next(columns) for _ in used]
                missing = NO_CODE
                if family == "DX":
                    codes, missing = [pc.index_in(pc.ascii_trim(c, BLANKS), value_set=names) for c in codes], len(known)
                matrix = np.full((batch.num_rows, max(1, len(used))), missing)
                for i, c in enumerate(codes):
                    matrix[:, i] = pc.fill_null(c.cast(pa.int64()), missing).to_numpy(zero_copy_only=False)
                sets.append(_distinct_codes(categories[matrix].reshape(len(matrix), -1) if family == "DX" else matrix))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *sets], names=[*kept, *FAMILIES])

    used = [col(n).cast("string" if f == "DX" else "int").alias(f"_{n}") for f, names_of in slots.items() for n in names_of]
    read = stays.select(*[col(n) for n in kept], *used)
    return read.mapInArrow(collected, schema)


def _by_family(sets: DataFrame) -> DataFrame:
    """A row per stay and family, with its ``codes``, of the table of :func:`wide_code_sets`."""
    return sets.select(col(KEY), F.inline(F.array(*[F.struct(F.lit(f).alias("family"), F.col(f).alias("codes")) for f in FAMILIES])))


def secondary_code_sets(stays: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per stay and family: the ascending array of distinct secondary codes (empty, never null)."""
    return _by_family(wide_code_sets(stays, crosswalk))


def vocabulary_of(sets: DataFrame) -> DataFrame:
    """Distinct codes per family of the table of :func:`wide_code_sets`, with the number of stays holding each."""
    long = _by_family(sets).select("family", F.explode("codes").alias("code"))
    return long.groupBy("family", "code").agg(F.count(F.lit(1)).alias("n_stays"))


def vocabulary_names(vocab_rows: list[tuple[str, int]]) -> list[tuple[str, int, str]]:
    """(family, code, column name) for each vocabulary entry, in family then code order."""
    order = {"DXCCS": 0, "PRCCS": 1, "CC": 2}
    rows = sorted(vocab_rows, key=lambda r: (order.get(r[0], 9), r[0], r[1]))
    return [(f, c, SECONDARY_NAME.format(family=f, code=c)) for f, c in rows]


def multi_hot(df: DataFrame, sets: DataFrame, vocabulary: list[tuple[str, int]],
              families: tuple[str, ...] = ("DXCCS", "PRCCS", "CC")) -> DataFrame:
    """Add one 0/1 column per vocabulary code, ``<family>_secondary_value<code>``.

    ``sets`` is the wide per-stay table of :func:`wide_code_sets`; the
    vocabulary is learned once (e.g. on training rows) and reused on new rows,
    so unseen codes add no columns.  All columns come from one ``select``.
    """
    names = [n for n in vocabulary_names(vocabulary) if n[0] in families]
    joined = df.join(sets.select(KEY, *[F.col(f).alias("_set_" + f) for f in families]), KEY, "left")
    hot = [F.coalesce(F.array_contains(F.col("_set_" + f), F.lit(c)), F.lit(False)).cast("int").alias(n)
           for f, c, n in names]
    return joined.select(*[col(c) for c in df.columns], *hot)


def collect_vocabulary(vocab: DataFrame) -> list[tuple[str, int]]:
    """Bring the (family, code) vocabulary to the driver; bounded by the code systems' size."""
    return [(r["family"], int(r["code"])) for r in vocab.select("family", "code").collect()]
