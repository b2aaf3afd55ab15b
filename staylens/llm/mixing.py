"""Mixing of document sources to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.common import packed, saved, unit_draw, unpacked

WEIGHTS = (5.0, 2.0, 1.0)
DRAWS = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0,
                   weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Target size and repetition rate of each source, from one row per ``source`` with its ``source_size``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` times all sizes by weight.  No target exceeds ``most`` times its
    source's size; what it would have taken beyond that goes to the others by
    weight, until none is above.  With sources sorted by size for their weight,
    those that reach the limit come first, so running sums give the level at which
    the rest is shared: the highest that fits the source where it is worked out.  The windows see one row per source.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    by_fill = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    s = (sizes.withColumn("weight", weight)
         .withColumn("limit", most * F.col("source_size"))
         .withColumn("total", share * F.sum("source_size").over(everything))
         .withColumn("filled", F.coalesce(F.sum("limit").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)),
                                          F.lit(0.0)))
         .withColumn("open", F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing)))
         .withColumn("level", (F.col("total") - F.col("filled")) / F.col("open")))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    target = F.least(F.col("limit"), F.col("weight") * F.coalesce(F.max(fits).over(everything), F.lit(float("inf"))))
    s = s.withColumn("target", target)
    return s.select("source", "source_size", "target", F.when(F.col("source_size") > 0, F.col("target")
                    / F.col("source_size")).otherwise(0.0).alias("rate"))


def _rated(docs: DataFrame, seed: int = 11, share: float = 1.5, most: float = 2.0,
           weights: tuple[float, ...] = WEIGHTS, id_col: str = "doc_id", text_col: str = "text",
           source_col: str = "source") -> DataFrame:
    sized = packed(docs, source=F.col(source_col), id=F.col(id_col), size=word_count(F.col(text_col)))
    sized = sized.withColumn("draw", F.floor(unit_draw(seed, F.col("id")) * DRAWS).cast("int"))
    drawn = saved(sized.groupBy("source", "draw").agg(F.sum("size").alias("words")), "source-draws")
    targets = source_targets(drawn.groupBy("source").agg(F.sum("words").alias("source_size")), share, most, weights)
    rates = saved(_with_cut(drawn, targets), "source-rates").withColumnRenamed("source", "of")
    joined = sized.join(rates, F.col("source").eqNullSafe(F.col("of")))
    return joined.withColumn("copies", F.floor("rate") + (F.col("draw") < F.col("cut")).cast("long"))


def _with_cut(drawn: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``cut``: a source's documents that draw a number below it are taken once more.

    ``drawn`` has the words of each source's documents by the number they drew.  The
    cut lies where the words below it come nearest to the rate's fraction of the source.
    """
    below = Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    sums = drawn.select(F.col("source").alias("of"), (F.col("draw") + 1).alias("cut"), F.sum("words").over(below).alias("sum"))
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    best = (targets.join(sums, F.col("source").eqNullSafe(F.col("of"))).groupBy(*targets.columns)
            .agg(F.min(F.struct(F.abs(F.col("sum") - wanted).alias("off"), "cut")).alias("best")))
    return best.select(*targets.columns, F.when(F.col("best.off") < wanted, F.col("best.cut")).otherwise(0).alias("cut"))


def mixture_copies(docs: DataFrame, **settings) -> DataFrame:
    """Every document with ``size`` (words), its source's ``source_size`` and ``target``, and ``copies`` to take.

    A document is taken floor(rate) times, and once more when a draw seeded by its
    id falls below a cut.  The cut is the rate's fraction, moved to where the words
    drawn come nearest to the target, which matters for sources of few or very
    unequal documents.  So reruns agree, each source comes near its target, and no document is taken more than ``most`` times (rounded up).  A null
    source is a source of its own; null and empty texts have size 0.  Rows with the
    same id share one draw.  An empty table stays empty.  Settings are the seed,
    ``share``, ``most`` and ``weights`` of ``source_targets`` and the column names.
    """
    return unpacked(_rated(docs, **settings), docs.columns,
                    **{c: F.col(c) for c in ("size", "source_size", "target", "copies")})


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """The mixture itself: each document as often as ``mixture_copies`` says, with its own columns."""
    taken = _rated(docs, **settings).filter(F.col("copies") > 0)
    return unpacked(taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))), docs.columns)
