"""Removal of lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.common import packed, saved, unpacked

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = "\t\n\x0b\x0c\r "
NO_ID = -2 ** 63


def line_key(line: Column) -> Column:
    """The line without blanks at either end and with A-Z in lower case; other letters stay as they are."""
    stripped = F.trim(line, F.lit(BLANKS))
    return F.when(F.octet_length(stripped) == F.char_length(stripped), F.lower(stripped)).otherwise(
        F.translate(stripped, UPPER, LOWER))


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Documents without the lines that at least ``min_docs`` of them hold.

    A line's key (see ``line_key``) counts once per document.  Keys of at least
    ``min_chars`` code points found in ``min_docs`` documents lose all their
    lines, except in the document with the largest id that holds them.  The other
    lines stay in order.  Adds ``n_lines`` (before) and ``n_dropped``.

    Only ids, positions and 96-bit hashes of lines are shuffled to find them; each
    text moves at most once, to meet its dropped positions.  Null and empty texts
    are one empty line and come back empty.  A null id ranks below all others.
    Rows equal in id and text are one document, and each of them is returned.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = packed(docs, id=F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)), version=F.xxhash64(text),
                   lines=F.split(text, "\n", -1))
    held = (keyed.select("id", "version", F.posexplode("lines").alias("pos", "line"))
            .select("id", "version", "pos", line_key(F.col("line")).alias("key"))
            .filter(F.char_length("key") >= min_chars)
            .select("id", "version", "pos", F.xxhash64("key").alias("h1"), F.hash("key").alias("h2")))
    held = saved(held, "lines")
    shared = (held.groupBy("h1", "h2").agg(F.count_distinct("id").alias("n"), F.max("id").alias("keeper"))
              .filter(F.col("n") >= min_docs))
    dropped = (held.join(shared, ["h1", "h2"]).filter(F.col("id") != F.col("keeper"))
               .groupBy("id", "version").agg(F.sort_array(F.collect_set("pos")).alias("gone")))
    n = F.size("lines")
    # Runs of kept lines lie between neighbouring dropped positions.
    kept = F.flatten(F.zip_with(F.concat(F.array(F.lit(-1)), "gone"), F.concat("gone", F.array(n)),
                                lambda a, b: F.slice("lines", a + 2, b - a - 1)))
    return unpacked(keyed.join(dropped, ["id", "version"], "left"), docs.columns, **{
        text_col: F.array_join(F.when(F.col("gone").isNull(), F.col("lines")).otherwise(kept), "\n"),
        "n_lines": n.cast("long"), "n_dropped": F.coalesce(F.size("gone"), F.lit(0)).cast("long")})
