"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest reachable id) for every id in the links ``a`` - ``b``.

    Alternates two steps until nothing changes: every node's larger neighbours are
    linked to its smallest neighbour, then every node and its smaller neighbours are.
    Each step takes minima by partial aggregation and joins them back, so a node with
    very many links needs no task of its own.  Links of a node to itself are allowed.
    """
    tree = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    tree, before = saved(tree, "links"), None
    while True:
        both = tree.union(tree.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        up = (both.join(least, "a").filter("b > a").select("b", F.least("least", "a"))
              .union(tree.filter("a = b")).distinct().toDF("a", "b"))
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        down = up.join(least, "a")
        tree = saved(down.select("b", "least").union(down.select("a", "least")).distinct().toDF("a", "b"), "links")
        now = tree.filter("a <> b").agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            break
        before = now
    return tree.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))
