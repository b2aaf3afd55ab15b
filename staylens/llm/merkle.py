"""Merkle manifest of a dataset: one root digest, and a proof for every record that it belongs to it."""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.common import saved

FANOUT = 3
# Tree levels that one task folds: a block has at most FANOUT ** LEVELS nodes.
LEVELS = 7
STEPS = "left array<string>, right array<string>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 in hex of a record; the length before each field keeps different records apart, ``-`` is null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``proof``; the true root only for the record proved."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def tree_height(nodes: int) -> int:
    """Levels above ``nodes`` nodes until one is left."""
    height = 0
    while FANOUT ** height < nodes:
        height += 1
    return height


def folded_levels(nodes: list[str], height: int) -> list[list[str]]:
    """The nodes, then the digests of each FANOUT neighbours, and so on for ``height`` levels."""
    levels = [nodes]
    for _ in range(height):
        nodes = [sha256("".join(nodes[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(nodes), FANOUT)]
        levels.append(nodes)
    return levels


def _placed(nodes: DataFrame, order: list[str], levels: int) -> DataFrame:
    """Nodes with the ``block`` and the place (``at``) they have in their group, and the group's ``size``.

    Range partitions and their counts give each slice its first number, so no task sorts a whole group.
    """
    sliced = saved(nodes.repartitionByRange("group", *order).withColumn("slice", F.spark_partition_id()), "ordered-nodes")
    group = Window.partitionBy("group")
    before = group.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = (sliced.groupBy("group", "slice").agg(F.count("*").alias("n"))
              .select("group", "slice", F.sum("n").over(group).alias("size"),
                      F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    inside = Window.partitionBy("group", "slice").orderBy(*order)
    placed = sliced.withColumn("row", F.row_number().over(inside) - 1).join(counts, ["group", "slice"])
    at = F.col("first") + F.col("row")
    return saved(placed.select(*nodes.columns, "size", at.alias("at"),
                               F.floor(at / FANOUT ** levels).cast("long").alias("block")), "placed-nodes")


def _block_roots(placed: DataFrame, levels: int) -> DataFrame:
    """One row per block with the digest at its top."""
    def fold(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("at")
        size = int(part["size"].iloc[0])
        root = folded_levels(part["node"].tolist(), min(levels, tree_height(size)))[-1][0]
        return pd.DataFrame({"group": part["group"].iloc[:1], "block": part["block"].iloc[:1],
                             "blocks": -(-size // FANOUT ** levels), "node": root})

    return (placed.select("group", "block", "size", "at", "node").groupBy("group", "block")
            .applyInPandas(fold, "group string, block long, blocks long, node string"))


def _exchanged(blocks: DataFrame) -> DataFrame:
    """Every block with the siblings above it (``left``, ``right``) and the digest at the top of its group.

    A butterfly exchange: in round r, blocks whose numbers differ only in digit r to base
    FANOUT swap the digests of the subtrees they lie in, and each of them hashes the parent.
    After the last round every block knows all siblings on its way to the top, without a pass
    back down.  Empty blocks fill a group up to a power of FANOUT, so that every block always
    has its partners: at most FANOUT rows a block, and no block is asked by many.
    """
    blocks = saved(blocks, "blocks")
    most = blocks.agg(F.max("blocks")).first()[0] or 1
    powers = F.array(*[F.lit(FANOUT ** h) for h in range(tree_height(most) + 1)])
    width = F.array_min(F.filter(powers, lambda p: p >= F.col("blocks")))
    numbers = F.filter(F.transform(F.sequence(F.lit(0), F.lit(FANOUT - 1)), lambda i: F.col("block") + i * F.col("blocks")),
                       lambda b: b < width)
    none = F.array().cast("array<string>")
    state = blocks.select("group", "blocks", F.posexplode(numbers).alias("copy", "block"), "node").select(
        "group", "blocks", "block", F.when(F.col("copy") == 0, F.col("node")).alias("node"),
        F.struct(none.alias("left"), none.alias("right")).alias("way"))
    for r in range(tree_height(most)):
        step = FANOUT ** r
        digit = (F.floor(F.col("block") / step) % FANOUT).cast("int")
        grows = F.col("blocks") > step
        to = F.when(grows, F.sequence(F.lit(0), F.lit(FANOUT - 1))).otherwise(F.array(digit))
        sent = state.withColumn("digit", digit).withColumn("to", F.explode(to))
        own = F.col("to") == F.col("digit")
        met = (sent.groupBy("group", "blocks", (F.col("block") + (F.col("to") - F.col("digit")) * step).alias("block"))
               .agg(F.collect_list(F.struct("digit", "node")).alias("nodes"), F.max(F.when(own, F.col("digit"))).alias("digit"),
                    F.max(F.when(own, F.col("node"))).alias("node"), F.max(F.when(own, F.col("way"))).alias("way")))

        def side(wanted, nodes=F.sort_array("nodes")) -> Column:
            return F.array_join(F.transform(F.filter(nodes, wanted), lambda n: n["node"]), "")

        left, right = side(lambda n: n["digit"] < F.col("digit")), side(lambda n: n["digit"] > F.col("digit"))
        parent = F.nullif(F.concat("left", F.coalesce("node", F.lit("")), "right"), F.lit(""))
        way = F.struct(F.array_append("way.left", F.col("left")).alias("left"),
                       F.array_append("way.right", F.col("right")).alias("right"))
        state = met.withColumns({"left": left, "right": right}).select(
            "group", "blocks", "block", F.when(grows, F.sha2(parent, 256)).otherwise(F.col("node")).alias("node"),
            F.when(grows, way).otherwise(F.col("way")).alias("way"))
    return state.filter("block < blocks").select("group", "block", "node", "way.left", "way.right")


def _ways(placed: DataFrame, blocks: DataFrame, levels: int, keep: list[str]) -> DataFrame:
    """Nodes with all siblings on their way up: those inside their block, then those that the block knows.

    Columns in ``keep`` come along, and so do other columns of ``blocks``.
    """
    known = [c for c in blocks.columns if c not in ("group", "block", "node", "left", "right")]
    kept = ",".join(f"{c} {placed.schema[c].dataType.simpleString()}" for c in keep)
    schema = ",".join([kept, *[f"{c} string" for c in ["group", *known]], STEPS])

    def siblings(part: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("at", ignore_index=True)
        height = min(levels, tree_height(int(part["size"].iloc[0]) if len(part) else 0))
        tree = folded_levels(part["node"].tolist(), height)
        left, right = [], []
        for i in range(len(part)):
            before, after = [], []
            for nodes in tree[:-1]:
                run = i - i % FANOUT
                before.append("".join(nodes[run:i]))
                after.append("".join(nodes[i + 1:run + FANOUT]))
                i //= FANOUT
            left.append([*before, *above["left"].iloc[0]])
            right.append([*after, *above["right"].iloc[0]])
        return part[["group", *keep]].assign(left=left, right=right, **{c: above[c].iloc[0] for c in known})

    return (placed.groupBy("group", "block").cogroup(blocks.groupBy("group", "block"))
            .applyInPandas(siblings, schema))


def dataset_manifest(records: DataFrame, fields: list[str], group_col: str = "source", id_col: str = "doc_id",
                     keep: list[str] | None = None, levels: int = LEVELS) -> DataFrame:
    """A Merkle tree over ``records``: per record ``leaf``, ``subroot``, ``root`` and ``proof``, beside its id.

    The leaf is the digest of ``fields``.  Within a group leaves ascend by id, and each
    FANOUT neighbours are hashed into a parent until the subroot is left; subroots in
    bytewise order of their groups, null first, lead to the root in the same way.  ``proof``
    lists per level the joined siblings to the ``left`` and ``right``; ``folded_root`` takes
    any copy of a record back to the root with it.  ``keep`` names more columns to return.

    Only ids, digests and ``keep`` are shuffled.  Blocks of FANOUT ** ``levels`` leaves
    are folded in tasks of their own and exchange their digests.  Null ids come first; rows
    that repeat an id are ordered by their digests.  An empty table has no rows and no root.
    """
    keep = keep or []
    extra = {c: f"kept_{i}" for i, c in enumerate(keep)}
    # Spark orders strings bytewise; the mark puts null before every name, the empty one included.
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col)), F.lit(""))
    leaves = _placed(saved(records.select(
        group.alias("group"), F.col(id_col).alias("id"), record_digest(*[F.col(c) for c in fields]).alias("node"),
        *[F.col(c).alias(a) for c, a in extra.items()]), "leaves"), ["id", "node"], levels)
    blocks = saved(_exchanged(_block_roots(leaves, levels)), "block-ways")

    subroots = blocks.filter("block = 0").select(F.lit("").alias("group"), F.col("group").alias("id"), "node")
    tops = _placed(subroots, ["id"], levels)
    above = _exchanged(_block_roots(tops, levels))
    root = above.filter("block = 0").select(F.col("node").alias("root"))
    above = _ways(tops, above, levels, ["id", "node"]).select(
        F.col("id").alias("group"), F.col("node").alias("subroot"), F.col("left").alias("l"), F.col("right").alias("r"))
    above = saved(above.join(F.broadcast(root)), "group-ways")  # one row: the root

    joined = blocks.join(above, "group").select("group", "block", "subroot", "root", F.concat("left", "l").alias("left"),
                                                F.concat("right", "r").alias("right"))
    proved = _ways(leaves, joined, levels, ["id", "node", *extra.values()])
    proof = F.zip_with("left", "right", lambda a, b: F.struct(a.alias("left"), b.alias("right")))
    return proved.select(F.col("id").alias(id_col), F.col("node").alias("leaf"), "subroot", "root", proof.alias("proof"),
                         *[F.col(a).alias(c) for c, a in extra.items()])
