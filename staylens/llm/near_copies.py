"""Near-duplicate documents by weighted min-hashing of word shingles with hashed darts."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, exp, factorial, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.common import likely_in, packed, saved, unpacked
from staylens.llm.components import components

BANDS, ROWS = 36, 7
BASE = 0x9E3779B97F4A7C15
NO_ID = -2 ** 63
# Texts looked at to find bands that very many texts share, and how many of these make such a band.
SAMPLE, FREQUENT = 20_000, 20
# Rows and shingles of a bucket that are compared in one go.
BLOCK, BLOCK_SHINGLES = 1_000, 1_000_000
# ASCII letters and digits and all bytes of longer characters belong to words; other bytes separate them.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Hashes and weights of a text's word shingles."""

    def __init__(self, words: int):
        self.words = words
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Distinct shingles, sorted, and 1 + ln(count) of each.

        Words are runs of letters and digits, in lower case.  A text of fewer words than
        a shingle is one shingle; a text without words has none.
        """
        raw = np.frombuffer(b" " + text.lower().encode(errors="replace").translate(WORD_BYTES) + b" ", np.uint8)
        space = raw == 32
        raw = raw[np.append(True, ~(space[1:] & space[:-1]))]
        gaps = np.flatnonzero(raw == 32)
        if len(gaps) < 2:
            return np.empty(0, np.uint64), np.empty(0)
        if len(self.up) < len(raw):
            self.up = np.multiply.accumulate(np.full(2 * len(raw), BASE, np.uint64))
            self.down = np.multiply.accumulate(np.full(2 * len(raw), pow(BASE, -1, 2 ** 64), np.uint64))
        # Sums of bytes times powers up to each place: the difference of two, brought
        # down to one degree, is a polynomial of the bytes between them.
        sums = np.cumsum(raw * self.up[:len(raw)])
        n = min(self.words, len(gaps) - 1)
        start, end = gaps[:-n], gaps[n:]
        shingles, counts = np.unique(mixed((sums[end] - sums[start]) * self.down[start]), return_counts=True)
        return shingles, 1 + np.log(counts)


# Chance, as a 64-bit number, that a cell holds at most 0, 1, 2 ... darts, with one to a cell on average.
AT_MOST = [np.uint64(min(2 ** 64 - 1, int(2 ** 64 * sum(exp(-1) / factorial(j) for j in range(d + 1)))))
           for d in range(12)]


def dart_signature(shingles: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """Weighted min-hash of ``size`` coordinates; two agree in each with their weighted Jaccard similarity.

    Every shingle has a strip of unit cells over weight and rank.  Hashing fills the
    cells with darts, the same in every document.  A document keeps the darts below
    its shingles' weights, and for each coordinate the one of lowest rank.  Ranks are
    searched upwards, in steps that are expected to fill all coordinates, until they are.
    """
    strips = np.ceil(weights).astype(np.int64)
    owner = np.repeat(np.arange(len(shingles)), strips)
    low = np.arange(len(owner)) - np.repeat(np.cumsum(strips) - strips, strips)
    strip = mixed(shingles[owner] + low.astype(np.uint64) * np.uint64(BASE))
    signature, filled = np.zeros(size, np.uint64), np.zeros(size, bool)
    step, first = ceil(size * (log(size) + 2) / weights.sum()), 0
    while not filled.all():
        ranks = np.arange(first, first + step)
        cells = mixed(strip[:, None] ^ mixed(ranks.astype(np.uint64) + np.uint64(1))[None, :]).ravel()
        at, found = np.arange(len(cells)), []
        for d, chance in enumerate(AT_MOST):
            at = at[cells[at] > chance]
            if not len(at):
                break
            dart = mixed(cells[at] + np.uint64((d + 1) * BASE % 2 ** 64))
            who = at // step
            height = low[who] + (dart >> np.uint64(40)) * 2.0 ** -24
            rank = ranks[at % step] + ((dart >> np.uint64(16)) & np.uint64(0xFFFFFF)) * 2.0 ** -24
            kept = height < weights[owner[who]]
            found.append((rank[kept], dart[kept]))
        first += step
        if not found:
            continue
        rank, dart = (np.concatenate(x) for x in zip(*found, strict=True))
        dart = dart[np.argsort(-rank)]
        coordinate = ((dart & np.uint64(0xFFFF)) % np.uint64(size)).astype(np.int64)
        new = ~filled[coordinate]
        signature[coordinate[new]] = dart[new]  # of several, the last and so the lowest stays
        filled[coordinate[new]] = True
    return signature


def _signatures(words: int):
    factors = mixed(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Nodes and bands; of texts with equal shingles only the first in a task has bands."""
        shingler, signed = Shingler(words), set()
        for batch in batches:
            rows = []
            for id_, version, text in zip(batch["id"], batch["version"], batch["text"], strict=True):
                shingles, weights = shingler(text)
                if not len(shingles):
                    continue
                node = mixed((mixed(shingles) * np.rint(weights * 1000).astype(np.uint64)).sum(keepdims=True))
                node, bands = int(node.view(np.int64)[0]), None
                if node not in signed:
                    signed.add(node)
                    darts = dart_signature(shingles, weights, BANDS * ROWS).reshape(BANDS, ROWS)
                    bands = mixed((darts * factors).sum(1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                rows.append((id_, version, node, len(shingles), bands))
            yield pd.DataFrame(rows, columns=["id", "version", "node", "size", "bands"])

    return sign


def _shared_bands(signed: DataFrame) -> DataFrame:
    """``band``, ``node`` and ``size`` of the texts that share a band with another.

    Bands are shuffled once.  Those that are frequent in a sample are spread over
    several tasks and kept without being counted.
    """
    banded = signed.select("node", "size", F.explode("bands").alias("band"))
    step = ceil(signed.count() / SAMPLE) or 1
    frequent = (signed.filter(F.pmod(F.xxhash64("id", "version"), F.lit(step)) == 0).select(F.explode("bands").alias("band"))
                .groupBy("band").agg(F.floor(F.count("*") / FREQUENT).alias("parts")).filter("parts > 0"))
    spread = banded.join(F.broadcast(frequent), "band", "left").withColumn(
        "part", F.pmod(F.xxhash64("node"), F.coalesce("parts", F.lit(1))))
    same = Window.partitionBy("band", "part")
    return (spread.withColumn("low", F.min("node").over(same)).withColumn("high", F.max("node").over(same))
            .filter("low < high or parts is not null").select("band", "node", "size"))


def _similar(words: int, least: float):
    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)
        for batch in batches:
            good = []
            for one, other in zip(batch["text_a"], batch["text_b"], strict=True):
                (a, wa), (b, wb) = shingler(one), shingler(other)
                _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
                both = np.minimum(wa[i], wb[j]).sum()
                good.append(both >= least * (wa.sum() + wb.sum() - both) - 1e-9)
            yield batch.loc[good, ["a", "b"]]

    return verify


def _linked(words: int, least: float):
    def link(part: pd.DataFrame) -> pd.DataFrame:
        """Links between the groups of a part; texts of one group, at the start or by a link found, are not compared."""
        # Small groups first: their texts meet all others, and a group's own texts never meet.
        part = part.iloc[np.argsort(part.groupby("group")["node"].transform("size"), kind="stable")]
        node, side, group = (part[c].to_numpy(copy=True) for c in ("node", "side", "group"))
        shingler = Shingler(words)
        shingles, weights = zip(*map(shingler, part["text"]), strict=True)
        total = np.array([w.sum() for w in weights])
        start = np.cumsum([0] + [len(s) for s in shingles])
        distinct, column = np.unique(np.concatenate(shingles), return_inverse=True)
        weight, own, links = np.concatenate(weights), np.zeros(len(distinct)), []
        for i in range(len(node) - 1):
            later = slice(i + 1, None)
            open_ = (group[later] != group[i]) & ((side[later] != side[i]) | (side[i] == 0))
            open_ &= np.minimum(total[later], total[i]) >= least * np.maximum(total[later], total[i]) - 1e-9
            if open_.any():
                mine, rest = slice(start[i], start[i + 1]), start[i + 1]
                own[column[mine]] = weight[mine]
                both = np.add.reduceat(np.minimum(own[column[rest:]], weight[rest:]), start[i + 1:-1] - rest)
                own[column[mine]] = 0
                near = i + 1 + np.flatnonzero(open_ & (both >= least * (total[later] + total[i] - both) - 1e-9))
                links += [(node[i], node[j]) for j in near]
                group[np.isin(group, group[near])] = group[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return link


def _links_inside(banded: DataFrame, buckets: DataFrame, groups: DataFrame, texts: DataFrame, words: int,
                  similarity: float) -> DataFrame:
    """Links between texts of different ``groups`` that share a bucket and are not one of its ends.

    Buckets of the same texts count once.  Large ones are split into blocks, which
    separate tasks compare two by two.
    """
    inner = (banded.join(buckets.filter("n > 3"), "band").filter("node <> low and node <> high")
             .select("band", "node", "size").distinct().join(groups.toDF("node", "group"), "node", "left")
             .withColumn("group", F.coalesce("group", "node")))
    inner = saved(inner, "bucket-texts")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_SHINGLES)).cast("int")
    unsettled = (inner.groupBy("band").agg(blocks.alias("blocks"), F.count("*").alias("n"), F.min("group").alias("first"),
                                           F.max("group").alias("last"), F.bit_xor(F.xxhash64("node")).alias("texts"))
                 .filter("first < last").groupBy("n", "texts", "blocks").agg(F.min("band").alias("band")))
    spread = (inner.join(unsettled.select("band", "blocks"), "band")
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("part", F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other")))
              .withColumn("side", F.when(F.col("block") == F.col("other"), 0)
                          .when(F.col("block") < F.col("other"), 1).otherwise(2)))
    return (spread.select("part", "side", "node", "group").join(texts, "node").groupBy("part")
            .applyInPandas(_linked(words, similarity), "a long, b long"))


def mark_near_copies(docs: DataFrame, similarity: float = 0.8, words: int = 5, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Every document with ``group_id``, the smallest id of its group of near copies, and ``kept`` for that one.

    Two documents are linked when the weighted Jaccard similarity of their shingles of
    ``words`` words is at least ``similarity``; groups are connected by links.  Texts
    with equal shingles count once.  Signatures are cut into bands; texts that share a
    band are compared, whole text against whole text.  First each meets those of lowest
    and of highest hash in its bucket, which links most copies; then all pairs of a
    bucket are compared that are not yet in one group.  A pair at 0.8 shares no band
    once in 5,000 times.  Null and empty texts, and texts without a letter or digit, are
    groups of their own.  Null ids rank lowest; rows that repeat an id and text share a mark.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = {"id": F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)), "version": F.xxhash64(text)}
    texts = docs.select(*[c.alias(n) for n, c in key.items()], text.alias("text"))
    signed = saved(texts.mapInPandas(_signatures(words), "id long, version long, node long, size int, bands array<long>"),
                   "signatures")
    banded = saved(_shared_bands(signed), "shared-bands")
    buckets = saved(banded.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high"),
                                               F.count("*").alias("n")).filter("low < high"), "buckets")
    met = banded.join(buckets, "band").select("node", F.explode(F.array("low", "high")).alias("end")).filter("node <> end")
    pairs = saved(met.select(F.greatest("node", "end").alias("a"), F.least("node", "end").alias("b")).distinct(), "pairs")
    wanted = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "node")
    wanted = signed.groupBy("node").agg(F.min(F.struct("id", "version")).alias("one")).join(wanted, "node")
    wanted = saved(wanted.select("node", "one.*"), "compared")
    compared = likely_in(texts, wanted, ["id", "version"]).join(wanted, ["id", "version"])
    compared = saved(compared.dropDuplicates(["id", "version"]).select("node", "text"), "texts")
    both = (pairs.join(compared.toDF("a", "text_a"), "a").join(compared.toDF("b", "text_b"), "b"))
    links = both.mapInPandas(_similar(words, similarity), "a long, b long")
    groups = components(links)
    inside = _links_inside(banded, buckets, groups, compared, words, similarity)
    groups = components(groups.toDF("a", "b").union(inside))
    joined = signed.select("id", "version", "node").join(
        groups.withColumnRenamed("id", "node"), "node", "left").withColumn("group", F.coalesce("component", "node"))
    smallest = joined.groupBy("group").agg(F.min("id").alias("group_id"), F.count("*").alias("n")).filter("n > 1")
    grouped = joined.join(smallest, "group").select("id", "version", "group_id").distinct()
    rows = packed(docs, **key).join(grouped, ["id", "version"], "left")
    group = F.coalesce("group_id", "id")
    return unpacked(rows, docs.columns, group_id=F.nullif(group, F.lit(NO_ID)), kept=F.col("id") == group)
