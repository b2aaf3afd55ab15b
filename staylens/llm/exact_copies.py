"""Exact duplicate removal with a cuckoo-filter index of live digests."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.common import packed, unpacked

SLOTS = 4
ENTRIES = 500_000
LIVE = "digest binary, keep_id long, group_size long"


class CuckooIndex:
    """Live digests, each with a record, behind a cuckoo filter.

    A digest's 16-bit fingerprint lies in one of two buckets of four slots, next to
    the stored digest.  A lookup compares fingerprints and verifies a hit against
    the stored digest, so no false hit gets through.  An insertion that finds both
    buckets full moves fingerprints to their other bucket; after too many moves the
    index doubles and is refilled from the stored digests.
    """

    def __init__(self, buckets: int = 1024):
        self.mask = buckets - 1
        self.buckets: list[list[tuple[int, bytes]]] = [[] for _ in range(buckets)]
        self.records: dict[bytes, list[int]] = {}

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "little")
        one = int.from_bytes(digest[2:8], "little") & self.mask
        return mark, one, self._other(one, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995 + 1)) & self.mask

    def find(self, digest: bytes) -> list[int] | None:
        """The record of a live digest, or None."""
        mark, one, two = self._places(digest)
        for bucket in (one, two):
            for held, stored in self.buckets[bucket]:
                if held == mark and stored == digest:
                    return self.records[digest]
        return None

    def insert(self, digest: bytes, record: list[int]) -> None:
        """Add a digest that is not live."""
        self.records[digest] = record
        if not self._place(digest):
            self._grow()

    def delete(self, digest: bytes) -> None:
        """Remove a digest if it is live."""
        if self.find(digest) is not None:
            mark, one, two = self._places(digest)
            for bucket in (one, two):
                if (mark, digest) in self.buckets[bucket]:
                    self.buckets[bucket].remove((mark, digest))
                    break
            del self.records[digest]

    def _place(self, digest: bytes) -> bool:
        mark, one, two = self._places(digest)
        at = one if len(self.buckets[one]) <= len(self.buckets[two]) else two
        item = (mark, digest)
        for move in range(200):
            if len(self.buckets[at]) < SLOTS:
                self.buckets[at].append(item)
                return True
            slot = move % SLOTS
            item, self.buckets[at][slot] = self.buckets[at][slot], item
            at = self._other(at, item[0])
        return False

    def _grow(self) -> None:
        placed = False
        while not placed:
            self.mask = 2 * self.mask + 1
            self.buckets = [[] for _ in range(self.mask + 1)]
            placed = all(self._place(digest) for digest in self.records)


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per live digest of a partition: the largest id and the number of documents.

    Rows come with a group size above 0 to add and 0 to withdraw the digest.  The
    index is emptied when it is large, but only between different digests, so in
    sorted partitions each digest comes out once and memory stays bounded.
    """
    index, last = CuckooIndex(), None

    def live() -> pd.DataFrame:
        rows = [(digest, *record) for digest, record in index.records.items()]
        return pd.DataFrame(rows, columns=["digest", "keep_id", "group_size"])

    for batch in batches:
        for digest, doc, n in zip(batch["digest"], batch["keep_id"], batch["group_size"], strict=True):
            if len(index.records) >= ENTRIES and digest != last:
                yield live()
                index = CuckooIndex()
            last = digest
            if n == 0:
                index.delete(digest)
            elif (record := index.find(digest)) is None:
                index.insert(digest, [doc, n])
            else:
                record[0], record[1] = max(record[0], doc), record[1] + n
    yield live()


def live_digests(added: DataFrame, live: DataFrame | None = None, withdrawn: DataFrame | None = None) -> DataFrame:
    """The index of live digests: one row per ``digest`` with its ``keep_id`` and ``group_size``.

    ``added`` has a ``digest`` and ``keep_id`` per document.  ``live`` is an earlier
    result to go on from; the digests in ``withdrawn`` leave it before ``added`` comes
    in.  Each task first folds its own rows, so a text that a third of all documents
    share reaches the shuffle once per task; then each digest's rows meet in one task.
    """
    one = added.select("digest", "keep_id", F.lit(1).cast("long").alias("group_size"))
    rows = one.mapInPandas(_fold, LIVE).withColumn("turn", F.lit(2))
    if live is not None:
        rows = rows.unionByName(live.select("digest", "keep_id", "group_size", F.lit(0).alias("turn")))
    if withdrawn is not None:
        rows = rows.unionByName(withdrawn.select("digest", F.lit(0).cast("long").alias("keep_id"),
                                                 F.lit(0).cast("long").alias("group_size"), F.lit(1).alias("turn")))
    return (rows.repartition("digest").sortWithinPartitions("digest", "turn").drop("turn")
            .mapInPandas(_fold, LIVE))


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with the id that stays of its equal texts.

    Texts are equal when identical; null counts as empty.  Of equal texts the row with
    the largest id stays.  Adds ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.  Null ids rank lowest; rows that repeat an id and its text share
    the mark.  Only ids and digests are shuffled, besides the columns of ``docs``.
    """
    no_id = F.lit(-2 ** 63)
    sha = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    rows = packed(docs, id=F.coalesce(F.col(id_col).cast("long"), no_id), sha=sha)
    index = live_digests(rows.select(F.unhex("sha").alias("digest"), F.col("id").alias("keep_id")))
    groups = index.filter(F.col("group_size") > 1).select(F.lower(F.hex("digest")).alias("sha"), "keep_id",
                                                          "group_size")
    keep = F.coalesce("keep_id", "id")
    return unpacked(rows.join(groups, "sha", "left"), docs.columns, keep_id=F.nullif(keep, no_id),
                    group_size=F.coalesce("group_size", F.lit(1)).cast("long"), kept=F.col("id") == keep,
                    text_sha256=F.col("sha"))
