"""Packing of tokenised documents into sequences of fixed length."""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.common import numbered, saved

# How byte-level BPE cuts a text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The one token that is not made of merges; its id follows those of the ranks.
END_OF_TEXT = "<|endoftext|>"
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
CACHE_WORDS = 1_000_000


class WordEncoder(dict):
    """Token ids (little-endian 32-bit) by word, filled as words come up and emptied when it is full.

    A byte-level BPE never merges across the place before a space that a visible
    character follows, so a text may be cut there and its words encoded apart.
    """

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: len(ranks)})
        self.odd_space = re.compile(r" (?=\s|$)")

    def __missing__(self, word: str) -> bytes:
        ids = self.encoding.encode_to_numpy(word, allowed_special="all").astype("<u4").tobytes()
        if len(self) >= CACHE_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if self.odd_space.search(text):
            return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        first, *words = text.split(" ")
        return self[first] + b"".join([self[" " + w] for w in words])


def token_pieces(docs: DataFrame, ranks_path: str, size: int = 2048, end_id: int = 1, with_ids: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents as token pieces of at most ``size`` ids; each document ends with ``end_id``.

    Only a document's last piece may be short.  ``start`` counts the document's ids
    before the piece and ``ids_crc32`` is the CRC-32 of its ids as little-endian
    32-bit numbers; ``with_ids`` adds the ids themselves in that form.  Null and
    empty texts are one piece holding ``end_id``.  ``ranks_path`` is a file of
    byte-level BPE ranks that every executor can read.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordEncoder(ranks_path)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"], strict=True):
                ids = words.encode(text) + end
                for at in range(0, len(ids), 4 * size):
                    piece = ids[at:at + 4 * size]
                    rows.append((doc, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece)[:5 + with_ids])
            yield pd.DataFrame(rows, columns=names)

    schema = PIECES + ", ids binary" * with_ids
    names = [part.split()[0] for part in schema.split(", ")]
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInPandas(cut, schema)


def packing_patterns(histogram: dict[int, int], size: int = 2048) -> list[tuple[tuple[int, ...], int]]:
    """Ways to fill a sequence, as (piece lengths, number of such sequences), for a histogram of piece lengths.

    Lengths are placed longest first, each into the open pattern with the most
    room left, or a new one where none has room.  When fewer pieces than sequences
    are left, the pattern splits and the rest of its sequences stay open.  The work
    depends on ``size``, not on the number of documents.
    """
    open_by_room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    rooms: list[int] = []

    def put(lengths: tuple[int, ...], count: int) -> None:
        room = size - sum(lengths)
        if room not in open_by_room:
            open_by_room[room] = []
            heappush(rooms, -room)
        open_by_room[room].append((lengths, count))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if not rooms or -rooms[0] < length:
                put((length,), left)
                break
            most = -rooms[0]
            lengths, count = open_by_room[most].pop()
            if not open_by_room[most]:
                del open_by_room[most]
                heappop(rooms)
            used = min(left, count)
            if count > used:
                put(lengths, count - used)
            put((*lengths, length), used)
            left -= used
    return [pattern for patterns in open_by_room.values() for pattern in patterns]


def pack_sequences(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Pieces with the ``sequence_id`` and ``offset`` where they lie.

    ``packing_patterns`` works on the histogram of lengths, at most ``size`` numbers.
    Pieces of one length are ranked, and the n-th of them takes the n-th place that
    the patterns hold for that length.  The table of places has a row for each
    pattern and position, which ``size`` bounds as well, so it is broadcast.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places, taken, first = [], dict.fromkeys(histogram, 0), 0
    for lengths, count in packing_patterns(histogram, size):
        offset = 0
        for length in lengths:
            places.append((length, taken[length], taken[length] + count, first - taken[length], offset))
            taken[length] += count
            offset += length
        first += count
    places = spark.createDataFrame(places, "length long, low long, high long, shift long, offset long")
    ranked = numbered(pieces, ["doc_id", "start", "ids_crc32"], "rank", sum(histogram.values()), ["length"])
    return (ranked.join(F.broadcast(places), "length")
            .filter((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
            .select(*pieces.columns, (F.col("rank") + F.col("shift")).alias("sequence_id"), "offset"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, size: int = 2048,
                   with_ids: bool = False) -> DataFrame:
    """All documents as pieces packed into sequences of at most ``size`` tokens.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken`` and defaults to the environment
    variable TOKENIZER_DIR.  See ``token_pieces`` for the columns and for odd texts;
    an empty table gives no pieces, and rows repeated in ``docs`` are packed as often.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_sequences(saved(token_pieces(docs, ranks, size, with_ids=with_ids), "pieces"), size)
