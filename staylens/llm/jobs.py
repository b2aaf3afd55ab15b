"""Corpus jobs: each takes a session and a data folder, and applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.exact_copies import mark_exact_copies
from staylens.llm.language import identify_languages
from staylens.llm.lines import drop_shared_lines
from staylens.llm.merkle import dataset_manifest, folded_root, record_digest
from staylens.llm.mixing import mixture_copies
from staylens.llm.near_copies import mark_near_copies
from staylens.llm.nearest import nearest_vectors
from staylens.llm.packing import pack_documents
from staylens.llm.private_data import KINDS, find_private_data
from staylens.llm.quality import score_quality
from staylens.llm.sharding import assign_shards
from staylens.llm.vectors import link_vectors
from staylens.sources.tables import load


def shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines before and dropped in every document, and a digest of the lines kept."""
    docs = load(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and checksum; shard counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = load(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(docs, keys=("doc_id", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as token pieces with their place in sequences of 2048 tokens."""
    return pack_documents(load(spark, sf_dir, "documents"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mixture takes from every document, beside its source's size and target."""
    docs = load(spark, sf_dir, "documents").select("doc_id", "text", "source")
    return mixture_copies(docs).select("doc_id", "size", "source_size", "target",
                                       (F.col("copies") * F.col("size")).alias("taken"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The document that stays for every document, among those with the same text."""
    docs = load(spark, sf_dir, "documents").select("doc_id", "text")
    return mark_exact_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, named by its smallest id, which is the one kept."""
    docs = load(spark, sf_dir, "documents").select("doc_id", "text")
    return mark_near_copies(docs).select("doc_id", "group_id", "kept")


def vector_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links to near-equal vectors of the same label, and the group they form, for every vector."""
    return link_vectors(load(spark, sf_dir, "embeddings"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels, chosen by id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = load(spark, sf_dir, "labels").select("doc_id", "quality")
    scores = score_quality(load(spark, sf_dir, "documents"), labels, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document from its text, its declared language and its source."""
    return identify_languages(load(spark, sf_dir, "documents"), declared=F.col("lang"), host=F.col("source"))


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every web page from its visible text, its markup, its address and its host."""
    pages = load(spark, sf_dir, "pages")
    hidden = r"(?is)<!--.*?-->|<(script|style)\b.*?</\1>|<[^>]*>"
    host = F.nullif(F.lower(F.regexp_extract("url", r"^[A-Za-z]+://([^/:?#]+)", 1)), F.lit(""))
    return identify_languages(
        pages, "page_id", F.regexp_replace("html", hidden, " "), host=host,
        declared=F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([A-Za-z-]+)", 1),
        suffix=F.nullif(F.regexp_extract("url", r"^[A-Za-z]+://[^/?#]+/([a-z]{2})(?=[/?#]|$)", 1), F.lit("")),
        domain=F.regexp_extract(host, r"([^.]+\.)?[^.]+$", 0))


def private_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the fixed formats, and all spans."""
    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_private_data(load(spark, sf_dir, "documents")).select(
        "doc_id", *[count(k) for k in KINDS], F.sha2(listed("base_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all others."""
    return nearest_vectors(load(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def checked_manifest(docs: DataFrame) -> DataFrame:
    """The manifest of documents, and whether a copy of each one's text (``copied_text``) still leads to its root."""
    fields = ["doc_id", "source", "lang", "n_chars"]
    copy = record_digest(*[F.col(c) for c in [*fields, "copied_text"]])
    manifest = dataset_manifest(docs.withColumn("copied_leaf", copy), [*fields, "text"], keep=["copied_leaf"])
    siblings = F.flatten(F.transform("proof", lambda step: F.array(step["left"], step["right"])))
    return (manifest.withColumn("folded_root", folded_root(F.col("copied_leaf"), F.col("proof")))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
