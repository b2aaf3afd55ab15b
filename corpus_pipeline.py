"""Prepares a document table for training: from raw documents to packed token sequences.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame, which is
written and read back before the next stage.  All but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.common import saved
from staylens.llm.language import identify_languages
from staylens.llm.lines import drop_shared_lines
from staylens.llm.mixing import mix_sources
from staylens.llm.near_copies import mark_near_copies
from staylens.llm.packing import pack_documents
from staylens.sources.tables import load


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus has enough of; those without text go, as do unknown languages."""
    found = identify_languages(docs, declared=F.col("lang"), host=F.col("source"))
    rejected = saved(found.filter("not accepted").select("doc_id").distinct(), "rejected")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that three or more of them share, but for one document that keeps each."""
    return drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return mark_near_copies(docs).filter("kept").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mix_sources(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("known language", known_language),
    ("without shared lines", without_shared_lines),
    ("without near copies", without_near_copies),
    ("mixed sources", mixed_sources),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each result written to the shared folder."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
