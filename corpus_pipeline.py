"""Prepare a text corpus for training: identify, de-duplicate, mix and pack documents.

Each stage takes ``(spark, docs, tables)`` and returns the rows the next stage
works on.  :func:`run` writes the result of every stage as Parquet in the shared
checkpoint folder and reads it again, so a stage is never computed twice and a
lost executor repeats only its own share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import digests, language, mixing, packing, simhash
from candlewick.llm.common import written
from candlewick.llm.tokens import read_tokenizer
from candlewick.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in a language learned from the labelled ones; texts without letters go."""
    return language.keep_known(docs, language.learn_languages(docs.where(~language.held_out())))


def without_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of every exact text."""
    return digests.drop_copies(docs, digests.new_index(spark))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of every group of near copies."""
    return simhash.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the mix of sources uses them."""
    return mixing.repeat_by_mix(docs)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of all documents and their places in training sequences."""
    return packing.pack(docs, read_tokenizer("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), f"stage-{name.replace(' ', '-')}")
    return docs
