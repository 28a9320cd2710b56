"""The text operators applied to the ``documents`` table, one function of (spark, tables folder) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import (
    digests,
    divergence,
    language,
    mixing,
    packing,
    passages,
    pseudo_likelihood,
    quality,
    simhash,
    surrogates,
    token_files,
    top_products,
)
from candlewick.llm.tokens import read_tokenizer
from candlewick.session import scratch_path
from candlewick.sources.tables import read_table


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which document of each exact text stays, against a fresh digest index."""
    return digests.mark_copies(read_table(spark, tables, "documents"), digests.new_index(spark))


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, tables, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words taken of every document when sources are mixed 3 : 1 : 2."""
    return mixing.mix_sources(read_table(spark, tables, "documents"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.judge(read_table(spark, tables, "documents")).drop("rejected_by")


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 ids."""
    return packing.pack(read_table(spark, tables, "documents"), read_tokenizer("word_bpe_49k.json"))


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Place and checksum of every document's ids, read back from Arrow files written for this run."""
    files = token_files.write_token_files(
        read_table(spark, tables, "documents"), read_tokenizer("byte_bpe_50k.json"), scratch_path(spark, "tokens")
    )
    return token_files.read_documents(files)


def main_language(spark: SparkSession, tables: str) -> DataFrame:
    """Main language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables, "documents")
    model = language.learn_languages(docs.where(~language.held_out()))
    found = language.language_spans(docs, model)
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def private_data_replaced(spark: SparkSession, tables: str, key: bytes = b"candlewick") -> DataFrame:
    """Every document with its personal data replaced by surrogates under ``key``."""
    return surrogates.replace_entities(read_table(spark, tables, "documents"), key)


def document_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a network trained on all of them."""
    docs = read_table(spark, tables, "documents")
    return pseudo_likelihood.score(docs, pseudo_likelihood.fit(docs))


def shared_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that share a passage of 50 words or more with another, and their classes."""
    return passages.repeated_passages(read_table(spark, tables, "documents"))


def source_differences(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each source off."""
    return divergence.source_divergence(read_table(spark, tables, "documents"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    return top_products.top_products(read_table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0)
