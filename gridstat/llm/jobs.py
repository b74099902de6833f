"""Runnable jobs: each takes a session and the folder holding the tables.

They read ``documents`` (doc_id, text, lang, source, n_chars), ``embeddings``
(vec_id, embedding, label), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``conversations`` (conv_id, turn, role, text), apply one
operator to the whole table and return its result.  Which documents count as
held out depends on their id alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstat.llm import (conversation_tree, decontamination, embedding_dedup, exact_copies,
                          jaccard_join, language_id, merkle, packing, secret_scan, site_quality,
                          substring_dedup, token_counts, toxicity)
from gridstat.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _fold(folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, open or encoded."""
    return secret_scan.scan_documents(_table(spark, data_dir, "documents"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of sequences of at most 1024 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages of 50 words that an earlier document has."""
    return substring_dedup.remove_repeated_passages(_table(spark, data_dir, "documents"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, found in flat token streams."""
    return token_counts.token_counts(_table(spark, data_dir, "documents"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its text, its source and its source's section.

    The section of a source is the part in the document's language.
    """
    return site_quality.quality_scores(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"),
        F.col("source"), F.col("lang"))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings with the same label, at a cosine of 0.98 or more."""
    return embedding_dedup.link_embeddings(_table(spark, data_dir, "embeddings"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return language_id.identify_languages(docs, _fold(4) != 2)


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 75 % of their five-word shingles."""
    return jaccard_join.link_documents(_table(spark, data_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that stands in a document, with few edits or none."""
    return decontamination.contaminated_passages(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of them is held out from training."""
    return toxicity.toxicity_scores(
        _table(spark, data_dir, "documents").select("doc_id", "text"),
        _table(spark, data_dir, "labels"), _fold(3) != 1)


def summarise_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree of first turns that conversations share."""
    return conversation_tree.conversation_tree(_table(spark, data_dir, "conversations"))


def prove_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's proof that it belongs to this version of the corpus."""
    return merkle.proven_rows(_table(spark, data_dir, "documents"),
                              ["doc_id", "source", "lang", "n_chars", "text"], "lang", "doc_id")


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are equal but for white space, and the one of each group that stays."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text").withColumn(
        "text_sha256", exact_copies.text_digest(F.col("text")))
    return exact_copies.exact_copies(docs, ["text_sha256"])
