"""The text operators with their usual parameters over a folder of delivered tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropwater.llm import (decontaminate, embedding_dedup, html_text, licenses, line_dedup, mixing, quality, simhash,
                           token_counts, url_filter, whitening)
from cropwater.llm.tables import read_table


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read_table(spark, folder, "pages"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence that a document names or holds."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Which document comes how often and where in a training set mixed by source."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs).select("doc.doc_id", "doc.source", "tokens", "weight", "epoch", "block", "place")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the line-first verdict of every document."""
    return quality.assess(read_table(spark, folder, "documents")).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url.

    A labelled page is bad if its quality is 0 or it is toxic; ``labels`` names pages by ``doc_id``.
    """
    bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), bad.alias("bad"))
    return url_filter.judge_urls(read_table(spark, folder, "pages"), labels)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch of a document that holds a benchmark passage."""
    return decontaminate.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, by the vocabulary that ``TOKENIZER_DIR`` holds."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.count_tokens(read_table(spark, folder, "documents"), path)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that near-duplicate an earlier one."""
    return line_dedup.without_duplicate_lines(read_table(spark, folder, "documents")).select(
        "doc.doc_id", F.col("clean_text").alias("text"), "n_lines", "n_dropped")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding among those with its label."""
    return embedding_dedup.near_duplicates(read_table(spark, folder, "embeddings"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first whitened components of every embedding.

    ``deviation`` is null where it doesn't fit a long integer.
    """
    return whitening.whiten(read_table(spark, folder, "embeddings")).withColumn(
        "deviation", F.col("deviation").try_cast("long"))
