"""Predefined queries over a directory of ``documents``, ``labels``, ``benchmark`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.llm.backoff import compute_backoff_scores
from lapledger.llm.blocks import to_utf8_bytes
from lapledger.llm.decontamination import with_contamination
from lapledger.llm.documents import read_documents, read_table
from lapledger.llm.encoding import with_decoded_text, with_token_ids
from lapledger.llm.language import fit_language_model, with_language
from lapledger.llm.line_chunks import deduplicate_line_chunks
from lapledger.llm.quality import (
    fit_log_ratios,
    select_trusted_documents,
    with_quality_metrics,
)
from lapledger.llm.simhash import find_near_duplicate_groups
from lapledger.llm.substrings import deduplicate_substrings
from lapledger.llm.token_counts import with_token_count
from lapledger.llm.urls import ALLOW, BLOCK, with_url_verdict

CONTEXT_TOKENS = 4096
FOLDS, HELD_OUT_FOLD = 4, 2

SITE_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    return with_token_count(read_documents(spark, sf_dir)).select(
        "doc_id",
        F.length(to_utf8_bytes()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, sf_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out fold."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    docs = read_documents(spark, sf_dir).withColumn("held_out", is_held_out)
    model = fit_language_model(docs.where(~F.col("held_out")))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter flags, using labels to pick the trusted set."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    trusted_docs = select_trusted_documents(docs, read_table(spark, sf_dir, "labels"))
    scored_docs = with_quality_metrics(docs, fit_log_ratios(trusted_docs, docs))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored_docs.select(
        "doc_id", *metric_columns, "base_failed", "kept", "log_ratio"
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text without the line chunks that occur earlier in the corpus."""
    return deduplicate_line_chunks(
        read_documents(spark, sf_dir).select("doc_id", "text")
    )


def deduplicated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's spans of 50+ bytes that duplicate an earlier one, and a hash of the rest."""
    n_bytes = F.length(to_utf8_bytes()).cast("long")
    return deduplicate_substrings(
        read_documents(spark, sf_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "removed_spans",
    )


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return with_decoded_text(with_token_ids(read_documents(spark, sf_dir))).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (to_utf8_bytes("decoded") == to_utf8_bytes()).alias("round_trip"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's leave-one-out trigram stupid-backoff score."""
    return compute_backoff_scores(read_documents(spark, sf_dir))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by site rule, falling back to URL keywords."""
    classified_pages = with_url_verdict(read_table(spark, sf_dir, "pages"), SITE_RULES)
    reason_columns = ["strict_hits", "soft_hits", "soft_weight"]
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", *reason_columns
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return with_contamination(read_documents(spark, sf_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "hit_spans",
    )
