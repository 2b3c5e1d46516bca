import re
from collections import Counter
from itertools import pairwise
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapledger.llm import queries
from lapledger.llm.quality import (
    fit_log_ratios,
    select_trusted_documents,
    with_quality_metrics,
)
from tests.llm.corpus import (
    CLASHING_NAMES,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
)

ZERO_WEIGHTS = np.zeros(16)


def compute_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_symbols, n_duplicate_lines = len(re.findall(r"[#*$%&|<>]", text)), len(
        lines
    ) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        base_failed,
    )


def test_metrics_for_edge_case_rows(odd_docs):
    result_df = with_quality_metrics(
        odd_docs.withColumn("n_words", F.lit("replaced")), ZERO_WEIGHTS
    ).drop("log_ratio")
    expected = [
        (*row, *CLASHING_NAMES, *compute_quality_metrics(row[1]))
        for row in make_edge_case_rows()
    ]
    assert sort_rows(result_df.collect()) == sort_rows(
        (*row, not row[-1]) for row in expected
    )


def test_thresholds_are_inclusive(spark):
    words = [f"w{i}" for i in range(50)]
    texts = [
        words,
        words[:49],
        ["again"] * 25 + words[:25],
        ["again"] * 26 + words[:24],
    ]
    docs = create_documents_df(spark, enumerate(map(" ".join, texts)))
    scored_df = with_quality_metrics(docs, ZERO_WEIGHTS, min_log_ratio=0.0)
    assert [row.kept for row in scored_df.collect()] == [True, False, True, False]


def test_log_ratio_matches_unhashed_reference(spark):
    def extract_ngrams(text):
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return [*tokens, *pairwise(tokens)]

    clean_text = "a plain sentence, and a plain end."
    spam_text = "BUY!! NOW!! a plain $$$ offer"
    trusted_counts = Counter(extract_ngrams(clean_text))
    raw_counts = Counter(extract_ngrams(clean_text) + extract_ngrams(spam_text))
    scale = trusted_counts.total() / raw_counts.total()
    expected = [
        np.mean(
            [
                log((trusted_counts[ngram] + 2) / (raw_counts[ngram] * scale + 2))
                for ngram in extract_ngrams(text)
            ]
        )
        for text in (clean_text, spam_text)
    ]
    docs = create_documents_df(spark, [(1, clean_text), (2, spam_text)])
    scored_df = with_quality_metrics(
        docs, fit_log_ratios(docs.where("doc_id = 1"), docs)
    )
    assert [row.log_ratio for row in scored_df.collect()] == pytest.approx(expected)
    assert expected[0] > 0 > expected[1]


def test_predictions_match_held_out_labels(spark, medium_dir):
    docs, labels = (
        spark.read.parquet(f"{medium_dir}/{t}.parquet") for t in ("documents", "labels")
    )
    ratios = fit_log_ratios(
        select_trusted_documents(docs, labels.where("doc_id % 2 = 0")), docs
    )
    rows = (
        with_quality_metrics(docs, ratios)
        .join(labels.where("doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    predictions_by_label = {
        q: [r.kept for r in rows if r.quality == q and not r.base_failed]
        for q in (0, 1)
    }
    assert (
        np.mean(predictions_by_label[1]) > 0.98
        and np.mean(predictions_by_label[0]) < 0.1
    )


def test_report_matches_brute_force(spark, small_dir, sample_rows):
    rows = queries.quality_verdicts(spark, small_dir).collect()
    assert sort_rows(row[:7] for row in rows) == sort_rows(
        (i, *compute_quality_metrics(t)) for i, t in sample_rows
    )
    assert not any(row.kept and row.base_failed for row in rows)
    assert np.mean([row.kept for row in rows]) > 0.7


def test_trusted_documents_respect_limit_and_exclude_ineligible_labels(spark):
    rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, 0, 0),
        (5, None, 0),
        (None, 1, 0),
    ]
    labels = create_documents_df(spark, rows, "doc_id long, quality int, toxic int")
    docs = create_documents_df(
        spark, [(doc_id, "text") for doc_id in (None, 1, 2, 3, 4, 5, 6)]
    )
    assert sorted(
        row.doc_id for row in select_trusted_documents(docs, labels).collect()
    ) == [1, 2]
    assert select_trusted_documents(docs, labels, max_documents=1).count() <= 1


def test_quality_filter_evaluates_udf_once(odd_docs):
    plan = (
        with_quality_metrics(odd_docs, ZERO_WEIGHTS)
        .where("kept")
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert plan.toString().count("ArrowEvalPython") == 1


def test_empty_tables(no_docs, odd_docs):
    ratios = fit_log_ratios(no_docs, odd_docs)
    assert not ratios.any()
    assert with_quality_metrics(no_docs, ratios).collect() == []
