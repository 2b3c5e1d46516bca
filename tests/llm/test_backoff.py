from collections import Counter
from math import log10

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapledger.llm import backoff, queries
from lapledger.llm.backoff import compute_backoff_scores
from lapledger.runtime.session import session_settings
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text


def words_of(text: str | None) -> tuple[bytes, ...]:
    return tuple((text or "").encode().lower().split())


def count_ngrams(texts, order: int) -> Counter:
    """Count all n-grams up to the given order. The empty n-gram holds the total word count."""
    return Counter(
        words[start : start + n]
        for words in map(words_of, texts)
        for start in range(len(words))
        for n in range(min(order, len(words) - start) + 1)
    )


def brute_force_scores(rows, corpus=None, order: int = 3):
    counts = count_ngrams(
        [text for _, text in (rows if corpus is None else corpus)], order
    )
    for doc_id, text in rows:
        words = words_of(text)
        doc_counts = count_ngrams([text] if corpus is None else [], order)
        log_score, match_counts = 0.0, [0] * (order + 1)
        for end in range(1, len(words) + 1):
            ngram = words[max(end - order, 0) : end]
            while len(ngram) > 1 and counts[ngram] == doc_counts[ngram]:
                ngram = ngram[1:]
                log_score = log_score + log10(0.4)
            ngram_count = counts[ngram] - doc_counts[ngram]
            context_count = counts[ngram[:-1]] - doc_counts[ngram[:-1]]
            log_score += log10(
                ngram_count / context_count if ngram_count else 1 / (context_count + 1)
            )
            match_counts[len(ngram) if ngram_count else 0] += 1
        yield doc_id, len(words), log_score, match_counts


def assert_scores(actual, expected):
    def sort_scores(rows):
        return sorted((repr((row[0], row[1], row[3])), row[2]) for row in rows)

    actual, expected = sort_scores(actual.collect()), sort_scores(expected)
    assert [key for key, _ in actual] == [key for key, _ in expected]
    assert [score for _, score in actual] == pytest.approx(
        [score for _, score in expected]
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_stable_argsort_handles_ties_and_low_bit_differences(values):
    order = backoff._stable_argsort(np.array(values, np.uint64))
    assert order.tolist() == sorted(range(len(values)), key=values.__getitem__)


def test_scores_match_hand_computed_values(spark):
    corpus = create_documents_df(spark, [(1, "a b c"), (2, "a b d"), (3, "c a")])
    (row,) = compute_backoff_scores(
        create_documents_df(spark, [(9, "A b c a d z")]), corpus, waves=1
    ).collect()
    expected = 3 / 8 * 2 / 3 * 1 / 2 * (0.4 * 1 / 2) * (0.16 * 1 / 8) * (0.16 * 1 / 9)
    assert row.log10_score == pytest.approx(log10(expected))
    assert row.perplexity == pytest.approx(expected ** (-1 / 6))
    assert row.n_matched == [1, 2, 2, 1]


def test_report_matches_brute_force(spark, small_dir, sample_rows):
    assert_scores(
        queries.language_model_scores(spark, small_dir), brute_force_scores(sample_rows)
    )


def test_edge_case_rows_across_many_blocks(odd_docs):
    result_df = compute_backoff_scores(odd_docs, order=4, waves=2, block_bytes=100)
    assert_scores(result_df, brute_force_scores(make_edge_case_rows(), order=4))
    assert {row.perplexity for row in result_df.where("n_words = 0").collect()} == {
        None
    }


def test_hot_key_is_counted_in_batches_and_joined_in_bounded_groups(spark, monkeypatch):
    join_counts = backoff._join_counts

    def join_with_size_limit(ngrams, counts, missing):
        if len(ngrams) > 30:
            raise MemoryError(f"a group of {len(ngrams)} blocks")
        return join_counts(ngrams, counts, missing)

    monkeypatch.setattr(backoff, "_join_counts", join_with_size_limit)
    rows = [(i, f"the {generate_text(i, 6)}") for i in range(90)]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        result_df = compute_backoff_scores(
            create_documents_df(spark, rows),
            waves=1,
            block_bytes=1,
            blocks_per_group=10,
        )
        assert_scores(result_df, brute_force_scores(rows))


def test_empty_tables(spark, no_docs):
    assert compute_backoff_scores(no_docs, waves=1).collect() == []
    rows = [(1, "never seen")]
    assert_scores(
        compute_backoff_scores(create_documents_df(spark, rows), no_docs, waves=1),
        brute_force_scores(rows, []),
    )
