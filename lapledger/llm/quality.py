"""Quality filtering using heuristic rules and a trusted-to-raw likelihood ratio.

The ratio is the importance weight of Xie et al., "Data Selection for Language Models via Importance
Resampling" (2023), normalized by text length and thresholded rather than used for sampling.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.llm.arrays import (
    WHITESPACE,
    TokenizedTexts,
    codes,
    hash_ngrams,
    offsets_to_segment_ids,
    sum_segments,
)
from lapledger.llm.blocks import to_utf8_bytes, with_computed_columns
from lapledger.llm.multinomial import count_features, score_features

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_LOG_RATIO = -0.3
MAX_TRUSTED = 200_000
SYMBOLS = b"#*$%&|<>"

_REPEAT_WINDOW = 3
_NGRAM_ORDER = 2
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Byte class table that tokenizes each run of punctuation separately from adjacent words.
_WORDS_AND_PUNCTUATION = bytes(
    0 if byte in WHITESPACE else 2 if chr(byte) in string.punctuation else 1
    for byte in range(256)
)

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "log_ratio double"
)


def select_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRUSTED
) -> DataFrame:
    """Select documents that are labelled ``quality`` = 1 and not labelled ``toxic`` = 1.

    At most ``max_documents`` ids are sampled by hash. The limit allows the ids to be broadcast,
    which avoids shuffling the text.
    """
    trusted_ids = labels.where(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")
    sampled_ids = trusted_ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    return docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi")


def fit_log_ratios(
    trusted_docs: DataFrame, raw_docs: DataFrame, bits: int = 17, smoothing: float = 2.0
) -> np.ndarray:
    """Compute ``log(P(bucket | trusted) / P(bucket | raw))`` for ``2**bits`` 1- and 2-gram buckets.

    Both multinomials are fitted on the full text of every input row. Each is interpolated with a
    uniform distribution at the same weight, equal to ``smoothing`` trusted occurrences per bucket,
    so rare n-grams are neutral regardless of corpus sizes. If either has no words, all ratios are 0.
    """
    examples = trusted_docs.select("text", F.lit(0).alias("label")).union(
        raw_docs.select("text", F.lit(1))
    )
    trusted_counts, raw_counts = count_features(examples, _hash_token_ngrams, 2, bits)
    if not trusted_counts.any() or not raw_counts.any():
        return np.zeros(2**bits)
    expected_counts = raw_counts * (trusted_counts.sum() / raw_counts.sum())
    return np.log((trusted_counts + smoothing) / (expected_counts + smoothing))


def with_quality_metrics(
    docs: DataFrame,
    log_ratios: np.ndarray,
    min_log_ratio: float = MIN_LOG_RATIO,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Add quality metrics and filter flags for the full ``text``, splitting on ASCII whitespace.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points and ``SYMBOLS``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in a trigram that occurs more than once in the text.
    - ``log_ratio``: the mean of ``log_ratios`` over the text's n-grams. Typical text in a mostly
      clean corpus scores about 0, so the threshold is set somewhat below that.
    - ``base_failed``: too few words, or too high a percentage of repeated words.
    - ``kept``: not ``base_failed``, and ``log_ratio`` at least ``min_log_ratio``.

    Null or empty text scores 0 on every metric and fails. Values exactly at a threshold pass.
    Identical texts get identical results, and no shuffle is needed.
    """
    weights_broadcast = docs.sparkSession.sparkContext.broadcast(log_ratios[None, :])

    def compute_metrics(column: pa.Array):
        texts = column.to_pylist()
        words = TokenizedTexts(texts)
        (log_ratio_sums,), ngram_counts = score_features(
            texts, _hash_token_ngrams, weights_broadcast.value
        )
        return (
            np.diff(words.offsets),
            [
                len(text.translate(None, WHITESPACE + _CONTINUATION_BYTES))
                for text in texts
            ],
            [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
            [_count_duplicate_lines(text) for text in texts],
            _count_repeated_words(words),
            log_ratio_sums / np.maximum(ngram_counts, 1),
        )

    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    flag_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & (F.col("log_ratio") >= min_log_ratio),
    }
    return with_computed_columns(
        docs, to_utf8_bytes(), _METRICS_SCHEMA, lambda: compute_metrics
    ).withColumns(flag_columns)


def _hash_token_ngrams(texts: list[bytes]):
    tokens = TokenizedTexts(texts, _WORDS_AND_PUNCTUATION)
    return hash_ngrams(tokens.hashes(), tokens.offsets, _NGRAM_ORDER)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    word_ids = words.codes()
    text_ids = offsets_to_segment_ids(words.offsets)
    window_starts = np.flatnonzero(
        text_ids[: 1 - _REPEAT_WINDOW] == text_ids[_REPEAT_WINDOW - 1 :]
    )
    window_ids = text_ids[window_starts]
    for offset in range(_REPEAT_WINDOW):
        window_ids = codes(
            window_ids * len(word_ids) + word_ids[window_starts + offset]
        )
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        window_starts[np.bincount(window_ids)[window_ids] > 1, None]
        + np.arange(_REPEAT_WINDOW)
    ] = True
    return sum_segments(is_repeated, words.offsets)
