"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.llm.arrays import hash_ngrams, sizes_to_offsets
from lapledger.llm.blocks import to_utf8_bytes, with_computed_columns
from lapledger.llm.multinomial import MAX_CELLS, count_features, score_features

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Log priors of the ``languages`` and per-language log-likelihoods of each n-gram bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    order: int


def fit_language_model(
    examples: DataFrame, order: int = 3, bits: int = 16, smoothing: float = 0.1
) -> LanguageModel:
    """Fit a model on the full ``text`` of each example, skipping rows with a null text or ``lang``.

    N-grams of 1 to ``order`` lowercased characters are hashed into ``2**bits`` buckets, and
    ``smoothing`` is added to each count. Rows are not deduplicated. The default supports up to 256
    languages; more raise an error unless ``bits`` is lowered.
    """
    examples = examples.select("text", "lang").dropna()
    language_counts = (
        examples.groupBy("lang").count().orderBy("lang").take((MAX_CELLS >> bits) + 1)
    )
    languages = [lang for lang, _ in language_counts]
    label = F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    extract_features = partial(_hash_character_ngrams, order=order)
    feature_counts = count_features(
        examples.withColumn("label", label), extract_features, len(languages), bits
    )
    smoothed_counts = feature_counts + smoothing
    doc_counts = np.array([count for _, count in language_counts])
    log_likelihoods = np.log(
        smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    )
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_likelihoods, order
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and its posterior ``score``.

    Only the text is used. The prediction is ``und`` with score 0 if the text is null or has no
    letters, or if the model had no training data. Ties are broken by language name, ascending.
    """
    weights_broadcast = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)
    languages = np.array(model.languages, object)
    log_priors = model.log_priors
    extract_features = partial(_hash_character_ngrams, order=model.order)

    def predict(column: pa.Array):
        texts = column.to_pylist()
        if not len(languages):
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        log_joint = (
            score_features(texts, extract_features, weights_broadcast.value)[0]
            + log_priors[:, None]
        )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        has_letter = [
            any(map(str.isalpha, text.decode(errors="replace"))) for text in texts
        ]
        predictions = languages[log_joint.argmax(axis=0)]
        return np.where(has_letter, predictions, UNDETERMINED), np.where(
            has_letter, posterior, 0.0
        )

    return with_computed_columns(
        docs, to_utf8_bytes(), "lang_pred string, score double", lambda: predict
    )


def _hash_character_ngrams(texts: list[bytes], order: int):
    padded = [f" {text.decode(errors='replace').lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    return hash_ngrams(
        code_points, sizes_to_offsets([len(text) for text in padded]), order
    )
