"""Feature counting and text scoring for multinomial models over hashed n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.llm.arrays import sum_segments
from lapledger.llm.blocks import split_into_blocks, map_batches, to_utf8_bytes

# Maps texts to batches of 64-bit feature hashes, each paired with its per-text offsets.
FeatureExtractor = Callable[[list[bytes]], Iterable[tuple[np.ndarray, np.ndarray]]]

# Upper bound on classes * buckets, since every task holds the full model in memory.
MAX_CELLS = 2**24


def count_features(
    examples: DataFrame, extract_features: FeatureExtractor, n_classes: int, bits: int
) -> np.ndarray:
    """Return a matrix of ``text`` feature counts, with a row per ``label`` and ``2**bits`` buckets.

    Labels range from 0 to ``n_classes - 1``. Each task pre-aggregates its rows, so the shuffled and
    collected data is bounded by the matrix size, regardless of corpus size or class skew.
    """
    if n_classes << bits > MAX_CELLS:
        raise ValueError(
            f"{n_classes} classes of 2**{bits} buckets exceed {MAX_CELLS} cells"
        )

    def count_partition(batches: Iterator[pa.RecordBatch]):
        counts = np.zeros(n_classes << bits, np.int64)
        for batch in batches:
            for block in split_into_blocks(batch):
                class_offsets = block["label"].to_numpy().astype(np.int64) << bits
                for hashes, offsets in extract_features(block["text"].to_pylist()):
                    cells = np.repeat(
                        class_offsets, np.diff(offsets)
                    ) + _hashes_to_buckets(hashes, bits)
                    np.add.at(counts, cells, 1)
        cells = np.flatnonzero(counts)
        yield cells, counts[cells]

    partial_counts = map_batches(
        examples.select(to_utf8_bytes(), "label"), "cell long, n long", count_partition
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_classes << bits, np.int64)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts.reshape(n_classes, 1 << bits)


def score_features(
    texts: list[bytes], extract_features: FeatureExtractor, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the summed feature weights per class and text, and the feature count per text.

    The buckets and offsets form a text-by-bucket CSR matrix, which is multiplied by one class's
    weights at a time and never converted to a dense matrix.
    """
    bits = weights.shape[1].bit_length() - 1
    scores = np.zeros((len(weights), len(texts)))
    feature_counts = np.zeros(len(texts), np.int64)
    for hashes, offsets in extract_features(texts):
        buckets = _hashes_to_buckets(hashes, bits)
        feature_counts += np.diff(offsets)
        for class_scores, class_weights in zip(scores, weights):
            class_scores += sum_segments(class_weights.take(buckets), offsets)
    return scores, feature_counts


def _hashes_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> (64 - bits)).view(np.int64)
