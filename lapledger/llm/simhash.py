"""SimHash near-duplicate detection, bucketing on long fingerprint segments with one wildcard bit."""

from __future__ import annotations

from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lapledger.llm.blocks import to_utf8_bytes, with_computed_columns
from lapledger.llm.documents import document_key, disable_broadcast, to_keyed_rows
from lapledger.operators.components import component_labels
from lapledger.operators.keyed import top_per_key
from lapledger.runtime.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_LIMIT = 64

# Beyond this Hamming distance the segments are too short to distinguish unrelated fingerprints.
_MAX_SUPPORTED_DISTANCE = 4


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``, a long with the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and ASCII-lowercased; shingles are weighted by frequency.
    A text shorter than ``shingle_words`` is one shingle, and null or blank text has fingerprint 0.
    """

    def compute_fingerprint(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = map(
            b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def compute_fingerprints(texts: pa.Array):
        return [
            np.frombuffer(
                b"".join(map(compute_fingerprint, texts.to_pylist())), np.int64
            )
        ]

    return with_computed_columns(
        docs, to_utf8_bytes(), "fingerprint long", lambda: compute_fingerprints
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, ignoring other columns.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest id in the connected component, or null if all its ids are null. Null and blank texts
    have fingerprint 0 and are matched like any other. Fingerprints are deduplicated before the search.
    """
    fingerprints = _compute_keyed_fingerprints(docs, shingle_words)
    grouped = fingerprints.join(
        _find_group_representatives(fingerprints, max_distance, bucket_limit),
        "fingerprint",
    )
    return grouped.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept, nulls last. Ties, including duplicate rows, are broken by
    row contents so that reruns are deterministic. Each task shuffles a duplicated row only once,
    regardless of the number of copies.
    """
    representatives = _find_group_representatives(
        _compute_keyed_fingerprints(docs, shingle_words), max_distance, bucket_limit
    )
    representative_keys = representatives.where("is_first").select(
        F.col("first").alias("key")
    )
    tiebreaker = F.xxhash64(F.to_json(F.col("row").dropFields("text")))
    deduplicated = top_per_key(to_keyed_rows(docs), ["key"], [tiebreaker], 1, "copy")
    return deduplicated.join(
        disable_broadcast(representative_keys), "key", "left_semi"
    ).select("row.*")


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Build ``(fingerprint, other)`` edges giving the same components as all near-duplicate pairs.

    The bits are split into ``max_distance // 2 + 1`` segments, so two near duplicates differ by at
    most one bit in some segment, and match on it once that bit is masked as a wildcard. The 64
    variants of each distinct fingerprint are equi-joined and the full Hamming distance is verified.

    Buckets with more than ``bucket_limit`` fingerprints skip the self-join and are handled by
    ``_build_skewed_bucket_edges``, so the limit affects cost but never the connected components.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"max_distance must be between 0 and {_MAX_SUPPORTED_DISTANCE}"
        )
    n_segments = max_distance // 2 + 1
    boundaries = [FINGERPRINT_BITS * i // n_segments for i in range(n_segments + 1)]
    masks = [
        2**end - 2**start - 2**bit
        for start, end in pairwise(boundaries)
        for bit in range(start, end)
    ]
    bucket_keys = ["wildcard", "variant"]
    variants = fingerprints.select(
        "fingerprint",
        F.posexplode(_long_array_literal(masks)).alias("wildcard", "mask"),
    )
    variant = F.col("fingerprint").bitwiseAND(F.col("mask")).alias("variant")
    variants = variants.select("wildcard", variant, "fingerprint")
    bucket_sizes = variants.groupBy(*bucket_keys).count().where(F.col("count") > 1)
    candidates = materialize(
        variants.join(disable_broadcast(materialize(bucket_sizes)), bucket_keys)
    )

    is_skewed = F.col("count") > bucket_limit
    unskewed_candidates = candidates.where(~is_skewed).drop("count")
    differing_bits = F.col("fingerprint").bitwiseXOR(F.col("other"))
    # An identical segment matches under every wildcard; keep only the first to avoid duplicate pairs.
    is_canonical_match = (F.bit_get(differing_bits, F.col("wildcard")) == 1) | F.col(
        "wildcard"
    ).isin(boundaries)
    pairs = unskewed_candidates.join(
        unskewed_candidates.withColumnRenamed("fingerprint", "other"), bucket_keys
    ).where(
        (F.col("fingerprint") < F.col("other"))
        & (F.bit_count(differing_bits) <= max_distance)
        & is_canonical_match
    )
    pairs = pairs.select("fingerprint", "other")
    skewed_fingerprints = candidates.where(is_skewed).select("fingerprint")
    return (
        pairs
        if skewed_fingerprints.isEmpty()
        else pairs.union(
            _build_skewed_bucket_edges(skewed_fingerprints.distinct(), max_distance)
        )
    )


def _build_skewed_bucket_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges at a cost linear in the number of fingerprints, regardless of their similarity.

    Any two near duplicates have a midpoint at half the distance from each. All fingerprints around
    a midpoint are within ``max_distance`` of its smallest neighbour and are connected only to it.
    """

    def generate_midpoints(radius: int) -> DataFrame:
        bit_masks = [2**bit for bit in range(FINGERPRINT_BITS)]
        flip_masks = [
            sum(subset)
            for n in range(radius + 1)
            for subset in combinations(bit_masks, n)
        ]
        exploded = fingerprints.withColumn(
            "flip", F.explode(_long_array_literal(flip_masks))
        )
        midpoint = F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("midpoint")
        return exploded.select("fingerprint", midpoint)

    min_per_midpoint = (
        generate_midpoints(max_distance // 2)
        .groupBy("midpoint")
        .agg(F.min("fingerprint").alias("other"))
    )
    edges = generate_midpoints((max_distance + 1) // 2).join(
        min_per_midpoint, "midpoint"
    )
    return edges.where(F.col("fingerprint") != F.col("other")).select(
        "fingerprint", "other"
    )


def _long_array_literal(unsigned_values: list[int]) -> Column:
    return F.lit(np.array(unsigned_values, np.uint64).view(np.int64))


def _compute_keyed_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    keyed_docs = docs.select(document_key().alias("key"), "text")
    return materialize(with_fingerprint(keyed_docs, shingle_words).drop("text"))


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Map each distinct fingerprint to the smallest document key in its group (``first``)."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    components = component_labels(
        build_fingerprint_edges(distinct_fingerprints, max_distance, bucket_limit)
    )
    group_members = materialize(
        distinct_fingerprints.join(
            components.toDF("fingerprint", "group"), "fingerprint"
        )
    )
    representatives = materialize(
        group_members.groupBy("group").agg(F.min("key").alias("first"))
    )
    joined = distinct_fingerprints.join(
        group_members.drop("key").join(representatives, "group"), "fingerprint", "left"
    )
    representative_key = F.coalesce("first", "key")
    is_representative = (representative_key == F.col("key")).alias("is_first")
    return materialize(
        joined.select(
            "fingerprint", representative_key.alias("first"), is_representative
        )
    )
