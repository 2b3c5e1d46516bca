"""Bloom filter pre-filtering, to avoid shuffling wide rows when only a few of them need it.

The Bloom filter is stored as a table of 64-bit words, so its size is bounded regardless of the
number of keys. It has no false negatives. Rows that pass, including false positives, go on to an
exact join or aggregation, so a saturated filter is less effective but never changes the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.operators.joins import join_null_safe
from lapledger.runtime.scratch import materialize
from lapledger.runtime.sizing import is_small

_MAY_MATCH = "_passes"
_WORD_BITS = 20
_WORD = f"shiftrightunsigned(_digest, {64 - _WORD_BITS})"
_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_digest, {shift}) & 63))" for shift in (0, 6, 12)
)


def with_bloom_flag(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is false only if the row's key is not in ``keys_df`` (null-safe)."""
    if is_small(df):
        return df.withColumn(flag_col, F.lit(True))
    cast_key = [F.col(column).try_cast(df.schema[column].dataType) for column in key]
    return _probe_bloom_filter(
        df, F.xxhash64(*key), keys_df.select(F.xxhash64(*cast_key)), flag_col
    )


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be in ``keys_df`` and definite non-matches."""
    return _split_by_flag(with_bloom_flag(df, keys_df, key, _MAY_MATCH))


def split_candidate_duplicates(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows by key into possible duplicates and known unique rows, shuffling only hashes."""
    if is_small(df):
        return df, df.limit(0)
    key_hash = F.xxhash64(*key)
    duplicate_hashes = df.groupBy(key_hash).count().where("count > 1").drop("count")
    return _split_by_flag(
        _probe_bloom_filter(df, key_hash, duplicate_hashes, _MAY_MATCH)
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate like ``distinct``, for wide rows that are cheap to re-read and mostly unique."""
    candidates, unique_rows = split_candidate_duplicates(df, df.columns)
    return candidates.distinct().union(unique_rows)


def left_join_sparse(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Perform a null-safe left join, for inputs that are cheap to re-read and rarely match."""
    candidates, unmatched = split_by_keys(left, right, key)
    return join_null_safe(candidates, right, key, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def _probe_bloom_filter(
    df: DataFrame, key_hash: Column, build_hashes: DataFrame, flag_col: str
) -> DataFrame:
    word_index, mask = F.expr(_WORD), F.expr(_MASK)
    bloom_filter = (
        build_hashes.toDF("_digest")
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    bloom_filter = F.broadcast(materialize(bloom_filter))
    probed = df.withColumn("_digest", key_hash).join(
        bloom_filter, word_index == F.col("_word"), "left"
    )
    return probed.select(
        *df.columns, F.col("_bits").bitwiseAND(mask).eqNullSafe(mask).alias(flag_col)
    )


def _split_by_flag(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.where(_MAY_MATCH).drop(_MAY_MATCH), df.where(~F.col(_MAY_MATCH)).drop(
        _MAY_MATCH
    )
