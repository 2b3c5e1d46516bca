"""Deduplication, counting, ranking and id assignment by key."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of hash buckets for id assignment, each with an independent sequence.
ID_BUCKETS = 16384


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def count_rows(
    dfs: Mapping[tuple, DataFrame], label_columns: Sequence[str], **conditions: Column
) -> DataFrame:
    """Return one row per DataFrame, even an empty one, with its labels and a count per condition."""
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return union_all(
        rows.agg(
            *(F.lit(value).alias(name) for name, value in zip(label_columns, labels)),
            *counts,
        )
        for labels, rows in dfs.items()
    )


def distinct_values(column_df: DataFrame) -> list:
    """Collect the sorted distinct values, null last, of a low-cardinality (e.g. partition) column."""
    return [
        row[0]
        for row in sorted(
            column_df.distinct().collect(), key=lambda r: (r[0] is None, r)
        )
    ]


def first_per_key(rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest value in the integer column ``order``.

    Uses an aggregation rather than a window, so a hot key is reduced to one row per task before the
    shuffle. Rows that tie on ``order`` should be exact duplicates. Rows with a null ``order`` sort
    last, ordered by content hash.
    """
    sort_key = F.coalesce(order, (2**63 - 1) - _nonnegative_row_hash(rows))
    return _deduplicate_by_key(rows, key, sort_key, F.min_by)


def last_per_key(rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Keep the row with the highest ``order`` per key, with nulls lowest; see ``first_per_key``."""
    sort_key = F.coalesce(order, -(2**63) + _nonnegative_row_hash(rows))
    return _deduplicate_by_key(rows, key, sort_key, F.max_by)


def content_hash(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash of the columns that, unlike Spark's built-in, encodes which are null."""
    return F.expr(f"xxhash64({', '.join(f'`{c}`, `{c}` IS NULL' for c in columns)})")


def _nonnegative_row_hash(rows: DataFrame) -> Column:
    return F.shiftrightunsigned(content_hash(rows.columns), 3)


def _deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], sort_key: Column, agg_fn: Callable
) -> DataFrame:
    aggs = [
        agg_fn(column, "_place").alias(column)
        for column in rows.columns
        if column not in key
    ]
    return rows.withColumn("_place", sort_key).groupBy(*key).agg(*aggs)


def latest_by_time(time_column: str, value_column: str) -> Column:
    """Build an aggregate expression that returns a struct of the latest time and its value.

    A null time counts as the latest. Ties resolve to the greatest value, with nulls lowest.
    """
    return F.max(
        F.struct(
            F.col(time_column).isNull().alias("undated"), time_column, value_column
        )
    )


def latest_per_key(
    rows: DataFrame, key: Sequence[str], time_column: str, value_column: str
) -> DataFrame:
    """Return the latest time and value for each key; see ``latest_by_time``."""
    latest = rows.groupBy(*key).agg(
        latest_by_time(time_column, value_column).alias("newest")
    )
    return latest.select(*key, f"newest.{time_column}", f"newest.{value_column}")


def top_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``limit`` rows for each key, numbered from 1 in ``rank_column``.

    Spark applies the limit in every task before the shuffle, so hot keys add no extra cost.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn(rank_column, row_number).where(F.col(rank_column) <= limit)


def assign_ids(
    rows: DataFrame, key: Sequence[str], id_column: str, id_offset: int
) -> DataFrame:
    """Assign unique surrogate ids greater than ``id_offset`` to rows with distinct keys.

    Keys are hashed into buckets, and ids within a bucket increase in steps of ``ID_BUCKETS``. This
    avoids a global sort, and the ids depend only on the keys, so a retried task assigns the same
    ones. Ids are not consecutive.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(ID_BUCKETS))
    row_index = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*key)).cast("bigint") - 1
    )
    return rows.withColumn(id_column, row_index * ID_BUCKETS + bucket + (id_offset + 1))
