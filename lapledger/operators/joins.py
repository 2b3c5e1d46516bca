"""Equi-join helpers that stay efficient when keys are skewed or one side is very small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lapledger.runtime.scratch import materialize
from lapledger.runtime.sizing import (
    is_small,
    max_group_size,
    max_paired_rows,
    task_count,
)


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to an aggregate grouped by the join key.

    Adaptive query execution (AQE) only splits a skewed join if both sides come directly from a
    shuffle, and an aggregate on the join key doesn't. Large joins therefore rebalance it first.
    """
    return rows.join(
        aggregated if is_small(rows) else aggregated.hint("rebalance"), list(key), how
    )


def join_parent(
    rows: DataFrame, parent: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a much smaller parent table without broadcasting the large side.

    Spark estimates a scan by its compressed size and a join by the product of its inputs. Without a
    hint, it broadcasts millions of narrow rows via the driver when the parent is itself a join.
    """
    skip_hint = rows.isStreaming or is_small(rows)
    return rows.join(
        parent if skip_hint else parent.hint("shuffle_hash"), list(key), how
    )


def select_join_keys(table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Select the join keys, preventing a broadcast of large key sets even if they compress well."""
    keys = table.select(*key)
    return keys if is_small(keys) else keys.hint("merge")


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's key columns."""
    aliases = {column: f"_right_{column}" for column in key}
    conditions = [
        F.col(column).eqNullSafe(F.col(alias)) for column, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def find_missing_rows(
    rows: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in the target; appending them is an insert-if-absent."""
    return join_null_safe(rows, select_join_keys(target, key), key, "left_anti")


def resolve_id(
    rows: DataFrame,
    parent: DataFrame,
    key: Sequence[str],
    id_column: str,
    required: bool = True,
) -> DataFrame:
    """Look up the parent's id by natural key, taking the lowest if manual edits left duplicates.

    Unmatched rows are dropped if ``required`` is true, and otherwise get a null id.
    """
    ids = parent.groupBy(*key).agg(F.min(id_column).alias(id_column))
    return join_aggregate(rows, ids, key, "inner" if required else "left")


def prefilter_by_batch_keys(
    table: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter a stored table to a superset of the rows whose key occurs in the batch.

    Joining a batch to a huge table often shuffles the whole table. This skips files outside the
    batch's key range and, if the batch has few keys, scans the rest once and materializes the
    matches in scratch space. A small table is returned unchanged.
    """
    if is_small(table):
        return table
    keys = materialize(batch.select(*key).distinct())
    integer_columns = [
        field.name for field in keys.schema if isinstance(field.dataType, IntegralType)
    ]
    if integer_columns:
        bounds = keys.agg(
            *(F.array(F.min(name), F.max(name)) for name in integer_columns)
        ).first()
        for name, (lower, upper) in zip(integer_columns, bounds):
            table = table.where(
                F.col(name).between(lower, upper) | F.col(name).isNull()
            )
    return (
        materialize(join_null_safe(table, keys, key, "left_semi"))
        if is_small(keys)
        else table
    )


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    bound: DataFrame | None = None,
) -> DataFrame:
    """Inner join on a key that may be skewed on both sides.

    Small inputs can produce a huge output, which AQE doesn't detect. Hot keys are therefore salted:
    left rows are split into buckets across tasks, and right rows are replicated to every bucket.
    ``bound`` is a cheap table of keys whose group sizes are an upper bound on those of ``left``.
    """
    key, bucket_size = list(key), max_paired_rows(left.sparkSession)
    if max_group_size(left.select(*key) if bound is None else bound) <= bucket_size:
        return left.join(right, key)
    num_partitions, left = task_count(left), materialize(left)
    bucket_counts = left.groupBy(*key).agg(
        F.ceil(F.count("*") / bucket_size).alias("_slices")
    )
    left_salt = F.pmod(F.hash(*left.columns), F.col("_slices"))
    right_salts = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
    left, right = (
        join_aggregate(df, bucket_counts, key)
        .select(*df.columns, salt.alias("_slice"))
        .repartition(num_partitions, *key, "_slice")
        for df, salt in ((left, left_salt), (right, right_salts))
    )
    return left.join(right.hint("merge"), [*key, "_slice"]).drop("_slice")


def member_pairs(
    rows: DataFrame, key: Sequence[str], member_column: str, bound: DataFrame
) -> DataFrame:
    """Self-join to get each key's member pairs with ``a < b``, for reports with one row per pair."""
    left, right = (rows.select(*key, F.col(member_column).alias(side)) for side in "ab")
    return join_many_to_many(left, right, key, bound).where(F.col("a") < F.col("b"))
