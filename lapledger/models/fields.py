"""Per-race field sizes and head-to-head counts, computed without a pairwise self-join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapledger.functions.numbers import coalesce_zero

RACE_POSITION_KEY = ["session_id", "finish_position"]


def sum_over_lower_finishers(column: str) -> Column:
    """Sum a column over the rows of the same race that finished strictly behind the current row."""
    worst_first = Window.partitionBy("session_id").orderBy(
        -F.col("finish_position").cast("int")
    )
    return coalesce_zero(
        F.sum(column).over(worst_first.rangeBetween(Window.unboundedPreceding, -1))
    )


def with_field_counts(entries: DataFrame) -> DataFrame:
    """Add the ``field`` size and how many drivers each entry ``beat`` and ``lost_to``.

    Rows are pre-aggregated by position, a small integer, so ties don't grow the window partitions.
    """
    field_size = F.sum("count").over(Window.partitionBy("session_id"))
    position_counts = (
        entries.groupBy(*RACE_POSITION_KEY)
        .count()
        .select(
            *RACE_POSITION_KEY,
            field_size.alias("field"),
            sum_over_lower_finishers("count").alias("beat"),
            (field_size - sum_over_lower_finishers("count") - F.col("count")).alias(
                "lost_to"
            ),
        )
    )
    return entries.join(position_counts, RACE_POSITION_KEY)
