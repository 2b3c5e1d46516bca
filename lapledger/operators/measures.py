"""Window measures that ``lapledger.operators.ordered`` can compute in chunks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from lapledger.functions.numbers import coalesce_zero


@dataclass(frozen=True)
class Measure:
    """A window function and the logic to carry its state across the chunks of a group.

    Attributes:
        within: computes the value when the window covers the whole group.
        hand_over: computes a chunk's partial state, which is read from its last row.
        gather: merges the states of preceding chunks into a carry, over a window of chunks.
        resume: computes the value within a chunk, given the carry.
        backwards: whether the group is scanned in reverse order.
    """

    within: Callable[[WindowSpec], Column]
    hand_over: Callable[[WindowSpec], Column]
    gather: Callable[[Column, WindowSpec], Column]
    resume: Callable[[WindowSpec, Column], Column]
    backwards: bool = False


def _through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def row_number() -> Measure:
    """Return a measure for the 1-based row number within the group."""
    return Measure(
        within=lambda window: F.row_number().over(window).cast("bigint"),
        hand_over=F.row_number().over,
        gather=lambda counts, chunks: F.sum(counts).over(_preceding_rows(chunks)),
        resume=lambda window, carry: F.row_number().over(window) + coalesce_zero(carry),
    )


def running_total(value: Column | str, data_type: str = "bigint") -> Measure:
    """Return a measure for the cumulative sum, including tied rows. Nulls count as zero."""
    total = F.sum(value)
    return Measure(
        within=lambda window: coalesce_zero(total.over(window)).cast(data_type),
        hand_over=total.over,
        gather=lambda totals, chunks: F.sum(totals).over(_preceding_rows(chunks)),
        resume=lambda window, carry: (
            coalesce_zero(total.over(window)) + coalesce_zero(carry)
        ).cast(data_type),
    )


def running_max(value: Column | str) -> Measure:
    """Return a measure for the cumulative maximum, ignoring nulls."""

    def cumulative_max(window: WindowSpec) -> Column:
        return F.max(value).over(_through_current_row(window))

    return Measure(
        within=cumulative_max,
        hand_over=cumulative_max,
        gather=lambda maxima, chunks: F.max(maxima).over(_preceding_rows(chunks)),
        resume=lambda window, carry: F.greatest(cumulative_max(window), carry),
    )


def lag(column: str) -> Measure:
    """Return a measure for the previous row's value, which is null for the first row."""

    def resume(window: WindowSpec, carry: Column) -> Column:
        is_first = F.row_number().over(window) == 1
        return F.when(is_first, carry).otherwise(F.lag(column).over(window))

    return Measure(
        within=F.lag(column).over,
        hand_over=lambda window: F.col(column),
        gather=lambda last_value, chunks: F.lag(last_value).over(chunks),
        resume=resume,
    )


def lead(column: str) -> Measure:
    """Return a measure for the next row's value, which is null for the last row."""
    return replace(lag(column), backwards=True)


def trailing_total(column: str, length: int, data_type: str) -> Measure:
    """Return a measure for the rolling sum of the last ``length`` rows. Nulls count as zero."""
    value = coalesce_zero(F.col(column))

    def rolling_sum(window: WindowSpec) -> Column:
        return F.sum(value).over(window.rowsBetween(1 - length, 0)).cast(data_type)

    def resume(window: WindowSpec, carry: Column) -> Column:
        missing_count = F.greatest(length - F.row_number().over(window), F.lit(0))
        carry_sum = F.aggregate(
            F.slice(F.reverse(carry), 1, missing_count),
            F.lit(0).cast(data_type),
            lambda acc, x: (acc + x).cast(data_type),
        )
        return (rolling_sum(window) + coalesce_zero(carry_sum)).cast(data_type)

    return Measure(
        within=rolling_sum,
        hand_over=lambda window: F.collect_list(value).over(
            window.rowsBetween(1 - length, 0)
        ),
        gather=lambda tails, chunks: F.flatten(
            F.collect_list(tails).over(chunks.rowsBetween(-length, -1))
        ),
        resume=resume,
    )
