"""Exact per-group 0/1 knapsack with a budget and a fixed subset size."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapledger.functions.numbers import to_hundredths
from lapledger.operators.keyed import top_per_key
from lapledger.runtime.scratch import materialize
from lapledger.runtime.session import pickle_module_by_value
from lapledger.runtime.sizing import task_count

pickle_module_by_value(__name__)


class SubsetTable:
    """Dynamic programming table of the best ``size`` items at each exact cost up to a budget.

    Costs and values are integers. Ties are broken in favour of the lowest item indices.

    Attributes:
        best: the maximum value at each total cost, or ``-inf`` if no subset has that cost.
    """

    def __init__(
        self, values: Sequence[int], costs: Sequence[int], size: int, budget: int
    ):
        self._costs, self._size = costs, size
        self._takes = {}
        table = np.full((size + 1, budget + 1), -np.inf)
        table[0, 0] = 0
        for item in reversed(range(len(costs))):
            if costs[item] <= budget:
                with_item = table[:-1, : budget + 1 - costs[item]] + values[item]
                without_item = table[1:, costs[item] :]
                self._takes[item] = np.packbits(
                    with_item >= without_item, 1, bitorder="little"
                )
                np.maximum(without_item, with_item, out=without_item)
        self.best = table[size]

    def members(self, total_cost: int) -> list[int]:
        """Reconstruct the item indices for a feasible entry of ``best``."""
        chosen: list[int] = []
        for item, cost in enumerate(self._costs):
            slots_left = self._size - len(chosen)
            remaining_cost = total_cost - cost
            byte, bit = divmod(remaining_cost, 8)
            if (
                slots_left
                and remaining_cost >= 0
                and (self._takes[item][slots_left - 1, byte] >> bit) & 1
            ):
                chosen.append(item)
                total_cost = remaining_cost
        return chosen


def best_subset(
    values: np.ndarray, costs: np.ndarray, size: int, budget: int
) -> list[int] | None:
    """Return the indices of the highest-value subset, breaking ties by lowest cost, then index."""
    if len(costs) < size or budget < 0:
        return None
    cost_gcd = int(np.gcd.reduce(costs)) or 1
    table = SubsetTable(
        values.tolist(), (costs // cost_gcd).tolist(), size, budget // cost_gcd
    )
    best_cost = int(table.best.argmax())
    return table.members(best_cost) if np.isfinite(table.best[best_cost]) else None


def best_two_subsets(
    values: Sequence[np.ndarray],
    costs: Sequence[np.ndarray],
    sizes: Sequence[int],
    budget: int,
) -> list[list[int]] | None:
    """Return the indices of the optimal subsets of two item pools with a shared budget."""
    first, second = (
        SubsetTable(*(column.tolist() for column in pool), size, budget)
        for *pool, size in zip(values, costs, sizes)
    )
    totals = first.best + np.maximum.accumulate(second.best)[::-1]
    first_cost = int(totals.argmax())
    if not np.isfinite(totals[first_cost]):
        return None
    return [
        first.members(first_cost),
        second.members(int(second.best[: budget - first_cost + 1].argmax())),
    ]


def prune_dominated_items(
    items: DataFrame, key: Sequence[str], item: str, value: str, cost: str, size: int
) -> DataFrame:
    """Drop items dominated by at least ``size`` other items with the same key.

    An item dominates another if it costs no more and is worth no less, so dropped items cannot be
    in the optimal subset. The top ``size`` items per cost are selected before the shuffle, which
    bounds the rows per key by the number of distinct prices. In ascending cost order, an item is
    then kept only if it exceeds the ``size``-th highest preceding value.
    """
    top_per_cost = top_per_key(
        items, [*key, cost], [F.desc(value), item], size, "_place"
    )
    by_cost = Window.partitionBy(*key).orderBy(cost, "_place")
    preceding = by_cost.rowsBetween(Window.unboundedPreceding, -1)
    threshold = F.col("_bar")
    df = top_per_cost.repartition(task_count(items), *key)
    candidate_value = F.col(value)
    for _ in range(size):
        df = df.withColumn("_bar", F.max(candidate_value).over(preceding))
        # The lesser of a value and the n-th highest preceding value is a candidate for rank n + 1.
        candidate_value = F.when(threshold.isNotNull(), F.least(value, threshold))
    return df.where(threshold.isNull() | (F.col(value) > threshold)).select(
        items.columns
    )


def best_subsets(
    items: DataFrame,
    key: Sequence[str],
    item: str,
    value: str,
    cost: str,
    size: int,
    budget: Decimal,
) -> DataFrame:
    """Return the ``candidates`` count and the ``chosen`` rows for each key with a feasible subset.

    ``value`` and the non-negative ``cost`` have two decimal places. ``chosen`` is an array of
    structs in ascending ``item`` order. Ties are broken by lowest cost, then by lowest items.

    Spark applies ``prune_dominated_items`` to each key first, so the solver receives at most
    ``size`` rows per 0.01 of budget, and usually a few dozen, regardless of the candidate count.
    """
    if size < 1:
        raise ValueError("a subset needs at least one item")
    items = materialize(items)
    scaled_budget = int(Decimal(str(budget)) * 100)

    @F.pandas_udf("array<int>")
    def solve_knapsack(values: pd.Series, costs: pd.Series) -> pd.Series:
        return pd.Series(
            [best_subset(*pool, size, scaled_budget) for pool in zip(values, costs)]
        )

    within_budget = items.where(to_hundredths(F.col(cost)) <= scaled_budget)
    item_struct = F.struct(
        item, *(column for column in items.columns if column not in (*key, item))
    )
    pools = (
        prune_dominated_items(within_budget, key, item, value, cost, size)
        .groupBy(*key)
        .agg(F.sort_array(F.collect_list(item_struct)).alias("pool"))
    )
    positions = solve_knapsack(
        *(F.transform(f"pool.{column}", to_hundredths) for column in (value, cost))
    )
    chosen = F.transform("positions", lambda position: F.get("pool", position))
    solved = pools.withColumn(
        "positions", F.explode(F.array_compact(F.array(positions)))
    )
    counts = items.groupBy(*key).agg(F.count("*").alias("candidates"))
    return solved.join(counts, list(key)).select(
        *key, "candidates", chosen.alias("chosen")
    )
