"""Approximate nearest-neighbour search among cheaper points, using equi-joins on nested grids."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapledger.operators.keyed import top_per_key
from lapledger.runtime.scratch import materialize
from lapledger.runtime.sizing import bounded_tasks, max_task_rows, task_count

# A level-n cell is 2**n level-0 cells wide. The coarsest level is one cell containing all points.
_COARSEST_LEVEL = 10
_ALL_LEVELS = range(_COARSEST_LEVEL + 1)
_PROBED_LEVELS = (1, 3, 4, 5, 7, _COARSEST_LEVEL)
# Approximate fan-out: the number of cells that a point probes or is indexed in.
_CELLS_PER_POINT = 64


def find_nearest_cheaper(
    points: DataFrame,
    key: Sequence[str],
    item: str,
    cost: str,
    coordinates: Sequence[str],
    count: int,
    tolerance: float,
) -> DataFrame:
    """Find each point's ``count`` nearest neighbours with the same key and a strictly lower cost.

    Returns the key, ``item`` and ``cost`` with ``match_rank``, ``match_item``, ``match_cost`` and
    the exact Euclidean ``distance``. A point gets fewer matches only if fewer points are cheaper,
    and each distance is at most ``tolerance`` above that of the true neighbour at the same rank.
    ``cost`` must have bounded cardinality, as prices do.

    1. Keep the ``count`` cheapest points per cell of diameter ``tolerance`` as representatives.
    2. Derive each point's search radius from the cheapest representatives in its containing cells
       at several grid levels.
    3. Join each point only to the representatives in the few cells within that radius.
    """
    grid = _Grid(coordinates, tolerance / math.sqrt(len(coordinates)))
    with bounded_tasks(points):
        materialized = materialize(points.select(*key, item, cost, *coordinates))
    points = _with_cost_tiers(materialized, key, cost)
    num_partitions = task_count(points)

    def join_cells(left: DataFrame, right: DataFrame, *on: str) -> DataFrame:
        """Force a sort-merge join: Spark's estimate ignores level fan-out and would broadcast."""
        return left.join(right.select(*key, *on, "match").hint("merge"), [*key, *on])

    def keep_cheapest_per_cell(df: DataFrame) -> DataFrame:
        order = [f"match.{cost}", f"match.{item}"]
        return top_per_key(df, [*key, "cell"], order, count, "place").drop("place")

    candidates = points.withColumn("match", F.struct(item, cost, *coordinates))
    representatives = (
        keep_cheapest_per_cell(grid.own_cells(candidates, [0]))
        .drop("cell")
        .repartition(num_partitions, item)
    )
    distance = F.sqrt(
        sum((F.col(axis) - F.col(f"match.{axis}")) ** 2 for axis in coordinates)
    )
    is_cheaper = F.col(f"match.{cost}") < F.col(cost)

    # The coarsest cell contains all points of a key. Rebalance so AQE can split the skewed join.
    cheapest = keep_cheapest_per_cell(
        grid.own_cells(representatives, _PROBED_LEVELS)
    ).hint("rebalance")
    sorted_neighbours = F.sort_array(
        F.collect_set(F.struct(distance.alias("distance"), f"match.{item}"))
    )
    queries = (
        join_cells(grid.own_cells(points, _PROBED_LEVELS), cheapest, "cell")
        .where(is_cheaper)
        .groupBy(*key, item, cost, *coordinates, F.col("search_tier").alias("tier"))
        .agg(
            F.array_max(F.slice(sorted_neighbours, 1, count))["distance"].alias(
                "radius"
            )
        )
    )

    grid_index = grid.own_cells(representatives, _ALL_LEVELS).withColumn(
        "tier", F.explode("offer_tiers")
    )
    matches = (
        join_cells(
            grid.cells_within(queries, F.col("radius")), grid_index, "tier", "cell"
        )
        .where(is_cheaper & (distance <= F.col("radius")))
        .select(
            *key,
            item,
            cost,
            F.col(f"match.{item}").alias("match_item"),
            F.col(f"match.{cost}").alias("match_cost"),
            distance.alias("distance"),
        )
    )
    order = ["distance", "match_cost", "match_item"]
    nearest = top_per_key(matches, [*key, item], order, count, "match_rank")
    if materialized.count() * _CELLS_PER_POINT <= max_task_rows(
        materialized.sparkSession
    ):
        return nearest
    with bounded_tasks(materialized, _CELLS_PER_POINT):
        return materialize(nearest)


def _with_cost_tiers(points: DataFrame, key: Sequence[str], cost: str) -> DataFrame:
    """Add the cost tier that each point searches and the tiers in which it is indexed.

    Tier n contains the cheapest points of a key, fewer than ``2**n`` of them. A point searches the
    smallest tier containing all cheaper points, so a low-cost point with a large search radius
    avoids scanning all the more expensive ones.
    """
    key_window = Window.partitionBy(*key)
    cumulative_count = F.sum("count").over(key_window.orderBy(cost))

    def get_tier(size: Column) -> Column:
        return F.length(F.bin(size))

    tiers = (
        points.groupBy(*key, cost)
        .count()
        .select(
            *key,
            cost,
            get_tier(cumulative_count - F.col("count")).alias("search_tier"),
            F.sequence(
                get_tier(cumulative_count), get_tier(F.sum("count").over(key_window))
            ).alias("offer_tiers"),
        )
    )
    return points.join(tiers, [*key, cost])


class _Grid:
    """Nested grids over coordinate columns. A ``cell`` is a hash of level and position."""

    def __init__(self, axes: Sequence[str], finest_width: float):
        self._axes = axes
        self._finest_width = finest_width

    def own_cells(self, df: DataFrame, levels: Sequence[int]) -> DataFrame:
        """Explode each point into one row per level, with the cell that contains it."""
        cell = F.xxhash64("level", *(self._index(F.col(axis)) for axis in self._axes))
        exploded = df.withColumn("level", F.explode(F.lit(list(levels))))
        return exploded.select(*df.columns, cell.alias("cell"))

    def cells_within(self, df: DataFrame, radius: Column) -> DataFrame:
        """Return one row per cell within ``radius``, at a level giving at most two per axis."""
        padded_radius = radius + self._finest_width / 1000
        diameter_in_cells = F.greatest(
            2 * padded_radius / self._finest_width, F.lit(1.0)
        )
        cells = df.withColumn(
            "level",
            F.least(F.ceil(F.log2(diameter_in_cells)), F.lit(_COARSEST_LEVEL)).cast(
                "int"
            ),
        )
        for axis in self._axes:
            indices = F.sequence(
                self._index(F.col(axis) - padded_radius),
                self._index(F.col(axis) + padded_radius),
            )
            cells = cells.withColumn(f"_at_{axis}", F.explode(indices))
        cell = F.xxhash64("level", *(f"_at_{axis}" for axis in self._axes))
        return cells.select(*df.columns, cell.alias("cell"))

    def _index(self, coordinate: Column) -> Column:
        finest_index = F.floor(coordinate / self._finest_width)
        level_index = F.call_function("shiftright", finest_index, F.col("level"))
        return F.when(F.col("level") < _COARSEST_LEVEL, level_index).otherwise(0)
