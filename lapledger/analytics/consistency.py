"""Driver-level versions of the dashboard's constructor statistics, and vice versa."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.functions.racing import finished
from lapledger.operators.measures import row_number
from lapledger.operators.ordered import scan
from lapledger.operators.statistics import linear_trend
from lapledger.plans.reports import points_box_plots
from lapledger.plans.views import DRIVER_SEASON, constructor_performance, with_form
from lapledger.sources.tables import TableProvider


def driver_consistency(results: DataFrame) -> DataFrame:
    """Return box plot statistics of points per race for each driver and season."""
    return points_box_plots(results, DRIVER_SEASON, "points_scored")


def constructor_recent_form(tables: TableProvider) -> DataFrame:
    """Return each constructor's cumulative season points and five-race rolling average by race."""
    group_keys = ["constructor_id", "season_year"]
    points_col = "constructor_race_points"
    races = constructor_performance(tables).select(
        *group_keys, "round_number", points_col
    )
    return with_form(races, group_keys, points_col)


def constructor_all_time_table(performance: DataFrame) -> DataFrame:
    """Rank constructors by all-time race points, breaking ties by name."""
    totals = performance.groupBy("constructor_name").agg(
        F.count("*").alias("races"),
        F.count_if(F.col("best_finish") == 1).alias("wins"),
        F.sum("constructor_race_points").cast("decimal(18,2)").alias("total_points"),
    )
    return scan(
        totals, [], [-F.col("total_points"), "constructor_name"], sort_rank=row_number()
    )


def grid_finish_trend(results: DataFrame) -> DataFrame:
    """Regress finish position on grid position for each circuit and season.

    A slope near zero indicates frequent overtaking.
    """
    return (
        results.where(finished() & (F.col("start_position") > 0))
        .dropna(subset=["circuit_id", "finish_position"])
        .groupBy("circuit_id", "season_year")
        .agg(linear_trend("start_position", "finish_position").alias("line"))
        .select("circuit_id", "season_year", "line.*")
    )
