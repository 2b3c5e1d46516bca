"""Driver recommendations from the driver value view. Only drivers with a price are eligible."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapledger.functions.numbers import exact_ratio, safe_divide, unrounded_mean
from lapledger.operators.keyed import top_per_key
from lapledger.operators.neighbours import find_nearest_cheaper
from lapledger.runtime.scratch import materialize

POINTS_FOR_A_WIN = 25


def filter_priced_drivers(driver_value: DataFrame) -> DataFrame:
    """Return the driver seasons with a positive current price."""
    return driver_value.where(F.col("current_price") > 0)


def top_value_picks(
    driver_value: DataFrame, top_n: int = 10, band_width: int = 5
) -> DataFrame:
    """Return the top drivers by points per million in each season and price band."""
    points = F.col("total_points")
    price = F.col("current_price")
    band = (price - price % band_width).cast("int")
    banded = filter_priced_drivers(driver_value).withColumn("price_band", band)
    order_by = [exact_ratio(points, price).desc(), points.desc(), "driver_id"]
    return top_per_key(
        banded, ["season_year", "price_band"], order_by, top_n, "pick_rank"
    ).select(
        "season_year",
        "price_band",
        "pick_rank",
        "driver_id",
        "driver_name",
        points,
        price,
        "points_per_million",
    )


def value_frontier(driver_value: DataFrame) -> DataFrame:
    """Compare each driver with the season's top scorer at the same or a lower price.

    The best alternative is a running maximum over the best driver at each price. This avoids a
    pairwise join and bounds the window by the number of distinct prices.
    """
    points = F.col("total_points")
    price = F.col("current_price")
    drivers = materialize(
        filter_priced_drivers(driver_value).select(
            "season_year", "driver_id", price, points
        )
    )
    sort_key = F.struct(points, -price, F.bitwise_not("driver_id"), price, "driver_id")
    price_key = ["season_year", "current_price"]
    best_by_price = (
        drivers.groupBy(*price_key)
        .agg(F.max(sort_key).alias("best"))
        .withColumn(
            "best", F.max("best").over(Window.partitionBy("season_year").orderBy(price))
        )
    )
    joined = drivers.join(best_by_price, price_key)
    points_gap = (F.col("best.total_points") - points).cast("decimal(15,2)")
    return joined.select(
        *drivers.columns,
        F.col("best.driver_id").alias("best_driver_id"),
        points_gap.alias("points_forgone"),
        ((points_gap == 0) & (F.col("best.current_price") == price)).alias(
            "on_frontier"
        ),
    )


def value_tier_persistence(driver_value: DataFrame) -> DataFrame:
    """Compute transition rates between value tiers from one season to the next.

    Returns one row per season, tier and ``next_tier``, which is null for drivers who didn't race
    the next year. Window partitions are small: one row per season of a driver, or one per tier.
    """
    driver_window = Window.partitionBy("driver_id").orderBy("season_year")
    next_row = F.lead(F.struct("season_year", "value_tier", "total_points")).over(
        driver_window
    )
    next_season = F.when(
        next_row["season_year"] == F.col("season_year").cast("int") + 1, next_row
    )
    points_change = F.col("next.total_points") - F.col("total_points")
    tier_total = F.sum("drivers").over(Window.partitionBy("season_year", "value_tier"))
    return (
        filter_priced_drivers(driver_value)
        .withColumn("next", next_season)
        .groupBy(
            "season_year", "value_tier", F.col("next.value_tier").alias("next_tier")
        )
        .agg(
            F.count("*").alias("drivers"),
            unrounded_mean(points_change).alias("avg_points_change"),
        )
        .withColumn("tier_share", safe_divide(F.col("drivers"), tier_total))
    )


def similar_cheaper_drivers(
    driver_value: DataFrame, max_matches: int = 3, tolerance: float = 0.009
) -> DataFrame:
    """Find the most similar cheaper drivers by points, wins, podiums and retirements per race.

    Each match's distance is within ``tolerance`` of that of the exact neighbour of the same rank.
    """
    races = F.col("races_run")
    features = {
        "point_rate": safe_divide(F.col("total_points"), races * POINTS_FOR_A_WIN),
        **{
            f"{metric}_rate": safe_divide(F.col(metric), races)
            for metric in ("wins", "podiums", "dnfs")
        },
    }
    nearest = find_nearest_cheaper(
        filter_priced_drivers(driver_value).withColumns(features),
        key=["season_year"],
        item="driver_id",
        cost="current_price",
        coordinates=list(features),
        count=max_matches,
        tolerance=tolerance,
    )
    return nearest.select(
        "season_year",
        "driver_id",
        "match_rank",
        F.col("match_item").alias("similar_driver_id"),
        "distance",
        (F.col("current_price") - F.col("match_cost")).alias("saving"),
    )
