"""Race result statistics by circuit, grid position and engine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapledger.functions.numbers import coalesce_zero, safe_divide, unrounded_mean
from lapledger.functions.racing import finished, is_retirement
from lapledger.operators.joins import join_aggregate
from lapledger.operators.statistics import integer_correlation


def grid_to_finish_matrix(results: DataFrame, circuits: DataFrame) -> DataFrame:
    """Return the finish position distribution for each circuit type and grid position.

    The window functions run over pre-aggregated counts rather than individual results.
    """
    window = Window.partitionBy("circuit_type", "start_position")
    total_count = F.sum("results").over(window)
    cumulative_count = F.sum("results").over(
        window.orderBy(F.asc_nulls_last("finish_position"))
    )
    return (
        results.where(F.col("start_position").isNotNull())
        .join(circuits, "circuit_id")
        .groupBy("circuit_type", "start_position", "finish_position")
        .agg(F.count("*").alias("results"))
        .withColumn("share", safe_divide(F.col("results"), total_count))
        .withColumn("share_at_or_better", safe_divide(cumulative_count, total_count))
    )


def circuit_race_profile(
    results: DataFrame, circuits: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Return DNF rate, pole win rate, grid-finish correlation and home advantage per circuit."""
    on_pole = F.col("start_position") == 1
    points = F.col("points_scored")
    won_from_pole = on_pole & (F.col("finish_position") == 1)
    finished_from_grid = finished() & (F.col("start_position") > 0)
    is_home_race = F.col("nationality_country_id") == F.col("country_id")
    correlation = integer_correlation(
        "start_position", "finish_position", among=finished_from_grid
    )
    return (
        results.join(circuits, "circuit_id")
        .join(drivers, "driver_id", "left")
        .groupBy("circuit_id", "circuit_name")
        .agg(
            F.count_distinct("session_id").alias("races"),
            F.count("*").alias("results"),
            safe_divide(F.count_if(is_retirement()), F.count("*")).alias("dnf_rate"),
            safe_divide(F.count_if(won_from_pole), F.count_if(on_pole)).alias(
                "pole_win_rate"
            ),
            correlation.alias("grid_finish_corr"),
            unrounded_mean(F.when(is_home_race, points)).alias("home_avg_points"),
            unrounded_mean(F.when(~is_home_race, points)).alias("away_avg_points"),
        )
    )


def with_engine_name(df: DataFrame, constructor_seasons: DataFrame) -> DataFrame:
    """Add ``engine_name`` by constructor and season, using the maximum if there are several."""
    join_keys = ["constructor_id", "season_year"]
    engines = constructor_seasons.groupBy(*join_keys).agg(
        F.max("engine_name").alias("engine_name")
    )
    return join_aggregate(df, engines, join_keys, "left")


def engine_reliability(results: DataFrame, constructor_seasons: DataFrame) -> DataFrame:
    """Return the DNF rate and laps per DNF for each season and engine."""
    constructor_totals = results.groupBy("constructor_id", "season_year").agg(
        F.count("*").alias("entries"),
        F.count_if(is_retirement()).alias("dnfs"),
        coalesce_zero(F.sum("total_laps_completed")).alias("laps"),
    )
    return (
        with_engine_name(constructor_totals, constructor_seasons)
        .groupBy("season_year", "engine_name")
        .agg(
            F.count("*").alias("constructors"),
            *(F.sum(column).alias(column) for column in ("entries", "dnfs", "laps")),
        )
        .withColumn("dnf_rate", safe_divide(F.col("dnfs"), F.col("entries")))
        .withColumn("laps_per_dnf", safe_divide(F.col("laps"), F.col("dnfs")))
    )
