"""Entry points for running the analytics queries against a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapledger.analytics import (
    careers,
    conditions,
    consistency,
    prices,
    rollups,
    standings,
    teammates,
    weekends,
)
from lapledger.plans import star
from lapledger.plans.extract import RAW_TABLE
from lapledger.plans.results import race_results, scoring_results
from lapledger.plans.views import constructor_performance
from lapledger.sources.catalog import open_source
from lapledger.sources.store import open_store


def driver_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return driver standings for each season, with and without sprint points."""
    return standings.driver_standings(scoring_results(open_source(spark, data_dir)))


def constructor_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly snapshots of the constructor standings."""
    return standings.constructor_standings(
        scoring_results(open_source(spark, data_dir))
    )


def driver_seat_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's constructor stints with their first and last races."""
    return careers.driver_seat_stints(open_source(spark, data_dir))


def scoring_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each driver's scoring and scoreless streaks."""
    return careers.scoring_streaks(open_source(spark, data_dir))


def form_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recent points trend for each driver and season."""
    return careers.form_movers(open_source(spark, data_dir))


def teammate_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare teammates head-to-head for each season."""
    return teammates.teammate_head_to_head(open_source(spark, data_dir))


def teammate_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group drivers into connected components of the teammate graph."""
    return teammates.teammate_networks(open_source(spark, data_dir)["session_results"])


def driver_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and overwrite the SCD Type 2 price history table."""
    history = prices.driver_price_history(
        open_source(spark, data_dir)["driver_price_changes"]
    )
    return open_store(spark, output_dir).write("driver_price_history", history)


def value_at_race_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points per million for each race result, using the price as of the race start."""
    return prices.value_at_race_time(open_source(spark, data_dir))


def price_reaction_to_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize price changes in the week after a race."""
    return prices.price_reaction_to_results(open_source(spark, data_dir))


def grid_to_finish_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finish position distribution for each circuit type and grid position."""
    source = open_source(spark, data_dir)
    return conditions.grid_to_finish_matrix(race_results(source), source["circuits"])


def circuit_race_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary race statistics for each circuit."""
    source = open_source(spark, data_dir)
    return conditions.circuit_race_profile(
        race_results(source), source["circuits"], source["drivers"]
    )


def engine_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return DNF statistics by season and engine."""
    source = open_source(spark, data_dir)
    return conditions.engine_reliability(
        race_results(source), source["constructor_seasons"]
    )


def qualifying_gap_to_pole(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's best qualifying lap and gap to pole for each round."""
    return weekends.qualifying_gap_to_pole(open_source(spark, data_dir)[RAW_TABLE])


def weekend_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot session results to one row per driver and race weekend."""
    return weekends.weekend_scorecard(open_source(spark, data_dir)[RAW_TABLE])


def race_calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the calendar dates that fall within a race weekend."""
    source = open_source(spark, data_dir)
    return weekends.race_calendar_flags(
        source["race_weekends"], source["race_sessions"]
    )


def race_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with ``is_race_weekend`` populated from the stored weekends."""
    dim_date = star.dim_date(spark)
    flags = race_calendar_flags(spark, data_dir)
    return (
        dim_date.drop("is_race_weekend")
        .join(flags, "date_key")
        .select(dim_date.columns)
    )


def star_points_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up points and DNFs by year, host country and nationality, with subtotals."""
    source = open_source(spark, data_dir)
    return rollups.points_rollup(
        {
            "dim_date": star.dim_date(spark),
            "dim_circuit": star.dim_circuit(source),
            "dim_driver": star.dim_driver(source),
            star.FACT: star.fact_session_result(source),
        }
    )


def approx_distinct_drivers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an HLL sketch per season and event, then estimate distinct drivers per rollup level."""
    sketches = rollups.build_driver_sketches(open_source(spark, data_dir)[RAW_TABLE])
    stored_sketches = open_store(spark, output_dir).write(
        rollups.SKETCH_TABLE, sketches
    )
    return rollups.estimate_distinct_drivers(stored_sketches)


def approx_constructor_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate all-time box plot statistics of race points per constructor."""
    return rollups.estimate_constructor_quartiles(open_source(spark, data_dir))


def driver_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of points per race for each driver and season."""
    return consistency.driver_consistency(race_results(open_source(spark, data_dir)))


def constructor_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative season points and five-race rolling averages per constructor."""
    return consistency.constructor_recent_form(open_source(spark, data_dir))


def constructor_all_time_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank constructors by all-time race points."""
    performance = constructor_performance(open_source(spark, data_dir))
    return consistency.constructor_all_time_table(performance)


def grid_finish_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress finish position on grid position for each circuit and season."""
    return consistency.grid_finish_trend(race_results(open_source(spark, data_dir)))
