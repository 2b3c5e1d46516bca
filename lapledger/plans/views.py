"""Three analytic views over the normalized tables, restricted to race sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lapledger.domain import FORM_RACES, WEEKEND_KEY
from lapledger.functions.numbers import rounded_mean, rounded_ratio
from lapledger.functions.racing import (
    ValueTiers,
    points_per_million,
    position_delta,
    is_retirement,
    value_tier,
)
from lapledger.functions.text import driver_name
from lapledger.operators.keyed import latest_per_key
from lapledger.operators.measures import row_number, running_total, trailing_total
from lapledger.operators.ordered import scan_sequence
from lapledger.plans.results import race_results
from lapledger.sources.tables import TableProvider

DRIVER_SEASON = ["driver_id", "season_year"]
CONSTRUCTOR_RACE = ["constructor_id", *WEEKEND_KEY]


def _driver_names(drivers: DataFrame) -> DataFrame:
    return drivers.select("driver_id", driver_name().alias("driver_name"))


def driver_seasons(results: DataFrame) -> DataFrame:
    """Aggregate race results by driver and season. Non-starts count towards ``races_run``."""
    points = F.col("points_scored")
    finish_position = F.col("finish_position")
    return results.groupBy(*DRIVER_SEASON).agg(
        F.count("*").alias("races_run"),
        F.sum(points).alias("total_points"),
        rounded_mean(points, DecimalType(6, 2)).alias("avg_points_per_race"),
        F.count_if(finish_position == 1).alias("wins"),
        F.count_if(finish_position <= 3).alias("podiums"),
        F.count_if(is_retirement()).alias("dnfs"),
        rounded_mean(position_delta(), DecimalType(4, 2)).alias("avg_position_change"),
    )


def current_prices(price_changes: DataFrame) -> DataFrame:
    """Return each driver's ``current_price`` from their latest price change."""
    latest_changes = latest_per_key(
        price_changes, ["driver_id"], "effective_from", "price"
    )
    return latest_changes.select("driver_id", F.col("price").alias("current_price"))


def driver_value(tables: TableProvider, tiers: ValueTiers = ValueTiers()) -> DataFrame:
    """Compute value metrics per driver and season, using the current price for every season."""
    season_totals = driver_seasons(race_results(tables))
    driver_prices = _driver_names(tables["drivers"]).join(
        current_prices(tables["driver_price_changes"]), "driver_id", "left"
    )
    points = F.col("total_points")
    price = F.col("current_price")
    return season_totals.join(driver_prices, "driver_id").select(
        "driver_id",
        "driver_name",
        *season_totals.drop("driver_id").columns,
        price,
        points_per_million(points, price).alias("points_per_million"),
        value_tier(points, price, tiers).alias("value_tier"),
    )


def with_form(
    races: DataFrame,
    partition_cols: list[str],
    points_col: str,
    length: int = FORM_RACES,
) -> DataFrame:
    """Add cumulative season points and a rolling average over the last ``length`` races.

    Expects one row per round in each partition. Both metrics reset each season, missed rounds are
    skipped, and partial windows are averaged over the available races.
    """
    running_totals = scan_sequence(
        races,
        partition_cols,
        "round_number",
        races_so_far=row_number(),
        cumulative_season_points=running_total(points_col, "decimal(15,2)"),
        recent_points=trailing_total(points_col, length, "decimal(15,2)"),
    )
    window_size = F.least("races_so_far", F.lit(length))
    mean = rounded_ratio(
        F.col("recent_points"), window_size, races.schema[points_col].dataType
    )
    return running_totals.select(
        *races.columns,
        "cumulative_season_points",
        mean.alias(f"rolling_{length}_race_avg"),
    )


def driver_recent_form(tables: TableProvider, length: int = FORM_RACES) -> DataFrame:
    """Compute each driver's cumulative season points and rolling average after each race."""
    races = (
        race_results(tables)
        .join(_driver_names(tables["drivers"]), "driver_id")
        .select(
            "driver_id",
            "driver_name",
            *WEEKEND_KEY,
            "weekend_name",
            "start_date",
            "points_scored",
            "finish_position",
        )
    )
    return with_form(races, DRIVER_SEASON, "points_scored", length)


def constructor_races(results: DataFrame) -> DataFrame:
    """Aggregate race results by constructor and round. Also supports streaming DataFrames."""
    return results.groupBy(*CONSTRUCTOR_RACE, "weekend_name").agg(
        F.sum("points_scored").alias("constructor_race_points"),
        F.min("finish_position").alias("best_finish"),
        F.count_if(is_retirement()).alias("drivers_dnf"),
    )


def with_constructor_names(races: DataFrame, constructors: DataFrame) -> DataFrame:
    """Add the full and short names after ``constructor_id``, dropping unmatched rows."""
    names = constructors.select("constructor_id", "constructor_name", "short_name")
    return names.join(races, "constructor_id")


def constructor_performance(tables: TableProvider) -> DataFrame:
    """Compute points, best finish and retirement count per constructor and race."""
    return with_constructor_names(
        constructor_races(race_results(tables)), tables["constructors"]
    )


ANALYTIC_VIEWS = {
    "driver_value": driver_value,
    "driver_recent_form": driver_recent_form,
    "constructor_performance": constructor_performance,
}
