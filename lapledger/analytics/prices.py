"""Driver price history and point-in-time price analytics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lapledger.functions.numbers import unrounded_mean
from lapledger.functions.racing import points_per_million
from lapledger.operators.asof import as_of_join
from lapledger.operators.measures import lead, lag, row_number
from lapledger.operators.ordered import ordered_groups
from lapledger.plans.results import race_results, result_driver_ids
from lapledger.sources.tables import TableProvider


def deduplicate_price_changes(price_changes: DataFrame) -> DataFrame:
    """Keep the highest price per driver and timestamp, dropping null prices and timestamps."""
    valid_changes = price_changes.dropna(subset=["price", "effective_from"])
    return valid_changes.groupBy("driver_id", "effective_from").agg(
        F.max("price").alias("price")
    )


def with_price_as_of(
    results: DataFrame, tables: TableProvider, as_of: Column, output_col: str
) -> DataFrame:
    """Add a struct of ``price`` and ``effective_from`` at time ``as_of`` to stored results."""
    prices = deduplicate_price_changes(tables["driver_price_changes"])
    driver_ids = result_driver_ids(tables)
    return as_of_join(
        results, prices, ["driver_id"], as_of, "effective_from", output_col, driver_ids
    )


def driver_price_history(price_changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from the change log. Unchanged prices create no new version."""
    price = F.col("price")
    prev_price = F.col("price_before")
    driver_ids = price_changes.select("driver_id")
    periods = (
        ordered_groups(
            deduplicate_price_changes(price_changes),
            ["driver_id"],
            ["effective_from"],
            driver_ids,
        )
        .scan(price_before=lag("price"))
        .transform(lambda df: df.where(~prev_price.eqNullSafe(price)))
        .scan(version=row_number(), valid_to=lead("effective_from"))
        .rows()
    )
    return periods.select(
        "driver_id",
        "version",
        "price",
        F.col("effective_from").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        (price - prev_price).alias("price_step"),
    )


def value_at_race_time(tables: TableProvider) -> DataFrame:
    """Return points per million for each race result, using the price as of the race start."""
    result_cols = ["session_id", "driver_id", "season_year", "points_scored"]
    races = race_results(tables).select(*result_cols, "start_datetime")
    value = points_per_million(
        F.col("points_scored"), F.col("quote.price"), DecimalType(12, 4)
    )
    return with_price_as_of(races, tables, F.col("start_datetime"), "quote").select(
        *result_cols,
        "quote.price",
        F.col("quote.effective_from").alias("price_since"),
        value.alias("points_per_million"),
    )


def price_reaction_to_results(
    tables: TableProvider, delay: timedelta = timedelta(days=7)
) -> DataFrame:
    """Summarize price changes from race start to ``delay`` later, by season and finish position."""
    race_start = F.col("start_datetime")
    races = (
        race_results(tables)
        .where(race_start.isNotNull())
        .select("driver_id", "season_year", "finish_position", race_start)
    )
    with_start_price = with_price_as_of(races, tables, race_start, "before").where(
        "before.price > 0"
    )
    with_both_prices = with_price_as_of(
        with_start_price, tables, race_start + F.lit(delay), "after"
    )
    price_delta = F.col("after.price") - F.col("before.price")
    return (
        with_both_prices.where("after.price > 0")
        .groupBy("season_year", "finish_position")
        .agg(
            F.count("*").alias("results"),
            F.count_if(price_delta > 0).alias("rises"),
            F.count_if(price_delta < 0).alias("falls"),
            F.sum(price_delta).cast("decimal(15,2)").alias("total_move"),
            unrounded_mean(price_delta).alias("avg_move"),
        )
    )
