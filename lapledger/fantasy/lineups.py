"""Driver lineup optimization under a budget constraint."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lapledger.analytics.prices import with_price_as_of
from lapledger.domain import FORM_RACES, WEEKEND_KEY
from lapledger.fantasy.picks import filter_priced_drivers
from lapledger.functions.numbers import rounded_ratio
from lapledger.operators.knapsack import best_subsets
from lapledger.operators.measures import row_number, trailing_total
from lapledger.operators.ordered import scan_sequence
from lapledger.plans.results import race_results
from lapledger.plans.views import DRIVER_SEASON
from lapledger.sources.tables import TableProvider

LINEUP_SIZE = 5
BUDGET = Decimal("60.00")


def _sum_over_lineup(column: str, data_type: str) -> Column:
    zero = F.lit(0).cast(data_type)
    return F.aggregate(
        f"chosen.{column}", zero, lambda acc, x: (acc + x).cast(data_type)
    )


def best_lineup_per_season(
    driver_value: DataFrame, size: int = LINEUP_SIZE, budget: Decimal = BUDGET
) -> DataFrame:
    """Return each season's optimal lineup within budget, using actual points and current prices."""
    drivers = filter_priced_drivers(driver_value).select(
        *DRIVER_SEASON, "total_points", "current_price"
    )
    lineups = best_subsets(
        drivers,
        ["season_year"],
        "driver_id",
        "total_points",
        "current_price",
        size,
        budget,
    )
    return lineups.select(
        "season_year",
        "candidates",
        _sum_over_lineup("total_points", "decimal(15,2)").alias("lineup_points"),
        _sum_over_lineup("current_price", "decimal(7,2)").alias("lineup_price"),
        F.col("chosen.driver_id").alias("driver_ids"),
    )


def compute_pre_race_form(
    tables: TableProvider, lookback_races: int = FORM_RACES
) -> DataFrame:
    """Return race results with ``form``, the rolling average of points over the preceding races.

    Each driver's first race of a season is excluded because it has no preceding results.
    """
    results = (
        race_results(tables)
        .join(tables["drivers"], "driver_id", "left_semi")
        .select(*WEEKEND_KEY, "driver_id", "start_datetime", "points_scored")
    )
    rolling_totals = scan_sequence(
        results,
        DRIVER_SEASON,
        "round_number",
        race_number=row_number(),
        points_with_this=trailing_total(
            "points_scored", lookback_races + 1, "decimal(15,2)"
        ),
    )
    form = rounded_ratio(
        F.col("points_with_this") - F.col("points_scored"),
        F.least(F.col("race_number") - 1, F.lit(lookback_races)),
        DecimalType(5, 2),
    )
    return rolling_totals.where(F.col("race_number") > 1).select(
        *results.columns, form.alias("form")
    )


def lineup_backtest(
    tables: TableProvider, size: int = LINEUP_SIZE, budget: Decimal = BUDGET
) -> DataFrame:
    """Select each race's best lineup by form at race-time prices, and report its actual points."""
    priced = with_price_as_of(
        compute_pre_race_form(tables), tables, F.col("start_datetime"), "quote"
    )
    candidates = priced.where("quote.price > 0").select(
        *WEEKEND_KEY, "driver_id", "form", "quote.price", "points_scored"
    )
    return best_subsets(
        candidates, WEEKEND_KEY, "driver_id", "form", "price", size, budget
    ).select(
        *WEEKEND_KEY,
        "candidates",
        F.col("chosen.driver_id").alias("driver_ids"),
        _sum_over_lineup("form", "decimal(7,2)").alias("lineup_form"),
        _sum_over_lineup("price", "decimal(7,2)").alias("lineup_price"),
        _sum_over_lineup("points_scored", "decimal(7,2)").alias("actual_points"),
    )
