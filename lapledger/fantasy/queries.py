"""Predefined fantasy queries over a folder of source tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from lapledger.fantasy import lineups, odds, picks, transfers
from lapledger.fantasy.lineups import BUDGET, LINEUP_SIZE
from lapledger.fantasy.transfers import GameRules
from lapledger.plans.views import driver_value
from lapledger.sources.catalog import open_source


def top_value_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten drivers by points per million in each season and price band."""
    return picks.top_value_picks(driver_value(open_source(spark, data_dir)))


def value_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each priced driver with the top scorer at the same or a lower price."""
    return picks.value_frontier(driver_value(open_source(spark, data_dir)))


def value_tier_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition rates between value tiers from one season to the next."""
    return picks.value_tier_persistence(driver_value(open_source(spark, data_dir)))


def similar_cheaper_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to three similar, cheaper drivers for each driver and season."""
    return picks.similar_cheaper_drivers(driver_value(open_source(spark, data_dir)))


def best_lineup_per_season(
    spark: SparkSession,
    data_dir: str,
    size: int = LINEUP_SIZE,
    budget: Decimal = BUDGET,
) -> DataFrame:
    """Return each season's highest-scoring lineup within the budget."""
    return lineups.best_lineup_per_season(
        driver_value(open_source(spark, data_dir)), size, budget
    )


def lineup_backtest(
    spark: SparkSession,
    data_dir: str,
    size: int = LINEUP_SIZE,
    budget: Decimal = BUDGET,
) -> DataFrame:
    """Backtest selecting each race's lineup by recent form."""
    return lineups.lineup_backtest(open_source(spark, data_dir), size, budget)


def season_transfer_plan(
    spark: SparkSession, data_dir: str, rules: GameRules = GameRules()
) -> DataFrame:
    """Plan a team of drivers and constructors for each month of each season."""
    market = transfers.build_monthly_market(open_source(spark, data_dir))
    return transfers.season_transfer_plan(market, rules)


def market_odds_vs_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual wins with prediction-market expectations for each driver and season."""
    source = open_source(spark, data_dir)
    return odds.market_odds_vs_results(source, source["win_quotes"])
