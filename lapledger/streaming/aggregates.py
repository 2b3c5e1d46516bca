"""Streaming aggregations over prices and stored results.

Each aggregation keeps one small state row per key. Late data must always be included, so there is
no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.functions.dates import period_start
from lapledger.operators.keyed import latest_by_time
from lapledger.plans.results import race_results
from lapledger.plans.views import (
    CONSTRUCTOR_RACE,
    constructor_races,
    with_constructor_names,
)
from lapledger.runtime.scratch import materialize
from lapledger.sources.store import Transaction
from lapledger.sources.tables import TableProvider
from lapledger.streaming.job import StreamJob
from lapledger.streaming.upserts import KeyedTable

CURRENT_PRICES = KeyedTable("current_prices", ["driver_id"], ["driver_id"])
PRICE_BARS = KeyedTable("price_bars", ["driver_id", "window_start"], ["window_start"])
CONSTRUCTOR_PERFORMANCE = KeyedTable(
    "constructor_performance", CONSTRUCTOR_RACE, ["round_number"]
)


def latest_prices(price_changes: DataFrame) -> StreamJob:
    """Upsert each driver's latest price into ``CURRENT_PRICES``; late, older changes only add to the count."""
    latest_change = latest_by_time("effective_from", "price")
    prices = price_changes.groupBy("driver_id").agg(
        latest_change["price"].alias("current_price"),
        latest_change["effective_from"].alias("effective_from"),
        F.count("*").alias("changes_seen"),
    )
    return StreamJob(prices, CURRENT_PRICES.upsert, "update")


def price_bars(price_changes: DataFrame, days: int = 28) -> StreamJob:
    """Upsert open, high, low and close (OHLC) prices per driver and window into ``PRICE_BARS``.

    When timestamps tie, the highest price is used for the open or close.
    """
    price = F.col("price")
    opening = F.min(F.struct("effective_from", -price, price))
    closing = F.max(F.struct("effective_from", price))
    bars = (
        price_changes.dropna(subset=["price", "effective_from"])
        .groupBy(
            "driver_id",
            period_start(F.col("effective_from"), days).alias("window_start"),
        )
        .agg(
            opening["price"].alias("open_price"),
            F.max(price).alias("high_price"),
            F.min(price).alias("low_price"),
            closing["price"].alias("close_price"),
            F.count("*").alias("changes"),
        )
    )
    return StreamJob(bars, PRICE_BARS.upsert, "update")


def constructor_performance(
    session_results: DataFrame, tables: TableProvider
) -> StreamJob:
    """Keep ``CONSTRUCTOR_PERFORMANCE`` consistent with the batch view, regardless of arrival order."""
    calendar_tables = {
        name: tables[name] for name in ("race_sessions", "race_weekends")
    }
    results = race_results({**calendar_tables, "session_results": session_results})

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        # Materialize the batch so that all state is updated, even if the join skips some input.
        enriched = with_constructor_names(materialize(batch_df), tables["constructors"])
        CONSTRUCTOR_PERFORMANCE.upsert(txn, enriched)

    return StreamJob(constructor_races(results), write_batch, "update")
