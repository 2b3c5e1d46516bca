"""Comparison of prediction-market odds with actual race results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.analytics.prices import with_price_as_of
from lapledger.functions.numbers import safe_divide, unrounded_mean
from lapledger.functions.text import driver_name
from lapledger.operators.joins import join_aggregate
from lapledger.operators.keyed import latest_per_key
from lapledger.plans.results import race_results
from lapledger.plans.views import DRIVER_SEASON
from lapledger.runtime.scratch import materialize
from lapledger.sources.tables import TableProvider

# A gap between actual and expected wins is significant beyond this many standard deviations.
Z_SCORE_THRESHOLD = 2.0


def compute_closing_probabilities(results: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each quoted race result with ``chance``, its closing implied win probability.

    ``quotes`` has ``session_id``, ``driver_id``, ``quoted_at`` and ``win_price``, the price of a
    bet that pays 1 for a win. Quotes at or after the race start are ignored, as are prices outside
    (0, 1). If a race's prices sum to more than 1, they are normalized to remove the overround.
    """
    result_columns = [
        "session_id",
        *DRIVER_SEASON,
        "start_datetime",
        "finish_position",
        "points_scored",
    ]
    price = F.col("win_price")
    valid_quotes = results.join(quotes, ["session_id", "driver_id"]).where(
        (F.col("quoted_at") < F.col("start_datetime")) & (price > 0) & (price < 1)
    )
    closing_quotes = materialize(
        latest_per_key(valid_quotes, result_columns, "quoted_at", "win_price")
    )
    price_totals = closing_quotes.groupBy("session_id").agg(F.sum(price).alias("book"))
    win_prob = safe_divide(price, F.greatest("book", F.lit(1)))
    return join_aggregate(closing_quotes, price_totals, ["session_id"]).select(
        *result_columns, win_prob.alias("chance")
    )


def market_odds_vs_results(tables: TableProvider, quotes: DataFrame) -> DataFrame:
    """Compare actual and market-implied wins per driver and season, with the average fantasy price.

    ``surprise`` is the z-score of the win count. ``verdict`` uses it to classify the driver as
    ``underrated``, ``overrated`` or ``as expected``.
    """
    probabilities = compute_closing_probabilities(race_results(tables), quotes)
    priced = with_price_as_of(probabilities, tables, F.col("start_datetime"), "quote")
    win_prob = F.col("chance")
    won = F.col("finish_position").eqNullSafe(1).cast("int")
    z_score = F.try_divide(
        F.sum(won - win_prob), F.sqrt(F.sum(win_prob * (1 - win_prob)))
    )
    rating = (
        F.when(z_score > Z_SCORE_THRESHOLD, "underrated")
        .when(z_score < -Z_SCORE_THRESHOLD, "overrated")
        .otherwise("as expected")
    )
    season_stats = priced.groupBy(*DRIVER_SEASON).agg(
        F.count("*").alias("quoted_races"),
        F.sum(won).alias("wins"),
        F.sum(win_prob).alias("expected_wins"),
        F.avg((won - win_prob) ** 2).alias("brier_score"),
        z_score.alias("surprise"),
        rating.alias("verdict"),
        unrounded_mean(F.col("points_scored")).alias("avg_points"),
        unrounded_mean(F.when(F.col("quote.price") > 0, F.col("quote.price"))).alias(
            "avg_price"
        ),
    )
    driver_names = tables["drivers"].select(
        "driver_id", driver_name().alias("driver_name")
    )
    return driver_names.join(season_stats, "driver_id")
