"""Fair price estimates for every driver, fitted to the market prices of other drivers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.functions.numbers import coalesce_zero, safe_divide
from lapledger.models.artifacts import ModelRun
from lapledger.plans.results import race_results
from lapledger.plans.views import DRIVER_SEASON, current_prices
from lapledger.runtime.scratch import materialize
from lapledger.sources.tables import TableProvider

MIN_PRICE = 0.1

# Performance columns and their baseline values for a midfield driver.
_MIDFIELD_BASELINE = {"points_scored": 5, "finish_position": 10, "start_position": 10}
_FEATURES = [
    f"{period}_{column}"
    for period in ("career", "recent")
    for column in _MIDFIELD_BASELINE
]
# Pseudo-count, in races, that shrinks small-sample means towards the midfield baseline.
_PRIOR_WEIGHT = 1
_L2_PENALTY = 1.0


def build_driver_features(results: DataFrame) -> DataFrame:
    """Return each driver's ``last_season`` and their career and last-season offsets from baseline."""
    seasons = results.groupBy(*DRIVER_SEASON).agg(
        *(
            F.sum(F.col(c) - baseline).alias(f"total_{c}")
            for c, baseline in _MIDFIELD_BASELINE.items()
        ),
        *(F.count(column).alias(f"count_{column}") for column in _MIDFIELD_BASELINE),
    )
    period_aggs = {
        "career": F.sum,
        "recent": lambda column: F.max_by(column, "season_year"),
    }
    features = [
        coalesce_zero(
            safe_divide(
                agg_fn(f"total_{column}"), agg_fn(f"count_{column}") + _PRIOR_WEIGHT
            )
        )
        .cast("decimal(8,3)")
        .alias(f"{period}_{column}")
        for period, agg_fn in period_aggs.items()
        for column in _MIDFIELD_BASELINE
    ]
    return seasons.groupBy("driver_id").agg(
        F.max("season_year").alias("last_season"), *features
    )


def fair_price_model(tables: TableProvider, run: ModelRun) -> DataFrame:
    """Estimate each driver's price by leave-one-out ridge regression.

    A single aggregation builds the normal equations for all priced drivers. Leave-one-out
    predictions then have a closed form, so every estimate is out-of-sample without refitting.
    """
    drivers = materialize(
        build_driver_features(race_results(tables))
        .join(tables["drivers"], "driver_id", "left_semi")
        .join(current_prices(tables["driver_price_changes"]), "driver_id", "left")
    )
    price = F.col("current_price")
    terms = ["1", *_FEATURES]
    num_priced, xtx, xty = _normal_equations(drivers.where(price > 0), terms)
    fair_price = F.lit(None).cast("double")
    if num_priced:
        inverse = np.linalg.inv(xtx + np.diag([0.0] + [_L2_PENALTY] * len(_FEATURES)))
        weights = inverse @ xty
        run.save("model", dict(zip(["intercept", *_FEATURES], weights.tolist())))
        fitted = F.expr(_weighted_sum_sql(terms, weights))
        leverage_terms = (
            f"{term} * ({_weighted_sum_sql(terms, row)})"
            for term, row in zip(terms, inverse)
        )
        leverage = F.expr(" + ".join(leverage_terms))
        loo_price = (fitted - leverage * price) / (1 - leverage)
        fair_price = F.when(
            price > 0,
            _clamp_and_round_price(loo_price) if num_priced > 1 else fair_price,
        ).otherwise(_clamp_and_round_price(fitted))

    estimates = drivers.select(
        "driver_id", "last_season", price, fair_price.alias("fair_price")
    )
    metrics = estimates.where(price > 0).agg(
        F.count("*").alias("rows"),
        F.sqrt(F.avg((F.col("fair_price") - price) ** 2)).alias("held_out_rmse"),
        F.stddev_pop(price).alias("price_deviation"),
    )
    run.report("fair price", metrics.first().asDict())
    return estimates


def _normal_equations(
    train_df: DataFrame, terms: list[str]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, X^T X and X^T y. Decimal sums keep them independent of row order."""
    columns = F.expr(f"array({', '.join([*terms, 'current_price'])})")
    gram_entries = (
        train_df.select(
            F.posexplode(columns).alias("row", "left"), columns.alias("all")
        )
        .select("row", "left", F.posexplode("all").alias("column", "right"))
        .groupBy("row", "column")
        .agg(F.sum(F.col("left") * F.col("right")))
    )
    gram_matrix = np.zeros((len(terms) + 1, len(terms) + 1))
    for row, column, total in gram_entries.collect():
        gram_matrix[row, column] = total
    return int(gram_matrix[0, 0]), gram_matrix[:-1, :-1], gram_matrix[:-1, -1]


def _weighted_sum_sql(terms: list[str], weights: np.ndarray) -> str:
    return " + ".join(f"{term} * {weight:.17e}" for term, weight in zip(terms, weights))


def _clamp_and_round_price(estimate: Column) -> Column:
    return F.round(F.greatest(estimate, F.lit(MIN_PRICE)), 4)
