"""Driver skill and car strength, jointly fitted to finishing positions by ridge regression.

A position is modelled as the global mean plus a driver effect plus a car effect, where a car is a
constructor in one season. At the optimum, each effect is the sum of its partial residuals (after
subtracting the other factor's effects), divided by its result count plus the penalty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.functions.numbers import safe_divide
from lapledger.functions.racing import finished
from lapledger.operators.fixed_point import solve_fixed_point
from lapledger.runtime.scratch import materialize

RIDGE_PENALTY = 10

_CAR_KEY = ["constructor_id", "season_year"]


def driver_car_effects(results: DataFrame) -> DataFrame:
    """Estimate each driver's and car's ``adjusted_finish``, assuming an average car or driver."""
    pairings = materialize(
        results.where(finished() & F.col("finish_position").isNotNull())
        .groupBy("driver_id", *_CAR_KEY)
        .agg(F.count("*").alias("results"), F.sum("finish_position").alias("positions"))
    )
    mean = (
        pairings.agg(safe_divide(F.sum("positions"), F.sum("results"))).first()[0]
        or 0.0
    )
    pairings = pairings.withColumn(
        "excess", F.col("positions") - F.col("results") * mean
    )
    return (
        _solve_effects(pairings)
        .withColumn("adjusted_finish", F.col("effect") + mean)
        .drop("effect")
    )


def _solve_effects(pairings: DataFrame) -> DataFrame:
    """Solve for driver effects with car effects eliminated, then back-substitute for the cars."""

    def fit_effects(df: DataFrame, key: list[str]) -> DataFrame:
        return df.groupBy(*key).agg(
            F.sum("results").alias("results"),
            (F.sum("excess") / (F.sum("results") + RIDGE_PENALTY)).alias("value"),
        )

    def subtract_effects(
        df: DataFrame, effects: DataFrame, key: list[str]
    ) -> DataFrame:
        residual = F.col("excess") - F.col("results") * F.col("value")
        return df.join(effects.select(*key, "value"), key).withColumn(
            "excess", residual
        )

    def fit_cars(df: DataFrame, driver_effects: DataFrame) -> DataFrame:
        return fit_effects(
            subtract_effects(df, driver_effects, ["driver_id"]), _CAR_KEY
        )

    def fit_drivers(df: DataFrame, car_effects: DataFrame) -> DataFrame:
        return fit_effects(subtract_effects(df, car_effects, _CAR_KEY), ["driver_id"])

    zero_excess = pairings.withColumn("excess", F.lit(0.0))
    initial_effects = fit_drivers(pairings, fit_effects(pairings, _CAR_KEY))
    solution = solve_fixed_point(
        initial_effects.select("driver_id", F.col("value").alias("constant")),
        "driver_id",
        lambda effects: fit_drivers(zero_excess, fit_cars(zero_excess, effects)).drop(
            "results"
        ),
    )
    cars = materialize(fit_cars(pairings, solution))
    drivers = fit_drivers(pairings, cars)
    return (
        cars.select(F.lit("car"), *_CAR_KEY, "results", "value")
        .union(
            drivers.select(
                F.lit("driver"), "driver_id", F.lit(None), "results", "value"
            )
        )
        .toDF("kind", "entity_id", "season_year", "results", "effect")
    )
