"""Driver-circuit affinity by matrix factorization, including circuits a driver has never raced at.

A result's gain is the driver's mean finish position that season minus their position in that race.
Expected gain is the dot product of the driver's and the circuit's latent factors. The two factor
tables are fitted in turn by ridge regression (alternating least squares).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.functions.numbers import coalesce_zero
from lapledger.functions.racing import finished
from lapledger.models.artifacts import PARAMETER_PLACES, ModelRun
from lapledger.models.forecasts import FIRST_FORECAST_SEASON
from lapledger.operators.joins import join_many_to_many, join_aggregate
from lapledger.plans.views import DRIVER_SEASON
from lapledger.runtime.scratch import RollingCheckpoint, materialize
from lapledger.runtime.session import pickle_module_by_value

pickle_module_by_value(__name__)

NUM_FACTORS = 3
ALS_ITERATIONS = 6

# Ridge penalty: the variance of one finish around a driver's true mean at a circuit, in positions squared.
_RACE_NOISE = 8.0
_DRIVER_CIRCUIT_KEY = ["driver_id", "circuit_id"]


def driver_circuit_affinity(
    results: DataFrame,
    circuits: DataFrame,
    run: ModelRun,
    first_test_season: int = FIRST_FORECAST_SEASON,
) -> DataFrame:
    """Predict ``expected_gain`` at every circuit for each driver who raced before the test seasons."""
    gains = materialize(
        _compute_gains(results.join(circuits, "circuit_id", "left_semi"))
    )
    is_training = F.col("season_year") < first_test_season
    interactions = materialize(
        gains.where(is_training)
        .groupBy(*_DRIVER_CIRCUIT_KEY)
        .agg(F.count("*").alias("races"), F.sum("gain").cast("double").alias("gain"))
    )
    initial_factors = F.array(
        *(F.xxhash64("circuit_id", F.lit(i)) / 2.0**63 for i in range(NUM_FACTORS))
    )
    circuit_factors = circuits.select("circuit_id", initial_factors)
    checkpoint = RollingCheckpoint(results.sparkSession)
    for _ in range(ALS_ITERATIONS):
        circuit_factors = checkpoint.write(
            _fit_factors(
                interactions,
                "circuit_id",
                _fit_factors(interactions, "driver_id", circuit_factors),
            )
        )
    run.save_table("circuit_traits", circuit_factors)
    driver_factors = materialize(
        _fit_factors(interactions, "driver_id", circuit_factors).toDF(
            "driver_id", "taste"
        )
    )
    all_circuits = materialize(
        circuits.select("circuit_id").join(circuit_factors, "circuit_id", "left")
    )

    def correlate_with_gain(prediction):
        sum_squares_product = F.regr_sxx("gain", prediction) * F.regr_syy(
            "gain", prediction
        )
        return F.try_divide(F.regr_sxy("gain", prediction), F.sqrt(sum_squares_product))

    prediction = F.col("expected_gain")
    test_df = (
        gains.where(~is_training)
        .join(all_circuits, "circuit_id")
        .join(driver_factors, "driver_id")
    )
    test_df = test_df.join(
        interactions.drop("gain"), _DRIVER_CIRCUIT_KEY, "left"
    ).select("gain", *_prediction_columns(F.col("races")))
    metrics = test_df.agg(
        F.count("*").alias("rows"),
        correlate_with_gain(prediction).alias("correlation"),
        correlate_with_gain(F.when(F.col("training_races") == 0, prediction)).alias(
            "unvisited_correlation"
        ),
    )
    run.report("circuit affinity", metrics.first().asDict())
    return _predict_gains(interactions, driver_factors, all_circuits)


def _compute_gains(results: DataFrame) -> DataFrame:
    finishes = results.where(finished() & F.col("finish_position").isNotNull())
    season_means = finishes.groupBy(*DRIVER_SEASON).agg(
        F.avg("finish_position").alias("level")
    )
    gain = (F.col("level") - F.col("finish_position")).cast("decimal(8,3)")
    joined_df = join_aggregate(finishes, season_means, DRIVER_SEASON)
    return joined_df.select(*DRIVER_SEASON, "circuit_id", gain.alias("gain"))


def _fit_factors(
    interactions: DataFrame, group_key: str, fixed_factors: DataFrame
) -> DataFrame:
    """Fit the ``factors`` of each driver or circuit to its gains, holding the other side's factors fixed."""
    factors = [F.col("known")[i] for i in range(NUM_FACTORS)]
    gram_entries = [
        _fixed_point_sum(F.col("races") * left * right)
        for left in factors
        for right in factors
    ]
    equations = F.array(
        *gram_entries, *(_fixed_point_sum(F.col("gain") * factor) for factor in factors)
    )
    join_key = fixed_factors.columns[0]
    grouped = join_aggregate(
        interactions, fixed_factors.toDF(join_key, "known"), [join_key]
    ).groupBy(group_key)
    solution = F.pandas_udf(_solve_ridge, "array<double>")("equations")
    return grouped.agg(equations.alias("equations")).select(
        group_key, solution.alias("factors")
    )


def _fixed_point_sum(term: Column) -> Column:
    """Sum in fixed point so the aggregate is independent of row order and reruns give the same model."""
    return F.sum(_to_fixed_point(term)) / 10.0**PARAMETER_PLACES


def _to_fixed_point(value: Column) -> Column:
    """Convert a double to a fixed-point integer. Only near-ties and very large values use the slow decimal path."""
    scaled = value * 10.0**PARAMETER_PLACES
    is_safe_to_round = (F.abs(scaled - F.rint(scaled)) < 0.499) & (F.abs(scaled) < 1e12)
    exact = value.cast(f"decimal(28,{PARAMETER_PLACES})") * 10**PARAMETER_PLACES
    return F.when(is_safe_to_round, F.rint(scaled).cast("bigint")).otherwise(
        exact.cast("bigint")
    )


def _solve_ridge(equations: pd.Series) -> pd.Series:
    systems = np.stack(equations.to_list()).reshape(-1, NUM_FACTORS + 1, NUM_FACTORS)
    solutions = np.linalg.solve(
        systems[:, :-1] + _RACE_NOISE * np.eye(NUM_FACTORS), systems[:, -1, :, None]
    )
    return pd.Series(list(solutions[..., 0].round(PARAMETER_PLACES)))


def _prediction_columns(race_count: Column) -> list[Column]:
    """Build the ``training_races`` and ``expected_gain`` columns. A circuit without training data has gain 0."""
    gain = coalesce_zero(
        sum(F.col("taste")[i] * F.col("factors")[i] for i in range(NUM_FACTORS))
    )
    rounded_gain = _to_fixed_point(gain) / 10.0**PARAMETER_PLACES
    return [
        coalesce_zero(race_count).alias("training_races"),
        rounded_gain.alias("expected_gain"),
    ]


def _predict_gains(
    interactions: DataFrame, driver_factors: DataFrame, circuits: DataFrame
) -> DataFrame:
    """Score every driver-circuit pair. Race counts are joined to drivers first to avoid shuffling the pairs."""
    circuit_counts = F.collect_list(F.struct("circuit_id", "races")).alias("visited")
    drivers = driver_factors.join(
        interactions.groupBy("driver_id").agg(circuit_counts), "driver_id", "left"
    )
    drivers = drivers.select(
        *driver_factors.columns,
        F.col("visited.circuit_id").alias("visited"),
        "visited.races",
    )
    join_inputs = (
        materialize(df.withColumn("model", F.lit(0))) for df in (drivers, circuits)
    )
    race_count = F.get(
        "races", F.array_position("visited", F.col("circuit_id")).cast("int") - 1
    )
    return join_many_to_many(*join_inputs, ["model"]).select(
        *_DRIVER_CIRCUIT_KEY, *_prediction_columns(race_count)
    )
