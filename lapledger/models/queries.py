"""Query entry points that run each model on a directory of source tables.

Trained models write their parameters and metrics to ``output_dir``, or by default to scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapledger.models import (
    affinity,
    dominance,
    effects,
    elo,
    forecasts,
    pricing,
    profiles,
)
from lapledger.models.artifacts import ModelRun
from lapledger.plans.results import race_results
from lapledger.plans.views import driver_seasons
from lapledger.sources.catalog import open_source


def driver_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute driver Elo ratings from head-to-head results over time."""
    return elo.driver_elo_ratings(race_results(open_source(spark, data_dir)))


def driver_dominance_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score drivers on the graph of head-to-head finishes."""
    return dominance.driver_dominance_scores(race_results(open_source(spark, data_dir)))


def driver_car_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate separate effects for driver skill and car strength."""
    return effects.driver_car_effects(race_results(open_source(spark, data_dir)))


def predict_race_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the points for every race result in the held-out seasons."""
    return forecasts.predict_race_points(
        open_source(spark, data_dir), ModelRun(spark, output_dir)
    )


def predict_dnf_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the DNF probability for every race result in the held-out seasons."""
    return forecasts.predict_dnf_risk(
        open_source(spark, data_dir), ModelRun(spark, output_dir)
    )


def fair_price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate a fair price for every driver, including those without a current price."""
    return pricing.fair_price_model(
        open_source(spark, data_dir), ModelRun(spark, output_dir)
    )


def driver_profile_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster driver seasons into four profiles."""
    source = open_source(spark, data_dir)
    seasons = driver_seasons(race_results(source)).join(
        source["drivers"], "driver_id", "left_semi"
    )
    return profiles.driver_profile_clusters(seasons, ModelRun(spark, output_dir))


def driver_circuit_affinity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each driver's expected position gain at each circuit."""
    source = open_source(spark, data_dir)
    return affinity.driver_circuit_affinity(
        race_results(source), source["circuits"], ModelRun(spark, output_dir)
    )
