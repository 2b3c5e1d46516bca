"""Held-out accuracy, data leakage and reproducibility of the ML models."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapledger.models import forecasts, pricing, profiles, queries, sql
from lapledger.models.affinity import driver_circuit_affinity
from lapledger.models.artifacts import ModelRun
from lapledger.plans.results import race_results
from lapledger.plans.views import driver_value
from lapledger.sources.tables import SourceFolder
from tests.support import assert_matches_sql, assert_rows, run_sql, to_row_multiset

# Per model: reference SQL for all columns except the prediction, and a range check for the prediction.
FRAMES = {
    queries.predict_race_points: (
        sql.FORECAST_RESULTS,
        lambda points: 0 <= points < math.inf,
    ),
    queries.predict_dnf_risk: (
        sql.FORECAST_OUTCOMES,
        lambda probability: 0 < probability < 1,
    ),
    queries.fair_price_model: (
        sql.DRIVERS_TO_PRICE,
        lambda price: 0 < price < math.inf,
    ),
    queries.driver_profile_clusters: (
        sql.SEASON_PROFILES,
        lambda cluster: cluster in range(4),
    ),
    queries.driver_circuit_affinity: (sql.TRAINING_VISITS, math.isfinite),
}


def load_saved_json(artifact_dir, name: str):
    return json.loads((artifact_dir / f"{name}.json").read_text())


def rmse(errors) -> float:
    return math.sqrt((errors**2).mean())


@pytest.mark.parametrize("query", FRAMES)
def test_every_row_has_valid_prediction_on_edge_case_data(spark, awkward_dir, query):
    reference_sql, is_valid = FRAMES[query]
    predictions_df = query(spark, awkward_dir)
    assert_matches_sql(
        predictions_df.select(predictions_df.columns[:-1]), awkward_dir, reference_sql
    )
    assert all(is_valid(row[-1]) for row in predictions_df.collect())


def test_points_forecasts_beat_training_mean_baseline(spark, medium_dir, tmp_path):
    predictions_pdf = queries.predict_race_points(
        spark, medium_dir, tmp_path
    ).toPandas()
    actual = predictions_pdf["actual_points"].astype(float)
    train_pdf = run_sql(medium_dir, sql.TRAINING_POINTS).to_pandas()
    model_rmse = rmse(actual - predictions_pdf["predicted_points"])
    baseline_rmse = rmse(actual - train_pdf["points_scored"].astype(float).mean())
    assert model_rmse <= 0.88 * baseline_rmse
    expected_metrics = {
        "rows": len(predictions_pdf),
        "rmse": model_rmse,
        "baseline_rmse": baseline_rmse,
    }
    assert load_saved_json(tmp_path, "metrics") == pytest.approx(expected_metrics)


def test_dnf_risk_meets_auc_threshold_and_is_calibrated(spark, medium_dir, tmp_path):
    risks_pdf = queries.predict_dnf_risk(spark, medium_dir, tmp_path).toPandas()
    positives, negatives = (
        risks_pdf["dnf_probability"][risks_pdf["is_dnf"] == label].to_numpy()
        for label in (1, 0)
    )
    auc = (1 + np.sign(positives[:, None] - negatives).mean()) / 2
    assert auc >= 0.57
    assert abs(risks_pdf["dnf_probability"].mean() - risks_pdf["is_dnf"].mean()) <= 0.05
    assert load_saved_json(tmp_path, "metrics")["area_under_roc"] == pytest.approx(auc)


def test_forecasts_have_no_leakage_from_current_or_future_races(spark, small_dir):
    source = SourceFolder(spark, small_dir)
    results_df = race_results(source)
    weekend_key = F.col("season_year").cast("int") * 1000 + F.col("round_number")
    perturbed_df = results_df.repartition(3).withColumns(
        {
            column: F.when(weekend_key < 2025_010, F.col(column)).otherwise(value)
            for column, value in {"points_scored": 99, "outcome_status": "dnf"}.items()
        }
    )
    through_cutoff_df = results_df.where(weekend_key <= 2025_010)

    def collect_predictions(input_df) -> list:
        session_results_df = input_df.select(source["session_results"].columns)
        tables = source.layer("oltp") | {"session_results": session_results_df}
        points_df = forecasts.predict_race_points(tables, ModelRun(spark))
        risks_df = forecasts.predict_dnf_risk(tables, ModelRun(spark))
        filtered_dfs = (
            df.join(through_cutoff_df, "session_id", "left_semi")
            for df in (points_df, risks_df)
        )
        return [
            to_row_multiset(df, "session_id", "driver_id", df.columns[-1])
            for df in filtered_dfs
        ]

    assert collect_predictions(perturbed_df) == collect_predictions(results_df)


def test_fair_prices_beat_mean_price_baseline(spark, medium_dir, tmp_path):
    predictions_df = queries.fair_price_model(spark, medium_dir, tmp_path)
    priced_pdf = predictions_df.where("current_price > 0").toPandas()
    prices = priced_pdf["current_price"].astype(float)
    model_rmse = rmse(prices - priced_pdf["fair_price"])
    assert model_rmse <= 0.75 * prices.std(ddof=0)
    assert load_saved_json(tmp_path, "metrics")["held_out_rmse"] == pytest.approx(
        model_rmse
    )


def test_fair_price_has_no_leakage_from_drivers_own_prices(spark, small_dir):
    tables = SourceFolder(spark, small_dir).layer("oltp")
    prices_df = tables["driver_price_changes"]

    def predict_prices(price_changes_df) -> dict:
        input_tables = tables | {"driver_price_changes": price_changes_df}
        return {
            r.driver_id: r
            for r in pricing.fair_price_model(input_tables, ModelRun(spark)).collect()
        }

    baseline = predict_prices(prices_df)
    driver_id = min(row.driver_id for row in baseline.values() if row.current_price)
    assert (
        predict_prices(prices_df.where(f"driver_id != {driver_id}"))[driver_id][-1]
        == baseline[driver_id][-1]
    )

    predictions = predict_prices(prices_df.where(f"driver_id = {driver_id}"))
    assert predictions.pop(driver_id).fair_price is None
    assert {row.fair_price for row in predictions.values()} == {
        float(baseline[driver_id].current_price)
    }


def test_profile_clusters_are_compact_ordered_and_deterministic(
    spark, medium_dir, tmp_path
):
    clusters_df = queries.driver_profile_clusters(spark, medium_dir, tmp_path)
    clusters_pdf = clusters_df.toPandas()
    features = clusters_pdf[profiles.FEATURES].astype(float)
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(clusters_pdf["cluster_id"]).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.iloc[:, 0].is_monotonic_decreasing
    )
    assert (
        squared_distances.argmin(axis=1) == clusters_pdf["cluster_id"]
    ).mean() >= 0.97
    assert (
        squared_distances[clusters_pdf.index, clusters_pdf["cluster_id"]].sum()
        <= scaled_features.size / 2
    )
    assert sum(
        centroid["rows"] for centroid in load_saved_json(tmp_path, "centres")
    ) == len(clusters_pdf)

    shuffled_df = driver_value(SourceFolder(spark, medium_dir)).repartition(5)
    assert to_row_multiset(
        profiles.driver_profile_clusters(shuffled_df, ModelRun(spark))
    ) == to_row_multiset(clusters_df)


@pytest.mark.parametrize("kinds", [0, 1, 2, 3])
def test_fewer_distinct_profiles_than_clusters(spark, kinds):
    seasons_df = spark.range(2 * kinds).selectExpr(
        "id AS driver_id",
        "2025 AS season_year",
        "5 AS races_run",
        "10 - id div 2 AS avg_points_per_race",
        "0.1 AS avg_position_change",
        "1 AS dnfs",
    )
    clusters_df = profiles.driver_profile_clusters(seasons_df, ModelRun(spark))
    expected = [(driver_id, driver_id // 2) for driver_id in range(2 * kinds)]
    assert_rows(clusters_df.select("driver_id", "cluster_id"), expected)


def test_affinities_generalize_to_later_seasons_and_unseen_circuits(
    spark, medium_dir, tmp_path
):
    affinities_pdf = queries.driver_circuit_affinity(
        spark, medium_dir, tmp_path
    ).toPandas()
    gains_pdf = run_sql(medium_dir, sql.FINISH_GAINS).to_pandas()
    holdout_pdf = gains_pdf.query("season_year >= 2025").merge(affinities_pdf)
    unseen_pdf = holdout_pdf[holdout_pdf["training_races"] == 0]
    correlation = holdout_pdf["gain"].corr(holdout_pdf["expected_gain"])
    assert correlation >= 0.25
    assert unseen_pdf["gain"].corr(unseen_pdf["expected_gain"]) >= 0.1
    assert load_saved_json(tmp_path, "metrics")["correlation"] == pytest.approx(
        correlation, abs=1e-4
    )


def test_affinities_cover_thousands_of_circuits(spark):
    results_df = spark.range(9_000).selectExpr(
        "id % 3 AS driver_id",
        "id div 3 AS circuit_id",
        "2020 AS season_year",
        "'finished' AS outcome_status",
        "id % 7 + 1 AS finish_position",
    )
    affinities_df = driver_circuit_affinity(
        results_df, spark.range(3_001).toDF("circuit_id"), ModelRun(spark)
    )
    assert affinities_df.where("abs(expected_gain) < 7").count() == 3 * 3_001
