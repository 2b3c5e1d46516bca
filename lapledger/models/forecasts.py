"""Forecasts of a driver's points and retirement (DNF) risk in an upcoming race.

To avoid target leakage, features use only earlier seasons and the driver's own earlier rounds.
Models are trained on the seasons before a cutoff and evaluated on the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapledger.analytics.conditions import with_engine_name
from lapledger.functions.numbers import coalesce_zero, safe_divide
from lapledger.functions.racing import is_retirement
from lapledger.models.artifacts import PARAMETER_PLACES, ModelRun
from lapledger.operators.measures import row_number, running_total
from lapledger.operators.ordered import scan, scan_sequence
from lapledger.plans.results import race_results
from lapledger.plans.views import DRIVER_SEASON
from lapledger.runtime.scratch import materialize
from lapledger.sources.tables import TableProvider

FIRST_FORECAST_SEASON = 2025

# Weight of the historical prior, expressed as a number of current-season races.
_PRIOR_WEIGHT_IN_RACES = 4
# Smoothing priors: the mean assumed without any history, and its weight as a pseudo-count.
_USUAL_POINTS, _POINTS_EVIDENCE = 5.0, 5
_USUAL_DNF_RATE, _DNF_EVIDENCE = 0.1, 50
_MIN_PROBABILITY = 1e-4
_L2_PENALTY = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """A fitted intercept and per-feature weights, scored as a native column expression."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, estimator, train_df: DataFrame, features: Sequence[str]
    ) -> LinearModel:
        """Fit an MLlib linear estimator to the ``label`` column."""
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        fitted = estimator.fit(assembler.transform(train_df))
        weights = fitted.coefficients.toArray().round(PARAMETER_PLACES).tolist()
        return cls(
            round(fitted.intercept, PARAMETER_PLACES), dict(zip(features, weights))
        )

    def score(self) -> Column:
        terms = (F.col(feature) * weight for feature, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))


def _save_and_reload(model: LinearModel, run: ModelRun) -> LinearModel:
    run.save("model", asdict(model))
    return LinearModel(**run.load("model"))


def with_historical_means(
    df: DataFrame,
    entities: Sequence[str],
    prior_mean: float,
    prior_weight: int,
    lookback_seasons: int | None = None,
) -> DataFrame:
    """Add ``past_<entity>``: the mean ``label`` over its previous ``lookback_seasons`` (default all).

    The mean is smoothed towards ``prior_mean`` with a pseudo-count of ``prior_weight``. Rows are
    pre-aggregated by entity and season, so the window holds one row per season even for a hot key.
    """
    enriched = df
    for entity in entities:
        frame_start = (
            -lookback_seasons if lookback_seasons else Window.unboundedPreceding
        )
        window = (
            Window.partitionBy(entity)
            .orderBy("season_year")
            .rowsBetween(frame_start, -1)
        )
        total, count = (
            coalesce_zero(F.sum(column).over(window)) for column in ("total", "count")
        )
        means = (
            df.groupBy(entity, "season_year")
            .agg(F.sum("label").alias("total"), F.count("*").alias("count"))
            .select(
                entity,
                "season_year",
                (total + prior_mean * prior_weight) / (count + prior_weight),
            )
            .toDF(entity, "season_year", f"past_{entity}")
        )
        enriched = enriched.join(means, [entity, "season_year"], "left")
    return enriched.fillna(prior_mean, [f"past_{entity}" for entity in entities])


def predict_race_points(
    tables: TableProvider, run: ModelRun, first_season: int = FIRST_FORECAST_SEASON
) -> DataFrame:
    """Forecast the points of every race result from ``first_season`` on.

    A linear model combines the driver's season-to-date points with the driver's and constructor's
    previous-season means, whose weight decays as the season progresses.
    """
    label = F.col("points_scored").alias("label")
    columns = ["session_id", *DRIVER_SEASON, "round_number", "constructor_id", label]
    races = materialize(race_results(tables).select(columns))
    history = scan_sequence(
        with_historical_means(
            races, ["constructor_id", "driver_id"], _USUAL_POINTS, _POINTS_EVIDENCE, 1
        ),
        DRIVER_SEASON,
        "round_number",
        race_number=row_number(),
        points_with_this=running_total("label", "decimal(15,2)"),
    )
    total_weight = F.col("race_number") - 1 + _PRIOR_WEIGHT_IN_RACES
    features = {
        "season_form": safe_divide(
            F.col("points_with_this") - F.col("label"), total_weight
        ),
        "driver_past": F.col("past_driver_id") / total_weight,
        "constructor_past": F.col("past_constructor_id") / total_weight,
        "uncertainty": 1 / total_weight,
    }
    examples = materialize(
        history.withColumns(features).select(
            "session_id", *DRIVER_SEASON, "label", *features
        )
    )
    train_df = examples.where(F.col("season_year") < first_season)
    baseline = train_df.agg(F.avg("label").cast("double")).first()[0]
    if baseline is None:
        baseline = _USUAL_POINTS
        model = LinearModel(_USUAL_POINTS, {})
    else:
        estimator = LinearRegression(solver="normal", regParam=_L2_PENALTY)
        model = LinearModel.fit(estimator, train_df, features)

    predictions = examples.where(F.col("season_year") >= first_season).select(
        "session_id",
        "driver_id",
        F.col("label").alias("actual_points"),
        F.greatest(_save_and_reload(model, run).score(), F.lit(0.0)).alias(
            "predicted_points"
        ),
    )
    actual = F.col("actual_points").cast("double")
    metrics = predictions.agg(
        F.count("*").alias("rows"),
        F.sqrt(F.avg((actual - F.col("predicted_points")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((actual - baseline) ** 2)).alias("baseline_rmse"),
    )
    run.report("race points", metrics.first().asDict())
    return predictions


def predict_dnf_risk(
    tables: TableProvider, run: ModelRun, first_season: int = FIRST_FORECAST_SEASON
) -> DataFrame:
    """Estimate the DNF probability for every race result from ``first_season`` on.

    Uses logistic regression on the historical DNF rates of driver, constructor, engine and circuit.
    """
    entities = ["circuit_id", "engine_name", "constructor_id", "driver_id"]
    results = race_results(tables).where(is_retirement().isNotNull())
    starts = materialize(
        with_engine_name(results, tables["constructor_seasons"]).select(
            "session_id",
            "season_year",
            *entities,
            is_retirement().cast("int").alias("label"),
        )
    )
    rates = with_historical_means(starts, entities, _USUAL_DNF_RATE, _DNF_EVIDENCE)
    features = {f"{name}_odds": _log_odds(F.col(f"past_{name}")) for name in entities}
    examples = materialize(
        rates.withColumns(features).select(
            "session_id", *DRIVER_SEASON, "label", *features
        )
    )
    train_df = examples.where(F.col("season_year") < first_season)
    base_rate = (coalesce_zero(F.sum("label")) + _USUAL_DNF_RATE) / (F.count("*") + 1)
    label_varies = F.min("label") < F.max("label")
    has_both_classes, base_log_odds = train_df.agg(
        label_varies, _log_odds(base_rate)
    ).first()
    if has_both_classes:
        model = LinearModel.fit(
            LogisticRegression(regParam=_L2_PENALTY, tol=1e-4), train_df, features
        )
    else:
        model = LinearModel(base_log_odds, {})

    probability = 1 / (1 + F.exp(-_save_and_reload(model, run).score()))
    predictions = examples.where(F.col("season_year") >= first_season).select(
        "session_id",
        "driver_id",
        (F.col("label") == 1).alias("is_dnf"),
        (_MIN_PROBABILITY + probability * (1 - 2 * _MIN_PROBABILITY)).alias(
            "dnf_probability"
        ),
    )
    run.report(
        "retirement risk", compute_auc_metrics(predictions, "is_dnf", "dnf_probability")
    )
    return predictions


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def compute_auc_metrics(df: DataFrame, label_column: str, score_column: str) -> dict:
    """Return the number of ``rows`` and the exact ``area_under_roc``, counting ties as half."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    counts_by_score = df.groupBy(score_column).agg(
        F.count_if(label_column).alias("positives"),
        F.count_if(~F.col(label_column)).alias("negatives"),
    )
    cumulative = scan(
        counts_by_score, [], [score_column], negatives_so_far=running_total(negatives)
    )
    concordant_pairs = F.sum(positives * (F.col("negatives_so_far") - negatives / 2))
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    metrics = cumulative.agg(
        coalesce_zero(F.sum(positives + negatives)).alias("rows"),
        safe_divide(concordant_pairs, total_pairs).alias("area_under_roc"),
    )
    return metrics.first().asDict()
