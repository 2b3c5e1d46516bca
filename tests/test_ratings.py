"""Test the three rating models against brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapledger.models.dominance import driver_dominance_scores
from lapledger.models.effects import driver_car_effects
from lapledger.models.elo import driver_elo_ratings, compute_rating_gains
from lapledger.plans.results import race_results
from lapledger.runtime.scratch import materialize
from lapledger.sources.tables import SourceFolder
from tests.support import assert_rows


@pytest.fixture(params=["small", "awkward", "awkward, across tasks"])
def results(request, spark):
    dataset_name, _, across_tasks = request.param.partition(", ")
    results_df = race_results(
        SourceFolder(spark, request.getfixturevalue(f"{dataset_name}_dir"))
    )
    if across_tasks:
        request.getfixturevalue("tiny_tasks")
    return results_df


def group_by_race(rows) -> list[list]:
    races = defaultdict(list)
    for row in rows:
        races[row.session_id].append(row)
    return list(races.values())


def collect_finishers(results_df) -> list:
    return results_df.where(
        "outcome_status = 'finished' AND finish_position IS NOT NULL"
    ).collect()


def test_elo_ratings(results):
    races_by_month = defaultdict(list)
    for race in group_by_race(
        results.dropna(subset=["finish_position", "start_datetime"]).collect()
    ):
        if len(race) > 1:
            races_by_month[
                race[0].start_datetime.year, race[0].start_datetime.month
            ].append(race)

    ratings = defaultdict(lambda: 1500.0)
    peaks = defaultdict(lambda: 1500.0)
    race_counts = Counter()
    for month in sorted(races_by_month):
        prior_ratings = ratings.copy()
        for race in races_by_month[month]:
            race_counts.update(row.driver_id for row in race)
            for entry, opponent in permutations(race, 2):
                score = (
                    1 + np.sign(opponent.finish_position - entry.finish_position)
                ) / 2
                odds = 10 ** (
                    (prior_ratings[opponent.driver_id] - prior_ratings[entry.driver_id])
                    / 400
                )
                ratings[entry.driver_id] += (
                    32 / (len(race) - 1) * (score - 1 / (1 + odds))
                )
        peaks.update(
            {driver: max(peaks[driver], ratings[driver]) for driver in ratings}
        )

    expected = [
        (driver, race_counts[driver], ratings[driver], peaks[driver])
        for driver in race_counts
    ]
    assert_rows(driver_elo_ratings(results), expected)


def test_elo_handles_extreme_ratings_from_high_race_counts(spark, either_plan):
    num_races = 20_000
    results_df = spark.range(2 * num_races + 2).selectExpr(
        "id div 2 AS session_id",
        "id % 2 AS driver_id",
        "id % 2 AS finish_position",
        f"make_timestamp_ntz(2026, if(id < {2 * num_races}, 1, 2), 1, 0, 0, 0) AS start_datetime",
    )
    high = 1500.0 + 16 * num_races
    low = 1500.0 - 16 * num_races
    expected = [(0, num_races + 1, high, high), (1, num_races + 1, low, 1500.0)]
    assert_rows(driver_elo_ratings(results_df), expected)


def test_large_race_comparisons_are_distributed_across_tasks(spark):
    field_size = 2_000
    race_df = spark.range(field_size, numPartitions=1).selectExpr(
        "0 AS session_id",
        "id AS driver_id",
        f"{field_size} AS field",
        "1500D AS rating",
        "id AS beat",
        f"{field_size} - 1 - id AS lost_to",
    )
    gains_df = compute_rating_gains(materialize(race_df), field_size).withColumn(
        "task", F.spark_partition_id()
    )
    pairs_per_task = [
        row[1]
        for row in gains_df.groupBy("task").agg(F.sum(F.size("rivals"))).collect()
    ]
    assert (
        sum(pairs_per_task) == field_size**2 and max(pairs_per_task) < field_size**2 / 2
    )


def test_dominance_scores(results):
    rows = collect_finishers(results)
    driver_index = {
        driver: i for i, driver in enumerate({row.driver_id for row in rows})
    }
    loss_matrix = np.zeros((len(driver_index), len(driver_index)), dtype=int)
    for race in group_by_race(rows):
        for entry, opponent in permutations(race, 2):
            if opponent.finish_position < entry.finish_position:
                loss_matrix[
                    driver_index[entry.driver_id], driver_index[opponent.driver_id]
                ] += 1

    losses = loss_matrix.sum(axis=1, keepdims=True)
    transitions = np.where(
        losses > 0, loss_matrix / losses.clip(min=1), 1 / len(driver_index)
    )
    scores = np.linalg.solve(
        np.eye(len(driver_index)) - 0.85 * transitions.T,
        np.full(len(driver_index), 0.15),
    )
    expected = list(zip(driver_index, loss_matrix.sum(axis=0), losses.ravel(), scores))
    assert_rows(driver_dominance_scores(results), expected)


def test_driver_and_car_effects(results):
    rows = collect_finishers(results)
    entity_pairs = [
        [("driver", row.driver_id, None), ("car", row.constructor_id, row.season_year)]
        for row in rows
    ]
    counts = Counter(entity for pair in entity_pairs for entity in pair)
    design = np.array(
        [[entity in pair for entity in counts] for pair in entity_pairs], dtype=float
    )
    positions = np.array([row.finish_position for row in rows], dtype=float)

    normal_matrix = design.T @ design + 10 * np.eye(len(counts))
    fitted = positions.mean() + np.linalg.solve(
        normal_matrix, design.T @ (positions - positions.mean())
    )
    expected = [
        (*entity, count, finish)
        for (entity, count), finish in zip(counts.items(), fitted)
    ]
    assert_rows(driver_car_effects(results), expected)
