"""Test lineup optimization against brute-force search and transfer plans against game rules."""

import math
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from lapledger.fantasy import queries, sql
from lapledger.fantasy.odds import compute_closing_probabilities
from lapledger.fantasy.transfers import GameRules, season_transfer_plan
from tests.support import assert_rows, run_sql


def group_by_key(rows: list[dict], *key_columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in key_columns)].append(row)
    return groups


def brute_force_best_lineup(
    pool: list[dict], value_column: str, cost_column: str, size: int, budget
) -> list[dict]:
    pool = sorted(pool, key=lambda row: row["driver_id"])
    lineups = np.array(list(combinations(range(len(pool)), size)), dtype=int).reshape(
        -1, size
    )
    values, costs = (
        np.array([int(row[column] * 100) for row in pool])[lineups].sum(axis=1)
        for column in (value_column, cost_column)
    )
    ranking = np.lexsort((costs, -values))
    within_budget = ranking[costs[ranking] <= int(budget * 100)]
    return (
        [pool[index] for index in lineups[within_budget[0]]]
        if len(within_budget)
        else []
    )


def sum_columns(lineup: list[dict], *columns: str) -> list:
    return [sum(row[column] for row in lineup) for column in columns]


@pytest.mark.parametrize(("size", "budget"), [(5, Decimal(60)), (3, Decimal("17.95"))])
def test_best_lineup_per_season_matches_brute_force(spark, data_dir, size, budget):
    expected = []
    drivers = run_sql(data_dir, sql.PRICED_DRIVERS).to_pylist()
    for (season,), pool in group_by_key(drivers, "season_year").items():
        if best_lineup := brute_force_best_lineup(
            pool, "total_points", "current_price", size, budget
        ):
            driver_ids = [row["driver_id"] for row in best_lineup]
            totals = sum_columns(best_lineup, "total_points", "current_price")
            expected.append((season, len(pool), *totals, driver_ids))
    assert expected
    assert_rows(queries.best_lineup_per_season(spark, data_dir, size, budget), expected)


def test_lineup_backtest_matches_brute_force_for_every_race(spark, data_dir):
    expected = []
    candidates = run_sql(data_dir, sql.BACKTEST_CANDIDATES).to_pylist()
    for race_key, pool in group_by_key(
        candidates, "season_year", "round_number"
    ).items():
        if best_lineup := brute_force_best_lineup(pool, "form", "price", 5, 60):
            driver_ids = [row["driver_id"] for row in best_lineup]
            totals = sum_columns(best_lineup, "form", "price", "points_scored")
            expected.append((*race_key, len(pool), driver_ids, *totals))
    assert expected
    assert_rows(queries.lineup_backtest(spark, data_dir), expected)


def test_similar_drivers_are_cheaper_approximate_nearest_neighbors(spark, data_dir):
    def build_features(row: dict) -> list[float]:
        counts = (
            float(row["total_points"]) / 25,
            row["wins"],
            row["podiums"],
            row["dnfs"],
        )
        return [count / row["races_run"] for count in counts]

    similar_df = queries.similar_cheaper_drivers(spark, data_dir).orderBy("match_rank")
    matches_by_driver = group_by_key(similar_df.collect(), "season_year", "driver_id")
    drivers = run_sql(data_dir, sql.PRICED_DRIVERS).to_pylist()
    for (season,), pool in group_by_key(drivers, "season_year").items():
        for driver in pool:
            cheaper_drivers = {
                candidate["driver_id"]: (
                    math.dist(build_features(driver), build_features(candidate)),
                    saving,
                )
                for candidate in pool
                if (saving := driver["current_price"] - candidate["current_price"]) > 0
            }
            matches = matches_by_driver[season, driver["driver_id"]]
            assert len({row.similar_driver_id for row in matches}) == min(
                3, len(cheaper_drivers)
            )
            for rank, (row, (kth_distance, _)) in enumerate(
                zip(matches, sorted(cheaper_drivers.values())), 1
            ):
                distance, saving = cheaper_drivers[row.similar_driver_id]
                assert (row.match_rank, row.saving) == (rank, saving)
                assert (
                    row.distance == pytest.approx(distance)
                    and distance <= kth_distance + 0.01
                )


def test_transfer_plan_satisfies_game_rules(spark, data_dir):
    rules = GameRules(budget=Decimal(80))
    plan = (
        queries.season_transfer_plan(spark, data_dir, rules)
        .orderBy("month_start")
        .collect()
    )
    assert {row.move for row in plan} == {"bought", "kept", "sold"}
    for season_rows in group_by_key(plan, "season_year").values():
        balance, holdings = rules.budget, set()
        for month_rows in group_by_key(season_rows, "month_start").values():
            bought, kept, sold = (
                {
                    (row.asset_kind, row.asset_id): row.price
                    for row in month_rows
                    if row.move == move
                }
                for move in ("bought", "kept", "sold")
            )
            assert set(kept | sold) == holdings and len(sold) <= rules.transfers
            holdings = set(kept | bought)
            assert (
                sorted(kind for kind, _ in holdings)
                == ["constructor"] * 2 + ["driver"] * 5
            )
            balance += sum(sold.values()) - sum(bought.values())
            assert balance == month_rows[0].bank >= 0


def test_price_increase_funds_driver_upgrade(spark):
    march, april = date(2026, 3, 1), date(2026, 4, 1)
    market_rows = [
        (march, "driver", 1, 6, 5),
        (march, "driver", 2, 9, 20),
        (march, "driver", 3, 2, 3),
        (march, "constructor", 1, 4, 9),
        (march, "constructor", 2, 8, 10),
        (april, "driver", 1, 9, 5),
        (april, "driver", 2, 9, 20),
    ]
    market_df = spark.createDataFrame(
        market_rows,
        "month_start date, asset_kind string, asset_id long, price int, expected_points int",
    ).selectExpr("*", "2026S AS season_year", "0 AS actual_points")
    plan_df = season_transfer_plan(market_df, GameRules(1, 1, Decimal(10), 1))
    assert_rows(
        plan_df.select("month_start", "asset_kind", "asset_id", "move", "bank"),
        [
            (march, "driver", 1, "bought", 0),
            (march, "constructor", 1, "bought", 0),
            (april, "driver", 1, "sold", 0),
            (april, "driver", 2, "bought", 0),
            (april, "constructor", 1, "kept", 0),
        ],
    )


def test_closing_probabilities_use_latest_valid_quote_before_start(spark):
    results_df = spark.range(1, 4).selectExpr(
        "7L AS session_id",
        "id AS driver_id",
        "2026 AS season_year",
        "TIMESTAMP_NTZ '2026-03-01 12:00:00' AS start_datetime",
        "id AS finish_position",
        "0 AS points_scored",
    )
    prices = [
        (1, 9, 0.5),
        (1, 10, 0.9),
        (1, 11, 1.5),
        (1, 12, 0.99),
        (2, 8, 0.3),
        (3, 8, None),
    ]
    quotes_df = spark.createDataFrame(
        [
            (7, driver_id, datetime(2026, 3, 1, hour), price)
            for driver_id, hour, price in prices
        ],
        "session_id long, driver_id long, quoted_at timestamp_ntz, win_price double",
    )
    probabilities_df = compute_closing_probabilities(results_df, quotes_df).select(
        "driver_id", "chance"
    )
    assert_rows(probabilities_df, [(1, 0.75), (2, 0.25)])
