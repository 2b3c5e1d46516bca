"""Test star schema refreshes, and check the views against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lapledger.plans import reports, sql, star, views
from lapledger.sources.schemas import SCHEMAS
from lapledger.sources.tables import SourceFolder
from tests.support import assert_matches_sql, assert_rows, to_row_multiset, write_tables

# Driver, season, round, session type, start, finish, outcome and points.
SEASON = [
    (1, 2024, 1, 3, 2, 1, "finished", 25),
    (1, 2024, 2, 2, 1, 1, "finished", 8),
    (1, 2024, 2, 3, 1, 2, "finished", 18),
    (1, 2024, 3, 3, 4, None, "dnf", 0),
    (1, 2024, 5, 3, 6, 3, "finished", 15),
    (1, 2024, 6, 3, 5, 5, "finished", 10),
    (1, 2024, 7, 3, 3, 4, "finished", 12),
    (1, 2025, 1, 3, 1, 1, "finished", 25),
    (2, 2024, 1, 3, 5, 3, "finished", 15),
    (2, 2024, 2, 3, 7, 20, "dsq", 0),
    (2, 2024, 3, 3, 8, 19, "dnf", 0),
    (2, 2024, 4, 3, None, None, "dns", 0),
]


@pytest.fixture(scope="module")
def season(spark, tmp_path_factory) -> SourceFolder:
    tables = {
        "drivers": {(1, "Ana", "Velo"), (2, "Bo", None)},
        "constructors": {(1, "Comet", "Comet")},
        "driver_price_changes": {(1, Decimal(4)), (2, Decimal(4))},
        "race_weekends": set(),
        "race_sessions": set(),
        "session_results": set(),
    }
    for (
        driver_id,
        year,
        round_number,
        session_type,
        start,
        finish,
        outcome,
        points,
    ) in SEASON:
        weekend_id = 100 * year + round_number
        session_id = 10 * weekend_id + session_type
        tables["race_weekends"].add(
            (weekend_id, f"{year} Harbour Prize", year, round_number)
        )
        tables["race_sessions"].add((session_id, weekend_id, session_type))
        result = (session_id, driver_id, 1, start, finish, outcome, 50, Decimal(points))
        tables["session_results"].add(result)
    records = {
        name: [dict(zip(SCHEMAS[name], row)) for row in rows]
        for name, rows in tables.items()
    }
    return SourceFolder(
        spark, write_tables(tmp_path_factory.mktemp("season"), **records)
    )


def collect_as_strings(df) -> list[str]:
    return sorted(" ".join(map(str, row)) for row in df.collect())


def test_driver_value_matches_expected_rows(season):
    assert collect_as_strings(views.driver_value(season)) == [
        "1 Ana Velo 2024 6 80.00 13.33 1 3 1 -0.40 4.00 20.00 Fair value",
        "1 Ana Velo 2025 1 25.00 25.00 1 1 0 0.00 4.00 6.25 Overvalued",
        "2 None 2024 4 15.00 3.75 0 1 1 7.33 4.00 3.75 Overvalued",
    ]


def test_recent_form_matches_expected_rows(season):
    form_df = views.driver_recent_form(season).where("driver_id = 1")
    assert collect_as_strings(
        form_df.select("season_year", "round_number", *form_df.columns[-2:])
    ) == [
        "2024 1 25.00 25.00",
        "2024 2 43.00 21.50",
        "2024 3 43.00 14.33",
        "2024 5 58.00 14.50",
        "2024 6 68.00 13.60",
        "2024 7 80.00 11.00",
        "2025 1 25.00 25.00",
    ]


def test_constructor_performance_matches_expected_rows(season):
    races_df = views.constructor_performance(season).where(
        "season_year = 2024 AND round_number < 5"
    )
    expected = [(1, 40, 1, 0), (2, 18, 2, 0), (3, 0, 19, 2), (4, 0, None, 0)]
    assert_rows(races_df.select("round_number", *races_df.columns[-3:]), expected)


def test_reports_apply_driver_and_season_filters(season):
    all_seasons_df = reports.form_trajectory(season, ["Ana Velo"]).where(
        "round_number = 1"
    )
    assert_rows(all_seasons_df, [("Ana Velo", 1, 2, 25.0)])
    recent_df = reports.form_trajectory(season, ["Ana Velo"], (2025, 2026))
    assert_rows(recent_df, [("Ana Velo", 1, 1, 25.0)])
    assert reports.form_trajectory(season, []).isEmpty()

    constant_price_df = reports.price_vs_points(
        views.driver_value(season), (2024, 2025)
    )
    assert_rows(constant_price_df.select("fitted_points"), [(None,)] * 3)


def test_dim_date_matches_sql_and_covers_date_range(spark, empty_dir):
    assert_matches_sql(star.dim_date(spark), empty_dir, sql.DIM_DATE)
    assert star.dim_date(spark, date(2027, 1, 1), date(2027, 12, 31)).count() == 365


def test_fact_refresh_rewrites_only_changed_seasons(spark, store, awkward_dir):
    tables = SourceFolder(spark, awkward_dir).layer("oltp")
    original_df = star.build_star(store, tables, [star.FACT])[star.FACT]
    session_id = (
        original_df.where("season_year = 2025 AND date_key > 20250101")
        .first()
        .session_key
    )
    is_other_session = F.col("session_id") != session_id
    tables["session_results"] = (
        tables["session_results"]
        .where(is_other_session | (F.col("driver_id") != 1))
        .withColumn(
            "outcome_status",
            F.when(is_other_session, F.col("outcome_status")).otherwise("dsq"),
        )
    )

    assert star.refresh_fact(store, tables) == [2025]
    snapshot = store.snapshot()
    assert to_row_multiset(star.read_model(snapshot, star.FACT)) == to_row_multiset(
        star.fact_session_result(tables)
    )
    replaced_files = set(original_df.inputFiles()) - set(
        snapshot[star.FACT].inputFiles()
    )
    assert all("season_year=2025" in path for path in replaced_files)

    assert star.refresh_fact(store, tables) == []
    assert store.snapshot().version == snapshot.version


def test_fact_refresh_detects_late_undated_and_moved_sessions(
    spark, store, awkward_dir
):
    tables = SourceFolder(spark, awkward_dir).layer("oltp")
    wrong_season = F.expr("if(race_weekend_id % 5 = 0, 1999S, season_year)")
    stale_tables = {
        "race_sessions": tables["race_sessions"].where("year(start_datetime) > 2023"),
        "race_weekends": tables["race_weekends"].withColumn(
            "season_year", wrong_season
        ),
    }
    star.build_star(store, tables | stale_tables, [star.FACT])
    assert {1999, 2023} <= set(star.refresh_fact(store, tables))
    refreshed_df = star.read_model(store.snapshot(), star.FACT)
    assert to_row_multiset(refreshed_df) == to_row_multiset(
        star.fact_session_result(tables)
    )
