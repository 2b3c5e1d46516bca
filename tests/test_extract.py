"""Landed files on their way into the raw table."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lapledger.plans.extract import (
    DELIVERY_PROBLEMS,
    RAW_TABLE,
    append_raw,
    extract_round,
    extract_seasons,
)
from lapledger.sources.landing import (
    SESSION_METADATA_COLUMNS,
    land_results,
    read_landed,
)
from lapledger.sources.tables import SourceFolder
from tests.support import assert_rows, feed_row, write_tables

NOON = datetime(2026, 3, 1, 12)
EVENING = datetime(2026, 3, 1, 18)


@pytest.fixture
def source(spark, tmp_path) -> SourceFolder:
    def listed(round_number, event_name, planned_sessions, is_testing=False):
        return {"season_year": 2026, **locals()}

    schedule = [
        listed(1, "Night Prize", [("R", EVENING), ("Q", None)]),
        listed(1, "Harbour Prize", [("R", NOON), None]),
        listed(2, "Winter Test", [("R", NOON)], is_testing=True),
    ]
    raw = [
        feed_row(1),
        feed_row(1),
        feed_row(2, session_type_code="S"),
        feed_row(3, session_type_code="r"),
        feed_row(4, round_number=2),
        feed_row(5, season_year=2025),
    ]
    folder = write_tables(
        tmp_path / "source", event_schedule=schedule, raw_session_results=raw
    )
    return SourceFolder(spark, folder)


def test_seasons_are_stamped_logged_and_appended(spark, source, store, tmp_path):
    landing = tmp_path / "landing"
    land_results(source[RAW_TABLE].drop(*SESSION_METADATA_COLUMNS), str(landing))
    # The first file was deliberately corrupted for this test.
    for code, name, text in [
        ("Q", "a.parquet", "not a Parquet file"),
        ("SS", "b.csv", "Position"),
    ]:
        folder = landing / f"season_year=2026/round_number=1/session_type_code={code}"
        folder.mkdir(parents=True)
        (folder / name).write_text(text)
    landed = read_landed(spark, str(landing))

    log = extract_seasons(store, landed, source["event_schedule"], [2026])
    stamped = [
        (1, "Harbour Prize", NOON),
        (1, "Harbour Prize", NOON),
        (2, "Harbour Prize", None),
    ]
    assert_rows(
        store[RAW_TABLE].select("ingest_seq", *SESSION_METADATA_COLUMNS), stamped
    )
    outcomes = [
        ("Q", "unreadable", 0),
        ("SS", "empty", 0),
        ("S", "loaded", 1),
        ("R", "loaded", 2),
    ]
    absent = [(f"FP{number}", "absent", 0) for number in (1, 2, 3)]
    assert_rows(
        log.select("session_type_code", "outcome", "rows_loaded"), outcomes + absent
    )
    assert_rows(
        log.where("error LIKE '%Parquet%'").select("session_type_code"), [("Q",)]
    )

    extract_seasons(store, landed, source["event_schedule"], [2026])
    assert_rows(
        store[RAW_TABLE].select("ingest_seq", *SESSION_METADATA_COLUMNS), stamped * 2
    )


def test_a_missing_landing_folder_loads_nothing(spark, source, store, tmp_path):
    landed = read_landed(spark, str(tmp_path / "nothing-yet"))
    log = extract_seasons(store, landed, source["event_schedule"], [2026])
    planned = log.where("is_planned").select(
        "session_type_code", "outcome", "rows_loaded"
    )
    assert_rows(planned, [("Q", "absent", 0), ("R", "absent", 0)])
    assert store[RAW_TABLE].isEmpty()


def test_a_single_round_needs_no_schedule_and_opens_only_its_files(
    spark, source, store, tmp_path
):
    landing = str(tmp_path / "landing")
    land_results(source[RAW_TABLE], landing)
    landed = read_landed(spark, landing, [2026], 2)
    assert_rows(landed.rows.select("ingest_seq"), [(4,)])
    extract_round(store, landed, [2026], 2)
    log = extract_round(store, read_landed(spark, landing), [2026], 99)
    assert_rows(log.select("outcome"), [("absent",)] * 7)
    assert_rows(store[RAW_TABLE].select("ingest_seq"), [(4,)])


def test_drifting_exports_lose_no_row_and_are_numbered_and_reported(
    spark, store, tmp_path
):
    # Made-up exports with a numeric car number, a bad cell, a broken line and an extra column.
    folder = tmp_path / "landing/season_year=2026/round_number=1/session_type_code=R"
    folder.mkdir(parents=True)
    pq.write_table(
        pa.table({"DriverNumber": [44, 1], "Time": [8e10, None]}), folder / "a.parquet"
    )
    (folder / "b.csv").write_text(
        "Tyre,LAPS,driver_number\nsoft,n/a,007\nbroken\nhard,57,\n"
    )
    (folder / "c.json").write_text('{"driver_number": 3, "laps": "12"}\n')

    for _ in range(2):
        append_raw(store, read_landed(spark, str(tmp_path / "landing")))
    cells = [
        ("44", 8 * 10**10, None),
        ("1", None, None),
        ("007", None, None),
        ("", None, 57.0),
    ]
    expected = [
        (seq, *row) for seq, row in enumerate([*cells, ("3", None, 12.0)] * 2, 1)
    ]
    assert_rows(
        store[RAW_TABLE].select("ingest_seq", "driver_number", "race_time", "laps"),
        expected,
    )
    problems = {
        (row.file[-4:], row.problem, row.detail)
        for row in store[DELIVERY_PROBLEMS].collect()
    }
    assert ("json", "absent_column", "points") in problems
    assert {problem for problem in problems if problem[1] != "absent_column"} == {
        (".csv", "extra_column", "Tyre"),
        (".csv", "unreadable_cell", "laps"),
        (".csv", "unreadable_line", "broken"),
    }
