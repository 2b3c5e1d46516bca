"""End-to-end CLI tests, from ingesting landed files to querying a new warehouse."""

from datetime import datetime

import pytest

from lapledger.cli import main
from lapledger.plans.warehouse import Warehouse
from lapledger.sources.landing import SESSION_METADATA_COLUMNS, land_results
from tests.support import LOOKUPS, assert_rows, feed_row, create_df

SCHEDULE = [
    {
        "season_year": 2026,
        "round_number": 1,
        "event_name": "Night Prize",
        "is_testing": False,
    }
]


@pytest.fixture
def root(spark, tmp_path) -> str:
    """Create a warehouse seeded with only a schedule and lookups, and return its path."""
    for table, rows in {"event_schedule": SCHEDULE, "feed_lookups": LOOKUPS}.items():
        create_df(spark, table, rows).write.parquet(
            f"{tmp_path}/hand-kept/{table}.parquet"
        )
    main(["import", f"{tmp_path}/warehouse", f"{tmp_path}/hand-kept"])
    return f"{tmp_path}/warehouse"


def test_end_to_end_from_landed_files_to_sql(spark, root, feed, tmp_path):
    initial_df = feed(feed_row(1), feed_row(2, first_name="Bo", points=18.0))
    land_results(
        initial_df.drop(*SESSION_METADATA_COLUMNS), f"{tmp_path}/landing", "json"
    )
    land_results(feed(feed_row(3, points=1.0)), f"{tmp_path}/penalty")
    statement = """
        SELECT full_name, nationality, total_points
        FROM driver_value JOIN dim_driver ON driver_id = driver_id_natural
    """

    main(["extract", root, f"{tmp_path}/landing", "2026"])
    main(["extract", root, f"{tmp_path}/penalty", "2026", "--round", "1"])
    main(["refresh", root, "--report-seasons", "2026", "2026"])
    main(["correct", root])
    main(["--output", f"{tmp_path}/answer", "sql", root, statement])

    expected = [("Ana Velo", "Galbrenia", 1), ("Bo Velo", "Galbrenia", 18)]
    assert_rows(spark.read.parquet(f"{tmp_path}/answer"), expected)
    reports = Warehouse(spark, root).reports
    assert_rows(reports["constructor_consistency"].select("median"), [(43,)])
    assert_rows(
        reports["form_trajectory"].select("avg_rolling_points"), [(25.0,), (18.0,)]
    )
    assert reports["price_vs_points"].isEmpty()


def test_incremental_load_and_compaction(spark, root, feed, tmp_path, capsys):
    warehouse = Warehouse(spark, root)
    land_results(
        feed(feed_row(1), feed_row(2, round_number=2, points=9.0)),
        f"{tmp_path}/landing",
    )
    main(["extract", root, f"{tmp_path}/landing", "2026", "--round", "1"])
    main(["load", root])
    # Delete the first result manually so that it would reappear if its extract were reprocessed.
    warehouse.oltp.write("session_results", warehouse.oltp["session_results"].limit(0))

    main(["extract", root, f"{tmp_path}/landing", "2026", "--round", "2"])
    main(["load", root, "--only-new"])
    feed(feed_row(3, round_number=3, points=4.0)).write.parquet(f"{tmp_path}/arrivals")
    main(["follow", root, f"{tmp_path}/arrivals", f"{tmp_path}/checkpoint"])
    main(["tidy", root, "--folders", "2"])

    assert_rows(warehouse.oltp["session_results"].select("points_scored"), [(9,), (4,)])
    assert len(warehouse.oltp["session_results"].inputFiles()) == 1
    assert_rows(
        warehouse.raw["raw_session_results"].select("ingest_seq"), [(1,), (2,), (3,)]
    )
    assert "session_results" in capsys.readouterr().out


def test_new_warehouse_has_default_lookups_and_supports_queries(spark, feed, tmp_path):
    def make_race_row(round_number: int, event_name: str) -> dict:
        overrides = {
            "round_number": round_number,
            "session_start": datetime(2026, round_number, 1),
        }
        return feed_row(
            round_number, event_name=event_name, country_code="NED", **overrides
        )

    root = f"{tmp_path}/warehouse"
    landing_dir = f"{tmp_path}/landing"
    land_results(
        feed(
            make_race_row(1, "Bahrain Grand Prix"),
            make_race_row(2, "São Paulo Grand Prix"),
        ),
        landing_dir,
    )
    main(["import", root, f"{tmp_path}/nothing-yet"])
    for round_number in ("1", "2"):
        main(["extract", root, landing_dir, "2026", "--round", round_number])
        main(["refresh", root, "--only-new", "--incremental"])
    main(["--output", f"{tmp_path}/answer", "query", "driver_standings", root])

    star_schema = Warehouse(spark, root).olap
    circuits_df = star_schema["dim_circuit"].select("city", "country")
    assert_rows(circuits_df, [("Sakhir", "BH"), ("São Paulo", "Brazil")])
    assert_rows(star_schema["dim_driver"].select("nationality"), [("Netherlands",)])
    assert_rows(
        star_schema["fact_session_result"].select("date_key"),
        [(20260101,), (20260201,)],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/answer").select("total_points", "wins"),
        [(50, 2)],
    )


def test_queries_can_be_listed_and_run_by_name(spark, small_dir, capsys):
    main(["list"])
    assert "price_points_trend" in capsys.readouterr().out
    main(["query", "price_points_trend", small_dir])
    assert "r_squared" in capsys.readouterr().out
