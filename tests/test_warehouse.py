"""Test the warehouse lifecycle: published tables and views, resumed loads and season partitioning."""

import pytest
from pyspark.sql import functions as F

from lapledger.plans import queries, sql
from lapledger.plans.extract import RAW_TABLE
from lapledger.plans.reports import filter_tables_by_seasons
from lapledger.plans.results import race_results
from lapledger.plans.warehouse import Warehouse
from lapledger.sources.store import Transaction
from lapledger.sources.tables import SourceFolder
from tests.support import LOOKUPS, assert_rows, feed_row, run_sql, write_tables


@pytest.fixture
def root(spark, tmp_path) -> str:
    """Create a warehouse with one 2025 result in its raw table and return its path."""
    tables = {"feed_lookups": LOOKUPS, RAW_TABLE: [feed_row(1, season_year=2025)]}
    source = SourceFolder(spark, write_tables(tmp_path / "source", **tables))
    Warehouse(spark, str(tmp_path / "warehouse")).import_tables(source)
    return str(tmp_path / "warehouse")


def append(warehouse: Warehouse, df) -> None:
    txn = warehouse.raw.begin()
    txn.append(RAW_TABLE, df)
    txn.commit()


def test_attach_triggers_no_spark_jobs_and_reflects_later_loads(spark, root, feed):
    reader = spark.newSession()
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "attaching")
    Warehouse(reader, root).attach()
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert sc.statusTracker().getJobIdsForGroup("attaching") == []
    assert reader.table("driver_recent_form").isEmpty()

    writer = Warehouse(spark, root)
    new_results = [("Bo", "Zephyr", 25.0), ("Cy", "Cobalt", 25.0), ("Di", "Aster", 1.0)]
    rows = (
        feed_row(
            ingest_seq, season_year=2025, first_name=name, team_name=team, points=points
        )
        for ingest_seq, (name, team, points) in enumerate(new_results, 2)
    )
    append(writer, feed(*rows))
    writer.load_raw_table()
    ranks_df = reader.sql(
        "SELECT constructor_name, sort_rank FROM constructor_consistency"
    )
    assert_rows(ranks_df, [("Cobalt", 1), ("Comet", 2), ("Zephyr", 3), ("Aster", 4)])
    assert [
        reader.table(view).count()
        for view in ("stage_session_results", "form_trajectory")
    ] == [4, 4]


def test_resumed_load_includes_newly_extracted_rows(spark, root, feed, monkeypatch):
    warehouse = Warehouse(spark, root)
    with monkeypatch.context() as patch:
        patch.setattr(Transaction, "commit", lambda txn: None)
        warehouse.load_raw_table(run_name="nightly")
    append(warehouse, feed(feed_row(2, points=18.0)))
    snapshot = warehouse.load_raw_table(run_name="nightly")
    assert_rows(snapshot["session_results"].select("points_scored"), [(25,), (18,)])


def test_season_filter_prunes_partitions_unless_race_weekends_changed(
    spark, root, feed
):
    warehouse = Warehouse(spark, root)
    append(warehouse, feed(feed_row(2, round_number=2, points=18.0)))
    season_tables = filter_tables_by_seasons(warehouse.load_raw_table(), (2025, 2025))
    assert_rows(season_tables["session_results"].select("points_scored"), [(25,)])
    plan = (
        season_tables["session_results"]._jdf.queryExecution().executedPlan().toString()
    )
    assert "PartitionFilters: [isnotnull(filed_under" in plan

    updated_df = warehouse.oltp["race_weekends"].withColumn(
        "season_year", F.lit(2025).cast("smallint")
    )
    warehouse.oltp.write("race_weekends", updated_df)
    assert (
        race_results(
            filter_tables_by_seasons(warehouse.oltp.snapshot(), (2025, 2025))
        ).count()
        == 2
    )


def test_second_session_sees_each_layer_update_after_its_load_or_rebuild(
    spark, small_dir
):
    rows = queries.publish_live_warehouse(spark, small_dir).collect()
    counts = {row.object_name: tuple(row[3:]) for row in rows}
    assert len(counts) == 22
    for row in rows:
        initial_count, loaded_count, rebuilt_count = counts[row.object_name]
        assert loaded_count == (
            initial_count if row[1:3] == ("olap", "table") else rebuilt_count
        )
    for expected in run_sql(small_dir, sql.LOAD_COUNTS).to_pylist():
        assert counts[expected["table_name"]][:2] == (
            expected["rows_before"],
            expected["rows_after"],
        )
    staged_count, value_count = (
        len(run_sql(small_dir, query))
        for query in (sql.STAGED_RESULTS, sql.DRIVER_VALUE_AFTER_LOAD)
    )
    assert (
        counts["stage_session_results"] == (0, staged_count, staged_count)
        and counts["driver_value"][1] == value_count
    )
    for report in ("price_vs_points", "constructor_consistency", "form_trajectory"):
        assert counts[report][0] == len(
            run_sql(small_dir, getattr(sql, report.upper()))
        )
    assert counts["fact_session_result"][2] > counts["fact_session_result"][1]
