"""Tests that the normalized load is idempotent, atomic and never silently drops rows."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lapledger.plans import queries, sql
from lapledger.plans.archive import ARCHIVE_TABLE, load_with_archive
from lapledger.plans.backfill import REGISTRY_TABLE, backfill_drivers
from lapledger.plans.compaction import deduplicate_raw
from lapledger.plans.duplicates import (
    MERGE_MAP_TABLE,
    PRICES_TABLE,
    merge_duplicate_drivers,
    merge_summary,
)
from lapledger.plans.extract import RAW_TABLE
from lapledger.plans.load import NORMALIZED_TABLES, LOAD_STEPS, load, write_load
from lapledger.plans.quarantine import QUARANTINE_TABLE
from lapledger.plans.results import with_natural_keys
from lapledger.quality.coverage import round_coverage
from lapledger.quality.integrity import foreign_key_audit
from lapledger.quality.tracing import load_audit
from lapledger.sources.schemas import LAYERS, SCHEMAS
from lapledger.sources.tables import SourceFolder
from tests.support import (
    LOOKUPS,
    assert_matches_sql,
    assert_rows,
    feed_row,
    create_df,
    run_sql,
    to_row_multiset,
    write_tables,
)


@pytest.fixture
def lookups(spark):
    return create_df(spark, "feed_lookups", LOOKUPS)


def select_stored_results(snapshot):
    results_df = with_natural_keys(snapshot["session_results"], snapshot)
    return results_df.select(
        "round_number", "first_name", "constructor_name", "points_scored"
    )


def test_initial_load_builds_all_tables_and_records_rejection_reasons(
    store, feed, lookups
):
    raw_df = feed(
        feed_row(
            1, session_type_code="FP1", session_start=datetime(2026, 3, 6, 23, 30)
        ),
        feed_row(2, session_type_code="Q", team_name="Comet Works"),
        feed_row(
            3, session_start=datetime(2026, 3, 8), country_code="???", points=None
        ),
        feed_row(4, points=18.0),
        feed_row(5, first_name="nan"),
        feed_row(6, first_name="Bo", country_code="???"),
        feed_row(
            7,
            first_name="Cy",
            country_code="MOR",
            round_number=2,
            event_name="Mystery Run",
        ),
        feed_row(8, first_name="Cy", team_name=None),
    )
    snapshot = load(store, raw_df, lookups)

    countries = [
        ("GB", "Galbrenia"),
        ("QI", "Greater Moruk"),
        ("XD", "XD"),
        ("XG", "XG"),
    ]
    assert_rows(snapshot["countries"].select("iso_code", "country_name"), countries)
    assert_rows(
        snapshot["constructors"].select("short_name"), [("Comet",), ("Comet Works",)]
    )
    assert_rows(snapshot["drivers"].select("first_name"), [("Ana",), ("Cy",)])
    weekends_df = snapshot["race_weekends"].select("weekend_name", "start_date")
    assert_rows(weekends_df, [("2026 Harbour Prize", date(2026, 3, 6))])
    assert_rows(snapshot["race_sessions"].select("session_type_id"), [(1,), (3,)])
    assert_rows(select_stored_results(snapshot), [(1, "Ana", "Comet", 0)])

    reasons = [
        "no_first_name",
        "unknown_driver",
        "unknown_weekend",
        "unknown_constructor",
    ]
    assert_rows(
        snapshot[QUARANTINE_TABLE].select("ingest_seq", "reason"),
        list(enumerate(reasons, 5)),
    )
    assert_rows(snapshot["skipped_drivers"], [("Bo", "Velo", "???", "unknown_country")])
    assert_rows(
        snapshot["skipped_events"], [(2026, 2, "Mystery Run", "unmapped_event")]
    )


def test_quarantined_result_loads_once_parent_exists(store, feed, lookups):
    load(store, feed(feed_row(1, country_code="???", points=25.0)), lookups)
    snapshot = load(store, feed(feed_row(2, points=0.0)), lookups)
    assert_rows(select_stored_results(snapshot), [(1, "Ana", "Comet", 25)])
    assert snapshot[QUARANTINE_TABLE].isEmpty()


@pytest.fixture
def load_batch(store, feed, lookups):
    def load_incrementally(*rows):
        txn = store.begin()
        write_load(txn, feed(*rows), lookups, incremental=True)
        return txn.commit()

    return load_incrementally


def test_quarantined_result_takes_precedence_after_manual_driver_insert(
    spark, store, load_batch, either_plan
):
    load_batch(feed_row(1, country_code="???", points=25.0))
    manual_driver = {"driver_id": 1, "first_name": "Ana", "last_name": "Velo"}
    store.write("drivers", create_df(spark, "drivers", [manual_driver]))
    snapshot = load_batch(feed_row(2, country_code="???", points=0.0))
    assert_rows(select_stored_results(snapshot), [(1, "Ana", "Comet", 25)])
    assert snapshot[QUARANTINE_TABLE].isEmpty()


def test_rows_with_null_ingest_seq_keep_their_values(store, feed, lookups):
    raw_df = feed(
        feed_row(None),
        feed_row(None, round_number=2),
        feed_row(9, round_number=2, points=1.0),
    )
    expected = [(1, "Ana", "Comet", 25), (2, "Ana", "Comet", 1)]
    assert_rows(select_stored_results(load(store, raw_df, lookups)), expected)


def test_incremental_load_retries_quarantine_only_for_affected_seasons(load_batch):
    unresolvable_row = feed_row(
        1, season_year=2025, first_name="Bo", country_code="???"
    )
    load_batch(unresolvable_row)
    load_batch(
        feed_row(2, country_code="???"),
        feed_row(
            3, first_name="Cy", round_number=2, event_name="Mystery Run", points=9.0
        ),
        feed_row(
            4,
            first_name="Di",
            round_number=2,
            event_name="Mystery Run",
            country_code=None,
        ),
    )
    snapshot = load_batch(
        unresolvable_row,
        feed_row(5, points=0.0),
        feed_row(6, session_type_code="FP1", first_name="Cy", round_number=2),
    )

    assert_rows(
        select_stored_results(snapshot),
        [(1, "Ana", "Comet", 25), (2, "Cy", "Comet", 9)],
    )
    quarantined_df = snapshot.with_version(QUARANTINE_TABLE).select(
        "ingest_seq", "reason", "version"
    )
    assert_rows(quarantined_df, [(1, "unknown_driver", 1), (4, "unknown_driver", 3)])


def test_load_is_idempotent_and_preserves_existing_rows_and_orphan_counts(
    spark, store, awkward_dir
):
    source = SourceFolder(spark, awkward_dir)
    before = store.copy_from(source, LAYERS["oltp"])
    first_load = load(store, deduplicate_raw(source[RAW_TABLE]), source["feed_lookups"])
    second_load = load(store, source[RAW_TABLE].repartition(3), source["feed_lookups"])

    added_df = with_natural_keys(
        first_load.added_since(before, "session_results"), first_load
    )
    assert_matches_sql(added_df, awkward_dir, sql.NEW_SESSION_RESULTS)
    for table in NORMALIZED_TABLES:
        assert to_row_multiset(before[table]) < to_row_multiset(first_load[table])
    for table in LOAD_STEPS.keys() - {QUARANTINE_TABLE}:
        assert first_load[table].count() == second_load[table].count()
    rejected_cols = run_sql(awkward_dir, sql.REJECTED_RESULTS).column_names
    assert_matches_sql(
        second_load[QUARANTINE_TABLE].select(rejected_cols),
        awkward_dir,
        sql.REJECTED_RESULTS,
    )
    orphan_cols = ["child_table", "child_column", "orphan_rows"]
    assert to_row_multiset(
        foreign_key_audit(second_load), *orphan_cols
    ) == to_row_multiset(foreign_key_audit(before), *orphan_cols)


def test_small_batch_into_large_store_adds_expected_row_counts(
    spark, store, awkward_dir, monkeypatch
):
    def has_no_store_files(df) -> bool:
        return not any("written_in=" in path for path in df.inputFiles())

    for module in ("lapledger.plans.load", "lapledger.operators.joins"):
        monkeypatch.setattr(f"{module}.is_small", has_no_store_files)
    source = SourceFolder(spark, awkward_dir)
    before = store.copy_from(source, NORMALIZED_TABLES)
    for _ in range(2):
        txn = store.begin()
        write_load(txn, source[RAW_TABLE], source["feed_lookups"], incremental=True)
        after = txn.commit()
    for counts in run_sql(awkward_dir, sql.LOAD_COUNTS).to_pylist():
        assert (
            after.added_since(before, counts["table_name"]).count()
            == counts["rows_added"]
        )


def test_failed_load_commits_nothing_and_restart_reuses_completed_tables(
    store, feed, lookups, monkeypatch
):
    def crash(*_):
        raise OSError("the job was stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setitem(
            LOAD_STEPS,
            "race_sessions",
            LOAD_STEPS["race_sessions"]._replace(offered=crash),
        )
        load(store, feed(feed_row(1)), lookups, run_name="nightly")
    assert store.snapshot().tables == {}
    completed_folders = store.files.names("race_weekends")
    assert completed_folders and store.unused_folders() == []

    snapshot = load(store, feed(feed_row(1)), lookups, run_name="nightly")
    assert_rows(select_stored_results(snapshot), [(1, "Ana", "Comet", 25)])
    assert snapshot.tables["race_weekends"].folders == completed_folders
    # No rows were rejected, so the quarantine folder contains no partitions.
    assert [folder.split("/")[-2] for folder in store.unused_folders()] == [
        QUARANTINE_TABLE
    ]


def test_deleted_driver_id_is_not_reused(store, feed, lookups):
    original_df = load(store, feed(feed_row(1)), lookups, ["drivers"])["drivers"]
    load(store, feed(), lookups, ["drivers"])
    store.write("drivers", original_df.limit(0))
    reloaded_df = load(store, feed(feed_row(1)), lookups, ["drivers"])["drivers"]
    assert reloaded_df.first().driver_id > original_df.first().driver_id


def test_driver_ids_increase_monotonically_across_seasons(spark, awkward_dir):
    registry_df = queries.stable_driver_ids(spark, awkward_dir)
    assert_matches_sql(registry_df.drop("driver_id"), awkward_dir, sql.DRIVER_REGISTRY)

    ids, seasons = zip(
        *sorted(to_row_multiset(registry_df, "driver_id", "added_in_season").elements())
    )
    assert len(set(ids)) == len(ids) and ids[0] > 0 and list(seasons) == sorted(seasons)
    assert to_row_multiset(
        queries.stable_driver_ids(spark, awkward_dir)
    ) == to_row_multiset(registry_df)


def test_backfill_raises_if_registry_ids_changed(store, feed, lookups):
    registry_df = backfill_drivers(store, feed(feed_row(1)), lookups)
    store.write(
        REGISTRY_TABLE, registry_df.withColumn("driver_id", F.col("driver_id") - 1)
    )
    with pytest.raises(RuntimeError, match="have changed"):
        backfill_drivers(store, feed(feed_row(2, first_name="Bo")), lookups)


def test_archive_fills_gaps_without_overwriting_feed_or_duplicating_drivers(
    spark, store, feed, lookups
):
    def make_sheet(archive_seq: int, round_number: int, *first_names: str) -> dict:
        common_fields = {
            "last_name": "VÉLO",
            "country_code": "GAL",
            "team_name": "COMET",
            "points": archive_seq,
        }
        results = [{"first_name": name, **common_fields} for name in first_names]
        row = (
            archive_seq,
            2026,
            round_number,
            "R",
            "Night Prize",
            None,
            results or None,
        )
        return dict(zip(SCHEMAS[ARCHIVE_TABLE], row))

    load(store, feed(feed_row(1)), lookups)
    load(store, feed(feed_row(2, round_number=2, first_name="ANA")), lookups)
    sheets = [make_sheet(n, n, " ana") for n in (1, 2, 3)] + [
        make_sheet(7, 4, "Ana", "BO"),
        make_sheet(8, 5),
    ]
    archive_df = create_df(
        spark, ARCHIVE_TABLE, sheets + [make_sheet(6, 4, "Ana", "Bo")] * 2
    )
    live_df = feed(feed_row(3, round_number=3, first_name="ANA"))
    snapshot = load_with_archive(store, live_df, archive_df, lookups)

    expected = [
        (1, "Ana", 25),
        (2, "ANA", 25),
        (3, "ANA", 25),
        (4, "Ana", 6),
        (4, "Bo", 6),
    ]
    assert_rows(select_stored_results(snapshot).drop("constructor_name"), expected)
    assert (snapshot["drivers"].count(), snapshot["constructors"].count()) == (3, 1)


def test_archive_deduplicates_results_case_insensitively(spark, small_dir):
    def count_result_keys(rows) -> Counter:
        return Counter((*row[:3], f"{row[3]} {row[4]}".lower()) for row in rows)

    merged_rows = to_row_multiset(
        queries.merge_historical_source(spark, small_dir)
    ).keys()
    live_rows = {
        tuple(row.values())
        for row in run_sql(small_dir, sql.NEW_SESSION_RESULTS).to_pylist()
    }
    source = SourceFolder(spark, small_dir)
    known_keys = count_result_keys(
        [
            *live_rows,
            *to_row_multiset(with_natural_keys(source["session_results"], source)),
        ]
    )
    archive_keys = count_result_keys(merged_rows - live_rows)
    assert (
        live_rows < merged_rows
        and max(archive_keys.values()) == 1
        and not archive_keys & known_keys
    )


def test_merges_driver_name_variants(spark, store):
    def make_df(table: str, *rows: tuple):
        return create_df(spark, table, [dict(zip(SCHEMAS[table], row)) for row in rows])

    drivers = [
        (5, "Ana", 1),
        (2, "ÁNA ", 1),
        (3, "Anna", 1),
        (4, "Annan", 1),
        (6, "Ana", 2),
    ]
    drivers += [(7, "Bo", 1), (8, "Boe", 1), (9, "Bo", None)]
    scores = [
        (1, 5, 25),
        (1, 2, 18),
        (2, 3, 10),
        (2, 4, 8),
        (3, 4, 1),
        (1, 8, 2),
        (1, 99, 4),
    ]
    tables = {table: make_df(table) for table in NORMALIZED_TABLES} | {
        "drivers": make_df(
            "drivers", *((n, name, "Velo", country) for n, name, country in drivers)
        ),
        "session_results": make_df(
            "session_results",
            *((s, d, 1, 1, 1, None, 1, Decimal(points)) for s, d, points in scores),
        ),
        PRICES_TABLE: make_df(PRICES_TABLE, (2,), (2,), (7,), (99,)),
    }
    established_df = store.copy_from(tables, tables)["drivers"].where("driver_id = 5")
    merged = merge_duplicate_drivers(store, established_df)
    expected = [
        (5, "Ana", "Velo", 4, 3, 34, 2, 2),
        (None, "Ana", "Velo", 1, 0, 0, 0, 0),
        (None, "Boe", "Velo", 2, 1, 2, 0, 1),
        (None, "Bo", "Velo", 1, 0, 0, 0, 0),
    ]
    assert_rows(merge_summary(merged, established_df), expected)
    assert_rows(merged[MERGE_MAP_TABLE], [(2, 5), (3, 5), (4, 5), (7, 8)])
    assert merged["session_results"].where("driver_id = 99").count() == 1
    assert_rows(
        merge_summary(merge_duplicate_drivers(store, established_df), established_df),
        expected,
    )


def test_load_audit_counts_distinct_keys(spark, tmp_path):
    raw_rows = [
        feed_row(1),
        feed_row(2, event_name="Sponsored Harbour Prize"),
        feed_row(3, first_name="Bo", country_code="???"),
        feed_row(4, first_name="Bo", country_code="!!!"),
        feed_row(5, first_name="Cy", round_number=2, event_name="Mystery Run"),
        feed_row(6, first_name="Cy", round_number=2, event_name="Secret Run"),
    ]
    drivers = [{"driver_id": 1, "first_name": "Ana", "last_name": "Velo"}]
    source_dir = write_tables(
        tmp_path, raw_session_results=raw_rows, feed_lookups=LOOKUPS, drivers=drivers
    )
    expected = [
        ("countries", 4, 4, 0, 0),
        ("constructors", 1, 1, 0, 0),
        ("circuits", 1, 1, 0, 0),
        ("drivers", 3, 1, 1, 1),
        ("race_weekends", 2, 1, 0, 1),
        ("race_sessions", 2, 1, 0, 1),
        ("session_results", 3, 1, 0, 2),
    ]
    assert_rows(load_audit(spark, source_dir), expected)


def test_coverage_marks_unloadable_rounds_as_blocked(spark, store, tmp_path):
    raw_rows = [
        feed_row(1),
        feed_row(2, round_number=2, event_name="Mystery Run"),
        feed_row(3, round_number=3, first_name="Bo", country_code="???"),
        feed_row(4, round_number=3, first_name=None),
    ]
    source = SourceFolder(
        spark,
        write_tables(tmp_path, raw_session_results=raw_rows, feed_lookups=LOOKUPS),
    )
    snapshot = load(store, source[RAW_TABLE], source["feed_lookups"])
    post_load_tables = source.layer("raw") | {
        table: snapshot[table] for table in NORMALIZED_TABLES
    }
    blocked = [(2, "blocked", "unknown_weekend"), (3, "blocked", "unknown_driver")]
    for tables, first_round_step in ((source, "load"), (post_load_tables, None)):
        coverage_df = round_coverage(tables).select(
            "round_number", "next_step", "blocked_by"
        )
        assert_rows(coverage_df, [(1, first_round_step, None), *blocked])
