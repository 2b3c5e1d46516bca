"""Test streaming recovery and out-of-order data. Final outputs are compared with SQL elsewhere."""

import pytest
from pyspark.errors import StreamingQueryException

from lapledger.plans.extract import RAW_TABLE
from lapledger.plans.sql import LATEST_PRICES
from lapledger.sources.store import Transaction
from lapledger.sources.tables import SourceFolder
from lapledger.streaming import aggregates, feed, sql
from lapledger.streaming.job import read_file_stream
from lapledger.streaming.replay import replay
from lapledger.streaming.upserts import KeyedTable
from tests.support import assert_matches_sql, assert_rows


@pytest.fixture
def deliver(spark, store, awkward_dir, tmp_path):
    """Return a helper that appends matching rows to the stream source and runs a job to completion."""

    def append_and_run(build_job, table: str, condition: str) -> None:
        landing_dir = str(tmp_path / "arrivals")
        SourceFolder(spark, awkward_dir)[table].where(condition).write.parquet(
            landing_dir, "append"
        )
        job = build_job(read_file_stream(spark, table, landing_dir))
        job.start(
            store, str(tmp_path / "checkpoint"), state_partitions=2
        ).awaitTermination()

    return append_and_run


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before commit", "after commit"]
)
def test_crash_recovery_commits_each_batch_exactly_once(
    deliver, store, awkward_dir, monkeypatch, committed
):
    original_commit = Transaction.commit
    table = "driver_price_changes"

    def simulate_crash(txn: Transaction):
        if committed:
            original_commit(txn)
        raise OSError("the job was stopped")

    deliver(aggregates.latest_prices, table, "price < 5")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "commit", simulate_crash)
        deliver(aggregates.latest_prices, table, "price >= 5")
    deliver(aggregates.latest_prices, table, "price IS NULL")

    assert store.snapshot().version == 3
    assert_matches_sql(
        aggregates.CURRENT_PRICES.read(store.snapshot()), awkward_dir, LATEST_PRICES
    )


def test_staging_deduplicates_across_batches(deliver, store, awkward_dir):
    for condition in ("ingest_seq > 1000", "false", "ingest_seq < 2000"):
        deliver(feed.stage_results, RAW_TABLE, condition)
    assert_matches_sql(
        store[feed.STAGED_TABLE], awkward_dir, sql.DISTINCT_STAGED_RESULTS
    )


def test_driver_form_keeps_out_of_order_corrections(deliver, store, awkward_dir):
    for condition in ("ingest_seq > 1000", "ingest_seq < 2000"):
        deliver(feed.driver_form, RAW_TABLE, condition)
    assert_matches_sql(
        feed.DRIVER_FORM.read(store.snapshot()), awkward_dir, sql.LIVE_DRIVER_FORM
    )


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (feed.correction_alerts, feed.ALERTS_TABLE, sql.CORRECTION_ALERTS),
        (feed.qualifying_race_pairs, feed.PAIRS_TABLE, sql.QUALIFYING_RACE_PAIRS),
    ],
    ids=["alerts", "pairs"],
)
def test_redelivered_rows_do_not_duplicate_output(
    deliver, store, awkward_dir, job, table, statement
):
    for condition in ("ingest_seq < 2000", "ingest_seq > 1000"):
        deliver(job, RAW_TABLE, condition)
    assert_matches_sql(store[table], awkward_dir, statement)


def test_replay_commits_one_batch_per_delivery(spark, store, awkward_dir):
    source = SourceFolder(spark, awkward_dir)
    snapshot = replay(source, RAW_TABLE, feed.stage_results, store, deliveries=4)
    rows = snapshot.with_version(feed.STAGED_TABLE).orderBy("ingest_seq").collect()
    versions = [row.version for row in rows]
    assert versions == sorted(versions) and set(versions) == {1, 2, 3, 4}


def test_backlog_is_processed_in_bounded_batches(spark, store, awkward_dir, tmp_path):
    table = "driver_price_changes"
    landing_dir = str(tmp_path / "arrivals")
    SourceFolder(spark, awkward_dir)[table].repartition(3).write.parquet(landing_dir)
    job = aggregates.latest_prices(
        read_file_stream(spark, table, landing_dir, batch_bytes=1)
    )
    job.start(
        store, str(tmp_path / "checkpoint"), state_partitions=2
    ).awaitTermination()
    assert store.snapshot().version == 3
    assert_matches_sql(
        aggregates.CURRENT_PRICES.read(store.snapshot()), awkward_dir, LATEST_PRICES
    )


def test_raw_feed_rejects_batch_size_limit(spark, tmp_path):
    with pytest.raises(ValueError, match="ingest_seq"):
        read_file_stream(spark, RAW_TABLE, str(tmp_path), batch_bytes=1)


def test_upsert_rewrites_only_affected_partitions_and_persists_after_compaction(
    spark, store
):
    table = KeyedTable("scores", ["season_year", "id"], ["id"])

    def upsert(first_id: int, last_id: int, score: int) -> set[str]:
        txn = store.begin()
        keys_df = spark.range(first_id, last_id + 1)
        table.upsert(
            txn,
            keys_df.selectExpr("id div 20 AS season_year", "id", f"{score} AS score"),
        )
        return set(table.read(txn.commit()).inputFiles())

    initial_files = upsert(0, 39, score=0)
    assert len(initial_files) == 8 and len(initial_files - upsert(25, 25, score=1)) == 1
    upsert(39, 40, score=2)
    expected = dict.fromkeys(range(40), 0) | {25: 1, 39: 2, 40: 2}
    assert_rows(
        table.read(store.compact(["scores"])).drop("season_year"),
        list(expected.items()),
    )
