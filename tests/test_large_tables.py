"""Broadcasts, shuffle volume and task sizes on large tables. All data is synthetic."""

import threading
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from lapledger.fantasy.transfers import build_monthly_market
from lapledger.models import affinity
from lapledger.models.artifacts import ModelRun
from lapledger.models.dominance import driver_dominance_scores
from lapledger.models.elo import driver_elo_ratings
from lapledger.operators.joins import find_missing_rows
from lapledger.operators.keyed import last_per_key
from lapledger.operators.neighbours import find_nearest_cheaper
from lapledger.plans import archive, entities, star, warehouse
from lapledger.plans.compaction import compact_raw
from lapledger.plans.duplicates import merge_duplicate_drivers
from lapledger.plans.extract import RAW_TABLE
from lapledger.plans.quarantine import QUARANTINE_TABLE
from lapledger.plans.results import race_results
from lapledger.quality import tracing
from lapledger.runtime.scratch import materialize
from lapledger.runtime.session import session_settings
from lapledger.sources.landing import land_results, read_landed
from lapledger.sources.schemas import LAYERS, SCHEMAS
from lapledger.sources.tables import SourceFolder
from lapledger.streaming import feed as streams
from lapledger.streaming.lineage import build_feed_lineage
from tests.support import LOOKUPS, assert_rows, feed_row, create_df, write_tables

ROUNDS = range(1, 201)
PARTITION_SIZE_CONFIG_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

pytestmark = pytest.mark.usefixtures("tiny_tasks")


@pytest.fixture
def source(spark, tmp_path) -> SourceFolder:
    """Source tables where Ana wins every round and Bo, stored under two spellings, has one result."""
    results = [(n, 1, 1, 1, 1, "finished", 50, Decimal(25)) for n in ROUNDS]
    rows = {
        "drivers": [(1, "Ana", "Velo", 1), (2, "Bo", "Rask", 1), (3, "Boe", "Rask", 1)],
        "constructors": [(1, "Comet", "Comet")],
        "circuits": [(1, "Harbour Course")],
        "race_weekends": [(n, "Harbour Prize", 2026, n, None, 1) for n in ROUNDS],
        "race_sessions": [(n, n, 3) for n in ROUNDS],
        "session_results": [*results, (1, 3, 1, 2, 2, "finished", 50, Decimal(18))],
    }
    tables = {
        table: [dict(zip(SCHEMAS[table], row)) for row in rows[table]] for table in rows
    }
    return SourceFolder(
        spark, write_tables(tmp_path / "source", feed_lookups=LOOKUPS, **tables)
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_shuffle_metrics(df) -> list[tuple[set[str], int]]:
    """Execute a query and return the column names and records written for each shuffle."""

    def walk_plan(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        elif node.nodeName() == "Exchange":
            yield set(node.schema().fieldNames()), node.metrics().apply(
                "shuffleRecordsWritten"
            ).value()
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    return list(walk_plan(execution.executedPlan()))


def count_shuffled_rows(column: str, shuffle_metrics) -> int:
    return sum(count for columns, count in shuffle_metrics if column in columns)


def patch_pre_write_hook(monkeypatch, hook) -> None:
    def with_hook(write):
        def wrapper(writer, *args, **options):
            hook(writer._df)
            return write(writer, *args, **options)

        return wrapper

    for method in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_hook(getattr(DataFrameWriter, method))
        )


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Collect shuffle metrics for every write, with automatic broadcast joins disabled."""
    shuffle_metrics = []
    patch_pre_write_hook(
        monkeypatch, lambda df: shuffle_metrics.extend(collect_shuffle_metrics(df))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield shuffle_metrics


@pytest.fixture
def task_sizes(spark, monkeypatch) -> set:
    """Collect the advisory partition sizes in effect during writes."""
    sizes = set()
    patch_pre_write_hook(
        monkeypatch,
        lambda df: sizes.add(spark.conf.get(PARTITION_SIZE_CONFIG_KEY, None)),
    )
    return sizes


def test_large_results_table_is_not_broadcast_despite_small_files(source):
    results_df = source["session_results"]
    assert "Broadcast" not in get_executed_plan(race_results(source))
    assert "Broadcast" not in get_executed_plan(
        find_missing_rows(results_df, results_df, entities.RESULT_KEY)
    )
    assert race_results(source).count() == 201


def test_rebuild_avoids_fact_broadcast_and_runs_stages_sequentially(
    spark, source, tmp_path, monkeypatch
):
    assert "BroadcastHashJoin [session_key" not in get_executed_plan(
        star.fact_session_result(source)
    )
    thread_ids = []
    for stage in ("update_star", "write_reports"):
        monkeypatch.setattr(
            warehouse, stage, lambda *args: thread_ids.append(threading.get_ident())
        )
    warehouse.Warehouse(spark, str(tmp_path / "warehouse")).rebuild()
    assert thread_ids == [threading.get_ident()] * 2


def test_dominance_does_not_shuffle_results_on_every_iteration(spark, shuffled):
    results_df = spark.range(9_000).selectExpr(
        "id div 3 AS session_id",
        "id % 3 AS driver_id",
        "(id + id div 3) % 3 AS finish_position",
        "'finished' AS outcome_status",
    )
    assert_rows(
        driver_dominance_scores(results_df), [(n, 3_000, 3_000, 1.0) for n in range(3)]
    )
    assert count_shuffled_rows("driver_id", shuffled) < 13_000


def test_load_shuffles_names_once_and_full_rows_only_if_rejected(
    source, feed, shuffled
):
    valid_rows = [feed_row(n, round_number=n) for n in ROUNDS]
    invalid_rows = [
        feed_row(301, round_number=999),
        feed_row(302, last_name=None),
        feed_row(303, first_name="nan"),
    ]
    batch = entities.Feed.of(feed(*valid_rows, *invalid_rows), source["feed_lookups"])
    results_df = materialize(
        entities.build_result_rows(batch.typed, source, last_per_key)
    )
    assert (
        results_df.count() == 200 and count_shuffled_rows("first_name", shuffled) < 300
    )

    rejected_df = materialize(entities.rejected_results(batch, source)).select(
        "ingest_seq", "reason"
    )
    assert_rows(
        rejected_df,
        [(301, "unknown_weekend"), (302, "unknown_driver"), (303, "no_first_name")],
    )
    assert count_shuffled_rows("full_name", shuffled) < 20


def test_archive_sequence_numbering_does_not_shuffle_exploded_rows(spark, shuffled):
    results = [{"first_name": "Ana", "laps": laps} for laps in range(100)]
    sheets = [
        {"archive_seq": seq, "round_number": seq, "results": results}
        for seq in (7, 3, 7)
    ]
    raw_df = materialize(
        archive.to_raw_rows(create_df(spark, archive.ARCHIVE_TABLE, sheets))
    )
    expected = [
        (archive.FIRST_ARCHIVE_SEQ + 1 + n, (3, 7)[n // 100], n % 100)
        for n in range(200)
    ]
    assert_rows(raw_df.select("ingest_seq", "round_number", "laps"), expected)
    assert max(count for _, count in shuffled) <= 3


def test_landing_writes_one_file_per_partition_without_row_level_shuffle(
    spark, awkward_dir, tmp_path, shuffled
):
    raw_df = SourceFolder(spark, awkward_dir)[RAW_TABLE]
    land_results(raw_df, str(tmp_path), rounds_per_file=100)
    assert count_shuffled_rows("full_name", shuffled) == 0
    assert {
        len(list(folder.glob("*.parquet"))) for folder in tmp_path.glob("*/rounds=*")
    } == {1}
    landed_df = read_landed(spark, str(tmp_path)).rows.drop("file", "line")
    assert landed_df.count() == raw_df.count() and landed_df.exceptAll(raw_df).isEmpty()


def test_small_landing_files_are_coalesced(spark, tmp_path):
    for index in range(400):
        (tmp_path / f"{index}.csv").write_text("first_name\nAna\n")
    landed_df = read_landed(spark, str(tmp_path)).rows
    assert landed_df.count() == 400 and len(landed_df.inputFiles()) < 10


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_exports_support_gzip(spark, feed, tmp_path, file_format):
    land_results(
        feed(feed_row(1, last_name=" Vé\nlo")),
        str(tmp_path),
        file_format,
        gzip_text=True,
    )
    (output_path,) = tmp_path.rglob(f"part-*.{file_format}.gz")
    # Write a truncated copy to simulate a corrupt file.
    (tmp_path / f"cut.{file_format}.gz").write_bytes(output_path.read_bytes()[:40])
    landed_df, problems_df = read_landed(spark, str(tmp_path))
    assert_rows(landed_df.select("ingest_seq", "last_name"), [(1, " Vé\nlo")])
    assert_rows(problems_df.select("problem"), [("unreadable_file",)])


def test_staging_shuffles_only_redelivered_rows(store, feed, shuffled):
    for ingest_seqs in ([*range(0, 400, 2), 8], [*range(1, 400, 2), 8]):
        batch_df = feed(*map(feed_row, ingest_seqs))
        txn = store.begin()
        streams.stage_results(batch_df).write(txn, batch_df)
        txn.commit()
    assert_rows(
        store[streams.STAGED_TABLE].select("ingest_seq"), [(n,) for n in range(400)]
    )
    assert count_shuffled_rows("full_name", shuffled) < 10


def test_driver_merge_shuffles_unaffected_results_only_on_write(
    source, store, shuffled
):
    store.copy_from(source, LAYERS["oltp"])
    results_df = merge_duplicate_drivers(store)["session_results"]
    assert_rows(results_df.groupBy("driver_id").count(), [(1, 200), (2, 1)])
    assert count_shuffled_rows("points_scored", shuffled) < 250


def test_compaction_shuffles_only_duplicates(spark, store, feed, shuffled):
    duplicates = [feed_row(n, points=float("nan")) for n in (301, 302, 302)]
    compacted_df = compact_raw(
        store, feed(*(feed_row(n, round_number=n) for n in ROUNDS), *duplicates)
    )
    versions_df = compacted_df.select("ingest_seq", "last_ingest_seq", "copies")
    assert_rows(versions_df, [*((n, n, 1) for n in ROUNDS), (301, 302, 3)])
    assert count_shuffled_rows("full_name", shuffled) < 10
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_large_batch_is_loaded_from_columnar_files(source, store, feed, monkeypatch):
    batch_df = feed(*map(feed_row, ROUNDS))
    loaded_dfs = []
    monkeypatch.setattr(
        streams,
        "write_load",
        lambda txn, df, lookups, incremental: loaded_dfs.append(df),
    )
    streams.load_results(batch_df, source["feed_lookups"]).write(
        store.begin(), batch_df
    )
    assert loaded_dfs[0].inputFiles() and loaded_dfs[0].count() == 200


def test_audit_resolves_natural_keys_only_for_weekends_in_feed(
    source, store, feed, shuffled
):
    snapshot = store.copy_from(source, LAYERS["oltp"])
    batch = entities.Feed.of(
        feed(feed_row(1), feed_row(2, first_name="Cy")), source["feed_lookups"]
    )
    counts_df = tracing._key_counts(batch, snapshot, snapshot).where(
        "table_name = 'session_results'"
    )
    assert_rows(materialize(counts_df), [("session_results", 2, 0, 1, 1)])
    assert count_shuffled_rows("first_name", shuffled) < 50


def test_lineage_excludes_practice_rows_from_joins(source, store, feed, shuffled):
    raw_df = feed(feed_row(0), *(feed_row(n, session_type_code="FP1") for n in ROUNDS))
    tables = source.layer("oltp") | {
        QUARANTINE_TABLE: feed(feed_row(999)).withColumn("reason", F.lit("any"))
    }
    snapshot = store.copy_from(tables, tables)
    outcomes_df = (
        materialize(build_feed_lineage(raw_df, snapshot, snapshot))
        .groupBy("fate", "stored_points")
        .count()
    )
    assert_rows(outcomes_df, [("already_stored", 25, 1), ("not_a_result", None, 200)])
    assert count_shuffled_rows("session_type_code", shuffled) < 250


def test_elo_limits_partition_size_and_restores_session_config(spark, task_sizes):
    results_df = spark.range(40).selectExpr(
        "id div 2 AS session_id",
        "id % 2 AS driver_id",
        "id % 2 AS finish_position",
        "TIMESTAMP_NTZ '2026-01-01' AS start_datetime",
    )
    assert_rows(
        driver_elo_ratings(results_df),
        [(0, 20, 1820.0, 1820.0), (1, 20, 1180.0, 1500.0)],
    )
    assert (
        task_sizes == {"1048576"}
        and spark.conf.get(PARTITION_SIZE_CONFIG_KEY, None) is None
    )


def test_neighbour_search_limits_partition_size(spark, task_sizes):
    points_df = spark.range(30).selectExpr(
        "0 AS k", "id", "id AS price", "id / 100 AS x"
    )
    nearest_df = find_nearest_cheaper(points_df, ["k"], "id", "price", ["x"], 1, 0.001)
    assert_rows(
        nearest_df.select("id", "match_item"), [(n, n - 1) for n in range(1, 30)]
    )
    assert task_sizes == {"1048576"} and "Join" not in get_executed_plan(nearest_df)


def test_driver_circuit_pairs_are_not_shuffled(spark):
    results_df = spark.range(80).selectExpr(
        "id div 2 AS driver_id",
        "id % 3 AS circuit_id",
        "2024 AS season_year",
        "id % 7 AS finish_position",
        "'finished' AS outcome_status",
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        circuits_df = spark.range(3).toDF("circuit_id")
        pairs_df = affinity.driver_circuit_affinity(
            results_df, circuits_df, ModelRun(spark, None)
        )
        assert not any(
            {"driver_id", "circuit_id"} <= columns
            for columns, _ in collect_shuffle_metrics(pairs_df)
        )
    assert_rows(pairs_df.agg(F.count("*"), F.sum("training_races")), [(120, 80)])


def test_fixed_point_conversion_matches_decimal_rounding(spark):
    value = F.col("id") / 4e6
    rounded = affinity._to_fixed_point(value) / 1e6
    assert spark.range(-20_000, 20_000).where(rounded != F.round(value, 6)).isEmpty()


def test_monthly_market_limits_partition_size(source, task_sizes):
    build_monthly_market(source)
    assert task_sizes == {"1048576"}
