"""Test store transactions, scratch space cleanup and schema validation."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lapledger.runtime.files import SharedFolder
from lapledger.runtime.scratch import (
    RollingCheckpoint,
    checkpoint_root,
    materialize,
    scratch_dir,
    scratch_scope,
)
from lapledger.runtime.sizing import groups_fit_in_task, is_small, source_bytes
from lapledger.sources.schemas import SchemaMismatch
from lapledger.sources.tables import SourceFolder
from tests.support import assert_rows


def test_multi_table_commit_is_atomic(spark, store):
    store.copy_from({"a": spark.range(1), "b": spark.range(1)}, "ab")
    txn = store.begin()
    txn.append("a", spark.range(1, 2))
    txn.replace("b", spark.range(5, 6))
    assert_rows(txn["a"], [(0,), (1,)])
    old_snapshot = store.snapshot()
    txn.commit()

    assert_rows(old_snapshot["a"].union(old_snapshot["b"]), [(0,), (0,)])
    assert_rows(store["a"].union(store["b"]), [(0,), (1,), (5,)])
    assert_rows(store.snapshot().added_since(old_snapshot, "a"), [(1,)])
    assert [Path(folder).parent.name for folder in store.unused_folders()] == ["b"]


def test_concurrent_commit_is_rejected(spark, store):
    first_txn = store.begin()
    second_txn = store.begin()
    first_txn.replace("a", spark.range(1))
    second_txn.replace("a", spark.range(2))
    first_txn.commit()
    with pytest.raises(FileExistsError):
        second_txn.commit()
    assert store["a"].count() == 1


def test_append_rejects_schema_mismatch(spark, store):
    store.write("a", spark.range(1))
    with pytest.raises(ValueError, match="holds"):
        store.begin().append("a", spark.range(1).toDF("other"))


def test_replace_partitions_preserves_other_partition_files(spark, store):
    df = spark.range(6).withColumn("part", F.col("id") % 3)
    txn = store.begin()
    unchanged_files = {
        path for path in txn.replace("a", df, "part").inputFiles() if "part=0" in path
    }
    txn.commit()
    txn = store.begin()
    txn.replace_partitions("a", df.where("id = 1"), [1, 2])
    txn.commit()

    assert_rows(store["a"], [(0, 0), (3, 0), (1, 1)])
    assert unchanged_files < set(store["a"].inputFiles())


def test_scan_skips_replaced_files_and_keeps_other_partitions(spark, store):
    df = spark.range(6).withColumn("part", F.nullif(F.col("id") % 3, F.lit(2)))
    files = store.copy_from({"a": df}, "a", {"a": "part"})["a"].inputFiles()
    txn = store.begin()
    txn.append("a", txn.take_partitions("a", [None]).where("id != 2"))
    txn.commit()

    # Corrupt the replaced files so that any scan that still reads them fails.
    for stale_file in (path for path in files if "part=__" in path):
        Path(stale_file.removeprefix("file://")).write_text("no longer Parquet")
    versioned_df = store.snapshot().with_version("a").drop("part")
    assert_rows(versioned_df, [(0, 1), (1, 1), (3, 1), (4, 1), (5, 2)])
    assert store.compact(["a"])["a"].count() == 5


def test_hot_key_is_detected_in_highly_compressed_data(spark):
    skewed_df = materialize(
        spark.range(0, 2_000_000, numPartitions=3).select(F.lit(7).alias("k"))
    )
    assert source_bytes(skewed_df) < 100_000
    assert not is_small(skewed_df) and not groups_fit_in_task(skewed_df)
    assert skewed_df.select(F.spark_partition_id()).distinct().count() == 3
    assert is_small(materialize(skewed_df.limit(1000)))


def test_rolling_checkpoint_keeps_only_latest_state(spark):
    checkpoint = RollingCheckpoint(spark)
    first_df = checkpoint.write(spark.range(2))
    first_dir = first_df.inputFiles()[0].rpartition("/")[0]
    assert_rows(checkpoint.write(first_df.select(F.col("id") + 1)), [(1,), (2,)])
    assert not SharedFolder(spark, first_dir).exists()


def test_compaction_merges_files_and_preserves_rows(spark, store):
    for i in range(3):
        txn = store.begin()
        txn.append("a", spark.range(i, i + 1))
        txn.commit()
    store.compact(["a"])
    assert_rows(store["a"], [(0,), (1,), (2,)])
    assert len(store["a"].inputFiles()) == 1


def test_scratch_scope_deletes_only_its_own_directories(spark):
    outer_dir = scratch_dir(spark, "outside")
    with scratch_scope(spark):
        inner_dir = scratch_dir(spark, "inside")
        assert (
            inner_dir.startswith(checkpoint_root(spark))
            and SharedFolder(spark, inner_dir).exists()
        )
    assert (
        SharedFolder(spark, outer_dir).exists()
        and not SharedFolder(spark, inner_dir).exists()
    )


def test_schema_validation_reports_all_mismatches(spark, tmp_path):
    invalid_df = spark.sql("SELECT 1 AS country_id, 'Moruk' AS country_name")
    invalid_df.write.parquet(str(tmp_path / "countries.parquet"))
    with pytest.raises(
        SchemaMismatch, match="country_id should be bigint.*iso_code.*missing"
    ):
        SourceFolder(spark, tmp_path).checked("countries")
