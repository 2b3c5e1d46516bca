"""Keyed tables for frequent upserts, each of which rewrites only the affected partitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.operators.joins import find_missing_rows
from lapledger.operators.keyed import distinct_values
from lapledger.runtime.scratch import materialize
from lapledger.sources.store import PARTITION_COLUMN, Transaction, Snapshot

# Number of hash buckets for a new keyed table, per season if its key includes the season.
BUCKETS_CONFIG_KEY = "spark.lapledger.keyBuckets"
DEFAULT_BUCKETS = 4


@dataclass(frozen=True)
class KeyedTable:
    """A store table with one row per ``key``.

    It is partitioned by a hash of the key columns in ``bucket_by``, and by season if the key has one.
    """

    name: str
    key: list[str]
    bucket_by: list[str]

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read the table from ``snapshot``, with one row per key."""
        return snapshot[self.name]

    def near(self, txn: Transaction, df: DataFrame) -> DataFrame:
        """Read the stored partitions that the rows of ``df`` map to. ``df`` must match the table schema."""
        if self.name not in txn:
            return df.limit(0)
        affected_partitions = distinct_values(
            self._filed(txn, df).select(PARTITION_COLUMN)
        )
        return txn.partitions(self.name, affected_partitions).drop(PARTITION_COLUMN)

    def upsert(self, txn: Transaction, updates: DataFrame) -> None:
        """Insert or replace rows by key. Keys in ``updates`` must be unique."""
        merged = updates = materialize(self._filed(txn, updates))
        if self.name in txn:
            existing = txn.take_partitions(
                self.name, distinct_values(updates.select(PARTITION_COLUMN))
            )
            merged = updates.unionByName(find_missing_rows(existing, updates, self.key))
        txn.append(
            self.name, merged.hint("rebalance", PARTITION_COLUMN), PARTITION_COLUMN
        )

    def _filed(self, txn: Transaction, df: DataFrame) -> DataFrame:
        configured_buckets = int(
            df.sparkSession.conf.get(BUCKETS_CONFIG_KEY, str(DEFAULT_BUCKETS))
        )
        num_buckets = txn.notes.setdefault(
            f"buckets of {self.name}", configured_buckets
        )
        season_columns = [column for column in self.key if column == "season_year"]
        bucket = F.pmod(F.xxhash64(*self.bucket_by), F.lit(num_buckets))
        return df.withColumn(
            PARTITION_COLUMN, F.concat_ws("_", *season_columns, bucket)
        )
