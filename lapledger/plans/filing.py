"""Partition the results table by season, which is derived because results have no season column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.operators.joins import join_parent
from lapledger.plans.results import sessions_with_weekends
from lapledger.sources.store import PARTITION_COLUMN, Transaction, Snapshot
from lapledger.sources.tables import TableProvider

RESULTS_TABLE = "session_results"

_CALENDAR_VERSION_KEY = "results_filed_by"


def is_partitioned(snapshot: Snapshot) -> bool:
    """Return whether the results are partitioned by season."""
    return (
        RESULTS_TABLE in snapshot
        and snapshot.tables[RESULTS_TABLE].partition_by == PARTITION_COLUMN
    )


def partitioning_is_current(snapshot: Snapshot) -> bool:
    """Return whether the results are partitioned by season and the partitions are still valid.

    No result can have changed season if the calendar has only been appended to since partitioning.
    """
    return is_partitioned(snapshot) and snapshot.notes.get(
        _CALENDAR_VERSION_KEY
    ) == _calendar_version(snapshot)


def with_season(results: DataFrame, tables: TableProvider) -> DataFrame:
    """Add the season partition column, which is null if a result's weekend is unknown."""
    seasons = sessions_with_weekends(tables).select(
        "session_id", F.col("season_year").alias(PARTITION_COLUMN)
    )
    return join_parent(results, seasons, ["session_id"], "left")


def replace_results(txn: Transaction, results: DataFrame) -> DataFrame:
    """Overwrite the results table, partitioning it by season."""
    txn.notes[_CALENDAR_VERSION_KEY] = _calendar_version(txn)
    return txn.replace(RESULTS_TABLE, with_season(results, txn), PARTITION_COLUMN)


def append_results(
    txn: Transaction, results: DataFrame, tables: TableProvider
) -> DataFrame:
    """Append results using the existing partitioning. Their sessions and weekends must be in ``tables``."""
    if RESULTS_TABLE not in txn:
        return replace_results(txn, results)
    return txn.append(
        RESULTS_TABLE, with_season(results, tables) if is_partitioned(txn) else results
    )


def read_season_results(
    snapshot: Snapshot, first_season: int, last_season: int
) -> DataFrame:
    """Read the results for an inclusive range of seasons using partition pruning.

    Falls back to returning all results if the table is unpartitioned or its partitioning is stale.
    """
    if not partitioning_is_current(snapshot):
        return snapshot[RESULTS_TABLE]
    return (
        snapshot.as_filed(RESULTS_TABLE)
        .where(F.col(PARTITION_COLUMN).between(first_season, last_season))
        .drop(PARTITION_COLUMN)
    )


def _calendar_version(snapshot: Snapshot) -> list[list[str]]:
    """Return each calendar table's first folder as a version marker that is stable across appends."""
    return [
        snapshot.tables[table].folders[:1]
        for table in ("race_weekends", "race_sessions")
    ]
