"""Quarantine rejected results, partitioned by season, until their parent rows exist.

Each load releases quarantined rows, retries them with the new batch, and quarantines any that are
rejected again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.operators.keyed import distinct_values, union_all
from lapledger.plans.entities import parents_after_load
from lapledger.sources.store import Transaction

QUARANTINE_TABLE = "rejected_results"

_MISSING_PARENT = {
    "unknown_weekend": "race_weekends",
    "unknown_driver": "drivers",
    "unknown_constructor": "constructors",
}


def release_all(txn: Transaction) -> DataFrame:
    """Empty the quarantine table and return its rows in the raw schema."""
    return txn.take(QUARANTINE_TABLE).drop("reason")


def release_resolvable(
    txn: Transaction, batch: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Release the season partitions with a row whose missing parent will exist after loading ``batch``.

    The parent may come from the batch, a newly added lookup or a manual insert. All other rows would
    be rejected again, so the load produces the same output as with ``release_all``, without
    rewriting unaffected partitions for a small batch.
    """
    quarantined = txn[QUARANTINE_TABLE]
    parent_tables = {
        table: txn[table] for table in _MISSING_PARENT.values() if table in txn
    }
    parent_keys = parents_after_load(
        batch.unionByName(quarantined.drop("reason")), lookups, parent_tables
    )

    def find_resolvable_seasons(reason: str, keys: DataFrame) -> DataFrame:
        rejects = quarantined.where(F.col("reason") == reason)
        rejects = rejects.withColumnRenamed("team_name", "constructor_name")
        return rejects.join(keys, keys.columns, "left_semi").select("season_year")

    resolvable_seasons = union_all(
        find_resolvable_seasons(reason, parent_keys[table])
        for reason, table in _MISSING_PARENT.items()
    )
    return txn.take_partitions(
        QUARANTINE_TABLE, distinct_values(resolvable_seasons)
    ).drop("reason")
