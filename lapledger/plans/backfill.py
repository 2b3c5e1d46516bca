"""Backfill the driver registry one season at a time, verifying that ids remain stable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.domain import DRIVER_NAME
from lapledger.functions.text import is_present
from lapledger.operators.joins import find_missing_rows
from lapledger.operators.keyed import assign_ids
from lapledger.runtime.scratch import materialize, scratch_scope
from lapledger.sources.lookups import country_lookup
from lapledger.sources.store import Store

REGISTRY_TABLE = "driver_registry"


def first_appearances_by_season(raw: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return each named driver's first ``ingest_seq`` with a mapped country in each season."""
    return (
        raw.where(is_present("first_name"))
        .join(country_lookup(lookups), "country_code", "left_semi")
        .groupBy(*DRIVER_NAME, F.col("season_year").alias("added_in_season"))
        .agg(F.min("ingest_seq").alias("first_ingest_seq"))
    )


def register_drivers(store: Store, appearances: DataFrame) -> None:
    """Append one season's new drivers to the registry, with ids above the current maximum.

    Each commit records a checksum of all ids and names. The next run recomputes it over the
    existing ids and raises without committing if any was changed or deleted.
    """
    transaction = store.begin()
    max_id, expected_checksum = transaction.notes.get(REGISTRY_TABLE, (0, None))
    if REGISTRY_TABLE in transaction:
        appearances = find_missing_rows(
            appearances, transaction[REGISTRY_TABLE], DRIVER_NAME
        )
    new_drivers = assign_ids(appearances, DRIVER_NAME, "driver_id", max_id)
    transaction.append(
        REGISTRY_TABLE, new_drivers.select("driver_id", *appearances.columns)
    )

    row_hash = F.xxhash64("driver_id", *DRIVER_NAME)
    aggregations = [
        F.bit_xor(F.when(F.col("driver_id") <= max_id, row_hash)).alias("earlier"),
        F.bit_xor(row_hash).alias("checksum"),
        F.coalesce(F.max("driver_id"), F.lit(0)).alias("highest_id"),
    ]
    stats = transaction[REGISTRY_TABLE].agg(*aggregations).first()
    if stats.earlier != expected_checksum:
        raise RuntimeError("driver ids of an earlier run have changed")
    transaction.notes[REGISTRY_TABLE] = (stats.highest_id, stats.checksum)
    transaction.commit()


def backfill_drivers(store: Store, raw: DataFrame, lookups: DataFrame) -> DataFrame:
    """Register drivers in one batch per season, oldest first, and return the registry.

    The feed is scanned once for all batches.
    """
    with scratch_scope(store.spark):
        appearances = materialize(first_appearances_by_season(raw, lookups))
        seasons = sorted(
            row[0] for row in appearances.select("added_in_season").distinct().collect()
        )
        batches = [
            appearances.where(F.col("added_in_season") == season) for season in seasons
        ]
        for batch in batches or [appearances]:
            register_drivers(store, batch)
    return store[REGISTRY_TABLE]
