"""Streaming jobs over the raw results feed.

Corrections and redeliveries can arrive years late, so no watermark could safely evict a row. Jobs
that need earlier rows therefore look them up in the store instead of holding the entire feed in
streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lapledger.analytics.weekends import DRIVER_WEEKEND_KEY, first_ingested_value
from lapledger.domain import DRIVER_NAME, FORM_RACES, QUALIFYING, RACE, SCORING_CODES
from lapledger.functions.numbers import coalesce_zero, rounded_mean
from lapledger.functions.racing import position_difference
from lapledger.operators.joins import select_join_keys, prefilter_by_batch_keys
from lapledger.operators.keyed import last_per_key, top_per_key
from lapledger.operators.measures import lag
from lapledger.operators.ordered import scan
from lapledger.operators.sieves import distinct_rows, split_by_keys
from lapledger.plans.corrections import OUTCOME_COLUMNS, side_by_side
from lapledger.plans.extract import RAW_TABLE
from lapledger.plans.load import write_load
from lapledger.plans.staging import (
    FEED_RESULT_KEY,
    results_with_driver_name,
    stage_session_results,
)
from lapledger.plans.warehouse import Warehouse
from lapledger.runtime.scratch import materialize, materialize_if_large
from lapledger.runtime.sizing import bounded_tasks, is_small
from lapledger.sources.store import Transaction
from lapledger.streaming.job import StreamJob
from lapledger.streaming.upserts import KeyedTable

STAGED_TABLE = "staged_session_results"
ALERTS_TABLE = "correction_alerts"
PAIRS_TABLE = "qualifying_race_pairs"
DRIVER_FORM = KeyedTable("driver_form", ["season_year", *DRIVER_NAME], DRIVER_NAME)

# State tables holding the latest version of each result.
_RACE_POINTS = KeyedTable("newest_race_points", DRIVER_WEEKEND_KEY, DRIVER_NAME)
_OUTCOMES = KeyedTable("newest_outcomes", FEED_RESULT_KEY, ["round_number"])


def _filter_new_rows(
    txn: Transaction, table: str, rows: DataFrame, key: list[str]
) -> DataFrame:
    """Return rows whose key is not in the table. Large batches shuffle little more than their keys."""
    if table in txn:
        existing_keys = prefilter_by_batch_keys(txn[table].select(key), rows, key)
        if not is_small(existing_keys):
            existing_keys = materialize(
                existing_keys.join(select_join_keys(rows, key), key, "left_semi")
            )
        possible_duplicates, new_rows = split_by_keys(rows, existing_keys, key)
        rows = possible_duplicates.join(existing_keys, key, "left_anti").unionByName(
            new_rows
        )
    return rows


def stage_results(raw: DataFrame) -> StreamJob:
    """Append staged rows to ``STAGED_TABLE``, deduplicated by ``ingest_seq``."""

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        with bounded_tasks(batch_df):
            deduplicated = materialize_if_large(distinct_rows(batch_df))
            deduplicated = _filter_new_rows(
                txn, STAGED_TABLE, deduplicated, ["ingest_seq"]
            )
            txn.append(STAGED_TABLE, stage_session_results(deduplicated))

    return StreamJob(raw, write_batch)


def load_results(raw: DataFrame, lookups: DataFrame) -> StreamJob:
    """Load each micro-batch into the normalized tables.

    A result with an unknown weekend or driver is quarantined until a batch supplies the missing
    parent. It keeps its ``ingest_seq``, so it still takes precedence over its later versions.
    """

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        # Materialize large micro-batches: each scan decodes all columns, and the load scans many times.
        write_load(txn, materialize_if_large(batch_df), lookups, incremental=True)

    return StreamJob(raw, write_batch)


def follow_feed(raw: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Append each micro-batch to the warehouse's raw table, then load it. Start on ``warehouse.raw``.

    The load processes all raw rows added since the previous load, so a failure between the two
    steps causes no data loss or duplicates.
    """
    return StreamJob(
        raw,
        lambda txn, batch_df: txn.append(
            RAW_TABLE, batch_df, partition_by="season_year"
        ),
        then=lambda: warehouse.load_raw_table(only_new=True),
    )


def season_form(round_points: DataFrame) -> DataFrame:
    """Compute season totals and recent form per driver name from per-round ``points``."""
    driver_season_key = DRIVER_FORM.key
    totals = round_points.groupBy(*driver_season_key).agg(
        F.count("*").alias("races"),
        F.sum("points").alias("total_points"),
        F.max("round_number").alias("last_round"),
    )
    recent_form = (
        top_per_key(
            round_points,
            driver_season_key,
            [F.desc("round_number")],
            FORM_RACES,
            "races_ago",
        )
        .groupBy(*driver_season_key)
        .agg(
            rounded_mean(F.col("points"), DecimalType(5, 2)).alias("rolling_5_race_avg")
        )
    )
    return totals.join(recent_form, driver_season_key)


def driver_form(raw: DataFrame) -> StreamJob:
    """Maintain ``DRIVER_FORM``, recomputing only the driver seasons affected by each micro-batch."""

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        incoming = materialize(last_per_key(batch_df, DRIVER_WEEKEND_KEY, "ingest_seq"))
        existing = _RACE_POINTS.near(txn, incoming).join(
            incoming, DRIVER_FORM.key, "left_semi"
        )
        round_points = materialize(
            last_per_key(
                incoming.unionByName(existing), DRIVER_WEEKEND_KEY, "ingest_seq"
            )
        )
        _RACE_POINTS.upsert(txn, round_points)
        DRIVER_FORM.upsert(txn, season_form(round_points))

    points = coalesce_zero(F.col("points_scored")).alias("points")
    races = results_with_driver_name(raw, RACE.feed_code).select(
        *DRIVER_WEEKEND_KEY, "ingest_seq", points
    )
    return StreamJob(races, write_batch)


def correction_alerts(raw: DataFrame) -> StreamJob:
    """Append an alert to ``ALERTS_TABLE`` for each record that changes a result's finish, status or points.

    Batches must arrive in ascending ``ingest_seq`` order, except for redelivered rows.
    """

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        key = FEED_RESULT_KEY
        incoming = materialize(batch_df.distinct())
        existing = _OUTCOMES.near(txn, incoming).join(incoming, key, "left_semi")
        high_water_marks = existing.select(*key, F.col("ingest_seq").alias("seen"))
        new_rows = incoming.join(high_water_marks, key, "left").where(
            "seen IS NULL OR ingest_seq > seen"
        )
        versions = materialize(new_rows.drop("seen").unionByName(existing))
        outcomes = versions.withColumn("new", F.struct(*OUTCOME_COLUMNS))
        alerts = (
            scan(outcomes, key, ["ingest_seq"], old=lag("new"))
            .where(F.col("old") != F.col("new"))
            .select("ingest_seq", *key, *side_by_side("old", "new"))
        )
        txn.append(ALERTS_TABLE, alerts)
        _OUTCOMES.upsert(txn, last_per_key(versions, key, "ingest_seq"))

    results = results_with_driver_name(raw, *SCORING_CODES)
    return StreamJob(
        results.select("ingest_seq", *FEED_RESULT_KEY, *OUTCOME_COLUMNS), write_batch
    )


def qualifying_race_pairs(raw: DataFrame) -> StreamJob:
    """Append each driver's qualifying and race results to ``PAIRS_TABLE`` once both have arrived.

    The two streams are unioned and aggregated to keep only the first ingested record on each side.
    A stream-stream join would keep all duplicates in state and emit their cross product.
    """
    qualifying_code = QUALIFYING.feed_code
    race_code = RACE.feed_code
    has_result = [
        first_ingested_value("ingest_seq", code).isNotNull()
        for code in (qualifying_code, race_code)
    ]
    grid_drop = position_difference("grid_position", "qualifying_position")
    pairs = (
        results_with_driver_name(raw, qualifying_code)
        .unionByName(results_with_driver_name(raw, race_code))
        .groupBy(*DRIVER_WEEKEND_KEY)
        .agg(
            first_ingested_value("finish_position", qualifying_code).alias(
                "qualifying_position"
            ),
            first_ingested_value("grid_position", race_code).alias("grid_position"),
            first_ingested_value("finish_position", race_code).alias("finish_position"),
            (has_result[0] & has_result[1]).alias("is_complete"),
        )
        .where("is_complete")
        .drop("is_complete")
        .withColumn("grid_drop", F.when(F.col("grid_position") != 0, grid_drop))
        .withColumn(
            "places_gained",
            position_difference("qualifying_position", "finish_position"),
        )
    )

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        # Materialize the batch so that state is updated once, even if the lookup reads it repeatedly.
        txn.append(
            PAIRS_TABLE,
            _filter_new_rows(
                txn, PAIRS_TABLE, materialize(batch_df), DRIVER_WEEKEND_KEY
            ),
        )

    return StreamJob(pairs, write_batch, "update")
