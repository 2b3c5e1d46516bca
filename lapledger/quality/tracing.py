"""Intermediate tables of the load and the views, for tracing a value back to the feed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.domain import DRIVER_NAME, RACE, SCORING_CODES, SPRINT, WEEKEND_KEY
from lapledger.functions.racing import map_session_type
from lapledger.functions.text import is_present
from lapledger.operators.joins import join_parent
from lapledger.operators.keyed import count_rows, first_per_key
from lapledger.operators.sieves import with_bloom_flag
from lapledger.plans import entities, results, views
from lapledger.plans.corrections import OUTCOME_COLUMNS
from lapledger.plans.entities import RESULT_KEY, RESULT_VALUES, Feed
from lapledger.plans.extract import RAW_TABLE
from lapledger.plans.load import NORMALIZED_TABLES, LOAD_STEPS, load
from lapledger.plans.staging import FEED_RESULT_KEY, results_with_driver_name, cast_feed
from lapledger.runtime.scratch import materialize
from lapledger.runtime.sizing import bounded_tasks
from lapledger.sources.catalog import open_source
from lapledger.sources.schemas import NATURAL_KEYS
from lapledger.sources.store import Snapshot, open_store


def feed_entrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each driver, country and team combination in the feed."""
    return entities.summarize_entrants(
        cast_feed(open_source(spark, data_dir)[RAW_TABLE])
    )


def feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed session with its first row and earliest start per event name."""
    return entities.summarize_sessions(
        cast_feed(open_source(spark, data_dir)[RAW_TABLE])
    )


def first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ingested version of each sprint and race result in the feed."""
    versions = results_with_driver_name(
        open_source(spark, data_dir)[RAW_TABLE], *SCORING_CODES
    )
    selected = versions.select(
        *FEED_RESULT_KEY, "ingest_seq", "team_name", *OUTCOME_COLUMNS
    )
    return first_per_key(selected, FEED_RESULT_KEY, "ingest_seq")


def resolved_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's sprint and race rows whose foreign keys all resolve, with those ids."""
    source = open_source(spark, data_dir)
    deliveries = entities.result_deliveries(cast_feed(source[RAW_TABLE]))
    resolved = entities.with_result_key(
        entities.with_constructor_id(deliveries, source), source
    )
    return resolved.select(*RESULT_KEY, *RESULT_VALUES, "ingest_seq")


def race_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored results used by the analytic views, with their season and round."""
    results_df = results.race_results(open_source(spark, data_dir))
    return results_df.select(*WEEKEND_KEY, "weekend_name", *RESULT_KEY, *RESULT_VALUES)


def current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current price of each driver."""
    return views.current_prices(open_source(spark, data_dir)["driver_price_changes"])


def load_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the feed into a copy of the store and count its distinct keys by table and outcome.

    Each key that is ``offered`` is either ``inserted``, ``already_stored`` or ``left_out``.
    """
    source = open_source(spark, data_dir)
    store = open_store(spark, output_dir)
    before = store.copy_from(source, NORMALIZED_TABLES)
    feed = Feed.of(source[RAW_TABLE], source["feed_lookups"])
    after = load(store, feed.raw, feed.lookups)
    with bounded_tasks(feed.raw):
        feed = replace(
            feed,
            entrants=materialize(feed.entrants),
            sessions=materialize(feed.sessions),
        )
        return materialize(_key_counts(feed, before, after))


def _key_counts(feed: Feed, before: Snapshot, after: Snapshot) -> DataFrame:
    """Count keys by outcome. Loads are append-only, so one scan of ``after`` covers both snapshots."""

    def build_presence_masks(table: str, keys: DataFrame) -> DataFrame:
        stored = _stored_keys(feed, before, after, table)
        stored_mask = F.when(F.col("is_new"), 0b100).otherwise(0b110)
        tagged = keys.withColumn("place", F.lit(0b001)).union(
            stored.select(*keys.columns, stored_mask)
        )
        return tagged.groupBy(*keys.columns).agg(F.bit_or("place").alias("places"))

    in_feed, in_before, in_after = (
        F.bit_get("places", F.lit(bit)) == 1 for bit in range(3)
    )
    return count_rows(
        {
            (table,): build_presence_masks(table, keys)
            for table, keys in _offered_keys(feed, after).items()
        },
        ["table_name"],
        offered=in_feed,
        inserted=in_after & ~in_before,
        already_stored=in_feed & in_before,
        left_out=in_feed & ~in_after,
    )


def _offered_keys(feed: Feed, snapshot: Snapshot) -> dict[str, DataFrame]:
    """Return the feed's natural keys for each table, whether or not they can be loaded."""
    session_type = map_session_type("session_type_code", "feed_code", "id").alias(
        "session_type_id"
    )
    scoring_df = feed.raw.where(F.col("session_type_code").isin(SCORING_CODES))
    return {
        **{
            table: LOAD_STEPS[table]
            .offered(feed, snapshot)
            .select(*NATURAL_KEYS[table])
            for table in ("countries", "constructors", "circuits")
        },
        "drivers": feed.entrants.where(is_present("first_name")).select(*DRIVER_NAME),
        "race_weekends": feed.sessions.select(*WEEKEND_KEY),
        "race_sessions": feed.sessions.select(*WEEKEND_KEY, session_type).dropna(),
        "session_results": scoring_df.select(*WEEKEND_KEY, session_type, *DRIVER_NAME),
    }


def _stored_keys(
    feed: Feed, before: Snapshot, after: Snapshot, table: str
) -> DataFrame:
    """Return a stored table with ``is_new`` and the natural key columns used by the feed.

    Existing results for weekends absent from the feed affect no count and may be filtered out.
    """
    df = after.with_new_flag(before, table)
    if table == "race_sessions":
        return join_parent(df, after["race_weekends"], ["race_weekend_id"])
    if table != "session_results":
        return df
    sessions = results.sessions_with_weekends(after, SPRINT, RACE)
    matched_sessions = sessions.join(feed.sessions, WEEKEND_KEY, "left_semi")
    df = with_bloom_flag(df, matched_sessions, ["session_id"], "is_named").where(
        "is_new OR is_named"
    )
    return join_parent(df, sessions, ["session_id"]).join(after["drivers"], "driver_id")
