"""Query entry points that replay a source table through a streaming job and return its output.

The output is written to a store in ``output_dir``, or in a scratch directory by default.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapledger.plans.extract import RAW_TABLE
from lapledger.plans.load import NORMALIZED_TABLES
from lapledger.plans.results import with_natural_keys
from lapledger.plans.staging import STAGING_VIEW, stage_session_results
from lapledger.plans.warehouse import Warehouse
from lapledger.runtime.scratch import scratch_dir
from lapledger.sources.catalog import open_source
from lapledger.sources.store import open_store
from lapledger.sources.tables import publish
from lapledger.streaming import aggregates, feed
from lapledger.streaming.lineage import build_feed_lineage
from lapledger.streaming.replay import replay


def stream_stage_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage result files as they arrive, deduplicating redelivered rows."""
    source = open_source(spark, data_dir)
    store = open_store(spark, output_dir)
    return replay(source, RAW_TABLE, feed.stage_results, store)[feed.STAGED_TABLE]


def stream_load_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load a copy of the normalized tables and return the inserted results."""
    source = open_source(spark, data_dir)
    store = open_store(spark, output_dir)
    before = store.copy_from(source, NORMALIZED_TABLES)
    job_factory = partial(feed.load_results, lookups=source["feed_lookups"])
    after = replay(source, RAW_TABLE, job_factory, store)
    return with_natural_keys(after.added_since(before, "session_results"), after)


def stream_feed_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the feed into the raw and normalized tables and return row-level lineage."""
    source = open_source(spark, data_dir)
    warehouse = Warehouse(spark, output_dir or scratch_dir(spark, "warehouse"))
    warehouse.raw.copy_from(source, ["feed_lookups"])
    before = warehouse.oltp.copy_from(source, NORMALIZED_TABLES)
    job_factory = partial(feed.follow_feed, warehouse=warehouse)
    raw = replay(source, RAW_TABLE, job_factory, warehouse.raw, interrupted=1)[
        RAW_TABLE
    ]
    publish(stage_session_results(raw), STAGING_VIEW)
    return build_feed_lineage(raw, before, warehouse.oltp.snapshot())


def stream_driver_form(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each driver's season points and five-race form, with corrections applied."""
    source = open_source(spark, data_dir)
    store = open_store(spark, output_dir)
    return feed.DRIVER_FORM.read(replay(source, RAW_TABLE, feed.driver_form, store))


def stream_correction_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return an alert for every feed record that changes a sprint or race result."""
    source = open_source(spark, data_dir)
    store = open_store(spark, output_dir)
    return replay(source, RAW_TABLE, feed.correction_alerts, store)[feed.ALERTS_TABLE]


def stream_qualifying_race_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pair each driver's qualifying result with their race result."""
    source = open_source(spark, data_dir)
    store = open_store(spark, output_dir)
    return replay(source, RAW_TABLE, feed.qualifying_race_pairs, store)[
        feed.PAIRS_TABLE
    ]


def stream_constructor_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate constructor performance per race as results stream in."""
    source = open_source(spark, data_dir)
    store = open_store(spark, output_dir)
    job_factory = partial(aggregates.constructor_performance, tables=source)
    return aggregates.CONSTRUCTOR_PERFORMANCE.read(
        replay(source, "session_results", job_factory, store)
    )


def stream_latest_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each driver's current price, handling late and duplicate price changes."""
    source = open_source(spark, data_dir)
    store = open_store(spark, output_dir)
    snapshot = replay(source, "driver_price_changes", aggregates.latest_prices, store)
    return aggregates.CURRENT_PRICES.read(snapshot)


def stream_price_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return four-week OHLC price bars per driver."""
    source = open_source(spark, data_dir)
    store = open_store(spark, output_dir)
    snapshot = replay(source, "driver_price_changes", aggregates.price_bars, store)
    return aggregates.PRICE_BARS.read(snapshot)
