"""Query entry points that run the audits against a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapledger.plans.extract import RAW_TABLE
from lapledger.quality import coverage, feed, identity, integrity
from lapledger.runtime.session import run_concurrently
from lapledger.sources.catalog import open_source
from lapledger.sources.schemas import LAYERS
from lapledger.sources.store import open_store


def session_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, unplanned and duplicate feed data per session."""
    source = open_source(spark, data_dir)
    return feed.session_load_audit(source[RAW_TABLE], source["event_schedule"])


def round_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rounds still need to be extracted or loaded."""
    return coverage.round_coverage(open_source(spark, data_dir))


def staging_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw rows that would fail a strict cast, and return each invalid cell."""
    raw = open_source(spark, data_dir)[RAW_TABLE]
    quarantined = feed.quarantine_uncastable(open_store(spark, output_dir), raw)
    return feed.uncastable_cells(quarantined[feed.UNCASTABLE_TABLE])


def unmapped_feed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country codes and event names missing from the lookups."""
    source = open_source(spark, data_dir)
    return feed.unmapped_feed_values(source[RAW_TABLE], source["feed_lookups"])


def status_bucket_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the feed's status texts map to outcomes."""
    return feed.status_bucket_audit(open_source(spark, data_dir)[RAW_TABLE])


def approx_frequent_feed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams, events and countries that occur in at least 1% of feed rows."""
    return feed.frequent_values(open_source(spark, data_dir)[RAW_TABLE])


def source_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each normalized table's schema, then count null and orphaned foreign keys."""
    validated_tables = run_concurrently(
        spark, open_source(spark, data_dir).checked, LAYERS["oltp"]
    )
    return integrity.foreign_key_audit(validated_tables)


def natural_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and conflicting natural keys in each normalized table."""
    return integrity.natural_key_audit(open_source(spark, data_dir))


def classification_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing or duplicate positions and inconsistent points in each stored sprint and race."""
    return integrity.classification_audit(
        open_source(spark, data_dir)["session_results"]
    )


def duplicate_driver_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of stored drivers whose names are exact or fuzzy matches."""
    return identity.duplicate_driver_candidates(open_source(spark, data_dir)["drivers"])


def driver_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the feed's driver refs and name spellings into one identity per driver."""
    return identity.driver_identity_clusters(open_source(spark, data_dir)[RAW_TABLE])


def team_name_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name history of each team in the feed."""
    source = open_source(spark, data_dir)
    return identity.team_name_lineage(source[RAW_TABLE], source["constructors"])
