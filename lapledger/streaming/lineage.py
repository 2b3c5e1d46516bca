"""Row-level lineage: the load outcome of every feed record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.domain import SCORING_CODES, SESSION_KEY
from lapledger.operators.joins import join_aggregate
from lapledger.plans import entities
from lapledger.plans.entities import RESULT_KEY
from lapledger.plans.quarantine import QUARANTINE_TABLE
from lapledger.plans.staging import cast_feed
from lapledger.runtime.scratch import materialize
from lapledger.runtime.sizing import bounded_tasks
from lapledger.sources.store import Snapshot


def build_feed_lineage(raw: DataFrame, before: Snapshot, after: Snapshot) -> DataFrame:
    """Return one row per ``ingest_seq`` with its ``copies`` count and load outcome between two snapshots.

    The outcome (``fate``) is ``not_a_result``, ``rejected`` with a ``reason``, ``already_stored``,
    ``loaded``, or a ``later_version`` of a loaded row. The last three include ``stored_points``.
    """
    resolved = entities.with_parent_ids(
        entities.result_deliveries(cast_feed(raw)), after
    )
    with bounded_tasks(raw):
        resolved = materialize(resolved.select("ingest_seq", *RESULT_KEY).distinct())
    results = (
        resolved.groupBy(*RESULT_KEY)
        .agg(F.min("ingest_seq").alias("first_seq"))
        .join(after.with_new_flag(before, "session_results"), RESULT_KEY)
    )
    load_outcome = (
        F.when(F.col("reason").isNotNull(), "rejected")
        .when(~F.col("is_new"), "already_stored")
        .when(F.col("ingest_seq") == F.col("first_seq"), "loaded")
        .otherwise("later_version")
    )
    record_counts = raw.groupBy("ingest_seq", *SESSION_KEY).agg(
        F.count("*").alias("copies")
    )
    is_non_scoring = F.coalesce(
        ~F.col("session_type_code").isin(SCORING_CODES), F.lit(False)
    )
    non_scoring = record_counts.where(is_non_scoring).withColumn(
        "fate", F.lit("not_a_result")
    )
    rejection_reasons = after[QUARANTINE_TABLE].select("ingest_seq", "reason")
    lineage = record_counts.where(~is_non_scoring).join(
        rejection_reasons, "ingest_seq", "left"
    )
    lineage = lineage.join(
        join_aggregate(resolved, results, RESULT_KEY), "ingest_seq", "left"
    )
    points = F.col("points_scored").alias("stored_points")
    lineage = lineage.select(
        *record_counts.columns, load_outcome.alias("fate"), "reason", points
    )
    return lineage.unionByName(non_scoring, allowMissingColumns=True)
