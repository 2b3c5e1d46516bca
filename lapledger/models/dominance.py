"""PageRank over head-to-head finishes, so that beating strong drivers counts more.

A driver contributes an equal share of their score to everyone who beat them, once per defeat. A
driver's incoming contribution from a race is then a running sum over the positions behind them, so
pairwise edges are never materialized. The scores of unbeaten drivers (dangling nodes) are
redistributed uniformly, which is equivalent to dropping them and normalizing to a mean of 1.

Races are bundled once, so each iteration shuffles one row per driver and bundle, not one per result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.functions.racing import finished
from lapledger.models.bundles import (
    explode_bundle_members,
    bundle_races,
    compute_bundle_contributions,
)
from lapledger.models.fields import (
    RACE_POSITION_KEY,
    sum_over_lower_finishers,
    with_field_counts,
)
from lapledger.operators.fixed_point import solve_fixed_point
from lapledger.operators.joins import join_aggregate
from lapledger.runtime.scratch import materialize
from lapledger.runtime.sizing import bounded_tasks, groups_fit_in_task, max_task_rows

DAMPING = 0.85


def driver_dominance_scores(results: DataFrame) -> DataFrame:
    """Return each finisher's head-to-head counts (``times_ahead``, ``times_behind``) and PageRank ``score``."""
    finishers = results.where(finished() & F.col("finish_position").isNotNull())
    with bounded_tasks(results):
        small_races, large_races = _split_by_race_size(
            materialize(finishers.select(*RACE_POSITION_KEY, "driver_id"))
        )
        bundles = bundle_races(small_races)
        members = explode_bundle_members(bundles)
        counts = members.select("driver_id", "beat", "lost_to")
        if large_races is not None:
            counts = counts.union(with_field_counts(large_races).select(counts.columns))
        totals = F.sum("beat").alias("times_ahead"), F.sum("lost_to").alias(
            "times_behind"
        )
        drivers = materialize(counts.groupBy("driver_id").agg(*totals))

    def propagate_scores(scores: DataFrame) -> DataFrame:
        share = F.try_divide("value", "times_behind").alias("share")
        shares = scores.join(drivers, "driver_id").select("driver_id", share)
        contributions = compute_bundle_contributions(
            bundles, members.join(shares, "driver_id")
        )
        if large_races is not None:
            contributions = contributions.union(
                _compute_large_race_contributions(large_races, shares)
            )
        return contributions.groupBy("driver_id").agg(
            (DAMPING * F.sum("received")).alias("value")
        )

    base_scores = drivers.select("driver_id", F.lit(1 - DAMPING).alias("constant"))
    scores = solve_fixed_point(base_scores, "driver_id", propagate_scores)
    normalized_score = (F.col("value") / scores.agg(F.avg("value")).scalar()).alias(
        "score"
    )
    return drivers.join(scores.select("driver_id", normalized_score), "driver_id")


def _split_by_race_size(finishers: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split finishers into races that fit in one task and oversized races (``None`` if there are none)."""
    if groups_fit_in_task(finishers.select("session_id")):
        return finishers, None
    race_sizes = finishers.groupBy("session_id").count()
    large_sessions = materialize(
        race_sizes.where(F.col("count") > max_task_rows(finishers.sparkSession))
    )
    large_races = materialize(finishers.join(large_sessions, "session_id", "left_semi"))
    return finishers.join(large_sessions, "session_id", "left_anti"), large_races


def _compute_large_race_contributions(
    finishers: DataFrame, shares: DataFrame
) -> DataFrame:
    entries = join_aggregate(finishers, shares, ["driver_id"])
    position_shares = entries.groupBy(*RACE_POSITION_KEY).agg(
        F.sum("share").alias("share")
    )
    contributions = finishers.join(
        position_shares.withColumn("received", sum_over_lower_finishers("share")),
        RACE_POSITION_KEY,
    )
    return contributions.select("driver_id", "received")
