"""Teammate analytics. Teammates are drivers with results for the same session and constructor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.operators.components import with_component
from lapledger.operators.joins import join_many_to_many, join_aggregate, member_pairs
from lapledger.plans.results import race_results
from lapledger.runtime.scratch import materialize
from lapledger.runtime.sizing import max_paired_rows
from lapledger.sources.tables import TableProvider

TEAM_SESSION_KEY = ["session_id", "constructor_id"]

# A pit-lane start is stored as position 0 and ranks behind every grid slot.
_PIT_LANE_START_POSITION = 2**15


def teammate_head_to_head(tables: TableProvider) -> DataFrame:
    """Compare start positions, finish positions and points for each teammate pair and season.

    The report needs every pair. Pairs are generated per race and constructor rather than per
    constructor alone, so a team that enters every championship does not become a hot key.
    """
    start_position = F.col("start_position")
    car = F.struct(
        "driver_id",
        "points_scored",
        F.col("finish_position").alias("finished"),
        F.when(start_position == 0, _PIT_LANE_START_POSITION)
        .otherwise(start_position)
        .alias("started"),
    )
    cars = race_results(tables).withColumn("car", car)
    session_entries = tables["session_results"].select("session_id")

    def count_ahead(metric: str, side: str, other_side: str) -> Column:
        is_ahead = F.col(f"{side}.{metric}") < F.col(f"{other_side}.{metric}")
        return F.count_if(is_ahead).alias(f"{side}_{metric}_ahead")

    return (
        member_pairs(
            cars, ["season_year", *TEAM_SESSION_KEY], "car", bound=session_entries
        )
        .groupBy(
            "season_year",
            "constructor_id",
            F.col("a.driver_id").alias("driver_id_a"),
            F.col("b.driver_id").alias("driver_id_b"),
        )
        .agg(
            F.count("*").alias("races"),
            count_ahead("finished", "a", "b"),
            count_ahead("finished", "b", "a"),
            count_ahead("started", "a", "b"),
            count_ahead("started", "b", "a"),
            F.sum("a.points_scored").alias("points_a"),
            F.sum("b.points_scored").alias("points_b"),
        )
    )


def teammate_networks(session_results: DataFrame) -> DataFrame:
    """Return each driver's teammate count and connected component in the teammate graph."""
    team_members = _get_distinct_team_members(session_results)
    driver_components = materialize(
        with_component(team_members, ["crew"], "driver_id")
        .select("driver_id", "component")
        .distinct()
    )
    networks = driver_components.groupBy("component").agg(
        F.min("driver_id").alias("network_id"), F.count("*").alias("network_size")
    )
    return (
        join_aggregate(driver_components, networks, ["component"])
        .join(_count_teammates(team_members), "driver_id")
        .select("driver_id", "teammates", "network_id", "network_size")
    )


def _get_distinct_team_members(session_results: DataFrame) -> DataFrame:
    """Return ``crew`` (team key), ``driver_id`` and ``crew_size``, deduplicating repeated pairs."""
    teams = materialize(
        session_results.groupBy(*TEAM_SESSION_KEY)
        .agg(
            F.min("driver_id").alias("low"),
            F.max("driver_id").alias("high"),
            F.count("*").alias("crew_size"),
        )
        .withColumns(
            {
                key: F.when(F.col("crew_size") > 2, F.col(key))
                for key in TEAM_SESSION_KEY
            }
        )
        .distinct()
    )
    team_key = F.struct("low", "high", *TEAM_SESSION_KEY).alias("crew")
    small_team_members = teams.where(F.col("crew_size") <= 2).select(
        team_key,
        F.explode(F.array_distinct(F.array("low", "high"))).alias("driver_id"),
        "crew_size",
    )
    large_teams = teams.where(F.col("crew_size") > 2)
    if large_teams.isEmpty():
        return small_team_members
    large_team_members = session_results.join(large_teams, TEAM_SESSION_KEY).select(
        team_key, "driver_id", "crew_size"
    )
    return small_team_members.union(large_team_members)


def _count_teammates(team_members: DataFrame) -> DataFrame:
    """Count distinct ``teammates`` per driver without generating driver pairs for skewed teams.

    A team is skewed if its self-join would overload a task. Drivers in the same set of skewed
    teams share those teams' members, so the members are counted once per set.
    """
    is_skewed = F.col("crew_size") > max_paired_rows(team_members.sparkSession)
    regular_members = team_members.where(~is_skewed).select("crew", "driver_id")
    pairs = (
        regular_members.join(regular_members.toDF("crew", "other_id"), "crew")
        .drop("crew")
        .distinct()
    )
    if team_members.where(is_skewed).isEmpty():
        return pairs.groupBy("driver_id").agg((F.count("*") - 1).alias("teammates"))

    # Identify each set of skewed teams by a 128-bit digest to keep the key size constant.
    skewed_members = materialize(
        team_members.where(is_skewed).select("crew", "driver_id")
    )
    digest = F.array(*(F.bit_xor(F.xxhash64(F.lit(seed), "crew")) for seed in range(2)))
    driver_digests = materialize(
        skewed_members.groupBy("driver_id").agg(digest.alias("crowds"))
    )
    group_sizes = materialize(
        skewed_members.join(driver_digests, "driver_id")
        .groupBy("crew", "crowds")
        .count()
    )
    skewed_counts = (
        join_many_to_many(
            group_sizes.drop("count"),
            group_sizes.withColumnRenamed("crowds", "others"),
            ["crew"],
        )
        .drop("crew")
        .distinct()
        .groupBy("crowds")
        .agg(F.sum("count").alias("people"))
    )
    counted_pairs = pairs.join(skewed_members, "driver_id").join(
        skewed_members.toDF("crew", "other_id"), ["crew", "other_id"], "left_semi"
    )
    uncounted_pairs = pairs.join(counted_pairs, ["driver_id", "other_id"], "left_anti")
    counts = join_aggregate(driver_digests, skewed_counts, ["crowds"]).select(
        "driver_id", "people"
    )
    counts = counts.union(uncounted_pairs.select("driver_id", F.lit(1)))
    return counts.groupBy("driver_id").agg((F.sum("people") - 1).alias("teammates"))
