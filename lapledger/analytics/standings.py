"""Championship standings. Unlike the analytic views, these include sprint points."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapledger.domain import RACE
from lapledger.functions.numbers import coalesce_zero
from lapledger.operators.measures import running_max
from lapledger.operators.ordered import score_ranks
from lapledger.runtime.scratch import materialize

# Ties on points are broken by the number of race finishes in these positions, in this order.
COUNTBACK_POSITIONS = {"wins": 1, "seconds": 2, "thirds": 3}


def driver_standings(results: DataFrame) -> DataFrame:
    """Rank drivers within each season, both with and without sprint points."""
    is_race = F.col("session_type_id") == RACE.id
    points = F.col("points_scored")
    totals = results.groupBy("season_year", "driver_id").agg(
        coalesce_zero(F.sum(F.when(is_race, points))).alias("race_points"),
        coalesce_zero(F.sum(F.when(~is_race, points))).alias("sprint_points"),
        F.sum(points).alias("total_points"),
        *(
            F.count_if(is_race & (F.col("finish_position") == position)).alias(name)
            for name, position in COUNTBACK_POSITIONS.items()
        ),
    )
    totals = materialize(totals)
    season_keys = ["season_year"]
    rank_cols = ["total_points", *COUNTBACK_POSITIONS]
    race_rank_cols = ["race_points", *COUNTBACK_POSITIONS]
    standings = score_ranks(
        totals, season_keys, rank_cols, "standing", lead=running_max("total_points")
    )
    race_standings = score_ranks(
        totals, season_keys, race_rank_cols, "race_only_standing"
    )
    points_gap = (F.col("lead") - F.col("total_points")).cast("decimal(15,2)")
    return (
        totals.join(standings, season_keys + rank_cols)
        .join(race_standings, season_keys + race_rank_cols)
        .select(
            *totals.columns,
            "standing",
            "race_only_standing",
            points_gap.alias("points_behind"),
        )
    )


def constructor_standings(results: DataFrame) -> DataFrame:
    """Return monthly snapshots of each season's constructor standings, with places gained.

    A constructor appears in every snapshot from its first month on, even if it did not race. Window
    partitions and collected arrays stay small: both are bounded by the number of months in a season.
    """
    group_keys = ["season_year", "constructor_id"]
    monthly_points = materialize(
        results.where(F.col("start_date").isNotNull())
        .groupBy(*group_keys, F.trunc("start_date", "month").alias("month_start"))
        .agg(F.sum("points_scored").alias("points"))
    )
    season_months = monthly_points.groupBy("season_year").agg(
        F.collect_set("month_start").alias("months")
    )
    season_window = Window.partitionBy(*group_keys).orderBy("month_start")
    snapshots = (
        monthly_points.groupBy(*group_keys)
        .agg(
            F.min("month_start").alias("first_month"),
            F.map_from_entries(F.collect_list(F.struct("month_start", "points"))).alias(
                "scored"
            ),
        )
        .join(season_months, "season_year")
        .withColumn("month_start", F.explode("months"))
        .where(F.col("month_start") >= F.col("first_month"))
        .select(
            "season_year",
            "month_start",
            "constructor_id",
            coalesce_zero(F.try_element_at("scored", "month_start")).alias(
                "month_points"
            ),
        )
        .withColumn(
            "season_points",
            F.sum("month_points").over(season_window).cast("decimal(15,2)"),
        )
    )
    month_keys = ["season_year", "month_start"]
    standings = score_ranks(snapshots, month_keys, ["season_points"], "standing")
    places_gained = F.lag("standing").over(season_window) - F.col("standing")
    return snapshots.join(standings, [*month_keys, "season_points"]).select(
        *snapshots.columns, "standing", places_gained.alias("places_gained")
    )
