"""Driver stints, streaks and form trends. Missed rounds do not break a sequence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lapledger.domain import FORM_RACES, WEEKEND_KEY
from lapledger.functions.numbers import (
    unscaled_to_decimal,
    coalesce_zero,
    rounded_quotient,
    rounded_ratio,
    to_hundredths,
)
from lapledger.operators.measures import row_number
from lapledger.operators.ordered import (
    OrderedGroups,
    ordered_groups,
    scan_sequence,
    with_run_ids,
)
from lapledger.plans.results import race_results, result_driver_ids
from lapledger.sources.tables import TableProvider


def _group_races_by_driver(
    tables: TableProvider, *columns: Column | str
) -> OrderedGroups:
    races = race_results(tables).select("driver_id", *WEEKEND_KEY, *columns)
    return ordered_groups(races, ["driver_id"], WEEKEND_KEY, result_driver_ids(tables))


def driver_seat_stints(tables: TableProvider) -> DataFrame:
    """Return each driver's constructor stints. Rejoining a constructor starts a new stint."""
    driver_races = _group_races_by_driver(tables, "constructor_id", "points_scored")
    stints = with_run_ids(driver_races, "constructor_id", "stint_number")
    first_race = F.min(F.struct(*WEEKEND_KEY))
    last_race = F.max(F.struct(*WEEKEND_KEY))
    return stints.groupBy("driver_id", "stint_number", "constructor_id").agg(
        first_race["season_year"].alias("first_season"),
        first_race["round_number"].alias("first_round"),
        last_race["season_year"].alias("last_season"),
        last_race["round_number"].alias("last_round"),
        F.count("*").alias("races"),
        F.sum("points_scored").alias("total_points"),
    )


def scoring_streaks(tables: TableProvider) -> DataFrame:
    """Return each driver's longest and current scoring streaks and longest scoreless streak."""
    driver_races = _group_races_by_driver(
        tables, (F.col("points_scored") > 0).alias("scored")
    )
    streaks = (
        with_run_ids(driver_races, "scored", "run")
        .groupBy("driver_id", "run", "scored")
        .agg(F.count("*").alias("length"), F.min(F.struct(*WEEKEND_KEY)).alias("start"))
    )
    scored, length = F.col("scored"), F.col("length")
    longest_streak_start = F.min(F.when(scored, F.struct(-length, "start")))["start"]
    return streaks.groupBy("driver_id").agg(
        F.sum(length).alias("races"),
        coalesce_zero(F.max(F.when(scored, length))).alias("longest_streak"),
        longest_streak_start["season_year"].alias("streak_season"),
        longest_streak_start["round_number"].alias("streak_round"),
        coalesce_zero(F.max(F.when(~scored, length))).alias("longest_drought"),
        coalesce_zero(F.max_by(F.when(scored, length), "run")).alias("current_streak"),
    )


def form_movers(tables: TableProvider, window_size: int = FORM_RACES) -> DataFrame:
    """Compare the last two windows of ``window_size`` races for each driver and season.

    Includes the full-season points slope. Driver seasons without two full windows are excluded.
    """
    group_keys = ["driver_id", "season_year"]
    races = race_results(tables).select(
        *group_keys,
        "points_scored",
        F.bitwise_not("round_number").alias("reversed_round"),
    )
    numbered = scan_sequence(
        races, group_keys, "reversed_round", races_ago=row_number()
    )
    races_ago = F.col("races_ago")
    points = F.col("points_scored")
    recent = F.sum(F.when(races_ago <= window_size, points))
    earlier = F.sum(F.when(races_ago.between(window_size + 1, 2 * window_size), points))
    trend = (
        F.when(recent > earlier, "up").when(recent < earlier, "down").otherwise("flat")
    )
    return (
        numbered.groupBy(*group_keys)
        .agg(
            F.count("*").alias("races"),
            rounded_ratio(recent, F.lit(window_size), DecimalType(7, 3)).alias(
                "recent_avg"
            ),
            rounded_ratio(earlier, F.lit(window_size), DecimalType(7, 3)).alias(
                "earlier_avg"
            ),
            trend.alias("trend"),
            _points_slope(points, races_ago).alias("points_slope"),
        )
        .where(F.col("races") >= 2 * window_size)
    )


def _points_slope(points: Column, races_ago: Column) -> Column:
    """Aggregate the least-squares points slope, rounded to four decimals with integer arithmetic.

    With races k = n down to 1 and points y, the slope is ``6((n + 1) Σy - 2 Σky) / (n³ - n)``.
    """
    n = F.count("*").cast("decimal(11,0)")
    hundredths = to_hundredths(points)
    weighted_sum = F.sum((races_ago * hundredths).cast("decimal(18,0)"))
    numerator = 600 * ((n + 1) * F.sum(hundredths) - 2 * weighted_sum)
    return unscaled_to_decimal(
        rounded_quotient(numerator, n * n * n - n), DecimalType(9, 4)
    )
