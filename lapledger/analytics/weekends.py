"""Race weekend analytics, including the practice and qualifying rows that the load excludes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapledger.domain import (
    DRIVER_NAME,
    PRACTICE_CODES,
    QUALIFYING,
    RACE,
    SHOOTOUT_CODE,
    SPRINT,
    WEEKEND_KEY,
)
from lapledger.functions.dates import date_key, utc_date
from lapledger.functions.numbers import nanos_to_seconds, coalesce_zero, safe_divide
from lapledger.functions.racing import decode_outcome, encode_outcome
from lapledger.functions.text import has_driver_name
from lapledger.operators.joins import join_aggregate
from lapledger.operators.keyed import first_per_key
from lapledger.plans.staging import results_with_driver_name
from lapledger.plans.star import FIRST_DAY, LAST_DAY, date_spine
from lapledger.runtime.scratch import materialize_if_large

DRIVER_WEEKEND_KEY = [*WEEKEND_KEY, *DRIVER_NAME]


def qualifying_gap_to_pole(raw: DataFrame) -> DataFrame:
    """Return each driver's best qualifying lap and its gap to the round's fastest lap.

    Rows are deduplicated per driver and weekend, keeping the first ingested.
    """
    laps = {segment: F.col(f"q{segment}") for segment in (1, 2, 3)}
    qualifying_results = raw.where(
        (F.col("session_type_code") == QUALIFYING.feed_code) & has_driver_name()
    ).select(
        *DRIVER_WEEKEND_KEY,
        "ingest_seq",
        coalesce_zero(
            F.greatest(*(F.when(lap > 0, n) for n, lap in laps.items()))
        ).alias("last_segment"),
        F.least(*(F.when(lap > 0, lap) for lap in laps.values())).alias("best"),
    )
    best_laps = materialize_if_large(
        first_per_key(qualifying_results, DRIVER_WEEKEND_KEY, "ingest_seq")
    )
    pole_times = best_laps.groupBy(*WEEKEND_KEY).agg(F.min("best").alias("pole"))
    gap = F.col("best") - F.col("pole")
    return join_aggregate(best_laps, pole_times, WEEKEND_KEY).select(
        *DRIVER_WEEKEND_KEY,
        "last_segment",
        nanos_to_seconds(F.col("best")).alias("best_seconds"),
        nanos_to_seconds(gap).alias("gap_seconds"),
        (100 * safe_divide(gap, F.col("pole"))).alias("gap_percent"),
    )


def first_ingested_value(column: str, session_code: str) -> Column:
    """Aggregate ``column`` to its first ingested value for a session code, or null if none matches."""
    return F.min_by(
        column, F.when(F.col("session_type_code") == session_code, F.col("ingest_seq"))
    )


def weekend_scorecard(raw: DataFrame) -> DataFrame:
    """Return one row per driver and weekend, deduplicating and pivoting sessions in one shuffle."""
    practice_flags = [
        F.max(F.col("session_type_code") == code).cast("bigint")
        for code in PRACTICE_CODES
    ]
    points = [
        coalesce_zero(first_ingested_value("points_scored", session.feed_code))
        for session in (SPRINT, RACE)
    ]
    return (
        results_with_driver_name(raw)
        .withColumn("outcome", encode_outcome(F.col("outcome_status")))
        .groupBy(*DRIVER_WEEKEND_KEY)
        .agg(
            sum(practice_flags).alias("practice_sessions"),
            first_ingested_value("finish_position", QUALIFYING.feed_code).alias(
                "qualifying_position"
            ),
            first_ingested_value("finish_position", SHOOTOUT_CODE).alias(
                "shootout_position"
            ),
            first_ingested_value("finish_position", SPRINT.feed_code).alias(
                "sprint_position"
            ),
            first_ingested_value("finish_position", RACE.feed_code).alias(
                "race_position"
            ),
            decode_outcome(first_ingested_value("outcome", RACE.feed_code)).alias(
                "race_outcome"
            ),
            sum(points).cast("decimal(7,2)").alias("weekend_points"),
        )
    )


def race_calendar_flags(
    weekends: DataFrame,
    sessions: DataFrame,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
) -> DataFrame:
    """Count the active race weekends and the races on each calendar day.

    Each weekend emits +1 on its first day and -1 on the day after its last, so even a weekend with
    a bad date produces only two rows. The running sum is computed over one row per calendar day.
    """
    session_date = utc_date(F.col("start_datetime"))
    session_ranges = sessions.groupBy("race_weekend_id").agg(
        F.min(session_date).alias("first_session"),
        F.max(session_date).alias("last_session"),
    )
    weekend_ranges = weekends.join(session_ranges, "race_weekend_id", "left")
    range_start = F.least("start_date", "first_session")
    range_end_exclusive = F.date_add(F.greatest("start_date", "last_session"), 1)
    races = sessions.where(F.col("session_type_id") == RACE.id).join(
        weekends, "race_weekend_id", "left_semi"
    )
    first_day, last_day = (
        F.lit(str(bound)).cast("date") for bound in (start_date, end_date)
    )

    def explode_events(df: DataFrame, *deltas: tuple[Column, int, int]) -> DataFrame:
        events = [
            F.struct(
                day.alias("day"),
                F.lit(weekend_delta).alias("opened"),
                F.lit(race_count).alias("races"),
            )
            for day, weekend_delta, race_count in deltas
        ]
        return df.select(F.inline(F.array(*events)))

    daily_totals = (
        explode_events(
            date_spine(weekends.sparkSession, start_date, end_date),
            (F.col("full_date"), 0, 0),
        )
        .union(
            explode_events(
                weekend_ranges, (range_start, 1, 0), (range_end_exclusive, -1, 0)
            )
        )
        .union(
            explode_events(races.where(session_date >= first_day), (session_date, 0, 1))
        )
        .where(F.col("day") <= last_day)
        .groupBy(date_key(F.greatest("day", first_day)).alias("date_key"))
        .agg(F.sum("opened").alias("opened"), F.sum("races").alias("races"))
    )
    active_count = F.sum("opened").over(Window.orderBy("date_key"))
    return daily_totals.select(
        "date_key",
        active_count.alias("active_weekends"),
        "races",
        (active_count > 0).alias("is_race_weekend"),
    )
