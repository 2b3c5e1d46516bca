"""Staging layer: rename and cast raw feed columns to the warehouse schema, preserving all rows."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.domain import DRIVER_NAME, SESSION_KEY
from lapledger.functions.numbers import (
    nanos_to_seconds,
    parse_smallint,
    round_to_points,
    round_to_smallint,
)
from lapledger.functions.racing import StatusRules, classify_status
from lapledger.functions.text import has_driver_name

STAGING_VIEW = "stage_session_results"

# Natural key of a driver's result in the feed. Rows sharing a key are versions of the same result.
FEED_RESULT_KEY = [*SESSION_KEY, *DRIVER_NAME]


@cache
def _typed_columns(rules: StatusRules) -> tuple[Column | str, ...]:
    return (
        "ingest_seq",
        *SESSION_KEY,
        "event_name",
        "session_start",
        F.col("driver_ref").alias("feed_driver_id"),
        parse_smallint(F.col("driver_number")).alias("driver_number"),
        *DRIVER_NAME,
        "full_name",
        F.col("abbreviation").alias("driver_abbreviation"),
        "country_code",
        F.col("team_ref").alias("feed_team_id"),
        "team_name",
        round_to_smallint(F.col("result_position")).alias("finish_position"),
        round_to_smallint(F.col("grid_position")).alias("grid_position"),
        "classified_position",
        *(
            nanos_to_seconds(F.col(name)).alias(f"{name}_seconds")
            for name in ("q1", "q2", "q3")
        ),
        nanos_to_seconds(F.col("race_time")).alias("total_time_seconds"),
        classify_status(F.col("status_text"), rules).alias("outcome_status"),
        F.col("status_text").alias("original_status"),
        round_to_points(F.col("points")).alias("points_scored"),
        round_to_smallint(F.col("laps")).alias("laps_completed"),
    )


def cast_feed(raw_df: DataFrame, rules: StatusRules = StatusRules()) -> DataFrame:
    """Select and cast the staging columns, keeping the raw types of the session key.

    Values that cannot be cast become null so that one invalid value cannot fail a load;
    ``lapledger.quality.feed`` detects those values. Also supports streaming DataFrames.
    """
    return raw_df.select(*_typed_columns(rules))


def stage_session_results(
    raw_df: DataFrame, rules: StatusRules = StatusRules()
) -> DataFrame:
    """Build the staging model: one typed row per raw row, with no filtering or deduplication."""
    return cast_feed(raw_df, rules).withColumn(
        "season_year", F.col("season_year").try_cast("int")
    )


def results_with_driver_name(raw_df: DataFrame, *session_codes: str) -> DataFrame:
    """Return typed rows that have a driver name, optionally filtered by session type code."""
    df = cast_feed(raw_df).where(has_driver_name())
    return (
        df.where(F.col("session_type_code").isin(*session_codes))
        if session_codes
        else df
    )
