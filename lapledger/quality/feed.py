"""Audits of the raw feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.domain import DRIVER_NAME, SCORING_CODES, SESSION_KEY, WEEKEND_KEY
from lapledger.functions.numbers import (
    is_integer_text,
    parse_smallint,
    round_to_points,
    round_to_smallint,
    safe_divide,
)
from lapledger.functions.racing import classify_status
from lapledger.functions.text import has_driver_name, is_present
from lapledger.sources.store import Snapshot, Store

CLEAN_TABLE = "clean_session_results"
UNCASTABLE_TABLE = "uncastable_session_results"

# Columns in which a few hot keys can account for a large share of the feed and cause join skew.
SKEW_PRONE_COLUMNS = ("team_name", "event_name", "country_code")


def session_load_audit(raw: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return each session's ingestion counts and state: ``loaded``, ``unplanned`` or ``missing``.

    A planned session is reported as missing only if other rows for its round have been ingested.
    """
    driver = F.when(has_driver_name(), F.struct(*DRIVER_NAME))
    ingested = raw.groupBy(*SESSION_KEY).agg(
        F.count("*").alias("raw_rows"),
        F.count_distinct("ingest_seq").alias("distinct_rows"),
        F.count_distinct(driver).alias("named_drivers"),
        F.min("ingest_seq").alias("first_ingest_seq"),
        F.max("ingest_seq").alias("last_ingest_seq"),
    )
    planned = (
        schedule.join(raw.select(*WEEKEND_KEY).distinct(), WEEKEND_KEY, "left_semi")
        .withColumn(
            "session_type_code", F.explode("planned_sessions.session_type_code")
        )
        .where(F.col("session_type_code").isNotNull())
        .select(*SESSION_KEY, F.lit(True).alias("is_planned"))
        .distinct()
    )
    load_state = (
        F.when(F.col("raw_rows") == 0, "missing")
        .when(F.col("is_planned"), "loaded")
        .otherwise("unplanned")
    )
    return (
        ingested.join(planned, SESSION_KEY, "full")
        .fillna(0, ["raw_rows", "distinct_rows", "named_drivers"])
        .select(*ingested.columns, load_state.alias("load_state"))
    )


def cast_problems() -> dict[str, Column]:
    """Map raw columns to the reason staging casts a value to null: ``malformed`` or ``out_of_range``."""
    number = F.col("driver_number")
    problems = {
        "driver_number": F.when(~is_integer_text(number), "malformed").when(
            number.isNotNull() & parse_smallint(number).isNull(), "out_of_range"
        )
    }
    casts = dict.fromkeys(
        ("result_position", "grid_position", "laps"), round_to_smallint
    )
    for column, cast in (casts | {"points": round_to_points}).items():
        value = F.col(column)
        cast_failed = value.isNotNull() & ~F.isnan(value) & cast(value).isNull()
        problems[column] = F.when(cast_failed, "out_of_range")
    return problems


def uncastable_cells(raw: DataFrame) -> DataFrame:
    """Return one row per ingested record and column whose value fails to cast in staging."""
    problems = cast_problems()
    id_columns = ["ingest_seq", *SESSION_KEY]
    cells = raw.withColumns(problems).unpivot(
        id_columns, list(problems), "column_name", "problem"
    )
    invalid_cells = cells.where(F.col("problem").isNotNull())
    return invalid_cells.select(
        "ingest_seq", "column_name", "problem", *SESSION_KEY
    ).distinct()


def quarantine_uncastable(store: Store, raw: DataFrame) -> Snapshot:
    """Write clean rows and rows with uncastable values to separate tables in a single commit."""
    is_clean = F.coalesce(*cast_problems().values()).isNull()
    tables = {CLEAN_TABLE: raw.where(is_clean), UNCASTABLE_TABLE: raw.where(~is_clean)}
    return store.copy_from(tables, tables)


def unmapped_feed_values(raw: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return country codes and event names missing from the lookups, with row and session counts."""
    values = raw.select(
        *SESSION_KEY,
        "ingest_seq",
        F.when(is_present("country_code"), F.col("country_code")).alias("country"),
        F.col("event_name").alias("event"),
    ).unpivot([*SESSION_KEY, "ingest_seq"], ["country", "event"], "kind", "feed_value")
    return (
        values.where(F.col("feed_value").isNotNull())
        .join(lookups, ["kind", "feed_value"], "left_anti")
        .groupBy("kind", "feed_value")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_distinct(*SESSION_KEY).alias("sessions"),
            F.min("ingest_seq").alias("first_ingest_seq"),
        )
    )


def status_bucket_audit(raw: DataFrame) -> DataFrame:
    """Report how each status text is classified, per season.

    A status that is bucketed as ``dnf`` but has scoring rows is probably a misclassified finish.
    """
    distinct_results = (
        raw.where(F.col("session_type_code").isin(SCORING_CODES))
        .select(
            "ingest_seq",
            "season_year",
            F.col("status_text").alias("original_status"),
            (round_to_points(F.col("points")) > 0).alias("scored"),
        )
        .distinct()
    )
    status_counts = distinct_results.groupBy("season_year", "original_status").agg(
        classify_status(F.col("original_status")).alias("outcome_status"),
        F.count("*").alias("result_rows"),
        F.count_if("scored").alias("scoring_rows"),
    )
    season_counts = distinct_results.groupBy("season_year").count()
    return status_counts.join(season_counts, "season_year").select(
        *status_counts.columns,
        safe_divide(F.col("result_rows"), F.col("count")).alias("season_share"),
    )


def frequent_values(
    df: DataFrame, columns: tuple[str, ...] = SKEW_PRONE_COLUMNS, min_percent: int = 1
) -> DataFrame:
    """Return each column's non-null values that occur in at least ``min_percent`` of the rows.

    Partial aggregation combines frequent values before the shuffle, so an exact count takes one
    scan, the same as an approximate sketch. ``approx_rows`` is therefore exact.
    """
    return (
        df.unpivot([], list(columns), "column_name", "feed_value")
        .where(F.col("feed_value").isNotNull())
        .groupBy("column_name", "feed_value")
        .agg(F.count("*").alias("approx_rows"))
        .withColumn("total_rows", df.agg(F.count("*")).scalar())
        .where(F.col("approx_rows") * 100 >= F.col("total_rows") * min_percent)
    )
