"""Results joined to their sessions and race weekends, used as the input to most analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.domain import DRIVER_NAME, RACE, SPRINT, WEEKEND_KEY, SessionType
from lapledger.functions.racing import map_session_type
from lapledger.operators.joins import join_parent
from lapledger.sources.tables import TableProvider


def sessions_with_weekends(
    tables: TableProvider, *session_types: SessionType
) -> DataFrame:
    """Inner join sessions to their race weekends, optionally filtering by session type."""
    sessions = tables["race_sessions"]
    if session_types:
        sessions = sessions.where(
            F.col("session_type_id").isin(
                [session_type.id for session_type in session_types]
            )
        )
    return join_parent(sessions, tables["race_weekends"], ["race_weekend_id"])


def race_results(tables: TableProvider) -> DataFrame:
    """Return race results with their session and weekend columns, excluding sprints.

    Sessions are joined to weekends first so that the results table, by far the largest, is joined
    only once.
    """
    return join_parent(
        tables["session_results"], sessions_with_weekends(tables, RACE), ["session_id"]
    )


def scoring_results(tables: TableProvider) -> DataFrame:
    """Return race and sprint results with their session and weekend columns."""
    return join_parent(
        tables["session_results"],
        sessions_with_weekends(tables, SPRINT, RACE),
        ["session_id"],
    )


def result_driver_ids(tables: TableProvider) -> DataFrame:
    """Return each result's driver ID, for a cheap upper bound on per-driver group sizes."""
    return tables["session_results"].select("driver_id")


def with_natural_keys(results: DataFrame, tables: TableProvider) -> DataFrame:
    """Replace the session, driver and constructor IDs in ``results`` with their natural keys."""
    return (
        join_parent(results, sessions_with_weekends(tables), ["session_id"])
        .join(tables["drivers"], "driver_id")
        .join(tables["constructors"], "constructor_id")
        .select(
            *WEEKEND_KEY,
            map_session_type("session_type_id", "id", "name").alias("session_type"),
            *DRIVER_NAME,
            "constructor_name",
            "start_position",
            "finish_position",
            "outcome_status",
            "total_laps_completed",
            "points_scored",
        )
    )
