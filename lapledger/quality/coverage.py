"""Track each round's progress through the pipeline, from the schedule to the analytic views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.domain import DRIVER_NAME, RACE, WEEKEND_KEY
from lapledger.functions.numbers import coalesce_zero
from lapledger.functions.text import is_present
from lapledger.operators.joins import join_aggregate
from lapledger.operators.keyed import union_all
from lapledger.plans.entities import parents_after_load
from lapledger.plans.extract import RAW_TABLE
from lapledger.plans.results import sessions_with_weekends
from lapledger.sources.tables import TableProvider

# Reasons for rejecting a result, in the order the load checks them.
_REJECTION_REASONS = [
    "no_first_name",
    "unknown_weekend",
    "unknown_driver",
    "unknown_constructor",
]


def round_coverage(tables: TableProvider) -> DataFrame:
    """Return one row per round in the schedule, the feed or the store, with its ``next_step``.

    ``next_step`` is null if the round has stored race results, and ``extract`` if the feed has no
    race rows for it. Otherwise it is ``load``, or ``blocked`` if a load would reject every race row;
    ``blocked_by`` then holds the rejection reason of the row that passes the most checks. Testing
    events are included only if they have raw race rows or were stored.

    Results are aggregated per session before the calendar join to avoid shuffling result rows.
    """
    session_counts = tables["session_results"].groupBy("session_id").count()
    stored_races = session_counts.join(
        sessions_with_weekends(tables, RACE), "session_id"
    )
    raw_races = tables[RAW_TABLE].where(F.col("session_type_code") == RACE.feed_code)
    metric_sources = {
        "schedule_rows": (
            tables["event_schedule"].where(~F.col("is_testing")),
            F.lit(1),
        ),
        "raw_race_rows": (raw_races, F.lit(1)),
        "stored_weekends": (tables["race_weekends"], F.lit(1)),
        "stored_race_results": (stored_races, F.col("count")),
        "checks_passed": (_count_checks_passed(tables, raw_races), F.col("passed")),
    }
    metrics = union_all(
        df.select(*WEEKEND_KEY, F.lit(metric).alias("kind"), amount.alias("amount"))
        for metric, (df, amount) in metric_sources.items()
    )
    counts = (
        coalesce_zero(F.sum(F.when(F.col("kind") == metric, F.col("amount")))).alias(
            metric
        )
        for metric in metric_sources
    )
    is_missing = F.col("stored_race_results") == 0
    in_feed = F.col("raw_race_rows") > 0
    blocked_by = F.when(
        is_missing & in_feed,
        F.get(F.lit(_REJECTION_REASONS), F.col("checks_passed").cast("int")),
    )
    next_step = (
        F.when(blocked_by.isNotNull(), "blocked")
        .when(in_feed, "load")
        .otherwise("extract")
    )
    return (
        metrics.groupBy(*WEEKEND_KEY)
        .agg(*counts)
        .withColumns(
            {"next_step": F.when(is_missing, next_step), "blocked_by": blocked_by}
        )
        .drop("checks_passed")
    )


def _count_checks_passed(tables: TableProvider, raw_races: DataFrame) -> DataFrame:
    """Return, per round, the most load checks that any race row ``passed`` before failing one."""
    stored = {
        table: tables[table] for table in ("race_weekends", "drivers", "constructors")
    }
    parents = parents_after_load(tables[RAW_TABLE], tables["feed_lookups"], stored)
    constructor_name = F.col("team_name").alias("constructor_name")
    df = raw_races.select(*WEEKEND_KEY, *DRIVER_NAME, constructor_name).distinct()
    passed = F.when(~is_present("first_name"), 0)
    for check_index, table in enumerate(stored, 1):
        keys = parents[table]
        df = join_aggregate(
            df, keys.distinct().withColumn(table, F.lit(1)), keys.columns, "left"
        )
        passed = passed.when(F.col(table).isNull(), check_index)
    return df.groupBy(*WEEKEND_KEY).agg(
        F.max(passed.otherwise(len(_REJECTION_REASONS))).alias("passed")
    )
