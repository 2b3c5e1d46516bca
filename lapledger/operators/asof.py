"""Point-in-time lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.operators.measures import running_max
from lapledger.operators.ordered import scan


def as_of_join(
    events: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    event_time: Column,
    change_time: str,
    output_column: str,
    event_bound: DataFrame | None = None,
) -> DataFrame:
    """Add the latest change for each event's key, at or before its time, as ``output_column``.

    Both sides are unioned into one timeline per key, so the join costs a sort and never matches an
    event to more than one change. The output is a struct, which is null if no change matches or the
    event time is null. Timestamp ties resolve to the greatest change. ``event_bound`` is a cheaper
    table to count whose per-key row counts are an upper bound on those of ``events``.
    """
    value_columns = [
        column for column in changes.columns if column not in (*key, change_time)
    ]
    change_rows = changes.dropna(subset=[*key, change_time]).select(
        *key,
        F.col(change_time).alias("_time"),
        F.lit(False).alias("_is_event"),
        F.struct(change_time, *value_columns).alias("_change"),
    )
    # Salt with a row hash so that events with the same key and time can be split across tasks.
    event_rows = events.withColumns(
        {
            "_time": event_time,
            "_is_event": F.lit(True),
            "_spread": F.hash(*events.columns),
        }
    )
    timeline = scan(
        event_rows.unionByName(change_rows, allowMissingColumns=True),
        key,
        ["_time", "_is_event", "_spread"],
        None if event_bound is None else event_bound.union(changes.select(*key)),
        **{output_column: running_max("_change")},
    )
    return timeline.where("_is_event").select(*events.columns, output_column)
