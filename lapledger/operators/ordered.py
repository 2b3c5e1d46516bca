"""Window functions for groups of any size.

A standard window sorts each group in one task. ``OrderedGroups`` does that only for groups within
the task row limit. It splits larger groups into consecutive chunks, evaluates the window in each
chunk, and combines the values with state carried over from preceding chunks: a count, a total or
their last few values. Both paths produce the same results.

Detecting oversized groups requires a pass over the data. If the input comes from an expensive
join, callers can pass a ``bound`` instead: a cheap-to-compute table of key columns in which every
key occurs at least as often as in the input.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lapledger.operators.measures import Measure, lag, running_total
from lapledger.runtime.scratch import materialize
from lapledger.runtime.sizing import (
    MAX_TASKS,
    groups_fit_in_task,
    is_small,
    max_task_rows,
    task_count,
)

Order = Sequence[Column | str]

_CHUNK_ID = "_piece"
_GLOBAL_KEY = "_whole_table"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by a key and sorted within each group. Build one with ``ordered_groups``."""

    key: Sequence[str]
    order: Order
    whole: DataFrame
    pieces: DataFrame | None = None

    def scan(self, **measures: Measure) -> OrderedGroups:
        """Add one column per measure."""
        unchunked = _scan_unchunked(self.whole, self.key, self.order, measures)
        if self.pieces is None:
            return replace(self, whole=unchunked)
        # Range boundaries are sampled. Materialize the chunks so a retry cannot change them.
        chunked = _scan_chunked(
            materialize(self.pieces), self.key, self.order, measures
        )
        return replace(self, whole=unchunked, pieces=chunked)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Filter rows or add columns between two scans, without re-chunking the groups."""
        chunked = None if self.pieces is None else func(self.pieces)
        return replace(self, whole=func(self.whole), pieces=chunked)

    def rows(self) -> DataFrame:
        """Return all rows, with the columns added so far."""
        df = self.whole
        if self.pieces is not None:
            df = df.unionByName(self.pieces.drop(_CHUNK_ID))
        return df.drop(_GLOBAL_KEY)


def ordered_groups(
    rows: DataFrame, key: Sequence[str], order: Order, bound: DataFrame | None = None
) -> OrderedGroups:
    """Prepare rows for ordered scans. An empty key treats the whole table as one group.

    ``order`` is ascending with nulls first; negate a numeric column to sort descending. With an
    empty key, the table is always chunked. Otherwise, unless the groups are known to fit in a task,
    this materializes the rows, counts them and chunks the groups that exceed the task row limit.
    """
    key = list(key)
    if not key:
        rows = rows.withColumn(_GLOBAL_KEY, F.lit(0))
        chunked = _with_chunk_id(rows.repartitionByRange(*order))
        return OrderedGroups([_GLOBAL_KEY], order, rows.limit(0), chunked)
    known_to_fit = is_small(rows) if bound is None else groups_fit_in_task(bound)
    if known_to_fit:
        return OrderedGroups(key, order, rows)

    row_limit = max_task_rows(rows.sparkSession)
    rows = materialize(rows)
    group_sizes = rows.groupBy(*key).agg(F.count("*").alias("_size"))
    large_groups = materialize(group_sizes.where(F.col("_size") > row_limit))
    large_row_count = large_groups.agg(F.sum("_size")).first()[0]
    if not large_row_count:
        return OrderedGroups(key, order, rows)

    num_chunks = min(
        max(2 * large_row_count // row_limit, task_count(large_groups)), MAX_TASKS
    )
    chunked = _with_chunk_id(
        rows.join(large_groups, key, "left_semi").repartitionByRange(
            num_chunks, *key, *order
        )
    )
    unchunked = rows.join(large_groups, key, "left_anti").select(rows.columns)
    return OrderedGroups(key, order, unchunked, chunked)


def scan(
    rows: DataFrame,
    key: Sequence[str],
    order: Order,
    bound: DataFrame | None = None,
    /,
    **measures: Measure,
) -> DataFrame:
    """Add window measures over ordered groups in one step."""
    return ordered_groups(rows, key, order, bound).scan(**measures).rows()


def scan_sequence(
    rows: DataFrame, key: Sequence[str], number: str, /, **measures: Measure
) -> DataFrame:
    """Like ``scan``, for groups ordered by an integer column that is unique within each group.

    Each range of sequence numbers has a bounded row count, so chunk ids are derived from the
    numbers without counting or materializing anything. The result is therefore suitable for a
    view: it is evaluated lazily, and filters on the key are still pushed down to the sources.
    """
    if is_small(rows):
        return _scan_unchunked(rows, key, [number], measures)
    has_key = reduce(and_, (F.col(column).isNotNull() for column in key))
    chunk_id = F.when(
        has_key, F.expr(f"{number} div {max_task_rows(rows.sparkSession)}")
    )
    # Repartition explicitly, or rows joined on part of the key would keep that join's partitioning.
    chunked = rows.withColumn(_CHUNK_ID, chunk_id).repartition(*key, _CHUNK_ID)
    return _scan_chunked(chunked, key, [number], measures).select(
        *rows.columns, *measures
    )


def score_ranks(
    rows: DataFrame,
    key: Sequence[str],
    score_cols: Sequence[str],
    output_col: str,
    /,
    **measures: Measure,
) -> DataFrame:
    """Rank each distinct combination of non-null scores, for joining back to the input.

    Scores rank in descending order, and ties share a rank followed by a gap, as in SQL ``RANK``.
    Ties are aggregated before sorting, so even a very frequent score is a single row. Additional
    ``measures`` may reference the score columns.
    """
    tie_counts = rows.groupBy(*key, *score_cols).agg(F.count("*").alias("_tied"))
    order = [-F.col(score) for score in score_cols]
    cumulative = scan(tie_counts, key, order, _up_to=running_total("_tied"), **measures)
    rank = F.col("_up_to") - F.col("_tied") + 1
    return cumulative.select(*key, *score_cols, rank.alias(output_col), *measures)


def with_run_ids(groups: OrderedGroups, column: str, output_col: str) -> DataFrame:
    """Assign a 1-based id to each run of consecutive equal non-null values within a group."""
    is_run_start = ~F.col("_before").eqNullSafe(F.col(column))
    lagged = groups.scan(_before=lag(column))
    numbered = lagged.scan(_run=running_total(is_run_start.cast("int")))
    return numbered.rows().drop("_before").withColumnRenamed("_run", output_col)


def list_position(column: str, values: Sequence) -> Column:
    """Return a sort key that follows the order of ``values``, with unlisted values last."""
    position = (
        F.array_position(F.lit(list(values)), F.col(column)) if values else F.lit(0)
    )
    return F.when(position > 0, position).otherwise(len(values) + 1)


def _with_chunk_id(range_partitioned: DataFrame) -> DataFrame:
    return range_partitioned.withColumn(_CHUNK_ID, F.spark_partition_id())


def _window(key: Sequence[str], order: Order, descending: bool) -> WindowSpec:
    columns = [F.col(column) if isinstance(column, str) else column for column in order]
    return Window.partitionBy(*key).orderBy(
        *(c.desc() if descending else c for c in columns)
    )


def _scan_unchunked(
    rows: DataFrame, key: Sequence[str], order: Order, measures: Mapping[str, Measure]
) -> DataFrame:
    return rows.withColumns(
        {
            name: m.within(_window(key, order, m.backwards))
            for name, m in measures.items()
        }
    )


def _scan_chunked(
    chunked: DataFrame,
    key: Sequence[str],
    order: Order,
    measures: Mapping[str, Measure],
) -> DataFrame:
    chunk_key = [*key, _CHUNK_ID]
    df = chunked
    for descending in sorted({measure.backwards for measure in measures.values()}):
        carry_measures = {
            f"_to_{name}": m
            for name, m in measures.items()
            if m.backwards == descending
        }
        df = df.join(
            _compute_chunk_carries(chunked, key, order, carry_measures, descending),
            chunk_key,
            "left",
        )
    measure_exprs = {
        name: measure.resume(
            _window(chunk_key, order, measure.backwards), F.col(f"_to_{name}")
        )
        for name, measure in measures.items()
    }
    return df.withColumns(measure_exprs).drop(*(f"_to_{name}" for name in measures))


def _compute_chunk_carries(
    chunked: DataFrame,
    key: Sequence[str],
    order: Order,
    measures: Mapping[str, Measure],
    descending: bool,
) -> DataFrame:
    """Return one row of carried-over state per chunk, excluding each group's first chunk."""
    within_chunk = _window([*key, _CHUNK_ID], order, descending)
    across_chunks = _window(key, [_CHUNK_ID], descending)
    partial_states = chunked.select(
        *key,
        _CHUNK_ID,
        F.lead(_CHUNK_ID).over(within_chunk).isNull().alias("_is_end"),
        *(
            measure.hand_over(within_chunk).alias(name)
            for name, measure in measures.items()
        ),
    )
    carries = partial_states.where("_is_end").select(
        *key,
        _CHUNK_ID,
        F.lag(_CHUNK_ID).over(across_chunks).isNotNull().alias("_continues"),
        *(
            measure.gather(F.col(name), across_chunks).alias(name)
            for name, measure in measures.items()
        ),
    )
    return carries.where("_continues").drop("_continues")
