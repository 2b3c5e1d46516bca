"""Report datasets, one for each dashboard chart.

Reports materialize intermediate tables eagerly while the query is being built. With ``as_view``,
nothing is materialized and the report is fully recomputed on every read.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapledger.domain import WEEKEND_KEY
from lapledger.functions.numbers import unrounded_mean
from lapledger.functions.text import driver_name
from lapledger.operators.joins import join_aggregate
from lapledger.operators.measures import row_number
from lapledger.operators.ordered import list_position, scan
from lapledger.operators.statistics import box_stats, is_outlier, linear_trend
from lapledger.plans.filing import RESULTS_TABLE, read_season_results
from lapledger.plans.results import race_results
from lapledger.plans.views import driver_recent_form
from lapledger.runtime.scratch import materialize, materialize_if_large
from lapledger.sources.catalog import WarehouseSource
from lapledger.sources.store import Snapshot
from lapledger.sources.tables import TableProvider

SeasonRange = tuple[int, int]

REPORT_SEASONS: SeasonRange = (2025, 2025)
FORM_CHART_DRIVERS = 7

# Display order of a season's rounds in the consistency chart.
CHART_ROUND_ORDER = (
    21,
    3,
    6,
    9,
    8,
    11,
    19,
    13,
    22,
    4,
    14,
    12,
    7,
    20,
    24,
    10,
    18,
    5,
    2,
    16,
    1,
    15,
    23,
    17,
)


def filter_by_seasons(df: DataFrame, seasons: SeasonRange | None) -> DataFrame:
    """Filter to an inclusive season range, or return all rows if ``seasons`` is None."""
    return df.where(F.col("season_year").between(*seasons)) if seasons else df


def filter_tables_by_seasons(
    tables: TableProvider, seasons: SeasonRange
) -> TableProvider:
    """Return the normalized tables with race weekends filtered to the given seasons.

    Stores partition results by season, so files for other seasons are also pruned when reading
    from a store.
    """
    filtered_tables = {
        "race_weekends": filter_by_seasons(tables["race_weekends"], seasons)
    }
    normalized = tables.normalized if isinstance(tables, WarehouseSource) else tables
    if isinstance(normalized, Snapshot):
        filtered_tables[RESULTS_TABLE] = read_season_results(normalized, *seasons)
    return ChainMap(filtered_tables, tables)


def price_scatter_points(driver_value: DataFrame, *group_cols: str) -> DataFrame:
    """Average price and season points by driver name and tier, dropping groups with no price."""
    return (
        driver_value.groupBy(*group_cols, "driver_name", "value_tier")
        .agg(
            unrounded_mean(F.col("current_price")).alias("avg_price"),
            unrounded_mean(F.col("total_points")).alias("avg_total_points"),
        )
        .where(F.col("avg_price").isNotNull())
    )


def price_vs_points(
    driver_value: DataFrame,
    seasons: SeasonRange = REPORT_SEASONS,
    as_view: bool = False,
) -> DataFrame:
    """Return scatter plot data of points against price, with one trend line across all tiers."""
    scatter = price_scatter_points(filter_by_seasons(driver_value, seasons))
    scatter = scatter if as_view else materialize(scatter)
    trend = scatter.agg(linear_trend("avg_price", "avg_total_points")).scalar()
    fitted = F.col("line.intercept") + F.col("line.slope") * F.col("avg_price")
    return scatter.withColumn("line", trend).select(
        *scatter.columns, fitted.alias("fitted_points")
    )


def price_points_trend(driver_value: DataFrame) -> DataFrame:
    """Fit the ``price_vs_points`` trend line separately for each season."""
    return (
        price_scatter_points(driver_value, "season_year")
        .groupBy("season_year")
        .agg(linear_trend("avg_price", "avg_total_points").alias("line"))
        .select("season_year", "line.*")
    )


def points_box_plots(
    races: DataFrame, group_cols: Sequence[str], points_col: str
) -> DataFrame:
    """Return each group's race count, total points and exact box plot statistics of race points."""
    return box_stats(races, group_cols, points_col).select(
        *group_cols,
        F.col("size").alias("races"),
        F.col("total").cast("decimal(15,2)").alias("total_points"),
        F.col("lower_whisker").cast("decimal(15,2)"),
        *(
            F.col(stat).cast("decimal(16,3)")
            for stat in ("lower_hinge", "median", "upper_hinge")
        ),
        F.col("upper_whisker").cast("decimal(15,2)"),
        "outliers",
    )


def constructor_consistency(
    performance: DataFrame, seasons: SeasonRange = REPORT_SEASONS, as_view: bool = False
) -> DataFrame:
    """Return box plot statistics of race points for each constructor, ranked by total points."""
    races = filter_by_seasons(performance, seasons)
    stats = points_box_plots(races, ["constructor_name"], "constructor_race_points")
    if not as_view:
        return scan(
            stats,
            [],
            [-F.col("total_points"), "constructor_name"],
            sort_rank=row_number(),
        )
    # Bucket by total points and initial so the unpartitioned window sorts only the bucket counts.
    bucket_cols = ["total_points", "initial"]
    bucketed = stats.withColumn("initial", F.substring("constructor_name", 1, 1))
    offset = F.sum("count").over(
        Window.orderBy(F.desc("total_points"), "initial")
    ) - F.col("count")
    bucket_offsets = (
        bucketed.groupBy(*bucket_cols)
        .count()
        .select(*bucket_cols, offset.alias("ahead"))
    )
    rank = F.col("ahead") + F.row_number().over(
        Window.partitionBy(*bucket_cols).orderBy("constructor_name")
    )
    return bucketed.join(bucket_offsets, bucket_cols).select(
        *stats.columns, rank.alias("sort_rank")
    )


def constructor_round_marks(
    performance: DataFrame,
    seasons: SeasonRange = REPORT_SEASONS,
    round_order: Sequence[int] = CHART_ROUND_ORDER,
) -> DataFrame:
    """Return each box plot's per-race data points, ranked in chart order with outliers flagged."""
    points_col = "constructor_race_points"
    races = filter_by_seasons(performance, seasons).select(
        "constructor_name", *WEEKEND_KEY, points_col
    )
    stats = box_stats(races, ["constructor_name"], points_col)
    flagged_races = join_aggregate(races, stats, ["constructor_name"]).select(
        *races.columns, is_outlier(points_col).alias("is_outlier")
    )
    order_by = [
        list_position("round_number", round_order),
        "round_number",
        "season_year",
    ]
    return scan(flagged_races, ["constructor_name"], order_by, mark_rank=row_number())


def top_scorers(
    tables: TableProvider,
    seasons: SeasonRange = REPORT_SEASONS,
    limit: int = FORM_CHART_DRIVERS,
) -> DataFrame:
    """Return the driver names with the most race points in a season range.

    Drivers who share a name are aggregated together.
    """
    totals = (
        race_results(filter_tables_by_seasons(tables, seasons))
        .groupBy("driver_id")
        .agg(F.sum("points_scored").alias("points"))
        .join(tables["drivers"].where(driver_name().isNotNull()), "driver_id")
        .groupBy(driver_name().alias("driver_name"))
        .agg(F.sum("points").alias("points"))
    )
    return (
        totals.orderBy(F.desc("points"), "driver_name")
        .limit(limit)
        .select("driver_name")
    )


def form_trajectory(
    tables: TableProvider,
    driver_names: Sequence[str] | DataFrame,
    seasons: SeasonRange | None = None,
    as_view: bool = False,
) -> DataFrame:
    """Return the five-race rolling average by round for the given drivers.

    Values are averaged across seasons and across drivers who share a name. Drivers are filtered
    and materialized first, which gives Spark an accurate size estimate so that only their results
    are shuffled.
    """
    maybe_materialize = (lambda df: df) if as_view else materialize_if_large
    if isinstance(driver_names, DataFrame):
        join_condition = driver_name() == F.col("driver_name")
        drivers = tables["drivers"].join(driver_names, join_condition, "left_semi")
    else:
        drivers = tables["drivers"].where(driver_name().isin(*driver_names))
    filtered_tables = {
        "drivers": maybe_materialize(drivers),
        "race_weekends": filter_by_seasons(tables["race_weekends"], seasons),
        "race_sessions": tables["race_sessions"],
    }
    results = tables[RESULTS_TABLE].join(
        filtered_tables["drivers"], "driver_id", "left_semi"
    )
    form = driver_recent_form(
        filtered_tables | {RESULTS_TABLE: maybe_materialize(results)}
    )
    return form.groupBy("driver_name", "round_number").agg(
        F.count("*").alias("races"),
        unrounded_mean(F.col("rolling_5_race_avg")).alias("avg_rolling_points"),
    )
