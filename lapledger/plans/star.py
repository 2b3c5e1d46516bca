"""Star schema: six dimensions and the result fact table, keyed by the normalized tables' IDs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.dates import (
    calendar_names,
    calendar_parts,
    date_key,
    is_weekend,
    utc_time,
)
from lapledger.functions.racing import (
    disqualified,
    position_delta,
    is_retirement,
    map_session_type,
)
from lapledger.functions.text import driver_name
from lapledger.operators.joins import join_parent
from lapledger.operators.keyed import content_hash, distinct_values, latest_per_key
from lapledger.plans.reports import filter_tables_by_seasons
from lapledger.plans.results import sessions_with_weekends
from lapledger.runtime.session import run_concurrently
from lapledger.sources.store import Snapshot, Store
from lapledger.sources.tables import TableProvider

FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2026, 12, 31)

FACT = "fact_session_result"

_RESULT_KEYS = ["session_key", "driver_key", "constructor_key"]
_WEEKEND_DIMENSION_KEYS = ["race_weekend_key", "circuit_key", "date_key"]
_SESSION_COLUMNS = ["session_key", *_WEEKEND_DIMENSION_KEYS, "season_year"]


def date_spine(
    spark: SparkSession, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Generate one ``full_date`` row per day from ``start`` to ``end``, inclusive."""
    offsets = spark.range(0, (end - start).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(str(start)), F.col("id").cast("int")).alias("full_date")
    )


def dim_date(
    spark: SparkSession, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Build the date dimension.

    ``is_race_weekend`` is always false here; ``race_calendar_flags`` computes it.
    """
    day = F.col("full_date")
    days = date_spine(spark, start, end).withColumns(
        calendar_parts(day) | calendar_names(day)
    )
    return days.select(
        date_key(day).alias("date_key"),
        "full_date",
        "day_of_week",
        "day_of_month",
        "month_number",
        "month_name",
        "quarter",
        "year",
        F.col("year").alias("season_year"),
        F.lit(False).alias("is_race_weekend"),
        is_weekend(day).alias("is_weekend"),
    )


def _with_country(
    df: DataFrame,
    tables: TableProvider,
    foreign_key: str,
    name_col: str,
    how: str = "inner",
) -> DataFrame:
    countries = (
        tables["countries"]
        .select("country_id", "country_name")
        .toDF(foreign_key, name_col)
    )
    return df.join(countries, foreign_key, how)


def dim_circuit(tables: TableProvider) -> DataFrame:
    """Build the circuit dimension from circuits with a known country."""
    return _with_country(tables["circuits"], tables, "country_id", "country").select(
        F.col("circuit_id").alias("circuit_id_natural"),
        "circuit_name",
        "city",
        "country",
        "length_km",
        "turns",
        "direction",
        "circuit_type",
    )


def dim_constructor(tables: TableProvider) -> DataFrame:
    """Build the constructor dimension with each constructor's latest engine.

    Constructors without a known licence country are excluded.
    """
    df = _with_country(
        tables["constructors"], tables, "licensed_country_id", "licensed_country"
    )
    df = _with_country(
        df, tables, "headquarters_country_id", "headquarters_country", "left"
    )
    latest_engines = latest_per_key(
        tables["constructor_seasons"], ["constructor_id"], "season_year", "engine_name"
    )
    return df.join(latest_engines, "constructor_id", "left").select(
        F.col("constructor_id").alias("constructor_id_natural"),
        "constructor_name",
        "short_name",
        "licensed_country",
        "headquarters_country",
        F.col("engine_name").alias("current_engine"),
    )


def dim_driver(tables: TableProvider) -> DataFrame:
    """Build the driver dimension from drivers with a known nationality."""
    return _with_country(
        tables["drivers"], tables, "nationality_country_id", "nationality"
    ).select(
        F.col("driver_id").alias("driver_id_natural"),
        driver_name().alias("full_name"),
        "first_name",
        "last_name",
        "nationality",
        "date_of_birth",
        "permanent_number",
        "debut_date",
        F.lit(True).alias("is_active"),
    )


def dim_race_weekend(tables: TableProvider) -> DataFrame:
    """Build the race weekend dimension, with foreign keys to the date and circuit dimensions."""
    return tables["race_weekends"].select(
        F.col("race_weekend_id").alias("race_weekend_id_natural"),
        "weekend_name",
        "season_year",
        "round_number",
        "is_sprint_weekend",
        date_key(F.col("start_date")).alias("start_date_key"),
        F.col("circuit_id").alias("circuit_key"),
    )


def dim_session(tables: TableProvider) -> DataFrame:
    """Build the session dimension from sessions with a known type."""
    sessions = tables["race_sessions"].select(
        F.col("session_id").alias("session_id_natural"),
        F.col("race_weekend_id").alias("race_weekend_key"),
        date_key(F.col("start_datetime")).alias("date_key"),
        map_session_type("session_type_id", "id", "name").alias("session_type"),
        map_session_type("session_type_id", "id", "scores_points").alias(
            "is_points_scoring"
        ),
        "start_datetime",
    )
    return sessions.where(F.col("session_type").isNotNull())


def _session_keys(tables: TableProvider) -> DataFrame:
    """Return the dimension keys and season of each session that has a weekend and a circuit."""
    sessions = sessions_with_weekends(tables).join(
        tables["circuits"], "circuit_id", "left_semi"
    )
    columns = [
        "session_id",
        "race_weekend_id",
        "circuit_id",
        date_key(F.col("start_datetime")),
    ]
    return sessions.select(*columns, "season_year").toDF(*_SESSION_COLUMNS)


def _measures(results: DataFrame) -> DataFrame:
    """Select the fact table's keys and measures from session results."""
    return results.select(
        *(F.col(key.replace("_key", "_id")).alias(key) for key in _RESULT_KEYS),
        "start_position",
        "finish_position",
        "qualifying_position_before_penalties",
        position_delta().try_cast("smallint").alias("position_delta"),
        "total_laps_completed",
        "fastest_lap_flag",
        is_retirement().alias("did_not_finish_flag"),
        disqualified().alias("disqualified_flag"),
        "points_scored",
    )


def _fact_rows(tables: TableProvider) -> DataFrame:
    """Build the fact rows, including the ``season_year`` partition column."""
    measures = _measures(tables["session_results"])
    return join_parent(measures, _session_keys(tables), ["session_key"]).select(
        *_RESULT_KEYS,
        *_WEEKEND_DIMENSION_KEYS,
        *measures.drop(*_RESULT_KEYS).columns,
        "season_year",
    )


def fact_session_result(tables: TableProvider) -> DataFrame:
    """Return one fact row per sprint or race result whose session, weekend and circuit exist."""
    return _fact_rows(tables).drop("season_year")


_SOURCED_DIMENSIONS = {
    "dim_circuit": dim_circuit,
    "dim_constructor": dim_constructor,
    "dim_driver": dim_driver,
    "dim_race_weekend": dim_race_weekend,
    "dim_session": dim_session,
}
STAR_TABLES = ("dim_date", *_SOURCED_DIMENSIONS, FACT)


def build_star(
    store: Store,
    tables: TableProvider,
    models: Iterable[str] = STAR_TABLES,
    date_range: tuple[date, date] = (FIRST_DAY, LAST_DAY),
) -> Snapshot:
    """Fully rebuild the given star schema tables concurrently and replace them in one commit."""
    txn = store.begin()

    def rebuild_model(model: str) -> None:
        if model == FACT:
            facts = _fact_rows(tables)
            txn.replace(FACT, facts, partition_by="season_year")
        elif model == "dim_date":
            txn.replace(model, dim_date(store.spark, *date_range))
        else:
            txn.replace(model, _SOURCED_DIMENSIONS[model](tables))

    run_concurrently(store.spark, rebuild_model, models)
    return txn.commit()


def read_model(snapshot: Snapshot, model: str) -> DataFrame:
    """Read a star schema table from a snapshot, dropping the fact table's partition column."""
    return snapshot[model].drop("season_year") if model == FACT else snapshot[model]


def tables_as_of(tables: Mapping[str, DataFrame], cutoff: datetime) -> TableProvider:
    """Return the tables, excluding sessions that start at or after ``cutoff`` (UTC)."""
    start = F.col("start_datetime")
    sessions = tables["race_sessions"].where(
        start.isNull() | (start < utc_time(cutoff))
    )
    return {**tables, "race_sessions": sessions}


def refresh_fact(store: Store, tables: TableProvider) -> list[int]:
    """Refresh the fact table to match a full build, overwriting only changed season partitions.

    Source and target are aggregated to a checksum per session during the scan, so new, changed,
    moved and deleted sessions are detected regardless of date, without shuffling result rows.
    Returns the overwritten seasons; an empty list means that nothing was committed.
    """
    txn = store.begin()
    measures = _measures(tables["session_results"])
    aggs = [
        F.count("*").alias("rows"),
        F.bit_xor(content_hash(measures.columns)).alias("digest"),
    ]
    source = _session_keys(tables).join(
        measures.groupBy("session_key").agg(*aggs), "session_key"
    )
    checksums = source.unionByName(txn[FACT].groupBy(*_SESSION_COLUMNS).agg(*aggs))
    mismatches = (
        checksums.groupBy(*checksums.columns).count().where(F.col("count") == 1)
    )
    seasons = distinct_values(mismatches.select("season_year"))
    if seasons:
        facts = _fact_rows(filter_tables_by_seasons(tables, (seasons[0], seasons[-1])))
        txn.replace_partitions(
            FACT, facts.where(F.col("season_year").isin(seasons)), seasons
        )
        txn.commit()
    return seasons


def update_star(store: Store, tables: TableProvider, incremental: bool = False) -> None:
    """Rebuild the star schema. If ``incremental``, keep an existing fact table's unchanged seasons.

    Dimensions are committed first, so a new fact row never references a missing dimension row.
    """
    if incremental and FACT in store.snapshot():
        build_star(store, tables, [model for model in STAR_TABLES if model != FACT])
        refresh_fact(store, tables)
    else:
        build_star(store, tables)
