"""Query entry points that run the warehouse jobs against a directory of source tables.

Queries that write operate on a copy of the tables, in ``output_dir`` or a scratch directory, and
return results read back from that copy. The source directory is never modified.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.domain import DRIVER_NAME, SESSION_KEY, WEEKEND_KEY
from lapledger.functions.numbers import coalesce_zero
from lapledger.functions.racing import map_session_type
from lapledger.operators.keyed import count_rows
from lapledger.plans import (
    archive,
    backfill,
    compaction,
    duplicates,
    extract,
    reports,
    staging,
    star,
    views,
)
from lapledger.plans.entities import RESULT_KEY
from lapledger.plans.extract import RAW_TABLE
from lapledger.plans.load import (
    NORMALIZED_TABLES,
    begin_load,
    load,
    resolve_load_order,
    write_load,
)
from lapledger.plans.quarantine import QUARANTINE_TABLE
from lapledger.plans.reports import REPORT_SEASONS, SeasonRange
from lapledger.plans.results import with_natural_keys
from lapledger.plans.warehouse import PUBLISHED, Warehouse, publish_models
from lapledger.runtime.scratch import scratch_dir
from lapledger.sources.catalog import open_source
from lapledger.sources.schemas import LAYERS
from lapledger.sources.store import Snapshot, Store, open_store
from lapledger.sources.tables import empty_table, publish


def session_manifest(
    spark: SparkSession,
    data_dir: str,
    seasons: tuple[int, ...] = (2024, 2025),
    round_number: int | None = None,
) -> DataFrame:
    """Return the sessions to attempt when extracting the given seasons."""
    schedule = open_source(spark, data_dir)["event_schedule"]
    return extract.session_manifest(schedule, seasons, round_number)


def stage_session_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw table's schema and publish the staging view."""
    raw = open_source(spark, data_dir).checked(RAW_TABLE)
    return publish(staging.stage_session_results(raw), staging.STAGING_VIEW)


def _load_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    table: str,
    *extra_tables: str,
) -> tuple[DataFrame, Snapshot]:
    """Load a table and its parents, and return its inserted rows and the post-load snapshot."""
    source = open_source(spark, data_dir)
    store = open_store(spark, output_dir)
    before = store.copy_from(
        source, set(resolve_load_order([table])) & set(NORMALIZED_TABLES)
    )
    after = load(
        store, source[RAW_TABLE], source["feed_lookups"], [table, *extra_tables]
    )
    return after.added_since(before, table), after


def _with_iso_code(
    rows: DataFrame, snapshot: Snapshot, foreign_key: str, name: str
) -> DataFrame:
    iso_codes = (
        snapshot["countries"].select("country_id", "iso_code").toDF(foreign_key, name)
    )
    return rows.join(iso_codes, foreign_key, "left")


def load_countries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load countries and return the inserted rows."""
    inserted, _ = _load_table(spark, data_dir, output_dir, "countries")
    return inserted


def load_constructors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load constructors and return the inserted rows."""
    inserted, snapshot = _load_table(spark, data_dir, output_dir, "constructors")
    return _with_iso_code(
        inserted, snapshot, "licensed_country_id", "licensed_iso_code"
    ).select("constructor_id", "constructor_name", "short_name", "licensed_iso_code")


def load_drivers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load drivers, record those with an unknown country, and return the inserted rows."""
    inserted, snapshot = _load_table(
        spark, data_dir, output_dir, "drivers", "skipped_drivers"
    )
    return _with_iso_code(
        inserted, snapshot, "nationality_country_id", "nationality_iso_code"
    ).select("driver_id", *DRIVER_NAME, "nationality_iso_code", "permanent_number")


def load_circuits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load circuits, record unmapped events, and return the inserted rows."""
    inserted, snapshot = _load_table(
        spark, data_dir, output_dir, "circuits", "skipped_events"
    )
    output_cols = [
        "iso_code" if column == "country_id" else column for column in inserted.columns
    ]
    return _with_iso_code(inserted, snapshot, "country_id", "iso_code").select(
        output_cols
    )


def load_race_weekends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load race weekends and return the inserted rows."""
    inserted, snapshot = _load_table(spark, data_dir, output_dir, "race_weekends")
    return inserted.join(snapshot["circuits"], "circuit_id").select(
        "race_weekend_id", "weekend_name", *WEEKEND_KEY, "start_date", "circuit_name"
    )


def load_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load qualifying, sprint and race sessions and return the inserted rows."""
    inserted, snapshot = _load_table(spark, data_dir, output_dir, "race_sessions")
    return inserted.join(snapshot["race_weekends"], "race_weekend_id").select(
        "session_id",
        *WEEKEND_KEY,
        "session_type_id",
        map_session_type("session_type_id", "id", "name").alias("session_type"),
        "start_datetime",
    )


def load_session_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load results and their parent tables, and return the inserted results with natural keys."""
    return with_natural_keys(
        *_load_table(spark, data_dir, output_dir, "session_results")
    )


def load_rejected_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the sprint and race rows that cannot be loaded, and return them with reasons."""
    rejected, _ = _load_table(spark, data_dir, output_dir, QUARANTINE_TABLE)
    detail_cols = ["event_name", *DRIVER_NAME, "country_code", "team_name", "reason"]
    return rejected.select("ingest_seq", *SESSION_KEY, *detail_cols)


def load_normalized_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full load twice and count the rows each run inserted into each table."""
    source = open_source(spark, data_dir)
    store = open_store(spark, output_dir)
    before = store.copy_from(source, NORMALIZED_TABLES)
    loaded = load(store, source[RAW_TABLE], source["feed_lookups"])
    reloaded = load(store, source[RAW_TABLE], source["feed_lookups"])
    version = F.col("version")
    return count_rows(
        {
            (table, step): reloaded.with_version(table).select(version)
            for step, table in enumerate(NORMALIZED_TABLES, 1)
        },
        ["table_name", "step"],
        rows_before=version <= before.version,
        rows_added=version == loaded.version,
        rows_added_on_rerun=version == reloaded.version,
        rows_after=F.lit(True),
    )


def load_restart_after_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Interrupt a load after ``race_weekends``, restart it, and summarize each weekend."""
    source = open_source(spark, data_dir)
    store = open_store(spark, output_dir)
    raw = source[RAW_TABLE]
    lookups = source["feed_lookups"]
    before = store.copy_from(source, NORMALIZED_TABLES)

    interrupted_load = begin_load(store, raw, lookups, "recovery_drill")
    write_load(interrupted_load, raw, lookups, NORMALIZED_TABLES[:5])
    reopened_store = Store(spark, store.root)
    if reopened_store.snapshot().tables != before.tables:
        raise RuntimeError("readers can see a load that was never committed")
    after = load(reopened_store, raw, lookups, run_name="recovery_drill")

    session_totals = (
        after["session_results"]
        .groupBy("session_id")
        .agg(F.count("*").alias("results"), F.sum("points_scored").alias("points"))
    )
    sessions = after["race_sessions"].join(session_totals, "session_id", "left")
    return (
        after.with_new_flag(before, "race_weekends")
        .join(sessions, "race_weekend_id", "left")
        .groupBy("race_weekend_id", *WEEKEND_KEY, "weekend_name", "is_new")
        .agg(
            F.count("session_id").alias("sessions"),
            coalesce_zero(F.sum("results")).alias("results"),
            coalesce_zero(F.sum("points")).cast("decimal(15,2)").alias("total_points"),
        )
        .drop("race_weekend_id")
    )


def stable_driver_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill an empty driver registry with one run per season."""
    source = open_source(spark, data_dir)
    store = open_store(spark, output_dir)
    return backfill.backfill_drivers(store, source[RAW_TABLE], source["feed_lookups"])


def compact_raw_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated raw table and return the remaining record versions."""
    raw = open_source(spark, data_dir)[RAW_TABLE]
    compacted = compaction.compact_raw(open_store(spark, output_dir), raw)
    detail_cols = [*SESSION_KEY, *DRIVER_NAME, "team_name", "status_text"]
    return compacted.select("ingest_seq", "last_ingest_seq", "copies", *detail_cols)


def merge_historical_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the live feed and the historical archive together, and return the inserted results."""
    source = open_source(spark, data_dir)
    store = open_store(spark, output_dir)
    before = store.copy_from(source, NORMALIZED_TABLES)
    archive_df = source[archive.ARCHIVE_TABLE]
    after = archive.load_with_archive(
        store, source[RAW_TABLE], archive_df, source["feed_lookups"]
    )
    return with_natural_keys(after.added_since(before, "session_results"), after)


def merge_duplicate_drivers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the feed, merge each driver's name variants, and summarize the surviving records."""
    source = open_source(spark, data_dir)
    store = open_store(spark, output_dir)
    existing_drivers = store.copy_from(
        source, [*NORMALIZED_TABLES, duplicates.PRICES_TABLE]
    )["drivers"]
    load(store, source[RAW_TABLE], source["feed_lookups"])
    merged = duplicates.merge_duplicate_drivers(store, existing_drivers)
    return duplicates.merge_summary(merged, existing_drivers)


def _star_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, model: str
) -> DataFrame:
    snapshot = star.build_star(
        open_store(spark, output_dir), open_source(spark, data_dir), [model]
    )
    return star.read_model(snapshot, model)


def dim_circuit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the circuit dimension."""
    return _star_table(spark, data_dir, output_dir, "dim_circuit")


def dim_constructor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the constructor dimension."""
    return _star_table(spark, data_dir, output_dir, "dim_constructor")


def dim_driver(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the driver dimension."""
    return _star_table(spark, data_dir, output_dir, "dim_driver")


def dim_race_weekend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the race weekend dimension."""
    return _star_table(spark, data_dir, output_dir, "dim_race_weekend")


def dim_session(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the session dimension."""
    return _star_table(spark, data_dir, output_dir, "dim_session")


def fact_session_result(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the session result fact table."""
    return _star_table(spark, data_dir, output_dir, star.FACT)


def refresh_fact_incremental(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2025, 7, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Build the fact table as of ``since``, refresh it twice, and count new rows per weekend."""
    source = open_source(spark, data_dir)
    store = open_store(spark, output_dir)
    before = star.build_star(
        store, star.tables_as_of(source.layer("oltp"), since), [star.FACT]
    )
    star.refresh_fact(store, source)
    if star.refresh_fact(store, source):
        raise RuntimeError("a repeated refresh changed the fact")
    weekend_cols = ["race_weekend_key", "season_year"]
    initial_counts = before[star.FACT].groupBy(*weekend_cols).count()
    rows_before = coalesce_zero(F.col("count"))
    return (
        store[star.FACT]
        .groupBy(*weekend_cols)
        .agg(
            F.count("*").alias("rows_after"),
            F.sum("points_scored").alias("total_points"),
        )
        .join(initial_counts, weekend_cols, "left")
        .select(
            *weekend_cols,
            rows_before.alias("rows_before"),
            (F.col("rows_after") - rows_before).alias("rows_added"),
            "rows_after",
            "total_points",
        )
    )


def build_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all models twice in the same store, and count each published model's rows via SQL."""
    source = open_source(spark, data_dir)
    store = open_store(spark, output_dir)
    raw = source.layer("raw")
    normalized = source.layer("oltp")
    star.build_star(store, normalized)
    models = publish_models(
        raw[RAW_TABLE], normalized, star.build_star(store, normalized)
    )
    dfs_by_model = {
        (
            name,
            "staging" if name == staging.STAGING_VIEW else "olap",
            "table" if name in star.STAR_TABLES else "view",
        ): spark.sql(f"SELECT 1 FROM {name}")
        for name in models
    }
    return count_rows(
        dfs_by_model, ["model_name", "layer", "materialized"], row_count=F.lit(True)
    )


def refresh_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline and return ``driver_value`` with each driver's pre-refresh ID."""
    source = open_source(spark, data_dir)
    warehouse = Warehouse(spark, output_dir or scratch_dir(spark, "warehouse"))
    before = warehouse.oltp.copy_from(source, LAYERS["oltp"])
    warehouse.refresh(source[RAW_TABLE], source["feed_lookups"])
    driver_values = spark.table("driver_value")
    drivers = warehouse.oltp.snapshot().with_new_flag(before, "drivers")
    return driver_values.join(drivers, "driver_id").select(
        F.when(~F.col("is_new"), F.col("driver_id")).alias("stored_driver_id"),
        *DRIVER_NAME,
        *driver_values.drop("driver_id", "driver_name").columns,
    )


def publish_live_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the rows in each published table and view from a second Spark session.

    Counts are taken at the start, after a load and after a star schema rebuild.
    """
    source = open_source(spark, data_dir)
    root = output_dir or scratch_dir(spark, "warehouse")
    writer = Warehouse(spark, root)
    reader = spark.newSession()
    raw_tables = {
        RAW_TABLE: empty_table(spark, RAW_TABLE),
        "feed_lookups": source["feed_lookups"],
    }
    writer.raw.copy_from(raw_tables, raw_tables, {RAW_TABLE: "season_year"})
    star.build_star(writer.olap, writer.oltp.copy_from(source, LAYERS["oltp"]))
    writer.publish()
    Warehouse(reader, root).attach()

    def get_row_counts() -> dict[str, int]:
        """Count sequentially, since the Spark driver builds broadcasts for all running queries."""
        return {
            name: reader.sql(f"SELECT count(*) FROM {name}").first()[0]
            for name in PUBLISHED
        }

    counts = {"rows_at_start": get_row_counts()}
    transaction = writer.raw.begin()
    transaction.append(RAW_TABLE, source[RAW_TABLE])
    transaction.commit()
    writer.load_raw_table()
    counts["rows_after_load"] = get_row_counts()
    star.build_star(writer.olap, writer.oltp.snapshot())
    counts["rows_after_rebuild"] = get_row_counts()
    rows = [
        (name, *metadata, *(stage_counts[name] for stage_counts in counts.values()))
        for name, metadata in PUBLISHED.items()
    ]
    counts_ddl = ", ".join(f"{stage} bigint" for stage in counts)
    return spark.createDataFrame(
        rows, f"object_name string, layer string, materialized string, {counts_ddl}"
    )


def driver_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view that rates each driver's season against their current price."""
    return publish(views.driver_value(open_source(spark, data_dir)), "driver_value")


def driver_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of cumulative season points and five-race rolling averages."""
    return publish(
        views.driver_recent_form(open_source(spark, data_dir)), "driver_recent_form"
    )


def constructor_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view that aggregates results by constructor and race."""
    performance = views.constructor_performance(open_source(spark, data_dir))
    return publish(performance, "constructor_performance")


def price_vs_points(
    spark: SparkSession, data_dir: str, seasons: SeasonRange = REPORT_SEASONS
) -> DataFrame:
    """Return driver prices and season points, with a pooled trend line."""
    tables = reports.filter_tables_by_seasons(open_source(spark, data_dir), seasons)
    return reports.price_vs_points(views.driver_value(tables), seasons)


def price_points_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of points on price for each season."""
    return reports.price_points_trend(views.driver_value(open_source(spark, data_dir)))


def constructor_consistency(
    spark: SparkSession, data_dir: str, seasons: SeasonRange = REPORT_SEASONS
) -> DataFrame:
    """Return box plot statistics of points per race for each constructor."""
    tables = reports.filter_tables_by_seasons(open_source(spark, data_dir), seasons)
    return reports.constructor_consistency(
        views.constructor_performance(tables), seasons
    )


def constructor_round_marks(
    spark: SparkSession, data_dir: str, seasons: SeasonRange = REPORT_SEASONS
) -> DataFrame:
    """Return the per-race data points for each constructor's box plot."""
    tables = reports.filter_tables_by_seasons(open_source(spark, data_dir), seasons)
    return reports.constructor_round_marks(
        views.constructor_performance(tables), seasons
    )


def form_trajectory(
    spark: SparkSession, data_dir: str, driver_names: tuple[str, ...] | None = None
) -> DataFrame:
    """Return form curves for the given drivers, defaulting to the report season's top scorers."""
    source = open_source(spark, data_dir)
    names = driver_names or [
        row.driver_name for row in reports.top_scorers(source).collect()
    ]
    return reports.form_trajectory(source, names)
