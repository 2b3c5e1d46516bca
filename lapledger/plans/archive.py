"""Load the historical archive, a second source with one nested result sheet per sprint or race.

Archive records are flattened to the raw schema and go through the standard load together with the
live feed. On conflict, stored data takes precedence, then the live feed, then the archive. Within
the archive, the earliest version of a sheet takes precedence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.domain import DRIVER_NAME, RACE, SESSION_KEY, SPRINT
from lapledger.functions.numbers import coalesce_zero
from lapledger.functions.racing import map_session_type
from lapledger.functions.text import has_driver_name, is_present, match_name
from lapledger.operators.joins import join_parent
from lapledger.operators.keyed import content_hash, union_all
from lapledger.operators.measures import running_total
from lapledger.operators.ordered import scan
from lapledger.operators.sieves import left_join_sparse, split_by_keys
from lapledger.plans.extract import RAW_TABLE
from lapledger.plans.load import NORMALIZED_TABLES, load
from lapledger.plans.results import sessions_with_weekends
from lapledger.runtime.scratch import materialize, materialize_if_large, scratch_scope
from lapledger.runtime.sizing import bounded_tasks
from lapledger.sources.lookups import country_lookup
from lapledger.sources.schemas import conform
from lapledger.sources.store import Snapshot, Store
from lapledger.sources.tables import TableProvider, empty_table

ARCHIVE_TABLE = "historical_results"

# Offset for archive ingest_seq values, so they sort after every live feed row.
FIRST_ARCHIVE_SEQ = 2**62

_ENTRY_KEY = [*SESSION_KEY, "match"]
# Nested sheets compress better than their flattened raw rows by roughly this factor.
_SHEET_FAN_OUT = 3


def to_raw_rows(archive: DataFrame) -> DataFrame:
    """Explode each distinct sheet into raw rows, numbered by sheet version and then by line."""
    version_key = ["is_numbered", "issue", "digest"]
    sheets = archive.where(F.size("results") > 0).withColumns(
        {
            "is_numbered": F.col("archive_seq").isNotNull(),
            "issue": coalesce_zero(F.col("archive_seq")),
            "digest": content_hash(archive.columns),
        }
    )
    line_counts = materialize_if_large(
        sheets.select(*version_key, F.size("results").alias("lines")).distinct()
    )
    offsets = scan(line_counts, [], version_key, lines_so_far=running_total("lines"))
    sheets_with_offsets = join_parent(sheets, offsets, version_key).distinct()
    exploded = sheets_with_offsets.select(
        "*", F.posexplode("results").alias("line", "result")
    )
    ingest_seq = (
        FIRST_ARCHIVE_SEQ + F.col("lines_so_far") - F.col("lines") + F.col("line") + 1
    )
    return conform(
        exploded.select("*", "result.*", ingest_seq.alias("ingest_seq")), RAW_TABLE
    )


def load_with_archive(
    store: Store, raw: DataFrame, archive: DataFrame, lookups: DataFrame
) -> Snapshot:
    """Load the live feed and archive in one commit without duplicating drivers, teams or results.

    Name matching ignores case, accents and spaces. A misspelled name is treated as a different one.
    """
    snapshot = store.snapshot()
    raw = conform(raw, RAW_TABLE)
    stored_tables = {
        table: snapshot[table] if table in snapshot else empty_table(store.spark, table)
        for table in NORMALIZED_TABLES
    }
    with scratch_scope(store.spark):
        with bounded_tasks(archive, _SHEET_FAN_OUT), bounded_tasks(raw):
            archive_rows = _reconcile_archive_rows(
                to_raw_rows(archive), raw, lookups, stored_tables
            )
        return load(store, raw.unionByName(archive_rows), lookups)


def _reconcile_archive_rows(
    archive_rows: DataFrame,
    raw: DataFrame,
    lookups: DataFrame,
    stored_tables: TableProvider,
) -> DataFrame:
    """Standardize names in archive rows and drop results already stored under any spelling.

    A result that is also in the live feed takes the feed's spelling, so the load deduplicates it.
    Only the rows that may be dropped or renamed are shuffled.
    """
    full_name = F.when(has_driver_name(), F.concat_ws(" ", *DRIVER_NAME))
    archive_rows = materialize(archive_rows.withColumn("match", match_name(full_name)))
    entrant_key = [*DRIVER_NAME, "team_name"]
    archive_entrants = materialize(
        archive_rows.groupBy(*entrant_key).agg(F.min("ingest_seq").alias("ingest_seq"))
    )
    live_entrants = materialize(
        raw.groupBy(*entrant_key, "country_code").agg(_min_nulls_first("ingest_seq"))
    )
    team_names = _resolve_spellings(
        ["team_name"],
        stored_tables["constructors"].select("constructor_name", "constructor_id"),
        *(
            feed.select("team_name", "ingest_seq")
            for feed in (live_entrants, archive_entrants)
        ),
    )
    mapped_entrants = live_entrants.join(
        country_lookup(lookups), "country_code", "left_semi"
    )
    driver_names = _resolve_spellings(
        DRIVER_NAME,
        stored_tables["drivers"].select(*DRIVER_NAME, "driver_id"),
        *(
            feed.select(*DRIVER_NAME, "ingest_seq")
            for feed in (mapped_entrants, live_entrants, archive_entrants)
        ),
    )
    corrections = materialize(
        archive_entrants.select(*entrant_key)
        .join(
            _spelling_corrections(driver_names, DRIVER_NAME, "driver"),
            DRIVER_NAME,
            "left",
        )
        .join(
            _spelling_corrections(team_names, ["team_name"], "team"),
            "team_name",
            "left",
        )
        .dropna("all", subset=["driver", "team"])
    )
    # Names from the first two sources end up in the drivers table, with or without the archive.
    drivers = driver_names.where(F.col("source") < 2).select(*DRIVER_NAME, "match")
    existing_results = materialize(
        _known_results(archive_rows, drivers, raw, stored_tables)
    )
    new_rows = materialize_if_large(
        left_join_sparse(archive_rows, existing_results, _ENTRY_KEY)
        .where("is_stored IS NOT TRUE")
        .drop("match")
    )
    new_rows = _apply_preferred_spellings(
        left_join_sparse(new_rows, corrections, entrant_key),
        DRIVER_NAME,
        "in_feed",
        "driver",
    )
    return materialize(
        conform(_apply_preferred_spellings(new_rows, ["team_name"], "team"), RAW_TABLE)
    )


def _known_results(
    archive_rows: DataFrame,
    drivers: DataFrame,
    raw: DataFrame,
    stored_tables: TableProvider,
) -> DataFrame:
    """Return ``is_stored`` and the live feed spelling (``in_feed``) per archive session and driver.

    Only drivers with multiple spellings are looked up in the feed; the rest use the preferred one.
    """
    session_keys = materialize(archive_rows.select(*SESSION_KEY).distinct())
    type_code = map_session_type("session_type_id", "id", "feed_code")
    sessions = sessions_with_weekends(stored_tables, SPRINT, RACE).withColumn(
        "session_type_code", type_code
    )
    sessions = materialize(
        sessions.join(session_keys, SESSION_KEY).select("session_id", *SESSION_KEY)
    )
    stored_candidates = split_by_keys(
        stored_tables["session_results"], sessions, ["session_id"]
    )[0]
    stored_results = join_parent(stored_candidates, sessions, ["session_id"]).join(
        stored_tables["drivers"].join(drivers, DRIVER_NAME), "driver_id"
    )

    ambiguous_keys = drivers.groupBy("match").count().where(F.col("count") > 1)
    name_variants = materialize(drivers.join(ambiguous_keys, "match", "left_semi"))
    feed_candidates = split_by_keys(
        split_by_keys(raw, name_variants, DRIVER_NAME)[0], session_keys, SESSION_KEY
    )[0]
    spelling = F.struct("ingest_seq", *DRIVER_NAME).alias("in_feed")
    feed_results = (
        feed_candidates.join(name_variants, DRIVER_NAME)
        .select(*_ENTRY_KEY, spelling)
        .dropna(subset=SESSION_KEY)
    )
    return (
        feed_results.unionByName(
            stored_results.select(*_ENTRY_KEY), allowMissingColumns=True
        )
        .groupBy(*_ENTRY_KEY)
        .agg(
            F.bool_or(F.col("in_feed").isNull()).alias("is_stored"),
            F.min("in_feed").alias("in_feed"),
        )
    )


def _min_nulls_first(column: str) -> Column:
    """Aggregate a column to its minimum, treating null as the smallest bigint."""
    return F.min(F.coalesce(column, F.lit(-(2**63)))).alias(column)


def _spelling_corrections(
    spellings: DataFrame, name_cols: Sequence[str], output_col: str
) -> DataFrame:
    needs_correction = F.struct(*name_cols) != F.col("preferred").dropFields("rank")
    return spellings.where(needs_correction).select(
        *name_cols, F.col("preferred").dropFields("rank").alias(output_col)
    )


def _resolve_spellings(name_cols: Sequence[str], *sources: DataFrame) -> DataFrame:
    """Return each name's first ``source``, its ``match`` key and that key's ``preferred`` spelling.

    Each source has the name columns followed by a numeric tiebreaker. Earlier sources take
    precedence, then lower numbers.
    """
    occurrences = union_all(
        df.toDF(*name_cols, "number").withColumn("source", F.lit(source_index))
        for source_index, df in enumerate(sources)
    )
    names = materialize(
        occurrences.dropna(subset=list(name_cols))
        .where(is_present(name_cols[0]))
        .groupBy(*name_cols)
        .agg(F.min(F.struct("source", "number")).alias("rank"))
        .withColumn("match", match_name(F.concat_ws(" ", *name_cols)))
    )
    preferred = names.groupBy("match").agg(
        F.min(F.struct("rank", *name_cols)).alias("preferred")
    )
    return materialize(
        names.join(preferred, "match").select("*", "rank.source").drop("rank")
    )


def _apply_preferred_spellings(
    df: DataFrame, name_cols: Sequence[str], *spelling_cols: str
) -> DataFrame:
    name_exprs = {
        column: F.coalesce(
            *(f"{spelling}.{column}" for spelling in spelling_cols), column
        )
        for column in name_cols
    }
    return df.withColumns(name_exprs)
