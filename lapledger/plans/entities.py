"""Build the candidate rows for each normalized table and identify skipped and rejected rows.

Each table builder takes the feed and the tables stored so far. Filtering out existing rows and
assigning ids are handled in ``lapledger.plans.load``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.domain import (
    DRIVER_NAME,
    SCORING_CODES,
    SESSION_KEY,
    SESSION_TYPES,
    WEEKEND_KEY,
)
from lapledger.functions.dates import utc_date
from lapledger.functions.numbers import coalesce_zero
from lapledger.functions.racing import (
    StatusRules,
    decode_outcome,
    encode_outcome,
    map_session_type,
)
from lapledger.functions.text import (
    has_driver_name,
    is_present,
    concat_with_space,
    short_name,
)
from lapledger.operators.joins import (
    find_missing_rows,
    join_null_safe,
    join_aggregate,
    resolve_id,
)
from lapledger.operators.keyed import first_per_key
from lapledger.operators.sieves import with_bloom_flag
from lapledger.plans.results import sessions_with_weekends
from lapledger.plans.staging import cast_feed
from lapledger.runtime.scratch import materialize_if_large
from lapledger.sources.lookups import country_lookup, event_lookup
from lapledger.sources.tables import TableProvider

# Placeholder values, stored until the real ones are entered manually.
DEFAULT_LICENCE_ISO_CODE = "GB"
CIRCUIT_PLACEHOLDERS = {
    "length_km": Decimal("5.0"),
    "direction": "clockwise",
    "circuit_type": "permanent",
}

RESULT_KEY = ["session_id", "driver_id"]
# The natural key equivalent of RESULT_KEY, used before ids are resolved.
DELIVERY_KEY = [*WEEKEND_KEY, "session_type_id", *DRIVER_NAME]
# Result columns populated from the feed; the rest are maintained manually.
RESULT_VALUES = [
    "constructor_id",
    "start_position",
    "finish_position",
    "outcome_status",
    "total_laps_completed",
    "points_scored",
]


@dataclass(frozen=True)
class Feed:
    """A batch of feed rows, with entrant and session summaries for building and checking parent rows."""

    raw: DataFrame
    typed: DataFrame
    lookups: DataFrame
    entrants: DataFrame
    sessions: DataFrame

    @classmethod
    def of(
        cls, raw_df: DataFrame, lookups: DataFrame, rules: StatusRules = StatusRules()
    ) -> Feed:
        typed_df = cast_feed(raw_df, rules)
        summaries = summarize_entrants(typed_df), summarize_sessions(typed_df)
        return cls(raw_df, typed_df, lookups, *summaries)


def summarize_entrants(typed_df: DataFrame) -> DataFrame:
    """Return the first ingested row for each combination of driver, country and team."""
    key = [*DRIVER_NAME, "country_code", "team_name"]
    return first_per_key(
        typed_df.select(*key, "driver_number", "ingest_seq"), key, "ingest_seq"
    )


def summarize_sessions(typed_df: DataFrame) -> DataFrame:
    """Return the lowest ``ingest_seq`` and earliest start time per session and event name."""
    return typed_df.groupBy(*SESSION_KEY, "event_name").agg(
        F.min("ingest_seq").alias("ingest_seq"),
        F.min("session_start").alias("session_start"),
    )


def countries(feed: Feed, tables: TableProvider) -> DataFrame:
    """Return the countries of the feed's drivers and all mapped events. Names default to the ISO code."""
    feed_countries = (
        feed.entrants.where(is_present("country_code"))
        .select("country_code")
        .distinct()
    )
    is_country = F.col("kind") == "country"
    country_name = F.coalesce(
        F.min(F.when(is_country, F.col("mapped_name"))), "iso_code"
    )
    is_referenced = F.bool_or(
        (F.col("kind") == "event") | F.col("country_code").isNotNull()
    )
    return (
        feed.lookups.join(
            feed_countries, [is_country, F.expr("feed_value = country_code")], "left"
        )
        .groupBy("iso_code")
        .agg(country_name.alias("country_name"), is_referenced.alias("is_wanted"))
        .where("is_wanted")
    )


def constructors(feed: Feed, tables: TableProvider) -> DataFrame:
    """Return one constructor per team name. A renamed team is treated as a new constructor."""
    licence_country = tables["countries"].where(
        F.col("iso_code") == DEFAULT_LICENCE_ISO_CODE
    )
    teams = feed.entrants.where(is_present("team_name")).select("team_name").distinct()
    return teams.select(
        F.col("team_name").alias("constructor_name"),
        short_name("team_name").alias("short_name"),
        licence_country.agg(F.min("country_id")).scalar().alias("licensed_country_id"),
    )


def drivers(feed: Feed, tables: TableProvider) -> DataFrame:
    """Return one driver per name, using the first ingested row with a mapped country."""
    nationalities = _with_country_id(country_lookup(feed.lookups), tables)
    candidates = (
        feed.entrants.where(is_present("first_name"))
        .join(nationalities, "country_code")
        .select(
            *DRIVER_NAME,
            "ingest_seq",
            F.col("country_id").alias("nationality_country_id"),
            F.col("driver_number").alias("permanent_number"),
        )
    )
    return first_per_key(candidates, DRIVER_NAME, "ingest_seq")


def circuits(feed: Feed, tables: TableProvider) -> DataFrame:
    """Return the circuits of the feed's events, each with the location of its first ingested event."""
    events = feed.sessions.groupBy("event_name").agg(
        F.min("ingest_seq").alias("ingest_seq")
    )
    venues = events.join(
        _with_country_id(event_lookup(feed.lookups), tables), "event_name"
    )
    placeholders = {
        column: F.lit(value) for column, value in CIRCUIT_PLACEHOLDERS.items()
    }
    return first_per_key(venues, ["circuit_name"], "ingest_seq").withColumns(
        placeholders
    )


def race_weekends(feed: Feed, tables: TableProvider) -> DataFrame:
    """Return one weekend per round, using its first mapped event name. Includes practice sessions."""
    venues = resolve_id(
        event_lookup(feed.lookups), tables["circuits"], ["circuit_name"], "circuit_id"
    )
    mapped_rounds = (
        feed.sessions.where(F.col("season_year").try_cast("smallint").isNotNull())
        .join(venues, "event_name")
        .groupBy(*WEEKEND_KEY, "event_name", "circuit_id")
        .agg(
            F.min("ingest_seq").alias("ingest_seq"),
            utc_date(F.min("session_start")).alias("start_date"),
        )
    )
    weekends = first_per_key(mapped_rounds, WEEKEND_KEY, "ingest_seq")
    return weekends.withColumn(
        "weekend_name", concat_with_space("season_year", "event_name")
    )


def race_sessions(feed: Feed, tables: TableProvider) -> DataFrame:
    """Return the qualifying, sprint and race sessions of known weekends."""
    supported_sessions = feed.sessions.where(
        F.col("session_type_code").isin(
            [session_type.feed_code for session_type in SESSION_TYPES]
        )
    )
    return (
        resolve_id(
            supported_sessions, tables["race_weekends"], WEEKEND_KEY, "race_weekend_id"
        )
        .withColumn("session_type_id", _session_type_id())
        .groupBy("race_weekend_id", "session_type_id")
        .agg(F.min("session_start").alias("start_datetime"))
    )


def session_results(feed: Feed, tables: TableProvider) -> DataFrame:
    """Return the first delivery of each sprint and race result whose foreign keys all resolve."""
    entrants = feed.entrants.withColumnRenamed("team_name", "constructor_name")
    return build_result_rows(feed.typed, tables, first_per_key, entrants)


def result_deliveries(typed_df: DataFrame) -> DataFrame:
    """Select the sprint and race rows that have a driver name, using the store's column names."""
    return typed_df.where(
        F.col("session_type_code").isin(SCORING_CODES) & has_driver_name()
    ).select(
        *WEEKEND_KEY,
        _session_type_id().alias("session_type_id"),
        *DRIVER_NAME,
        "ingest_seq",
        F.col("team_name").alias("constructor_name"),
        F.col("grid_position").alias("start_position"),
        "finish_position",
        "outcome_status",
        F.col("laps_completed").alias("total_laps_completed"),
        coalesce_zero(F.col("points_scored")).alias("points_scored"),
    )


def with_result_key(deliveries: DataFrame, tables: TableProvider) -> DataFrame:
    """Look up ``session_id`` and ``driver_id`` for each delivery, dropping unmatched rows."""
    session_key = [*WEEKEND_KEY, "session_type_id"]
    matched_deliveries = resolve_id(
        deliveries, sessions_with_weekends(tables), session_key, "session_id"
    )
    return resolve_id(matched_deliveries, tables["drivers"], DRIVER_NAME, "driver_id")


def with_constructor_id(deliveries: DataFrame, tables: TableProvider) -> DataFrame:
    """Replace ``constructor_name`` with ``constructor_id``, dropping unmatched rows."""
    join_key = "constructor_name"
    return resolve_id(
        deliveries, tables["constructors"], [join_key], "constructor_id"
    ).drop(join_key)


def with_parent_ids(
    deliveries: DataFrame, tables: TableProvider, entrants: DataFrame | None = None
) -> DataFrame:
    """Replace the session, driver and constructor natural keys with ids, dropping unmatched rows.

    Ids are resolved once per driver and team pair, so joining them to the deliveries takes a single
    shuffle. ``entrants`` may be any table that is cheaper to scan and contains all those pairs.
    """
    entrant_key = [*DRIVER_NAME, "constructor_name"]
    session_key = [*WEEKEND_KEY, "session_type_id"]
    entrant_names = (
        (deliveries if entrants is None else entrants).select(*entrant_key).distinct()
    )
    entrant_ids = resolve_id(entrant_names, tables["drivers"], DRIVER_NAME, "driver_id")
    entrant_ids = resolve_id(
        entrant_ids, tables["constructors"], ["constructor_name"], "constructor_id"
    )
    matched_deliveries = join_aggregate(deliveries, entrant_ids, entrant_key).drop(
        *entrant_key
    )
    return resolve_id(
        matched_deliveries, sessions_with_weekends(tables), session_key, "session_id"
    ).drop(*session_key)


def deduplicate_deliveries(
    deliveries: DataFrame,
    dedup_fn: Callable[..., DataFrame],
    key: Sequence[str] = DELIVERY_KEY,
) -> DataFrame:
    """Keep one delivery per result, using ``first_per_key`` or ``last_per_key`` as ``dedup_fn``."""
    outcome = F.col("outcome_status")
    encoded = deliveries.withColumn("outcome_status", encode_outcome(outcome))
    deduplicated = dedup_fn(encoded, key, "ingest_seq")
    return deduplicated.withColumn("outcome_status", decode_outcome(outcome))


def build_result_rows(
    typed_df: DataFrame,
    tables: TableProvider,
    dedup_fn: Callable[..., DataFrame],
    entrants: DataFrame | None = None,
) -> DataFrame:
    """Build rows for the results table, keeping one loadable delivery per result.

    Deduplication uses the stored table's key, so a join with the stored results reuses the shuffle.
    """
    deliveries = with_parent_ids(result_deliveries(typed_df), tables, entrants)
    return deduplicate_deliveries(deliveries, dedup_fn, RESULT_KEY).select(
        *RESULT_KEY, *RESULT_VALUES
    )


def skipped_drivers(feed: Feed, tables: TableProvider) -> DataFrame:
    """Return the named drivers that could not be loaded, one row per name and country code."""
    named_drivers = feed.entrants.where(is_present("first_name")).select(
        *DRIVER_NAME, "country_code"
    )
    skipped = find_missing_rows(
        named_drivers, tables["drivers"], DRIVER_NAME
    ).distinct()
    return skipped.withColumn("reason", F.lit("unknown_country"))


def skipped_events(feed: Feed, tables: TableProvider) -> DataFrame:
    """Return the rounds with an event name that is missing from the event lookup."""
    unmapped = feed.sessions.join(event_lookup(feed.lookups), "event_name", "left_anti")
    skipped = unmapped.select(*WEEKEND_KEY, "event_name").distinct()
    return skipped.withColumn("reason", F.lit("unmapped_event"))


def rejected_results(feed: Feed, tables: TableProvider) -> DataFrame:
    """Return the distinct raw sprint and race rows that cannot be loaded, with the first rejection reason.

    Missing parents are detected in the summaries to avoid joining the wide raw rows to the parent
    tables. Bloom filters on the two small sets of unknown keys limit the shuffle to likely rejects.
    """
    unknown_weekends = materialize_if_large(
        feed.sessions.join(tables["race_weekends"], WEEKEND_KEY, "left_anti")
        .select(*WEEKEND_KEY, F.lit("unknown_weekend").alias("weekend_problem"))
        .distinct()
    )
    entrants = feed.entrants.withColumn("constructor_name", F.col("team_name"))
    entrants = resolve_id(
        entrants, tables["drivers"], DRIVER_NAME, "driver_id", required=False
    )
    entrants = resolve_id(
        entrants,
        tables["constructors"],
        ["constructor_name"],
        "constructor_id",
        required=False,
    )
    entrant_key = [*DRIVER_NAME, "team_name"]
    entrant_problem = F.when(F.col("driver_id").isNull(), "unknown_driver").when(
        F.col("constructor_id").isNull(), "unknown_constructor"
    )
    unknown_entrants = materialize_if_large(
        entrants.where(entrant_problem.isNotNull())
        .select(*entrant_key, entrant_problem.alias("entrant_problem"))
        .distinct()
    )

    results = feed.raw.where(F.col("session_type_code").isin(SCORING_CODES))
    results = with_bloom_flag(results, unknown_weekends, WEEKEND_KEY, "odd_weekend")
    results = with_bloom_flag(results, unknown_entrants, entrant_key, "odd_entrant")
    candidates = results.where(
        ~is_present("first_name") | F.col("odd_weekend") | F.col("odd_entrant")
    )
    flagged = join_aggregate(candidates, unknown_weekends, WEEKEND_KEY, "left")
    flagged = join_null_safe(flagged, unknown_entrants, entrant_key, "left")
    reason = F.coalesce(
        F.when(~is_present("first_name"), "no_first_name"),
        "weekend_problem",
        "entrant_problem",
    )
    rejects = flagged.where(reason.isNotNull()).select(
        *feed.raw.columns, reason.alias("reason")
    )
    return rejects.distinct()


def parents_after_load(
    raw_df: DataFrame, lookups: DataFrame, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return the weekend, driver and constructor natural keys that will exist after loading ``raw_df``."""
    has_season = F.col("season_year").try_cast("smallint").isNotNull()
    weekends = raw_df.where(has_season).join(event_lookup(lookups), "event_name")
    named_drivers = raw_df.where(is_present("first_name")).join(
        country_lookup(lookups), "country_code"
    )
    teams = raw_df.where(is_present("team_name"))
    incoming_keys = {
        "race_weekends": weekends.select(*WEEKEND_KEY).distinct(),
        "drivers": named_drivers.select(*DRIVER_NAME).distinct(),
        "constructors": teams.select(
            F.col("team_name").alias("constructor_name")
        ).distinct(),
    }
    return {
        table: (
            keys.union(tables[table].select(keys.columns)) if table in tables else keys
        )
        for table, keys in incoming_keys.items()
    }


def _with_country_id(lookup: DataFrame, tables: TableProvider) -> DataFrame:
    return resolve_id(lookup, tables["countries"], ["iso_code"], "country_id")


def _session_type_id() -> Column:
    return map_session_type("session_type_code", "feed_code", "id").cast("bigint")
