"""Load: insert new feed rows into the seven normalized tables in a single commit.

Loads are idempotent: existing rows and ids never change, and the first delivery of a result is
kept. Rows that cannot be loaded are recorded with a reason in the same commit.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Collection, Mapping
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.domain import DRIVER_NAME, WEEKEND_KEY
from lapledger.functions.racing import StatusRules
from lapledger.operators.joins import (
    find_missing_rows,
    select_join_keys,
    prefilter_by_batch_keys,
)
from lapledger.operators.keyed import assign_ids, content_hash, union_all
from lapledger.plans import entities
from lapledger.plans.entities import Feed
from lapledger.plans.extract import RAW_TABLE
from lapledger.plans.filing import RESULTS_TABLE, append_results
from lapledger.plans.quarantine import QUARANTINE_TABLE, release_all, release_resolvable
from lapledger.runtime.scratch import materialize, scratch_scope
from lapledger.runtime.session import run_concurrently
from lapledger.runtime.sizing import bounded_tasks, is_small
from lapledger.sources.schemas import (
    FOREIGN_KEYS,
    ID_COLUMNS,
    NATURAL_KEYS,
    SCHEMAS,
    conform,
)
from lapledger.sources.store import Transaction, Snapshot, Store
from lapledger.sources.tables import TableProvider


class LoadStep(NamedTuple):
    """The row builder and dependencies for loading one table.

    Attributes:
        offered: the function that builds the table's candidate rows from the feed.
        parents: the tables that must be loaded first.
        summaries: the feed summaries that ``offered`` reads.
    """

    offered: Callable[[Feed, TableProvider], DataFrame]
    parents: list[str]
    summaries: list[str]


LOAD_STEPS = {
    "countries": LoadStep(entities.countries, [], ["entrants"]),
    "constructors": LoadStep(entities.constructors, ["countries"], ["entrants"]),
    "drivers": LoadStep(entities.drivers, ["countries"], ["entrants"]),
    "circuits": LoadStep(entities.circuits, ["countries"], ["sessions"]),
    "race_weekends": LoadStep(entities.race_weekends, ["circuits"], ["sessions"]),
    "race_sessions": LoadStep(entities.race_sessions, ["race_weekends"], ["sessions"]),
    "session_results": LoadStep(
        entities.session_results, ["race_sessions", "drivers", "constructors"], []
    ),
    "skipped_drivers": LoadStep(entities.skipped_drivers, ["drivers"], ["entrants"]),
    "skipped_events": LoadStep(entities.skipped_events, [], ["sessions"]),
    QUARANTINE_TABLE: LoadStep(
        entities.rejected_results,
        ["race_weekends", "drivers", "constructors"],
        ["entrants", "sessions"],
    ),
}

# A candidate row is inserted only if its key is not already in the table.
_KEYS = {
    **NATURAL_KEYS,
    "skipped_drivers": [*DRIVER_NAME, "country_code"],
    "skipped_events": [*WEEKEND_KEY, "event_name"],
    QUARANTINE_TABLE: ["ingest_seq"],
}

NORMALIZED_TABLES = [table for table in LOAD_STEPS if table in SCHEMAS]

# Maps each growing table to the source (feed data or parent table) and join key used to prefilter it.
_PREFILTER_KEYS = {
    "constructors": ("entrants", ["constructor_name"]),
    "drivers": ("entrants", DRIVER_NAME),
    "race_weekends": ("sessions", WEEKEND_KEY),
    "race_sessions": ("race_weekends", ["race_weekend_id"]),
    "session_results": ("race_sessions", ["session_id"]),
    "skipped_drivers": ("entrants", DRIVER_NAME),
    "skipped_events": ("sessions", WEEKEND_KEY),
    QUARANTINE_TABLE: ("raw", ["ingest_seq"]),
}
_MAX_IDS_KEY = "highest_ids"


def resolve_load_order(tables: Collection[str]) -> list[str]:
    """Return ``tables`` and their transitive dependencies in load order."""
    required_tables = set(tables)
    for table in reversed(LOAD_STEPS):
        if table in required_tables:
            required_tables.update(LOAD_STEPS[table].parents)
    return [table for table in LOAD_STEPS if table in required_tables]


def load(
    store: Store,
    raw_df: DataFrame,
    lookups: DataFrame,
    tables: Collection[str] = tuple(LOAD_STEPS),
    run_name: str | None = None,
    rules: StatusRules = StatusRules(),
) -> Snapshot:
    """Load raw rows into ``tables`` and their parents, and return the committed snapshot.

    Rerunning an interrupted load with the same ``run_name`` reuses the tables already written,
    provided that the raw rows and the lookups are unchanged.
    """
    txn = begin_load(store, raw_df, lookups, run_name)
    write_load(txn, raw_df, lookups, tables, rules)
    return txn.commit()


def begin_load(
    store: Store, raw_df: DataFrame, lookups: DataFrame, run_name: str | None
) -> Transaction:
    """Begin a transaction, resuming an interrupted one only if the run name and input checksums match."""
    return store.begin(
        run_name and f"{run_name}_{_checksum(raw_df)}_{_checksum(lookups)}"
    )


def write_load(
    txn: Transaction,
    raw_df: DataFrame,
    lookups: DataFrame,
    tables: Collection[str] = tuple(LOAD_STEPS),
    rules: StatusRules = StatusRules(),
    incremental: bool = False,
) -> None:
    """Write the tables to a transaction in dependency order, without committing it.

    Previously rejected results are retried, so they load as soon as their weekend or driver exists.
    An ``incremental`` load produces the same output but is optimized for small batches: it retries
    only seasons with resolvable rows and reads only the stored rows relevant to the batch.
    Independent steps run concurrently.
    """
    spark = txn.store.spark
    tables = resolve_load_order(tables)
    raw_df = conform(raw_df, RAW_TABLE)
    if QUARANTINE_TABLE in tables and QUARANTINE_TABLE in txn:
        retry_rows = (
            release_resolvable(txn, raw_df, lookups)
            if incremental
            else release_all(txn)
        )
        raw_df = raw_df.unionByName(retry_rows)

    with scratch_scope(spark), bounded_tasks(raw_df):
        feed, max_ids = _prepare_load(txn, Feed.of(raw_df, lookups, rules), tables)
        prefiltered = _prefilter_stored_tables(feed, txn, tables) if incremental else {}
        stored_tables = ChainMap(prefiltered, txn)

        def load_table(table: str) -> None:
            new_rows = _new_rows(table, feed, stored_tables, max_ids.get(table, 0))
            if table == RESULTS_TABLE:
                appended_rows = append_results(txn, new_rows, stored_tables)
            else:
                appended_rows = txn.append(
                    table,
                    new_rows,
                    "season_year" if table == QUARANTINE_TABLE else None,
                )
            if table in prefiltered:
                prefiltered[table] = prefiltered[table].unionByName(appended_rows)

        run_concurrently(
            spark, load_table, tables, after=lambda table: LOAD_STEPS[table].parents
        )


def _checksum(df: DataFrame) -> int:
    hash_sum = df.agg(F.sum(content_hash(df.columns).cast("decimal(38,0)"))).first()[0]
    return int(hash_sum or 0) % 2**64


def _prepare_load(
    txn: Transaction, feed: Feed, tables: Collection[str]
) -> tuple[Feed, dict[str, int]]:
    """Materialize the feed summaries that ``tables`` need while concurrently computing the maximum ids."""
    jobs = {
        summary: partial(materialize, getattr(feed, summary))
        for table in tables
        for summary in LOAD_STEPS[table].summaries
    }
    jobs["used_ids"] = partial(_record_max_ids, txn)
    job_results = run_concurrently(txn.store.spark, lambda name: jobs[name](), jobs)
    max_ids = job_results.pop("used_ids")
    return replace(feed, **job_results), max_ids


def _new_rows(
    table: str, feed: Feed, stored_tables: Mapping[str, DataFrame], max_id: int
) -> DataFrame:
    df = LOAD_STEPS[table].offered(feed, stored_tables)
    if table == RESULTS_TABLE and table in stored_tables:
        # Ids are never null, so use a plain equi-join, which preserves the existing partitioning.
        df = df.join(
            select_join_keys(stored_tables[table], _KEYS[table]),
            _KEYS[table],
            "left_anti",
        )
    elif table in stored_tables:
        df = find_missing_rows(df, stored_tables[table], _KEYS[table])
    if table in ID_COLUMNS:
        df = assign_ids(df, _KEYS[table], ID_COLUMNS[table], max_id)
    return conform(df, table) if table in SCHEMAS else df


def _prefilter_stored_tables(
    feed: Feed, snapshot: Snapshot, tables: Collection[str]
) -> dict[str, DataFrame]:
    """Filter large tables to the rows the feed can match, to reduce shuffling for small batches."""
    prefiltered: dict[str, DataFrame] = {}
    key_sources = {
        "entrants": feed.entrants.withColumnRenamed("team_name", "constructor_name"),
        "sessions": feed.sessions,
        "raw": feed.raw,
    }
    for table, (source, join_key) in _PREFILTER_KEYS.items():
        if table in tables and table in snapshot and source in key_sources:
            df = snapshot[table]
            if not is_small(df):
                df = prefiltered[table] = prefilter_by_batch_keys(
                    df, key_sources[source], join_key
                )
            key_sources[table] = df.join(key_sources[source], join_key, "left_semi")
    return prefiltered


def _record_max_ids(txn: Transaction) -> dict[str, int]:
    """Return the maximum id ever used for each table and checkpoint it for the next load.

    Foreign keys are included so that a new driver cannot reuse a deleted driver's id and inherit
    their results. Only rows written since the last checkpoint are scanned.
    """
    checkpoint = txn.notes.get(_MAX_IDS_KEY, {"version": 0, "ids": {}})
    max_ids, id_dfs = dict(checkpoint["ids"]), []
    for table in txn.tables:
        owner_by_column = dict(FOREIGN_KEYS.get(table, {}))
        if table in ID_COLUMNS:
            owner_by_column[ID_COLUMNS[table]] = table
        if owner_by_column:
            stack_args = ", ".join(
                f"'{owner_table}', {column}"
                for column, owner_table in owner_by_column.items()
            )
            new_rows = txn.with_version(table).where(
                f"version > {checkpoint['version']}"
            )
            id_dfs.append(
                new_rows.selectExpr(
                    f"stack({len(owner_by_column)}, {stack_args}) AS (owner, id)"
                )
            )
    if id_dfs:
        for owner_table, max_id in (
            union_all(id_dfs).where("id > 0").groupBy("owner").max("id").collect()
        ):
            max_ids[owner_table] = max(max_id, max_ids.get(owner_table, 0))
    txn.notes[_MAX_IDS_KEY] = {"version": txn.version - 1, "ids": max_ids}
    return max_ids
