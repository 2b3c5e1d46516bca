"""Extract: append landed result files to the raw table.

The raw table is append-only. Re-extracting a session appends its rows again, and downstream
stages deduplicate the deliveries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.domain import FEED_CODES, SESSION_KEY, WEEKEND_KEY
from lapledger.functions.numbers import coalesce_zero
from lapledger.operators.joins import join_parent
from lapledger.operators.measures import running_total
from lapledger.operators.ordered import scan
from lapledger.runtime.scratch import materialize
from lapledger.sources.landing import SESSION_METADATA_COLUMNS, Deliveries
from lapledger.sources.schemas import conform
from lapledger.sources.store import Transaction, Store

RAW_TABLE = "raw_session_results"
EXTRACT_LOG = "extract_log"
DELIVERY_PROBLEMS = "delivery_problems"


def session_manifest(
    schedule: DataFrame, seasons: Sequence[int], round_number: int | None = None
) -> DataFrame:
    """List the sessions to extract: every feed code for every non-testing round.

    The schedule may contain duplicate rounds, so the minimum event name and each session's earliest
    planned start are used. Unplanned sessions are included too.
    """
    rounds = schedule.where(F.col("season_year").isin(*seasons) & ~F.col("is_testing"))
    if round_number is not None:
        rounds = rounds.where(F.col("round_number") == round_number)

    def build_attempt(code: str, try_order: int):
        matches_code = F.col("planned.session_type_code") == code
        return F.struct(
            F.lit(code).alias("session_type_code"),
            F.lit(try_order).alias("try_order"),
            F.min("event_name").alias("event_name"),
            (F.count_if(matches_code) > 0).alias("is_planned"),
            F.min(F.when(matches_code, F.col("planned.session_start"))).alias(
                "session_start"
            ),
        )

    attempts = F.array(
        *(build_attempt(code, order) for order, code in enumerate(FEED_CODES, 1))
    )
    return (
        rounds.withColumn("planned", F.explode_outer("planned_sessions"))
        .groupBy(*WEEKEND_KEY)
        .agg(attempts.alias("attempts"))
        .select(*WEEKEND_KEY, F.inline("attempts"))
    )


def add_session_metadata(df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Filter landed rows to the manifest's sessions and add the event name and start time."""
    return join_parent(
        df.drop(*SESSION_METADATA_COLUMNS),
        manifest.select(*SESSION_KEY, *SESSION_METADATA_COLUMNS),
        SESSION_KEY,
    )


def extract_seasons(
    store: Store, deliveries: Deliveries, schedule: DataFrame, seasons: Sequence[int]
) -> DataFrame:
    """Append the scheduled sessions of whole seasons and return the ``append_raw`` log."""
    manifest = session_manifest(schedule, seasons)
    return append_raw(
        store,
        deliveries._replace(rows=add_session_metadata(deliveries.rows, manifest)),
        manifest,
    )


def extract_round(
    store: Store, deliveries: Deliveries, seasons: Sequence[int], round_number: int
) -> DataFrame:
    """Append one round, scheduled or not, and return the ``append_raw`` log.

    The landed files must already include session metadata.
    """
    manifest = (
        store.spark.range(1, numPartitions=1)
        .select(F.explode(F.lit(sorted(set(seasons)))).alias("season_year"))
        .withColumns({"round_number": F.lit(round_number), "is_planned": F.lit(None)})
        .withColumn("session_type_code", F.explode(F.lit(FEED_CODES)))
    )
    round_rows = deliveries.rows.join(manifest, SESSION_KEY, "left_semi")
    return append_raw(store, deliveries._replace(rows=round_rows), manifest)


def append_raw(
    store: Store, deliveries: Deliveries, manifest: DataFrame | None = None
) -> DataFrame:
    """Commit the landed rows, delivery problems and a per-session extract log, and return the log.

    Missing ``ingest_seq`` values are assigned above the current maximum, by file name and then line.
    The log covers every session in ``manifest``, or every delivered session if it is omitted. The
    ``outcome`` is ``loaded``, ``unreadable`` (with an ``error``), ``empty``, or ``absent`` if nothing
    was delivered.
    """
    txn = store.begin()
    appended_rows = txn.append(
        RAW_TABLE,
        conform(_assign_ingest_seq(deliveries.rows, txn), RAW_TABLE),
        "season_year",
    )
    problems = txn.append(DELIVERY_PROBLEMS, deliveries.problems)
    is_error = F.col("problem").isin("unreadable_file", "unreadable_line")
    errors = problems.groupBy(*SESSION_KEY).agg(
        F.min(F.when(is_error, F.col("detail"))).alias("error")
    )
    session_stats = (
        appended_rows.groupBy(*SESSION_KEY).count().join(errors, SESSION_KEY, "full")
    )
    outcome = (
        F.when(F.col("count") > 0, "loaded")
        .when(F.col("error").isNotNull(), "unreadable")
        .otherwise("empty")
    )
    sessions = session_stats.dropna(subset=SESSION_KEY).withColumn("outcome", outcome)
    if manifest is None:
        sessions = sessions.withColumn("is_planned", F.lit(None))
    else:
        sessions = manifest.join(sessions, SESSION_KEY, "left")
    log = sessions.select(
        *(F.col(column).cast("bigint") for column in WEEKEND_KEY),
        "session_type_code",
        F.col("is_planned").cast("boolean"),
        F.coalesce("outcome", F.lit("absent")).alias("outcome"),
        coalesce_zero(F.col("count")).alias("rows_loaded"),
        "error",
        F.lit(txn.version).alias("store_version"),
    )
    appended_log = txn.append(EXTRACT_LOG, log)
    txn.commit()
    return appended_log


def _assign_ingest_seq(df: DataFrame, txn: Transaction) -> DataFrame:
    unsequenced_rows = df.where(F.col("ingest_seq").isNull())
    if unsequenced_rows.isEmpty():
        return df
    existing_seqs = df.select("ingest_seq")
    if RAW_TABLE in txn:
        existing_seqs = existing_seqs.union(txn[RAW_TABLE].select("ingest_seq"))
    max_seq = existing_seqs.agg(F.max("ingest_seq")).first()[0] or 0
    files = unsequenced_rows.groupBy("file").agg(F.max("line").alias("lines"))
    # Materialize the file list so Spark knows it is small enough to broadcast, avoiding a shuffle.
    files = materialize(scan(files, [], ["file"], lines_so_far=running_total("lines")))
    new_seq = max_seq + F.col("lines_so_far") - F.col("lines") + F.col("line")
    return df.join(files, "file", "left").withColumn(
        "ingest_seq", F.coalesce("ingest_seq", new_seq)
    )
