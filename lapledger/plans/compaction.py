"""Compact the raw table by removing the duplicates created by repeated extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.operators.sieves import split_candidate_duplicates
from lapledger.runtime.scratch import scratch_scope
from lapledger.runtime.sizing import bounded_tasks
from lapledger.sources.schemas import RAW_RESULTS
from lapledger.sources.store import Store

COMPACTED_TABLE = "compacted_session_results"


def deduplicate_raw(raw: DataFrame) -> DataFrame:
    """Deduplicate raw rows on all columns except ``ingest_seq``.

    Each output row keeps its group's lowest ``ingest_seq``, which is the one a load would select,
    and adds ``last_ingest_seq`` and ``copies``. Rows known to be unique are not shuffled.
    """
    dedup_key = [column for column in RAW_RESULTS if column != "ingest_seq"]
    candidates, unique_rows = split_candidate_duplicates(raw, dedup_key)
    deduplicated = candidates.groupBy(*dedup_key).agg(
        F.min("ingest_seq").alias("ingest_seq"),
        F.max("ingest_seq").alias("last_ingest_seq"),
        F.count("*").alias("copies"),
    )
    passthrough = unique_rows.select(
        *RAW_RESULTS, F.col("ingest_seq").alias("last_ingest_seq"), F.lit(1)
    )
    return deduplicated.select(*RAW_RESULTS, "last_ingest_seq", "copies").union(
        passthrough
    )


def compact_raw(store: Store, raw: DataFrame) -> DataFrame:
    """Write the deduplicated rows and commit only if ``copies`` sums to the raw row count."""
    transaction = store.begin()
    with scratch_scope(store.spark), bounded_tasks(raw):
        compacted = transaction.replace(
            COMPACTED_TABLE, deduplicate_raw(raw), partition_by="season_year"
        )
    total_copies = compacted.agg(F.sum("copies")).first()[0] or 0
    raw_count = raw.count()
    if total_copies != raw_count:
        raise RuntimeError(
            f"the compacted table accounts for {total_copies} of {raw_count} raw rows"
        )
    transaction.commit()
    return compacted
