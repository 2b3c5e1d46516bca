"""Replay a stored table through a streaming job, for backfills or failure recovery testing."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace
from functools import reduce
from operator import add

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.runtime.files import SharedFolder
from lapledger.runtime.scratch import scratch_dir, scratch_scope
from lapledger.runtime.sizing import task_count
from lapledger.runtime.writing import write_parquet
from lapledger.sources.store import Snapshot, Store
from lapledger.sources.tables import TableProvider
from lapledger.streaming.job import StreamJob, read_file_stream

DEFAULT_NUM_BATCHES = 3


def replay(
    source: TableProvider,
    table: str,
    job_factory: Callable[[DataFrame], StreamJob],
    store: Store,
    deliveries: int = DEFAULT_NUM_BATCHES,
    interrupted: int | None = None,
) -> Snapshot:
    """Replay a table as ``deliveries`` batches of files and return the store's final snapshot.

    The job stops after each batch and restarts from its checkpoint for the next. For the batch at
    index ``interrupted``, a failure is also injected between the commit and the post-commit callback.
    """
    spark, df = store.spark, source[table]
    batch_number_col = _assign_batch_number(df, deliveries)
    with scratch_scope(spark):
        folder = SharedFolder(spark, scratch_dir(spark, "replay"))
        write_parquet(
            df.withColumn("delivery", batch_number_col),
            f"{folder.path}/waiting",
            "delivery",
        )
        folder.create("arrived")
        for batch_number in range(deliveries):
            if not folder.exists(pending_dir := f"waiting/delivery={batch_number}"):
                write_parquet(df.limit(0), f"{folder.path}/{pending_dir}")
            folder.move(pending_dir, f"arrived/{batch_number}")
            job = job_factory(read_file_stream(spark, table, f"{folder.path}/arrived"))
            start_args = store, f"{folder.path}/checkpoint", None, task_count(df)
            if batch_number == interrupted:
                with suppress(StreamingQueryException):
                    replace(job, then=_simulate_failure).start(
                        *start_args
                    ).awaitTermination()
            job.start(*start_args).awaitTermination()
    return store.snapshot()


def _simulate_failure() -> None:
    raise RuntimeError("stopped on purpose, to rehearse the recovery")


def _assign_batch_number(df: DataFrame, deliveries: int) -> Column:
    """Assign rows to roughly equal batches by ``ingest_seq`` range if present, otherwise by hash."""
    if "ingest_seq" not in df.columns:
        return F.pmod(F.hash(*df.columns), F.lit(deliveries))
    quantiles = [i / deliveries for i in range(1, deliveries + 1)]
    upper_bounds = (
        df.agg(F.percentile_approx("ingest_seq", quantiles, 100)).first()[0] or []
    )
    return reduce(
        add,
        ((F.col("ingest_seq") > bound).cast("int") for bound in upper_bounds[:-1]),
        F.lit(0),
    )
