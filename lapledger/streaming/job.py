"""Write a stream to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lapledger.runtime.scratch import scratch_scope
from lapledger.runtime.session import session_settings, get_missing_defaults
from lapledger.sources.schemas import SCHEMAS, ddl
from lapledger.sources.store import Transaction, Store


def read_file_stream(
    spark: SparkSession, table: str, path: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``path`` using the table's declared schema.

    By default, a micro-batch includes all available files. With ``batch_bytes``, a backlog is
    processed oldest file first in batches of about that size, so a failure retries only one batch.
    This is rejected for the raw feed, where file modification time does not reflect ingestion order.
    """
    if batch_bytes is not None and "ingest_seq" in SCHEMAS[table]:
        raise ValueError(
            f"the batches of {table} must follow ingest_seq and can't be cut by size"
        )
    reader = spark.readStream.schema(ddl(SCHEMAS[table])).option(
        "recursiveFileLookup", "true"
    )
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamJob:
    """A streaming query and the function that writes its micro-batches to a store.

    Attributes:
        rows: the streaming DataFrame.
        write: writes one micro-batch of ``rows`` within a transaction.
        output_mode: ``update`` for an aggregation, whose batches hold the groups that changed.
        then: post-commit callback for each batch. It runs again for a replayed batch, so it must
            be idempotent.
    """

    rows: DataFrame
    write: Callable[[Transaction, DataFrame], object]
    output_mode: str = "append"
    then: Callable[[], object] = lambda: None

    def start(
        self,
        store: Store,
        checkpoint_dir: str,
        trigger_interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the job.

        Each micro-batch is written in one commit that also records its batch ID, so a batch that
        Spark replays after a crash is detected and not written again.

        Args:
            checkpoint_dir: a directory on shared storage, unique to this job.
            trigger_interval: how often to poll for files, such as ``"1 minute"``. If omitted, the
                job processes the available data and stops.
            state_partitions: the number of state store partitions, fixed on the first start.
        """
        spark = self.rows.sparkSession

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            progress_key = (
                f"stream {spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
            )
            txn = store.begin()
            if txn.notes.get(progress_key, -1) >= batch_id:
                # Spark still has to compute the batch in order to rebuild its state.
                batch_df.write.format("noop").mode("append").save()
            else:
                with scratch_scope(spark):
                    self.write(txn, batch_df)
                txn.notes[progress_key] = batch_id
                txn.commit()
            self.then()

        writer = (
            self.rows.writeStream.foreachBatch(commit_batch)
            .outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": state_partitions}
            if state_partitions
            else {}
        )
        with session_settings(spark, get_missing_defaults(spark) | shuffle_conf):
            return writer.start()
