"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lapledger.runtime.files import SharedFolder
from lapledger.runtime.session import session_settings
from lapledger.runtime.sizing import is_small

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    if root := spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lapledger-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a shared directory that is deleted on scope exit, or on application exit if unscoped."""
    if scope := _scope.get():
        return SharedFolder(spark, scope).new_subfolder(label)
    root = SharedFolder(spark, checkpoint_root(spark))
    return root.new_subfolder(f"lapledger-{label}", remove_on_exit=True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a ``with`` block's scratch data on exit, so long-running jobs don't accumulate it."""
    with SharedFolder(spark, checkpoint_root(spark)).temporary_subfolder(
        "lapledger-scope"
    ) as path:
        token = _scope.set(path)
        try:
            yield
        finally:
            _scope.reset(token)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each query within a ``with`` block."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    )


def materialize(
    rows: DataFrame, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it.

    Unlike a cache, the table survives executor loss and truncates the lineage, and its size
    on disk tells Spark whether later joins may broadcast it. ``options`` go to the Parquet writer.
    """
    spark = rows.sparkSession
    path = scratch_dir(spark, "rows")
    rows.write.options(**options).parquet(path, mode="append", partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` if its sources are large, so downstream plans use its actual size."""
    return rows if is_small(rows) else materialize(rows)


class RollingCheckpoint:
    """A checkpoint for iterative state that retains only the latest version in scratch storage."""

    def __init__(self, spark: SparkSession):
        self._folder = SharedFolder(spark, scratch_dir(spark, "state"))
        self._latest: str | None = None

    def write(self, rows: DataFrame) -> DataFrame:
        """Materialize a new version and delete the previous one, which can no longer be read."""
        previous_path, self._latest = self._latest, self._folder.new_subfolder(
            "version"
        )
        rows.write.parquet(self._latest, mode="append")
        if previous_path:
            self._folder.remove_own(previous_path)
        return rows.sparkSession.read.schema(rows.schema).parquet(self._latest)
