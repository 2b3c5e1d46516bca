"""Writing partitioned Parquet without sorting the rows first."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Each open file buffers a row group, so these two limits bound per-task memory.
_MAX_OPEN_FILES = 12
_ROW_GROUP_BYTES = 16 * 1024**2

_active_writes: Counter[SparkSession] = Counter()
_active_writes_lock = Lock()


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write Parquet to a new directory. A task sorts its rows only if they span many partitions."""
    writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    with _concurrent_file_writers(df.sparkSession):
        writer.parquet(path, partitionBy=partition_by)


@contextmanager
def _concurrent_file_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers unless the session already configures them.

    Writes can overlap, so the setting is reference-counted and unset when the last one finishes.
    """
    with _active_writes_lock:
        owns_setting = (
            spark in _active_writes or spark.conf.get(_OPEN_FILES_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
            _active_writes[spark] += 1
    try:
        yield
    finally:
        with _active_writes_lock:
            if owns_setting:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(_OPEN_FILES_SETTING)
