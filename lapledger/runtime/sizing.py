"""Size checks for choosing between a simple query plan and a scalable one."""

from __future__ import annotations

from contextlib import AbstractContextManager, closing, nullcontext
from functools import lru_cache
from math import isqrt

from pyspark.sql import DataFrame, SparkSession

from lapledger.runtime.session import session_settings

TASK_ROWS_SETTING = "spark.lapledger.maxTaskRows"
DEFAULT_TASK_ROWS = 500_000
MAX_TASKS = 100_000

# Sources above these limits are treated as large without reading their file footers.
_SMALL_BYTES_PER_ROW = 15
_SMALL_FILES = 64
_FILE_BYTES_PER_TASK = 32 * 1024**2
_UNKNOWN_SIZE = 2**63 - 1

_TASK_BYTES_PER_ROW = 32
_TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
}
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


def max_task_rows(spark: SparkSession) -> int:
    """Return the per-task row limit for a single group or in-memory step."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def max_paired_rows(spark: SparkSession) -> int:
    """Return the largest group size whose self-join fits in one task."""
    return max(isqrt(max_task_rows(spark)), 2)


def _plan_leaves(df: DataFrame) -> list:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def source_bytes(df: DataFrame) -> int:
    """Estimate the total input bytes of ``df`` without running a job. Unknown sizes count as huge."""
    return sum(int(source.computeStats().sizeInBytes()) for source in _plan_leaves(df))


def is_small(df: DataFrame) -> bool:
    """Return whether the total source row count is within the per-task limit. Runs no job.

    A hot key compresses to almost nothing, so file size alone is unreliable. Small files are
    also checked against the row counts in their Parquet footers.
    """
    spark = df.sparkSession
    max_rows = max_task_rows(spark)
    if source_bytes(df) > _SMALL_BYTES_PER_ROW * max_rows:
        return False
    scans = (
        source for source in _plan_leaves(df) if source.nodeName() == "LogicalRelation"
    )
    files = {path for scan in scans for path in scan.relation().inputFiles()}
    if len(files) > _SMALL_FILES or not all(
        path.endswith(".parquet") for path in files
    ):
        return False
    return sum(_parquet_row_count(spark, path) for path in files) <= max_rows


@lru_cache(maxsize=4096)
def _parquet_row_count(spark: SparkSession, uri: str) -> int:
    def get_jvm_class(name: str):
        return getattr(spark._jvm, name)

    path = get_jvm_class("org.apache.hadoop.fs.Path")(
        get_jvm_class("java.net.URI")(uri)
    )
    input_file_class = get_jvm_class("org.apache.parquet.hadoop.util.HadoopInputFile")
    file = input_file_class.fromPath(path, spark._jsc.hadoopConfiguration())
    with closing(
        get_jvm_class("org.apache.parquet.hadoop.ParquetFileReader").open(file)
    ) as reader:
        return reader.getRecordCount()


def max_group_size(keys: DataFrame) -> int:
    """Return the row count of the most frequent key in ``keys``. Runs a job."""
    return keys.groupBy(*keys.columns).count().groupBy().max("count").first()[0] or 0


def groups_fit_in_task(keys: DataFrame) -> bool:
    """Return whether every key's row count is within the per-task limit."""
    return is_small(keys) or max_group_size(keys) <= max_task_rows(keys.sparkSession)


def task_count(df: DataFrame) -> int:
    """Return the task count for CPU-heavy work on ``df``: one per core, or more for large inputs."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = source_bytes(df)
    if input_bytes >= _UNKNOWN_SIZE:
        return cores
    return max(cores, min(input_bytes // _FILE_BYTES_PER_TASK, MAX_TASKS))


def task_bytes(spark: SparkSession) -> int:
    """Estimate the compressed size in bytes of a partition at the per-task row limit."""
    return max(_TASK_BYTES_PER_ROW * max_task_rows(spark), 1024**2)


def bounded_tasks(df: DataFrame, fan_out: int = 1) -> AbstractContextManager[None]:
    """Cap partition size within a ``with`` block, so the task count scales with the input.

    Spark sizes tasks by compressed bytes, which expand many times over in a sort or a hash
    table, and caps the task count at the number of shuffle partitions. ``fan_out`` is the
    number of output rows per input row. Smaller partition sizes set on the session are preserved.
    """
    if is_small(df) and fan_out == 1:
        return nullcontext()
    spark, size = df.sparkSession, source_bytes(df)
    limit = task_bytes(spark)
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    settings = {
        name: min(parse_bytes(spark.conf.get(name, default)), limit)
        for name, default in _TASK_SIZE_SETTINGS.items()
    }
    if size < _UNKNOWN_SIZE:
        default = spark.conf.get(
            _INITIAL_PARTITIONS_SETTING, spark.conf.get("spark.sql.shuffle.partitions")
        )
        settings[_INITIAL_PARTITIONS_SETTING] = max(
            int(default), min(2 * fan_out * size // limit, MAX_TASKS)
        )
    return session_settings(spark, settings)


def shard_count(spark: SparkSession, total_size: int, max_shard_size: int) -> int:
    """Return a shard count that keeps shards below ``max_shard_size``, with at least four per core."""
    return max(
        total_size // max_shard_size + 1, 4 * spark.sparkContext.defaultParallelism
    )
