"""SparkSession creation, configuration and concurrent job submission."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_STARTUP_SETTINGS = {
    # Enlarge the codegen cache: a load runs many small stages, and streaming reruns them per batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# These defaults apply unless overridden by the cluster or the caller.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use RocksDB because streaming state has no watermark and can exceed executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "lapledger",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a SparkSession tuned for the library's jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in get_missing_defaults(spark).items():
        spark.conf.set(name, value)
    return spark


def get_missing_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the library's SQL defaults for settings that are unset in the session."""
    return {
        name: value
        for name, value in _SQL_DEFAULTS.items()
        if not spark.conf.get(name, None)
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    after: Callable[[Item], Iterable[Item]] = lambda item: (),
) -> dict[Item, Result]:
    """Run ``action`` on each item in a separate thread, so that small jobs share the cluster.

    ``after`` returns an item's dependencies, which must precede it in ``items``.
    """
    items = list(items)
    futures: dict[Item, Future] = {}

    def run_when_ready(item: Item) -> Result:
        for dependency in after(item):
            futures[dependency].result()
        return action(item)

    with ThreadPoolExecutor(len(items) or 1) as pool:
        for item in items:
            thread_target = inheritable_thread_target(spark)(run_when_ready)
            futures[item] = pool.submit(copy_context().run, thread_target, item)
    return {item: future.result() for item, future in futures.items()}


def pickle_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
