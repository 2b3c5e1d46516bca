"""Resolve the declared tables from a source directory or a warehouse root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapledger.sources.schemas import LAYERS
from lapledger.sources.store import Store
from lapledger.sources.tables import Source, SourceFolder


class WarehouseSource(Source):
    """A snapshot of a warehouse's raw and normalized tables, isolated from later loads."""

    def __init__(self, spark: SparkSession, root: str):
        snapshots = {
            layer: Store(spark, f"{root}/{layer}").snapshot() for layer in LAYERS
        }
        self.normalized = snapshots["oltp"]
        self._holders = {
            table: snapshots[layer] for layer in LAYERS for table in LAYERS[layer]
        }

    def __getitem__(self, table: str) -> DataFrame:
        return self._holders[table][table]


def open_source(spark: SparkSession, path: str) -> Source:
    """Open ``path`` as a warehouse if it contains one, otherwise as a source directory."""
    is_warehouse = Store(spark, f"{path}/oltp").snapshot().version > 0
    return WarehouseSource(spark, path) if is_warehouse else SourceFolder(spark, path)
