"""Source tables, read by name."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from lapledger.runtime.files import SharedFolder
from lapledger.sources.schemas import LAYERS, SCHEMAS, check_schema, conform, ddl


class TableProvider(Protocol):
    """Any object that looks up tables by name: a source folder, a store snapshot or a plain dict."""

    def __getitem__(self, table: str, /) -> DataFrame: ...


class Source(ABC):
    """Base class for reading the declared tables of all layers from any storage backend."""

    @abstractmethod
    def __getitem__(self, table: str) -> DataFrame: ...

    def checked(self, table: str) -> DataFrame:
        """Validate the table against its declared schema and return it."""
        check_schema(self[table], table)
        return self[table]

    def layer(self, layer: str) -> dict[str, DataFrame]:
        """Return all declared tables of the ``raw``, ``oltp`` or ``external`` layer."""
        return {table: self[table] for table in LAYERS[layer]}


class SourceFolder(Source):
    """A folder that holds each declared table as ``<table>.parquet``, a file or a directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __contains__(self, table: str) -> bool:
        return SharedFolder(self.spark, self.location(table)).exists()

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(ddl(SCHEMAS[table])).parquet(self.location(table))

    def checked(self, table: str) -> DataFrame:
        """Validate the Parquet file schema against the declared schema and return the table."""
        check_schema(self.spark.read.parquet(self.location(table)), table)
        return self[table]

    def location(self, table: str) -> str:
        """Return the path to the table's Parquet data."""
        return f"{self.path}/{table}.parquet"


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    """Return an empty DataFrame with the table's declared schema."""
    return conform(spark.range(0), table)


def publish(df: DataFrame, view_name: str) -> DataFrame:
    """Register ``df`` as a temporary view, evaluated on each read, and return ``df``."""
    df.createOrReplaceTempView(view_name)
    return df
