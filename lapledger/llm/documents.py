"""Helpers for reading documents, building their keys and passing columns through an operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.runtime.sizing import source_bytes

# Spark's minimum input split size.
_SPLIT_BYTES = 4 * 1024**2


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from a folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``documents``, repartitioning across all cores if it is too small for Spark to split."""
    docs = read_table(spark, folder, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism)
        if source_bytes(docs) < parallelism * _SPLIT_BYTES
        else docs
    )


def document_key() -> Column:
    """Build the key that identifies and sorts documents: the ID (nulls last), then a text hash.

    The key is never null. Rows with the same ID but different text get different keys, and rows
    that match on both count as one document.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnumbered"),
        F.col("doc_id"),
        F.xxhash64("text").alias("digest"),
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each row's ``key``, nesting its columns in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key().alias("key"), F.struct("*").alias("row"))


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a join side that grows with the corpus is never broadcast.

    Spark relies on the on-disk size, which for keys and short lists is a tenth of that in memory.
    """
    return df.hint("merge")


def pack_columns(docs: DataFrame, *top_level_cols: str) -> DataFrame:
    """Select ``text`` and ``top_level_cols``, nesting the rest in ``row`` for ``unpack_columns``."""
    row = F.struct("*").withField("text", F.lit(None).cast("string"))
    return docs.select("text", *top_level_cols, row.alias("row"))


def unpack_columns(rows: DataFrame, **new_cols: Column) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, adding or replacing the given ones."""
    row = F.col("row")
    for name, value in new_cols.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")
