"""A set of Parquet tables with atomic multi-table commits.

Spark writes every change to a new directory. A commit is a small manifest file that lists each
table's directories, and readers use the latest commit. A failed job therefore leaves no partial
writes visible, and overwriting a table deletes no files that a reader still uses.
A store supports one writer at a time. Where renames are atomic, as on HDFS, a concurrent writer
fails on commit; on an object store, the scheduler must prevent concurrent writes.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapledger.runtime.files import SharedFolder
from lapledger.runtime.scratch import scratch_dir
from lapledger.runtime.session import run_concurrently
from lapledger.runtime.writing import write_parquet
from lapledger.sources.tables import TableProvider

_COMMITS = "_commits"
_VERSION_DIGITS = 10
# Directory names double as a partition column that identifies the commit that wrote each row.
_VERSION_COLUMN = "written_in"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Internal partition column, used only for physical layout and hidden from table readers.
PARTITION_COLUMN = "filed_under"


class TableMetadata(NamedTuple):
    """A table's schema, data directories and partition column, as recorded in a commit."""

    schema: dict
    folders: list[str]
    partition_by: str | None

    @property
    def fragments(self) -> int:
        """The number of separate writes that make up the table."""
        return len({folder.partition("/")[0] for folder in self.folders})

    def split(self, values: Iterable) -> tuple[TableMetadata, TableMetadata]:
        """Split the metadata into the partitions matching ``values`` and the remaining ones."""
        partition_names = {
            f"{self.partition_by}={_NULL_PARTITION if v is None else v}" for v in values
        }
        matching = [
            folder
            for folder in self.folders
            if folder.partition("/")[2] in partition_names
        ]
        remaining = [
            folder
            for folder in self.folders
            if folder.partition("/")[2] not in partition_names
        ]
        return self._replace(folders=matching), self._replace(folders=remaining)


def _version_dir_prefix(version: int) -> str:
    return f"{_VERSION_COLUMN}=v{version:0{_VERSION_DIGITS}}-"


def open_store(spark: SparkSession, root: str | None = None) -> Store:
    """Open the store at ``root``, or a new one in a scratch directory if no root is given."""
    return Store(spark, root or scratch_dir(spark, "store"))


class Store:
    """Versioned tables under one root directory. ``on_commit`` is called after each commit."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        on_commit: Callable[[], None] = lambda: None,
    ):
        self.spark = spark
        self.on_commit = on_commit
        self.files = SharedFolder(spark, str(root))
        self.root = self.files.path

    def __getitem__(self, table: str) -> DataFrame:
        return self.snapshot()[table]

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Tables read from one snapshot are mutually consistent."""
        commit_files = [
            name for name in self.files.names(_COMMITS) if name.endswith(".json")
        ]
        if not commit_files:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(self.files.read_text(f"{_COMMITS}/{commit_files[-1]}"))
        tables = {
            name: TableMetadata(**metadata)
            for name, metadata in manifest["tables"].items()
        }
        return Snapshot(self, manifest["version"], tables, manifest["notes"])

    def begin(self, run_name: str | None = None) -> Transaction:
        """Begin a transaction for the next commit.

        A transaction with a ``run_name`` reuses the completed table writes of an interrupted
        transaction with the same name, so only reuse a name for runs over the same input.
        """
        return Transaction(self.snapshot(), run_name)

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite one table in its own commit and return the written table."""
        return self.copy_from({table: rows}, [table])[table]

    def copy_from(
        self,
        source: TableProvider,
        tables: Iterable[str],
        partition_by: Mapping[str, str] | None = None,
    ) -> Snapshot:
        """Copy ``tables`` from ``source`` in one commit, overwriting any existing versions."""
        txn = self.begin()
        partition_columns = partition_by or {}
        run_concurrently(
            self.spark,
            lambda t: txn.replace(t, source[t], partition_columns.get(t)),
            tables,
        )
        return txn.commit()

    def compact(self, tables: Iterable[str]) -> Snapshot:
        """Compact tables fragmented by repeated appends. All their rows get the new version."""
        snapshot = self.snapshot()
        partition_columns = {
            table: snapshot.tables[table].partition_by for table in tables
        }
        table_dfs = {
            table: snapshot.as_filed(table).hint("rebalance")
            for table in partition_columns
        }
        return self.copy_from(table_dfs, table_dfs, partition_columns)

    def unused_folders(self) -> list[str]:
        """List directories left by overwrites and stale runs, for the owner's retention policy.

        The next commit's directories are excluded, since a running or resumable job may need them.
        """
        snapshot = self.snapshot()
        next_version_prefix = _version_dir_prefix(snapshot.version + 1)
        referenced = {
            f"{name}/{folder.partition('/')[0]}"
            for name, metadata in snapshot.tables.items()
            for folder in metadata.folders
        }
        existing = {
            f"{name}/{folder}"
            for name in self.files.names()
            for folder in self.files.names(name)
            if folder.startswith(f"{_VERSION_COLUMN}=") and folder < next_version_prefix
        }
        return [f"{self.root}/{folder}" for folder in sorted(existing - referenced)]


class Snapshot:
    """A consistent view of a store's tables as of one commit."""

    def __init__(self, store: Store, version: int, tables: Mapping, notes: Mapping):
        self.store = store
        self.version = version
        self.tables: dict[str, TableMetadata] = dict(tables)
        self.notes = dict(notes)

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def __getitem__(self, table: str) -> DataFrame:
        return self.as_filed(table).drop(PARTITION_COLUMN)

    def as_filed(self, table: str) -> DataFrame:
        """Read the table, including its internal ``PARTITION_COLUMN`` if it has one."""
        return self._read(table, self._stored(table))

    def partitions(self, table: str, values: Iterable) -> DataFrame:
        """Read the given partitions, keeping ``PARTITION_COLUMN``. Others are pruned before file listing."""
        return self._read(table, self._stored(table).split(values)[0])

    def with_version(self, table: str) -> DataFrame:
        """Read the table with a ``version`` column identifying the commit that wrote each row."""
        version_expr = f"CAST(substr({_VERSION_COLUMN}, 2, {_VERSION_DIGITS}) AS BIGINT) AS version"
        return self._read(table, self._stored(table), version_expr).drop(
            PARTITION_COLUMN
        )

    def with_new_flag(self, baseline: Snapshot, table: str) -> DataFrame:
        """Read the table with an ``is_new`` flag marking rows written after ``baseline``."""
        is_new = F.col("version") > baseline.version
        return self.with_version(table).withColumn("is_new", is_new).drop("version")

    def added_since(self, baseline: Snapshot, table: str) -> DataFrame:
        """Return the rows written after ``baseline``. Older directories are not scanned."""
        return self.with_new_flag(baseline, table).where("is_new").drop("is_new")

    def _stored(self, table: str) -> TableMetadata:
        if table not in self:
            raise KeyError(f"{self.store.root} holds no table {table}")
        return self.tables[table]

    def _read(
        self, table: str, metadata: TableMetadata, *extra_exprs: str
    ) -> DataFrame:
        base_path = f"{self.store.root}/{table}"
        schema = StructType.fromJson(metadata.schema)
        columns = [f"`{name}`" for name in schema.names]
        reader = self.store.spark.read.schema(schema.add(_VERSION_COLUMN, "string"))
        paths = [f"{base_path}/{folder}" for folder in metadata.folders]
        df = reader.option("basePath", base_path).parquet(*paths)
        return df.selectExpr(*columns, *extra_exprs)


class Transaction(Snapshot):
    """Pending changes, visible only to the writer until ``commit``. Each write returns the written rows."""

    def __init__(self, base: Snapshot, run_name: str | None):
        super().__init__(base.store, base.version + 1, base.tables, base.notes)
        if run_name and not run_name.replace("_", "").isalnum():
            raise ValueError("a run name may only hold letters, digits and underscores")
        self._run_name = run_name
        self._written: set[str] = set()

    def append(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append rows to a table, creating it with ``partition_by`` if it doesn't exist."""
        if table not in self:
            return self.replace(table, rows, partition_by)
        return self._extend(table, rows, self.tables[table].folders)

    def replace(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the whole table with ``rows``."""
        return self._write(
            table, rows, TableMetadata(rows.schema.jsonValue(), [], partition_by)
        )

    def replace_partitions(
        self, table: str, rows: DataFrame, values: Iterable[int]
    ) -> DataFrame:
        """Overwrite the given partitions with ``rows``, leaving other partitions' files untouched."""
        return self._extend(table, rows, self.tables[table].split(values)[1].folders)

    def take(self, table: str) -> DataFrame:
        """Drop a table in this transaction and return its rows."""
        return self._read(table, self.tables.pop(table))

    def take_partitions(self, table: str, values: Iterable) -> DataFrame:
        """Drop partitions in this transaction and return their rows, keeping ``PARTITION_COLUMN``."""
        dropped, self.tables[table] = self.tables[table].split(values)
        return self._read(table, dropped)

    def commit(self) -> Snapshot:
        """Atomically publish all changes to readers."""
        tables = {
            name: metadata._asdict() for name, metadata in sorted(self.tables.items())
        }
        manifest = json.dumps(
            {"version": self.version, "tables": tables, "notes": self.notes}
        )
        self.store.files.publish_text(
            f"{_COMMITS}/{self.version:0{_VERSION_DIGITS}}.json", manifest
        )
        self.store.on_commit()
        return Snapshot(self.store, self.version, self.tables, self.notes)

    def _extend(
        self, table: str, rows: DataFrame, retained_folders: list[str]
    ) -> DataFrame:
        metadata = self.tables[table]
        expected_schema = StructType.fromJson(metadata.schema).simpleString()
        if rows.schema.simpleString() != expected_schema:
            raise ValueError(
                f"{table} holds {expected_schema}, not {rows.schema.simpleString()}"
            )
        return self._write(table, rows, metadata._replace(folders=retained_folders))

    def _write(self, table: str, rows: DataFrame, metadata: TableMetadata) -> DataFrame:
        if table in self._written:
            raise ValueError(f"{table} was already written in this commit")
        self._written.add(table)
        prefix = f"{_version_dir_prefix(self.version)}{self._run_name or ''}-"
        folder = self._finished_folder(table, prefix)
        if folder is None:
            folder = prefix + uuid4().hex[:12]
            write_parquet(
                rows, f"{self.store.root}/{table}/{folder}", metadata.partition_by
            )
        new_folders = [folder]
        if metadata.partition_by:
            entries = self.store.files.names(f"{table}/{folder}")
            new_folders = [f"{folder}/{entry}" for entry in entries if "=" in entry]
        self.tables[table] = metadata._replace(folders=metadata.folders + new_folders)
        return self._read(table, metadata._replace(folders=new_folders)).drop(
            PARTITION_COLUMN
        )

    def _finished_folder(self, table: str, prefix: str) -> str | None:
        if not self._run_name:
            return None
        files = self.store.files
        attempts = (name for name in files.names(table) if name.startswith(prefix))
        return next(
            (name for name in attempts if files.exists(f"{table}/{name}/_SUCCESS")),
            None,
        )
