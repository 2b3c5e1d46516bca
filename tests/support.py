"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapledger.sources.schemas import SCHEMAS, ddl


def create_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Create an Arrow table with the declared schema of ``table``. Omitted columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(ddl(SCHEMAS[table])))
    )


def create_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the declared schema of ``table``. Omitted columns are null."""
    return spark.createDataFrame(create_arrow_table(table, rows), ddl(SCHEMAS[table]))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every source table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            create_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def feed_row(ingest_seq: int, **changes) -> dict:
    """Build a synthetic raw row that is valid against ``LOOKUPS``, with optional overrides."""
    defaults = {
        "season_year": 2026,
        "round_number": 1,
        "session_type_code": "R",
        "event_name": "Harbour Prize",
        "first_name": "Ana",
        "last_name": "Velo",
        "country_code": "GAL",
        "team_name": "Comet",
        "result_position": 1.0,
        "status_text": "Finished",
        "points": 25.0,
    }
    return {"ingest_seq": ingest_seq, **defaults, **changes}


LOOKUPS = [
    dict(zip(SCHEMAS["feed_lookups"], row))
    for row in [
        ("country", "GAL", "Galbrenia", None, "GB"),
        ("country", "MOR", "Moruk", None, "QI"),
        ("country", "MRK", "Greater Moruk", None, "QI"),
        ("country", "UNU", "Unused Isles", None, "XU"),
        ("country", "nan", "Nowhere", None, "XN"),
        ("event", "Harbour Prize", "Harbour Course", "Old Port", "QI"),
        ("event", "Night Prize", "Harbour Course", "New Port", "GB"),
        ("event", "Désert Cup", "Dune Ring", None, "XD"),
        ("event", "Unraced Trophy", "Ghost Park", "Nevermore", "XG"),
    ]
]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def to_row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, selecting only ``columns`` if given."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order, within float tolerance."""
    _assert_close([tuple(row) for row in df.collect()], expected)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as a DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    _assert_close(
        *(list(zip(*table.to_pydict().values())) for table in (actual, expected))
    )


def _assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    def sort_key(row: tuple) -> list:
        return [(value is None, value) for value in row]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-7)
        return left == right

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
