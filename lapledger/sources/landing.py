"""Read and write result files in the landing zone: any mix of Parquet, ORC, JSON Lines and CSV.

Each file is read separately to handle schema drift and isolate corrupt files. Partition
directories such as ``season_year=2026``, ``round_number=3`` or ``session_type_code=R`` supply
that column to the files below them, and ``rounds=1-24`` declares their range of rounds.
Extracts use partition pruning to skip files that cannot match.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapledger.domain import SESSION_KEY
from lapledger.operators.parcels import repartition_in_parcels
from lapledger.runtime.files import SharedFolder
from lapledger.runtime.scratch import materialize
from lapledger.runtime.session import session_settings, pickle_module_by_value
from lapledger.runtime.sizing import bounded_tasks
from lapledger.sources.exports import CSV_NULL, read_export
from lapledger.sources.schemas import RAW_RESULTS, ddl

pickle_module_by_value(__name__)

# The raw columns that an extract adds from the schedule.
SESSION_METADATA_COLUMNS = ("event_name", "session_start")

# Writer options that preserve nulls, empty strings, leading/trailing whitespace and line breaks.
FORMAT_OPTIONS: Mapping[str, Mapping[str, str]] = {
    "parquet": {},
    "orc": {},
    "json": {"ignoreNullFields": "false"},
    "csv": {
        "header": "true",
        "escape": '"',
        "nullValue": CSV_NULL,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_EXPORTED_COLUMNS = [
    column
    for column in RAW_RESULTS
    if column not in ("ingest_seq", *SESSION_KEY, *SESSION_METADATA_COLUMNS)
]
_READ_METADATA_SCHEMA = {
    "file": "string",
    "line": "bigint",
    "problem": "string",
    "detail": "string",
}

# By default, Spark launches one listing task per directory and one read task per few small files.
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": 16 * 1024}


class Deliveries(NamedTuple):
    """The rows read from a landing directory and the problems found while parsing them.

    Attributes:
        rows: the raw columns, with each row's source ``file`` and ``line`` number.
        problems: per ``file`` and session, how many ``times`` a ``problem`` occurred, with its
            ``detail``. Problem types are ``unreadable_file``, ``empty_file``, ``unreadable_line``,
            ``unreadable_cell``, ``extra_column`` and ``absent_column``.
    """

    rows: DataFrame
    problems: DataFrame


def land_results(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    rounds_per_file: int = 1,
    order: Sequence[str] = (),
    gzip_text: bool = False,
) -> None:
    """Append result rows to a landing directory, as one file per season and range of rounds.

    Each file is sorted by the ``order`` columns, which are dropped before writing.
    ``gzip_text`` compresses CSV and JSON files; the other formats are always compressed.
    """
    first_round = F.col("round_number") - F.pmod("round_number", F.lit(rounds_per_file))
    last_round = F.try_add(first_round, F.lit(rounds_per_file - 1))
    partition_cols = ["season_year", "rounds"]
    df = df.withColumn("rounds", F.concat(first_round, F.lit("-"), last_round))
    df = repartition_in_parcels(df, partition_cols)
    writer = df.sortWithinPartitions(*partition_cols, *order).drop(*order).write
    writer = writer.options(
        timestampNTZFormat=_TIMESTAMP_FORMAT, **FORMAT_OPTIONS[file_format]
    )
    if gzip_text and file_format in ("csv", "json"):
        writer = writer.options(**_FAST_GZIP)
    writer.save(path, file_format, mode="append", partitionBy=partition_cols)


def read_landed(
    spark: SparkSession,
    path: str,
    seasons: Sequence[int] | None = None,
    round_number: int | None = None,
) -> Deliveries:
    """Read the files in a landing directory, optionally pruning partitions by season and round.

    Parsing is permissive: every readable row is kept, extra columns are ignored, and missing
    columns and values that fail to cast become null. Each case is reported in ``problems``. A task
    processes one file at a time, and a missing directory is treated as empty.
    """
    paths = [path] if SharedFolder(spark, path).exists() else []
    with session_settings(
        spark, {_LISTING_PARALLELISM_SETTING: 2 * spark.sparkContext.defaultParallelism}
    ):
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(paths)
        )
    files = files.where(
        _path_may_match(F.col("_metadata.file_path"), seasons, round_number)
    )
    schema = StructType.fromDDL(
        ddl(_READ_METADATA_SCHEMA | dict.fromkeys(RAW_RESULTS, "string"))
    )
    arrow_schema = to_arrow_schema(schema)
    raw_df = files.select("path", "content").mapInArrow(
        lambda batches: _read(batches, arrow_schema), schema
    )
    raw_df = raw_df.withColumns(
        {c: F.coalesce(c, _folder(F.col("file"), c)) for c in SESSION_KEY}
    )

    cast_exprs = {column: _try_cast_sql(column) for column in RAW_RESULTS}
    failed_casts = ", ".join(
        f"if(trim({column}) != '' AND {expr} IS NULL, '{column}', NULL)"
        for column, expr in cast_exprs.items()
        if expr != column
    )
    projections = (f"{expr} AS {column}" for column, expr in cast_exprs.items())
    with bounded_tasks(files), session_settings(spark, _SMALL_FILE_SETTINGS):
        typed_df = materialize(
            raw_df.selectExpr(
                *_READ_METADATA_SCHEMA,
                *projections,
                f"concat_ws(',', {failed_casts}) AS bad",
            )
        )
    location_cols = ["file", *SESSION_KEY]
    cast_errors = typed_df.where(F.col("bad") != "").select(
        *location_cols, F.lit("unreadable_cell"), F.explode(F.split("bad", ","))
    )
    problems = typed_df.where(F.col("problem").isNotNull()).select(
        *location_cols, "problem", "detail"
    )
    return Deliveries(
        typed_df.where(F.col("problem").isNull()).select(*RAW_RESULTS, "file", "line"),
        problems.union(cast_errors)
        .groupBy(*problems.columns)
        .agg(F.count("*").alias("times")),
    )


def _folder(path: Column, partition_col: str) -> Column:
    return F.nullif(F.regexp_extract(path, f"/{partition_col}=([^/]*)/", 1), F.lit(""))


def _path_may_match(
    path: Column, seasons: Sequence[int] | None, round_number: int | None
) -> Column:
    predicate = F.lit(True)
    if seasons is not None:
        predicate &= _folder(path, "season_year").try_cast("bigint").isin(*seasons)
    if round_number is not None:
        bounds = (
            F.regexp_extract(path, r"/rounds=(-?\d+)-(-?\d+)/", group)
            for group in (1, 2)
        )
        predicate &= F.lit(round_number).between(
            *(bound.try_cast("bigint") for bound in bounds)
        )
        predicate &= _folder(path, "round_number").try_cast("bigint") == round_number
    return F.coalesce(predicate, F.lit(True))


def _try_cast_sql(column: str) -> str:
    data_type = RAW_RESULTS[column]
    if data_type == "bigint":
        # Exports write an integer column as floats if it contains any nulls.
        decimal_cast = f"try_cast(try_cast({column} AS decimal(38,9)) AS bigint)"
        return f"coalesce(try_cast({column} AS bigint), {decimal_cast})"
    return column if data_type == "string" else f"try_cast({column} AS {data_type})"


def _read(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield each file's rows as strings, followed by one row per problem in that file."""
    for path, content in (file for batch in batches for file in zip(*batch.columns)):
        try:
            rows, problems = read_export(path.as_py(), content.as_py())
        except (pa.ArrowException, ValueError, OSError) as error:
            rows, problems = pa.table({}), [("unreadable_file", repr(error))]
        else:
            missing = [
                ("absent_column", name)
                for name in _EXPORTED_COLUMNS
                if name not in rows.column_names
            ]
            problems += missing if len(rows) else [("empty_file", "")]
        rows = rows.append_column("line", pa.array(np.arange(len(rows)) + 1))
        problem_rows = pa.Table.from_pylist(
            [{"problem": kind, "detail": detail} for kind, detail in problems]
        )
        for table in filter(len, (rows, problem_rows)):
            table = table.append_column("file", pa.repeat(path, len(table)))
            conformed = pa.concat_tables(
                [schema.empty_table(), table], promote_options="default"
            )
            yield from conformed.to_batches(max_chunksize=10_000)
