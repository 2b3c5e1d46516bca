"""Helpers for running vectorized code over DataFrames in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapledger.llm.arrays import sizes_to_offsets

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

# A block's working set is tens of times its size and should roughly fit in the CPU cache.
BLOCK_BYTES = 256 * 1024

SPANS_TYPE = "array<struct<start: int, end: int>>"


def split_into_blocks(rows: Rows, max_bytes: int = BLOCK_BYTES) -> Iterator[Rows]:
    """Split rows into blocks of at most ``max_bytes``. An oversized row gets its own block."""
    if len(rows) > 1 and rows.nbytes > max_bytes:
        yield from split_into_blocks(rows.slice(0, len(rows) // 2), max_bytes)
        yield from split_into_blocks(rows.slice(len(rows) // 2), max_bytes)
    elif len(rows):
        yield rows


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias(column)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    compute_factory: Callable[[], Callable[[pa.Array], Sequence]],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, replacing any of the same name.

    ``compute_factory`` is called once per task. The function it returns maps a block of
    ``input_col`` to one array or list per column. Only ``input_col`` is serialized to Python.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    @F.arrow_udf(output_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = None
        for batch in batches:
            compute = compute or compute_factory()
            for block in split_into_blocks(batch, block_bytes):
                yield _to_record_batch(compute(block), arrow_schema).to_struct_array()

    # The inline generator prevents predicate pushdown from duplicating the UDF call.
    output_names = {name.lower() for name in output_schema.names}
    passthrough_cols = [
        quoted_col(name) for name in df.columns if name.lower() not in output_names
    ]
    return df.select(*passthrough_cols, F.inline(F.array(compute_columns(input_col))))


def map_batches(
    df: DataFrame,
    schema: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields one array or list per column of ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (_to_record_batch(out, arrow_schema) for out in func(batches)),
        schema,
    )


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def flatten_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary column and its row offsets."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def get_list_offsets(column: pa.ListArray) -> np.ndarray:
    """Return the offsets into ``column.flatten()``, treating null lists as empty."""
    return sizes_to_offsets(column.value_lengths().fill_null(0).to_numpy())


def flatten_spans(
    column: pa.ListArray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a ``SPANS_TYPE`` column to start and end positions in the concatenated texts."""
    shift = np.repeat(text_offsets[:-1], np.diff(get_list_offsets(column)))
    starts, ends = column.flatten().flatten()
    return starts.to_numpy() + shift, ends.to_numpy() + shift


def to_span_lists(
    starts: np.ndarray, ends: np.ndarray, text_offsets: np.ndarray
) -> pa.ListArray:
    """Group sorted spans into one list per text; the inverse of ``flatten_spans``."""
    offsets = np.searchsorted(starts, text_offsets)
    shift = np.repeat(text_offsets[:-1], np.diff(offsets))
    spans = pa.StructArray.from_arrays([starts - shift, ends - shift], ["start", "end"])
    return to_list_array(spans, offsets)
