"""Exact cross-document substring deduplication using partitioned suffix arrays.

A *window* is the first ``min_bytes`` bytes of a suffix. Its *anchor* is the minimum hash among its
substrings of half that length, i.e. a minimizer (Roberts et al., 2004). Equal windows have equal
anchors, so each anchor's suffixes can be sorted independently. Adjacent windows usually share an
anchor too, and are shuffled together as one *segment* of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.llm.arrays import (
    PrefixHashes,
    codes,
    merge_spans,
    mix_bits,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    to_binary_array,
    sum_segments,
)
from lapledger.llm.blocks import (
    SPANS_TYPE,
    split_into_blocks,
    flatten_binary,
    to_list_array,
    map_batches,
    flatten_spans,
    to_span_lists,
    to_utf8_bytes,
    with_computed_columns,
)
from lapledger.llm.documents import to_keyed_rows, unpack_columns
from lapledger.llm.suffix_sort import sort_suffixes
from lapledger.operators.keyed import union_all
from lapledger.runtime.scratch import materialize, shuffle_cleanup
from lapledger.runtime.sizing import shard_count

MIN_BYTES = 50
HOT_ANCHOR_THRESHOLD = 10_000
NUM_PASSES = 2

_TEXT_BYTES_PER_BUCKET = 8 * 1024**2
_PACKED_BYTES = 4 * 1024**2
_COMBINED_BYTES = 1024**2
_SPAN_SCHEMA = "doc_id long, digest long, start int, end int"


def deduplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    hot_threshold: int = HOT_ANCHOR_THRESHOLD,
    num_passes: int = NUM_PASSES,
) -> DataFrame:
    """Remove substrings of ``text`` of at least ``min_bytes`` that also occur under a lower ``doc_id``.

    Adds ``removed_spans``, the maximal removed ranges as half-open UTF-8 byte offsets, and
    ``kept_bytes``, the remaining text, which is binary because a span may end mid-character.
    Matches are found in the original input and never cross document boundaries.

    1. Anchors unique to one document can't start a match, so their segments are not shuffled.
    2. The other segments are shuffled by anchor and their suffixes sorted by ``sort_suffixes``. In
       a run of suffixes with the same window, all but those of the lowest ``doc_id`` are duplicates.
       Anchors are processed in ``num_passes`` passes to reduce peak shuffle storage.
    3. An anchor in more than ``hot_threshold`` documents is a hot key, too large for one task. Its
       suffixes are sorted and deduplicated map-side, and the rest are shuffled by their full
       window. The threshold affects performance only, never the result.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and a row with a null id is neither modified nor matched against.
    """
    if min_bytes < 1 or num_passes < 1:
        raise ValueError("min_bytes and waves must be positive")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("digest"),
        to_utf8_bytes(),
    )
    texts = texts.where(F.col("doc_id").isNotNull() & (F.length("text") >= min_bytes))
    with shuffle_cleanup(docs.sparkSession):
        anchored_df = texts.join(
            _find_shared_anchors(texts, min_bytes, hot_threshold), "doc_id"
        )
        anchored_df = materialize(anchored_df, compression="zstd")
        spans_df = union_all(
            [
                _find_duplicate_spans(anchored_df, min_bytes, i, num_passes)
                for i in range(num_passes)
            ]
        )
    spans_by_doc = spans_df.groupBy("doc_id", "digest").agg(
        F.flatten(F.collect_list("spans")).alias("spans")
    )

    keyed_df = to_keyed_rows(docs).select("key.doc_id", "key.digest", "row")
    keyed_df = keyed_df.join(spans_by_doc, ["doc_id", "digest"], "left")
    input_col = F.struct(to_utf8_bytes("row.text").alias("text"), "spans")
    deduped_df = with_computed_columns(
        keyed_df, input_col, f"spans {SPANS_TYPE}, kept binary", lambda: _remove_spans
    )
    return unpack_columns(
        deduped_df, removed_spans=F.col("spans"), kept_bytes=F.col("kept")
    )


class _Segments(NamedTuple):
    """Ranges of windows starting at buffer offsets ``[first, stop)``, in the text of input ``row``."""

    row: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    route: np.ndarray

    def where(self, selector: np.ndarray) -> _Segments:
        return _Segments(*(column[selector] for column in self))

    def windows(self) -> _Segments:
        """Explode into one segment per window."""
        segment_ids = offsets_to_segment_ids(sizes_to_offsets(self.stop - self.first))
        first = concat_ranges(self.first, self.stop)
        return _Segments(
            self.row[segment_ids], first, first + 1, self.route[segment_ids]
        )

    def joined(self) -> _Segments:
        """Merge consecutive single-window segments of the same text."""
        run_offsets = find_run_offsets(
            self.row, self.first - np.arange(len(self.first))
        )
        return self.where(run_offsets[:-1])._replace(
            stop=self.stop[run_offsets[1:] - 1]
        )


def _segment_by_anchor(data: np.ndarray, offsets: np.ndarray, length: int) -> _Segments:
    """Group the windows of texts of at least ``length`` bytes into segments keyed by anchor."""
    covered_bytes = (length + 1) // 2
    min_hashes = mix_bits(PrefixHashes(data).windows(covered_bytes)).view(np.int64)
    covered_hashes = 1
    while step := min(covered_hashes, length - covered_bytes):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered_hashes = covered_hashes + step
        covered_bytes = covered_bytes + step
    row_stops = offsets[1:] - length + 1
    boundaries = np.sort(
        np.concatenate((find_run_offsets(min_hashes), offsets[:-1], row_stops))
    )
    first, stop = boundaries[:-1], boundaries[1:]
    row = np.searchsorted(offsets[:-1], first, "right") - 1
    is_valid = (first < stop) & (first < row_stops[row])
    return _Segments(
        row[is_valid], first[is_valid], stop[is_valid], min_hashes[first[is_valid]]
    )


def _find_shared_anchors(
    texts: DataFrame, length: int, hot_threshold: int
) -> DataFrame:
    """Return the shared ``anchors`` of each ``doc_id``, with the hot ones also listed in ``crowded``."""
    total_bytes = texts.select(F.sum(F.length("text"))).first()[0] or 0
    buckets = shard_count(texts.sparkSession, total_bytes, _TEXT_BYTES_PER_BUCKET)
    schema = "bucket long, anchors array<long>, doc_ids array<long>"
    pack = partial(_pack_anchors, length=length, buckets=buckets)
    packed_df = map_batches(texts.select("doc_id", "text"), schema, pack)
    shared_anchors = materialize(
        packed_df.groupBy("bucket").applyInArrow(
            _filter_repeated_anchors, "doc_id long, anchor long"
        )
    )
    hot_anchors = materialize(
        shared_anchors.groupBy("anchor").count().where(F.col("count") > hot_threshold)
    )
    hot_anchor_col = F.when(F.col("count").isNotNull(), F.col("anchor"))
    return (
        shared_anchors.join(hot_anchors, "anchor", "left")
        .groupBy("doc_id")
        .agg(
            F.collect_set("anchor").alias("anchors"),
            F.collect_set(hot_anchor_col).alias("crowded"),
        )
    )


def _pack_anchors(batches: Iterator[pa.RecordBatch], length: int, buckets: int):
    """Hash-partition anchors into buckets, packed as arrays since there is about one per dozen bytes.

    A block emits each anchor to its bucket once. For anchors repeated within the block, all
    (anchor, document) pairs also go to one bucket chosen per block, so hot anchors cause no skew.
    """
    for block in (
        block for batch in batches for block in split_into_blocks(batch, _PACKED_BYTES)
    ):
        segmented = [
            (chunk, _segment_by_anchor(*flatten_binary(chunk["text"]), length))
            for chunk in split_into_blocks(block)
        ]
        anchors = np.concatenate([segments.route for _, segments in segmented])
        doc_ids = np.concatenate(
            [chunk["doc_id"].to_numpy()[segments.row] for chunk, segments in segmented]
        )
        bucket_ids = anchors % buckets
        order = np.lexsort((anchors, bucket_ids))
        order = order[find_run_offsets(anchors[order], doc_ids[order])[:-1]]
        run_offsets = find_run_offsets(anchors[order])
        distinct_idx = order[run_offsets[:-1]]
        offsets = find_run_offsets(bucket_ids[distinct_idx])
        yield bucket_ids[distinct_idx[offsets[:-1]]], to_list_array(
            anchors[distinct_idx], offsets
        ), to_list_array(doc_ids[distinct_idx], offsets)
        repeated_idx = order[np.repeat(np.diff(run_offsets) > 1, np.diff(run_offsets))]
        yield [(anchors.sum() ^ doc_ids.sum()) % buckets], [anchors[repeated_idx]], [
            doc_ids[repeated_idx]
        ]


def _filter_repeated_anchors(bucket: pa.Table) -> pa.Table:
    anchors, doc_ids = (
        bucket[name].combine_chunks().flatten() for name in ("anchors", "doc_ids")
    )
    anchor_codes = codes(anchors)
    return pa.table({"doc_id": doc_ids, "anchor": anchors}).filter(
        np.bincount(anchor_codes)[anchor_codes] > 1
    )


def _find_duplicate_spans(
    anchored_df: DataFrame, length: int, pass_index: int, num_passes: int
) -> DataFrame:
    """Return each document's duplicate ``spans`` for the shared anchors assigned to one pass."""
    anchors = F.filter(
        "anchors", lambda anchor: F.pmod(anchor, F.lit(num_passes)) == pass_index
    )
    segments = map_batches(
        anchored_df.withColumn("anchors", anchors),
        f"{_SPAN_SCHEMA}, route long, bytes binary",
        partial(_route_segments, length=length),
    )
    segments = segments.repartition("route").sortWithinPartitions("route", "doc_id")
    duplicates = map_batches(
        segments, _SPAN_SCHEMA, partial(_find_duplicates_in_segments, length=length)
    )
    spans = F.collect_list(F.struct("start", "end")).alias("spans")
    return materialize(duplicates.groupBy("doc_id", "digest").agg(spans))


def _is_duplicate_window(
    data: np.ndarray, windows: _Segments, doc_ids: pa.Array, length: int
) -> np.ndarray:
    """Return a mask of the windows that share a suffix array run with a window of a lower ``doc_id``."""
    order, run_offsets = sort_suffixes(
        data, windows.first, codes(windows.route), length
    )
    ordered_ids = doc_ids.to_numpy()[windows.row[order]]
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ordered_ids > np.repeat(
        np.minimum.reduceat(ordered_ids, run_offsets[:-1]), np.diff(run_offsets)
    )
    return is_duplicate


def _segments_to_span_columns(
    batch: pa.RecordBatch, segments: _Segments, doc_offsets: np.ndarray, length: int
) -> list:
    """Convert segments to ``_SPAN_SCHEMA`` columns; ``doc_offsets`` is where each row's document would start."""
    doc_starts = doc_offsets[segments.row]
    key_columns = [batch[name].take(segments.row) for name in ("doc_id", "digest")]
    return [
        *key_columns,
        segments.first - doc_starts,
        segments.stop - doc_starts + length - 1,
    ]


def _route_segments(batches: Iterator[pa.RecordBatch], length: int):
    """Yield shared-anchor segments with their partition key and bytes. Null bytes mark a confirmed duplicate."""
    for block in (
        block
        for batch in batches
        for block in split_into_blocks(batch, _COMBINED_BYTES)
    ):
        data, offsets = flatten_binary(block["text"])
        segments = _segment_by_anchor(data, offsets, length)
        segments = segments.where(np.isin(segments.route, block["anchors"].flatten()))
        is_hot = np.isin(segments.route, block["crowded"].flatten())
        output_chunks = [segments.where(~is_hot)]
        if is_hot.any():
            windows = segments.where(is_hot).windows()
            is_duplicate = _is_duplicate_window(data, windows, block["doc_id"], length)
            duplicate_spans = _segments_to_span_columns(
                block, windows.where(is_duplicate).joined(), offsets, length
            )
            yield *duplicate_spans, duplicate_spans[0], pa.nulls(
                len(duplicate_spans[0])
            )
            remaining = windows.where(~is_duplicate)
            window_hashes = (
                PrefixHashes(data)
                .between(remaining.first, remaining.first + length)
                .view(np.int64)
            )
            remaining, chunk_size = (
                remaining._replace(route=window_hashes),
                _COMBINED_BYTES // length + 1,
            )
            output_chunks += [
                remaining.where(slice(i, i + chunk_size))
                for i in range(0, len(window_hashes), chunk_size)
            ]
        for chunk in output_chunks:
            ends = chunk.stop + length - 1
            segment_bytes = to_binary_array(
                data[concat_ranges(chunk.first, ends)],
                sizes_to_offsets(ends - chunk.first),
            )
            yield *_segments_to_span_columns(
                block, chunk, offsets, length
            ), chunk.route, segment_bytes


def _find_duplicates_in_segments(batches: Iterator[pa.RecordBatch], length: int):
    """Yield the duplicate spans in segments sorted by partition key (``route``) and document.

    A key may continue into the next block, so the first occurrence of each of its distinct segments
    is carried over. Memory is thus bounded by one block plus one key's distinct segments.
    """
    carryover: list[pa.RecordBatch] = []
    for block in (
        block
        for batch in batches
        for block in split_into_blocks(batch, _COMBINED_BYTES)
    ):
        yield block.filter(block["bytes"].is_null()).drop_columns(
            ["route", "bytes"]
        ).columns
        block = pa.concat_batches([*carryover, block.drop_null()])
        if not len(block):
            continue
        data, offsets = flatten_binary(block["bytes"])
        partition_keys = block["route"].to_numpy()
        segments = _Segments(
            np.arange(len(block)),
            offsets[:-1],
            offsets[1:] - length + 1,
            partition_keys,
        )
        windows = segments.windows()
        duplicates = windows.where(
            _is_duplicate_window(data, windows, block["doc_id"], length)
        ).joined()
        yield _segments_to_span_columns(
            block, duplicates, offsets[:-1] - block["start"].to_numpy(), length
        )
        last_key_rows = block.filter(partition_keys == partition_keys[-1])
        carryover = [
            last_key_rows.take(
                np.unique(codes(last_key_rows["bytes"]), return_index=True)[1]
            )
        ]


def _remove_spans(block: pa.StructArray):
    texts, spans = block.flatten()
    data, offsets = flatten_binary(texts)
    # Pad by one position between texts so that spans of adjacent documents don't merge.
    padded_offsets = offsets + np.arange(len(offsets))
    merged_spans = to_span_lists(
        *merge_spans(*flatten_spans(spans, padded_offsets)), padded_offsets
    )
    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(*flatten_spans(merged_spans, offsets))] = False
    return merged_spans, to_binary_array(
        data[keep_mask], sizes_to_offsets(sum_segments(keep_mask, offsets))
    )
