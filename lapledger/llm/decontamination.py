"""Detection and removal of benchmark contamination in training documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.llm.arrays import (
    PrefixHashes,
    TokenizedTexts,
    merge_spans,
    concat_ranges,
    sum_segments,
)
from lapledger.llm.blocks import (
    SPANS_TYPE,
    split_into_blocks,
    map_batches,
    flatten_spans,
    to_span_lists,
    to_utf8_bytes,
    with_computed_columns,
)
from lapledger.llm.documents import pack_columns, unpack_columns
from lapledger.runtime.scratch import materialize

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 64 * 1024**2

# Word characters are ASCII letters, ASCII digits and all non-ASCII characters.
_WORD_KINDS = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_NORMALIZED = bytes(byte if _WORD_KINDS[byte] else 0x20 for byte in range(256)).lower()

_FILTER_BITS = 22
_INDEX_BYTES_PER_WINDOW = 32


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Scan each full ``text`` for word windows from ``benchmark`` (columns ``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or all of a shorter item; ASCII case
    and punctuation are ignored. The window hashes are broadcast, every document window is looked
    up, and each hit is verified word for word. Documents are never shuffled. The index size is
    estimated first: above ``max_broadcast_bytes``, the windows are hash-partitioned into shards of
    about that size and the documents are scanned once per shard, with the same result.

    Adds ``n_words``, ``n_hit`` (words covered by a match), ``hit_spans`` (the matches as merged,
    half-open UTF-8 byte offsets) and ``hit_items`` (the distinct item IDs, as sorted strings).
    A null text in either input has no words. An item with a null ID produces hits but isn't listed.
    Duplicate items have no effect, and duplicate documents are each scanned.
    """
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    window_bytes = (
        F.length("window")
        + F.octet_length(F.to_json("items"))
        + _INDEX_BYTES_PER_WINDOW
    )
    n_shards = (
        windows.select(F.sum(window_bytes)).first()[0] or 0
    ) // max_broadcast_bytes + 1
    empty_hits = {
        "hit_spans": F.array().cast(SPANS_TYPE),
        "hit_items": F.array().cast("array<string>"),
    }
    scanned = docs.withColumns(empty_hits)
    for shard in range(n_shards):
        shard_windows = windows.where(
            F.pmod(F.xxhash64("window"), F.lit(n_shards)) == shard
        )
        scanned = _match_windows(
            materialize(scanned) if shard else scanned, shard_windows.toArrow()
        )
    return scanned


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop rows flagged by ``with_contamination`` with the same options; other rows are unchanged."""
    scanned = with_contamination(pack_columns(docs), benchmark, **options)
    return unpack_columns(scanned.where(F.col("n_hit") == 0), text=F.col("text"))


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove the ``hit_spans`` found by ``with_contamination`` from ``text``, keeping all rows.

    The remaining text is not rescanned. A text without hits, including null, is unchanged.
    """
    text_bytes = F.col("text").cast("binary")
    starts = F.concat(F.array(F.lit(0)), F.col("hit_spans.end"))
    ends = F.concat(F.col("hit_spans.start"), F.array(F.length(text_bytes)))
    scanned = with_contamination(pack_columns(docs), benchmark, **options)

    def slice_text(start: Column, end: Column) -> Column:
        return F.substring(text_bytes, start + 1, end - start).cast("string")

    cleaned_text = F.array_join(F.zip_with(starts, ends, slice_text), "")
    return unpack_columns(
        scanned, text=F.when(F.col("n_hit") > 0, cleaned_text).otherwise(F.col("text"))
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct normalized ``window`` with the ``items`` that contain it."""

    def explode_windows(batches: Iterator[pa.RecordBatch]):
        for block in (block for batch in batches for block in split_into_blocks(batch)):
            item_ids, windows = [], []
            for item_id, text in zip(
                block["item_id"].to_pylist(), block["text"].to_pylist()
            ):
                words = text.translate(_NORMALIZED).split()
                for window in zip(
                    *(words[i:] for i in range(min(window_words, len(words))))
                ):
                    item_ids.append(item_id)
                    windows.append(b" ".join(window))
            yield item_ids, windows

    items = benchmark.select(F.col("item_id").cast("string"), to_utf8_bytes())
    windows = map_batches(items, "item string, window binary", explode_windows)
    return windows.groupBy("window").agg(F.collect_set("item").alias("items"))


def _build_window_index(windows: pa.Table) -> tuple[np.ndarray, list[int], pa.Table]:
    """Return the sorted window hashes, the distinct window lengths and the windows in hash order."""
    hashes, lengths = [np.zeros(0, np.uint64)], set()
    for block in split_into_blocks(windows["window"].combine_chunks()):
        words = TokenizedTexts(block.to_pylist(), _WORD_KINDS)
        hashes.append(
            PrefixHashes(words.hashes()).between(words.offsets[:-1], words.offsets[1:])
        )
        lengths.update(np.diff(words.offsets).tolist())
    hashes = np.concatenate(hashes)
    sort_indices = np.argsort(hashes)
    return hashes[sort_indices], sorted(lengths), windows.take(sort_indices)


def _match_windows(docs: DataFrame, windows: pa.Table) -> DataFrame:
    """Merge the matches of ``windows`` into the existing ``hit_spans`` and ``hit_items``."""
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        _build_window_index(windows)
    )

    def create_scanner():
        hashes, lengths, windows = broadcast_index.value
        window_texts, window_items = (
            windows[name].combine_chunks() for name in ("window", "items")
        )
        prefilter = np.zeros(2**_FILTER_BITS, bool)
        prefilter[hashes >> 64 - _FILTER_BITS] = True

        def find_hits(words: TokenizedTexts) -> Iterator[tuple[int, int, int, int]]:
            """Yield the text index, start byte, end byte and window index of each verified hit."""
            prefix_hashes = PrefixHashes(words.hashes())
            for length in lengths:
                probes = prefix_hashes.windows(length)
                first_word = np.flatnonzero(prefilter[probes >> 64 - _FILTER_BITS])
                low, high = (
                    np.searchsorted(hashes, probes[first_word], side)
                    for side in ("left", "right")
                )
                first_word = np.repeat(first_word, high - low)
                text_idx = np.searchsorted(words.offsets, first_word, "right") - 1
                candidates = (
                    text_idx,
                    words.starts[first_word],
                    words.ends[first_word + length - 1],
                    concat_ranges(low, high),
                )
                in_bounds = first_word + length <= words.offsets[text_idx + 1]
                for text_idx, start, end, window_idx in np.column_stack(candidates)[
                    in_bounds
                ].tolist():
                    if (
                        b" ".join(words.data[start:end].split())
                        == window_texts[window_idx].as_py()
                    ):
                        yield text_idx, start, end, window_idx

        def scan_block(block: pa.StructArray):
            texts, previous_spans, previous_items = block.flatten()
            words = TokenizedTexts(
                [text.translate(_NORMALIZED) for text in texts.to_pylist()], _WORD_KINDS
            )
            hits = np.array(list(find_hits(words)), np.int64).reshape(-1, 4)
            hit_items = [set(previous) for previous in previous_items.to_pylist()]
            for text_idx, window_idx in set(
                zip(hits[:, 0].tolist(), hits[:, 3].tolist())
            ):
                hit_items[text_idx].update(window_items[window_idx].as_py())
            previous = flatten_spans(previous_spans, words.byte_offsets)
            spans = merge_spans(*np.hstack((hits[:, 1:3].T, previous)))
            is_hit = np.zeros(len(words.starts), bool)
            is_hit[concat_ranges(*np.searchsorted(words.starts, spans))] = True
            return (
                np.diff(words.offsets),
                sum_segments(is_hit, words.offsets),
                to_span_lists(*spans, words.byte_offsets),
                [sorted(item_ids) for item_ids in hit_items],
            )

        return scan_block

    schema = (
        f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, hit_items array<string>"
    )
    return with_computed_columns(
        docs,
        F.struct(to_utf8_bytes(), "hit_spans", "hit_items"),
        schema,
        create_scanner,
    )
