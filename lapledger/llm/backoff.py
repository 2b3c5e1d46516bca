"""Document scoring with a stupid-backoff n-gram model of a whole corpus.

The model follows Brants et al., "Large Language Models in Machine Translation" (2007). No single
task loads it: the counts are a hash-partitioned table to which the documents' n-grams are joined.

A corpus has several n-grams per word, so with one Spark row each, per-row overhead would dominate.
Documents are therefore batched into *blocks*, and each row of exploded n-grams packs into one
column all the distinct n-grams of a block that fall in one *shard* of the hash range.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from math import log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.llm.arrays import (
    TokenizedTexts,
    hash_ngrams,
    sizes_to_offsets,
    offsets_to_segment_ids,
    find_run_offsets,
    to_binary_array,
    sum_segments,
)
from lapledger.llm.blocks import (
    split_into_blocks,
    flatten_binary,
    to_list_array,
    map_batches,
    to_utf8_bytes,
)
from lapledger.runtime.scratch import materialize, shuffle_cleanup
from lapledger.runtime.sizing import shard_count

ORDER = 3
BACKOFF = 0.4
WAVES = 3
NGRAMS_PER_SHARD = 1_500_000
BLOCK_BYTES = 2 * 1024**2
BLOCKS_PER_GROUP = 500_000

_SCORES = "doc_id long, n_words long, log10_score double, n_matched array<long>"

# Parquet options for tables with few, large rows, since readers load a whole row group at a time.
_PACKED_ROWS = {
    "compression": "zstd",
    "parquet.block.size": str(8 * 1024**2),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
}


def compute_backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = ORDER,
    backoff: float = BACKOFF,
    waves: int = WAVES,
    block_bytes: int = BLOCK_BYTES,
    blocks_per_group: int = BLOCKS_PER_GROUP,
) -> DataFrame:
    """Score every word of every ``text`` using the n-gram counts of ``corpus``.

    Without a corpus, scoring is leave-one-out over ``docs``: a row's own counts are excluded, since
    otherwise every n-gram would match itself. Duplicate texts and duplicate rows still count.

    Words are split on ASCII whitespace, ASCII-lowercased and identified by 64-bit hashes. A word
    scores ``count(n-gram) / count(its first n - 1 words)`` for the longest known n-gram that ends
    in it, times ``backoff`` for each context word dropped. An out-of-vocabulary word scores
    ``1 / (corpus word count + 1)``.

    Returns for each row ``doc_id``, ``n_words``, ``log10_score`` (the sum), ``perplexity`` and
    ``n_matched``, whose element n counts the words matched by an n-gram (element 0 counts
    out-of-vocabulary words). A null or blank text scores 0 with a null perplexity. IDs are only
    passed through, and other columns are ignored.

    Shards are processed in ``waves`` passes to reduce peak shuffle storage. A skewed shard that is
    referenced by more than ``blocks_per_group`` blocks, such as that of a very common word, is
    salted for the join. Neither setting affects the results.
    """
    if min(order, waves, blocks_per_group) < 1:
        raise ValueError("order, waves and blocks_per_group must be positive")
    spark = docs.sparkSession
    leave_one_out = corpus is None
    doc_blocks = _build_word_blocks(docs, block_bytes)
    corpus_blocks = (
        doc_blocks
        if leave_one_out
        else _build_word_blocks(corpus.withColumn("doc_id", F.lit(0)), block_bytes)
    )
    total = corpus_blocks.n_words
    n_shards = waves * shard_count(
        spark, order * max(total, doc_blocks.n_words) // waves, NGRAMS_PER_SHARD
    )

    def lookup_wave_counts(wave: int) -> DataFrame:
        count_ngrams = partial(
            _count_block_ngrams, order=order, shards=range(wave, n_shards, waves)
        )
        ngrams = count_ngrams(doc_blocks.table)
        join_keys = ["shard"]
        # When docs is the corpus, every n-gram occurs at least once, so only store higher counts.
        default_count = int(leave_one_out)
        counts = _aggregate_ngram_counts(
            ngrams if leave_one_out else count_ngrams(corpus_blocks.table),
            above=default_count,
        )
        if doc_blocks.n_blocks > blocks_per_group:
            ngrams, counts = _salt_skewed_shards(ngrams, counts, blocks_per_group)
            join_keys.append("salt")
        cogrouped = ngrams.groupBy(*join_keys).cogroup(counts.groupBy(*join_keys))
        joined_counts = cogrouped.applyInArrow(
            lambda left, right: _join_counts(left, right, default_count),
            "block long, shard long, counts binary",
        )
        return materialize(joined_counts, **_PACKED_ROWS)

    with shuffle_cleanup(spark):
        joined_counts = reduce(DataFrame.union, map(lookup_wave_counts, range(waves)))
    by_block = doc_blocks.table.groupBy("block").cogroup(joined_counts.groupBy("block"))
    scores = by_block.applyInArrow(
        lambda block, counts: _sum_scores(
            block, counts, order, backoff, total, leave_one_out
        ),
        _SCORES,
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )


class _WordBlocks(NamedTuple):
    table: DataFrame
    n_blocks: int
    n_words: int


def _build_word_blocks(docs: DataFrame, block_bytes: int) -> _WordBlocks:
    """Materialize documents as blocks of dictionary-encoded words, with block and word counts."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]):
        for block in (
            block
            for batch in batches
            for block in split_into_blocks(batch, block_bytes)
        ):
            chunks = [
                TokenizedTexts([text.lower() for text in chunk.to_pylist()])
                for chunk in split_into_blocks(block["text"])
            ]
            sizes = np.concatenate([np.diff(words.offsets) for words in chunks])
            encoded = pa.array(
                np.concatenate([words.hashes() for words in chunks])
            ).dictionary_encode()
            vocabulary = encoded.dictionary.to_numpy().tobytes()
            words = zstandard.compress(encoded.indices.to_numpy().tobytes(), 1)
            doc_ids = to_list_array(block["doc_id"], [0, len(block)])
            yield doc_ids, [sizes], [len(encoded)], [vocabulary], [words]

    schema = "doc_ids array<long>, sizes array<long>, n_words long, vocabulary binary, words binary"
    packed = map_batches(
        docs.select(F.col("doc_id").cast("long"), to_utf8_bytes()),
        schema,
        encode_blocks,
    )
    # Materialize the nondeterministic block IDs so that a retried task sees the same blocks.
    table = materialize(
        packed.withColumn("block", F.monotonically_increasing_id()), **_PACKED_ROWS
    )
    n_blocks, n_words = table.select(F.count("*"), F.sum("n_words")).first()
    return _WordBlocks(table, n_blocks, n_words or 0)


def _hash_block_ngrams(
    block: pa.RecordBatch | pa.Table, order: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Decode one row from ``_build_word_blocks`` and apply ``hash_ngrams`` to it."""
    vocabulary = np.frombuffer(block["vocabulary"][0].as_py(), np.uint64)
    word_ids = np.frombuffer(zstandard.decompress(block["words"][0].as_py()), np.int32)
    offsets = sizes_to_offsets(block["sizes"][0].values.to_numpy())
    return list(hash_ngrams(vocabulary[word_ids], offsets, order))


def _count_block_ngrams(word_blocks: DataFrame, order: int, shards: range) -> DataFrame:
    """Return the sorted distinct ``ngrams`` and their ``counts`` for each block and shard.

    This pre-aggregation sends even the most frequent word to its shard only once per block.
    """

    def get_shard_ids(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * np.uint64(shards.stop) >> 32).astype(np.uint32)

    def explode_ngrams(batches: Iterator[pa.RecordBatch]):
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            hashes = np.concatenate(
                [hashes for hashes, _ in _hash_block_ngrams(block, order)]
            )
            hashes = hashes[get_shard_ids(hashes) % shards.step == shards.start]
            ngrams, counts = np.unique(hashes, return_counts=True)
            offsets = find_run_offsets(get_shard_ids(ngrams))
            yield (
                pa.repeat(block["block"][0], len(offsets) - 1),
                get_shard_ids(ngrams[offsets[:-1]]),
                to_binary_array(ngrams, offsets * 8),
                to_binary_array(counts.astype(np.int32), offsets * 4),
            )

    return map_batches(
        word_blocks,
        "block long, shard long, ngrams binary, counts binary",
        explode_ngrams,
    )


def _aggregate_ngram_counts(ngrams: DataFrame, above: int) -> DataFrame:
    """Return the ``shard``, ``ngram`` and ``count`` of each n-gram whose count exceeds ``above``.

    Shards are aggregated incrementally, so task memory scales with distinct n-grams, not input rows.
    """

    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts: list[pa.Table] = []
        for batch in batches:
            counts = _unpack_binary(batch["counts"], np.int32).astype(np.int64)
            partial_counts.append(
                pa.table(
                    {
                        "ngram": _unpack_binary(batch["ngrams"], np.int64),
                        "count": counts,
                    }
                )
            )
            if sum(map(len, partial_counts)) > 2 * len(partial_counts[0]):
                partial_counts = [_merge_partial_counts(partial_counts)]
        totals = _merge_partial_counts(partial_counts)
        totals = totals.filter(totals["count"].to_numpy() > above)
        yield from totals.add_column(
            0, "shard", pa.repeat(batch["shard"][0], len(totals))
        ).to_batches()

    return ngrams.groupBy("shard").applyInArrow(
        aggregate_shard, "shard long, ngram long, count long"
    )


def _merge_partial_counts(partial_counts: list[pa.Table]) -> pa.Table:
    summed = (
        pa.concat_tables(partial_counts)
        .group_by("ngram", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return pa.table({"ngram": summed["ngram"], "count": summed["count_sum"]})


def _salt_skewed_shards(
    ngrams: DataFrame, counts: DataFrame, blocks_per_group: int
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` that splits a skewed shard's blocks, and replicate its counts for each salt."""
    salt_counts = materialize(
        ngrams.groupBy("shard").agg(
            F.ceil(F.count("*") / blocks_per_group).alias("salts")
        )
    )
    block_salt = F.pmod(F.xxhash64("block"), F.col("salts"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    # Materializing runs the join as a separate query, in which Spark can split a skewed shard.
    salted_ngrams = materialize(
        ngrams.join(salt_counts, "shard").withColumn("salt", block_salt), **_PACKED_ROWS
    )
    return salted_ngrams, counts.join(salt_counts, "shard").withColumn(
        "salt", all_salts
    )


def _join_counts(ngrams: pa.Table, counts: pa.Table, missing: int) -> pa.Table:
    """Left-join one shard's exploded n-grams to its count table, preserving their order."""
    data, offsets = flatten_binary(ngrams["ngrams"].combine_chunks())
    row_indices = pc.index_in(data.view(np.int64), counts["ngram"].combine_chunks())
    joined_counts = counts["count"].take(row_indices).fill_null(missing).to_numpy()
    compressor = zstandard.ZstdCompressor(level=1)
    compressed = [
        compressor.compress(row)
        for row in to_binary_array(joined_counts, offsets).to_pylist()
    ]
    return ngrams.select(["block", "shard"]).append_column(
        "counts", pa.array(compressed, pa.binary())
    )


def _unpack_binary(column: pa.Array, dtype: type) -> np.ndarray:
    return flatten_binary(column)[0].view(dtype)


def _stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort``. Presorting with indices packed in the low bits is much faster."""
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    sort_keys = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    presorted_indices = (np.sort(sort_keys) & index_mask).view(np.int64)
    return presorted_indices[np.argsort(hashes[presorted_indices], kind="stable")]


def _lookup_ngram_counts(
    ngrams: list[tuple[np.ndarray, np.ndarray]],
    joined_counts: pa.Table,
    leave_one_out: bool,
) -> list[np.ndarray]:
    """Return a block's n-gram counts for each n; ``leave_one_out`` excludes each document's own."""
    # Shards are hash ranges, so sorting by shard aligns the counts with the sorted distinct n-grams.
    decompressor = zstandard.ZstdDecompressor()
    compressed = joined_counts.sort_by("shard")["counts"].to_pylist()
    corpus_counts = np.frombuffer(
        b"".join(map(decompressor.decompress, compressed)), np.int64
    )
    hashes = np.concatenate([hashes for hashes, _ in ngrams])
    sort_indices = _stable_argsort(hashes)
    hashes = hashes[sort_indices]
    aligned_counts = np.repeat(corpus_counts, np.diff(find_run_offsets(hashes)))
    if leave_one_out:
        doc_indices = np.concatenate(
            [offsets_to_segment_ids(offsets) for _, offsets in ngrams]
        )
        in_doc_counts = np.diff(find_run_offsets(hashes, doc_indices[sort_indices]))
        aligned_counts -= np.repeat(in_doc_counts, in_doc_counts)
    counts = np.empty_like(aligned_counts)
    counts[sort_indices] = aligned_counts
    return np.split(
        counts, sizes_to_offsets([len(hashes) for hashes, _ in ngrams])[1:-1]
    )


def _sum_scores(
    block: pa.Table,
    joined_counts: pa.Table,
    order: int,
    backoff: float,
    total: int,
    leave_one_out: bool,
) -> pa.Table:
    """Score each word of a block from its joined n-gram counts, and sum the scores per document."""
    ngrams = _hash_block_ngrams(block, order)
    offsets = ngrams[0][1]
    sizes = np.diff(offsets)
    doc_indices = offsets_to_segment_ids(offsets)
    max_order = np.minimum(
        np.arange(len(doc_indices)) - offsets[doc_indices] + 1, order
    )
    context_count = total - sizes[doc_indices] * leave_one_out
    matched_order = np.zeros(len(doc_indices), np.int64)
    ratio = 1 / (context_count + 1)
    for n, counts in enumerate(
        _lookup_ngram_counts(ngrams, joined_counts, leave_one_out), 1
    ):
        ngram_count = np.zeros(len(doc_indices), np.int64)
        ngram_count[max_order >= n] = counts
        matches = np.flatnonzero((ngram_count > 0) & (context_count > 0))
        matched_order[matches], ratio[matches] = (
            n,
            ngram_count[matches] / context_count[matches],
        )
        context_count = np.roll(ngram_count, 1)

    scores = np.log10(ratio) + (max_order - np.maximum(matched_order, 1)) * log10(
        backoff
    )
    match_counts = np.bincount(
        doc_indices * (order + 1) + matched_order, minlength=len(sizes) * (order + 1)
    )
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_words": sizes,
            "log10_score": sum_segments(scores, offsets),
            "n_matched": to_list_array(
                match_counts, np.arange(len(sizes) + 1) * (order + 1)
            ),
        }
    )
