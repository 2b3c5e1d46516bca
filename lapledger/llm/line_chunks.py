"""Corpus-wide deduplication of line chunks using only built-in DataFrame functions."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.llm.documents import disable_broadcast, to_keyed_rows, unpack_columns
from lapledger.runtime.scratch import materialize, shuffle_cleanup

WINDOW_LINES = 2
MIN_LINES = 2


def deduplicate_line_chunks(
    docs: DataFrame, window_lines: int = WINDOW_LINES, min_lines: int = MIN_LINES
) -> DataFrame:
    """Remove duplicate line chunks from ``text``, keeping the first occurrence in the corpus.

    Texts are chunked with ``split_line_chunks``. Chunk hashes identify candidate duplicates, and
    only those are compared byte for byte. Occurrences are ordered by ``doc_id``, nulls last, then
    by position in the text. The first is found with an aggregation, so a chunk shared by most
    documents is reduced to one row per task before the shuffle.

    All rows and columns are preserved. Adds ``n_lines`` (the original count) and
    ``n_lines_removed``, replacing any input columns with those names. Blank chunks and texts with
    fewer than ``min_lines`` lines are unchanged. Null text stays null with 0 lines, and a text with
    all lines removed becomes empty. Rows with the same id and text are treated as one document and
    get the same result. The cost per text is linear in its line count.
    """
    if window_lines < 1 or min_lines < 2:
        raise ValueError("window_lines must be at least 1 and min_lines at least 2")
    rows = to_keyed_rows(docs)
    text = F.col("row.text")
    chunks = split_line_chunks(text, window_lines, min_lines)
    with shuffle_cleanup(docs.sparkSession):
        duplicates = _find_duplicate_chunks(
            rows, chunks, _find_duplicate_candidates(rows, chunks, min_lines)
        )

    def drop_duplicate_chunks(all_chunks: Column) -> Column:
        positions = F.transform(all_chunks, lambda _, pos: pos)
        return _elements_at(all_chunks, F.array_except(positions, "repeats"))

    is_unchanged = F.col("repeats").isNull()
    remaining_chunks = _evaluate_once(chunks, drop_duplicate_chunks)
    joined = rows.join(disable_broadcast(duplicates), "key", "left")
    n_lines = F.coalesce(F.array_size(F.split(text, "\n")), F.lit(0)).cast("long")
    return unpack_columns(
        joined.withColumn("left", F.when(~is_unchanged, F.flatten(remaining_chunks))),
        text=F.when(is_unchanged, text).otherwise(F.array_join("left", "\n")),
        n_lines=n_lines,
        n_lines_removed=F.when(is_unchanged, 0).otherwise(
            n_lines - F.array_size("left")
        ),
    )


def split_line_chunks(
    text: Column, window_lines: int = WINDOW_LINES, min_lines: int = MIN_LINES
) -> Column:
    """Split a text's lines into an array of chunks using content-defined chunking.

    A rolling hash combines the hashes of the last ``window_lines`` lines. A chunk starts at each
    local minimum within ``min_lines - 1`` lines on either side, so inserting lines only affects
    nearby boundaries. Chunks have at least ``min_lines`` lines, ``2 * min_lines - 1`` on average.
    """

    def compute_rolling_hashes(line_hashes: Column) -> Column:
        def hash_window(_: Column, pos: Column) -> Column:
            rotated_hashes = (
                _rotate_left(F.get(line_hashes, pos - lag), lag)
                for lag in range(window_lines)
            )
            return reduce(
                lambda acc, x: acc.bitwiseXOR(F.coalesce(x, F.lit(0))), rotated_hashes
            )

        return F.transform(line_hashes, hash_window)

    def find_boundaries(rolling_hashes: Column) -> Column:
        def is_boundary(pos: Column) -> Column:
            current_hash = F.get(rolling_hashes, pos)
            local_min_conditions = (
                (current_hash < F.get(rolling_hashes, pos - offset))
                & (current_hash <= F.get(rolling_hashes, pos + offset))
                for offset in range(1, min_lines)
            )
            is_inner_boundary = reduce(
                and_,
                local_min_conditions,
                pos.between(min_lines, F.size(rolling_hashes) - min_lines),
            )
            return (pos == 0) | (pos == F.size(rolling_hashes)) | is_inner_boundary

        return F.filter(F.sequence(F.lit(0), F.size(rolling_hashes)), is_boundary)

    def chunk_lines(lines: Column) -> Column:
        def split_at(boundaries: Column) -> Column:
            ends = F.slice(boundaries, 2, F.size(boundaries) - 1)
            return F.transform(
                ends,
                lambda end, i: _elements_at(lines, F.sequence(boundaries[i], end - 1)),
            )

        line_hashes = F.transform(lines, lambda line: F.xxhash64(line))
        return _evaluate_once(
            _evaluate_once(
                _evaluate_once(line_hashes, compute_rolling_hashes), find_boundaries
            ),
            split_at,
        )

    return _evaluate_once(F.split(F.coalesce(text, F.lit("")), "\n"), chunk_lines)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it per array element."""
    return F.transform(F.array(value), func)[0]


def _elements_at(values: Column, positions: Column) -> Column:
    """Select ``values`` by position. Inside a lambda, ``slice`` would copy the whole array each time."""
    return F.transform(positions, lambda pos: values[pos])


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))


def _chunk_hash(lines: Column) -> Column:
    return F.xxhash64(lines)


def _find_duplicate_candidates(
    rows: DataFrame, chunks: Column, min_lines: int
) -> DataFrame:
    """Return, per document, the positions (``places``) of chunks whose hash occurs more than once."""
    lines = F.col("lines")
    chunk_hashes = materialize(
        rows.select("key", F.posexplode(chunks).alias("place", "lines"))
        .where(
            (F.size(lines) >= min_lines)
            & F.exists(lines, lambda line: line.rlike(r"\S"))
        )
        .select("key", "place", _chunk_hash(lines).alias("hash"))
    )
    duplicate_hashes = materialize(
        chunk_hashes.groupBy("hash").count().where(F.col("count") > 1).drop("count")
    )
    candidates = chunk_hashes.join(
        disable_broadcast(duplicate_hashes), "hash", "left_semi"
    )
    return materialize(
        candidates.groupBy("key").agg(F.collect_set("place").alias("places"))
    )


def _find_duplicate_chunks(
    rows: DataFrame, chunks: Column, candidates: DataFrame
) -> DataFrame:
    """Return, per document, the positions (``repeats``) of candidates identical to an earlier chunk."""
    candidate_chunks = _evaluate_once(
        chunks,
        lambda all_chunks: F.transform(
            "places",
            lambda pos: F.struct(
                pos.alias("place"), F.array_join(all_chunks[pos], "\n").alias("bytes")
            ),
        ),
    )
    first_occurrences = (
        rows.join(disable_broadcast(candidates), "key")
        .select("key", F.inline(candidate_chunks))
        .groupBy("bytes")
        .agg(F.min(F.struct("key", "place")).alias("first"))
        .groupBy("first.key")
        .agg(F.collect_list("first.place").alias("firsts"))
    )
    duplicate_positions = F.coalesce(
        F.array_except("places", "firsts"), "places"
    ).alias("repeats")
    duplicates = candidates.join(first_occurrences, "key", "left").select(
        "key", duplicate_positions
    )
    return materialize(duplicates.where(F.size("repeats") > 0))
