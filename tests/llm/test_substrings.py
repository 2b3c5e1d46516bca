import random
import re
from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapledger.llm import queries
from lapledger.llm.arrays import HASH_BASE, PrefixHashes
from lapledger.llm.substrings import deduplicate_substrings
from lapledger.llm.suffix_sort import common_prefix_lengths, sort_suffixes
from lapledger.runtime.session import session_settings
from tests.llm.corpus import (
    CLASHING_NAMES,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
)

# With base 1 the polynomial hash reduces to a sum, so all anagrams collide.
COLLIDING_BASE = 1

repetitive_bytes = st.lists(st.sampled_from(b"\x00aaaaa\xff"), max_size=200).map(bytes)


def brute_force_deduplicate_substrings(rows, length: int = 50):
    """Yield each input row with its removed spans and retained bytes."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_substring = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - length + 1):
            min_id_by_substring.setdefault(data[start : start + length], doc_id)
    for row, (doc_id, data) in zip(rows, texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            if min_id_by_substring[data[start : start + length]] < doc_id:
                removal_mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield *row, spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def collect_results(result_df):
    return sort_rows(
        (
            row.doc_id,
            row.text,
            list(map(tuple, row.removed_spans)),
            bytes(row.kept_bytes),
        )
        for row in result_df.collect()
    )


@settings(max_examples=300, deadline=None)
@given(
    repetitive_bytes, st.integers(1, 24), st.sampled_from([HASH_BASE, COLLIDING_BASE])
)
def test_suffixes_are_sorted_even_if_hashes_collide(data, depth, base):
    starts = np.arange(max(len(data) - depth + 1, 0))
    order, run_boundaries = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, starts % 2, depth, base
    )
    sort_keys = [(start % 2, data[start : start + depth]) for start in order]
    assert sorted(order) == list(starts) and sort_keys == sorted(sort_keys)
    assert [set(sort_keys[a:b]) for a, b in pairwise(run_boundaries)] == [
        {key} for key in sorted(set(sort_keys))
    ]


@settings(deadline=None)
@given(repetitive_bytes, st.integers(1, 24))
def test_binary_search_finds_common_prefix_lengths(data, depth):
    starts = np.arange(max(len(data) - depth + 1, 0))
    actual = common_prefix_lengths(
        PrefixHashes(np.frombuffer(data, np.uint8)), starts, starts[::-1], depth
    )
    pairs = zip(starts, starts[::-1])
    assert list(actual) == [
        len(commonprefix([data[a : a + depth], data[b:]])) for a, b in pairs
    ]


def test_report_matches_brute_force(spark, small_dir, sample_rows):
    expected = [
        (
            doc_id,
            size := len(text.encode()),
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, spans, kept_bytes in brute_force_deduplicate_substrings(
            sample_rows
        )
    ]
    actual = queries.deduplicated_substrings(spark, small_dir).collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected)


def test_edge_case_rows(odd_docs):
    result_df = deduplicate_substrings(
        odd_docs.withColumn("removed_spans", F.lit("replaced"))
    )
    assert result_df.columns == [*odd_docs.columns, "removed_spans", "kept_bytes"]
    assert result_df.first()[2:-2] == CLASHING_NAMES
    assert collect_results(result_df) == sort_rows(
        brute_force_deduplicate_substrings(make_edge_case_rows())
    )


def test_matches_require_min_bytes_within_one_document(spark):
    rows = [
        (1, "abcdé"),
        (2, "fghij"),
        (3, "abcd-"),
        (4, "défgh"),
        (5, "-abcdè"),
        (6, "fghijfghij!"),
    ]
    actual = (
        deduplicate_substrings(create_documents_df(spark, rows), min_bytes=5)
        .orderBy("doc_id")
        .collect()
    )
    unchanged = [text.encode() for _, text in rows[:4]]
    assert [bytes(row.kept_bytes) for row in actual] == [*unchanged, b"-\xa8", b"!"]


@pytest.mark.parametrize("crowd_limit", [4, 1000])
def test_hot_anchors_and_partition_keys_spanning_batches(spark, crowd_limit):
    rng = random.Random(0)
    rows = [
        (i, "".join(rng.choices("ab", k=rng.randrange(60))))
        for i in rng.sample(range(99), 60)
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = collect_results(
            deduplicate_substrings(create_documents_df(spark, rows), 12, crowd_limit)
        )
    assert actual == sort_rows(brute_force_deduplicate_substrings(rows, 12))


def test_empty_table(no_docs):
    assert deduplicate_substrings(no_docs).collect() == []
