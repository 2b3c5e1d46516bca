import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64

from lapledger.llm import queries
from lapledger.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from lapledger.runtime.scratch import materialize
from tests.llm.corpus import CLASHING_NAMES, sort_rows, make_edge_case_rows


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def compute_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance: int):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_groups(rows):
    doc_fingerprints = [(doc_id, compute_simhash(text)) for doc_id, text in rows]
    distinct_fingerprints = {value for _, value in doc_fingerprints}
    components = find_connected_components(
        distinct_fingerprints, find_near_duplicate_pairs(distinct_fingerprints, 2)
    )
    for doc_id, value in doc_fingerprints:
        ids = [
            i
            for i, other in doc_fingerprints
            if other in components[value] and i is not None
        ]
        yield doc_id, value, min(ids, default=None)


def test_report_matches_brute_force(spark, small_dir, sample_rows):
    expected = [
        (i, f"{value:016x}", canonical_id)
        for i, value, canonical_id in brute_force_groups(sample_rows)
    ]
    assert any(doc_id != canonical_id for doc_id, _, canonical_id in expected)
    assert sort_rows(queries.simhash_groups(spark, small_dir).collect()) == sort_rows(
        expected
    )


def test_groups_edge_case_rows(odd_docs):
    expected = [
        (i, to_signed_int64(value), canonical_id)
        for i, value, canonical_id in brute_force_groups(make_edge_case_rows())
    ]
    result_df = find_near_duplicate_groups(
        odd_docs.withColumn("fingerprint", F.lit("ignored"))
    )
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_keeps_one_row_per_near_duplicate_group(odd_docs):
    deduplicated_rows = drop_near_duplicates(odd_docs).collect()
    assert {tuple(row[2:]) for row in deduplicated_rows} == {CLASHING_NAMES}
    canonical_ids = {
        value: canonical_id
        for _, value, canonical_id in brute_force_groups(make_edge_case_rows())
    }
    components = find_connected_components(
        canonical_ids, find_near_duplicate_pairs(canonical_ids, 2)
    )
    fingerprints = [compute_simhash(row.text) for row in deduplicated_rows]
    assert sorted(min(components[value]) for value in fingerprints) == sorted(
        map(min, set(components.values()))
    )
    assert [row.doc_id for row in deduplicated_rows] == [
        canonical_ids[value] for value in fingerprints
    ]


def test_partially_deduplicates_before_shuffle(spark):
    duplicates_df = spark.range(300).select(
        F.lit(7).alias("doc_id"), F.lit("one text").alias("text"), "id"
    )
    deduplicated_df = drop_near_duplicates(materialize(duplicates_df))
    assert [row.doc_id for row in deduplicated_df.collect()] == [7]
    assert re.search(
        r"WindowGroupLimit .*, Partial",
        deduplicated_df._jdf.queryExecution().executedPlan().toString(),
    )


@pytest.mark.parametrize(
    "distance, bucket_limit", [(0, 64), (1, 2), (2, 1000), (2, 2), (3, 3)]
)
def test_edges_yield_same_components_as_all_near_duplicate_pairs(
    spark, distance, bucket_limit
):
    rng, fingerprints = random.Random(distance), {
        0,
        1 << 63,
        1 << 63 | 1 << 31,
        2**64 - 1,
    }
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(10):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
            fingerprints.add(value)
    fingerprints = [to_signed_int64(value) for value in fingerprints]
    fingerprints_df = spark.createDataFrame(zip(fingerprints), "fingerprint long")
    edges = build_fingerprint_edges(fingerprints_df, distance, bucket_limit).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_oversized_bucket_avoids_all_pairs_comparison(spark):
    shared_prefix_df = spark.range(2**12).toDF("fingerprint")
    # Each fingerprint is the midpoint of 12 edges and an endpoint of 12 pairs at Hamming distance 1.
    assert build_fingerprint_edges(shared_prefix_df).count() == (12 + 12 // 2) * 2**12


def test_empty_table(no_docs):
    assert find_near_duplicate_groups(no_docs).collect() == []
