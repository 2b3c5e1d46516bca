"""Suffix array construction by mergesort, comparing suffixes with polynomial prefix hashes."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from lapledger.llm.arrays import (
    HASH_BASE,
    PrefixHashes,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)

_RADIX_BYTES = 4


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    groups: np.ndarray,
    depth: int,
    base: int = HASH_BASE,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by group and then by their first ``depth`` bytes.

    Returns the sort order, as indexes into ``starts``, and the offsets of its runs of equal group
    and prefix. Groups are numbered from 0, and every suffix must have at least ``depth`` bytes.

    Suffixes are bucketed by their leading bytes and all buckets are mergesorted at once. Two
    suffixes are compared on the byte after their longest common prefix, which is found by binary
    search over prefix hashes. Adjacent suffixes are then verified bytewise: if a hash collision
    has misordered any, the sort is redone on bytes. Collisions therefore never affect the result.
    """
    radix_keys = groups.astype(np.int64)
    for byte_index in range(min(_RADIX_BYTES, depth)):
        radix_keys = radix_keys << 8 | data[starts + byte_index]
    order = np.argsort(radix_keys)
    buckets = find_run_offsets(radix_keys[order])
    hashes = PrefixHashes(data, base)
    prefixes = np.ndarray(
        max(len(data) - depth + 1, 0), f"S{depth}", data, strides=(1,)
    )

    def is_less_by_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left, right = starts[left], starts[right]
        compare_offsets = np.minimum(
            common_prefix_lengths(hashes, left, right, depth), depth - 1
        )
        return data[left + compare_offsets] < data[right + compare_offsets]

    def is_less_by_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return prefixes[starts[left]] < prefixes[starts[right]]

    for is_less in (is_less_by_hash, is_less_by_bytes):
        _mergesort(order, buckets, is_less)
        run_offsets = find_run_offsets(groups[order], prefixes[starts[order]])
        prev_idx = order[run_offsets[1:-1] - 1]
        next_idx = order[run_offsets[1:-1]]
        same_bucket = radix_keys[prev_idx] == radix_keys[next_idx]
        if is_less_by_bytes(prev_idx[same_bucket], next_idx[same_bucket]).all():
            break
    return order, run_offsets


def common_prefix_lengths(
    hashes: PrefixHashes, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix pair's longest common prefix length by hash equality, capped at ``depth`` bytes."""
    lcp_lengths = np.full(len(left), depth)
    is_mismatch = hashes.between(left, left + depth) != hashes.between(
        right, right + depth
    )
    left = left[is_mismatch]
    right = right[is_mismatch]
    matched_len = np.zeros(len(left), np.int64)
    for bit in reversed(range(depth.bit_length())):
        candidate_len = np.minimum(matched_len + 2**bit, depth)
        is_match = hashes.between(left, left + candidate_len) == hashes.between(
            right, right + candidate_len
        )
        matched_len = np.where(is_match, candidate_len, matched_len)
    lcp_lengths[is_mismatch] = matched_len
    return lcp_lengths


def _mergesort(
    items: np.ndarray,
    buckets: np.ndarray,
    is_less: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> None:
    """Sort each bucket in place with a bottom-up mergesort, vectorizing all merges of the same width."""
    bucket_starts = buckets[:-1]
    bucket_ends = buckets[1:]
    width = 1
    while (needs_merge := bucket_ends - bucket_starts > width).any():
        bucket_starts = bucket_starts[needs_merge]
        bucket_ends = bucket_ends[needs_merge]
        merge_offsets = sizes_to_offsets(
            (bucket_ends - bucket_starts + width - 1) // (2 * width)
        )
        bucket_ids = offsets_to_segment_ids(merge_offsets)
        mid = (
            bucket_starts[bucket_ids]
            + (np.arange(len(bucket_ids)) - merge_offsets[bucket_ids]) * 2 * width
            + width
        )
        out_of_order = is_less(items[mid], items[mid - 1])
        mid = mid[out_of_order]
        start = mid - width
        end = np.minimum(mid + width, bucket_ends[bucket_ids[out_of_order]])

        # Binary search the left half to find how far left each item of the right half must shift.
        right_idx = concat_ranges(mid, end)
        item_mid = np.repeat(mid, end - mid)
        shift = np.zeros(len(right_idx), np.int64)
        for bit in reversed(range(width.bit_length())):
            candidate_shift = np.minimum(shift + 2**bit, width)
            shift = np.where(
                is_less(items[right_idx], items[item_mid - candidate_shift]),
                candidate_shift,
                shift,
            )
        left_items = items[concat_ranges(start, mid)]
        merge_idx = concat_ranges(start, end)
        is_free = np.ones(len(items), bool)
        is_free[right_idx - shift] = False
        items[right_idx - shift] = items[right_idx]
        items[merge_idx[is_free[merge_idx]]] = left_items
        width *= 2
