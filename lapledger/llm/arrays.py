"""NumPy helpers for concatenated texts, with ``offsets`` marking where each segment starts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

HASH_BASE = 0x9E3779B97F4A7C15
WHITESPACE = b" \t\n\v\f\r"

# Byte-class lookup table for ``TokenizedTexts``: anything but ASCII whitespace is part of a word.
NON_WHITESPACE_MASK = bytes(byte not in WHITESPACE for byte in range(256))


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integers of the given half-open ranges."""
    offsets = sizes_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all keys are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment independently of the others. An empty segment sums to 0."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=totals.dtype)
    return totals


def codes(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values, assigning one integer code to each distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Wrap the segments of a byte buffer as a zero-copy Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix so that any of the output bits can be used for bucketing."""
    mixed = values >> 32
    mixed ^= values
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> 32
    return mixed


def hash_ngrams(
    symbols: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and their per-text offsets for each n from 1 to ``order``."""
    hashes = np.ones(len(symbols), np.uint64)
    in_bounds = np.ones(len(symbols), bool)
    sizes = np.diff(offsets)
    for context_size in range(order):
        hashes = mix_bits(np.roll(hashes, 1) * np.uint64(HASH_BASE) + symbols)
        yield hashes[in_bounds], sizes_to_offsets(np.maximum(sizes - context_size, 0))
        in_bounds[offsets[:-1][sizes > context_size] + context_size] = False


class PrefixHashes:
    """Polynomial prefix hashes modulo 2**64, for hashing any range in constant time."""

    def __init__(self, values: np.ndarray, base: int = HASH_BASE):
        powers = np.cumprod(np.full(len(values) + 1, base, np.uint64))
        self._sums = np.zeros(len(powers), np.uint64)
        np.cumsum(powers[:-1] * values + powers[:-1], out=self._sums[1:])
        self._inverse_powers = powers[::-1] * np.uint64(pow(base, -len(powers), 2**64))

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hashes of the given half-open ranges."""
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``width`` values."""
        return self.between(slice(None, -width), slice(width, None))


class TokenizedTexts:
    """A batch of texts split into words: maximal runs of bytes of one class in ``byte_classes``.

    Class 0 marks delimiters and must include the space. ``starts`` and ``ends`` index into
    ``data``, and ``offsets`` gives the range of words that belongs to each text.
    """

    def __init__(
        self, texts: Sequence[bytes], byte_classes: bytes = NON_WHITESPACE_MASK
    ):
        self.data = b" ".join([*texts, b""])
        self.byte_offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        class_ids = np.frombuffer(self.data.translate(byte_classes), np.uint8)
        self._runs = find_run_offsets(class_ids)
        self._words = np.flatnonzero(class_ids[self._runs[:-1]])
        self.starts, self.ends = self._runs[self._words], self._runs[self._words + 1]
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)

    def hashes(self) -> np.ndarray:
        """Return a position-independent 64-bit hash of each word."""
        return mix_bits(
            PrefixHashes(np.frombuffer(self.data, np.uint8)).between(
                self.starts, self.ends
            )
        )

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words, assigning one integer code to each distinct word."""
        return codes(to_binary_array(self.data, self._runs).take(self._words))
