"""Vectorised tokenisation and character n-gram hashing over batches of texts, for use on executors.

The values for a batch are stored in one flat NumPy array, where ``offsets[i]:offsets[i + 1]`` selects text ``i``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Target chunk size, chosen to keep temporary arrays in the CPU cache.
CHUNK_BYTES = 1 << 18
# Fixed per-row overhead, so that chunks of empty strings are also bounded.
ROW_BYTES = 256

# SplitMix64 constants and the 32-bit golden-ratio multiplier.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which each input bit affects all output bits."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment (text) that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype or values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def iter_chunk_slices(*texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices covering about ``size`` bytes of text each. Rows are never split, regardless of length."""
    row_sizes = (
        sum(pc.binary_length(column).to_numpy().astype(np.int64) for column in texts)
        + ROW_BYTES
    )
    split_points = np.flatnonzero(np.diff(sizes_to_offsets(row_sizes)[:-1] // size)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(row_sizes)])
    )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, size: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in chunks. Its inputs must be non-null string columns."""

    def over_chunks(*texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*[column[chunk] for column in texts])
                for chunk in iter_chunk_slices(*texts, size=size)
            ]
        )

    # Mark as nondeterministic, or Spark re-evaluates the UDF for every filter it pushes down past it.
    return F.arrow_udf(over_chunks, return_type).asNondeterministic()


def _to_padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return the concatenated bytes and their offsets."""
    empty = pa.scalar("", pa.large_string())
    space = pa.scalar(" ", pa.large_string())
    _, offsets_buffer, data = pc.binary_join_element_wise(
        empty, texts.cast(pa.large_string()), empty, space
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


class Words:
    """A batch of texts tokenised on ASCII whitespace."""

    def __init__(self, texts: pa.Array):
        self._bytes, byte_offsets = _to_padded_bytes(texts)
        self._inside = (self._bytes != 0x20) & (
            (self._bytes < 0x09) | (self._bytes > 0x0D)
        )
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1])
        self._starts = boundaries[0::2] + 1
        self._lengths = boundaries[1::2] - boundaries[0::2]
        self.bounds = np.searchsorted(self._starts, byte_offsets)

    def strings(self) -> pa.LargeStringArray:
        offsets = pa.py_buffer(sizes_to_offsets(self._lengths))
        data = pa.py_buffer(self._bytes[self._inside])
        return pa.LargeStringArray.from_buffers(len(self._starts), offsets, data)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over its full length in 8-byte blocks."""
        padded = np.concatenate([self._bytes, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self._bytes), "<u8", padded, strides=(1,))
        block_offsets = sizes_to_offsets((self._lengths + 7) >> 3)
        word_ids = offsets_to_segment_ids(block_offsets)
        byte_positions = (np.arange(len(word_ids)) - block_offsets[word_ids]) << 3
        remaining = (self._lengths[word_ids] - byte_positions).view(np.uint64)
        blocks = uint64_view[self._starts[word_ids] + byte_positions] << (
            64 - 8 * np.minimum(remaining, 8)
        )
        return segment_sums(mix64(blocks + remaining * GOLDEN_RATIO_64), block_offsets)


def hash_char_ngrams(
    texts: pa.Array,
    sizes: Sequence[int],
    num_bits: int,
    is_word_char: Callable[[np.ndarray], np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, yield ``num_bits``-bit hashes of the words' character n-grams, with per-text offsets.

    ``is_word_char`` marks the code points that belong to words. An n-gram may start or end with a word boundary.
    """
    code_points = np.frombuffer(
        _to_padded_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    text_offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 2)
    word_mask = is_word_char(code_points)
    code_points = code_points * word_mask
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for size in range(1, max(sizes) + 1):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[size - 1 :]
        ) * _GOLDEN_RATIO_32
        if size == 1:
            valid = word_mask
        elif size == 2:
            valid = word_mask[:-1] | word_mask[1:]
        else:
            valid = valid[:-1] & word_mask[size - 2 : -1]
        if size in sizes:
            starts = np.flatnonzero(valid)
            yield hashes.take(starts) >> (32 - num_bits), np.searchsorted(
                starts, text_offsets
            )
