"""Word shingle sets and their SuperMinHash signatures.

See Ertl, "SuperMinHash - A New Minwise Hashing Algorithm for Jaccard Similarity Estimation" (2017). Each element
draws its own random permutation of the signature slots. Its hash value for a slot is that slot's rank plus a random
fraction, and each slot stores the minimum. An element with a low value in one slot has higher values in the others,
so the minima come from distinct elements more often than in plain MinHash, reducing the variance of the estimate.
"""

from __future__ import annotations

import math
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from civiclean.llm.batches import (
    GOLDEN_RATIO_64,
    Words,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    mix64,
)

# A hash value stores its fraction in this many low bits and its rank in the remaining high bits.
_FRACTION_BITS = 48
_EMPTY = np.iinfo(np.uint64).max


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, with per-text offsets.

    ASCII letters are lowercased. A text shorter than ``width`` words has one shingle; a text with no words has none.
    """
    words = Words(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    # Zero padding after each text stops shingles from crossing into the next one and pads texts that are too short.
    text_starts = words.bounds[:-1] + np.arange(len(word_counts)) * width
    padded = np.zeros(words.bounds[-1] + (len(word_counts) + 1) * width, np.uint64)
    padded[concat_ranges(text_starts, word_counts)] = words.hashes()
    ngram_hashes = padded
    for shift in range(1, width):
        ngram_hashes = mix64(ngram_hashes[:-1]) + padded[shift:]

    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = ngram_hashes.take(concat_ranges(text_starts, counts))
    offsets = sizes_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    distinct_idx = np.flatnonzero(is_new[:-1])
    return shingles.take(distinct_idx), np.searchsorted(distinct_idx, offsets)


def _next_prime(number: int) -> int:
    return next(
        n
        for n in count(max(number, 2))
        if all(n % factor for factor in range(2, math.isqrt(n) + 1))
    )


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute a signature of ``size`` slots for each set, one per row.

    Each element's slot permutation is a random start and stride modulo a prime, so every step is vectorized and needs
    no permutation table. A set stops early once all its slots are filled, since higher ranks can't lower a minimum.
    """
    num_slots = _next_prime(size)
    signatures = np.full((len(offsets) - 1, num_slots), _EMPTY)
    active, state = np.arange(len(signatures)), mix64(elements)
    row = offsets_to_segment_ids(offsets) * num_slots
    slot = ((state >> 32) * num_slots >> 32).view(np.int64)
    stride = ((state & 0xFFFFFFFF) * (num_slots - 1) >> 32).view(np.int64) + 1
    for rank in range(num_slots):
        state = (state ^ (state >> 29)) * GOLDEN_RATIO_64
        np.minimum.at(
            signatures.ravel(),
            row + slot,
            (state >> (64 - _FRACTION_BITS)) + (rank << _FRACTION_BITS),
        )
        unfilled = signatures[active].max(axis=1) == _EMPTY
        if not unfilled.all():
            mask = np.repeat(unfilled, np.diff(offsets)[active])
            active, (state, row, slot, stride) = active[unfilled], (
                arr[mask] for arr in (state, row, slot, stride)
            )
        if not len(state):
            break
        slot += stride
        slot -= num_slots * (slot >= num_slots)
    return signatures[:, :size]


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a 64-bit key, salted to avoid collisions between bands."""
    salted = mix64(
        signatures + np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_RATIO_64
    )
    return salted.reshape(len(salted), num_bands, -1).sum(axis=2).view(np.int64)
