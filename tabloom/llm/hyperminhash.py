"""Vectorized HyperMinHash sketches of word shingles (Yu and Weber, 2017).

A shingle's hash selects a bucket, and the remainder is interpreted as a fraction. Each bucket stores its minimum
fraction in a 16-bit register: the number of leading zeros and the ten bits after the first set bit. The probability
that two sets match in a register is about their Jaccard similarity, plus a small collision probability that can be
estimated and subtracted.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tabloom.llm.batches import (
    GOLDEN_RATIO,
    flatten_to_bytes,
    splitmix64,
    split_words,
    find_run_starts,
    hash_word_shingles,
)

MANTISSA_BITS = 10
EMPTY_REGISTER = 0
# A pair is pruned without verification if its estimate is more than this many standard deviations below the threshold.
ESTIMATE_MARGIN = 5


class ShingleSets(NamedTuple):
    """The sorted, distinct shingle hashes of each text in a batch, stored as a flat array with per-text offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    def of(self, row: int) -> np.ndarray:
        return self.hashes[self.offsets[row] : self.offsets[row + 1]]


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Build the full set of word shingle hashes for each text."""
    rows, hashes = hash_word_shingles(
        split_words(*flatten_to_bytes(texts)), shingle_size
    )
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_idx = find_run_starts(rows, hashes)
    return ShingleSets(hashes[distinct_idx], np.searchsorted(distinct_idx, offsets))


def sketch(sets: ShingleSets, num_buckets: int) -> np.ndarray:
    """Compute the HyperMinHash sketches, returning one row of registers per set."""
    rows = np.repeat(np.arange(len(sets.offsets) - 1), np.diff(sets.offsets))
    bucket_width = np.uint64((1 << 64) // num_buckets + 1)
    bucket = sets.hashes // bucket_width
    min_idx = find_run_starts(rows, bucket)
    mantissa, exponent = np.frexp(
        ((sets.hashes[min_idx] % bucket_width) / bucket_width).clip(
            2.0**-62, 1 - 2.0**-53
        )
    )
    registers = np.full((len(sets.offsets) - 1, num_buckets), EMPTY_REGISTER, np.uint16)
    leading_zeros = -exponent
    mantissa_bits = ((2 * mantissa - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers[rows[min_idx], bucket[min_idx]] = (
        leading_zeros + 1
    ) << MANTISSA_BITS | mantissa_bits
    return registers


def compute_band_keys(registers: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one LSH key per sketch and band.

    Sets with similarity ``s`` share a given band's key with probability ``s ** band_width``.
    """
    banded = (
        _densify_registers(registers)
        .astype(np.uint64)
        .reshape(len(registers), num_bands, registers.shape[1] // num_bands)
    )
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) * GOLDEN_RATIO
    for position in range(banded.shape[2]):
        keys = splitmix64(keys + banded[:, :, position])
    return keys.view(np.int64)


def estimate_collisions(
    left_sizes: np.ndarray, right_sizes: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Estimate how many registers of two disjoint sets match by chance.

    A bucket's minimum fraction is approximately exponentially distributed, and a register at ``x`` covers an interval
    of about ``x / (2 ln 2) / 2 ** MANTISSA_BITS``. The estimate integrates the product of both densities and that width.
    """
    load = (left_sizes + right_sizes) / num_buckets
    balance = (left_sizes / num_buckets) * (right_sizes / num_buckets) / load**2
    return (
        num_buckets
        * balance
        * (1 - np.exp(-load) * (1 + load))
        / (2 * math.log(2) * (1 << MANTISSA_BITS))
    )


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and the number of occupied buckets for each sketch pair.

    The sets must be non-empty.
    """
    num_buckets = left.shape[1]
    num_occupied = np.count_nonzero(left | right, axis=1)
    num_matching = num_occupied - np.count_nonzero(left != right, axis=1)
    return (
        num_matching - estimate_collisions(left_sizes, right_sizes, num_buckets)
    ) / num_occupied, num_occupied


def may_reach_threshold(
    threshold: float, estimates: np.ndarray, num_occupied: np.ndarray
) -> np.ndarray:
    """Return whether each estimate is consistent with a true similarity of at least ``threshold``."""
    return (
        estimates
        >= threshold
        - ESTIMATE_MARGIN * np.sqrt(threshold * (1 - threshold) / num_occupied)
        - 0.5 / num_occupied
    )


def _densify_registers(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first occupied bucket in its probe sequence, which is the same for every set.

    This makes LSH banding as reliable for short texts as for long ones (Shrivastava, 2017).
    """
    num_buckets = registers.shape[1]
    tagged = np.where(
        registers == EMPTY_REGISTER,
        EMPTY_REGISTER,
        registers + (np.arange(num_buckets, dtype=np.uint32) << 16),
    )
    probe_order = np.argsort(
        splitmix64(np.arange(num_buckets**2, dtype=np.uint64) + GOLDEN_RATIO).reshape(
            num_buckets, num_buckets
        ),
        axis=0,
    )
    densified = tagged.copy()
    rows, empty_buckets = np.nonzero(
        (registers == EMPTY_REGISTER) & registers.any(axis=1, keepdims=True)
    )
    for source_buckets in probe_order:
        if not len(rows):
            break
        densified[rows, empty_buckets] = fill_values = tagged[
            rows, source_buckets[empty_buckets]
        ]
        rows = rows[fill_values == EMPTY_REGISTER]
        empty_buckets = empty_buckets[fill_values == EMPTY_REGISTER]
    return densified
