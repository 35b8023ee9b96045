"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2020).

A set's hashes are partitioned into buckets. Each bucket's minimum hash is compressed to a 16-bit
register: its leading-zero count and the first bits after the leading one. 0 marks an empty bucket.
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import RaggedArray, splitmix64
from tillhouse.llm.words import GOLDEN_RATIO_64

BUCKET_BITS = 8
NUM_BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10

# Expected random collisions per bucket for two large disjoint sets of equal size, scaled by
# 2**MANTISSA_BITS.
COLLISION_RATE = 0.169919487159739


def build_sketches(hashes: RaggedArray) -> np.ndarray:
    """Build a sketch (one row of registers) for each row of 64-bit hashes."""
    min_hashes = np.ones(len(hashes.lengths) * NUM_BUCKETS)
    buckets = (hashes.values % np.uint64(NUM_BUCKETS)).view(np.int64)
    fractions = ((hashes.values >> np.uint64(12)).view(np.int64) + 0.5) / 2**52
    np.minimum.at(min_hashes, hashes.rows() * NUM_BUCKETS + buckets, fractions)

    significand, exponent = np.frexp(min_hashes)
    mantissa = ((2 * significand - 1) * 2**MANTISSA_BITS).astype(np.int32)
    return (
        ((1 - exponent) << MANTISSA_BITS | mantissa)
        .astype(np.uint16)
        .reshape(-1, NUM_BUCKETS)
    )


def band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each band of ``band_size`` registers in each sketch to a 64-bit LSH key."""
    n_bands = NUM_BUCKETS // band_size
    bands = _densify(registers)[:, : n_bands * band_size].reshape(
        -1, n_bands, band_size
    )
    keys = np.tile(
        splitmix64(np.arange(1, n_bands + 1, dtype=np.uint64)), (len(registers), 1)
    )
    for i in range(band_size):
        keys = splitmix64(keys + bands[:, :, i])
    return keys.view(np.int64)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its fixed probe sequence.

    Without densification, short texts would match on bands just because both are empty.
    """
    sort_keys = splitmix64(
        np.arange(NUM_BUCKETS**2, dtype=np.uint64) + np.uint64(GOLDEN_RATIO_64)
    )
    dense = registers.copy()
    rows, buckets = np.nonzero(registers == 0)
    for probe_buckets in np.argsort(
        sort_keys.reshape(NUM_BUCKETS, NUM_BUCKETS), axis=1
    ).T:
        if len(rows) == 0:
            break
        fill_values = registers[rows, probe_buckets[buckets]]
        dense[rows, buckets] = fill_values
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return dense


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of each pair of sketches. The sets must be non-empty.

    Counts matching registers, subtracts the expected random collisions and divides by the number
    of buckets that are non-empty in either sketch.
    """
    in_both = (left > 0) & (right > 0)
    matches = (in_both & (left == right)).sum(axis=1)
    ratio = left_sizes / (left_sizes + right_sizes)
    collisions = (
        in_both.sum(axis=1)
        * COLLISION_RATE
        * 4
        * ratio
        * (1 - ratio)
        / 2**MANTISSA_BITS
    )
    return np.maximum(matches - collisions, 0) / ((left | right) > 0).sum(axis=1)
