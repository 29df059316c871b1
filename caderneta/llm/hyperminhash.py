"""HyperMinHash (Yu and Weber, 2020): MinHash with minima stored as 16-bit floating-point registers.

Each hash is assigned to one of ``BUCKETS`` buckets. A bucket's register stores the number of leading
zeros in its minimum value and the bits that follow the first set bit.
"""

from math import sqrt

import numpy as np

from caderneta.llm.arrays import mix64

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

REGISTER = np.dtype("<u2")

# Disjoint sets of equal size collide in a register with probability _COLLISION_FACTOR * 2 ** -MANTISSA_BITS.
_COLLISION_FACTOR = 0.169919

_VALUE_BITS = 40
_EMPTY = np.iinfo(np.uint64).max

# Enough hashes to fill every bucket about 90% of the time.
_HASHES_PER_ROUND = 8 * BUCKETS


def build_sketch(hashes: np.ndarray) -> np.ndarray:
    """Build the sketch registers for a non-empty set of 64-bit hashes.

    LSH banding requires every bucket to be filled, so elements are rehashed with new seeds until none is
    empty. Values from a later seed sort after all earlier ones (Dahlgaard, Knudsen and Thorup, 2017).
    """
    minima = np.full(BUCKETS, _EMPTY)
    seeds = np.arange(-(-_HASHES_PER_ROUND // len(hashes)), dtype=np.uint64)[:, None]
    while minima.max() == _EMPTY:
        rehashed = mix64(hashes + seeds * 0x9E3779B97F4A7C15)
        values = seeds << _VALUE_BITS | rehashed & (1 << _VALUE_BITS) - 1
        np.minimum.at(
            minima,
            (rehashed >> 64 - BUCKET_BITS).view(np.int64).ravel(),
            values.ravel(),
        )
        seeds += len(seeds)
    fraction, exponent = np.frexp((minima | 1).astype(float))
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(int)
    return ((64 - exponent) << MANTISSA_BITS | mantissa).astype(REGISTER)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity of one set to several others, correcting for random register collisions."""
    match_rate = np.count_nonzero(other_registers == registers, axis=1) / BUCKETS
    size_ratio = other_sizes / size
    collision_prob = (
        _COLLISION_FACTOR * 2.0**-MANTISSA_BITS * 4 * size_ratio / (1 + size_ratio) ** 2
    )
    return (match_rate - collision_prob) / (1 - collision_prob)


def band_width(similarity: float, max_miss_rate: float = 1e-5) -> int:
    """Return the widest LSH band, in registers, with a false negative rate <= ``max_miss_rate`` at ``similarity``."""
    widths = range(1, BUCKETS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - similarity**width) ** (BUCKETS // width) <= max_miss_rate
        ),
        default=1,
    )


def estimate_lower_bound(similarity: float) -> float:
    """Return a lower bound on the Jaccard estimate at this true similarity, with failure probability about 1e-6."""
    return (
        similarity - 4.5 * sqrt(similarity * (1 - similarity) / BUCKETS) - 3 / BUCKETS
    )
