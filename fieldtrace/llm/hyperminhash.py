"""HyperMinHash sketches of sets of 64-bit hashes (Yu and Weber, 2017).

Hashes are partitioned into buckets. Each bucket's 16-bit register encodes its minimum hash like a
floating-point number: six bits for the leading-zero count and ten for the mantissa.
"""

from __future__ import annotations

import math

import numpy as np

from fieldtrace.llm.words import mix64

MANTISSA_BITS = 10
# IEEE 754 double layout: the mantissa width, and the biased exponent when a uint64's top bit is set.
DOUBLE_MANTISSA_BITS = 52
TOP_BIT_EXPONENT = 1023 + 63
# Upper bounds of the intervals of binary fractions with 0, 1, 2 ... leading zeros.
OCTAVES = 0.5 ** np.arange(32)


class HyperMinHash:
    """Builds sketches with enough bands and registers to find pairs at a Jaccard `threshold`.

    For a pair exactly at the threshold, `miss_rate` bounds both the probability of sharing no band
    and that of an estimate below `min_estimate`. More similar pairs are missed far less often.
    """

    def __init__(self, threshold: float, band_registers: int, miss_rate: float):
        p_band_mismatch = max(1 - threshold**band_registers, miss_rate)
        self.band_registers = band_registers
        self.n_bands = math.ceil(math.log(miss_rate) / math.log(p_band_mismatch))
        self.n_registers = n = self.n_bands * band_registers
        # Allow one register of slack to offset the correction for random collisions.
        self.min_estimate = (_binomial_quantile(n, threshold, miss_rate) - 1) / n
        self._floors = np.array(
            [-(-(bucket << 64) // n) for bucket in range(n)], np.uint64
        )
        self._multipliers = mix64(np.arange(1, n + 1, dtype=np.uint64)) | 1

    def sketch(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the registers for a non-empty set of hashes sorted in ascending order.

        Empty buckets are densified with the set's minimum under a bucket-specific hash function,
        so the register match rate tracks Jaccard similarity even for very small sets.
        """
        offsets = np.searchsorted(hashes, self._floors)
        is_empty = offsets == np.append(offsets[1:], len(hashes))
        min_hashes = hashes.take(offsets, mode="clip") * np.uint64(self.n_registers)
        if is_empty.any():
            min_hashes[is_empty] = (self._multipliers[is_empty, None] * hashes).min(
                axis=1
            )

        bits = (min_hashes | 1).astype(np.float64).view(np.uint64)
        leading_zeros = TOP_BIT_EXPONENT - (bits >> DOUBLE_MANTISSA_BITS)
        mantissa = bits >> (DOUBLE_MANTISSA_BITS - MANTISSA_BITS) & (
            (1 << MANTISSA_BITS) - 1
        )
        return (leading_zeros << MANTISSA_BITS | mantissa).astype(np.uint16)

    def jaccard(
        self, matches: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray
    ) -> np.ndarray:
        """Estimate Jaccard similarity from register match counts, corrected for random collisions.

        Unrelated registers collide when both their leading-zero counts and their mantissas match.
        The probability of equal leading-zero counts depends on the set sizes.
        """
        p_same_zeros = (self._zero_shares(sizes_a) * self._zero_shares(sizes_b)).sum(
            axis=-1
        )
        p_collision = p_same_zeros / (1 << MANTISSA_BITS)
        return (matches / self.n_registers - p_collision) / (1 - p_collision)

    def _zero_shares(self, sizes: np.ndarray) -> np.ndarray:
        """Return the probability distribution of a register's leading-zero count per set size."""
        sizes = np.asarray(sizes)[..., None]
        p_empty_bucket = (1 - 1 / self.n_registers) ** sizes
        p_none_below = (1 - OCTAVES / self.n_registers) ** sizes
        p_at_least = p_none_below - p_empty_bucket * (1 - (1 - OCTAVES) ** sizes)
        return np.diff(p_at_least, axis=-1)


def _binomial_quantile(n: int, p: float, tail_prob: float) -> int:
    """Return the largest k such that P(X < k) <= `tail_prob`, where X ~ Binomial(n, p)."""
    distribution = np.ones(1)
    for _ in range(n):
        distribution = np.convolve(distribution, [1 - p, p])
    return int(np.searchsorted(np.cumsum(distribution), tail_prob, "right"))
