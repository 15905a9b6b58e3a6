"""Parity bitmaps that bound the intersection size of two sets (Sandes, Teodoro and Melo, 2020).

Each element flips one bit of its set's bitmap. Common elements flip the same bits in both bitmaps,
so their Hamming distance is a lower bound on the size of the sets' symmetric difference.
"""

from __future__ import annotations

import numpy as np

from kentro.llm.arrays import bounds_of, mix64


def parity_bitmaps(
    elements: np.ndarray, sizes: np.ndarray, n_lanes: np.ndarray
) -> np.ndarray:
    """Build the bitmaps of concatenated sets, using `n_lanes[i]` 64-bit lanes for set `i`."""
    bounds = bounds_of(n_lanes)
    bit_indices = (mix64(elements) >> 1).view(np.int64) % np.repeat(64 * n_lanes, sizes)
    masks = np.uint64(1) << (bit_indices % 64).view(np.uint64)
    lanes = np.zeros(bounds[-1], np.uint64)
    np.bitwise_xor.at(lanes, np.repeat(bounds[:-1], sizes) + bit_indices // 64, masks)
    return lanes


class ParityIndex:
    """An index of sets, built from their sizes and equal-width bitmaps (one per row)."""

    def __init__(self, bitmaps: np.ndarray, sizes: np.ndarray):
        self._lanes = np.ascontiguousarray(bitmaps.T)
        self.sizes = sizes

    def most_shared(self, bitmap: np.ndarray, size: int) -> np.ndarray:
        """Return an upper bound on each indexed set's intersection size with the query set."""
        distances = np.bitwise_count(self._lanes ^ bitmap[:, None]).sum(
            axis=0, dtype=np.int32
        )
        return np.minimum(
            (size + self.sizes - distances) // 2, np.minimum(size, self.sizes)
        )
