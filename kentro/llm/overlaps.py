"""Compute exact intersection sizes between the sets within a task."""

from __future__ import annotations

import numpy as np

from kentro.llm.arrays import bounds_of, span_indices, find_equal_runs, span_positions

# An element is common if at least 1 in N sets contains it. This bounds bitmap size by input size.
_COMMON_FREQUENCY_DIVISOR = 16


class OverlapCounter:
    """Count set overlaps using bitmaps for common elements and posting lists for rare ones.

    Texts generated from one template differ very little, so a comparison takes a few machine words.
    """

    def __init__(self, elements: np.ndarray, sizes: np.ndarray):
        self.sizes, self._bounds = sizes, bounds_of(sizes)
        order = elements.argsort()
        self._holders = span_indices(sizes)[order]
        self._firsts, frequencies = find_equal_runs(elements[order])
        element_ids = span_indices(frequencies)
        self._numbers = np.empty_like(element_ids)
        self._numbers[order] = element_ids

        is_common = frequencies >= max(2, len(sizes) / _COMMON_FREQUENCY_DIVISOR)
        self._n_listed = np.where(is_common, 0, frequencies)
        self._bitmaps = np.zeros((len(sizes), -(-is_common.sum() // 64)), np.uint64)
        bits = np.repeat(np.arange(is_common.sum()), frequencies[is_common])
        word_indices = (
            self._holders[is_common[element_ids]] * self._bitmaps.shape[1] + bits // 64
        )
        np.add.at(
            self._bitmaps.ravel(),
            word_indices,
            np.uint64(1) << (bits % 64).view(np.uint64),
        )

    def shared(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the intersection size of set `probe` with each set in `candidates`."""
        common_counts = np.bitwise_count(
            self._bitmaps[candidates] & self._bitmaps[probe]
        )
        element_ids = self._numbers[self._bounds[probe] : self._bounds[probe + 1]]
        postings = self._holders[
            span_positions(self._firsts[element_ids], self._n_listed[element_ids])
        ]
        rare_counts = np.bincount(postings, minlength=len(self.sizes))[candidates]
        return common_counts.sum(axis=1, dtype=np.int64) + rare_counts
