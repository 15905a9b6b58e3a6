"""An R-tree over count vectors, used to generate candidates for set similarity search.

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. Within a
bucket, two sets share at most the smaller count, so the sum of the element-wise minima bounds their
overlap. Applied to a bounding box's upper corner, the same sum bounds the overlap with any set in it.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from kentro.llm.arrays import span_indices

FANOUT = 16
LEAST_GROUPS, MOST_GROUPS = 32, 1024


class _BoundingBoxes(NamedTuple):
    """One level of the tree. Set size is the only axis whose lower bound is useful for pruning."""

    upper: np.ndarray
    least_size: np.ndarray
    most_size: np.ndarray


def count_vectors(
    tokens: np.ndarray, sizes: np.ndarray, n_buckets: int | None = None
) -> np.ndarray:
    """Return a count vector for each consecutive set of hashed `tokens`.

    The overlap bound is tight only when buckets hold few tokens, so by default the number of
    buckets scales with the mean set size.
    """
    n_buckets = n_buckets or int(np.clip(sizes.mean(), LEAST_GROUPS, MOST_GROUPS))
    flat_indices = span_indices(sizes) * n_buckets + (tokens % n_buckets).astype(
        np.int64
    )
    counts = np.bincount(flat_indices, minlength=len(sizes) * n_buckets).reshape(
        -1, n_buckets
    )
    return counts.astype(np.min_scalar_type(counts.max()))


def meets_jaccard_threshold(
    overlap: np.ndarray, size: int, other_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether the sizes and overlap meet the Jaccard threshold, using integer arithmetic."""
    return threshold.denominator * overlap >= threshold.numerator * (
        size + other_size - overlap
    )


class CountTree:
    """A packed R-tree. The children of node `i` start at index `FANOUT * i` in the level below."""

    def __init__(self, points: np.ndarray):
        self._order = _packing_order(points, np.arange(len(points)))
        sizes = points.sum(axis=1, dtype=np.int64)[self._order]
        self._levels = [_BoundingBoxes(points[self._order], sizes, sizes)]
        while len(self._levels[0].upper) > FANOUT:
            children = self._levels[0]
            starts = np.arange(0, len(children.upper), FANOUT)
            parents = _BoundingBoxes(
                np.maximum.reduceat(children.upper, starts),
                np.minimum.reduceat(children.least_size, starts),
                np.maximum.reduceat(children.most_size, starts),
            )
            self._levels.insert(0, parents)

    def search(
        self, point: np.ndarray, threshold: Fraction, max_size: int
    ) -> np.ndarray:
        """Return the indices of candidate sets with at most `max_size` tokens, best bound first."""
        size = int(point.sum())
        nodes = np.zeros(1, np.int64)
        for boxes in self._levels:
            nodes = (FANOUT * nodes[:, None] + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(boxes.upper)]
            nodes = nodes[boxes.least_size[nodes] <= max_size]
            minima = np.minimum(boxes.upper.take(nodes, axis=0), point)
            max_overlap = minima.sum(axis=1, dtype=np.min_scalar_type(size)).astype(
                np.int64
            )
            max_overlap = np.minimum(max_overlap, boxes.most_size[nodes])
            other_size = np.maximum(max_overlap, boxes.least_size[nodes])
            is_candidate = meets_jaccard_threshold(
                max_overlap, size, other_size, threshold
            )
            nodes = nodes[is_candidate]
            min_diff = (other_size - 2 * max_overlap)[is_candidate]
        return self._order[nodes[np.argsort(min_diff, kind="stable")]]


def _packing_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points by recursively splitting along the highest-variance axis at node boundaries."""
    if len(indices) <= FANOUT:
        return indices
    axis = points[indices].var(axis=0, dtype=np.float32).argmax()
    indices = indices[np.argsort(points[indices, axis], kind="stable")]
    split = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [_packing_order(points, part) for part in np.split(indices, [split])]
    )
