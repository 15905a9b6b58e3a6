"""Exact nearest-centroid search over one Arrow batch, for models too wide to unroll in SQL.

Fast paths only prune candidate centroids. Every reported distance is computed term by term, in the
same order as the SQL expression, so both assignment paths give bit-identical results.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa

# Number of distances per block, sized to fit in the CPU cache.
_BLOCK_VALUES = 1 << 16
# Relative margin for pruning a centroid, set well above floating-point error.
_MARGIN = 1e-11
# 2D models with a centroid count in this range use a grid index. Cells with more than
# `_GRID_CANDIDATES` candidates store none and fall back to the full search.
_GRID_SIZES = range(128, 20_001)
_GRID_CANDIDATES = 96


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert arrays of `dim` doubles to matrix rows. Nulls and wrong-length arrays become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    has_valid_length = vectors.value_lengths().to_numpy(zero_copy_only=False) == dim
    if has_valid_length.all():
        return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
    matrix = np.full((len(vectors), dim), np.nan)
    matrix[has_valid_length] = to_matrix(vectors.filter(has_valid_length), dim)
    return matrix


def distances(a: np.ndarray, b: np.ndarray, metric: str = "euclidean") -> np.ndarray:
    """Compute distances between two broadcastable arrays with coordinates on the last axis."""
    total = 0.0
    with np.errstate(over="ignore", invalid="ignore"):
        for axis in range(a.shape[-1]):
            p, q = a[..., axis], b[..., axis]
            if metric == "negative_dot":
                total -= p * q
            elif metric == "city_block":
                total += np.abs(p - q)
            else:
                total += np.square(p - q)
        return np.sqrt(total) if metric == "euclidean" else total


def nearest_except(
    points: np.ndarray, centers: np.ndarray, excluded_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid index and distance, skipping its excluded centroid."""
    nearest = np.zeros(len(points), int)
    min_distances = np.full(len(points), np.inf)
    for index, center in enumerate(centers):
        candidate_distances = distances(points, center)
        is_nearer = (candidate_distances < min_distances) & (excluded_indices != index)
        nearest[is_nearer], min_distances[is_nearer] = (
            index,
            candidate_distances[is_nearer],
        )
    return nearest, min_distances


class NearestSearch:
    """Finds the row of `centers` nearest to each point, breaking ties by lowest index."""

    def __init__(self, centers: np.ndarray, metric: str = "euclidean"):
        self.metric = metric
        self.rows = np.sort(np.unique(centers, axis=0, return_index=True)[1])
        self.centers = centers[self.rows]
        is_euclidean_2d = metric == "euclidean" and centers.shape[1] == 2
        self.grid = (
            _GridIndex(self.centers)
            if is_euclidean_2d and len(self.rows) in _GRID_SIZES
            else None
        )

    def __call__(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid index and distance.

        The index is undefined where the distance is not finite.
        """
        nearest = self.grid.search(points) if self.grid else np.full(len(points), -1)
        stages = (
            [self._screen, self._compare]
            if self.metric == "euclidean"
            else [self._compare]
        )
        block_size = max(1, _BLOCK_VALUES // len(self.centers))
        for stage in stages:
            unassigned = np.flatnonzero(nearest < 0)
            for start in range(0, len(unassigned), block_size):
                block_rows = unassigned[start : start + block_size]
                nearest[block_rows] = stage(points[block_rows])
        return self.rows[nearest], distances(points, self.centers[nearest], self.metric)

    def _screen(self, points: np.ndarray) -> np.ndarray:
        """Find the nearest centroids with a single matrix multiplication.

        Return -1 where rounding error could hide a nearer or tied centroid.
        """
        with np.errstate(over="ignore", invalid="ignore"):
            sq_norms = np.einsum("ij,ij->i", self.centers, self.centers)
            scores = (-2 * points) @ self.centers.T
            scores += sq_norms * (1 - _MARGIN)
            rows = np.arange(len(points))
            best = scores.argmin(axis=1)
            error_bound = (
                2 * _MARGIN * (sq_norms[best] + np.einsum("ij,ij->i", points, points))
            )
            threshold = scores[rows, best] + error_bound + sys.float_info.min
            scores[rows, best] = np.inf
            return np.where(scores.min(axis=1) > threshold, best, -1)

    def _compare(self, points: np.ndarray) -> np.ndarray:
        return distances(points[:, None], self.centers, self.metric).argmin(axis=1)


class _GridIndex:
    """A 2D grid index. Each cell lists the centroids that could be nearest to a point inside it."""

    def __init__(self, centers: np.ndarray):
        self.centers = centers
        self.side = min(int(np.sqrt(2 * len(centers))), 128)
        self.edges = np.quantile(centers, np.linspace(0, 1, self.side + 1), axis=0).T
        gap_below = self.edges[:, :-1, None] - centers.T[:, None]
        gap_above = centers.T[:, None] - self.edges[:, 1:, None]
        min_sq_x, min_sq_y = np.ascontiguousarray(
            np.maximum(np.maximum(gap_below, gap_above), 0) ** 2
        )
        max_sq_x, max_sq_y = np.ascontiguousarray(np.minimum(gap_below, gap_above) ** 2)
        counts, candidates = [], []
        for cell_min_sq_x, cell_max_sq_x in zip(min_sq_x, max_sq_x):
            upper_bound = (cell_max_sq_x + max_sq_y).min(axis=1, keepdims=True)
            is_candidate = cell_min_sq_x + min_sq_y <= upper_bound * (1 + _MARGIN)
            is_candidate[is_candidate.sum(axis=1) > _GRID_CANDIDATES] = False
            counts.append(is_candidate.sum(axis=1))
            candidates.append(np.flatnonzero(is_candidate) % len(centers))
        self.counts = np.concatenate(counts)
        self.starts = np.cumsum(self.counts) - self.counts
        self.candidates = np.concatenate(candidates).astype(np.int32)

    def search(self, points: np.ndarray) -> np.ndarray:
        """Return nearest centroid indices; -1 outside the grid or in cells with no candidates."""
        i, j = (
            np.searchsorted(edges, values) - 1
            for edges, values in zip(self.edges, points.T)
        )
        cell = i * self.side + j
        rows = np.flatnonzero((np.minimum(i, j) >= 0) & (np.maximum(i, j) < self.side))
        rows = rows[self.counts[cell[rows]] > 0]
        nearest = np.full(len(points), -1)
        min_distances = np.full(len(points), np.inf)
        offset = 0
        while len(rows):
            candidate = self.candidates[self.starts[cell[rows]] + offset]
            candidate_distances = distances(
                points.take(rows, axis=0), self.centers.take(candidate, axis=0)
            )
            is_nearer = candidate_distances < min_distances[rows]
            nearest[rows[is_nearer]], min_distances[rows[is_nearer]] = (
                candidate[is_nearer],
                candidate_distances[is_nearer],
            )
            offset += 1
            rows = rows[self.counts[cell[rows]] > offset]
        return nearest
