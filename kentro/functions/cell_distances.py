"""Mean distances between groups of points, estimated from the means and variances of cells."""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from kentro.functions.search import distances

# Number of distances to hold in memory per block.
_BLOCK_VALUES = 1 << 18


class CellStats(NamedTuple):
    """Per-cell point count, mean and variance (mean squared distance to the mean)."""

    counts: np.ndarray
    centers: np.ndarray
    variances: np.ndarray

    def take(self, rows: np.ndarray | slice) -> CellStats:
        return CellStats(*(values[rows] for values in self))

    def blocks(self, n_targets: int) -> Iterator[CellStats]:
        """Yield blocks small enough to compute distances to `n_targets` points at once."""
        block_size = max(1, _BLOCK_VALUES // n_targets)
        return (
            self.take(slice(start, start + block_size))
            for start in range(0, len(self.counts), block_size)
        )

    def united(self, groups: np.ndarray) -> CellStats:
        """Merge the cells into one per group. Group ids must be consecutive, starting at 0."""
        counts = np.bincount(groups, self.counts)
        weights = self.counts / counts[groups]
        centers = np.column_stack(
            [np.bincount(groups, weights * axis) for axis in self.centers.T]
        )
        second_moments = self.variances + distances(self.centers, centers[groups]) ** 2
        return CellStats(
            counts.astype(np.int64),
            centers,
            np.bincount(groups, weights * second_moments),
        )

    def coarsened(self, n_cells: int) -> CellStats:
        """Reduce to at most `n_cells` cells by repeatedly bisecting the highest-scatter group."""
        groups = np.zeros(len(self.counts), int)
        split_heap = []

        def push_split(group: int) -> None:
            members = np.flatnonzero(groups == group)
            counts, centers, _ = self.take(members)
            offsets = centers - np.average(centers, axis=0, weights=counts)
            axis_scatter = counts @ offsets**2
            above_mean = members[offsets[:, axis_scatter.argmax()] > 0]
            if 0 < len(above_mean) < len(members):
                heapq.heappush(
                    split_heap, (-axis_scatter.sum() * counts.sum(), group, above_mean)
                )

        push_split(0)
        while split_heap and (new_group := groups.max() + 1) < n_cells:
            _, parent_group, above_mean = heapq.heappop(split_heap)
            groups[above_mean] = new_group
            push_split(parent_group)
            push_split(new_group)
        return self.united(groups)

    def mean_distances(
        self, others: CellStats, group_starts: Sequence[int] = (0,)
    ) -> np.ndarray:
        """Estimate the mean distance from each cell to each group of cells in `others`.

        `group_starts` holds the index of each group's first cell.
        """
        # Only variance perpendicular to the line between two cells increases their mean distance.
        perpendicular_fraction = 1 - 1 / self.centers.shape[1]
        totals = []
        for block in self.blocks(len(others.counts)):
            sq_distances = distances(block.centers[:, None], others.centers) ** 2
            sq_distances += perpendicular_fraction * (
                block.variances[:, None] + others.variances
            )
            totals.append(
                np.add.reduceat(
                    np.sqrt(sq_distances) * others.counts, group_starts, axis=1
                )
            )
        return np.vstack(totals) / np.add.reduceat(others.counts, group_starts)


class Sketches:
    """A summary of each cluster as a few cells, which must be sorted by `cluster_ids`."""

    def __init__(self, cluster_ids: np.ndarray, cells: CellStats):
        self._ids, self._groups = np.unique(cluster_ids, return_inverse=True)
        self._cells, self._clusters = cells, cells.united(self._groups)

    def least_mean_distances(self, cells: CellStats, cluster_id: int) -> np.ndarray:
        """Return each cell's minimum mean distance to another cluster, or inf if there is none."""
        is_candidate = self._rivals(cells, cluster_id)[self._groups]
        if not is_candidate.any():
            return np.full(len(cells.counts), np.inf)
        _, group_starts = np.unique(self._groups[is_candidate], return_index=True)
        return cells.mean_distances(self._cells.take(is_candidate), group_starts).min(
            axis=1
        )

    def _rivals(self, cells: CellStats, cluster_id: int) -> np.ndarray:
        """Return a mask of the other clusters that could be nearest to any of `cells`.

        The mean distance is bounded below by the distance to the mean, and above by the root mean
        square distance.
        """
        is_other = self._ids != cluster_id
        is_candidate = np.zeros(len(self._ids), bool)
        for block in cells.blocks(len(self._ids)):
            lower_bound = distances(block.centers[:, None], self._clusters.centers) ** 2
            upper_bound = (
                lower_bound + self._clusters.variances + block.variances[:, None]
            )
            is_candidate |= (
                lower_bound
                <= np.where(is_other, upper_bound, np.inf).min(axis=1)[:, None]
            ).any(axis=0)
        return is_candidate & is_other
