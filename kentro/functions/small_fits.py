"""Vectorized Lloyd's algorithm for fitting many small groups within a single task."""

from __future__ import annotations

import numpy as np

from kentro.functions.search import distances


def fit_small_groups(
    points: np.ndarray,
    point_group: np.ndarray,
    centers: np.ndarray,
    center_group: np.ndarray,
    tol: float,
    max_iter: int | None,
    min_gain: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each centroid's final location, last point count and group iteration count.

    Groups are numbered from 0, and `centers` is ordered by group and then cluster id. A point count
    of 0 marks an empty cluster that was dropped. Points are filtered out as their groups finish.
    """
    centers, k = centers.copy(), len(centers)
    group_k = np.bincount(center_group)
    group_offsets = np.cumsum(group_k) - group_k
    n_points = np.zeros(k, np.int64)
    n_iter = np.zeros(len(group_k), np.int32)
    # Sort by descending centroid count, so the points whose group has a given slot form a prefix.
    order = np.argsort(-group_k[point_group], kind="stable")
    points, point_group = points[order], point_group[order]
    active = np.bincount(point_group, minlength=len(group_k)) > 0
    while len(points):
        offsets = group_offsets[point_group]
        point_k = group_k[point_group]
        nearest, min_dists = offsets.copy(), np.full(len(points), np.inf)
        for slot, end in enumerate(np.searchsorted(-point_k, -np.arange(point_k[0]))):
            dists = distances(points[:end], centers.take(offsets[:end] + slot, axis=0))
            np.copyto(
                nearest[:end], offsets[:end] + slot, where=dists < min_dists[:end]
            )
            np.minimum(min_dists[:end], dists, out=min_dists[:end])
        counts = np.bincount(nearest, minlength=k)
        nonempty, updated = counts > 0, active[center_group]
        means = np.column_stack(
            [np.bincount(nearest, coords, k)[nonempty] for coords in points.T]
        )
        means /= counts[nonempty, None]
        shifts = distances(means, centers[nonempty])
        group_ids = center_group[nonempty]
        centers[updated], n_points[updated] = np.inf, counts[updated]
        centers[nonempty] = means
        n_iter[active] += 1
        gain = np.bincount(group_ids, counts[nonempty] * shifts**2, len(group_k))
        cost = np.bincount(point_group, min_dists**2, len(group_k))
        moved = np.bincount(group_ids, shifts > tol, len(group_k)) > 0
        active = moved & (gain >= min_gain * cost) & (n_iter != max_iter)
        point_mask = active[point_group]
        points, point_group = points[point_mask], point_group[point_mask]
    return centers, n_points, n_iter[center_group]
