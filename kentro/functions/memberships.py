"""Membership-weighted sums over one block of points. Results have one row per centroid."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from kentro.functions.moments import MEMBER_HASH_BITS
from kentro.functions.search import NearestSearch

# Number of offsets per chunk, sized to fit in the CPU cache.
_CHUNK_VALUES = 1 << 15
# Fibonacci hashing multiplier: 2**64 divided by the golden ratio, odd with well-distributed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def nearest_sums(block: np.ndarray, search: NearestSearch, k: int) -> np.ndarray:
    """Return each centroid's point count, weight, cost, fingerprint and weighted coordinate sums.

    An optional column of `block` after the coordinates holds weights. Points with no finite
    distance are counted in an extra row after the `k` centroids.
    """
    dim = search.centers.shape[1]
    points = block[:, :dim]
    weights = block[:, dim:].prod(axis=1)
    nearest, distance = search(points)
    nearest[~np.isfinite(distance)] = k
    costs = weights * distance * distance
    terms = [None, weights, costs, location_hashes(points), *(weights * points.T)]
    return np.column_stack([np.bincount(nearest, term, k + 1) for term in terms])


def location_hashes(points: np.ndarray) -> np.ndarray:
    """Hash each point to a small integer. The sum over a cluster is its membership fingerprint."""
    hashes = np.zeros(len(points), np.uint64)
    for axis in points.T:
        hashes += axis.view(np.uint64)
        hashes ^= hashes >> 32
        hashes *= _HASH_MULTIPLIER
    hashes ^= hashes >> 32
    return (hashes * _HASH_MULTIPLIER).view(np.int64) >> 64 - MEMBER_HASH_BITS


def fuzzy_sums(block: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Compute the fuzzy c-means partial sums for each centroid.

    Columns are the count of points with nonzero membership, the total membership, the total squared
    membership, and the coordinate sums weighted by squared membership.
    """
    total = 0.0
    for points in _iter_transposed_chunks(block, centers):
        sq_distances = np.square(points - centers[:, :, None]).sum(axis=1)
        # Ratios to the minimum distance cannot overflow, and a point that coincides with a
        # centroid gets membership only in centroids at distance zero.
        ratios = np.divide(
            sq_distances.min(axis=0),
            sq_distances,
            np.ones_like(sq_distances),
            where=sq_distances > 0,
        )
        memberships = ratios / ratios.sum(axis=0)
        weights = memberships * memberships
        counts = np.count_nonzero(memberships, axis=1)
        total += np.column_stack(
            [counts, memberships.sum(axis=1), weights.sum(axis=1), weights @ points.T]
        )
    return total


def hard_moments(
    block: np.ndarray, search: NearestSearch, origins: np.ndarray
) -> np.ndarray:
    """Compute `_weighted_moments` about `origins` using hard nearest-centroid assignments."""
    total = 0.0
    for points in _iter_transposed_chunks(block, origins):
        nearest, _ = search(points.T)
        memberships = (nearest == np.arange(len(origins))[:, None]).astype(float)
        total += _weighted_moments(
            points - origins[:, :, None], memberships, np.zeros(len(nearest))
        )
    return total


class GaussianDensity:
    """A Gaussian mixture with precomputed density terms. Variances are at least `min_variance`."""

    def __init__(
        self,
        weights: np.ndarray,
        means: np.ndarray,
        covariances: np.ndarray,
        min_variance: float,
    ):
        variances, eigenvectors = np.linalg.eigh(covariances)
        variances = np.maximum(variances, min_variance)
        self.means = means
        self.whiten = eigenvectors.transpose(0, 2, 1) / np.sqrt(variances)[:, :, None]
        with np.errstate(divide="ignore"):
            self.log_peak = (
                np.log(weights) - np.log(2 * np.pi * variances).sum(axis=1) / 2
            )

    def posterior_moments(self, block: np.ndarray) -> np.ndarray:
        """Return `_weighted_moments` about the means, using posteriors computed in log space."""
        total = 0.0
        for points in _iter_transposed_chunks(block, self.means):
            offsets = points - self.means[:, :, None]
            log_joint = (
                self.log_peak[:, None]
                - np.square(self.whiten @ offsets).sum(axis=1) / 2
            )
            max_log_joint = log_joint.max(axis=0)
            joint = np.exp(log_joint - max_log_joint)
            density = joint.sum(axis=0)
            total += _weighted_moments(
                offsets, joint / density, max_log_joint + np.log(density)
            )
        return total


def _iter_transposed_chunks(
    block: np.ndarray, centers: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield chunks of `block`, transposed to one row per axis."""
    chunk_size = max(1, _CHUNK_VALUES // centers.size)
    return (
        block[start : start + chunk_size].T
        for start in range(0, len(block), chunk_size)
    )


def _weighted_moments(
    offsets: np.ndarray, memberships: np.ndarray, log_density: np.ndarray
) -> np.ndarray:
    """Return the weighted log-density sum and the offsets' zeroth, first and second moment sums."""
    weighted_offsets = offsets * memberships[:, None, :]
    second_moments = (weighted_offsets @ offsets.transpose(0, 2, 1)).reshape(
        len(memberships), -1
    )
    return np.column_stack(
        [
            memberships @ log_density,
            memberships.sum(axis=1),
            weighted_offsets.sum(axis=2),
            second_moments,
        ]
    )
