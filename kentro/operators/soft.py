"""Soft clustering with fuzzy c-means and Gaussian mixtures. Coordinates must be in range.

Memberships form a dense points-by-centroids matrix, which is never stored or shuffled. Each task
computes it block by block with NumPy and emits only its weighted sums, one row per centroid.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from kentro.fit import Cluster, Fit, iterate_until_converged
from kentro.frames import create_local_dataframe
from kentro.functions import memberships
from kentro.functions.geometry import XY, Axes
from kentro.functions.search import NearestSearch
from kentro.model import Model
from kentro.operators.blocks import cached_blocks


@dataclass(frozen=True)
class Mixture:
    """Gaussian mixture parameters and the mean log-likelihood per point."""

    ids: list[int]
    shares: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    log_likelihood: float | None = None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per component."""
        rows = zip(
            self.ids,
            self.shares.tolist(),
            self.means.tolist(),
            self.covariances.tolist(),
        )
        return create_local_dataframe(
            spark,
            [(*row, self.log_likelihood) for row in rows],
            "cluster_id int, share double, center array<double>, "
            "covariance array<array<double>>, log_likelihood double",
        )


def fit_fuzzy(
    points: DataFrame,
    init_model: Model,
    tol: float,
    max_iter: int | None = None,
    *,
    axes: Axes = XY,
) -> Fit:
    """Fit fuzzy c-means with exponent 2 (Bezdek, 1981).

    Memberships are inversely proportional to squared distance. Each centroid is updated to the
    mean of all points weighted by squared membership, or left unchanged if those weights are all
    zero. A cluster's `weight` is its total membership.
    """
    if tol == 0 and max_iter is None:
        raise ValueError(
            "a fuzzy fit never wholly rests; give a positive tol or a max_iter"
        )
    with cached_blocks(points, axes) as blocks:

        def update(model: Model) -> dict[int, Cluster]:
            summarize = partial(memberships.fuzzy_sums, centers=model.centers)
            sums = blocks.sum((len(model), 3 + model.dim), summarize)
            return {
                i: Cluster(
                    tuple(t / sum_sq for t in totals) if sum_sq else model[i],
                    int(n),
                    weight,
                )
                for i, (n, weight, sum_sq, *totals) in zip(model, sums.tolist())
            }

        return iterate_until_converged(init_model, update, tol, max_iter)


def fit_gaussian_mixture(
    points: DataFrame, init_model: Model, n_iter: int, ridge: float, *, axes: Axes = XY
) -> Mixture:
    """Fit a Gaussian mixture by expectation-maximization from `init_model`'s non-empty clusters.

    The first of the `n_iter` estimates uses hard assignments. `ridge` is added to the diagonal of
    every covariance matrix to keep it non-singular if a component collapses to a single location.
    """
    if n_iter < 1 or not ridge > 0:
        raise ValueError("n_iter and ridge must be positive")
    dim, ids = len(axes), list(init_model)
    n_stats = 2 + dim + dim * dim
    empty_mixture = Mixture(
        [], np.zeros(0), np.zeros((0, dim)), np.zeros((0, dim, dim))
    )
    if not init_model:
        return empty_mixture
    hard_moments = partial(
        memberships.hard_moments, search=NearestSearch(init_model.centers)
    )
    with cached_blocks(points, axes) as blocks:
        sums = blocks.sum(
            (len(ids), n_stats), partial(hard_moments, origins=0 * init_model.centers)
        )
        if not sums.any():
            return empty_mixture
        # Recompute moments about the means to avoid catastrophic cancellation far from the origin.
        means = sums[:, 2 : 2 + dim] / np.maximum(sums[:, 1:2], 1)
        sums = blocks.sum((len(ids), n_stats), partial(hard_moments, origins=means))
        non_empty = np.flatnonzero(sums[:, 1])
        ids, means, sums = (
            [ids[i] for i in non_empty],
            means[non_empty],
            sums[non_empty],
        )
        for _ in range(n_iter):
            mixture = _estimate_mixture(ids, means, sums, ridge)
            means = mixture.means
            density = memberships.GaussianDensity(
                mixture.shares, means, mixture.covariances, ridge
            )
            sums = blocks.sum((len(ids), n_stats), density.posterior_moments)
    log_likelihood = math.fsum(sums[:, 0]) / math.fsum(sums[:, 1])
    return Mixture(ids, mixture.shares, means, mixture.covariances, log_likelihood)


def _estimate_mixture(
    ids: list[int], origins: np.ndarray, sums: np.ndarray, ridge: float
) -> Mixture:
    """Estimate mixture parameters from moments about `origins` (the M-step).

    Components with zero total membership are retained with a mixing weight of 0.
    """
    dim, weights = origins.shape[1], sums[:, 1]
    moments = sums[:, 2:] / np.where(weights > 0, weights, 1)[:, None]
    offsets = moments[:, :dim]
    second_moments = moments[:, dim:].reshape(-1, dim, dim)
    covariances = (
        second_moments - offsets[:, :, None] * offsets[:, None, :] + ridge * np.eye(dim)
    )
    return Mixture(ids, weights / weights.sum(), origins + offsets, covariances)
