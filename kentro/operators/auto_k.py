"""Select the number of clusters automatically while fitting low-dimensional points.

Clusters are modeled as Gaussians, each with its own covariance, and scored by the Bayesian
information criterion (BIC), as in Pelleg and Moore, 2000. Count, mean and scatter matrix are
sufficient statistics for the score and can be combined across clusters, so merging never rescans
the points. Coordinates must be in range.
"""

from __future__ import annotations

import math
import sys
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from kentro.frames import create_local_dataframe
from kentro.functions.geometry import XY, Axes, vector_sql
from kentro.functions.mergers import iter_min_cost_merges
from kentro.functions.moments import mean_vector
from kentro.model import Model
from kentro.operators.assign import assign_nearest
from kentro.operators.averaging import cached_coordinates
from kentro.operators.lloyd import fit_lloyd

# Lloyd iterations to run on newly split centroids before their clusters are scored.
_REFINEMENT_ITERATIONS = 2


class _ClusterStats(NamedTuple):
    """Sizes, means and scatter matrices, with one entry per cluster along the first axis."""

    n_points: np.ndarray
    centers: np.ndarray
    scatters: np.ndarray

    def take(self, indices: np.ndarray | list[int]) -> _ClusterStats:
        return _ClusterStats(*(values[indices] for values in self))

    def united(self, others: _ClusterStats) -> _ClusterStats:
        """Return the statistics of this single cluster merged with each cluster in `others`."""
        n_points = self.n_points + others.n_points
        deltas = others.centers - self.centers
        weights = others.n_points / n_points
        between_scatter = np.einsum(
            "k,ki,kj->kij", self.n_points * weights, deltas, deltas
        )
        centers = self.centers + weights[:, None] * deltas
        return _ClusterStats(
            n_points, centers, self.scatters + others.scatters + between_scatter
        )

    def halves(self) -> np.ndarray:
        """Split each center in two, one standard deviation either way along its principal axis."""
        variances, eigenvectors = np.linalg.eigh(
            self.scatters / self.n_points[:, None, None]
        )
        offsets = np.sqrt(np.maximum(variances[:, -1:], 0.0)) * eigenvectors[:, :, -1]
        return np.vstack([self.centers - offsets, self.centers + offsets])

    @property
    def costs(self) -> np.ndarray:
        return np.trace(self.scatters, axis1=1, axis2=2)


class _Criterion:
    """Computes per-cluster BIC scores for one dataset; a lower sum is better."""

    def __init__(self, initial_stats: _ClusterStats):
        self.total = initial_stats.n_points.sum()
        dim = initial_stats.centers.shape[1]
        self.penalty = (1 + dim + dim * (dim + 1) / 2) * math.log(self.total)
        # Regularize each cluster with one pseudo-observation of pooled variance to keep scores finite.
        pooled_variance = initial_stats.costs.sum() / (self.total * dim)
        self.prior = (pooled_variance + sys.float_info.min) * np.eye(dim)

    def __call__(self, clusters: _ClusterStats) -> np.ndarray:
        n_points = clusters.n_points
        covariances = (clusters.scatters + self.prior) / n_points[:, None, None]
        log_dets = np.linalg.slogdet(2 * math.pi * math.e * covariances).logabsdet
        return self.penalty + n_points * (log_dets - 2 * np.log(n_points / self.total))


def fit_auto_k(
    points: DataFrame, start: Model, tol: float, *, axes: Axes = XY
) -> DataFrame:
    """Split every cluster, merge pairs that lower the BIC and refit, until the BIC stops improving.

    Only fully fitted models are compared, and the best is returned. In one iteration the number of
    clusters can double or decrease by any amount; it has no upper bound. Returns `cluster_id,
    center, n_points, rms_radius`, and the model's `k` and `bic` on every row.
    """
    rows = []
    with cached_coordinates(points, axes) as (coordinates, axes):

        def refit(centers: np.ndarray, max_iter: int | None = None) -> _ClusterStats:
            fit = fit_lloyd(
                coordinates, Model(enumerate(centers)), tol, max_iter, axes=axes
            )
            return _compute_cluster_stats(coordinates, fit.model, axes)

        if initial_stats := _compute_cluster_stats(coordinates, start, axes):
            criterion = _Criterion(initial_stats)
            best = refit(_merge_clusters(initial_stats, criterion))
            while True:
                candidate = refit(
                    _merge_clusters(
                        refit(best.halves(), _REFINEMENT_ITERATIONS), criterion
                    )
                )
                if not _improves(criterion(candidate).sum(), criterion(best).sum()):
                    break
                best = candidate
            radii = np.sqrt(best.costs / best.n_points)
            scores = criterion(best)
            summaries = zip(
                best.centers.tolist(), best.n_points.tolist(), radii.tolist()
            )
            rows = [
                (i, *summary, len(scores), scores.sum())
                for i, summary in enumerate(summaries)
            ]
    schema = "cluster_id int, center array<double>, n_points bigint, rms_radius double"
    return create_local_dataframe(
        points.sparkSession, rows, f"{schema}, k int, bic double"
    )


def _improves(score: float, best_score: float) -> bool:
    """Return whether `score` is below `best_score` by more than floating-point summation error."""
    return score < best_score and not math.isclose(score, best_score)


def _compute_cluster_stats(
    points: DataFrame, model: Model, axes: Axes
) -> _ClusterStats | None:
    covariance = vector_sql(
        vector_sql(f"covar_pop({a}, {b})" for a in axes) for b in axes
    )
    clusters = (
        assign_nearest(points, model, axes)
        .groupBy("cluster_id")
        .agg(count("*"), mean_vector(axes), expr(covariance))
    )
    if not (rows := sorted(clusters.collect())):
        return None
    _, n_points, centers, covariances = map(np.array, zip(*rows))
    return _ClusterStats(n_points, centers, n_points[:, None, None] * covariances)


def _merge_clusters(clusters: _ClusterStats, criterion: _Criterion) -> np.ndarray:
    """Greedily merge the best pair until no merge lowers the BIC; return the remaining centers."""
    clusters = _ClusterStats(*map(np.copy, clusters))
    scores, removed_indices = criterion(clusters), []

    def compute_merge_costs(index: int, other_indices: np.ndarray) -> np.ndarray:
        candidates = clusters.take([index]).united(clusters.take(other_indices))
        return criterion(candidates) - scores[index] - scores[other_indices]

    for target, source, merge_cost in iter_min_cost_merges(
        len(scores), compute_merge_costs
    ):
        if not merge_cost < 0:
            break
        merged = clusters.take([target]).united(clusters.take([source]))
        for values, (value,) in zip([scores, *clusters], [criterion(merged), *merged]):
            values[target] = value
        removed_indices.append(source)
    return np.delete(clusters.centers, removed_indices, axis=0)
