"""Model selection across initializations and values of k. Coordinates must be in range.

Candidate models are always fitted together, so adding more costs computation but no extra scans.
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr

from kentro.fit import Fit
from kentro.functions.draws import DEFAULT_SEED, derive_salt, uniform
from kentro.functions.geometry import XY, Axes
from kentro.model import Model
from kentro.operators.assign import assign_to_each, assign_to_own, label_points
from kentro.operators.averaging import cached_coordinates
from kentro.operators.joins import join_local_values
from kentro.operators.lloyd import fit_many, lloyd_step
from kentro.operators.seeding import Trial, init_kmeanspp_trials

# Relative tolerance for treating costs as tied, since summation order affects rounding.
COST_TIE_TOLERANCE = 1e-9
# Minimum Jaccard similarity for a cluster to count as recovered (Hennig, 2007).
MIN_RECOVERY_OVERLAP = 0.75


class Candidate(NamedTuple):
    """A fit and the sum of squared distances to its final centroids."""

    fit: Fit
    cost: float


def compare_starts(
    points: DataFrame,
    starts: Mapping[Hashable, Model],
    tol: float,
    max_iter: int | None = None,
    *,
    axes: Axes = XY,
) -> dict[Hashable, Candidate]:
    """Fit each initial model and compute its final cost. Empty input yields no candidates."""
    names = list(starts)
    with cached_coordinates(points, axes) as (coords, axes):
        fits = fit_many(
            coords, dict(enumerate(starts.values())), tol, max_iter, axes=axes
        )
        models = {model_no: fit.model for model_no, fit in fits.items() if fit.model}
        assigned = assign_to_each(coords, models, axes)
        costs = (
            assigned.groupBy("model_no").agg(expr("sum(distance * distance)")).collect()
        )
    return {
        names[model_no]: Candidate(fits[model_no], cost)
        for model_no, cost in sorted(costs)
    }


def select_best_per_k(candidates: Mapping[str, Candidate]) -> dict[int, str]:
    """Return the name of the lowest-cost candidate for each initial k, breaking ties by name."""
    best = {}
    for k in {len(candidate.fit.start) for candidate in candidates.values()}:
        costs = {
            name: c.cost for name, c in candidates.items() if len(c.fit.start) == k
        }
        tie_threshold = min(costs.values()) * (1 + COST_TIE_TOLERANCE)
        best[k] = min(name for name, cost in costs.items() if cost <= tie_threshold)
    return best


def find_elbow(costs: Mapping[int, float]) -> int | None:
    """Return the interior k whose cost is farthest below the line between the curve's endpoints."""
    if len(costs) < 3:
        return None
    min_k, *interior_ks, max_k = sorted(costs)
    slope = (costs[max_k] - costs[min_k]) / (max_k - min_k)
    return max(interior_ks, key=lambda k: costs[min_k] + slope * (k - min_k) - costs[k])


def cluster_stability(
    points: DataFrame,
    model: Model,
    n_trials: int,
    tol: float,
    max_iter: int | None = None,
    seed: int = DEFAULT_SEED,
    *,
    axes: Axes = XY,
    key: str = "point_id",
) -> DataFrame:
    """Estimate the stability of each non-empty cluster of `model` by refitting on subsamples.

    Each trial fits a random half of the points from its own k-means++ initialization. A cluster's
    score in a trial is its highest Jaccard similarity to any refitted cluster on that subsample.
    """

    def subsample(df: DataFrame) -> DataFrame:
        replicated = df.selectExpr(
            "*", f"explode(sequence(0, {n_trials - 1})) AS model_no"
        )
        return replicated.filter(
            uniform(derive_salt(seed, "half"), "model_no", key) < 0.5
        )

    trials = [
        Trial(derive_salt(seed, "trial", model_no), power=2)
        for model_no in range(n_trials)
    ]
    with cached_coordinates(points, axes, key) as (coords, cached_axes):
        clusters = lloyd_step(coords, model, 0.0, cached_axes).clusters
        trial_seeds = init_kmeanspp_trials(
            subsample(coords),
            max(len(clusters), 1),
            trials,
            axes=cached_axes,
            key=key,
            own_points=True,
        )
        models = {
            model_no: seeds.model for model_no, seeds in enumerate(trial_seeds) if seeds
        }
        fits = fit_many(
            subsample(coords), models, tol, max_iter, axes=cached_axes, own_points=True
        )
    sizes = {cluster_id: [cluster.n_points] for cluster_id, cluster in clusters.items()}
    labelled = label_points(points, model, axes).withColumnRenamed(
        "cluster_id", "original_id"
    )
    reassigned = assign_to_own(
        subsample(labelled), {n: fit.model for n, fit in fits.items()}, axes
    )
    scores = _overlap_scores(reassigned)
    return join_local_values(scores, "cluster_id", sizes, ["size"]).select(
        "cluster_id",
        col("size").cast("long").alias("n_points"),
        *scores.columns[1:],
        (col("mean_jaccard") >= MIN_RECOVERY_OVERLAP).alias("is_stable"),
    )


def _overlap_scores(reassigned: DataFrame) -> DataFrame:
    """Aggregate each `original_id`'s best Jaccard similarity to a `cluster_id` across trials."""
    intersection = col("count")
    original_size, refit_size = (
        F.sum(intersection).over(Window.partitionBy("model_no", id_col))
        for id_col in ("original_id", "cluster_id")
    )
    return (
        reassigned.groupBy("model_no", "original_id", "cluster_id")
        .count()
        .withColumn(
            "overlap", intersection / (original_size + refit_size - intersection)
        )
        .groupBy("model_no", "original_id")
        .agg(F.max("overlap").alias("overlap"))
        .groupBy(col("original_id").alias("cluster_id"))
        .agg(
            count("*").alias("n_trials"),
            count_if(col("overlap") >= MIN_RECOVERY_OVERLAP).alias("n_recovered"),
            avg("overlap").alias("mean_jaccard"),
            F.min("overlap").alias("min_jaccard"),
        )
    )
