"""Nearest-centroid classification and novelty detection. Coordinates must be in range."""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    expr,
    isnotnull,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from kentro.frames import cached
from kentro.functions.draws import DEFAULT_SEED, random_bits, derive_salt, uniform
from kentro.functions.geometry import XY, Axes, doubles_sql, vector_axes
from kentro.model import Model
from kentro.operators.assign import UNASSIGNED, assign_nearest
from kentro.operators.averaging import cached_coordinates
from kentro.operators.grouped import assign_per_group, fit_per_group
from kentro.operators.joins import join_local_values
from kentro.operators.large_models import assign_named
from kentro.operators.lloyd import cluster_means, fit_lloyd
from kentro.operators.quantiles import UNKNOWN, exact_percentile
from kentro.sources.scratch import ScratchFolder, materialize, new_path

logger = logging.getLogger(__name__)

# A class's prototypes have converged when an iteration lowers its cost by less than this fraction.
_MIN_GAIN = 1e-4
# Maximum absolute drop in accuracy allowed for the prototypes compared with the class means.
MAX_ACCURACY_LOSS = 0.02
_RANDOM_STARTS = 5
# Number of hash buckets per prototype used to select a class's candidate centers.
_BUCKETS_PER_PROTOTYPE = 16


def class_means(points: DataFrame, label: str, axes: Axes) -> DataFrame:
    """Return the `center` and `n_points` of each non-null `label`."""
    return cluster_means(points.filter(isnotnull(label)), label, axes)


def classify(
    points: DataFrame, centroids: DataFrame, label: str, axes: Axes, key: str
) -> DataFrame:
    """Add `predicted`, the `label` of the nearest `center` in `centroids`, and the `distance`."""
    class_centers = centroids.select(col(label).alias("predicted"), "center")
    return assign_named(
        points, class_centers, "predicted", axes, vector_axes("center", len(axes)), key
    )


def accuracy(
    points: DataFrame, centroids: DataFrame, label: str, axes: Axes, key: str
) -> float:
    """Return the fraction of labelled points that `classify` predicts correctly."""
    classified = classify(points.filter(isnotnull(label)), centroids, label, axes, key)
    is_correct = (col("predicted") == col(label)).cast("double")
    return classified.agg(avg(is_correct)).first()[0] or 0.0


def fit_class_prototypes(
    points: DataFrame,
    label: str,
    per_class: int,
    axes: Axes,
    key: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster each class independently and return `label, prototype_no, center`.

    A class gets fewer than `per_class` prototypes only if it has fewer distinct points. Initial
    centers are sampled uniformly, since weighting by distance would favour mislabelled points.
    While accuracy is more than `MAX_ACCURACY_LOSS` below the class-means baseline, the fit is
    retried with other random initializations, and finally with one seeded from the class means.
    Every attempt can fail when classes overlap on a few distinct points. In that case the most
    accurate prototypes are returned and a warning is logged.
    """
    spark = points.sparkSession
    feature_axes = vector_axes("vector", len(axes))
    labelled = points.filter(isnotnull(label)).selectExpr(
        key, label, f"{doubles_sql(axes)} AS vector"
    )
    with ScratchFolder(spark) as scratch, cached(labelled):
        means = class_means(labelled, label, feature_axes)
        baseline_score = accuracy(labelled, means, label, feature_axes, key)
        priorities = (
            uniform(derive_salt(seed, attempt), key)
            for attempt in range(_RANDOM_STARTS)
        )
        random_inits = (
            _select_bucket_candidates(labelled, label, per_class, priority)
            for priority in priorities
        )
        best_prototypes, best_score = None, -math.inf
        for candidates in itertools.chain(
            random_inits, [_with_max_priority(means, label)]
        ):
            prototypes = _fit_prototypes(
                labelled, candidates, label, per_class, feature_axes, key, scratch
            )
            if (
                score := accuracy(labelled, prototypes, label, feature_axes, key)
            ) > best_score:
                best_prototypes, best_score = prototypes, score
            if best_score >= baseline_score - MAX_ACCURACY_LOSS:
                break
        else:
            logger.warning(
                "prototypes get %.3f right, but class means %.3f",
                best_score,
                baseline_score,
            )
        renamed = best_prototypes.withColumnRenamed("cluster_id", "prototype_no")
        return materialize(renamed, new_path(spark, "prototypes"))


def _fit_prototypes(
    points: DataFrame,
    candidates: DataFrame,
    label: str,
    k: int,
    axes: Axes,
    key: str,
    scratch: ScratchFolder,
) -> DataFrame:
    """Fit the top candidates, reseeding classes with under `k` prototypes from their farthest points."""
    options = {
        "axes": axes,
        "center_axes": vector_axes("center", len(axes)),
        "key": key,
    }
    has_distinct_points = F.min(xxhash64("vector")) != F.max(xxhash64("vector"))
    previous_cost = math.inf
    while True:
        initial_centroids = scratch.materialize(
            _rank_top_candidates(candidates, label, k)
        )
        fitted = fit_per_group(
            points, initial_centroids, label, 0.0, min_gain=_MIN_GAIN, **options
        )
        fitted = scratch.materialize(fitted.select(label, "cluster_id", "center"))
        assigned = assign_per_group(points, fitted, label, **options)
        cluster_stats = assigned.groupBy(label, "cluster_id").agg(
            has_distinct_points.alias("is_mixed"),
            expr("sum(distance * distance) AS cost"),
        )
        non_empty = scratch.materialize(
            fitted.join(cluster_stats, [label, "cluster_id"])
        )
        class_stats = non_empty.groupBy(label).agg(
            expr(f"count(*) < {k} AND any(is_mixed) AS is_short"),
            F.sum("cost").alias("cost"),
        )
        cost = class_stats.filter("is_short").agg(F.sum("cost")).first()[0]
        if not cost or math.isclose(cost, previous_cost):
            return _rank_top_candidates(_with_max_priority(non_empty, label), label, k)
        farthest = _select_bucket_candidates(
            assigned.filter("distance > 0"), label, k, col("distance")
        )
        candidates = _with_max_priority(non_empty, label).unionByName(farthest)
        previous_cost = cost


def _select_bucket_candidates(
    points: DataFrame, label: str, k: int, priority: Column
) -> DataFrame:
    """Select the point with the highest `priority` per class and hash bucket.

    Duplicate points hash to the same bucket, so each class's candidates are distinct.
    """
    bucket = pmod(random_bits(0, "vector"), _BUCKETS_PER_PROTOTYPE * k).alias("lot")
    best = F.max(struct(priority.alias("claim"), col("vector").alias("center")))
    return points.groupBy(label, bucket).agg(best.alias("best")).select(label, "best.*")


def _with_max_priority(centroids: DataFrame, label: str) -> DataFrame:
    return centroids.select(label, lit(math.inf).alias("claim"), "center")


def _rank_top_candidates(candidates: DataFrame, label: str, k: int) -> DataFrame:
    """Return the `k` highest-priority candidates per class, with `cluster_id` numbered from 0."""
    rank = row_number().over(Window.partitionBy(label).orderBy(desc("claim"), "center"))
    ranked = candidates.withColumn("place", rank).filter(col("place") <= k)
    return ranked.selectExpr(label, "place - 1 AS cluster_id", "center")


@dataclass(frozen=True)
class NoveltyDetector:
    """Flags points that lie outside the radius of their nearest centroid."""

    model: Model
    radii: Mapping[int, float]

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        start: Model,
        percent: int,
        tol: float,
        *,
        axes: Axes = XY,
    ) -> NoveltyDetector:
        """Fit a model, then compute the exact radii that contain `percent` % of each cluster."""
        with cached_coordinates(points, axes) as (projected, axes):
            model = fit_lloyd(projected, start, tol, axes=axes).model
            assigned = assign_nearest(projected, model, axes)
            estimates = dict.fromkeys(model, UNKNOWN)
            percentiles = exact_percentile(
                assigned, "cluster_id", "distance", percent, estimates
            )
        return cls(
            model, {i: percentiles[i][0] if i in percentiles else 0.0 for i in model}
        )

    def score(self, points: DataFrame, axes: Axes = XY) -> DataFrame:
        """Add `cluster_id`, `distance`, `radius` and `is_novel`. Supports streaming DataFrames."""
        radii = {cluster_id: [radius] for cluster_id, radius in self.radii.items()}
        assigned = assign_nearest(points, self.model, axes)
        with_radius = join_local_values(
            assigned, "cluster_id", {**radii, UNASSIGNED: [0.0]}, ["radius"]
        )
        return with_radius.withColumn("is_novel", col("distance") > col("radius"))
