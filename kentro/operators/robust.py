"""Clustering variants that handle outliers or empty clusters. Coordinates must be in range."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kentro.fit import Cluster, Fit, iterate_until_converged
from kentro.functions.geometry import XY, Axes, Metric, vector_sql
from kentro.model import Center, Model
from kentro.operators.assign import assign_nearest
from kentro.operators.averaging import average_clusters, cached_coordinates
from kentro.operators.quantiles import (
    UNKNOWN,
    Range,
    exact_percentile,
    histogram,
    locate_percentile,
)
from kentro.operators.seeding import farthest_points


def fit_reseeding_empty(
    points: DataFrame,
    initial_model: Model,
    tol: float,
    max_iter: int,
    *,
    axes: Axes = XY,
    key: str = "point_id",
) -> Fit:
    """Run Lloyd's algorithm, reseeding empty clusters with the points farthest from their centroid.

    Empty clusters are reseeded in id order. If there are too few points, the rest are unchanged.
    """
    with cached_coordinates(points, axes, key) as (coordinates, axes):

        def update(model: Model) -> dict[int, Cluster]:
            assigned = assign_nearest(coordinates, model, axes)
            clusters = average_clusters(assigned, axes)
            empty_ids = [
                cluster_id for cluster_id in model if cluster_id not in clusters
            ]
            farthest = (
                farthest_points(assigned, len(empty_ids), axes, key)
                if empty_ids
                else []
            )
            seeds = {
                cluster_id: center
                for cluster_id, (_, center, _) in zip(empty_ids, farthest)
            }
            return clusters | {
                i: Cluster(seeds.get(i, model[i]), 0, 0) for i in empty_ids
            }

        return iterate_until_converged(initial_model, update, tol, max_iter)


def fit_trimmed(
    points: DataFrame,
    initial_model: Model,
    keep_percent: int,
    tol: float,
    max_iter: int,
    *,
    axes: Axes = XY,
) -> tuple[Fit, float | None]:
    """Run trimmed k-means and return the fit and the final distance cutoff.

    Each iteration excludes points beyond the cutoff, the `keep_percent` percentile of all distances.
    The scan that finds the cutoff also sums coordinates per bucket, so the means need no extra scan.
    """
    cutoff, previous_model = None, initial_model
    with cached_coordinates(points, axes) as (coordinates, axes):
        sums = {
            f"sum{i}": F.sum(expr(axis)).alias(f"sum{i}") for i, axis in enumerate(axes)
        }

        def update(model: Model) -> dict[int, Cluster]:
            nonlocal cutoff, previous_model
            assigned = assign_nearest(coordinates, model, axes)
            # The largest centroid shift bounds the change in any distance, and hence in the cutoff.
            max_shift = max(
                math.dist(center, previous_model[i]) for i, center in model.items()
            )
            search_range = (
                UNKNOWN if cutoff is None else (cutoff - max_shift, cutoff + max_shift)
            )
            while True:
                ranges = dict.fromkeys(model, search_range)
                buckets = histogram(
                    assigned, "cluster_id", "distance", ranges, *sums.values()
                )
                if buckets.empty:
                    return {}
                merged = buckets.groupby("bucket").agg(
                    {"n": "sum", "low": "min", "high": "max"}
                )
                position = locate_percentile(merged, keep_percent)
                if position.value == position.high:
                    break
                search_range = (position.low, position.high)
            cutoff, previous_model = position.high, model
            inlier_totals = (
                buckets[buckets["bucket"] <= position.bucket]
                .groupby("key")[["n", *sums]]
                .sum()
            )
            return {
                i: Cluster(tuple(total / n for total in totals), n, n)
                for i, n, *totals in inlier_totals.itertuples()
            }

        fit = iterate_until_converged(initial_model, update, tol, max_iter)
    return fit, cutoff


def fit_medians(
    points: DataFrame,
    initial_model: Model,
    tol: float,
    max_iter: int,
    *,
    axes: Axes = XY,
) -> Fit:
    """Run k-medians using Manhattan distance and exact per-coordinate medians.

    The lower median is used when the number of values is even.
    """
    dim = len(axes)
    previous_model = Model()
    with cached_coordinates(points, axes) as (coordinates, axes):

        def update(model: Model) -> dict[int, Cluster]:
            nonlocal previous_model
            values = (
                assign_nearest(coordinates, model, axes, Metric.CITY_BLOCK)
                .selectExpr(
                    "cluster_id", f"posexplode({vector_sql(axes)}) AS (axis, value)"
                )
                .selectExpr(f"cluster_id * {dim}L + axis AS slot", "value")
            )
            ranges = {
                i * dim + axis: bounds
                for i, center in model.items()
                for axis, bounds in enumerate(
                    _estimate_median_ranges(center, previous_model.get(i))
                )
            }
            medians, previous_model = (
                exact_percentile(values, "slot", "value", 50, ranges),
                model,
            )
            sizes = {i: medians[i * dim][1] for i in model if i * dim in medians}
            return {
                i: Cluster(
                    tuple(medians[i * dim + axis][0] for axis in range(dim)), size, size
                )
                for i, size in sizes.items()
            }

        return iterate_until_converged(
            initial_model, update, tol, max_iter, measure=_manhattan_distance
        )


def _estimate_median_ranges(
    center: Center, previous_center: Center | None
) -> list[Range]:
    """Estimate per-axis search ranges from the last centroid shift, which is rarely exceeded."""
    if previous_center is None:
        return [UNKNOWN] * len(center)
    shift = _manhattan_distance(center, previous_center)
    return [(value - shift, value + shift) for value in center]


def _manhattan_distance(a: Center, b: Center) -> float:
    return sum(abs(p - q) for p, q in zip(a, b))
