"""Feature standardization, L2 normalization and spherical k-means."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, sqrt

from kentro.fit import Cluster, Fit, iterate_until_converged
from kentro.frames import evaluate_once_sql
from kentro.functions.geometry import (
    Axes,
    Metric,
    double_sql,
    doubles_sql,
    vector_axes,
    vector_sql,
)
from kentro.functions.moments import mean_sql, variance_sql
from kentro.model import Center, Model
from kentro.operators.assign import assign_nearest
from kentro.operators.averaging import averaging


@dataclass(frozen=True)
class Standardizer:
    """Scales each coordinate to zero mean and unit variance. Constant coordinates map to 0."""

    mean: Center
    deviation: Center

    @classmethod
    def fit(cls, points: DataFrame, axes: Axes) -> Standardizer:
        """Compute the mean and population standard deviation of each coordinate."""
        rows = (
            points.selectExpr(f"posexplode({doubles_sql(axes)}) AS (axis, v)")
            .groupBy("axis")
            .agg(expr(mean_sql("v")), sqrt(expr(variance_sql("v"))))
            .collect()
        )
        if not rows:
            return cls((0.0,) * len(axes), (0.0,) * len(axes))
        _, mean, stddev = zip(*sorted(rows))
        return cls(mean, stddev)

    def transform(self, points: DataFrame, axes: Axes) -> tuple[DataFrame, Axes]:
        """Add a `standardized` array column and return the DataFrame and that column's axes."""
        scaled_sql = vector_sql(
            (
                f"({axis} - ({double_sql(mean)})) / {double_sql(stddev)}"
                if stddev
                else "0D"
            )
            for axis, mean, stddev in zip(axes, self.mean, self.deviation, strict=True)
        )
        standardized = points.selectExpr(
            "*", f"{evaluate_once_sql(scaled_sql)} AS standardized"
        )
        return standardized, vector_axes("standardized", len(axes))

    def transform_model(self, model: Model) -> Model:
        """Return a copy of `model` with its centroids standardized."""
        stats = list(zip(self.mean, self.deviation))
        return Model(
            (
                i,
                [
                    (v - mean) / scale if scale else 0.0
                    for v, (mean, scale) in zip(center, stats)
                ],
            )
            for i, center in model.items()
        )


def with_direction(points: DataFrame, axes: Axes) -> tuple[DataFrame, Axes]:
    """Add a `direction` column of L2-normalized points, dropping zero vectors.

    Returns the DataFrame and the axes of the new column. Each vector is first divided by its
    largest absolute coordinate to avoid underflow when squaring very small values.
    """
    dim = len(axes)
    scaled_axes = vector_axes("_shrunk", dim)
    max_abs_sql = "greatest(array_max(_given), -array_min(_given))"
    norm_sql = f"sqrt({' + '.join(f'{axis} * {axis}' for axis in scaled_axes)})"
    input_axes = vector_axes("_given", dim)
    normalized = (
        points.selectExpr("*", f"{evaluate_once_sql(vector_sql(axes))} AS _given")
        .selectExpr("*", f"{max_abs_sql} AS _largest")
        .filter("_largest > 0")
        .selectExpr(
            "*", f"{vector_sql(f'{axis} / _largest' for axis in input_axes)} AS _shrunk"
        )
        .selectExpr("*", f"{norm_sql} AS _length")
        .selectExpr(
            "*",
            f"{vector_sql(f'{axis} / _length' for axis in scaled_axes)} AS direction",
        )
        .drop("_given", "_largest", "_shrunk", "_length")
    )
    return normalized, vector_axes("direction", dim)


def fit_spherical(
    directions: DataFrame,
    init_model: Model,
    tol: float,
    max_iter: int | None,
    *,
    axes: Axes,
) -> Fit:
    """Fit spherical k-means, clustering unit vectors by dot product (Dhillon and Modha, 2001).

    Centroids are normalized to unit length. Any with zero norm, initially or after an update,
    are dropped.
    """
    unit_model = Model(
        (i, _normalize(center)) for i, center in init_model.items() if any(center)
    )
    with averaging(
        directions, unit_model, axes, metric=Metric.NEGATIVE_DOT
    ) as compute_means:

        def update(model: Model) -> dict[int, Cluster]:
            return {
                cluster_id: replace(
                    cluster, center=_normalize(cluster.center), cost=0.0
                )
                for cluster_id, cluster in compute_means(model).items()
                if any(cluster.center)
            }

        return iterate_until_converged(unit_model, update, tol, max_iter)


def assign_most_similar(directions: DataFrame, model: Model, axes: Axes) -> DataFrame:
    """Add the `cluster_id` and dot-product `similarity` of each point's most similar centroid."""
    assigned = assign_nearest(directions, model, axes, Metric.NEGATIVE_DOT)
    return assigned.withColumn("similarity", 0 - col("distance")).drop("distance")


def _normalize(center: Center) -> Center:
    norm = math.hypot(*center)
    return tuple(value / norm for value in center)
