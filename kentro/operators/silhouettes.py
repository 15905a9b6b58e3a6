"""Silhouette scores without pairwise point distances. Coordinates must be in range.

For a point, `a` is its mean distance to the other members of its cluster, and `b` is the minimum
mean distance to the members of another cluster. Its score is (b - a) / max(a, b), or 0 if either
is undefined or both are 0. Results have one row per non-empty cluster.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, lit, try_divide

from kentro.functions.cell_distances import CellStats, Sketches
from kentro.functions.geometry import XY, Axes, squared_distance_sql
from kentro.functions.moments import mean_vector, moments, variance_sql
from kentro.functions.search import to_matrix
from kentro.model import Model
from kentro.operators.assign import assign_nearest, with_second_nearest
from kentro.operators.cells import graded_cell
from kentro.operators.joins import join_local_values
from kentro.sources.scratch import materialize, new_path

# Total cell budget across all cluster sketches, subject to a per-cluster minimum.
SKETCH_CELLS = 2048
_MIN_SKETCH_CELLS = 2


def silhouette_squared(points: DataFrame, model: Model, axes: Axes = XY) -> DataFrame:
    """Compute each cluster's exact mean silhouette using squared Euclidean distance, in two scans.

    A point's mean squared distance to a cluster is its squared distance to the cluster's mean plus
    the cluster's variance.
    """
    assigned = assign_nearest(points, model, axes)
    clusters = assigned.groupBy("cluster_id").agg(*moments(axes)).collect()
    # Adding the standard deviation as an extra coordinate turns that sum into a squared distance.
    augmented = Model(
        (c.cluster_id, [*c.center, math.sqrt(sum(c.variance))]) for c in clusters
    )
    point_axes = [*axes, "0D"]
    center_axes = [f"_own{i}" for i in range(len(axes) + 1)]
    members = with_second_nearest(
        join_local_values(assigned, "cluster_id", augmented, center_axes),
        augmented,
        point_axes,
    )
    distances = members.selectExpr(
        "cluster_id",
        "1 AS n_points",
        f"{squared_distance_sql(point_axes, center_axes)} AS to_own",
        "second_distance * second_distance AS to_other",
    )
    return _mean_scores(distances, {c.cluster_id: c.n_points for c in clusters})


def silhouette_estimate(
    points: DataFrame, model: Model, axes: Axes = XY, resolution: int = 4
) -> DataFrame:
    """Estimate each cluster's mean silhouette using Euclidean distance, for low-dimensional data.

    The estimate is deterministic and uses every point. Two scans bin each cluster into graded grid
    cells around its mean, and point distances are approximated from cell means and variances.
    The cells stay distributed. Each task compares one cluster's cells with each other and with
    coarser sketches of the other clusters. Sketch size depends only on the model.
    """
    assigned = assign_nearest(points, model, axes)
    clusters = assigned.groupBy("cluster_id").agg(*moments(axes)).collect()
    # The scale is a lower bound on the average distance to the mean, even if a single outlier
    # accounts for all the variance.
    scales = {
        c.cluster_id: [*c.center, math.sqrt(sum(c.variance) / c.n_points)]
        for c in clusters
    }
    mean_axes = [f"_mean{i}" for i in range(len(axes))]
    cells = (
        join_local_values(assigned, "cluster_id", scales, [*mean_axes, "_scale"])
        .groupBy(
            "cluster_id",
            graded_cell(axes, mean_axes, "_scale", resolution).alias("cell"),
        )
        .agg(
            count("*").alias("n_points"),
            mean_vector(axes).alias("center"),
            expr(" + ".join(map(variance_sql, axes))).alias("variance"),
        )
    )
    sizes = {c.cluster_id: c.n_points for c in clusters}
    materialized = materialize(cells, new_path(points.sparkSession, "cells"))
    cells_per_sketch = max(_MIN_SKETCH_CELLS, SKETCH_CELLS // max(1, len(sizes)))
    return _mean_scores(
        _compute_cell_distances(materialized, len(axes), cells_per_sketch), sizes
    )


def _compute_cell_distances(
    cells: DataFrame, dim: int, cells_per_sketch: int
) -> DataFrame:
    """Return each cell's point count and mean distances to its own and nearest other cluster."""

    def to_cell_stats(rows: pa.Table) -> CellStats:
        centers = to_matrix(rows["center"], dim)
        return CellStats(
            rows["n_points"].to_numpy(), centers, rows["variance"].to_numpy()
        )

    def build_sketch(rows: pa.Table) -> pa.Table:
        counts, centers, variances = to_cell_stats(rows.sort_by("cell")).coarsened(
            cells_per_sketch
        )
        cluster_ids = rows["cluster_id"][: len(counts)]
        cell_ids = np.arange(len(counts))
        return pa.table(
            [cluster_ids, cell_ids, counts, list(centers), variances], rows.column_names
        )

    by_cluster = cells.groupBy("cluster_id")
    sketch_table = by_cluster.applyInArrow(build_sketch, cells.schema).toArrow()
    sketch_table = sketch_table.sort_by(
        [("cluster_id", "ascending"), ("cell", "ascending")]
    )
    sketches = Sketches(
        sketch_table["cluster_id"].to_numpy(), to_cell_stats(sketch_table)
    )

    def compute_distances(rows: pa.Table) -> pa.Table:
        stats = to_cell_stats(rows)
        to_other = sketches.least_mean_distances(stats, rows["cluster_id"][0].as_py())
        distances = [
            stats.mean_distances(stats)[:, 0],
            pa.array(to_other, mask=np.isinf(to_other)),
        ]
        names = ["cluster_id", "n_points", "to_own", "to_other"]
        return pa.table([rows["cluster_id"], rows["n_points"], *distances], names)

    schema = "cluster_id int, n_points bigint, to_own double, to_other double"
    return by_cluster.applyInArrow(compute_distances, schema)


def _mean_scores(distances: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """Compute the mean silhouette per cluster, weighting each row by `n_points`.

    The input `to_own` includes the point's distance to itself, which is corrected for here.
    """
    size, b = col("size"), col("to_other")
    a = try_divide(col("to_own") * size, size - 1)
    score = coalesce(try_divide(b - a, greatest(a, b)), lit(0.0))
    return (
        join_local_values(
            distances, "cluster_id", {i: [n] for i, n in sizes.items()}, ["size"]
        )
        .groupBy("cluster_id")
        .agg(
            F.sum("n_points").alias("n_points"),
            (F.sum(score * col("n_points")) / F.sum("n_points")).alias("silhouette"),
        )
    )
