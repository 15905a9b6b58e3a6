"""Assignment and fitting for centroid tables of any size.

Each operator checks the table size first. A table that fits in a `Model` is sent to the executors.
A larger one is never collected; blocks of points and centroids are cogrouped in a shuffle instead.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, isnotnull, lit, struct

from kentro.fit import validate_stopping_criteria
from kentro.frames import columns_except, field_sql, create_local_dataframe
from kentro.functions.geometry import XY, Axes, doubles_sql, vector_axes, vector_sql
from kentro.functions.search import NearestSearch, to_matrix
from kentro.model import Model, ModelTooLargeError, collect_centroids
from kentro.operators.assign import UNASSIGNED, assign_nearest
from kentro.operators.averaging import cached_coordinates
from kentro.operators.lloyd import count_moved, fit_lloyd, update_centroids
from kentro.sources.scratch import ScratchFolder, materialize, new_path

# Target number of coordinate values per block of points or centroids.
BLOCK_VALUES = 250_000


def assign_from_table(
    points: DataFrame,
    centroids: DataFrame,
    axes: Axes = XY,
    center_axes: Axes = XY,
    key: str = "point_id",
) -> DataFrame:
    """Assign points like `assign_nearest`, using a centroid table. `key` must be unique."""
    try:
        return assign_nearest(points, Model.from_frame(centroids, center_axes), axes)
    except ModelTooLargeError:
        assigned = assign_by_blocks(
            points, centroids, "cluster_id", axes, center_axes, key
        )
        return assigned.fillna({"cluster_id": UNASSIGNED})


def assign_named(
    points: DataFrame,
    centroids: DataFrame,
    name_col: str,
    axes: Axes,
    center_axes: Axes,
    key: str,
) -> DataFrame:
    """Add the nearest centroid's string column `name_col` and the `distance` to that centroid.

    Centroid names need not be unique. Ties go to the first name in code point order. Points with
    no finite distance are dropped.
    """
    try:
        centroid_vectors = centroids.selectExpr(name_col, vector_sql(center_axes))
        centroid_rows = sorted(collect_centroids(centroid_vectors, len(axes)))
    except ModelTooLargeError:
        assigned = assign_by_blocks(points, centroids, name_col, axes, center_axes, key)
        return assigned.filter(isnotnull(name_col))
    model = Model(enumerate(center for _, center in centroid_rows))
    name_lookup = create_local_dataframe(
        points.sparkSession,
        enumerate(name for name, _ in centroid_rows),
        f"cluster_id int, {name_col} string",
    )
    # Safe to broadcast: the names passed the same size check as their centroids.
    assigned = assign_nearest(points.drop(name_col), model, axes).join(
        broadcast(name_lookup), "cluster_id"
    )
    passthrough_cols = columns_except(points, name_col, "cluster_id", "distance")
    return assigned.select(*passthrough_cols, name_col, "distance")


def assign_by_blocks(
    points: DataFrame,
    centroids: DataFrame,
    label_col: str,
    axes: Axes,
    center_axes: Axes,
    key: str,
) -> DataFrame:
    """Add the nearest centroid's `label_col` and `distance`, both null if no distance is finite.

    Both inputs are hash-partitioned into blocks of bounded size. Each pair of a point block and a
    centroid block yields one candidate per point, and the nearest candidate is selected.
    """
    dim = len(axes)
    n_point_blocks, n_centroid_blocks = (
        max(1, math.ceil(df.count() * dim / BLOCK_VALUES)) for df in (points, centroids)
    )
    point_blocks = points.selectExpr(
        key,
        f"{doubles_sql(axes)} AS vector",
        f"pmod(xxhash64({key}), {n_point_blocks}) AS point_block",
        f"explode(sequence(0L, {n_centroid_blocks - 1}L)) AS centroid_block",
    )
    centroid_hash = f"xxhash64({label_col}, {vector_sql(center_axes)})"
    centroid_blocks = centroids.selectExpr(
        label_col,
        f"{doubles_sql(center_axes)} AS vector",
        f"explode(sequence(0L, {n_point_blocks - 1}L)) AS point_block",
        f"pmod({centroid_hash}, {n_centroid_blocks}) AS centroid_block",
    )

    def find_nearest_in_block(
        point_block: pa.Table, centroid_block: pa.Table
    ) -> pa.Table:
        sorted_centroids = centroid_block.sort_by(label_col)
        nearest, distances = np.zeros(0, int), np.zeros(0)
        if len(point_block) and len(sorted_centroids):
            searcher = NearestSearch(to_matrix(sorted_centroids["vector"], dim))
            nearest, distances = searcher(to_matrix(point_block["vector"], dim))
        finite_idx = np.flatnonzero(np.isfinite(distances))
        columns = [
            point_block[key].take(finite_idx),
            sorted_centroids[label_col].take(nearest[finite_idx]),
            distances[finite_idx],
        ]
        return pa.table(columns, [key, label_col, "distance"])

    schema = (
        f"{field_sql(points, key)}, {field_sql(centroids, label_col)}, distance double"
    )
    block_keys = ("point_block", "centroid_block")
    nearest_centroids = (
        point_blocks.groupBy(*block_keys)
        .cogroup(centroid_blocks.groupBy(*block_keys))
        .applyInArrow(find_nearest_in_block, schema)
        .groupBy(key)
        .agg(F.min(struct("distance", label_col)).alias("best"))
        .select(key, "best.*")
    )
    passthrough_cols = columns_except(points, label_col, "distance")
    return (
        points.select(*passthrough_cols)
        .join(nearest_centroids, key, "left")
        .select(*passthrough_cols, label_col, "distance")
    )


def fit_from_table(
    points: DataFrame,
    initial_centroids: DataFrame,
    tol: float,
    max_iter: int | None = None,
    *,
    axes: Axes = XY,
    center_axes: Axes = XY,
    key: str = "point_id",
) -> DataFrame:
    """Fit like `fit_lloyd`, starting from a centroid table.

    Returns `cluster_id, center, n_points, n_iter, converged`.
    """
    columns = ("cluster_id", "center", "n_points", "n_iter", "converged")
    try:
        model = Model.from_frame(initial_centroids, center_axes)
    except ModelTooLargeError:
        centroids = initial_centroids.selectExpr(
            "cluster_id", f"{vector_sql(center_axes)} AS center"
        )
        return _fit_by_blocks(points, centroids, tol, max_iter, axes, key).select(
            *columns
        )
    fit = fit_lloyd(points, model, tol, max_iter, axes=axes)
    return fit.to_frame(points.sparkSession).select(*columns)


def _fit_by_blocks(
    points: DataFrame,
    centroids: DataFrame,
    tol: float,
    max_iter: int | None,
    axes: Axes,
    key: str,
) -> DataFrame:
    validate_stopping_criteria(tol, max_iter)
    spark = points.sparkSession
    center_axes = vector_axes("center", len(axes))
    with ScratchFolder(spark) as scratch, cached_coordinates(points, axes, key) as (
        coords,
        axes,
    ):
        for n_iter in itertools.count(1):
            assigned = assign_by_blocks(
                coords, centroids, "cluster_id", axes, center_axes, key
            )
            updated_centroids = update_centroids(
                assigned, centroids, ["cluster_id"], axes
            )
            centroids = scratch.materialize(updated_centroids)
            converged = count_moved(centroids, tol).first().converged
            if converged or n_iter == max_iter:
                break
        result = centroids.withColumns(
            {"n_iter": lit(n_iter), "converged": lit(converged)}
        )
        return materialize(result, new_path(spark, "large-model"))
