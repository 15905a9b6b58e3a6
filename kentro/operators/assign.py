"""Nearest-centroid assignment. The model is sent to every task, so points are never shuffled.

A small model is unrolled into SQL that runs in whole-stage code generation. Its coordinates are
passed as data through `inline`, not as constants in the generated code, so all iterations of a fit
share one compiled class. A larger model is searched with NumPy in Arrow batches.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, inline, lit

from kentro.frames import columns_except, evaluate_once, evaluate_once_sql
from kentro.functions.geometry import (
    XY,
    Axes,
    Metric,
    distance_sql,
    double_sql,
    doubles_sql,
    literal_axes,
    vector_sql,
)
from kentro.functions.search import NearestSearch, distances, nearest_except, to_matrix
from kentro.model import Center, Model
from kentro.operators.joins import MAX_LITERAL_KEYS

# The cluster id of a point that has no finite distance to any centroid.
UNASSIGNED = -1

# Limits on centroids times axes, and on axes. Above them, the generated method exceeds the
# JVM's 8,000-byte limit for JIT compilation.
MAX_UNROLLED_TERMS = 64
MAX_UNROLLED_AXES = 8

_INFINITY = double_sql(math.inf)
_NAN = double_sql(math.nan)

_NEAREST_COLUMNS = ("cluster_id", "distance")
_SECOND_NEAREST_COLUMNS = ("second_id", "second_distance")


def assign_nearest(
    points: DataFrame, model: Model, axes: Axes = XY, metric: Metric = Metric.EUCLIDEAN
) -> DataFrame:
    """Add the nearest centroid's `cluster_id` and the `distance` to it.

    Ties go to the lowest id. A point with no finite distance, due to a null, NaN or overflowing
    coordinate or an empty model, gets `UNASSIGNED` and a null distance. Supports streaming input.
    """
    return _assign(points, model, axes, metric, _NEAREST_COLUMNS)


def label_points(points: DataFrame, model: Model, axes: Axes = XY) -> DataFrame:
    """Add `cluster_id` and leave all other columns unchanged."""
    return _assign(points, model, axes, Metric.EUCLIDEAN, ("cluster_id", "_gap")).drop(
        "_gap"
    )


def nearest_distance(points: DataFrame, model: Model, axes: Axes = XY) -> DataFrame:
    """Add the `distance` to the nearest centroid, or infinity if no distance is finite."""
    assigned = _assign(
        points, model, axes, Metric.EUCLIDEAN, ("_won", "distance")
    ).drop("_won")
    return assigned.withColumn("distance", coalesce("distance", lit(math.inf)))


def total_distance(
    points: DataFrame, model: Model, power: float = 1, axes: Axes = XY
) -> DataFrame:
    """Return one row with `total`, the sum of nearest distances, each raised to `power`."""
    total = F.sum(F.pow("distance", float(power)))
    return nearest_distance(points, model, axes).agg(
        coalesce(total, lit(0.0)).alias("total")
    )


def centroid_distances(points: DataFrame, model: Model, axes: Axes = XY) -> DataFrame:
    """Return one row per point-centroid pair, with `cluster_id` and the Euclidean `distance`."""
    passthrough_cols = columns_except(points, *_NEAREST_COLUMNS)
    if not model:
        return _mark_unassigned(points, _NEAREST_COLUMNS).filter("false")
    if can_unroll(model, axes):
        pairs = vector_sql(
            f"struct({cluster_id}, {distance_sql(axes, literal_axes(center))})"
            for cluster_id, center in model.items()
        )
        return points.selectExpr(
            *passthrough_cols, f"inline({pairs}) AS (cluster_id, distance)"
        )
    centers = model.centers

    @arrow_udf("array<double>")
    def compute_distances(vectors: pa.Array) -> pa.Array:
        distance_matrix = distances(
            to_matrix(vectors, centers.shape[1])[:, None], centers
        )
        return pa.array(list(distance_matrix), pa.list_(pa.float64()))

    pairs = f"arrays_zip({vector_sql(map(str, model))}, _distances)"
    with_distances = points.withColumn(
        "_distances", evaluate_once(compute_distances(F.expr(doubles_sql(axes))))
    )
    return with_distances.selectExpr(
        *passthrough_cols, f"inline({pairs}) AS (cluster_id, distance)"
    )


def assign_to_each(
    points: DataFrame, models: Mapping[int, Model], axes: Axes = XY
) -> DataFrame:
    """Assign points using several non-empty models, returning one row per point and `model_no`."""
    if not models:
        return _mark_unassigned(
            points.withColumn("model_no", lit(0)), _NEAREST_COLUMNS
        ).filter("false")
    unrollable = {
        model_no: model for model_no, model in models.items() if can_unroll(model, axes)
    }
    assignments = [
        assign_nearest(points.withColumn("model_no", lit(model_no)), model, axes)
        for model_no, model in models.items()
        if model_no not in unrollable
    ]
    if unrollable:
        width = _unroll_width(unrollable.values())
        models_sql = vector_sql(
            _pack_model(model_no, model, width)
            for model_no, model in unrollable.items()
        )
        passthrough_cols = [
            *columns_except(points, "model_no", *_NEAREST_COLUMNS),
            "_model_no AS model_no",
        ]
        assignments.append(
            _select_nearest(
                *_unroll_distances(points, models_sql, width, axes),
                passthrough_cols,
                _NEAREST_COLUMNS,
            )
        )
    return reduce(DataFrame.unionByName, assignments)


def assign_to_own(
    points: DataFrame, models: Mapping[int, Model], axes: Axes = XY
) -> DataFrame:
    """Assign each point using the model for its `model_no`; drop points with no matching model."""
    if not models:
        return _mark_unassigned(points, _NEAREST_COLUMNS).filter("false")
    all_unrollable = all(can_unroll(model, axes) for model in models.values())
    if not all_unrollable or len(models) > MAX_LITERAL_KEYS:
        matched = points.filter(f"model_no IN ({', '.join(map(str, models))})")
        return _search_nearest(
            matched, models, "model_no", axes, Metric.EUCLIDEAN, _NEAREST_COLUMNS
        )
    width = _unroll_width(models.values())
    entries = (
        f"{model_no}, array({_pack_model(model_no, models[model_no], width)})"
        for model_no in models
    )
    models_sql = f"try_element_at(map({', '.join(entries)}), model_no)"
    passthrough_cols = columns_except(points, *_NEAREST_COLUMNS)
    return _select_nearest(
        *_unroll_distances(points, models_sql, width, axes),
        passthrough_cols,
        _NEAREST_COLUMNS,
    )


def with_second_nearest(
    assigned: DataFrame, model: Model, axes: Axes = XY
) -> DataFrame:
    """Add `second_id` and `second_distance` for the nearest centroid other than `cluster_id`."""
    if len(model) < 2:
        return _mark_unassigned(assigned, _SECOND_NEAREST_COLUMNS)
    passthrough_cols = columns_except(assigned, *_SECOND_NEAREST_COLUMNS)
    if can_unroll(model, axes):
        width = _unroll_width([model])
        with_centroids, distance_exprs = _unroll_distances(
            assigned, f"array({_pack_model(0, model, width)})", width, axes
        )
        masked_exprs = [
            f"if(cluster_id = {cluster_id}, {_INFINITY}, {expr})"
            for (cluster_id, _), expr in zip(
                _pad_centroids(model, width), distance_exprs
            )
        ]
        return _select_nearest(
            with_centroids, masked_exprs, passthrough_cols, _SECOND_NEAREST_COLUMNS
        )
    ids = np.array(list(model), np.int32)
    centers = model.centers

    @arrow_udf("struct<id: int, distance: double>")
    def second_nearest_centroid(assigned_ids: pa.Array, vectors: pa.Array) -> pa.Array:
        assigned_indices = ids.searchsorted(assigned_ids.to_numpy())
        nearest, distance = nearest_except(
            to_matrix(vectors, centers.shape[1]), centers, assigned_indices
        )
        return pa.StructArray.from_arrays([ids[nearest], distance], ["id", "distance"])

    return _unpack_nearest(
        assigned,
        second_nearest_centroid("cluster_id", F.expr(doubles_sql(axes))),
        _SECOND_NEAREST_COLUMNS,
    )


def can_unroll(model: Model, axes: Axes) -> bool:
    """Return whether a non-empty model is small enough to unroll into SQL."""
    if model.dim != len(axes):
        raise ValueError(
            f"the model has {model.dim} coordinates and the points have {len(axes)}"
        )
    return (
        model.dim <= MAX_UNROLLED_AXES and len(model) * model.dim <= MAX_UNROLLED_TERMS
    )


def _assign(
    points: DataFrame,
    model: Model,
    axes: Axes,
    metric: Metric,
    output_cols: tuple[str, str],
) -> DataFrame:
    if not model:
        return _mark_unassigned(points, output_cols)
    if not can_unroll(model, axes):
        return _search_nearest(points, {0: model}, "0", axes, metric, output_cols)
    width = _unroll_width([model])
    with_centroids, distance_exprs = _unroll_distances(
        points, f"array({_pack_model(0, model, width)})", width, axes, metric
    )
    return _select_nearest(
        with_centroids,
        distance_exprs,
        columns_except(points, *output_cols),
        output_cols,
    )


def _mark_unassigned(points: DataFrame, output_cols: tuple[str, str]) -> DataFrame:
    return points.selectExpr(
        *columns_except(points, *output_cols),
        *_result_exprs("0", _INFINITY, output_cols),
    )


def _result_exprs(
    cluster_id: str, distance: str, output_cols: tuple[str, str]
) -> list[str]:
    """Build the id and distance expressions; a non-finite distance gives `UNASSIGNED` and null."""
    is_finite = f"{distance} < {_INFINITY}"
    return [
        f"coalesce(if({is_finite}, {cluster_id}, NULL), {UNASSIGNED}) AS {output_cols[0]}",
        f"if({is_finite}, {distance}, NULL) AS {output_cols[1]}",
    ]


def _unroll_width(models: Iterable[Model]) -> int:
    """Return the number of centroid slots to unroll.

    Rounding up to a multiple of four lets a model reuse its generated code as it grows or shrinks.
    """
    largest_model = max(models, key=len)
    return min(
        4 * math.ceil(len(largest_model) / 4), MAX_UNROLLED_TERMS // largest_model.dim
    )


def _pad_centroids(model: Model, width: int) -> list[tuple[int, Center]]:
    centroids = list(model.items())
    return centroids + centroids[-1:] * (width - len(model))


def _pack_model(model_no: int, model: Model, width: int) -> str:
    """Serialize a model as a SQL struct literal: model number, cluster ids, then all coordinates."""
    centroids = _pad_centroids(model, width)
    ids = vector_sql(str(cluster_id) for cluster_id, _ in centroids)
    coordinates = ", ".join(
        value for _, center in centroids for value in literal_axes(center)
    )
    return f"struct({model_no}, {ids}, {coordinates})"


def _unroll_distances(
    points: DataFrame,
    models_sql: str,
    width: int,
    axes: Axes,
    metric: Metric = Metric.EUCLIDEAN,
) -> tuple[DataFrame, list[str]]:
    """Return points paired with each packed model in an array, and a distance expression per slot."""
    # Replace null with NaN so the generated code needs no null check at every operation.
    point_exprs = {
        f"_p{i}": f"coalesce(double({axis}), {_NAN})" for i, axis in enumerate(axes)
    }
    slots = [[f"_c{slot}_{axis}" for axis in range(len(axes))] for slot in range(width)]
    aliases = ", ".join(name for slot in slots for name in slot)
    with_centroids = points.selectExpr(
        "*",
        f"inline({models_sql}) AS (_model_no, _ids, {aliases})",
        *(f"{expr} AS {name}" for name, expr in point_exprs.items()),
    )
    return with_centroids, [
        distance_sql(list(point_exprs), slot, metric) for slot in slots
    ]


def _select_nearest(
    with_centroids: DataFrame,
    distance_exprs: list[str],
    passthrough_cols: list[str],
    output_cols: tuple[str, str],
) -> DataFrame:
    distance_cols = {f"_d{slot}": expr for slot, expr in enumerate(distance_exprs)}
    min_distance = f"least({_INFINITY}, {', '.join(distance_cols)})"
    when_clauses = " ".join(
        f"WHEN {name} THEN {slot}" for slot, name in enumerate(distance_cols)
    )
    return (
        with_centroids.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in distance_cols.items())
        )
        .selectExpr("*", f"{evaluate_once_sql(min_distance)} AS _least")
        .selectExpr(
            *passthrough_cols,
            *_result_exprs(
                f"get(_ids, CASE _least {when_clauses} ELSE 0 END)",
                "_least",
                output_cols,
            ),
        )
    )


def _search_nearest(
    points: DataFrame,
    models: Mapping[int, Model],
    model_no_sql: str,
    axes: Axes,
    metric: Metric,
    output_cols: tuple[str, str],
) -> DataFrame:
    dim = len(axes)
    searches = {
        model_no: (
            np.array(list(model), np.int32),
            NearestSearch(model.centers, metric.value),
        )
        for model_no, model in models.items()
    }

    @arrow_udf("struct<id: int, distance: double>")
    def nearest_centroid(model_numbers: pa.Array, vectors: pa.Array) -> pa.Array:
        model_numbers = model_numbers.to_numpy()
        matrix = to_matrix(vectors, dim)
        cluster_id = np.empty(len(matrix), np.int32)
        distance = np.empty(len(matrix))
        for model_no in np.unique(model_numbers):
            ids, search = searches[model_no]
            mask = model_numbers == model_no
            nearest, distance[mask] = search(matrix[mask])
            cluster_id[mask] = ids[nearest]
        return pa.StructArray.from_arrays([cluster_id, distance], ["id", "distance"])

    return _unpack_nearest(
        points,
        nearest_centroid(F.expr(model_no_sql), F.expr(doubles_sql(axes))),
        output_cols,
    )


def _unpack_nearest(
    points: DataFrame, nearest_struct: Column, output_cols: tuple[str, str]
) -> DataFrame:
    with_nearest = points.select(
        "*", inline(array(nearest_struct)).alias("_nearest", "_least")
    )
    passthrough_cols = columns_except(points, *output_cols)
    return with_nearest.selectExpr(
        *passthrough_cols, *_result_exprs("_nearest", "_least", output_cols)
    )
