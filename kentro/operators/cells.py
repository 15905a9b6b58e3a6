"""Aggregate low-dimensional points by grid cell. Coordinates must be in range."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from kentro.fit import Fit
from kentro.functions.geometry import XY, Axes, double_sql, vector_axes, vector_sql
from kentro.model import Model
from kentro.operators.lloyd import fit_lloyd
from kentro.sources.scratch import ScratchFolder


def grid_cell(side: float, axes: Axes = XY) -> list[Column]:
    """Return a point's cell in a regular grid: each coordinate divided by `side`, rounded down."""
    positions = [f"(({axis}) / {double_sql(side)})" for axis in axes]
    # floor() returns a bigint and would merge distant cells; such large doubles are already integral.
    return [
        expr(f"if(abs({pos}) < {2**52}D, double(floor({pos})), {pos})")
        for pos in positions
    ]


def aggregate_grid_cells(points: DataFrame, side: float, axes: Axes = XY) -> DataFrame:
    """Return `n_points` and the mean `center` for each non-empty cell of a regular grid."""
    cell_cols = grid_cell(side, axes)
    center = expr(vector_sql(f"avg({axis})" for axis in axes))
    summary = points.groupBy(*cell_cols).agg(
        count("*").alias("n_points"), center.alias("center")
    )
    return summary.select("n_points", "center")


def fit_on_grid(
    points: DataFrame,
    initial_model: Model,
    side: float,
    tol: float,
    max_iter: int | None = None,
    *,
    axes: Axes = XY,
) -> Fit:
    """Aggregate the points into grid cells in one scan, then run Lloyd's algorithm on the cells.

    A cluster's `n_points` is its number of cells, and its `weight` is the number of points in them.
    """
    center_axes = vector_axes("center", len(axes))
    with ScratchFolder(points.sparkSession) as scratch:
        cells = scratch.materialize(aggregate_grid_cells(points, side, axes))
        return fit_lloyd(
            cells, initial_model, tol, max_iter, axes=center_axes, weight="n_points"
        )


def graded_cell(axes: Axes, origin: Axes, scale: str, resolution: int) -> Column:
    """Return a hash key for cells that grow with distance from the `origin` of each `cluster_id`.

    A cell's side is at most 2 / `resolution` of that distance, or of `scale` near the origin. This
    keeps the relative error uniform and the number of cells logarithmic in the data's extent.
    """
    offsets = [f"(({axis}) - {base})" for axis, base in zip(axes, origin, strict=True)]
    magnitudes = [
        *(f"abs({offset})" for offset in offsets),
        scale,
        double_sql(sys.float_info.min),
    ]
    level = f"ceil(log2(greatest({', '.join(magnitudes)})))"
    cell_indices = [
        f"floor({offset} / pow(2D, {level}) * {resolution})" for offset in offsets
    ]
    return expr(f"xxhash64(cluster_id, {level}, {', '.join(cell_indices)})")
