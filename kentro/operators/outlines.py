"""Convex hulls of groups of 2D points. Coordinates must be in range.

A hull consists of a lower and an upper monotone chain. The upper chain is the lower chain of the
points rotated by 180 degrees. Each task first reduces its points to local chains to limit the
shuffle size. The remaining vertices are sorted and pruned in overlapping chunks until every chain
is convex. No task needs to hold an entire group, or even an entire hull.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    expr,
    isnotnull,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from kentro.functions.chains import lower_convex_hull, triangle_area
from kentro.functions.geometry import XY, Axes
from kentro.model import Model
from kentro.operators.assign import assign_nearest
from kentro.operators.averaging import cached_coordinates
from kentro.operators.joins import join_local_values, join_skewed
from kentro.operators.quantiles import UNKNOWN, exact_percentile
from kentro.sources.scratch import ScratchFolder, materialize, new_path

# Approximate number of points a task processes at a time.
POINTS_PER_CHUNK = 2**18

# `turn` is 1 for the lower chain and -1 for the upper chain, which uses negated coordinates.
_CHAIN_SCHEMA = "group long, turn int, x double, y double, id long, n_points long"
# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def cluster_outlines(
    points: DataFrame,
    model: Model,
    percent: int = 95,
    *,
    axes: Axes = XY,
    key: str = "point_id",
) -> DataFrame:
    """Compute `convex_hulls` per cluster, trimmed to the radius containing `percent` % of it."""
    with cached_coordinates(points, axes, key) as (coords, axes):
        assigned = assign_nearest(coords, model, axes)
        initial_estimates = dict.fromkeys(model, UNKNOWN)
        radii = exact_percentile(
            assigned, "cluster_id", "distance", percent, initial_estimates
        )
        with_radius = join_local_values(
            assigned, "cluster_id", radii, ["_radius", "_size"]
        )
        return convex_hulls(
            with_radius.filter("distance <= _radius"), "cluster_id", axes=axes, key=key
        )


def convex_hulls(
    points: DataFrame,
    group_col: str,
    *,
    axes: Axes = XY,
    key: str = "point_id",
    run_points: int = POINTS_PER_CHUNK,
) -> DataFrame:
    """Return one row per convex hull vertex for each non-null integer value of `group_col`.

    `corner_no` numbers the vertices counterclockwise from the smallest `x`, then `y`. `key` is the
    minimum key at the vertex, and `n_points` and `area` describe the whole group. Collinear points
    along an edge are not vertices, so a single location has one vertex and a line has two.
    """
    if run_points < 4:
        raise ValueError(
            "run_points must be at least 4, or some neighbours would never meet"
        )
    columns = (
        f"bigint({group_col})",
        *(f"double({axis})" for axis in axes),
        f"bigint({key})",
    )
    coords = (
        points.filter(isnotnull(group_col))
        .selectExpr(*columns)
        .toDF("group", "x", "y", "id")
    )
    with ScratchFolder(points.sparkSession) as scratch:
        local_chains = coords.mapInArrow(
            lambda batches: _build_partition_chains(batches, run_points), _CHAIN_SCHEMA
        )
        local_chains = scratch.materialize(local_chains)
        sizes = (
            local_chains.filter("turn = 1")
            .groupBy("group")
            .agg(F.sum("n_points").alias("n_points"))
        )
        deduplicated = local_chains.groupBy("group", "turn", "x", "y").agg(
            F.min("id").alias("id")
        )
        (chains, n_rows), is_convex = _index_vertices(deduplicated, scratch), False
        while not is_convex:
            chains, n_remaining = _index_vertices(
                _prune_chains(chains, run_points), scratch
            )
            n_rows, is_convex = (
                n_remaining,
                n_remaining == n_rows or n_rows <= run_points,
            )
        hulls = _build_hull_vertices(chains, sizes).select(
            col("group").cast(points.schema[group_col].dataType).alias(group_col),
            *("corner_no", col("id").alias(key), "x", "y", "n_points", "area"),
        )
        return materialize(hulls, new_path(points.sparkSession, "outlines"))


def _build_partition_chains(
    batches: Iterator[pa.RecordBatch], run_points: int
) -> Iterator[pa.RecordBatch]:
    """Build a partition's hull chains chunk by chunk, flushing the buffer when they grow large."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        ones = np.ones(len(batch), np.int64)
        for turn in (1, -1):
            tagged_batch = batch.add_column(
                1, "turn", pa.array(turn * ones, pa.int32())
            )
            buffer.append(tagged_batch.append_column("n_points", pa.array(ones)))
        if sum(map(len, buffer)) >= 2 * run_points:
            buffer = _reduce_to_hull_chains(pa.Table.from_batches(buffer)).to_batches()
            if sum(map(len, buffer)) >= run_points:
                yield from buffer
                buffer = []
    if sum(map(len, buffer)):
        yield from _reduce_to_hull_chains(pa.Table.from_batches(buffer)).to_batches()


def _reduce_to_hull_chains(table: pa.Table) -> pa.Table:
    """Keep only each chain's vertices, storing its total `n_points` on the first vertex."""
    table = table.sort_by([("group", "ascending"), ("turn", "ascending")])
    groups, turns, x, y, ids, n_points = (column.to_numpy() for column in table.columns)
    boundaries = (
        np.flatnonzero((groups[1:] != groups[:-1]) | (turns[1:] != turns[:-1])) + 1
    )
    vertices, totals = [], np.zeros_like(n_points)
    for idx in np.split(np.arange(len(table)), boundaries):
        vertices.append(
            idx[lower_convex_hull(turns[idx] * x[idx], turns[idx] * y[idx], ids[idx])]
        )
        totals[vertices[-1][0]] = n_points[idx].sum()
    with_totals = table.drop("n_points").append_column("n_points", pa.array(totals))
    return with_totals.take(np.concatenate(vertices))


def _index_vertices(chains: DataFrame, scratch: ScratchFolder) -> tuple[DataFrame, int]:
    """Add a consecutive `number`, counterclockwise within each group, and return the count too."""
    sort_keys = (col("turn") * col(axis) for axis in XY)
    ordered = chains.orderBy("group", desc("turn"), *sort_keys)
    materialized = scratch.materialize(
        ordered.withColumn("place", monotonically_increasing_id())
    )
    with_partition_id = materialized.withColumn("part", shiftright("place", _ROW_BITS))
    offsets, total = {}, 0
    for partition_id, size in sorted(
        with_partition_id.groupBy("part").count().collect()
    ):
        offsets[partition_id], total = [total], total + size
    columns = *chains.columns, f"bigint(first) + place % {2**_ROW_BITS} AS number"
    return (
        join_local_values(with_partition_id, "part", offsets, ["first"]).selectExpr(
            *columns
        ),
        total,
    )


def _prune_chains(chains: DataFrame, run_points: int) -> DataFrame:
    """Keep the rows that are vertices in both of their overlapping chunks.

    Any three consecutive rows share at least one chunk.
    """
    chunk_ids_sql = f"array(number DIV {run_points}, -1 - (number + {run_points // 2}) DIV {run_points})"
    columns = ["group", "turn", "x", "y", "id"]
    chunked = chains.selectExpr(
        *columns, "0L AS n_points", f"explode({chunk_ids_sql}) AS run"
    )
    vertices = chunked.groupBy("run").applyInArrow(
        lambda chunk: _reduce_to_hull_chains(chunk.drop("run")), _CHAIN_SCHEMA
    )
    return vertices.groupBy(columns).count().filter("count = 2").drop("count")


def _build_hull_vertices(chains: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return each edge's start vertex, with the area by fan triangulation from the first vertex."""

    @arrow_udf("double")
    def compute_triangle_areas(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(triangle_area, *(column.to_pylist() for column in columns)),
            pa.float64(),
        )

    edge_ends = chains.selectExpr(
        "group", "turn", "number - 1 AS number", "x AS next_x", "y AS next_y"
    )
    origins = chains.groupBy("group").agg(
        F.min(struct("number", "x", "y")).alias("origin")
    )
    next_vertex = coalesce("next_x", "x"), coalesce("next_y", "y")
    area = F.sum(
        compute_triangle_areas("origin.x", "origin.y", "x", "y", *next_vertex)
    ).alias("area")
    vertices = (
        join_skewed(
            chains.join(edge_ends, ["group", "turn", "number"], "left"),
            origins,
            "group",
        )
        .filter("next_x IS NOT NULL OR number = origin.number")
        .withColumn(
            "corner_no", expr("int(number - origin.number - if(turn = 1, 0, 1))")
        )
    )
    return join_skewed(
        vertices, vertices.groupBy("group").agg(area).join(sizes, "group"), "group"
    )
