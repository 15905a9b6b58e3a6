"""Compute each cluster's size, mean and cost from the points and a model, in one scan per iteration.

Every task pre-aggregates its points to one row per centroid before the shuffle, so skewed cluster
sizes add no cost, and only the aggregated rows are collected to the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kentro.fit import Cluster
from kentro.frames import cached, repartition_if_small
from kentro.functions.geometry import (
    XY,
    Axes,
    Metric,
    doubles_sql,
    vector_axes,
    vector_sql,
)
from kentro.functions.memberships import nearest_sums
from kentro.functions.moments import membership_fingerprint_sql
from kentro.functions.search import NearestSearch
from kentro.model import Model
from kentro.operators.assign import (
    MAX_UNROLLED_AXES,
    UNASSIGNED,
    assign_nearest,
    can_unroll,
)
from kentro.operators.blocks import Blocks, cached_blocks

Clusters = dict[int, Cluster]


class UnusablePointError(ValueError):
    """Raised when fitting or sampling finds a point with no finite distance to any centroid."""

    def __init__(self) -> None:
        super().__init__(
            "some points are null, NaN or too large; filter them with `in_range`"
        )


@contextmanager
def cached_coordinates(
    points: DataFrame, axes: Axes, *extra: str | None
) -> Iterator[tuple[DataFrame, Axes]]:
    """Cache only the coordinates, cast to double, and the `extra` columns that are not None.

    Yields the projected DataFrame and its axes. Nested calls detect those axes and reuse the cache.
    """
    extra_cols = [column for column in extra if column]
    if len(axes) <= MAX_UNROLLED_AXES:
        cached_axes = tuple(f"_axis{i}" for i in range(len(axes)))
        coordinates = [
            f"double({axis}) AS {name}" for axis, name in zip(axes, cached_axes)
        ]
    else:
        cached_axes = vector_axes("_vector", len(axes))
        coordinates = [f"{doubles_sql(axes)} AS _vector"]
    if tuple(axes) == cached_axes:
        yield points, axes
    else:
        with cached(
            repartition_if_small(points.selectExpr(*coordinates, *extra_cols))
        ) as projected:
            yield projected, cached_axes


@contextmanager
def averaging(
    points: DataFrame,
    start: Model,
    axes: Axes,
    weight: str | None = None,
    metric: Metric = Metric.EUCLIDEAN,
) -> Iterator[Callable[[Model], Clusters]]:
    """Cache the points as rows or blocks to suit `start`, and yield a per-iteration aggregator."""
    if not start or can_unroll(start, axes):
        with cached_coordinates(points, axes, weight) as (projected, axes):
            yield partial(_average_rows, projected, axes, weight, metric)
    else:
        with cached_blocks(points, axes, weight) as blocks:
            yield partial(_average_blocks, blocks, metric)


def average_clusters(
    assigned: DataFrame, axes: Axes = XY, weight: str | None = None
) -> Clusters:
    """Aggregate the output of `assign_nearest` to one `Cluster` per non-empty cluster."""
    return {
        i: _build_cluster(i, *totals)
        for i, totals in _collect_cluster_totals(assigned, [], axes, weight)
    }


def average_clusters_by(
    assigned: DataFrame, key: str, axes: Axes, weight: str | None = None
) -> dict[int, Clusters]:
    """Compute `average_clusters` for each value of the low-cardinality column `key`."""
    clusters_by_key = defaultdict(dict)
    for value, cluster_id, totals in _collect_cluster_totals(
        assigned, [key], axes, weight
    ):
        clusters_by_key[value][cluster_id] = _build_cluster(cluster_id, *totals)
    return dict(clusters_by_key)


def _collect_cluster_totals(
    assigned: DataFrame, keys: list[str], axes: Axes, weight: str | None
) -> list:
    weight_factor = f"double({weight}) * " if weight else ""
    total_weight = f"sum(double({weight}))" if weight else "count(*)"
    sums = vector_sql(f"sum({weight_factor}double({axis}))" for axis in axes)
    cost = f"sum({weight_factor}distance * distance)"
    totals = expr(
        f"struct(count(*), {total_weight}, {cost}, {membership_fingerprint_sql(axes)}, {sums})"
    )
    return sorted(
        assigned.groupBy(*keys, "cluster_id").agg(totals.alias("totals")).collect()
    )


def _average_rows(
    points: DataFrame, axes: Axes, weight: str | None, metric: Metric, model: Model
) -> Clusters:
    return average_clusters(assign_nearest(points, model, axes, metric), axes, weight)


def _average_blocks(blocks: Blocks, metric: Metric, model: Model) -> Clusters:
    search = NearestSearch(model.centers, metric.value)
    summarize = partial(nearest_sums, search=search, k=len(model))
    totals = blocks.sum((len(model) + 1, 4 + model.dim), summarize).tolist()
    return {
        i: _build_cluster(i, int(n_points), weight, cost, int(fingerprint), sums)
        for i, (n_points, weight, cost, fingerprint, *sums) in zip(
            [*model, UNASSIGNED], totals
        )
        if n_points
    }


def _build_cluster(
    cluster_id: int, n_points: int, weight: float, cost: float, members: int, sums: list
) -> Cluster:
    if cluster_id == UNASSIGNED:
        raise UnusablePointError
    return Cluster(
        tuple(total / weight for total in sums), n_points, weight, cost, members
    )
