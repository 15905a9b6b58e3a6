"""Hierarchical clustering. Coordinates must be in range."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import when

from kentro.frames import cached, create_local_dataframe
from kentro.functions.geometry import XY, Axes, distance, literal_axes
from kentro.functions.mergers import iter_min_cost_merges
from kentro.functions.moments import moments
from kentro.model import Model, collect_centroids
from kentro.operators.assign import assign_nearest, assign_to_own, label_points
from kentro.operators.averaging import cached_coordinates
from kentro.operators.lloyd import fit_lloyd, fit_many


@dataclass(frozen=True)
class _Node:
    members: DataFrame
    moments: Row

    @property
    def cost(self) -> float:
        return self.moments.n_points * sum(self.moments.variance)


def init_split_centroids(center: Sequence[float], variance: Sequence[float]) -> Model:
    """Initialize centroids 0 and 1 at one standard deviation below and above the mean.

    The offset is along the axis with the highest variance. Ties go to the first axis.
    """
    split_axis = variance.index(max(variance))
    stddev = math.sqrt(variance[split_axis])
    return Model(
        (
            cluster_id,
            [
                value + sign * stddev * (axis == split_axis)
                for axis, value in enumerate(center)
            ],
        )
        for cluster_id, sign in enumerate((-1, 1))
    )


def build_merge_tree(points: DataFrame, model: Model, axes: Axes = XY) -> DataFrame:
    """Merge the non-empty clusters of `model` pairwise using Ward linkage (Ward, 1963).

    Returns one row per merge: the remaining `n_clusters`, `kept_id`, `merged_id`, the merged
    cluster's `n_points` and `center`, and `total_cost`. The merged cluster keeps the smaller id,
    and ties go to the lowest ids. All merges are derived from each cluster's size, mean and cost,
    which are computed in a single scan.
    """
    cluster_stats = (
        assign_nearest(points, model, axes).groupBy("cluster_id").agg(*moments(axes))
    )
    stats_rows = sorted(collect_centroids(cluster_stats, len(axes))) if model else []
    ids, sizes, centers, variances = (
        [row[name] for row in stats_rows] for name in cluster_stats.columns
    )
    cost = math.fsum(size * sum(variance) for size, variance in zip(sizes, variances))
    sizes, centers, rows = np.array(sizes, float), np.array(centers), []

    def compute_merge_costs(idx: int, others: np.ndarray) -> np.ndarray:
        squared_distances = np.square(centers[others] - centers[idx]).sum(axis=1)
        return (
            sizes[idx]
            * sizes[others]
            * squared_distances
            / (sizes[idx] + sizes[others])
        )

    for target, source, merge_cost in iter_min_cost_merges(
        len(ids), compute_merge_costs
    ):
        sizes[target] += sizes[source]
        centers[target] += (
            (centers[source] - centers[target]) * sizes[source] / sizes[target]
        )
        cost += merge_cost
        merged_stats = int(sizes[target]), centers[target].tolist()
        rows.append(
            (len(ids) - len(rows) - 1, ids[target], ids[source], *merged_stats, cost)
        )
    schema = "n_clusters int, kept_id int, merged_id int, n_points bigint, center array<double>"
    return create_local_dataframe(
        points.sparkSession, rows, f"{schema}, total_cost double"
    )


def bisect(
    points: DataFrame, n_leaves: int, tol: float, *, axes: Axes = XY
) -> DataFrame:
    """Run bisecting k-means until there are `n_leaves` leaves or no leaf can be split.

    Each step splits the highest-cost leaf. Node 1 is the root, and node n has children 2n and
    2n + 1. Returns one row per node: `node_id, n_points, center, cost, is_leaf`.
    """
    nodes = {}
    with cached_coordinates(points, axes) as (coords, axes):
        root = _Node(coords, coords.agg(*moments(axes)).first())
        if root.moments.n_points:
            nodes[1] = root
        splittable = {node_id for node_id, node in nodes.items() if node.cost > 0}
        while splittable and (len(nodes) + 1) // 2 < n_leaves:
            parent_id = max(sorted(splittable), key=lambda node_id: nodes[node_id].cost)
            splittable.remove(parent_id)
            for child_idx, child in enumerate(_split_node(nodes[parent_id], tol, axes)):
                nodes[2 * parent_id + child_idx] = child
                if child.cost > 0:
                    splittable.add(2 * parent_id + child_idx)
    rows = [
        (
            node_id,
            node.moments.n_points,
            node.moments.center,
            node.cost,
            2 * node_id not in nodes,
        )
        for node_id, node in sorted(nodes.items())
    ]
    schema = "node_id bigint, n_points bigint, center array<double>, cost double, is_leaf boolean"
    return create_local_dataframe(points.sparkSession, rows, schema)


def subcluster(
    points: DataFrame,
    model: Model,
    tol: float,
    max_iter: int | None,
    *,
    axes: Axes = XY,
) -> DataFrame:
    """Add `cluster_id` from `model`, and `sub_id` from a separate fit within each cluster.

    Each fit is initialized at the corners of the box one standard deviation around the cluster
    mean, which suits low-dimensional data. All clusters share one scan per iteration.
    """
    members = label_points(points, model, axes).withColumnRenamed(
        "cluster_id", "model_no"
    )
    with cached_coordinates(members, axes, "model_no") as (coords, coord_axes):
        parent_stats = coords.groupBy("model_no").agg(*moments(coord_axes)).collect()
        initial_models = {
            row.model_no: _init_corner_centroids(row.center, row.variance)
            for row in parent_stats
        }
        fits = fit_many(
            coords, initial_models, tol, max_iter, axes=coord_axes, own_points=True
        )
    models = {parent_id: fit.model for parent_id, fit in fits.items()}
    assigned = assign_to_own(members, models, axes).withColumnRenamed(
        "cluster_id", "sub_id"
    )
    return assigned.withColumnRenamed("model_no", "cluster_id")


def _init_corner_centroids(center: Sequence[float], variance: Sequence[float]) -> Model:
    bounds = [
        (mean - math.sqrt(v), mean + math.sqrt(v)) for mean, v in zip(center, variance)
    ]
    return Model(enumerate(itertools.product(*bounds)))


def _split_node(node: _Node, tol: float, axes: Axes) -> list[_Node]:
    """Run 2-means and return the last iteration's two clusters, or `[]` if only one remains."""
    initial_model = init_split_centroids(node.moments.center, node.moments.variance)
    with cached(node.members) as members:
        last_step = fit_lloyd(members, initial_model, tol, axes=axes).steps[-1]
        if len(last_step.clusters) < 2:
            return []
        assigned = assign_nearest(members, last_step.previous, axes)
        child_stats = sorted(
            assigned.groupBy("cluster_id").agg(*moments(axes)).collect()
        )
    left_distance, right_distance = (
        distance(axes, literal_axes(center)) for center in last_step.previous.values()
    )
    nearest_id = when(left_distance <= right_distance, 0).otherwise(1)
    return [
        _Node(node.members.filter(nearest_id == row.cluster_id), row)
        for row in child_stats
    ]
