"""Capacity-constrained assignment for few centroids and dimensions. Coordinates must be in range.

Spark aggregates the points into graded cells, whose number does not grow with the input. Assigning
those cells at minimum cost is a small transportation problem. Spark then applies the resulting
quotas to the points and checks the optimality gap against a dual bound over all points. If the gap
is too large the cells are refined, at most until each holds a single location.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, pmod, row_number, xxhash64

from kentro.frames import columns_except, create_local_dataframe
from kentro.functions.geometry import XY, Axes, distance, double_sql
from kentro.functions.moments import moments
from kentro.functions.search import distances
from kentro.model import Model, collect_centroids
from kentro.operators.assign import assign_nearest, total_distance
from kentro.operators.cells import graded_cell
from kentro.operators.joins import join_local_values
from kentro.operators.lloyd import lloyd_step

_INITIAL_RESOLUTION = 8
# Split cells are salted into buckets of about this many points, each numbered in one task.
POINTS_PER_LOT = 100_000


def assign_balanced(
    points: DataFrame,
    model: Model,
    capacity_percent: int,
    slack: float,
    *,
    axes: Axes = XY,
    key: str = "point_id",
) -> DataFrame:
    """Add `cluster_id` and `distance` so that no cluster exceeds its capacity.

    The capacity is `capacity_percent` % of the mean cluster size, rounded up. The sum of squared
    distances is at most 1 + `slack` times the optimum. Points with identical coordinates may be
    assigned to different clusters.
    """
    if capacity_percent < 100 or not slack > 0:
        raise ValueError(
            "capacity_percent must be at least 100 and slack must be positive"
        )
    nearest = assign_nearest(points, model, axes)
    unconstrained = lloyd_step(points, model, 0.0, axes)
    sizes = [cluster.n_points for cluster in unconstrained.clusters.values()]
    capacity = -(-capacity_percent * sum(sizes) // (100 * max(len(model), 1)))
    if max(sizes, default=0) <= capacity:
        return nearest
    center_cols = [f"_center{i}" for i in range(len(axes))]
    passthrough_cols = columns_except(points, "cluster_id", "distance")
    scale = double_sql(math.sqrt(unconstrained.cost / sum(sizes)) / 2)
    resolution = _INITIAL_RESOLUTION
    while True:
        binned = join_local_values(nearest, "cluster_id", model, center_cols).select(
            *passthrough_cols,
            graded_cell(axes, center_cols, scale, resolution).alias("_cell"),
        )
        summary = binned.groupBy("_cell").agg(*moments(axes))
        cells, counts, means, variances = zip(
            *sorted(collect_centroids(summary, len(axes)))
        )
        costs = distances(np.array(means)[:, None], model.centers) ** 2
        flows, prices = _solve_min_cost_flow(costs.tolist(), counts, capacity)
        assigned = _apply_quotas(binned, dict(zip(cells, flows)), list(model), key)
        balanced = join_local_values(assigned, "cluster_id", model, center_cols).select(
            *passthrough_cols,
            "cluster_id",
            distance(axes, center_cols).alias("distance"),
        )
        if not np.any(variances):
            return balanced
        cost = balanced.agg(expr("sum(distance * distance)")).first()[0]
        if cost <= (1 + slack) * _cost_lower_bound(
            points, model, prices, capacity, axes
        ):
            return balanced
        resolution *= 2


def _solve_min_cost_flow(
    costs: list[list[float]], counts: tuple[int, ...], capacity: int
) -> tuple[list[Counter], list[float]]:
    """Return the flow of points from each cell to each centroid, and the centroids' shadow prices.

    Uses successive shortest paths. Each cell starts at its cheapest centroid, then excess flow is
    routed to centroids with spare capacity. An edge's weight is the lowest marginal cost of
    reassigning any one cell between its two centroids.
    """
    k = len(costs[0])
    flows = [Counter() for _ in costs]
    loads = [0] * k
    prices = [0.0] * k
    move_heaps = [[[] for _ in range(k)] for _ in range(k)]

    def add_flow(cell: int, target: int, amount: int) -> None:
        if not flows[cell][target]:
            for other in range(k):
                marginal_cost = costs[cell][other] - costs[cell][target]
                heapq.heappush(move_heaps[target][other], (marginal_cost, cell))
        flows[cell][target] += amount
        loads[target] += amount

    def find_cheapest_move(source: int, target: int) -> tuple[float, int]:
        heap = move_heaps[source][target]
        while not flows[heap[0][1]][source]:
            heapq.heappop(heap)
        return heap[0]

    for cell, (row, count) in enumerate(zip(costs, counts)):
        add_flow(cell, row.index(min(row)), count)
    while (excess := max(loads) - capacity) > 0:
        frontier, settled = {loads.index(max(loads)): (0.0, [])}, {}
        while True:
            current = min(frontier, key=lambda node: frontier[node][0])
            settled[current], path = frontier.pop(current)
            if loads[current] < capacity:
                break
            for neighbor in set(range(k)) - set(settled):
                marginal_cost, cell = find_cheapest_move(current, neighbor)
                length = (
                    settled[current]
                    + marginal_cost
                    + prices[neighbor]
                    - prices[current]
                )
                if neighbor not in frontier or length < frontier[neighbor][0]:
                    frontier[neighbor] = (length, [*path, (cell, current, neighbor)])
        for node, length in settled.items():
            prices[node] += max(settled[current] - length, 0.0)
        amount = min(
            excess,
            capacity - loads[current],
            *(flows[cell][source] for cell, source, _ in path),
        )
        for cell, source, target in path:
            add_flow(cell, target, amount)
            add_flow(cell, source, -amount)
    return [+flow for flow in flows], prices


def _apply_quotas(
    binned: DataFrame, flows: dict[int, Counter], cluster_ids: list[int], key: str
) -> DataFrame:
    """Add `cluster_id`. Only the few cells that are split across centroids are shuffled.

    The quotas are safe to broadcast: they scale with the cell count, which was checked on collect.
    """
    spark = binned.sparkSession
    unsplit_cells = [
        (cell, cluster_ids[min(flow)]) for cell, flow in flows.items() if len(flow) == 1
    ]
    targets = create_local_dataframe(spark, unsplit_cells, "_cell long, cluster_id int")
    assigned = binned.join(broadcast(targets), "_cell")
    quotas = []
    for cell, flow in flows.items():
        allocated = 0
        for target, amount in sorted(flow.items()) if len(flow) > 1 else []:
            quotas.append(
                (cell, cluster_ids[target], allocated + 1, allocated + amount)
            )
            allocated += amount
    if not quotas:
        return assigned
    n_buckets = {
        cell: [math.ceil(flows[cell].total() / POINTS_PER_LOT)] for cell, *_ in quotas
    }
    salted = join_local_values(binned, "_cell", n_buckets, ["_n_lots"]).withColumn(
        "_lot", pmod(xxhash64(key), col("_n_lots").cast("long"))
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("_cell").orderBy("_lot")
    ) - col("count")
    bucket_sizes = salted.groupBy("_cell", "_lot").count()
    offsets = bucket_sizes.select("_cell", "_lot", bucket_offset.alias("_skip"))
    row_in_bucket = row_number().over(
        Window.partitionBy("_cell", "_lot").orderBy(xxhash64(key), key)
    )
    ranges = create_local_dataframe(
        spark, quotas, "_cell long, cluster_id int, _first long, _last long"
    )
    numbered = (
        salted.join(offsets, ["_cell", "_lot"])
        .withColumn("_number", col("_skip") + row_in_bucket)
        .join(broadcast(ranges), "_cell")
        .filter("_number BETWEEN _first AND _last")
    )
    return assigned.unionByName(numbered.select(*columns_except(assigned)))


def _cost_lower_bound(
    points: DataFrame, model: Model, prices: list[float], capacity: int, axes: Axes
) -> float:
    """Return the dual bound: sum(min(squared distance + price)) - capacity * sum(prices)."""
    augmented_model = Model(
        (i, [*model[i], math.sqrt(price)]) for i, price in zip(model, prices)
    )
    penalized_cost = (
        total_distance(points, augmented_model, 2, [*axes, "0D"]).first().total
    )
    return penalized_cost - capacity * math.fsum(prices)
