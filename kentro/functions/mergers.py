"""Agglomerative merging of a model's clusters without a full pairwise cost matrix."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np


def iter_min_cost_merges(
    k: int, cost_fn: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, int, float]]:
    """Repeatedly yield the lowest-cost pair of rows and its merge cost until one row remains.

    `cost_fn(row, others)` returns the cost of merging `row` with each of `others`. The caller must
    store the merged cluster in the lower row before requesting the next pair. Ties go to the lowest
    row indices. Only each row's lowest-cost later neighbor is stored, so memory is linear in `k`.
    """
    is_active = np.ones(k, bool)
    neighbors = np.zeros(k, int)
    min_costs = np.full(k, np.inf)
    stale_rows = np.arange(k)
    for _ in range(k - 1):
        rows = np.flatnonzero(is_active)
        for row in stale_rows[stale_rows < rows[-1]]:
            later_rows = rows[rows > row]
            costs = cost_fn(row, later_rows)
            neighbors[row], min_costs[row] = later_rows[costs.argmin()], costs.min()
        target = rows[min_costs[rows[:-1]].argmin()]
        source = neighbors[target]
        yield int(target), int(source), float(min_costs[target])
        is_active[source] = False
        earlier_rows = rows[rows < target]
        affected_rows = earlier_rows[
            cost_fn(target, earlier_rows) <= min_costs[earlier_rows]
        ]
        stale_rows = np.union1d(
            affected_rows,
            np.flatnonzero(is_active & np.isin(neighbors, (target, source))),
        )
