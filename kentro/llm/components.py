"""Connected components, computed locally within a task or distributed over an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count

from kentro.operators.joins import join_skewed
from kentro.sources.scratch import ScratchFolder


class UnionFind:
    """A disjoint-set forest over row labels, with each tree rooted at its minimum label."""

    def __init__(self, labels: np.ndarray):
        self._labels, self._nodes = np.unique(labels, return_inverse=True)
        self._parents = np.arange(len(self._labels))

    def unite(self, rows: np.ndarray) -> None:
        roots = self._find(self._nodes[rows])
        self._parents[roots] = roots.min()

    def links(self) -> list[np.ndarray]:
        """Return the non-root labels and their corresponding root labels."""
        roots = self._labels[self._find(np.arange(len(self._labels)))]
        return [self._labels[roots < self._labels], roots[roots < self._labels]]

    def _find(self, nodes: np.ndarray) -> np.ndarray:
        """Find the root of each node, using path halving."""
        while ((grandparents := self._parents[self._parents[nodes]]) != nodes).any():
            self._parents[nodes] = grandparents
            nodes = grandparents
        return nodes


def connected_components(edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Rewrite edges `(high, low)`, with `high > low`, until `low` is the component's minimum id.

    The result has exactly one row per node, except for each component's minimum. Small-star and
    large-star steps alternate (Kiveris et al., 2014), so a chain of n ids needs about log n passes.
    Each step is a partial aggregate and a skew-aware join, so no task collects a full adjacency list.
    """
    edges = scratch.materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = scratch.materialize(_large_star(_small_star(edges)).distinct())
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    return join_skewed(edges, _min_neighbours(edges), "high").selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return join_skewed(edges, min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (id, is_high)")
    has_extra_edges = (bool_or("is_high") & (count("*") > 1)).alias("tangled")
    return endpoints.groupBy("id").agg(has_extra_edges).filter("tangled").count() == 0
