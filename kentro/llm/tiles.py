"""Compare the shingle sets of arbitrarily large cells in tasks of bounded size.

A cell is a group of sets that may match each other. It is partitioned into tiles, and each task
processes at most two tiles. The first pass compares each tile only with itself and its neighbours,
which connects a group of near duplicates at linear cost. Sets still outside their cell's largest
component must then be compared with every tile. This second pass uses sketches in wider tiles, and
a set's shingles are shuffled only to tasks where its sketch has a candidate match. Candidate pairs
are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, expr, max_by, struct

from kentro.llm.components import connected_components
from kentro.llm.corpus import MAX_TASKS
from kentro.llm.packs import bucket_count
from kentro.llm.texts import TextBuffer
from kentro.operators.joins import join_skewed
from kentro.sources.scratch import ScratchFolder

# Target sets per tile. Tiles hold fewer if the sets have more than `_SHINGLES_PER_SET` shingles.
TILE_SETS = 512
_SHINGLES_PER_SET = 2048
# Maximum set and shingle capacity of a sketch tile, as multiples of a regular tile's.
_WIDER_IN_SETS, _WIDER_IN_SHINGLES = 8, 2
# Widening never reduces a cell below this many tiles, to preserve parallelism.
_MIN_WIDE_TILES = 4

_ASSIGNMENT_COLUMNS = ["cell", "task", "doc_id", "probes", "indexed"]


class TaskSets:
    """The sets assigned to one task, sorted by id so that task retries are deterministic.

    Each `probing` set is compared with the `indexed` sets. Pairs with equal `labels` are skipped
    because they are already connected.
    """

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by("doc_id")
        self.ids, self.labels, self._probes, indexed = (
            self.rows[name].to_numpy().copy()
            for name in ("doc_id", "label", "probes", "indexed")
        )
        self.probing = np.flatnonzero(self._probes)
        self.indexed = np.flatnonzero(indexed)

    def due(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates to compare with `probe`. If both probe, the later owns the pair."""
        owns_pair = ~self._probes[candidates] | (candidates < probe)
        return candidates[owns_pair & (self.labels[candidates] != self.labels[probe])]

    def shingle_sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's sorted shingles, concatenated, and the size of each set."""
        buffer = TextBuffer.of(self.rows["shingles"])
        return buffer.values(np.uint64), buffer.lengths // 8


class Matcher(Protocol):
    """Interface for comparing the sets assigned to a task."""

    link_schema: str

    def with_sketches(self, sets: DataFrame) -> DataFrame:
        """Add a `sketch` column whose values are comparable within a cell."""

    def screen(self, task_sets: TaskSets) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probing set with its `TaskSets.due` candidates that pass the sketch filter."""

    def links(self, task_sets: TaskSets) -> pa.Table:
        """Return links verified on the full sets, in `link_schema` (includes `high` and `low`)."""


@dataclass(frozen=True)
class TilePartitioner:
    """Partitions rows of `cell`, `doc_id`, `n_shingles` and `shingles`, keeping extra columns."""

    matcher: Matcher
    tile_sets: int = TILE_SETS

    def __post_init__(self):
        if self.tile_sets < 1:
            raise ValueError("tile_sets must be positive")

    def count_sql(
        self, set_factor: int = 1, shingle_factor: int = 1, where: str = "true"
    ) -> str:
        """Build a SQL aggregate for a cell's tile count, scaling tile capacity by the factors."""
        capacity = self.tile_sets * _SHINGLES_PER_SET * shingle_factor
        min_set_cost = capacity // (self.tile_sets * set_factor)
        return f"ceil(sum(if({where}, greatest(n_shingles, {min_set_cost}), 0)) / {capacity})"

    def connect(self, sets: DataFrame, scratch: ScratchFolder) -> DataFrame:
        """Map each linked id (`high`) to its component's smallest (`low`). Requires `n_tiles`."""
        roots = connected_components(self._along(sets).select("high", "low"), scratch)
        pending = sets.filter("n_tiles > 2").drop("n_tiles")
        if pending.isEmpty():
            return roots
        extra_links = self.across(
            scratch.materialize(_mark_minority_components(pending, roots))
        )
        return connected_components(
            roots.union(extra_links.select("high", "low")), scratch
        )

    def across(self, marked_sets: DataFrame) -> DataFrame:
        """Find links from sets flagged `seeks` to sets in the same cell with another `label`."""
        counts = marked_sets.groupBy("cell").agg(
            self._sketch_tiles("seeks").alias("n_seeking"),
            self._sketch_tiles("NOT seeks").alias("n_resting"),
            *(count("*").alias("n_sets"), count_if("seeks").alias("n_seekers")),
        )
        # Sketches are small but costly to compare, so size partitions by row count, not bytes.
        n_rows = counts.selectExpr(
            "sum(n_sets * n_seeking + n_seekers * n_resting)"
        ).first()[0]
        n_tasks = bucket_count(
            marked_sets.sparkSession, n_rows or 0, _WIDER_IN_SETS * TILE_SETS
        )
        sketches = self.matcher.with_sketches(marked_sets).drop("shingles")
        tile = "if(seeks, 0, n_seeking) + pmod(xxhash64(doc_id), if(seeks, n_seeking, n_resting))"
        other_tiles = "explode(sequence(0L, n_seeking + if(seeks, n_resting, 0) - 1))"
        assignments = (
            join_skewed(sketches, counts.filter("n_seeking > 0"), "cell")
            .selectExpr("*", f"{tile} AS tile", f"{other_tiles} AS other")
            .selectExpr(
                *sketches.columns,
                "least(tile, other) * (n_seeking + n_resting) + greatest(tile, other) AS task",
                *("tile <= other AS probes", "tile >= other AS indexed"),
            )
            .repartition(min(n_tasks, MAX_TASKS), "cell", "task")
        )
        candidates = assignments.groupBy("cell", "task").applyInArrow(
            lambda rows: self._survivors(TaskSets(rows)),
            assignments.select(_ASSIGNMENT_COLUMNS).schema,
        )
        return self._verify(candidates.join(marked_sets, ["cell", "doc_id"]))

    def _sketch_tiles(self, where: str) -> Column:
        wide_count = self.count_sql(_WIDER_IN_SETS, _WIDER_IN_SHINGLES, where)
        narrow_count = self.count_sql(where=where)
        return expr(f"greatest({wide_count}, least({narrow_count}, {_MIN_WIDE_TILES}))")

    def _along(self, sets: DataFrame) -> DataFrame:
        """Join each tile with itself and with its parent in a binary tree of the cell's tiles."""
        tasks = (
            "filter(array(tile, 2 * tile + 1, 2 * tile + 2), other -> other < n_tiles)"
        )
        assignments = (
            sets.selectExpr("*", "pmod(xxhash64(doc_id), n_tiles) AS tile")
            .selectExpr("*", f"explode({tasks}) AS task")
            .selectExpr(
                "*", "doc_id AS label", "task = tile AS probes", "true AS indexed"
            )
        )
        return self._verify(assignments.drop("tile", "n_tiles"))

    def _survivors(self, task_sets: TaskSets) -> pa.Table:
        has_candidate = np.zeros(len(task_sets.ids), bool)
        for probe, candidates in self.matcher.screen(task_sets):
            has_candidate[probe] |= len(candidates) > 0
            has_candidate[candidates] = True
        return task_sets.rows.select(_ASSIGNMENT_COLUMNS).filter(has_candidate)

    def _verify(self, assignments: DataFrame) -> DataFrame:
        return assignments.groupBy("cell", "task").applyInArrow(
            lambda rows: self.matcher.links(TaskSets(rows)), self.matcher.link_schema
        )


def _mark_minority_components(sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Add `label`, each set's current component, and `seeks`, true outside the cell's largest one.

    Cells with a single component are dropped.
    """
    labelled = join_skewed(
        sets.select("cell", "doc_id"),
        roots.withColumnRenamed("high", "doc_id"),
        "doc_id",
        "left",
    ).selectExpr("cell", "doc_id", "coalesce(low, doc_id) AS label")
    sizes = labelled.groupBy("cell", "label").count()
    largest_label = max_by("label", struct("count", "label")).alias("main")
    largest = (
        sizes.groupBy("cell").agg(largest_label, count("*").alias("n")).filter("n > 1")
    )
    flags = join_skewed(labelled, largest, "cell").selectExpr(
        "cell", "doc_id", "label", "label != main AS seeks"
    )
    return sets.join(flags, ["cell", "doc_id"])
