"""Maintain model coverage: add centroids where uncovered readings are dense, retire unused ones."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from kentro.frames import cached, create_local_dataframe
from kentro.functions.geometry import XY
from kentro.functions.moments import mean_vector
from kentro.model import Model, collect_centroids
from kentro.operators.assign import assign_nearest, nearest_distance
from kentro.operators.cells import grid_cell
from kentro.operators.lloyd import cluster_means
from kentro.sources.scratch import ScratchFolder
from kentro.sources.weeks import WeeklyModelStore, partition_by_week

NEW, KEPT, RETIRED = "new", "kept", "retired"

# Changelog in each version's folder, recording that week's change to every centroid.
_CHANGES_FILE = "_changes.json"
_REPORT_SCHEMA = "week_start date, cluster_id int, status string, n_readings bigint, x double, y double"

# Distances within this relative tolerance of `reach` are deferred to the next scan.
_ROUNDING_TOLERANCE = 1e-9


class CentroidChange(NamedTuple):
    """A centroid's status, number of assigned readings and latest position after a revision."""

    cluster_id: int
    status: str
    n_readings: int
    x: float
    y: float


@dataclass(frozen=True)
class CoverageRule:
    """Assigns a reading to its nearest centroid if within `reach`; other readings are uncovered.

    A grid cell of size `cell_side` qualifies for a centroid if its uncovered readings number at
    least `min_readings` and make up at least `min_share` of all readings. `min_share` also bounds
    the number of cells collected to the driver.
    """

    reach: float
    cell_side: float
    min_readings: int = 3
    min_share: float = 0.005

    def __post_init__(self):
        if not 0 < self.min_share <= 1:
            raise ValueError("min_share must be in (0, 1]")
        if not 0 < self.cell_side < self.reach * math.sqrt(2):
            raise ValueError(
                "reach must exceed half a cell's diagonal, for a mean to cover any"
            )

    def revise(
        self, readings: DataFrame, model: Model, next_id: int
    ) -> list[CentroidChange]:
        """Add centroids with IDs from `next_id`, recompute all means, and retire empty clusters."""
        discovered = dict(enumerate(self.discover(readings, model), next_id))
        extended_model = Model({**model, **discovered})
        covered = assign_nearest(readings, extended_model).filter(
            col("distance") <= self.reach
        )
        changes = {
            i: CentroidChange(i, RETIRED, 0, *center)
            for i, center in extended_model.items()
        }
        for i, n_readings, center in cluster_means(covered).collect():
            changes[i] = CentroidChange(
                i, NEW if i in discovered else KEPT, n_readings, *center
            )
        return list(changes.values())

    def discover(self, readings: DataFrame, model: Model) -> list[list[float]]:
        """Greedily add a centroid at the mean of the densest uncovered cell until none qualifies.

        Ties are broken by lowest x, then y. Only the uncovered readings are rescanned, and only
        when a new centroid partially covers the next candidate cell.
        """
        min_fraction = Fraction(self.min_share).limit_denominator(10**9)
        min_count, discovered = (
            max(self.min_readings, math.ceil(min_fraction * readings.count())),
            [],
        )
        with cached(self._uncovered(readings, model)) as uncovered:
            while cells := self._crowded(
                self._uncovered(uncovered, Model(enumerate(discovered))), min_count
            ):
                # At large coordinates, a rounded mean may cover none of its cell and repeat forever.
                selected, is_final = self._take(
                    [cell for cell in cells if cell.center not in discovered]
                )
                discovered += selected
                if is_final:
                    break
        return discovered

    def _uncovered(self, readings: DataFrame, model: Model) -> DataFrame:
        return (
            nearest_distance(readings, model)
            .filter(col("distance") > self.reach)
            .select(*XY)
        )

    def _crowded(self, uncovered: DataFrame, min_count: int) -> list[Row]:
        """Return the mean and bounding box per cell with at least `min_count` readings, densest first."""
        cell = array(*grid_cell(self.cell_side)).alias("cell")
        summary = uncovered.groupBy(cell).agg(
            count("*").alias("n"),
            mean_vector(XY).alias("center"),
            array(*map(F.min, XY)).alias("low"),
            array(*map(F.max, XY)).alias("high"),
        )
        cells = collect_centroids(summary.filter(col("n") >= min_count), len(XY))
        return sorted(cells, key=lambda row: (-row.n, row.cell))

    def _take(self, cells: list[Row]) -> tuple[list[list[float]], bool]:
        """Select the centers of uncovered cells in order, stopping if one may be partially covered.

        Also returns whether every cell was resolved, in which case no qualifying cell remains.
        """
        selected = []
        for cell in cells:
            if _nearest_distance_bounds(cell, selected)[0] > self.reach * (
                1 + _ROUNDING_TOLERANCE
            ):
                selected.append(cell.center)
            if _nearest_distance_bounds(cell, selected)[1] > self.reach * (
                1 - _ROUNDING_TOLERANCE
            ):
                return selected, False
        return selected, True


def revise_weekly(
    readings: DataFrame, model: Model, path: str, coverage: CoverageRule, time_col: str
) -> DataFrame:
    """Revise the model for each week of `time_col` in order, and return every `CentroidChange`.

    Each week's model, excluding retired centroids, is published to `<path>/week=<date>`. IDs are
    never reused. Published weeks are not reprocessed: their stored changes are reported, and later
    weeks resume from them. Readings must be in range.
    """
    spark = readings.sparkSession
    rows = []
    next_id = max(model, default=-1) + 1
    store = WeeklyModelStore(spark, path)
    published = store.weeks()
    with ScratchFolder(spark) as scratch:
        pending = partition_by_week(readings, time_col, scratch, skip=published)
        for week in sorted([*published, *pending]):
            if week in pending:
                changes = coverage.revise(pending[week], model, next_id)
                store.publish(
                    week,
                    _build_active_model(changes),
                    {_CHANGES_FILE: json.dumps(changes)},
                )
            else:
                stored_changes = json.loads(store.folder(week).read_file(_CHANGES_FILE))
                changes = [CentroidChange(*record) for record in stored_changes]
            model = _build_active_model(changes)
            next_id = max([next_id, *(change.cluster_id + 1 for change in changes)])
            rows += [(week, *change) for change in changes]
    return create_local_dataframe(spark, rows, _REPORT_SCHEMA)


def _nearest_distance_bounds(cell: Row, centers: list[list[float]]) -> np.ndarray:
    """Return lower and upper bounds on the nearest-center distance of the cell's readings."""
    low, high = (
        corner - np.reshape(centers, (-1, len(XY))) for corner in (cell.low, cell.high)
    )
    offsets = np.clip(0, low, high), np.maximum(-low, high)
    return np.linalg.norm(offsets, axis=2).min(axis=1, initial=np.inf)


def _build_active_model(changes: list[CentroidChange]) -> Model:
    return Model(
        (change.cluster_id, (change.x, change.y))
        for change in changes
        if change.status != RETIRED
    )
