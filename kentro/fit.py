"""Iteration history and stopping criteria shared by all iterative fits."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kentro.frames import create_local_dataframe
from kentro.model import Center, Model

# Shifts below this are reported as 0.
NEGLIGIBLE_SHIFT = 1e-9

STEP_SCHEMA = (
    "cluster_id int, center array<double>, n_points bigint, weight double, "
    "shift double, moved boolean"
)


@dataclass(frozen=True)
class Cluster:
    """Statistics for one cluster in one iteration.

    `weight` is the total weight of its points, and `cost` their weighted squared distance to the
    centroid before it moved to `center`. `members` is a fingerprint of those points.
    """

    center: Center
    n_points: int
    weight: float
    cost: float = 0.0
    members: int | None = None

    def has_members_of(self, other: Cluster) -> bool:
        has_fingerprint = self.members is not None
        return has_fingerprint and (self.n_points, self.members) == (
            other.n_points,
            other.members,
        )


@dataclass(frozen=True)
class Step:
    """The result of one iteration. Centroids in `previous` but not in `clusters` were dropped."""

    previous: Model
    clusters: Mapping[int, Cluster]
    tol: float
    measure: Callable[[Center, Center], float] = math.dist

    @cached_property
    def model(self) -> Model:
        return Model(
            {
                cluster_id: cluster.center
                for cluster_id, cluster in self.clusters.items()
            }
        )

    def shift(self, cluster_id: int) -> float:
        """Return the distance between a retained centroid's previous and updated positions."""
        return self.measure(self.previous[cluster_id], self.model[cluster_id])

    def moved(self, cluster_id: int) -> bool:
        """Return whether the centroid moved strictly more than `tol`."""
        return self.shift(cluster_id) > self.tol

    @cached_property
    def n_moved(self) -> int:
        """The number of centroids that moved, excluding dropped centroids."""
        return sum(map(self.moved, self.clusters))

    @property
    def cost(self) -> float:
        """The cost of the model at the start of this iteration."""
        return math.fsum(cluster.cost for cluster in self.clusters.values())

    @property
    def gain(self) -> float:
        """The relative reduction in `cost` from moving the centroids to their cluster means."""
        reduction = sum(
            cluster.weight * self.shift(i) ** 2 for i, cluster in self.clusters.items()
        )
        return reduction / self.cost if self.cost else 0.0

    def rows(self) -> list[tuple]:
        """Return one `STEP_SCHEMA` row per retained centroid."""
        rows = []
        for cluster_id, center in self.model.items():
            cluster = self.clusters[cluster_id]
            shift = self.shift(cluster_id)
            reported_shift = shift if shift >= NEGLIGIBLE_SHIFT else 0.0
            moved = self.moved(cluster_id)
            rows.append(
                (
                    cluster_id,
                    center,
                    cluster.n_points,
                    float(cluster.weight),
                    reported_shift,
                    moved,
                )
            )
        return rows

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return this iteration as a DataFrame with `STEP_SCHEMA`."""
        return create_local_dataframe(spark, self.rows(), STEP_SCHEMA)


@dataclass(frozen=True)
class Fit:
    """An initial model and its iteration history. Empty input gives no steps and an empty model.

    `seeding` holds the partial models leading up to `start`, if its centroids were sampled one at
    a time. If `start` came from an iteration of an earlier fit instead, `before` holds that
    iteration's clusters.
    """

    start: Model
    steps: tuple[Step, ...] = ()
    seeding: tuple[Model, ...] = ()
    before: Mapping[int, Cluster] = field(default_factory=dict)

    @property
    def model(self) -> Model:
        return self.steps[-1].model if self.steps else Model()

    @property
    def n_iter(self) -> int:
        return len(self.steps)

    @property
    def converged(self) -> bool:
        """False if the fit stopped while centroids were still moving."""
        return not self.steps or self.steps[-1].n_moved == 0

    def after(self, step: Step) -> Fit:
        """Return a copy with `step` appended. Clusters with unchanged members keep their centroid.

        Spark adds partial sums in arrival order, so the mean of the same points can differ in its
        last bits. Treating that as movement would keep a fit with a tiny tolerance from converging.
        """
        previous_clusters = self.steps[-1].clusters if self.steps else self.before
        unchanged = {
            i: replace(cluster, center=previous_clusters[i].center)
            for i, cluster in step.clusters.items()
            if i in previous_clusters and cluster.has_members_of(previous_clusters[i])
        }
        step = replace(step, clusters={**step.clusters, **unchanged})
        return replace(self, steps=(*self.steps, step))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the last iteration as a DataFrame, adding `n_iter` and `converged` columns."""
        last_step_df = create_local_dataframe(
            spark, self.steps[-1].rows() if self.steps else [], STEP_SCHEMA
        )
        return last_step_df.withColumns(
            {"n_iter": lit(self.n_iter), "converged": lit(self.converged)}
        )


def validate_stopping_criteria(tol: float, max_iter: int | None) -> None:
    """Raise `ValueError` if `tol` is negative or NaN, or if `max_iter` is less than 1."""
    if not tol >= 0:
        raise ValueError(f"tol must be 0 or more, got {tol}")
    if max_iter is not None and max_iter < 1:
        raise ValueError(f"max_iter must be at least 1, got {max_iter}")


def iterate_until_converged(
    start: Model,
    update: Callable[[Model], Mapping[int, Cluster]],
    tol: float,
    max_iter: int | None = None,
    on_step: Callable[[Fit], None] | None = None,
    measure: Callable[[Center, Center], float] = math.dist,
    before: Mapping[int, Cluster] | None = None,
) -> Fit:
    """Apply `update` until no centroid moves more than `tol`, at most `max_iter` times.

    Each update is a fresh Spark plan over the same input, so lineage does not grow. `on_step`
    is called with the current fit after every iteration.
    """
    validate_stopping_criteria(tol, max_iter)
    fit = Fit(start, before=before or {})
    model = start
    while model and (clusters := update(model)):
        fit = fit.after(Step(model, clusters, tol, measure))
        model = fit.model
        if on_step:
            on_step(fit)
        if fit.converged or fit.n_iter == max_iter:
            break
    return fit


def centroid_history(spark: SparkSession, fit: Fit) -> DataFrame:
    """Return the centroids of every model in a fit, by `phase` and `step`.

    Phase `init` holds the partial models from initialization. In phase `lloyd`, step 0 is the
    initial model and later steps are the iterations; only the iterations have counts and shifts.
    """
    init_models = [("init", step, model) for step, model in enumerate(fit.seeding)]
    rows = [
        (phase, step, cluster_id, center, None, None, None, None)
        for phase, step, model in [*init_models, ("lloyd", 0, fit.start)]
        for cluster_id, center in model.items()
    ]
    for iteration, step in enumerate(fit.steps, start=1):
        rows += [("lloyd", iteration, *row) for row in step.rows()]
    return create_local_dataframe(spark, rows, f"phase string, step int, {STEP_SCHEMA}")
