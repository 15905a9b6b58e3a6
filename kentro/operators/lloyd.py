"""Lloyd's algorithm: assign each point to its nearest centroid, then recompute cluster means."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from kentro.fit import (
    Cluster,
    Fit,
    Step,
    validate_stopping_criteria,
    iterate_until_converged,
)
from kentro.functions.geometry import XY, Axes, distance, vector_axes, vector_sql
from kentro.functions.moments import mean_vector, membership_fingerprint_sql
from kentro.model import Model
from kentro.operators.assign import assign_nearest, assign_to_each, assign_to_own
from kentro.operators.averaging import (
    average_clusters,
    average_clusters_by,
    averaging,
    cached_coordinates,
)


def cluster_means(
    assignments: DataFrame, by: str = "cluster_id", axes: Axes = XY
) -> DataFrame:
    """Compute the size `n_points` and mean `center` of each group in `assignments`."""
    return assignments.groupBy(by).agg(
        count("*").alias("n_points"), mean_vector(axes).alias("center")
    )


def centroid_shift(
    new_centroids: DataFrame,
    old_centroids: DataFrame,
    keys: Sequence[str] = ("cluster_id",),
    axes: Axes = XY,
) -> DataFrame:
    """Join two centroid tables on `keys` and compute each `shift`, dropping unmatched ids."""
    new_vectors = new_centroids.selectExpr(*keys, f"{vector_sql(axes)} AS _new")
    old_vectors = old_centroids.selectExpr(*keys, f"{vector_sql(axes)} AS _old")
    shift = distance(vector_axes("_new", len(axes)), vector_axes("_old", len(axes)))
    return new_vectors.join(old_vectors, list(keys)).select(*keys, shift.alias("shift"))


def count_moved(shifts: DataFrame, tol: float, by: Sequence[str] = ()) -> DataFrame:
    """Count shifts strictly above `tol` as `n_moved`, and set `converged` if there are none."""
    counts = shifts.groupBy(*by).agg(count_if(col("shift") > tol).alias("n_moved"))
    return counts.withColumn("converged", col("n_moved") == 0)


def update_centroids(
    assigned: DataFrame, centroids: DataFrame, keys: list[str], axes: Axes
) -> DataFrame:
    """Update a centroid table once, returning `center`, `n_points`, `members`, `cost` and `shift`.

    If `centroids` is the previous iteration's output, clusters with unchanged membership keep
    their centroid, as in `Fit.after`.
    """
    cluster_stats = assigned.groupBy(*keys).agg(
        expr(vector_sql(f"avg({axis})" for axis in axes)).alias("mean"),
        count("*").alias("n_points"),
        expr(f"xxhash64(count(*), {membership_fingerprint_sql(axes)})").alias(
            "members"
        ),
        expr("sum(distance * distance)").alias("cost"),
    )
    old_members_sql = "members" if "members" in centroids.columns else "NULL"
    old_centroids = centroids.selectExpr(
        *keys, "center AS old", f"{old_members_sql} AS old_members"
    )
    shift = distance(vector_axes("center", len(axes)), vector_axes("old", len(axes)))
    return (
        cluster_stats.join(old_centroids, keys)
        .withColumn("center", expr("if(members = old_members, old, mean)"))
        .select(*keys, "center", "n_points", "members", "cost", shift.alias("shift"))
    )


def lloyd_step(
    points: DataFrame,
    model: Model,
    tol: float,
    axes: Axes = XY,
    weight: str | None = None,
) -> Step:
    """Run one iteration. Empty clusters are dropped; the others keep their ids."""
    validate_stopping_criteria(tol, None)
    clusters = (
        average_clusters(assign_nearest(points, model, axes), axes, weight)
        if model
        else {}
    )
    return Step(model, clusters, tol)


def fit_lloyd(
    points: DataFrame,
    initial_model: Model,
    tol: float,
    max_iter: int | None = None,
    *,
    axes: Axes = XY,
    weight: str | None = None,
    on_step: Callable[[Fit], None] | None = None,
    before: Mapping[int, Cluster] | None = None,
) -> Fit:
    """Iterate from `initial_model` until no centroid moves more than `tol`, up to `max_iter` times.

    `weight` names a column of positive weights; a point with weight 2 counts as two points. To
    resume a fit with the same results as an uninterrupted run, pass the clusters from its last
    step as `before`.
    """
    with averaging(points, initial_model, axes, weight) as update_clusters:
        return iterate_until_converged(
            initial_model, update_clusters, tol, max_iter, on_step, before=before
        )


def fit_many(
    points: DataFrame,
    initial_models: Mapping[int, Model],
    tol: float,
    max_iter: int | None = None,
    min_gain: float = 0.0,
    *,
    axes: Axes = XY,
    own_points: bool = False,
) -> dict[int, Fit]:
    """Fit multiple models with one shared scan per iteration; each fit stops independently.

    Each model is fitted on all points, or with `own_points` only on those whose `model_no` matches
    its key. A fit also stops once an iteration's relative cost reduction is below `min_gain`.
    """
    validate_stopping_criteria(tol, max_iter)
    assign = assign_to_own if own_points else assign_to_each
    fits = {model_no: Fit(model) for model_no, model in initial_models.items()}
    active_models = {
        model_no: model for model_no, model in initial_models.items() if model
    }
    with cached_coordinates(points, axes, "model_no" if own_points else None) as (
        coords,
        axes,
    ):
        while active_models:
            clusters_by_model = average_clusters_by(
                assign(coords, active_models, axes), "model_no", axes
            )
            steps = {
                model_no: Step(active_models[model_no], clusters, tol)
                for model_no, clusters in clusters_by_model.items()
            }
            fits |= {
                model_no: fits[model_no].after(step) for model_no, step in steps.items()
            }
            active_models = {
                model_no: step.model
                for model_no, step in steps.items()
                if step.n_moved
                and fits[model_no].n_iter != max_iter
                and step.gain >= min_gain
            }
    return fits
