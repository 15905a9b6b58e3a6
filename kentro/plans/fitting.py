"""Jobs that fit models to the points table with Lloyd's algorithm."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kentro import fit as fits
from kentro.functions.draws import DEFAULT_SEED
from kentro.functions.geometry import unpack_center, is_valid_weight
from kentro.operators import assign, lloyd
from kentro.operators import kmeans as clusterings
from kentro.operators.cells import fit_on_grid
from kentro.operators.grouped import fit_per_group
from kentro.operators.large_models import fit_from_table
from kentro.operators.profiles import cluster_costs
from kentro.operators.shortcuts import fit_minibatch
from kentro.plans import TOL
from kentro.plans.runs import KMEANSPP_INIT
from kentro.plans.table_runs import fit_table, run_table
from kentro.sources.scratch import materialize, new_path
from kentro.sources.tables import (
    read_table,
    load_centroids,
    load_initial_model,
    read_valid_points,
)
from kentro.sources.text import write_centroids


def kmeans(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit eight clusters with uniform random initialization and label each point."""
    points = read_valid_points(spark, data_dir, "point_id")
    return clusterings.kmeans(points, k=8, tol=TOL, seed=seed).labelled


def kmeanspp(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit eight clusters with distance-weighted (k-means++) initialization and label each point."""
    points = read_valid_points(spark, data_dir, "point_id")
    return clusterings.kmeanspp(points, k=8, tol=TOL, seed=seed).labelled


def fit_lloyd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Lloyd's algorithm from the `main` initial model."""
    fit = lloyd.fit_lloyd(
        read_valid_points(spark, data_dir), load_initial_model(spark, data_dir), TOL
    )
    return unpack_center(
        fit.to_frame(spark).select("cluster_id", "center", "n_points", "n_iter")
    )


def centroid_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_iter: int | None = None,
) -> DataFrame:
    """Fit from the `main` initial model and return the centroids of every iteration.

    Each iteration is checkpointed to a model folder as it completes. If `output` already holds this
    fit, interrupted or stopped at `max_iter`, it resumes from the last checkpoint.
    """
    output = output or new_path(spark, "centroid-history")
    points = read_valid_points(spark, data_dir)
    initial_model = load_initial_model(spark, data_dir)
    fit = fit_table(points, output, initial_model, TOL, max_iter)
    return unpack_center(fits.centroid_history(spark, fit).drop("phase", "weight"))


def kmeanspp_table_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    max_iter: int | None = None,
) -> DataFrame:
    """Run a checkpointed version of `kmeanspp` and write the full labelled table.

    Every sampled centroid and iteration is saved. If `output` already holds this run, it resumes
    from where it stopped.
    """
    output = output or new_path(spark, "table-run")
    points = read_table(spark, data_dir, "points")
    return run_table(
        points, output, 8, TOL, KMEANSPP_INIT, seed, max_iter=max_iter
    ).labelled


def label_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a model with a loose tolerance and write the full table with cluster ids.

    Writes the table to `<output>/points` and the centroids to `<output>/model`.
    """
    output = output or new_path(spark, "label-points")
    initial_model = load_initial_model(spark, data_dir, "ladder")
    model = lloyd.fit_lloyd(
        read_valid_points(spark, data_dir), initial_model, tol=1.0
    ).model
    write_centroids(spark, model, f"{output}/model")
    labelled = assign.label_points(read_table(spark, data_dir, "points"), model)
    return materialize(labelled, f"{output}/points")


def weighted_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model using the `weight` column as sample weights."""
    points = read_valid_points(spark, data_dir, "weight").filter(
        is_valid_weight("weight")
    )
    fit = lloyd.fit_lloyd(
        points, load_initial_model(spark, data_dir), TOL, weight="weight"
    )
    total_weight = col("weight").alias("total_weight")
    return unpack_center(
        fit.to_frame(spark).select(
            "cluster_id", "center", "n_points", total_weight, "n_iter"
        )
    )


def grid_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the points into grid cells of side length 2 and fit a model on the cells."""
    fit = fit_on_grid(
        read_valid_points(spark, data_dir),
        load_initial_model(spark, data_dir),
        2.0,
        TOL,
    )
    counts = ("n_points AS n_cells", "bigint(weight) AS n_points")
    return unpack_center(
        fit.to_frame(spark).selectExpr("cluster_id", "center", *counts, "n_iter")
    )


def minibatch_kmeans(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit mini-batch k-means from the `main` initial model, then evaluate it on all points."""
    points = read_valid_points(spark, data_dir, "point_id")
    initial_model = load_initial_model(spark, data_dir)
    model = fit_minibatch(
        points, initial_model, batch_size=8192, pool_batches=50, seed=seed
    )
    return unpack_center(cluster_costs(points, model))


def fit_large_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the `fine` model, which has thousands of centroids, for at most five iterations."""
    points = read_valid_points(spark, data_dir, "point_id")
    initial_centroids = load_centroids(spark, data_dir, "fine")
    return unpack_center(fit_from_table(points, initial_centroids, TOL, max_iter=5))


def per_set_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per point set, regardless of size, initialized from that set's centroids."""
    points = read_valid_points(spark, data_dir, "point_id", "set_id")
    centroids = read_table(spark, data_dir, "set_centroids")
    return unpack_center(fit_per_group(points, centroids, "set_id", TOL))
