"""Jobs that fit robust, soft and hierarchical clustering models to the points table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kentro.functions.geometry import unpack_center
from kentro.operators.hierarchy import bisect, build_merge_tree, subcluster
from kentro.operators.robust import fit_medians, fit_reseeding_empty, fit_trimmed
from kentro.operators.soft import fit_fuzzy, fit_gaussian_mixture
from kentro.plans import TOL
from kentro.sources.tables import (
    NEXT_MODEL,
    load_model,
    load_initial_model,
    read_valid_points,
)


def kmeans_refill_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means, reseeding empty clusters with the points farthest from their centroids."""
    points = read_valid_points(spark, data_dir, "point_id")
    fit = fit_reseeding_empty(
        points, load_initial_model(spark, data_dir), TOL, max_iter=30
    )
    return unpack_center(
        fit.to_frame(spark).select("cluster_id", "center", "n_points", "n_iter")
    )


def trimmed_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit outlier-robust k-means, trimming the farthest 1% of points in each iteration."""
    points = read_valid_points(spark, data_dir)
    initial_model = load_initial_model(spark, data_dir)
    fit, cutoff = fit_trimmed(
        points, initial_model, keep_percent=99, tol=TOL, max_iter=30
    )
    clusters = fit.to_frame(spark).withColumn("cutoff", lit(cutoff).cast("double"))
    return unpack_center(
        clusters.select("cluster_id", "center", "n_points", "cutoff", "n_iter")
    )


def kmedians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-medians, using Manhattan distance and exact medians instead of means for robustness."""
    points = read_valid_points(spark, data_dir)
    initial_model = load_initial_model(spark, data_dir)
    fit = fit_medians(points, initial_model, TOL, max_iter=20)
    return unpack_center(
        fit.to_frame(spark).select("cluster_id", "center", "n_points", "n_iter")
    )


def fuzzy_cmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit fuzzy c-means starting from the next model; `mass` is each cluster's total membership."""
    initial_model = load_model(spark, data_dir, NEXT_MODEL)
    clusters = fit_fuzzy(
        read_valid_points(spark, data_dir), initial_model, TOL, max_iter=10
    ).to_frame(spark)
    return unpack_center(
        clusters.selectExpr("cluster_id", "center", "weight AS mass", "n_iter")
    )


def gaussian_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Gaussian mixture weights, means and covariances, starting from the live model."""
    points = read_valid_points(spark, data_dir)
    initial_model = load_model(spark, data_dir)
    components = fit_gaussian_mixture(
        points, initial_model, n_iter=10, ridge=0.01
    ).to_frame(spark)
    return unpack_center(
        components.selectExpr(
            "cluster_id",
            "share",
            "center",
            "covariance[0][0] AS var_x",
            "covariance[0][1] AS cov_xy",
            "covariance[1][1] AS var_y",
            "log_likelihood",
        )
    )


def bisecting_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a tree with six leaves by repeatedly bisecting the highest-cost cluster."""
    tree = bisect(read_valid_points(spark, data_dir), n_leaves=6, tol=TOL)
    return unpack_center(tree.withColumn("node_id", col("node_id").cast("int")))


def merge_cluster_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the fine model's clusters bottom-up into a dendrogram that can be cut at any level."""
    model = load_model(spark, data_dir, "fine")
    return unpack_center(build_merge_tree(read_valid_points(spark, data_dir), model))


def subcluster_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each coarse cluster into up to four subclusters and label each point with both ids."""
    points = read_valid_points(spark, data_dir, "point_id")
    model = load_model(spark, data_dir, "coarse")
    return subcluster(points, model, TOL, max_iter=10).select(
        "point_id", "cluster_id", "sub_id"
    )
