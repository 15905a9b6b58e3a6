"""Jobs that profile and evaluate stored models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower, trim

from kentro.model import load_models_by_name
from kentro.operators import outlines, profiles, quality, silhouettes
from kentro.sources.tables import (
    FEATURE_CENTER_AXES,
    FEATURE_AXES,
    read_table,
    load_model,
    load_vector_model,
    read_valid_points,
    read_valid_readings,
    read_valid_vectors,
)


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each cluster of the live model: size, location, bounding box and compactness."""
    points = read_valid_points(spark, data_dir, "set_id")
    return profiles.cluster_profile(points, load_model(spark, data_dir), "set_id")


def cluster_radius_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cluster's 50th, 90th and 99th percentile distance to the centroid."""
    points = read_valid_points(spark, data_dir)
    model = load_model(spark, data_dir)
    return profiles.radius_quantiles(
        points, model, percents=(50, 90, 99), rank_error=0.001
    )


def boundary_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find points whose assignment is ambiguous because a second centroid is almost as close."""
    points = read_valid_points(spark, data_dir, "point_id")
    model = load_model(spark, data_dir)
    return profiles.boundary_points(points, model, ratio=0.8).drop("x", "y")


def centroid_removal_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the increase in cost from removing each centroid of the live model."""
    return profiles.removal_costs(
        read_valid_points(spark, data_dir), load_model(spark, data_dir)
    )


def set_cluster_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each point set's distribution across the clusters of the live model."""
    points = read_valid_points(spark, data_dir, "set_id")
    return profiles.cluster_distribution(points, load_model(spark, data_dir), "set_id")


def cluster_feature_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's mean z-score per feature to show which features distinguish it."""
    model = load_vector_model(spark, data_dir, "main")
    return profiles.axis_contrasts(
        read_valid_vectors(spark, data_dir), model, FEATURE_AXES
    )


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List points over three standard deviations above their cluster's mean centroid distance."""
    points = read_valid_points(spark, data_dir, "point_id")
    model = load_model(spark, data_dir)
    return profiles.cluster_outliers(points, model, deviations=3).drop("x", "y")


def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five distinct points in each cluster that are nearest to its centroid."""
    points = read_valid_points(spark, data_dir, "point_id")
    model = load_model(spark, data_dir)
    return profiles.cluster_exemplars(points, model, count=5)


def cluster_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each cluster as a polygon with its area, so that large tables can be plotted.

    The polygon is the convex hull of the 95% of the cluster's points nearest to its centroid.
    """
    points = read_valid_points(spark, data_dir, "point_id")
    model = load_model(spark, data_dir)
    return outlines.cluster_outlines(points, model, percent=95)


def cluster_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's five most frequent tags, after trimming and lowercasing."""
    points = read_valid_points(spark, data_dir, "tag")
    model = load_model(spark, data_dir)
    return profiles.top_tags(points, model, lower(trim("tag")), count=5)


def cluster_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily drift in cluster size and position, to help decide when to refit."""
    readings = read_valid_readings(spark, data_dir)
    return profiles.daily_drift(readings, load_model(spark, data_dir), "event_time")


def model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored model on cluster compactness and separation."""
    models = load_models_by_name(
        read_table(spark, data_dir, "model_centroids"), "model_name"
    )
    return quality.model_quality(read_valid_points(spark, data_dir), models)


def silhouette_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's exact silhouette score using squared Euclidean distance."""
    points = read_valid_points(spark, data_dir)
    model = load_model(spark, data_dir)
    return silhouettes.silhouette_squared(points, model)


def silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cluster's silhouette score using Euclidean distance."""
    points = read_valid_points(spark, data_dir)
    model = load_model(spark, data_dir)
    return silhouettes.silhouette_estimate(points, model)


def cluster_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each vector model's clusters agree with the ground-truth class labels."""
    centroids = read_table(spark, data_dir, "vector_centroids")
    models = load_models_by_name(centroids, "model_name", FEATURE_CENTER_AXES)
    vectors = read_valid_vectors(spark, data_dir)
    scores = quality.label_agreement(vectors, models, "class_label", FEATURE_AXES)
    return scores.withColumnRenamed("n_points", "n_vectors")
