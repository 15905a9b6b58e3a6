"""Jobs that apply stored models to points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from kentro.frames import evaluate_once
from kentro.functions.geometry import unpack_center, vector_in_range
from kentro.model import load_models_by_name
from kentro.operators import assign, lloyd
from kentro.operators.balance import assign_balanced
from kentro.operators.grouped import assign_per_group
from kentro.operators.large_models import assign_from_table
from kentro.operators.quality import model_costs
from kentro.operators.seeding import with_sampling_probability
from kentro.sources.tables import (
    FEATURE_CENTER_AXES,
    FEATURE_DIM,
    FEATURE_AXES,
    LIVE_MODEL,
    read_table,
    load_centroids,
    load_model,
    load_initial_model,
    read_valid_points,
)


def assign_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to the nearest centroid of the live model, keeping invalid rows."""
    points = read_table(spark, data_dir, "points")
    assigned = assign_from_table(points, load_centroids(spark, data_dir, LIVE_MODEL))
    return assigned.select("point_id", "cluster_id", "distance")


def centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's distance to every `coarse` model centroid, for use as features."""
    points = read_valid_points(spark, data_dir, "point_id")
    return assign.centroid_distances(
        points, load_model(spark, data_dir, "coarse")
    ).drop("x", "y")


def nearest_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's distance to the nearest centroid of the `main` initial model.

    `draw_chance` is the point's probability of being sampled as the next centroid.
    """
    probabilities = with_sampling_probability(
        read_table(spark, data_dir, "points"), load_initial_model(spark, data_dir)
    )
    return probabilities.select("point_id", "distance", "draw_chance")


def total_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the costs of all stored models on the full points table."""
    models = load_models_by_name(
        read_table(spark, data_dir, "model_centroids"), "model_name"
    )
    return model_costs(read_valid_points(spark, data_dir), models)


def cluster_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and mean of each point set, using `set_id` as the cluster id."""
    points = read_valid_points(spark, data_dir, "set_id").filter(isnotnull("set_id"))
    return unpack_center(lloyd.cluster_means(points, "set_id"))


def per_set_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to the nearest centroid of the model for its `set_id`."""
    points = read_valid_points(spark, data_dir, "point_id", "set_id")
    centroids = read_table(spark, data_dir, "set_centroids")
    return assign_per_group(points, centroids, "set_id").drop("x", "y")


def quantize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each feature vector as its nearest `wide` centroid, with the quantization error."""
    valid_features = when(vector_in_range("features", FEATURE_DIM), col("features"))
    vectors = read_table(spark, data_dir, "feature_vectors").select(
        "vector_id", evaluate_once(valid_features).alias("features")
    )
    centroids = load_centroids(spark, data_dir, "wide", "vector_centroids")
    encoded = assign_from_table(
        vectors, centroids, FEATURE_AXES, FEATURE_CENTER_AXES, "vector_id"
    )
    return encoded.drop("features")


def balanced_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign points to the `coarse` centroids, capping each cluster at 110% of the average size."""
    points = read_valid_points(spark, data_dir, "point_id")
    model = load_model(spark, data_dir, "coarse")
    return assign_balanced(points, model, capacity_percent=110, slack=0.04).drop(
        "x", "y"
    )
