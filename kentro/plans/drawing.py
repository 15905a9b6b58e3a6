"""Sampling and centroid initialization jobs. All are reproducible regardless of row order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from kentro.functions.draws import DEFAULT_SEED, derive_salt
from kentro.functions.geometry import unpack_center
from kentro.operators import sampling, seeding, shortcuts
from kentro.operators.assign import total_distance
from kentro.sources.tables import read_table, read_valid_points


def random_partition(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly assign every point to one of 16 buckets, regardless of its coordinates."""
    point_ids = read_table(spark, data_dir, "points").select("point_id")
    return sampling.random_partition(point_ids, k=16, seed=seed)


def sample_per_group(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample one point uniformly from each point set, even when set sizes are skewed."""
    points = read_table(spark, data_dir, "points").select("set_id", "point_id")
    return sampling.sample_per_group(
        points.filter(isnotnull("set_id")), "set_id", seed=seed
    )


def weighted_sample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample 500 points with replacement, with probability proportional to weight."""
    weights = read_table(spark, data_dir, "points").select("point_id", "weight")
    return sampling.weighted_sample(weights, "weight", draws=500, seed=seed)


def init_kmeanspp(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample 12 initial centroids weighted by distance and 12 weighted by squared distance."""
    trials = [
        seeding.Trial(derive_salt(seed, "power", power), power) for power in (1, 2)
    ]
    inits = seeding.init_kmeanspp_trials(
        read_valid_points(spark, data_dir, "point_id"), 12, trials
    )
    linear, squared = (
        seeds.to_frame(spark, "total_weight").selectExpr(f"{trial.power} AS power", "*")
        for trial, seeds in zip(trials, inits)
    )
    return unpack_center(linear.unionByName(squared))


def init_farthest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 16 initial centroids by deterministic farthest-first traversal."""
    seeds = seeding.init_farthest_first(
        read_valid_points(spark, data_dir, "point_id"), k=16
    )
    return unpack_center(seeds.to_frame(spark, "gap"))


def init_few_passes(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Select 100 initial centroids in a few scans with k-means|| and compute their exact cost."""
    points = read_valid_points(spark, data_dir, "point_id")
    seeds = shortcuts.init_kmeans_parallel(points, k=100, seed=seed)
    cost = total_distance(points, seeds.model, power=2).scalar()
    return unpack_center(seeds.to_frame(spark).drop("score")).withColumn("cost", cost)


def coreset_sample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build a coreset of 5,000 weighted points for estimating the cost of small models."""
    points = read_valid_points(spark, data_dir, "point_id")
    return unpack_center(shortcuts.build_coreset(points, size=5000, k=16, seed=seed))
