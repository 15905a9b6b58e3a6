"""Per-cluster reports for a given model. Coordinates must be in range.

Cluster sizes can be heavily skewed, so points are never partitioned by cluster. Window functions
either run on aggregated rows or are top-n filters that Spark applies per task before the shuffle.
Collected and broadcast data is limited to one row per centroid of a model already in memory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_distinct,
    date_from_unix_date,
    desc,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    row_number,
    sort_array,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from kentro.fit import NEGLIGIBLE_SHIFT
from kentro.frames import evaluate_once
from kentro.functions.days import utc_day_number
from kentro.functions.geometry import XY, Axes, distance, vector_axes, vector_sql
from kentro.functions.moments import mean_sql, mean_vector, variance_sql
from kentro.model import Model
from kentro.operators.assign import assign_nearest, label_points, with_second_nearest
from kentro.operators.joins import join_local_values


def with_empty_clusters(
    cluster_stats: DataFrame, model: Model, *fill_columns: str
) -> DataFrame:
    """Add `center` and a row per missing cluster, with 0 in `fill_columns` and other stats null."""
    centroids = model.to_frame(cluster_stats.sparkSession)
    return centroids.join(broadcast(cluster_stats), "cluster_id", "left").fillna(
        0, list(fill_columns)
    )


def cluster_costs(points: DataFrame, model: Model, axes: Axes = XY) -> DataFrame:
    """Return each cluster's `center`, `n_points` and `cost` (sum of squared distances)."""
    totals = (
        assign_nearest(points, model, axes)
        .groupBy("cluster_id")
        .agg(F.count("*").alias("n_points"), expr("sum(distance * distance) AS cost"))
    )
    return with_empty_clusters(totals, model, "n_points", "cost")


def cluster_profile(
    points: DataFrame, model: Model, set_column: str, columns: Sequence[str] = XY
) -> DataFrame:
    """Return each cluster's size, distinct set count, mean, bounds and distance statistics."""
    means = [expr(mean_sql(name)).alias(f"mean_{name}") for name in columns]
    bounds = [
        expr(f"{func}({name}) AS {func}_{name}")
        for name in columns
        for func in ("min", "max")
    ]
    profile = (
        assign_nearest(points, model, columns)
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("n_points"),
            count_distinct(set_column).alias("n_sets"),
            *means,
            *bounds,
            avg("distance").alias("mean_distance"),
            F.max("distance").alias("max_distance"),
            expr("sum(distance * distance) AS cost"),
        )
    )
    return with_empty_clusters(profile, model, "n_points", "n_sets", "cost").drop(
        "center"
    )


def radius_quantiles(
    points: DataFrame,
    model: Model,
    percents: Sequence[int],
    rank_error: float,
    axes: Axes = XY,
) -> DataFrame:
    """Approximate each cluster's distance percentiles within a relative `rank_error`."""
    fractions = [percent / 100 for percent in percents]
    radii = percentile_approx("distance", fractions, math.ceil(1 / rank_error))
    percentile_rows = inline(arrays_zip(lit(list(percents)), "radii"))
    return (
        assign_nearest(points, model, axes)
        .groupBy("cluster_id")
        .agg(F.count("*").alias("n_points"), radii.alias("radii"))
        .select("*", percentile_rows.alias("percent", "radius"))
        .select("cluster_id", "percent", "n_points", "radius")
    )


def boundary_points(
    points: DataFrame, model: Model, ratio: float, axes: Axes = XY
) -> DataFrame:
    """Return points whose nearest centroid is at least `ratio` times as far as the next nearest."""
    assigned = with_second_nearest(assign_nearest(points, model, axes), model, axes)
    return assigned.filter(col("distance") >= ratio * col("second_distance"))


def removal_costs(points: DataFrame, model: Model, axes: Axes = XY) -> DataFrame:
    """Compute the cost increase from removing each centroid while holding the others fixed.

    `heir_id` is the centroid that would receive the most reassigned points, with ties broken by
    lowest id.
    """
    if len(model) < 2:
        raise ValueError("a centroid can only be removed from a model of at least two")
    reassignments = (
        with_second_nearest(assign_nearest(points, model, axes), model, axes)
        .groupBy("cluster_id", "second_id")
        .agg(
            F.count("*").alias("n"),
            expr(
                "sum((second_distance - distance) * (second_distance + distance)) AS rise"
            ),
        )
    )
    totals = reassignments.groupBy("cluster_id").agg(
        F.sum("n").alias("n_points"),
        F.sum("rise").alias("removal_cost"),
        expr("max_by(second_id, struct(n, -second_id)) AS heir_id"),
    )
    return with_empty_clusters(totals, model, "n_points", "removal_cost").drop("center")


def cluster_distribution(
    points: DataFrame, model: Model, group_column: str, axes: Axes = XY
) -> DataFrame:
    """Summarize each non-null group's cluster distribution: dominant cluster and entropy (bits)."""
    share = col("count") / F.sum("count").over(Window.partitionBy(group_column))
    return (
        label_points(points.filter(isnotnull(group_column)), model, axes)
        .groupBy(group_column, "cluster_id")
        .count()
        .withColumn("share", share)
        .groupBy(group_column)
        .agg(
            F.sum("count").alias("n_points"),
            F.count("*").alias("n_clusters"),
            expr("max_by(cluster_id, struct(count, -cluster_id)) AS main_id"),
            F.max("share").alias("main_share"),
            expr("sum(share * log2(1 / share)) AS entropy"),
        )
    )


def axis_contrasts(points: DataFrame, model: Model, axes: Axes) -> DataFrame:
    """Compare cluster means to the global mean, with one row per non-empty cluster and `dim`.

    `contrast` is the cluster's `mean` minus the global mean, in global standard deviations. It is
    null for a constant coordinate. Global moments are pooled from the per-cluster moments.
    """
    cluster_stats = (
        label_points(points, model, axes)
        .selectExpr("cluster_id", f"posexplode({vector_sql(axes)}) AS (dim, value)")
        .groupBy("cluster_id", "dim")
        .agg(
            F.count("*").alias("n_points"),
            expr(mean_sql("value")).alias("mean"),
            expr(variance_sql("value")).alias("variance"),
        )
    )
    dim_window = Window.partitionBy("dim")

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * col("n_points")).over(dim_window) / F.sum("n_points").over(
            dim_window
        )

    # Subtract the minimum mean first so that a constant coordinate has offsets of exactly 0.
    shifted_mean = col("above")
    offset = col("offset")
    global_stddev = sqrt(weighted_mean(col("variance") + offset * offset))
    return (
        cluster_stats.withColumn("above", col("mean") - F.min("mean").over(dim_window))
        .withColumn("offset", shifted_mean - weighted_mean(shifted_mean))
        .withColumn("contrast", try_divide(offset, global_stddev))
        .drop("variance", "above", "offset")
    )


def cluster_outliers(
    points: DataFrame, model: Model, deviations: float, axes: Axes = XY
) -> DataFrame:
    """Return points beyond their cluster's distance `threshold` (mean + `deviations` * stddev)."""
    assigned = assign_nearest(points, model, axes)
    threshold = expr(mean_sql("distance")) + deviations * sqrt(
        expr(variance_sql("distance"))
    )
    thresholds = {
        i: [value]
        for i, value in assigned.groupBy("cluster_id").agg(threshold).collect()
    }
    with_threshold = join_local_values(
        assigned, "cluster_id", thresholds, ["threshold"]
    )
    return with_threshold.filter("distance > threshold")


def cluster_exemplars(
    points: DataFrame,
    model: Model,
    count: int,
    columns: Sequence[str] = XY,
    key: str = "point_id",
) -> DataFrame:
    """Return each centroid's `count` nearest distinct locations, with minimum `key` and row count.

    Grouping all points by location would shuffle the whole table. Instead, a first scan hashes
    locations into a few buckets and finds each bucket's minimum distance. The `count`-th smallest
    minimum is an upper bound on the result's distances, so only points within it are grouped.
    """
    assigned = assign_nearest(points, model, columns)
    upper_bound = coalesce(
        get(sort_array(collect_list("least")), count - 1), lit(math.inf)
    )
    bounds = (
        assigned.groupBy("cluster_id", pmod(xxhash64(*columns), 16 * count))
        .agg(F.min("distance").alias("least"))
        .groupBy("cluster_id")
        .agg(upper_bound)
        .collect()
    )
    distance_window = Window.partitionBy("cluster_id").orderBy("distance", key)
    return (
        join_local_values(
            assigned, "cluster_id", {row[0]: row[1:] for row in bounds}, ["_reach"]
        )
        .filter("distance <= _reach")
        .groupBy("cluster_id", *columns, "distance")
        .agg(F.min(key).alias(key), F.count("*").alias("n_points"))
        .withColumn("rank", row_number().over(distance_window))
        .filter(col("rank") <= count)
        .select("cluster_id", "rank", key, *columns, "distance", "n_points")
    )


def top_tags(
    points: DataFrame, model: Model, tag: Column, count: int, axes: Axes = XY
) -> DataFrame:
    """Return the `count` most frequent non-empty tags in each cluster.

    `lift` is a tag's share of the cluster's tagged points divided by its share of all tagged points.
    """
    tagged = points.withColumn("tag", evaluate_once(tag)).filter(col("tag") != "")
    tag_counts = (
        assign_nearest(tagged, model, axes)
        .groupBy("cluster_id", "tag")
        .agg(F.count("*").alias("n_points"))
    )
    cluster_sizes = tag_counts.groupBy("cluster_id").agg(
        F.sum("n_points").alias("in_cluster")
    )
    total_tagged = tag_counts.agg(F.sum("n_points")).scalar()
    frequency_window = Window.partitionBy("cluster_id").orderBy(desc("n_points"), "tag")
    lift = (col("n_points") / col("in_cluster")) / (col("with_tag") / total_tagged)
    return (
        tag_counts.withColumn(
            "with_tag", F.sum("n_points").over(Window.partitionBy("tag"))
        )
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= count)
        .join(broadcast(cluster_sizes), "cluster_id")
        .select("cluster_id", "rank", "tag", "n_points", lift.alias("lift"))
    )


def daily_drift(
    readings: DataFrame, model: Model, time_column: str, axes: Axes = XY
) -> DataFrame:
    """Return each cluster's reading count, share of readings and centroid `shift` per UTC day.

    `previous_share` is 0 if the cluster had no readings the previous day, or null if no cluster did.
    """
    centroid_columns = [f"_center{i}" for i in range(len(axes))]
    daily_stats = (
        assign_nearest(readings.filter(isnotnull(time_column)), model, axes)
        .groupBy(utc_day_number(time_column).alias("day"), "cluster_id")
        .agg(F.count("*").alias("n"), mean_vector(axes).alias("mean"))
    )
    # Explode each row into its own day and the next to avoid a self-join.
    with_previous_day = (
        daily_stats.selectExpr("*", "explode(array(0, 1)) AS age")
        .groupBy(expr("day + age AS day"), "cluster_id")
        .agg(
            expr("sum(if(age = 0, n, 0)) AS n_readings"),
            expr("sum(if(age = 1, n, 0)) AS n_before"),
            expr("max(if(age = 0, mean, NULL)) AS mean"),
        )
    )
    shares = {
        name: try_divide(count, F.sum(count).over(Window.partitionBy("day")))
        for name, count in [("share", "n_readings"), ("previous_share", "n_before")]
    }
    shift = distance(vector_axes("mean", len(axes)), centroid_columns)
    non_empty = with_previous_day.withColumns(shares).filter("n_readings > 0")
    return join_local_values(non_empty, "cluster_id", model, centroid_columns).select(
        date_from_unix_date("day").alias("day"),
        "cluster_id",
        "n_readings",
        *shares,
        when(shift < NEGLIGIBLE_SHIFT, 0.0).otherwise(shift).alias("shift"),
    )
