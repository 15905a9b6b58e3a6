"""Model-level evaluation metrics. Coordinates must be in range.

Collected and broadcast data is limited to one row per model or centroid already in memory.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    ln,
    try_divide,
    when,
)

from kentro.frames import create_local_dataframe
from kentro.functions.geometry import XY, Axes, distance
from kentro.functions.moments import mean_vector
from kentro.functions.search import distances
from kentro.model import Model
from kentro.operators.assign import assign_to_each
from kentro.operators.joins import join_local_values


def model_costs(
    points: DataFrame, models: Mapping[str, Model], axes: Axes = XY
) -> DataFrame:
    """Return each model's `k`, `n_points`, and sums of nearest distances and their squares."""
    totals = (
        assign_to_each(points, dict(enumerate(models.values())), axes)
        .groupBy("model_no")
        .agg(
            count("*").alias("n_points"),
            F.sum("distance").alias("total"),
            expr("sum(distance * distance) AS total_squared"),
        )
    )
    named_totals = _build_model_lookup(points, models).join(
        broadcast(totals), "model_no", "left"
    )
    return named_totals.drop("model_no").fillna(0)


def model_quality(
    points: DataFrame, models: Mapping[str, Model], axes: Axes = XY
) -> DataFrame:
    """Score the compactness and separation of each model's non-empty clusters around their means.

    Returns the Calinski-Harabasz index (higher is better) and the Davies-Bouldin index (lower is
    better). Each is null if there is only one cluster or it would require dividing by zero.
    """
    assigned = assign_to_each(
        points, dict(enumerate(models.values())), axes
    ).withColumn("slot", expr("shiftleft(bigint(model_no), 32) + cluster_id"))
    means = dict(assigned.groupBy("slot").agg(mean_vector(axes)).collect())
    mean_columns = [f"_mean{i}" for i in range(len(axes))]
    dispersion_stats = (
        join_local_values(assigned, "slot", means, mean_columns)
        .withColumn("gap", distance(axes, mean_columns))
        .groupBy("slot")
        .agg(count("*"), avg("gap"), expr("sum(gap * gap)"))
        .collect()
    )
    model_names = list(models)
    stats_by_model = defaultdict(list)
    for composite_key, *stats in sorted(dispersion_stats):
        stats_by_model[model_names[composite_key >> 32]].append(
            (means[composite_key], *stats)
        )
    return create_local_dataframe(
        points.sparkSession,
        [
            (name, *_compute_quality_indices(*map(np.array, zip(*rows))))
            for name, rows in stats_by_model.items()
        ],
        "model_name string, n_clusters int, within_ss double, between_ss double, "
        "calinski_harabasz double, davies_bouldin double",
    )


def label_agreement(
    points: DataFrame, models: Mapping[str, Model], label_column: str, axes: Axes = XY
) -> DataFrame:
    """Compute purity, normalized mutual information and adjusted Rand index for each model.

    All three use the contingency table of clusters and non-null labels, and its two marginals.
    """
    contingency = (
        assign_to_each(
            points.filter(isnotnull(label_column)),
            dict(enumerate(models.values())),
            axes,
        )
        .groupBy("model_no", "cluster_id", label_column)
        .count()
    )
    # Order matters: each level's index must match its grouping id.
    levels = {
        "joint": ["cluster_id", label_column],
        "cluster": ["cluster_id"],
        "class": [label_column],
    }
    level_counts = contingency.groupingSets(
        [["model_no", *columns] for columns in levels.values()],
        "model_no",
        "cluster_id",
        label_column,
    ).agg(
        F.grouping_id().alias("level"),
        F.sum("count").alias("n"),
        F.max("count").alias("most"),
    )
    aggregates = [
        expr(f"{aggregate} FILTER (WHERE level = {grouping_id}) AS {level}_{name}")
        for grouping_id, level in enumerate(levels)
        for name, aggregate in {
            "groups": "count(*)",
            "size": "sum(n)",
            "most": "sum(most)",
            "log_mass": "sum(n * ln(n))",
            "pairs": "sum(n * (n - 1D) / 2)",
        }.items()
    ]
    n = col("joint_size")
    entropy = {level: ln(n) - col(f"{level}_log_mass") / n for level in levels}
    entropy_sum = entropy["cluster"] + entropy["class"]
    nmi = (
        when(col("joint_groups") == 1, 1.0)
        .when(least("cluster_groups", "class_groups") == 1, 0.0)
        .otherwise(
            greatest(entropy_sum - entropy["joint"], lit(0.0)) / (entropy_sum / 2)
        )
    )
    expected_index = try_divide(
        col("cluster_pairs") * col("class_pairs"), n * (n - 1.0) / 2
    )
    max_index = (col("cluster_pairs") + col("class_pairs")) / 2
    is_trivial = (col("joint_groups") == 1) | (max_index == 0)
    ari = when(is_trivial, 1.0).otherwise(
        (col("joint_pairs") - expected_index) / (max_index - expected_index)
    )
    return (
        level_counts.groupBy("model_no")
        .agg(*aggregates)
        .join(broadcast(_build_model_lookup(points, models)), "model_no")
        .select(
            "model_name",
            n.alias("n_points"),
            (col("cluster_most") / n).alias("purity"),
            nmi.alias("nmi"),
            ari.alias("adjusted_rand"),
        )
    )


def _build_model_lookup(points: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    rows = [
        (model_no, name, len(model))
        for model_no, (name, model) in enumerate(models.items())
    ]
    return create_local_dataframe(
        points.sparkSession, rows, "model_no int, model_name string, k int"
    )


def _compute_quality_indices(
    means: np.ndarray, sizes: np.ndarray, dispersions: np.ndarray, costs: np.ndarray
) -> tuple:
    """Compute the `model_quality` metrics from arrays with one entry per cluster."""
    k = len(means)
    n = int(sizes.sum())
    within_ss = math.fsum(costs)
    if k == 1:
        return k, within_ss, 0.0, None, None
    between_ss = float(sizes @ distances(means, sizes @ means / n) ** 2)
    calinski_harabasz = (
        (between_ss / (k - 1)) / (within_ss / (n - k)) if n > k and within_ss else None
    )
    max_similarities = []
    for i in range(k):
        separations = np.delete(distances(means, means[i]), i)
        if not separations.all():
            return k, within_ss, between_ss, calinski_harabasz, None
        max_similarities.append(
            (np.delete(dispersions + dispersions[i], i) / separations).max()
        )
    return k, within_ss, between_ss, calinski_harabasz, math.fsum(max_similarities) / k
