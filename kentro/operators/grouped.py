"""Fit and apply one model per group of points, with all models stored in one large DataFrame.

`centroids` has the `group_col` column, `cluster_id` and coordinates. No bound is assumed on the
number of groups, or on the number of points and centroids per group.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from kentro.fit import validate_stopping_criteria
from kentro.frames import (
    cached,
    columns_except,
    field_sql,
    create_local_dataframe,
    evaluate_once_sql,
)
from kentro.functions.geometry import (
    XY,
    Axes,
    distance_sql,
    doubles_sql,
    vector_axes,
    vector_sql,
)
from kentro.functions.search import to_matrix
from kentro.functions.small_fits import fit_small_groups
from kentro.model import Model, ModelTooLargeError, collect_centroids
from kentro.operators.assign import MAX_UNROLLED_TERMS, UNASSIGNED
from kentro.operators.joins import join_skewed
from kentro.operators.lloyd import fit_many, update_centroids
from kentro.sources.scratch import ScratchFolder, materialize, new_path

# Maximum number of terms (points * centroids * axes) for a group to be fitted in a single task.
MAX_TASK_TERMS = 2_000_000
# Small groups are hashed into buckets of about this many terms.
_TERMS_PER_BUCKET = 500_000
# Maximum number of centroids collected into one row.
MAX_CENTROIDS_PER_ROW = 256
# Maximum number of large groups whose models are sent to every task; above this, joins are used.
MAX_GROUPS_IN_MEMORY = 256

_FIT_SCHEMA = "cluster_id int, center array<double>, n_points bigint, n_iter int"


class _StoppingRule(NamedTuple):
    tol: float
    max_iter: int | None
    min_gain: float


def assign_per_group(
    points: DataFrame,
    centroids: DataFrame,
    group_col: str,
    *,
    axes: Axes = XY,
    center_axes: Axes = XY,
    key: str = "point_id",
) -> DataFrame:
    """Add the `cluster_id` and `distance` of the nearest centroid in each point's group.

    Points whose group is null or has no centroids get `UNASSIGNED` and a null distance.
    """
    max_k = centroids.groupBy(group_col).count().agg(F.max("count")).first()[0] or 1
    return _assign(points, centroids, group_col, axes, center_axes, key, max_k)


def fit_per_group(
    points: DataFrame,
    centroids: DataFrame,
    group_col: str,
    tol: float,
    max_iter: int | None = None,
    *,
    min_gain: float = 0.0,
    axes: Axes = XY,
    center_axes: Axes = XY,
    key: str = "point_id",
) -> DataFrame:
    """Run Lloyd's algorithm per group and return `group_col, cluster_id, center, n_points, n_iter`.

    Each group converges independently: when no centroid moves more than `tol`, or when an iteration
    lowers its cost by less than the fraction `min_gain`. Small groups, however many, are shuffled
    once and fitted entirely within tasks. Large groups are fitted together in distributed iterations.
    """
    validate_stopping_criteria(tol, max_iter)
    dim = len(axes)
    points = points.filter(isnotnull(group_col)).selectExpr(
        group_col, key, f"{doubles_sql(axes)} AS vector"
    )
    centroids = centroids.filter(isnotnull(group_col)).selectExpr(
        group_col,
        "int(cluster_id) AS cluster_id",
        f"{doubles_sql(center_axes)} AS center",
    )
    group_sizes = (
        points.selectExpr(group_col, "1 AS n", "0 AS k")
        .unionByName(centroids.selectExpr(group_col, "0 AS n", "1 AS k"))
        .groupBy(group_col)
        .agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    )
    terms = expr(f"greatest(n, 1D) * greatest(k, 1D) * {dim}")
    is_large = terms > MAX_TASK_TERMS
    rule = _StoppingRule(tol, max_iter, min_gain)
    with cached(group_sizes):
        small_terms, max_k = group_sizes.agg(
            F.sum(when(~is_large, terms)), F.max(when(is_large, col("k")))
        ).first()
        n_buckets = max(1, math.ceil((small_terms or 0) / _TERMS_PER_BUCKET))
        if max_k is None:
            return _fit_in_tasks(points, centroids, group_col, dim, n_buckets, rule)
        # Materialize the group keys so Spark knows their size and can broadcast them if small.
        path = new_path(points.sparkSession, "large-groups")
        large_groups = materialize(group_sizes.filter(is_large).select(group_col), path)
    small_inputs = [
        join_skewed(df, large_groups, group_col, "left_anti")
        for df in (points, centroids)
    ]
    large_inputs = [
        join_skewed(df, large_groups, group_col, "left_semi")
        for df in (points, centroids)
    ]
    try:
        fitted = _fit_with_local_models(*large_inputs, group_col, dim, rule)
    except ModelTooLargeError:
        fitted = _fit_by_joins(*large_inputs, group_col, dim, key, max_k, rule)
    return _fit_in_tasks(*small_inputs, group_col, dim, n_buckets, rule).unionByName(
        fitted
    )


def _assign(
    points: DataFrame,
    centroids: DataFrame,
    group_col: str,
    axes: Axes,
    center_axes: Axes,
    key: str,
    max_k: int,
) -> DataFrame:
    """Join each point to an array of its group's centroids and find the nearest one.

    If a group has too many for one row, chunk them by ID range and compare each chunk's nearest.
    """
    passthrough_cols = columns_except(points, "cluster_id", "distance")
    fits_in_one_row = max_k <= MAX_CENTROIDS_PER_ROW
    fields = ", ".join(f"{axis} AS c{i}" for i, axis in enumerate(center_axes))
    chunk_id = (
        lit(0) if fits_in_one_row else expr(f"cluster_id div {MAX_CENTROIDS_PER_ROW}")
    )
    models = (
        centroids.groupBy(group_col, chunk_id.alias("_run"))
        .agg(expr(f"sort_array(collect_list(struct(cluster_id, {fields}))) AS _model"))
        .drop("_run")
    )

    def build_distance_sql(centroid: str) -> str:
        return distance_sql(axes, [f"{centroid}.c{i}" for i in range(len(axes))])

    if max_k * len(axes) <= MAX_UNROLLED_TERMS // 2:
        distances = vector_sql(
            build_distance_sql(f"get(_model, {index})") for index in range(max_k)
        )
    else:
        distances = f"transform(_model, centroid -> {build_distance_sql('centroid')})"
    min_distance = (
        "if(array_min(_distances) < double('inf'), array_min(_distances), NULL)"
    )
    nearest_id = (
        f"get(_model, int(array_position(_distances, {min_distance})) - 1).cluster_id"
    )
    assigned = (
        join_skewed(points, models, group_col, "left")
        .selectExpr("*", f"{evaluate_once_sql(distances)} AS _distances")
        .selectExpr(
            *passthrough_cols,
            f"coalesce({nearest_id}, {UNASSIGNED}) AS cluster_id",
            f"{min_distance} AS distance",
        )
    )
    if fits_in_one_row:
        return assigned
    sort_key = struct(isnull("distance"), "distance", "cluster_id")
    best = min_by(struct(*passthrough_cols, "cluster_id", "distance"), sort_key)
    return assigned.groupBy(key).agg(best.alias("_best")).select("_best.*")


def _fit_in_tasks(
    points: DataFrame,
    centroids: DataFrame,
    group_col: str,
    dim: int,
    n_buckets: int,
    rule: _StoppingRule,
) -> DataFrame:
    """Hash small groups into buckets, and fit each bucket in one Arrow UDF call."""

    def fit_bucket(point_table: pa.Table, centroid_table: pa.Table) -> pa.Table:
        centroid_table = centroid_table.sort_by(
            [(group_col, "ascending"), ("cluster_id", "ascending")]
        )
        group_keys = pc.unique(centroid_table[group_col])
        point_table = point_table.filter(pc.is_in(point_table[group_col], group_keys))
        centers, n_points, n_iter = fit_small_groups(
            to_matrix(point_table["vector"], dim),
            pc.index_in(point_table[group_col], group_keys).to_numpy(),
            to_matrix(centroid_table["center"], dim),
            pc.index_in(centroid_table[group_col], group_keys).to_numpy(),
            *rule,
        )
        center_array = pa.array(list(centers), pa.list_(pa.float64()))
        columns = [
            centroid_table[group_col],
            centroid_table["cluster_id"],
            center_array,
            n_points,
            n_iter,
        ]
        names = [group_col, "cluster_id", "center", "n_points", "n_iter"]
        return pa.table(columns, names).filter(n_points > 0)

    bucket = pmod(xxhash64(group_col), n_buckets)
    grouped_points = points.select(group_col, "vector", bucket.alias("bundle")).groupBy(
        "bundle"
    )
    grouped_centroids = centroids.withColumn("bundle", bucket).groupBy("bundle")
    schema = f"{field_sql(centroids, group_col)}, {_FIT_SCHEMA}"
    return grouped_points.cogroup(grouped_centroids).applyInArrow(fit_bucket, schema)


def _fit_with_local_models(
    points: DataFrame,
    centroids: DataFrame,
    group_col: str,
    dim: int,
    rule: _StoppingRule,
) -> DataFrame:
    """Fit with in-memory models to avoid shuffling points, or raise `ModelTooLargeError`."""
    spark = points.sparkSession
    centroids_by_group = defaultdict(list)
    for group_key, cluster_id, center in collect_centroids(centroids, dim):
        centroids_by_group[group_key].append((cluster_id, center))
    if len(centroids_by_group) > MAX_GROUPS_IN_MEMORY:
        raise ModelTooLargeError(f"more than {MAX_GROUPS_IN_MEMORY} models")
    group_keys = list(centroids_by_group)
    models = dict(enumerate(map(Model, centroids_by_group.values())))
    model_lookup = create_local_dataframe(
        spark, enumerate(group_keys), f"model_no int, {field_sql(centroids, group_col)}"
    )
    indexed_points = points.join(broadcast(model_lookup), group_col)
    axes = vector_axes("vector", dim)
    rows = [
        (group_keys[model_no], cluster_id, cluster.center, cluster.n_points, fit.n_iter)
        for model_no, fit in fit_many(
            indexed_points, models, *rule, axes=axes, own_points=True
        ).items()
        for last_step in fit.steps[-1:]
        for cluster_id, cluster in last_step.clusters.items()
    ]
    return create_local_dataframe(
        spark, rows, f"{field_sql(centroids, group_col)}, {_FIT_SCHEMA}"
    )


def _fit_by_joins(
    points: DataFrame,
    centroids: DataFrame,
    group_col: str,
    dim: int,
    key: str,
    max_k: int,
    rule: _StoppingRule,
) -> DataFrame:
    """Fit by joining to a materialized centroid table, dropping groups from it as they finish."""
    spark, (tol, max_iter, min_gain) = points.sparkSession, rule
    point_axes, center_axes = (vector_axes(name, dim) for name in ("vector", "center"))
    meets_min_gain = expr("sum(n_points * shift * shift)") >= min_gain * F.sum("cost")
    is_active = bool_or(col("shift") > tol) & meets_min_gain
    output_path = new_path(spark, "group-models")
    with ScratchFolder(spark) as scratch, cached(scratch.materialize(points)) as points:
        centroids = scratch.materialize(centroids)
        for n_iter in itertools.count(1):
            assigned = _assign(
                points, centroids, group_col, point_axes, center_axes, key, max_k
            )
            assigned = assigned.filter(col("cluster_id") != UNASSIGNED)
            means = update_centroids(
                assigned, centroids, [group_col, "cluster_id"], point_axes
            )
            means = scratch.materialize(means)
            active_groups = means.groupBy(group_col).agg(is_active.alias("moving"))
            active_groups = active_groups.filter(
                col("moving") & lit(n_iter != max_iter)
            ).select(group_col)
            finished = join_skewed(means, active_groups, group_col, "left_anti").select(
                group_col,
                "cluster_id",
                "center",
                "n_points",
                lit(n_iter).alias("n_iter"),
            )
            finished.write.mode("append").parquet(output_path)
            centroids = join_skewed(means, active_groups, group_col, "left_semi")
            centroids = scratch.materialize(centroids)
            if centroids.isEmpty():
                return spark.read.schema(finished.schema).parquet(output_path)
