"""Cluster vectors with missing coordinates and impute the missing values from their centroids.

Distances and means use only observed values, so imputed values never affect the fit.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, array_size, arrow_udf, expr, inline

from kentro.fit import Cluster, Fit, iterate_until_converged
from kentro.functions.geometry import MAX_MAGNITUDE, double_sql, vector_axes, vector_sql
from kentro.functions.memberships import location_hashes
from kentro.functions.search import to_matrix
from kentro.model import Model
from kentro.operators.blocks import cached_blocks


def with_known(df: DataFrame, column: str, dim: int) -> DataFrame:
    """Add `known`, a copy of the array with NaN and out-of-range elements replaced by null.

    Drops rows whose array length is not `dim` or whose `known` elements are all null.
    """
    limit = double_sql(MAX_MAGNITUDE)
    axes = vector_axes(column, dim)
    known_sql = vector_sql(f"if(abs({v}) < {limit}, double({v}), NULL)" for v in axes)
    masked = df.filter(array_size(column) == dim).withColumn("known", expr(known_sql))
    return masked.filter(array_max("known").isNotNull())


def fit_incomplete(
    vectors: DataFrame, initial_model: Model, tol: float, max_iter: int | None = None
) -> Fit:
    """Run Lloyd's algorithm on the `known` column.

    A centroid coordinate is left unchanged if it is missing from every point in the cluster.
    """
    dim = initial_model.dim
    if not initial_model:
        return Fit(initial_model)
    with cached_blocks(vectors, vector_axes("known", dim)) as blocks:

        def update_clusters(model: Model) -> dict[int, Cluster]:
            totals = blocks.sum(
                (len(model), 2 + 2 * dim),
                partial(_compute_cluster_sums, centers=model.centers),
            )
            counts, sums = np.hsplit(totals[:, 2:], 2)
            means = np.divide(
                sums, counts, out=model.centers, where=counts > 0
            ).tolist()
            return {
                cluster_id: Cluster(
                    tuple(mean), int(n_points), n_points, members=int(fingerprint)
                )
                for cluster_id, mean, (n_points, fingerprint) in zip(
                    model, means, totals[:, :2].tolist()
                )
                if n_points
            }

        return iterate_until_converged(initial_model, update_clusters, tol, max_iter)


def impute_missing(vectors: DataFrame, model: Model) -> DataFrame:
    """Add the nearest `cluster_id`, and `filled`, a copy of `known` imputed from that centroid.

    `model` must not be empty.
    """
    ids = np.array(list(model), np.int32)
    centers = model.centers

    @arrow_udf("struct<cluster_id: int, filled: array<double>>")
    def impute(known: pa.Array) -> pa.Array:
        points = to_matrix(known, centers.shape[1])
        nearest = _find_nearest(points, centers)
        values = np.where(np.isnan(points), centers[nearest], points)
        offsets = np.arange(0, values.size + 1, values.shape[1])
        imputed = pa.ListArray.from_arrays(offsets, values.ravel())
        return pa.StructArray.from_arrays(
            [ids[nearest], imputed], ["cluster_id", "filled"]
        )

    return vectors.drop("cluster_id", "filled").select(
        "*", inline(array(impute("known")))
    )


def _find_nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    nearest = np.zeros(len(points), int)
    min_distances = np.full(len(points), np.inf)
    for idx, center in enumerate(centers):
        # Missing coordinates produce NaN, which fmax replaces with 0.
        distances = np.sqrt(
            sum(
                np.fmax(np.square(values - coord), 0)
                for values, coord in zip(points.T, center)
            )
        )
        nearest[distances < min_distances] = idx
        np.minimum(min_distances, distances, out=min_distances)
    return nearest


def _compute_cluster_sums(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return each cluster's size, fingerprint, and per-axis count and sum of observed values."""
    nearest = _find_nearest(points, centers)
    values = np.nan_to_num(points)
    terms = [None, location_hashes(points), *~np.isnan(points.T), *values.T]
    return np.column_stack([np.bincount(nearest, term, len(centers)) for term in terms])
