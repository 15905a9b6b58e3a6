"""Sampling that trades a little accuracy for far fewer scans. Coordinates must be in range."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, least, lit, max_by, pmod

from kentro.frames import field_sql, create_local_dataframe
from kentro.functions.draws import (
    DEFAULT_SEED,
    weighted_sampling_score,
    random_bits,
    derive_salt,
    uniform,
)
from kentro.functions.geometry import XY, Axes, vector_sql
from kentro.functions.search import distances
from kentro.model import Model, collect_centroids
from kentro.operators.assign import assign_nearest
from kentro.operators.averaging import Clusters, cached_coordinates
from kentro.operators.joins import join_local_values
from kentro.operators.lloyd import lloyd_step
from kentro.operators.sampling import validate_k, random_partition
from kentro.operators.seeding import Seed, Seeds, argmax_location_sql

_OVERSAMPLING_PASSES = 4
# Candidates evaluated per centroid when reducing the oversampled set to k.
_GREEDY_TRIALS = 16
# Decay factor: the fraction of a centroid's accumulated weight retained between mini-batches.
_BATCH_MEMORY = 0.3


def oversample(
    points: DataFrame,
    n_per_pass: int,
    min_candidates: int,
    seed: int,
    axes: Axes,
    key: str,
) -> Seeds:
    """Sample distinct locations weighted by squared distance (Bahmani et al., 2012).

    Each scan adds up to `n_per_pass`. Scans beyond `_OVERSAMPLING_PASSES` run only while there are
    fewer than `min_candidates` and unsampled locations remain. Points are hash-bucketed by their
    coordinates and only the top score per bucket is kept, which deduplicates locations.
    """
    candidates, n_passes = Seeds(), 0
    argmax_exprs = [
        F.max("_score").alias("_score"),
        max_by(key, "_score"),
        expr(argmax_location_sql(axes, "_score")),
    ]
    while n_passes < _OVERSAMPLING_PASSES or len(candidates) < min_candidates:
        eligible = points.withColumn("distance", lit(1.0))
        if candidates:
            eligible = assign_nearest(points, candidates.model, axes).filter(
                "distance > 0"
            )
        score = weighted_sampling_score(
            "distance * distance", derive_salt(seed, "oversample", n_passes), key
        )
        bucket = pmod(
            random_bits(derive_salt(seed, "lot", n_passes), *axes), 8 * n_per_pass
        )
        bucket_best = (
            eligible.withColumn("_score", score).groupBy(bucket).agg(*argmax_exprs)
        )
        rows = collect_centroids(
            bucket_best.orderBy(desc("_score")).limit(n_per_pass), len(axes)
        )
        if not rows:
            break
        for _, _, point_id, center in rows:
            candidates.append(Seed(len(candidates), point_id, tuple(center)))
        n_passes += 1
    return candidates


def init_kmeans_parallel(
    points: DataFrame,
    k: int,
    seed: int = DEFAULT_SEED,
    *,
    axes: Axes = XY,
    key: str = "point_id",
) -> Seeds:
    """Select `k` distinct, well-spread seeds with k-means||, in about five scans for any `k`.

    About 8 * `k` candidates are oversampled and weighted by the number of points assigned to them.
    Greedy k-means++ over those candidates then selects the final seeds.
    """
    validate_k(k)
    with cached_coordinates(points, axes, key) as (coords, axes):
        candidates = oversample(coords, 2 * k, k, seed, axes, key)
        if len(candidates) <= k:
            return candidates
        clusters = lloyd_step(coords, candidates.model, 0.0, axes).clusters
    centers = candidates.model.centers
    weights = np.zeros(len(centers))
    weights[list(clusters)] = [cluster.n_points for cluster in clusters.values()]
    rng = np.random.default_rng(derive_salt(seed, "thin"))
    selected = []
    min_sq_dists = np.full(len(centers), np.inf)
    while (
        len(selected) < k
        and (scores := weights * min_sq_dists if selected else weights).any()
    ):
        trial_ids = rng.choice(len(centers), _GREEDY_TRIALS, p=scores / scores.sum())
        trial_sq_dists = np.minimum(
            min_sq_dists, distances(centers[trial_ids, None], centers) ** 2
        )
        best_trial = (trial_sq_dists @ weights).argmin()
        selected.append(candidates[trial_ids[best_trial]])
        min_sq_dists = trial_sq_dists[best_trial]
    return Seeds(
        Seed(i, point.point_id, point.center) for i, point in enumerate(selected)
    )


def build_coreset(
    points: DataFrame,
    size: int,
    k: int,
    seed: int = DEFAULT_SEED,
    *,
    axes: Axes = XY,
    key: str = "point_id",
) -> DataFrame:
    """Sample at most `size` weighted points that approximate the cost for up to `k` centroids.

    Returns `key, center, sample_weight`. Points are stratified by a coarse model and selected by
    priority sampling (Duffield et al., 2007), favouring those with high sensitivity: points in
    small strata or far from every coarse centroid. Each stratum's weights sum to its size.
    """
    schema = f"{field_sql(points, key)}, center array<double>, sample_weight double"
    with cached_coordinates(points, axes, key) as (coords, axes):
        coarse_model = oversample(coords, 2 * k, 2 * k, seed, axes, key).model
        step = lloyd_step(coords, coarse_model, 0.0, axes)
        strata = step.clusters
        n_points = sum(stratum.n_points for stratum in strata.values())
        # Sensitivity (`need`) is a constant term plus a term proportional to squared distance.
        # Each term is distributed once over all points and once equally over the strata.
        coefficients = {
            i: (
                1 / n_points + 1 / (len(strata) * stratum.n_points),
                (
                    1 / step.cost + 1 / (len(strata) * stratum.cost)
                    if stratum.cost
                    else 0.0
                ),
            )
            for i, stratum in strata.items()
        }
        assigned = assign_nearest(coords, coarse_model, axes)
        sensitivity = "flat + per_square * distance * distance"
        prioritized = (
            join_local_values(
                assigned, "cluster_id", coefficients, ["flat", "per_square"]
            )
            .selectExpr(
                key,
                "cluster_id",
                f"{vector_sql(axes)} AS center",
                f"{sensitivity} AS need",
            )
            .withColumn(
                "priority", col("need") / uniform(derive_salt(seed, "coreset"), key)
            )
        )
        # Sensitivities are at least 1 / n_points and sum to at most 4, so 2 to 8 times `size`
        # points pass this cutoff in total. Without it, every task would emit `size` rows.
        cutoff = 1 / (2 * size)
        candidates = prioritized.filter(col("priority") >= cutoff).orderBy(
            desc("priority"), key
        )
        rows = collect_centroids(candidates.limit(size + 1), len(axes))
    threshold = rows.pop().priority if len(rows) > size else cutoff
    weights = _stratum_weights(rows, threshold, strata)
    coreset_rows = [
        (row[key], row.center, weight) for row, weight in zip(rows, weights)
    ]
    return create_local_dataframe(points.sparkSession, coreset_rows, schema)


def _stratum_weights(
    rows: list[Row], threshold: float, strata: Clusters
) -> list[float]:
    """Return inverse inclusion probabilities, rescaled to sum to the size of each stratum."""
    raw_weights = [(row.cluster_id, max(1.0, threshold / row.need)) for row in rows]
    totals = Counter()
    for stratum_id, weight in raw_weights:
        totals[stratum_id] += weight
    return [weight * strata[i].n_points / totals[i] for i, weight in raw_weights]


def fit_minibatch(
    points: DataFrame,
    init_model: Model,
    batch_size: int,
    pool_batches: int,
    seed: int = DEFAULT_SEED,
    *,
    axes: Axes = XY,
    key: str = "point_id",
) -> Model:
    """Refine `init_model` with mini-batch k-means (based on Sculley, 2010) in only two scans.

    The first scan evaluates the initial model. The second samples up to `pool_batches` batches,
    favouring distant points so that high-cost outliers are not missed, with inverse probability
    weights to compensate. Training cycles through the batches until two in a row improve by no
    more than sampling noise, or an epoch costs no less than the previous one. Centroids with no
    assigned points are left unchanged.
    """
    first_step = lloyd_step(points, init_model, 0.0, axes)
    n_points = sum(cluster.n_points for cluster in first_step.clusters.values())
    if not first_step.cost:
        return init_model
    n_batches = min(pool_batches, math.ceil(n_points / batch_size))
    sensitivity = (1 / n_points + col("distance") ** 2 / first_step.cost) / 2
    pool = (
        assign_nearest(points, init_model, axes)
        .withColumn("_chance", least(sensitivity * (n_batches * batch_size), lit(1.0)))
        .filter(uniform(derive_salt(seed, "minibatch"), key) < col("_chance"))
        .withColumn("_weight", 1 / col("_chance"))
    )
    # Unlike numeric literals, strings in a filter are not inlined, so batches share generated code.
    pool = random_partition(pool, n_batches, seed, key)
    pool = pool.withColumn("bucket", col("bucket").cast("string"))
    centers = dict(first_step.model)
    weights = dict.fromkeys(first_step.model, 0.0)
    n_stalled = 0
    epoch_costs = Counter({-1: math.inf})
    with cached_coordinates(pool, axes, "_weight", "bucket") as (pool, axes):
        for iteration in itertools.count():
            epoch, bucket = divmod(iteration, n_batches)
            batch = pool.filter(col("bucket") == str(bucket))
            step = lloyd_step(batch, Model(centers), 0.0, axes, "_weight")
            for i, cluster in step.clusters.items():
                weights[i] = _BATCH_MEMORY * weights[i] + cluster.weight
                rate = cluster.weight / weights[i]
                centers[i] = [
                    c + rate * (mean - c) for c, mean in zip(centers[i], cluster.center)
                ]
            n_stalled = (
                n_stalled + 1 if step.gain <= 3 * len(centers) / batch_size else 0
            )
            epoch_costs[epoch] += step.cost
            has_plateaued = (
                bucket == n_batches - 1 and epoch_costs[epoch] >= epoch_costs[epoch - 1]
            )
            if n_stalled == 2 or has_plateaued:
                break
    return Model({**init_model, **centers})
