"""Centroid initialization methods that select from the points. Coordinates must be in range."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, try_divide, when

from kentro.frames import create_local_dataframe
from kentro.functions.draws import DEFAULT_SEED, weighted_sampling_score, derive_salt
from kentro.functions.geometry import XY, Axes, double_sql, vector_sql
from kentro.functions.moments import mean_vector
from kentro.model import Center, Model, collect_centroids, is_finite
from kentro.operators.assign import (
    MAX_UNROLLED_AXES,
    assign_nearest,
    assign_to_each,
    assign_to_own,
    nearest_distance,
)
from kentro.operators.averaging import UnusablePointError, cached_coordinates
from kentro.operators.sampling import validate_k, random_partition, sample_per_group
from kentro.sources.scratch import ScratchFolder

logger = logging.getLogger(__name__)

# k-means++ checkpoints each point's minimum distance once a scan covers this many centroids.
MAX_RECENT_SEEDS = 32
_CHECKPOINT_DISTANCE_COLUMN = "_carried_distance"


@dataclass(frozen=True)
class Seed:
    """A point selected as an initial centroid. The meaning of `score` depends on the method."""

    cluster_id: int
    point_id: int
    center: Center
    score: float | None = None


class Seeds(list[Seed]):
    """The points selected by one initialization, ordered by cluster id."""

    @property
    def model(self) -> Model:
        return Model((seed.cluster_id, seed.center) for seed in self)

    def to_frame(self, spark: SparkSession, score: str = "score") -> DataFrame:
        """Return `cluster_id, point_id, center` and a score column with the given name."""
        rows = [
            (seed.cluster_id, seed.point_id, seed.center, seed.score) for seed in self
        ]
        schema = (
            f"cluster_id int, point_id bigint, center array<double>, {score} double"
        )
        return create_local_dataframe(spark, rows, schema)


@dataclass(frozen=True)
class Trial:
    """The random seed and distance exponent for one k-means++ initialization."""

    seed: int = DEFAULT_SEED
    power: float = 1


def init_random(
    points: DataFrame,
    k: int,
    seed: int = DEFAULT_SEED,
    *,
    axes: Axes = XY,
    key: str = "point_id",
) -> Seeds:
    """Sample one point from each of `k` random buckets, using the bucket as the cluster id.

    Empty buckets produce no centroid, so small inputs can yield fewer than `k`.
    """
    aliases = [f"_axis{i}" for i in range(len(axes))]
    coords = points.selectExpr(
        key, *(f"{axis} AS {alias}" for axis, alias in zip(axes, aliases))
    )
    sampled = sample_per_group(
        random_partition(coords, k, seed, key), "bucket", seed=seed, key=key
    )
    rows = collect_centroids(
        sampled.selectExpr("bucket", key, vector_sql(aliases)), len(axes)
    )
    return Seeds(
        Seed(bucket, point_id, tuple(center))
        for bucket, point_id, center in sorted(rows)
    )


def kmeanspp_step(
    points: DataFrame,
    model: Model,
    seed: int = DEFAULT_SEED,
    power: float = 1,
    *,
    axes: Axes = XY,
    key: str = "point_id",
    weight: str | None = None,
) -> Seed | None:
    """Sample the next centroid with probability proportional to `distance ** power`.

    Distance is to the nearest centroid in `model`. The result takes the id after the model's
    highest, and its `score` is the total sampling weight. Returns None if every point coincides
    with a centroid.
    """
    return _sample_next_centroids(
        points, {0: model}, [Trial(seed, power)], axes, key, weight, False
    ).get(0)


def init_kmeanspp(
    points: DataFrame,
    k: int,
    seed: int = DEFAULT_SEED,
    power: float = 1,
    *,
    axes: Axes = XY,
    key: str = "point_id",
    weight: str | None = None,
) -> Seeds:
    """Sample the first centroid uniformly, then repeat `kmeanspp_step` until there are `k`.

    The default weights by unsquared distance; `power=2` gives standard k-means++ (Arthur and
    Vassilvitskii, 2007). Stops early if there are fewer than `k` distinct locations.
    """
    validate_k(k)
    with cached_coordinates(points, axes, key, weight) as (coords, axes):
        return extend_kmeanspp(
            coords, Model(), k, seed, power, axes=axes, key=key, weight=weight
        )


def extend_kmeanspp(
    points: DataFrame,
    model: Model,
    k: int,
    seed: int = DEFAULT_SEED,
    power: float = 1,
    *,
    axes: Axes = XY,
    key: str = "point_id",
    weight: str | None = None,
    on_draw: Callable[[Seeds], None] | None = None,
) -> Seeds:
    """Return the seeds that extend `model` to `k` centroids, sampled with `kmeanspp_step`.

    Stops early if no distinct locations remain. Each point's minimum distance is checkpointed
    periodically, so a scan only covers the centroids added since the last checkpoint. This keeps
    the work linear in `k` rather than quadratic.
    """
    seeds, recent = Seeds(), model
    with ExitStack() as stack:
        while len(model) + len(seeds) < k:
            sampled = kmeanspp_step(
                points, recent, seed, power, axes=axes, key=key, weight=weight
            )
            if sampled is None:
                logger.warning(
                    "only %d distinct locations for k=%d", len(model) + len(seeds), k
                )
                break
            seeds.append(sampled)
            if on_draw:
                on_draw(seeds)
            if MAX_RECENT_SEEDS <= min(len(recent), k - len(model) - len(seeds)):
                scratch = stack.enter_context(ScratchFolder(points.sparkSession))
                assigned = assign_nearest(points, recent, axes)
                checkpoint = assigned.withColumn(
                    _CHECKPOINT_DISTANCE_COLUMN, expr(_min_distance_sql(points))
                )
                points, recent = (
                    scratch.materialize(checkpoint.drop("cluster_id", "distance")),
                    {},
                )
            recent = Model({**recent, sampled.cluster_id: sampled.center})
    return seeds


def init_kmeanspp_trials(
    points: DataFrame,
    k: int,
    trials: Sequence[Trial],
    *,
    axes: Axes = XY,
    key: str = "point_id",
    own_points: bool = False,
) -> list[Seeds]:
    """Run k-means++ initialization for several trials that share the same `k` scans.

    With `own_points`, each trial samples only from points whose `model_no` equals its index.
    """
    validate_k(k)
    trial_seeds = [Seeds() for _ in trials]
    pending = {model_no: Model() for model_no in range(len(trials))}
    model_col = "model_no" if own_points else None
    with cached_coordinates(points, axes, key, model_col) as (coords, axes):
        while pending:
            sampled = _sample_next_centroids(
                coords, pending, trials, axes, key, None, own_points
            )
            for model_no, seed in sampled.items():
                trial_seeds[model_no].append(seed)
            pending = {
                n: trial_seeds[n].model
                for n in sorted(sampled)
                if len(trial_seeds[n]) < k
            }
    return trial_seeds


def init_farthest_first(
    points: DataFrame, k: int, *, axes: Axes = XY, key: str = "point_id"
) -> Seeds:
    """Select seeds by farthest-first traversal (Gonzalez, 1985) from the point nearest the mean.

    Ties are broken by lowest `key`. A seed's `score` is its distance to the nearest earlier seed.
    """
    validate_k(k)
    seeds = Seeds()
    with cached_coordinates(points, axes, key) as (coords, axes):
        n_points, mean = coords.agg(F.count("*"), mean_vector(axes)).first()
        if not n_points:
            return seeds
        nearest = (
            assign_nearest(coords, Model({0: mean}), axes)
            .orderBy("distance", key)
            .limit(1)
        )
        point_id, center = nearest.selectExpr(key, vector_sql(axes)).first()
        seeds.append(Seed(0, point_id, tuple(center)))
        while len(seeds) < k:
            assigned = assign_nearest(coords, seeds.model, axes)
            [(point_id, center, distance)] = farthest_points(assigned, 1, axes, key)
            if not distance:
                break
            seeds.append(Seed(len(seeds), point_id, center, distance))
    return seeds


def farthest_points(
    assigned: DataFrame, count: int, axes: Axes, key: str
) -> list[tuple[int, Center, float]]:
    """Return the key, coordinates and distance of the top `count` points by descending distance."""
    farthest = assigned.orderBy(desc("distance"), key).limit(count)
    rows = farthest.selectExpr(key, vector_sql(axes), "distance").collect()
    return [(point_id, tuple(center), distance) for point_id, center, distance in rows]


def with_sampling_probability(
    points: DataFrame, model: Model, axes: Axes = XY
) -> DataFrame:
    """Add `distance` and `draw_chance`, the probability of being sampled as the next centroid.

    Points without a finite distance get probability 0 and are excluded from the total.
    """
    distances = nearest_distance(points, model, axes)
    finite = when(col("distance") < math.inf, col("distance"))
    total = distances.agg(F.sum(finite)).scalar()
    return distances.withColumn(
        "draw_chance", coalesce(try_divide(finite, total), lit(0.0))
    )


def argmax_location_sql(axes: Axes, score: str) -> str:
    """Build a SQL aggregate that returns the coordinates of the row with the highest `score`.

    Low-dimensional points use one `max_by` per axis, as an array forces sort-based aggregation.
    """
    if len(axes) > MAX_UNROLLED_AXES:
        return f"max_by({vector_sql(axes)}, {score})"
    return vector_sql(f"max_by({axis}, {score})" for axis in axes)


def _sample_next_centroids(
    points: DataFrame,
    models: Mapping[int, Model],
    trials: Sequence[Trial],
    axes: Axes,
    key: str,
    weight: str | None,
    own_points: bool,
) -> dict[int, Seed]:
    """Sample each model's next centroid in one scan. Models must be all empty or all non-empty."""
    next_ids = {
        model_no: max(model, default=-1) + 1 for model_no, model in models.items()
    }
    if any(models.values()):
        candidates = (assign_to_own if own_points else assign_to_each)(
            points, models, axes
        )
    else:
        model_exprs = (
            []
            if own_points
            else [f"explode({vector_sql(map(str, models))}) AS model_no"]
        )
        candidates = points.selectExpr("*", "1D AS distance", *model_exprs)
    power_sql = _lookup_by_model_sql({n: double_sql(trials[n].power) for n in models})
    salt_sql = _lookup_by_model_sql(
        {n: f"{derive_salt(trials[n].seed, 'centroid', next_ids[n])}L" for n in models}
    )
    weight_sql = f"pow({_min_distance_sql(points)}, {power_sql}) * {weight or 1}"
    argmax_sql = f"max_by({key}, _score), {argmax_location_sql(axes, '_score')}"
    summary = expr(
        f"struct(max(model_no), {argmax_sql}, sum(_chance), count_if(_chance IS NULL))"
    )
    rows = (
        candidates.selectExpr("*", f"{weight_sql} AS _chance")
        .withColumn("_score", weighted_sampling_score("_chance", salt_sql, key))
        .groupBy(*["model_no"] if len(models) > 1 else [])
        .agg(summary)
        .collect()
    )
    sampled = {}
    for *_, (model_no, point_id, center, total_weight, n_unusable) in rows:
        if model_no is None:
            break
        if n_unusable or not is_finite(center):
            raise UnusablePointError
        if total_weight > 0:
            score = total_weight if models[model_no] else None
            sampled[model_no] = Seed(next_ids[model_no], point_id, tuple(center), score)
    return sampled


def _min_distance_sql(points: DataFrame) -> str:
    return (
        f"least(distance, {_CHECKPOINT_DISTANCE_COLUMN})"
        if _CHECKPOINT_DISTANCE_COLUMN in points.columns
        else "distance"
    )


def _lookup_by_model_sql(values: Mapping[int, str]) -> str:
    """Build an array lookup by `model_no`, which keeps the literals out of the generated code."""
    literals = (values.get(model_no, "NULL") for model_no in range(max(values) + 1))
    return f"get({vector_sql(literals)}, model_no)"
