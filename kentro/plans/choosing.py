"""Model selection jobs that compare initializations and numbers of clusters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from kentro.frames import create_local_dataframe
from kentro.functions.draws import DEFAULT_SEED, derive_salt
from kentro.functions.geometry import XY, unpack_center
from kentro.model import load_models_by_name
from kentro.operators import selection
from kentro.operators.auto_k import fit_auto_k
from kentro.operators.averaging import cached_coordinates
from kentro.operators.seeding import Trial, init_kmeanspp_trials, init_random
from kentro.operators.shortcuts import init_kmeans_parallel
from kentro.plans import TOL
from kentro.plans.runs import RANDOM_INIT, KMEANSPP_INIT
from kentro.sources.scratch import new_path
from kentro.sources.tables import (
    read_table,
    load_model,
    load_initial_model,
    read_valid_points,
)
from kentro.sources.text import write_centroids


def multi_start_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit every stored initial model and save the lowest-cost result per k to `<output>/k=<k>`."""
    output = output or new_path(spark, "multi-start")
    initial_models = load_models_by_name(
        read_table(spark, data_dir, "start_centroids"), "start_name"
    )
    candidates = selection.compare_starts(
        read_valid_points(spark, data_dir), initial_models, TOL
    )
    best_per_k = selection.select_best_per_k(candidates)
    for k, name in best_per_k.items():
        write_centroids(spark, candidates[name].fit.model, f"{output}/k={k}")
    rows = [
        (
            name,
            len(fit.start),
            len(fit.model),
            fit.n_iter,
            cost,
            name in best_per_k.values(),
        )
        for name, (fit, cost) in candidates.items()
    ]
    schema = "start_name string, k int, n_clusters int, n_iter int, cost double, best boolean"
    return create_local_dataframe(spark, rows, schema)


def elbow_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every even k from 2 to 16 and flag the elbow of the cost curve."""
    base_model = load_initial_model(spark, data_dir, "ladder")
    initial_models = {k: base_model.first(k) for k in range(2, 17, 2)}
    candidates = selection.compare_starts(
        read_valid_points(spark, data_dir), initial_models, TOL
    )
    elbow = selection.find_elbow(
        {k: candidate.cost for k, candidate in candidates.items()}
    )
    rows = [
        (k, len(fit.model), fit.n_iter, cost, k == elbow)
        for k, (fit, cost) in candidates.items()
    ]
    schema = "k int, n_clusters int, n_iter int, cost double, is_elbow boolean"
    return create_local_dataframe(spark, rows, schema)


def seeding_comparison(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare three random and three k-means++ initializations by cost and iteration count."""
    k = 6
    trial_seeds = {trial: derive_salt(seed, "trial", trial) for trial in (1, 2, 3)}
    points = read_valid_points(spark, data_dir, "point_id")
    with cached_coordinates(points, XY, "point_id") as (coords, axes):
        kmeanspp_inits = init_kmeanspp_trials(
            coords, k, list(map(Trial, trial_seeds.values())), axes=axes
        )
        inits = {
            (KMEANSPP_INIT, trial): init
            for trial, init in zip(trial_seeds, kmeanspp_inits)
        }
        for trial, trial_seed in trial_seeds.items():
            inits[RANDOM_INIT, trial] = init_random(coords, k, trial_seed, axes=axes)
        initial_models = {key: init.model for key, init in inits.items()}
        candidates = selection.compare_starts(coords, initial_models, TOL, axes=axes)
    point_ids = {
        key: ",".join(str(s.point_id) for s in init) for key, init in inits.items()
    }
    return create_local_dataframe(
        spark,
        [
            (
                *key,
                point_ids[key],
                *_start_and_final_cost(candidate),
                candidate.fit.n_iter,
            )
            for key, candidate in candidates.items()
        ],
        "algo string, trial int, start_ids string, "
        "start_cost double, final_cost double, n_iter int",
    )


def auto_k_fit(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Select the number of clusters automatically while fitting, starting from k=8."""
    points = read_valid_points(spark, data_dir, "point_id")
    with cached_coordinates(points, XY, "point_id") as (coords, axes):
        initial_model = init_kmeans_parallel(coords, k=8, seed=seed, axes=axes).model
        return unpack_center(fit_auto_k(coords, initial_model, TOL, axes=axes))


def cluster_stability(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Measure the stability of each cluster in the live model by refitting on 50% subsamples."""
    points = read_valid_points(spark, data_dir, "point_id")
    model = load_model(spark, data_dir)
    return selection.cluster_stability(points, model, n_trials=8, tol=TOL, seed=seed)


def _start_and_final_cost(candidate: selection.Candidate) -> tuple[float, float]:
    """Return the initial and final costs, made equal if they differ only by summation order."""
    initial = candidate.fit.steps[0].cost
    final = candidate.cost
    return initial, (
        initial
        if math.isclose(initial, final, rel_tol=selection.COST_TIE_TOLERANCE)
        else final
    )
