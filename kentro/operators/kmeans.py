"""End-to-end k-means clustering: initialize centroids, fit the model and label the points."""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from kentro.fit import Fit, validate_stopping_criteria
from kentro.functions.draws import DEFAULT_SEED
from kentro.functions.geometry import XY, Axes
from kentro.operators.assign import assign_nearest
from kentro.operators.averaging import cached_coordinates
from kentro.operators.lloyd import fit_lloyd
from kentro.operators.seeding import Seeds, init_kmeanspp, init_random


class Clustering(NamedTuple):
    """The initial centroids, the fit, and the input with `cluster_id` and `distance` added.

    Labels are recomputed from the final centroids, so they can differ from the assignments used
    in the last iteration.
    """

    seeds: Seeds
    fit: Fit
    labelled: DataFrame


def kmeans(
    points: DataFrame,
    k: int,
    tol: float,
    seed: int = DEFAULT_SEED,
    max_iter: int | None = None,
    *,
    axes: Axes = XY,
    key: str = "point_id",
) -> Clustering:
    """Run k-means with initial centroids sampled uniformly at random."""
    validate_stopping_criteria(tol, max_iter)
    with cached_coordinates(points, axes, key) as (coords, coord_axes):
        seeds = init_random(coords, k, seed, axes=coord_axes, key=key)
        fit = fit_lloyd(coords, seeds.model, tol, max_iter, axes=coord_axes)
    return Clustering(seeds, fit, assign_nearest(points, fit.model, axes))


def kmeanspp(
    points: DataFrame,
    k: int,
    tol: float,
    seed: int = DEFAULT_SEED,
    max_iter: int | None = None,
    power: float = 1,
    *,
    axes: Axes = XY,
    key: str = "point_id",
) -> Clustering:
    """Run k-means with k-means++ initialization, weighted by distance raised to `power`."""
    validate_stopping_criteria(tol, max_iter)
    with cached_coordinates(points, axes, key) as (coords, coord_axes):
        seeds = init_kmeanspp(coords, k, seed, power, axes=coord_axes, key=key)
        fit = fit_lloyd(coords, seeds.model, tol, max_iter, axes=coord_axes)
    seeding = tuple(fit.start.first(size + 1) for size in range(len(seeds)))
    return Clustering(
        seeds, replace(fit, seeding=seeding), assign_nearest(points, fit.model, axes)
    )
