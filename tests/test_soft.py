"""Tests for soft clustering at the limits of double precision."""

from fractions import Fraction

import numpy as np

from kentro import Model
from kentro.operators.soft import _estimate_mixture, fit_fuzzy
from tests.helpers import SQUARES, make_points_df


def exact_fuzzy_step(points: list, centers: np.ndarray) -> np.ndarray:
    """Run one fuzzy c-means iteration in rational arithmetic, rounding only the result to doubles."""
    points, centers = (
        np.vectorize(Fraction)(np.array(coords, float)) for coords in (points, centers)
    )
    weights = []
    for point in points:
        sq_distances = ((centers - point) ** 2).sum(axis=1)
        affinities = (
            1 / sq_distances
            if all(sq_distances)
            else np.where(sq_distances == 0, Fraction(1), Fraction(0))
        )
        weights.append((affinities / affinities.sum()) ** 2)
    return (np.array(weights).T @ points / sum(weights)[:, None]).astype(float)


def test_fuzzy_iterations_match_exact_arithmetic_despite_extreme_outliers(spark):
    points = [*SQUARES, (1e15, 1), (1e50, 2e50), (9e99, 3e99)]
    fit = fit_fuzzy(
        make_points_df(spark, points),
        Model({0: (0, 0), 1: (3, 1), 2: (9, 9)}),
        0.01,
        10,
    )
    assert fit.n_iter > 4
    for step in fit.steps:
        expected = exact_fuzzy_step(points, step.previous.centers)
        np.testing.assert_allclose(step.model.centers, expected, rtol=1e-14)


def test_component_with_zero_membership_is_retained():
    sufficient_stats = np.array([[0, 2, 2, 0, 4, 0, 0, 0], [0] * 8], float)
    mixture = _estimate_mixture(
        [3, 7], np.array([[0.0, 0], [5, 5]]), sufficient_stats, ridge=0.5
    )
    assert (mixture.ids, mixture.shares.tolist()) == ([3, 7], [1, 0])
    assert mixture.means.tolist() == [[1, 0], [5, 5]]
    assert mixture.covariances.tolist() == [[[1.5, 0], [0, 0.5]], [[0.5, 0], [0, 0.5]]]
