import math

import numpy as np
import pytest

from kentro import load_model, read_points, vector_axes, write_points
from kentro.frames import create_local_dataframe
from kentro.operators.projection import Projection, _canonicalize_eigenvectors
from kentro.plans.applications import QUADRANTS, reduce_and_cluster
from tests.helpers import (
    assert_same_model,
    brute_force_lloyd,
    brute_force_nearest,
    read_part_lines,
    make_vectors_df,
)
from tests.test_jobs_against_numpy import read_valid_vector_arrays

SQRT_HALF = math.sqrt(0.5)


def test_reduce_and_cluster_matches_numpy_svd(spark, data_dir, tmp_path):
    ids, vectors = read_valid_vector_arrays(data_dir)
    has_variance = np.ptp(vectors, axis=0) > 0
    scaled = (
        has_variance
        * (vectors - vectors.mean(axis=0))
        / np.where(has_variance, vectors.std(axis=0), 1)
    )
    _, singular_values, components = np.linalg.svd(scaled, full_matrices=False)
    points = np.stack(
        [scaled @ pc * np.sign(max(pc, key=abs)) for pc in components[:2]], axis=1
    )
    model = brute_force_lloyd(points, QUADRANTS, 0.01).model

    rows = sorted(reduce_and_cluster(spark, data_dir, str(tmp_path / "out")).collect())
    assert [row.vector_id for row in rows] == ids
    np.testing.assert_allclose([row[1:3] for row in rows], points, atol=1e-9)
    assert [row.cluster_id for row in rows] == brute_force_nearest(points, model)[
        0
    ].tolist()
    assert rows[0].explained == pytest.approx(
        (singular_values[:2] ** 2).sum() / (singular_values**2).sum()
    )
    assert_same_model(load_model(spark, str(tmp_path / "out" / "model")), model)
    written_rows = (
        line.split(" ") for line in read_part_lines(tmp_path / "out" / "points")
    )
    assert sorted((int(i), float(x), float(y)) for x, y, i in written_rows) == [
        row[:3] for row in rows
    ]


@pytest.mark.parametrize(
    "given, expected, explained",
    [
        ([(0.1, 7, 1e99)] * 10, [(0, 0)] * 10, 0),
        ([(5, -9e99, 0.1), (5, 9e99, 0.1)], [(-1, 0), (1, 0)], 1),
        ([(1, 0.3, 8), (2, 0.1, 8)], [(-2 * SQRT_HALF, 0), (2 * SQRT_HALF, 0)], 1),
        (
            [(0, 0, 0), (0, 0, 2), (0, 8, 0), (0, 8, 2)],
            [(-1, -1), (-1, 1), (1, -1), (1, 1)],
            1,
        ),
    ],
)
def test_constant_and_tied_features(spark, given, expected, explained):
    points_df = make_vectors_df(spark, given)
    axes = vector_axes("features", 3)
    projection = Projection.fit(points_df, axes)
    actual = [
        row[2:] for row in sorted(projection.transform(points_df, axes).collect())
    ]
    np.testing.assert_allclose(actual, expected, rtol=1e-12, atol=0)
    assert projection.explained == pytest.approx(explained)


def test_eigenvector_tie_breaking_is_stable_under_rounding_error():
    rng = np.random.default_rng(1)
    correlations = np.full((4, 4), 0.2) + 0.8 * np.eye(4)
    bases = []
    for noise in rng.normal(0, 1e-15, (20, 4, 4)):
        eigenvalues, eigenvectors = np.linalg.eigh((correlations + noise) / 4)
        bases.append(
            list(_canonicalize_eigenvectors(eigenvalues[::-1], eigenvectors[:, ::-1]))
        )
    assert np.ptp(bases, axis=0).max() < 1e-12
    np.testing.assert_allclose(np.inner(bases[0], bases[0]), np.eye(4), atol=1e-12)


def test_points_round_trip_without_precision_loss(spark, tmp_path):
    points = [(0.1 + 0.2, -5e-324), (2e23, 9.999999999999999e99), (-1e-3, 1e7)]
    rows = [(*point, note) for point, note in zip(points, ["a\nb", None, ""])]
    points_df = create_local_dataframe(spark, rows, "x double, y double, note string")
    write_points(points_df, str(tmp_path / "points"), extra="note")
    loaded_rows = read_points(spark, str(tmp_path / "points")).collect()
    assert sorted(tuple(row.features) for row in loaded_rows) == sorted(points)


def test_empty_input_returns_no_rows(spark, empty_tables):
    assert reduce_and_cluster(spark, empty_tables).collect() == []
