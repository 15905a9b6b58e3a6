"""Check that execution strategies selected by size thresholds all produce the same results."""

from functools import partial
from math import nan

import numpy as np
import pytest

from kentro import XY, Model, assign_nearest
from kentro.frames import create_local_dataframe
from kentro.functions.geometry import unpack_center
from kentro.operators.grouped import assign_per_group, fit_per_group
from kentro.operators.hierarchy import subcluster
from kentro.operators.joins import join_local_values
from kentro.operators.large_models import (
    assign_from_table,
    assign_named,
    fit_from_table,
)
from kentro.operators.profiles import cluster_exemplars, cluster_outliers, removal_costs
from kentro.operators.robust import fit_medians, fit_trimmed
from kentro.operators.silhouettes import silhouette_estimate, silhouette_squared
from tests.compare import assert_same_rows
from tests.helpers import (
    assert_same_model,
    make_blobs,
    brute_force_lloyd,
    brute_force_nearest,
    column,
    make_points_df,
)

LOCATIONS = np.floor(make_blobs([(0, 0), (9, 0), (0, 9)], size=20, spread=2))
MODEL = Model({0: (0, 0), 3: (2, 0), 4: (2, 0), 9: (0, 8), 11: (900, 900), 12: (8, 1)})

GROUPS = {
    "big": (LOCATIONS, MODEL),
    "small": (LOCATIONS[::9], Model({5: (0, 0), 700: (1, 1)})),
    "settled": (np.array([[4.0, 4.0]] * 40), Model({1: (4, 4), 2: (5, 5)})),
}

# Groups whose centroid shifts are tiny relative to the coordinate magnitudes, with the
# expected centers, cluster sizes and iteration counts.
LARGE_OFFSET_GROUPS = {
    "line": (
        [(1e15, y) for y in range(100)],
        Model({0: (1e15, 0), 1: (1e15, 1)}),
        [(0, [1e15, 24.5], 50, 8), (1, [1e15, 74.5], 50, 8)],
    ),
    "strays": (
        [*((x, 0) for x in range(100)), (0, 1e18), (0, -1e18)],
        Model({0: (0, 0)}),
        [(0, [4950 / 102, 0], 102, 2)],
    ),
}


def make_centroids_df(spark, model):
    rows = [(i, *center) for i, center in model.items()]
    return create_local_dataframe(spark, rows, "cluster_id int, x double, y double")


@pytest.fixture
def nothing_fits_in_memory(monkeypatch):
    monkeypatch.setattr("kentro.model.MAX_MODEL_VALUES", 2)
    monkeypatch.setattr("kentro.operators.large_models.BLOCK_VALUES", 5)


@pytest.fixture
def grouped(spark):
    members = [
        (name, *point) for name, (points, _) in GROUPS.items() for point in points
    ]
    members += [(None, 0, 0), *[("no centroids", 0, 0)] * 60]
    initial_centroids = [
        (name, i, *center)
        for name, (_, model) in GROUPS.items()
        for i, center in model.items()
    ]
    rows = [(i, *member) for i, member in enumerate(members)]
    return (
        create_local_dataframe(
            spark, rows, "point_id bigint, name string, x double, y double"
        ),
        create_local_dataframe(
            spark,
            [*initial_centroids, ("no points", 0, 0, 0)],
            "name string, cluster_id int, x double, y double",
        ),
    )


def test_blockwise_assignment_matches_in_memory(spark, nothing_fits_in_memory):
    points = make_points_df(spark, [*LOCATIONS, (nan, 0), (None, None), (1e200, 0)])
    blockwise_df = assign_from_table(points, make_centroids_df(spark, MODEL)).drop(
        "x", "y"
    )
    in_memory_df = assign_nearest(points, MODEL).drop("x", "y")
    assert sorted(blockwise_df.collect()) == sorted(in_memory_df.collect())


def test_blockwise_fit_matches_brute_force(spark, nothing_fits_in_memory):
    rows = fit_from_table(
        make_points_df(spark, LOCATIONS), make_centroids_df(spark, MODEL), tol=0.5
    ).collect()
    expected = brute_force_lloyd(LOCATIONS, MODEL, 0.5)
    assert_same_model(Model(row[:2] for row in rows), expected.model)
    assert {(row.n_iter, row.converged) for row in rows} == {(expected.n_iter, True)}


@pytest.mark.parametrize("limit", [2, 100])
def test_assign_named_breaks_ties_lexicographically(spark, monkeypatch, limit):
    monkeypatch.setattr("kentro.model.MAX_MODEL_VALUES", limit)
    rows = [("b", 0, 0), ("Z", 2, 0), ("b", 9, 9)]
    named_centroids = create_local_dataframe(
        spark, rows, "name string, x double, y double"
    )
    points = make_points_df(spark, [(0, 0), (1, 0), (8, 8), (nan, 0)])
    assigned = assign_named(points, named_centroids, "name", XY, XY, "point_id")
    assert column(assigned, "name") == ["b", "Z", "b"]


@pytest.mark.parametrize("n_keys", [0, 3, 100])
def test_join_local_values(spark, n_keys):
    values = {2 * key: (key / 3, -key) for key in range(n_keys)}
    joined_df = join_local_values(spark.range(10), "id", values, ["a", "b"])
    assert sorted(joined_df.collect()) == [
        (i, *values[i]) for i in range(10) if i in values
    ]


@pytest.mark.parametrize(("per_row", "unrolled"), [(256, 64), (256, 0), (2, 64)])
def test_assign_per_group_matches_brute_force(grouped, monkeypatch, per_row, unrolled):
    monkeypatch.setattr("kentro.operators.grouped.MAX_CENTROIDS_PER_ROW", per_row)
    monkeypatch.setattr("kentro.operators.grouped.MAX_UNROLLED_TERMS", unrolled)
    expected = [
        pair for group in GROUPS.values() for pair in zip(*brute_force_nearest(*group))
    ]
    actual = sorted(assign_per_group(*grouped, "name").collect())
    assert [row[-2:] for row in actual] == expected + [(-1, None)] * 61


@pytest.fixture(
    params=[(1e6, 0), (100, 9), (0, 0)], ids=["in tasks", "in memory", "by joins"]
)
def each_way_of_fitting(request, monkeypatch):
    max_task_terms, max_groups_in_memory = request.param
    monkeypatch.setattr("kentro.operators.grouped.MAX_TASK_TERMS", max_task_terms)
    monkeypatch.setattr(
        "kentro.operators.grouped.MAX_GROUPS_IN_MEMORY", max_groups_in_memory
    )


def test_fit_per_group_stops_early_below_min_gain(grouped, each_way_of_fitting):
    fitted = fit_per_group(*grouped, "name", 0.0, min_gain=0.99)
    assert {row.n_iter for row in fitted.collect()} == {1}


@pytest.mark.parametrize("max_iter", [None, 1])
def test_fit_per_group_matches_brute_force(grouped, each_way_of_fitting, max_iter):
    rows = sorted(fit_per_group(*grouped, "name", 0.3, max_iter).collect())
    assert {row.name for row in rows} == set(GROUPS)
    for name, (points, initial_model) in GROUPS.items():
        group_rows = [row for row in rows if row.name == name]
        model, labels, n_iter = brute_force_lloyd(
            points, initial_model, 0.3, max_iter or 99
        )
        assert_same_model(Model(row[1:3] for row in group_rows), model)
        assert [row[3:] for row in group_rows] == [
            ((labels == i).sum(), n_iter) for i in model
        ]


def test_fit_per_group_convergence_depends_only_on_tolerance(
    spark, each_way_of_fitting
):
    members = [
        (name, *point)
        for name, (points, *_) in LARGE_OFFSET_GROUPS.items()
        for point in points
    ]
    rows = [(i, *member) for i, member in enumerate(members)]
    initial_centroids = [
        (name, i, *center)
        for name, (_, model, _) in LARGE_OFFSET_GROUPS.items()
        for i, center in model.items()
    ]
    fitted = fit_per_group(
        create_local_dataframe(
            spark, rows, "point_id bigint, name string, x double, y double"
        ),
        create_local_dataframe(
            spark, initial_centroids, "name string, cluster_id int, x double, y double"
        ),
        "name",
        tol=0.01,
    )
    expected = [
        (name, *row) for name, (*_, rows) in LARGE_OFFSET_GROUPS.items() for row in rows
    ]
    assert sorted(fitted.collect()) == expected


@pytest.mark.parametrize("limit", [2, 100])
def test_fit_from_table_convergence_depends_only_on_tolerance(
    spark, monkeypatch, limit
):
    monkeypatch.setattr("kentro.model.MAX_MODEL_VALUES", limit)
    points, initial_model, expected = LARGE_OFFSET_GROUPS["line"]
    fitted = fit_from_table(
        make_points_df(spark, points), make_centroids_df(spark, initial_model), tol=0
    )
    assert sorted(fitted.collect()) == [(*row, True) for row in expected]


def medians(points, model):
    return unpack_center(
        fit_medians(points, model, 0.1, 2).to_frame(points.sparkSession)
    )


def trimmed_means(points, model):
    fit, _ = fit_trimmed(points, model, 90, 0, 2)
    return unpack_center(fit.to_frame(points.sparkSession))


@pytest.mark.parametrize(
    "report",
    [
        silhouette_squared,
        silhouette_estimate,
        removal_costs,
        partial(cluster_exemplars, count=2),
        partial(cluster_outliers, deviations=1),
        partial(subcluster, tol=0.1, max_iter=2),
        medians,
        trimmed_means,
    ],
)
def test_reports_and_variants_support_wide_models(spark, monkeypatch, report):
    points = make_points_df(
        spark, make_blobs([(0, 0), (9, 0), (0, 9)], size=20, spread=2)
    )
    expected = report(points, MODEL).toArrow()
    monkeypatch.setattr("kentro.operators.assign.MAX_UNROLLED_TERMS", 0)
    monkeypatch.setattr("kentro.operators.joins.MAX_LITERAL_KEYS", 0)
    assert_same_rows(report(points, MODEL).toArrow(), expected)
