from math import inf, nan

import numpy as np
import pytest

from kentro import (
    Metric,
    Model,
    assign_nearest,
    centroid_distances,
    label_points,
    nearest_distance,
    total_distance,
    vector_axes,
)
from kentro.operators.assign import assign_to_each, assign_to_own, with_second_nearest
from tests.helpers import brute_force_nearest, column, make_points_df, make_vectors_df

MODEL = Model({2: (0, 0), 17: (2, 0), 18: (2, 0)})


@pytest.fixture(autouse=True, params=["unrolled", "numpy"])
def both_ways(request, monkeypatch):
    if request.param == "numpy":
        monkeypatch.setattr("kentro.operators.assign.MAX_UNROLLED_TERMS", 0)


def test_ties_use_lowest_id_and_invalid_points_are_unassigned(spark):
    invalid_points = [(None, 0), (nan, 1), (0, -inf), (1e200, 0)]
    assigned = assign_nearest(
        make_points_df(spark, [(1, 0), (5, 4), (1e150, 0), *invalid_points]), MODEL
    )
    actual = [row[3:] for row in sorted(assigned.collect())]
    assert actual == [(2, 1.0), (17, 5.0), (2, 1e150), *[(-1, None)] * 4]


def test_distances_are_compared_after_square_root(spark):
    # The squared distances are 1 + 2^-52 and 1, and both square roots round to 1.
    model = Model({0: (1, 2**-26), 1: (1, 0)})
    assert column(
        assign_nearest(make_points_df(spark, [(0, 0)]), model), "cluster_id"
    ) == [0]


def test_matches_brute_force_exactly(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(400, 5))
    model = Model(enumerate(rng.normal(size=(9, 5))))
    assigned = assign_nearest(
        make_vectors_df(spark, points), model, vector_axes("features", 5)
    )
    expected = list(zip(*brute_force_nearest(points, model)))
    assert [row[2:] for row in sorted(assigned.collect())] == expected


def test_incomplete_vectors_are_unassigned(spark):
    points = make_vectors_df(spark, [None, [], [1], [1, None], [2, 0]])
    assigned = assign_nearest(points, MODEL, vector_axes("features", 2))
    assert column(assigned, "cluster_id") == [-1, -1, -1, -1, 17]


@pytest.mark.parametrize(
    ("metric", "expected"),
    [(Metric.CITY_BLOCK, (1, 3.0)), (Metric.NEGATIVE_DOT, (2, -100.0))],
)
def test_non_euclidean_metrics(spark, metric, expected):
    model = Model({0: (3, 3), 1: (1, 4), 2: (50, 50)})
    assert (
        assign_nearest(make_points_df(spark, [(1, 1)]), model, metric=metric).first()[
            3:
        ]
        == expected
    )


def test_empty_model_leaves_points_unassigned(spark):
    points = make_points_df(spark, [(0, 0)])
    assert assign_nearest(points, Model()).first()[3:] == (-1, None)
    assert nearest_distance(points, Model()).first().distance == inf


def test_dimension_mismatch_raises(spark):
    with pytest.raises(ValueError, match="coordinates"):
        assign_nearest(make_points_df(spark, [(0, 0)]), Model({0: (0, 0, 0)}))


def test_label_points_preserves_other_columns(spark):
    points = make_points_df(spark, [(3, 0)]).selectExpr(
        "*", "'far' AS distance", "7 AS `odd.name`"
    )
    expected = {**points.first().asDict(), "cluster_id": 17}
    assert label_points(points, MODEL).first().asDict() == expected


def test_distances_to_every_centroid(spark):
    pairs = centroid_distances(make_points_df(spark, [(0, 0), (5, 4)]), MODEL)
    assert sorted(pairs.select("point_id", "cluster_id", "distance").collect()) == [
        *[(0, 2, 0), (0, 17, 2), (0, 18, 2)],
        *[(1, 2, 41**0.5), (1, 17, 5), (1, 18, 5)],
    ]


def test_total_distance(spark):
    points = make_points_df(spark, [(0, 3), (0, 3), (5, 4)])
    assert [total_distance(points, MODEL, power).first().total for power in (1, 2)] == [
        11,
        43,
    ]
    assert total_distance(make_points_df(spark, []), MODEL).first().total == 0


def test_second_nearest_centroid(spark):
    points = make_points_df(spark, [(1, 0), (3, 0)])
    assigned = assign_nearest(points, MODEL)
    actual = [row[3:] for row in sorted(with_second_nearest(assigned, MODEL).collect())]
    assert actual == [(2, 1, 17, 1), (17, 1, 18, 1)]
    assert {
        row[5:] for row in with_second_nearest(assigned, MODEL.first(1)).collect()
    } == {(-1, None)}


def test_assignment_with_multiple_models(spark):
    models = {0: MODEL, 5: Model({1: (9, 0)})}
    points = make_points_df(spark, [(0, 0), (3, 0), (4, 0)])
    columns = ("point_id", "model_no", "cluster_id", "distance")
    each_model_df = assign_to_each(points.limit(2), models).select(*columns)
    assert sorted(each_model_df.collect()) == [
        (0, 0, 2, 0),
        (0, 5, 1, 9),
        (1, 0, 17, 1),
        (1, 5, 1, 6),
    ]
    own_model_df = assign_to_own(
        points.selectExpr("*", "int(point_id * 5) AS model_no"), models
    )
    assert sorted(own_model_df.select(*columns).collect()) == [
        (0, 0, 2, 0),
        (1, 5, 1, 6),
    ]
