from itertools import cycle, pairwise
from math import nan

import numpy as np
import pytest

from kentro import (
    Model,
    UnusablePointError,
    centroid_history,
    centroid_shift,
    cluster_means,
    count_moved,
    fit_lloyd,
    kmeans,
    kmeanspp,
    label_points,
    lloyd_step,
    vector_axes,
)
from kentro.fit import Cluster, iterate_until_converged
from kentro.frames import create_local_dataframe
from kentro.operators.lloyd import fit_many
from tests.helpers import (
    SQUARES,
    assert_same_model,
    make_blobs,
    brute_force_lloyd,
    column,
    make_points_df,
    make_vectors_df,
)

INITIAL_MODEL = Model({0: (0, 0), 1: (2, 2)})


def test_iterates_until_convergence(spark):
    fit = fit_lloyd(make_points_df(spark, SQUARES), INITIAL_MODEL, tol=0)
    assert_same_model(fit.steps[0].model, {0: (2 / 3, 2 / 3), 1: (9.2, 9.2)})
    assert fit.model == {0: (1, 1), 1: (11, 11)}
    assert [step.n_moved for step in fit.steps] == [2, 2, 0]
    assert fit.converged


def test_ties_are_broken_by_lowest_cluster_id(spark):
    fit = fit_lloyd(
        make_points_df(spark, [(0, 0), (1, 0), (2, 0)]),
        Model({0: (0, 0), 1: (2, 0)}),
        tol=0,
    )
    assert (fit.model, fit.n_iter) == ({0: (0.5, 0), 1: (2, 0)}, 2)


def test_empty_cluster_is_dropped_without_renumbering(spark):
    initial_model = Model({0: (0, 0), 1: (0, 0), 2: (10, 0)})
    fit = fit_lloyd(
        make_points_df(spark, [(0, 0), (2, 0), (10, 0)]), initial_model, tol=0
    )
    assert (fit.model, fit.n_iter) == ({0: (1, 0), 2: (10, 0)}, 2)


@pytest.mark.parametrize(("tol", "n_iter"), [(5, 1), (4.9, 2)])
def test_shift_equal_to_tolerance_counts_as_converged(spark, tol, n_iter):
    assert (
        fit_lloyd(
            make_points_df(spark, [(0, 0), (6, 8)]), Model({0: (0, 0)}), tol
        ).n_iter
        == n_iter
    )


@pytest.mark.parametrize("scale", [1e-30, 1.0, 1e50])
def test_one_ulp_shift_counts_as_move_only_if_membership_changed(scale):
    oscillating_x = cycle([np.nextafter(scale, 0), scale])
    fingerprints = iter([1, 2, 3, 3])

    def update(model):
        return {0: Cluster((next(oscillating_x), 0), 5, 5, members=next(fingerprints))}

    fit = iterate_until_converged(Model({0: (scale, 0)}), update, tol=0)
    assert [step.n_moved for step in fit.steps] == [1, 1, 1, 0]


@pytest.mark.parametrize("dim", [2, 20])
def test_fingerprint_depends_on_membership_not_row_order(spark, dim):
    vectors = make_blobs([[0] * dim], size=41)
    initial_model = Model({0: [0] * dim})

    def get_fingerprint(rows):
        fit = fit_lloyd(
            make_vectors_df(spark, rows),
            initial_model,
            0,
            1,
            axes=vector_axes("features", dim),
        )
        return fit.steps[0].clusters[0].members

    assert (
        get_fingerprint(vectors[:40])
        == get_fingerprint(vectors[39::-1])
        != get_fingerprint(vectors[1:])
    )


def test_extreme_outliers_do_not_mask_centroid_shift(spark):
    points_df = make_points_df(
        spark, [*((x, 0) for x in range(100)), (0, 1e18), (0, -1e18)]
    )
    step = lloyd_step(points_df, Model({0: (0, 0)}), tol=10)
    assert step.shift(0) == 4950 / 102 and step.moved(0)


def test_labels_use_final_centroids(spark):
    points_df = make_points_df(spark, SQUARES)
    fit = fit_lloyd(points_df, INITIAL_MODEL, tol=100)
    assert [cluster.n_points for cluster in fit.steps[-1].clusters.values()] == [3, 5]
    assert column(label_points(points_df, fit.model), "cluster_id") == [0] * 4 + [1] * 4


def test_fit_tolerates_cache_eviction(spark):
    fit = fit_lloyd(
        make_points_df(spark, SQUARES),
        INITIAL_MODEL,
        0,
        on_step=lambda _: spark.catalog.clearCache(),
    )
    assert fit.model == {0: (1, 1), 1: (11, 11)}


def test_reports_not_converged_at_max_iter(spark):
    fit = fit_lloyd(make_points_df(spark, SQUARES), INITIAL_MODEL, tol=0, max_iter=1)
    assert (fit.n_iter, fit.converged) == (1, False)


def test_duplicate_points_are_counted_individually(spark):
    step = lloyd_step(
        make_points_df(spark, [(0, 0)] * 3 + [(4, 0)]), Model({0: (0, 0)}), tol=0.5
    )
    assert step.to_frame(spark).collect() == [(0, [1, 0], 4, 4, 1, True)]


@pytest.mark.parametrize("dim", [2, 20])
def test_weights_are_equivalent_to_duplicate_points(spark, dim):
    vectors = make_blobs(np.eye(dim)[:2] * 3, size=40)
    points_df = make_vectors_df(spark, vectors).selectExpr("*", "point_id % 3 + 1 AS w")
    initial_model = Model(enumerate(vectors[:3]))
    fit = fit_lloyd(
        points_df, initial_model, 0.2, axes=vector_axes("features", dim), weight="w"
    )
    expected = brute_force_lloyd(
        np.repeat(vectors, np.arange(80) % 3 + 1, axis=0), initial_model, 0.2
    )
    assert_same_model(fit.model, expected.model)
    assert fit.n_iter == expected.n_iter
    assert all(
        current.cost <= previous.cost for previous, current in pairwise(fit.steps)
    )


@pytest.mark.parametrize("k", [1, 100])
def test_fit_raises_on_non_finite_distance(spark, k):
    with pytest.raises(UnusablePointError):
        fit_lloyd(
            make_points_df(spark, [(0, 0), (nan, 1)]),
            Model((i, (i, 0)) for i in range(k)),
            tol=0,
        )


def test_fit_many_stops_each_model_independently(spark):
    initial_models = {3: INITIAL_MODEL, 8: Model({5: (6, 6)}), 9: Model()}
    fits = fit_many(make_points_df(spark, SQUARES), initial_models, tol=0)
    assert {model_id: (fit.model, fit.n_iter) for model_id, fit in fits.items()} == {
        3: ({0: (1, 1), 1: (11, 11)}, 3),
        8: ({5: (6, 6)}, 1),
        9: ({}, 0),
    }


def test_cluster_means_centroid_shift_and_count_moved_compose(spark):
    assigned_df = label_points(
        make_points_df(spark, SQUARES), Model({0: (0, 0), 4: (9, 9)})
    )
    means_df = cluster_means(assigned_df)
    assert sorted(means_df.collect()) == [(0, 4, [1, 1]), (4, 4, [11, 11])]
    previous_df = Model({0: (4, 5), 4: (11, 11), 7: (0, 0)}).to_frame(spark)
    shifts_df = centroid_shift(means_df, previous_df, axes=vector_axes("center", 2))
    assert sorted(shifts_df.collect()) == [(0, 5), (4, 0)]
    assert [count_moved(shifts_df, tol).first() for tol in (4.9, 5)] == [
        (1, False),
        (0, True),
    ]


def test_mean_of_duplicate_points_is_exact(spark):
    duplicates_df = create_local_dataframe(
        spark, [(0, 0.1, 0.7)] * 10, "cluster_id int, x double, y double"
    )
    assert cluster_means(duplicates_df).first().center == [0.1, 0.7]


@pytest.mark.parametrize("cluster", [kmeans, kmeanspp])
class TestWholeClustering:
    def test_single_cluster(self, spark, cluster):
        _, fit, labelled_df = cluster(make_points_df(spark, SQUARES), k=1, tol=0)
        assert fit.model == {0: (6, 6)}
        assert column(labelled_df, "cluster_id") == [0] * 8

    def test_empty_input(self, spark, cluster):
        _, fit, labelled_df = cluster(make_points_df(spark, []), k=2, tol=0)
        assert (fit.model, fit.n_iter, labelled_df.count()) == ({}, 0, 0)

    @pytest.mark.parametrize(("k", "tol"), [(0, 0.1), (2, -1), (2, nan)])
    def test_rejects_invalid_arguments(self, spark, cluster, k, tol):
        with pytest.raises(ValueError):
            cluster(make_points_df(spark, SQUARES), k, tol)


def test_history_contains_every_model_and_can_be_resumed(spark):
    points_df = make_points_df(spark, SQUARES)
    fit = kmeanspp(points_df, k=2, tol=0).fit
    history_df = centroid_history(spark, fit)
    assert sorted(history_df.groupBy("phase", "step").count().collect()) == [
        *[("init", 0, 1), ("init", 1, 2)],
        *[("lloyd", step, 2) for step in range(fit.n_iter + 1)],
    ]
    first_step_df = history_df.filter("phase = 'lloyd' AND step = 1")
    intermediate_model = Model.from_frame(first_step_df, vector_axes("center", 2))
    assert fit_lloyd(points_df, intermediate_model, tol=0).model == fit.model
