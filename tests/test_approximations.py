"""Test that approximate algorithms stay within their error bounds relative to brute-force results."""

import itertools
import math

import numpy as np
import pytest

from kentro import Model, vector_axes
from kentro.frames import create_local_dataframe
from kentro.operators import auto_k, classify, selection, silhouettes
from kentro.operators.auto_k import fit_auto_k
from kentro.operators.balance import assign_balanced
from kentro.operators.classify import accuracy, class_means, fit_class_prototypes
from kentro.operators.grouped import fit_per_group
from kentro.operators.selection import cluster_stability
from kentro.operators.shortcuts import (
    build_coreset,
    fit_minibatch,
    init_kmeans_parallel,
)
from kentro.plans import applications, assigning, choosing, drawing, fitting, reporting
from tests.helpers import (
    pairwise_distances,
    make_blobs,
    brute_force_cost,
    brute_force_lloyd,
    brute_force_nearest,
    is_valid_location,
    get_max_output_rows,
    make_points_df,
    read_table_model,
    read_table_points,
    read_table_rows,
    spy_on,
)

BLOB_CENTERS = [(0, 0), (40, 5), (-30, 45), (10, 90), (95, 60)]
# A third of the points share one location, and the outlier distances span several orders of magnitude.
SKEWED_POINTS = np.vstack(
    [
        make_blobs(BLOB_CENTERS, 4000, 3),
        [(5, 5)] * 10_000,
        [(1e4, 0), (0, -1e7), (1e12, 1)],
    ]
)


def sequential_seeding_cost(points, k, seed):
    rng = np.random.default_rng(seed)
    squared_distances = np.full(len(points), 1e250)
    for _ in range(k):
        center = rng.choice(points, p=squared_distances / squared_distances.sum())
        squared_distances = np.minimum(
            squared_distances, ((points - center) ** 2).sum(axis=1)
        )
    return squared_distances.sum()


def min_balanced_cost(points, centers, capacity):
    """Compute the minimum capacity-constrained assignment cost by dynamic programming over cluster sizes."""
    min_costs = {(0,) * len(centers): 0.0}
    for point_costs in pairwise_distances(points, centers) ** 2:
        previous_costs, min_costs = min_costs, {}
        for (sizes, total), cluster in itertools.product(
            previous_costs.items(), range(len(centers))
        ):
            if sizes[cluster] < capacity:
                next_sizes = tuple(
                    size + (i == cluster) for i, size in enumerate(sizes)
                )
                min_costs[next_sizes] = min(
                    min_costs.get(next_sizes, math.inf), total + point_costs[cluster]
                )
    return min(min_costs.values())


def test_kmeans_parallel_cost_is_below_mean_sequential_seeding_cost(
    spark, small_tables
):
    ids, points = read_table_points(small_tables)
    rows = sorted(drawing.init_few_passes(spark, small_tables).collect())
    centers = [(row.x, row.y) for row in rows]
    assert (
        [row.cluster_id for row in rows]
        == list(range(len(set(centers))))
        == list(range(100))
    )
    assert centers == [tuple(points[ids == row.point_id][0]) for row in rows]
    assert rows[0].cost == pytest.approx(brute_force_cost(points, centers))
    assert rows[0].cost < np.mean(
        [sequential_seeding_cost(points, 100, seed) for seed in range(5)]
    )


def test_kmeans_parallel_handles_skew_and_few_distinct_points(spark):
    model = init_kmeans_parallel(make_points_df(spark, SKEWED_POINTS), 20).model
    baseline_cost = np.mean(
        [sequential_seeding_cost(SKEWED_POINTS, 20, seed) for seed in range(5)]
    )
    assert brute_force_cost(SKEWED_POINTS, model.centers) < baseline_cost
    two_point_model = init_kmeans_parallel(
        make_points_df(spark, [(0, 0), (-0.0, 0), (1, 1)] * 50), 20
    ).model
    assert sorted(two_point_model.values()) == [(0, 0), (1, 1)]


def assert_sample_approximates_cost(sample, weights, points, error):
    rng = np.random.default_rng(2)
    outliers = points[np.abs(points).max(axis=1).argsort()[-3:]]
    for k in (1, 2, 5, 13) * 5:
        random_centers = rng.choice(points, k) + rng.normal(size=(k, 2))
        for centers in (random_centers, np.vstack([random_centers, outliers])):
            expected = brute_force_cost(points, centers)
            assert brute_force_cost(sample, centers, weights) == pytest.approx(
                expected, rel=error
            )


def test_coreset_approximates_point_table_cost(spark, medium_tables):
    ids, points = read_table_points(medium_tables)
    sample = drawing.coreset_sample(spark, medium_tables).toPandas()
    assert sample["point_id"].nunique() == len(sample) == 5000
    assert set(zip(sample["point_id"], sample["x"], sample["y"])) < set(
        zip(ids, *points.T)
    )
    assert sample["sample_weight"].sum() == pytest.approx(len(points))
    assert_sample_approximates_cost(
        sample[["x", "y"]], sample["sample_weight"], points, error=0.03
    )


def test_coreset_of_small_table_keeps_all_points(spark, awkward_tables):
    ids, points = read_table_points(awkward_tables)
    expected = [(i, x, y, 1) for i, (x, y) in zip(ids, points)]
    assert sorted(drawing.coreset_sample(spark, awkward_tables).collect()) == sorted(
        expected
    )


def test_coreset_preserves_outliers(spark):
    rows = build_coreset(
        make_points_df(spark, SKEWED_POINTS), size=3000, k=16
    ).collect()
    _, sample, weights = map(np.array, zip(*rows))
    assert_sample_approximates_cost(sample, weights, SKEWED_POINTS, error=0.05)


@pytest.mark.parametrize("data_dir", ["medium_tables", "awkward_tables"], indirect=True)
def test_minibatch_cost_is_close_to_full_batch_cost(spark, data_dir):
    _, points = read_table_points(data_dir)
    initial_model = read_table_model(data_dir, "start_centroids", "main")
    rows = sorted(fitting.minibatch_kmeans(spark, data_dir).collect())
    labels, distances = brute_force_nearest(
        points, Model((row[0], row[1:3]) for row in rows)
    )
    expected = [
        ((labels == i).sum(), (distances[labels == i] ** 2).sum())
        for i in initial_model
    ]
    np.testing.assert_allclose([row[3:] for row in rows], expected)
    full_batch_cost = brute_force_cost(
        points, brute_force_lloyd(points, initial_model, 0.01).model.centers
    )
    assert sum(row.cost for row in rows) < 1.02 * full_batch_cost


def test_radius_quantiles(spark, data_dir):
    _, points = read_table_points(data_dir)
    labels, distances = brute_force_nearest(
        points, read_table_model(data_dir, "model_centroids", "live")
    )
    rows = reporting.cluster_radius_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in rows} == set(itertools.product(labels, (50, 90, 99)))
    for row in rows:
        cluster_distances = distances[labels == row.cluster_id]
        assert row.n_points == len(cluster_distances)
        assert (cluster_distances < row.radius).mean() <= row.percent / 100 + 0.002
        assert (cluster_distances <= row.radius).mean() >= row.percent / 100 - 0.002


def test_silhouettes_match_brute_force(spark, data_dir):
    _, points = read_table_points(data_dir)
    labels, _ = brute_force_nearest(
        points, read_table_model(data_dir, "model_centroids", "live")
    )
    cluster_ids, cluster_indices, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    for job, power, error in [
        (reporting.silhouette_squared, 2, 1e-9),
        (reporting.silhouette_estimate, 1, 0.005),
    ]:
        distance_sums = pairwise_distances(points, points) ** power @ (
            labels[:, None] == cluster_ids
        )
        a = distance_sums[np.arange(len(points)), cluster_indices] / np.maximum(
            sizes[cluster_indices] - 1, 1
        )
        b = np.where(labels[:, None] == cluster_ids, np.inf, distance_sums / sizes).min(
            axis=1
        )
        scores = np.where(sizes[cluster_indices] > 1, (b - a) / np.maximum(a, b), 0)
        expected = np.column_stack(
            [cluster_ids, sizes, np.bincount(cluster_indices, scores) / sizes]
        )
        np.testing.assert_allclose(
            sorted(job(spark, data_dir).collect()), expected, 0, error
        )


def test_balanced_assignment_splits_duplicates_and_is_near_optimal(spark, monkeypatch):
    monkeypatch.setattr("kentro.operators.balance.POINTS_PER_LOT", 4)
    points = np.vstack([make_blobs([(0, 0), (6, 1)], 15, 2), [(1, 1)] * 31])
    model = Model({2: (0, 0), 5: (7, 0), 6: (3, 12)})
    rows = sorted(
        assign_balanced(
            make_points_df(spark, points), model, 100, slack=0.001
        ).collect()
    )
    assert [row.point_id for row in rows] == list(range(61))
    assert np.bincount([row.cluster_id for row in rows]).max() == 21
    assert [row.distance for row in rows] == pytest.approx(
        [math.dist(row[1:3], model[row.cluster_id]) for row in rows]
    )
    optimal_cost = min_balanced_cost(points, model.centers, capacity=21)
    assert sum(row.distance**2 for row in rows) <= 1.001 * optimal_cost


def test_balanced_assignment_covers_all_points_within_capacity(spark, data_dir):
    ids, _ = read_table_points(data_dir)
    k = len(read_table_model(data_dir, "model_centroids", "coarse"))
    assignments = assigning.balanced_assignment(spark, data_dir).toPandas()
    assert sorted(assignments["point_id"]) == sorted(ids)
    assert assignments["cluster_id"].value_counts().max() == -(
        -11 * len(ids) // (10 * k)
    )


def test_prototypes_converge_and_are_accurate(spark, data_dir):
    rows = [
        r
        for r in read_table_rows(data_dir, "feature_vectors")
        if is_valid_location(r["features"], 16)
    ]
    rows = [row for row in rows if row["class_label"] is not None]
    vectors, labels = (
        np.array([r[name] for r in rows]) for name in ("features", "class_label")
    )
    prototype_rows = sorted(applications.class_prototypes(spark, data_dir).collect())
    prototypes = np.reshape([row.value for row in prototype_rows], (-1, 16))
    prototype_labels = np.array([row.class_label for row in prototype_rows[::16]])
    classes = np.unique(labels)
    for label in classes:
        class_vectors = vectors[labels == label]
        model = Model(enumerate(prototypes[prototype_labels == label]))
        refined_model = brute_force_lloyd(class_vectors, model, 0, max_iter=1).model
        assert (
            len(refined_model)
            == len(model)
            == min(4, len(np.unique(class_vectors, axis=0)))
        )
        assert (
            brute_force_cost(class_vectors, refined_model.centers)
            >= 0.99 * brute_force_cost(class_vectors, model.centers) - 1e-12
        )
    means = [vectors[labels == label].mean(axis=0) for label in classes]
    prototype_predictions = prototype_labels[
        pairwise_distances(vectors, prototypes).argmin(axis=1)
    ]
    class_mean_predictions = classes[pairwise_distances(vectors, means).argmin(axis=1)]
    assert (prototype_predictions == labels).mean() >= (
        class_mean_predictions == labels
    ).mean() - 0.02


def test_prototypes_outperform_class_means_on_held_out_points(spark):
    locations = make_blobs([(0, 0), (20, 20), (0, 20), (20, 0)], size=60)
    rows = [(i, "ab"[i // 120], location) for i, location in enumerate(locations)]
    points_df = create_local_dataframe(
        spark, rows, "id bigint, label string, v array<double>"
    )
    train_df = points_df.where("id % 3 > 0")
    test_df = points_df.where("id % 3 = 0")
    axes = vector_axes("v", 2)
    prototypes_df = fit_class_prototypes(train_df, "label", 4, axes, "id")
    assert accuracy(test_df, prototypes_df, "label", axes, "id") == 1
    assert (
        accuracy(test_df, class_means(train_df, "label", axes), "label", axes, "id")
        < 0.8
    )


def test_replaces_dropped_prototype(spark, monkeypatch):
    rows = [(i, "a", [value]) for i, value in enumerate([0.1] * 30 + [5.0, 9.0])]
    pending_filters = ["center[0] != 9"]

    def fit_and_drop_prototype_once(*args, **kwargs):
        return fit_per_group(*args, **kwargs).where(
            pending_filters.pop() if pending_filters else "true"
        )

    monkeypatch.setattr(
        "kentro.operators.classify.fit_per_group", fit_and_drop_prototype_once
    )
    points_df = create_local_dataframe(
        spark, rows, "id bigint, label string, v array<double>"
    )
    prototypes = fit_class_prototypes(
        points_df, "label", 3, vector_axes("v", 1), "id"
    ).collect()
    assert sorted(row.prototype_no for row in prototypes) == [0, 1, 2]
    assert sorted(row.center[0] for row in prototypes) == pytest.approx([0.1, 5, 9])


@pytest.mark.parametrize("first_guess", [2, 12])
def test_auto_k_finds_cluster_count_from_low_or_high_initial_k(spark, first_guess):
    elongated_blob = make_blobs([(0, 0)], 300, seed=1) @ [[8, 6], [-0.6, 0.8]] + (
        150,
        -40,
    )
    points = np.vstack([make_blobs(BLOB_CENTERS, 300, 2), elongated_blob])
    initial_model = Model(enumerate(points[:: len(points) // first_guess]))
    rows = fit_auto_k(make_points_df(spark, points), initial_model, tol=0.05).collect()
    assert [(row.k, row.n_points) for row in rows] == [(6, 300)] * 6


def test_true_clusters_are_stable_and_arbitrary_splits_are_unstable(spark):
    points_df = make_points_df(
        spark, make_blobs([(0, 0), (300, 0), (0, 300), (40, 300)], size=150)
    )
    model = Model({0: (-1, 0), 1: (1, 0), 4: (300, 0), 7: (20, 300), 9: (900, 900)})
    rows = sorted(
        cluster_stability(points_df, model, n_trials=4, tol=0.1, max_iter=5).collect()
    )
    assert [(row.cluster_id, row.is_stable) for row in rows] == [
        (0, False),
        (1, False),
        (4, True),
        (7, False),
    ]
    assert rows[2][1:6] == (150, 4, 4, 1, 1)


def test_auto_k_cluster_statistics_match_valid_points(spark, awkward_tables):
    _, points = read_table_points(awkward_tables)
    rows = sorted(choosing.auto_k_fit(spark, awkward_tables).collect())
    labels, _ = brute_force_nearest(
        points, Model((row.cluster_id, (row.x, row.y)) for row in rows)
    )
    for row in rows:
        cluster_points = points[labels == row.cluster_id]
        expected = (
            *cluster_points.mean(axis=0),
            len(cluster_points),
            cluster_points.var(axis=0).sum() ** 0.5,
            len(rows),
        )
        assert row[1:6] == pytest.approx(expected)


def test_stability_covers_all_non_empty_clusters(spark, awkward_tables):
    _, points = read_table_points(awkward_tables)
    labels, _ = brute_force_nearest(
        points, read_table_model(awkward_tables, "model_centroids", "live")
    )
    rows = sorted(choosing.cluster_stability(spark, awkward_tables).collect())
    assert [row[:2] for row in rows] == list(
        zip(*np.unique(labels, return_counts=True))
    )
    assert all(0 < row.min_jaccard <= row.mean_jaccard <= 1 for row in rows)


def test_every_stability_refit_converges(spark, small_tables, monkeypatch):
    calls = spy_on(monkeypatch, selection, "fit_many")
    choosing.cluster_stability(spark, small_tables)
    [(_, fits)] = calls
    assert [fit.converged for fit in fits.values()] == [True] * 8
    assert max(fit.n_iter for fit in fits.values()) > 10


def test_auto_k_has_no_upper_bound_and_returns_lowest_bic_model(spark, monkeypatch):
    pair_midpoints = [(1000 * i, 1000 * j) for i in range(15) for j in range(10)]
    points = make_blobs(
        [(x + offset, y) for x, y in pair_midpoints for offset in (-15, 15)], size=120
    )
    comparisons = spy_on(monkeypatch, auto_k, "_improves")
    row = fit_auto_k(
        make_points_df(spark, points), Model(enumerate(pair_midpoints)), tol=0.05
    ).first()
    assert row.k == 300 and not comparisons[-1][1]
    assert row.bic == pytest.approx(min(min(scores) for scores, _ in comparisons))


def test_minibatch_continues_while_cost_improves(spark):
    points = np.array([(x, 0.0) for x in range(3000)])
    initial_model = Model({i: (i, 0) for i in range(4)})
    model = fit_minibatch(
        make_points_df(spark, points), initial_model, batch_size=3000, pool_batches=1
    )
    full_batch_model = brute_force_lloyd(points, initial_model, 0.01).model
    assert brute_force_cost(points, model.centers) < 1.1 * brute_force_cost(
        points, full_batch_model.centers
    )


def test_warns_when_best_prototypes_underperform_class_means(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(classify, "_RANDOM_STARTS", 1)
    # Both classes get a prototype at both locations, so every tie resolves to the label that sorts first.
    examples = [("a", [0.0])] * 9 + [("a", [1.0]), ("b", [0.0])] + [("b", [1.0])] * 9
    rows = [(i, *example) for i, example in enumerate(examples)]
    points_df = create_local_dataframe(
        spark, rows, "id bigint, label string, v array<double>"
    ).coalesce(1)
    prototypes = fit_class_prototypes(
        points_df, "label", 2, vector_axes("v", 1), "id"
    ).collect()
    assert sorted(prototypes) == [(label, n, [n]) for label in "ab" for n in (0, 1)]
    assert "get 0.500 right, but class means 0.900" in caplog.text


def test_prototype_initialization_shuffles_only_bucket_aggregates(spark):
    ids_df = spark.range(0, 50_000, 1, 2)
    points_df = ids_df.selectExpr("id", "'a' AS label", "array(id / 2) AS vector")
    candidates_df = classify._select_bucket_candidates(
        points_df, "label", 4, points_df["id"]
    )
    assert max(row.claim for row in candidates_df.collect()) == 49_999
    assert get_max_output_rows(candidates_df, "Aggregate") <= 2 * 64


def test_silhouette_estimate_uses_bounded_sketch_for_many_clusters(spark, monkeypatch):
    monkeypatch.setattr(silhouettes, "SKETCH_CELLS", 1)
    sketch_calls = spy_on(monkeypatch, silhouettes, "Sketches")
    points = np.random.default_rng(3).uniform(0, 100, (3000, 2))
    model = Model(enumerate(points[:60]))
    rows = sorted(
        silhouettes.silhouette_estimate(make_points_df(spark, points), model).collect()
    )
    [((cell_clusters, _), _)] = sketch_calls
    assert len(cell_clusters) <= 2 * 60
    labels, _ = brute_force_nearest(points, model)
    sizes = np.bincount(labels)
    is_member = labels[:, None] == np.arange(60)
    mean_distances = (
        pairwise_distances(points, points) @ is_member / (sizes - is_member)
    )
    a = mean_distances[is_member]
    b = np.where(is_member, np.inf, mean_distances).min(axis=1)
    expected = np.bincount(labels, (b - a) / np.maximum(a, b)) / sizes
    np.testing.assert_allclose([row.silhouette for row in rows], expected, 0, 0.02)
