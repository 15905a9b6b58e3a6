"""Compare jobs that plain SQL cannot express against NumPy reference implementations.

Each result is deterministic, either outright or given the job's random samples.
"""

import numpy as np
import pytest

from kentro import Model
from kentro.frames import create_local_dataframe
from kentro.operators.quantiles import UNKNOWN, exact_percentile
from kentro.operators.seeding import init_kmeanspp, init_random
from kentro.plans import applications, choosing, fitting, variants
from kentro.sources.tables import read_valid_points
from tests.helpers import (
    brute_force_cost,
    brute_force_lloyd,
    brute_force_nearest,
    is_valid_location,
    read_table_model,
    read_table_points,
    read_table_rows,
)


def read_valid_vector_arrays(data_dir, table="feature_vectors", dim=16):
    rows = [list(row.values())[:2] for row in read_table_rows(data_dir, table)]
    ids, vectors = zip(*sorted(row for row in rows if is_valid_location(row[1], dim)))
    return list(ids), np.array(vectors)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


@pytest.mark.parametrize("percent", [0, 50, 99, 100])
def test_exact_percentile_is_independent_of_initial_bounds(spark, monkeypatch, percent):
    monkeypatch.setattr("kentro.operators.quantiles._MOST_BUCKETS", 16)
    rng = np.random.default_rng(5)
    groups = {
        0: rng.normal(size=500),
        1: np.r_[np.full(300, 0.25), rng.normal(size=101), 1e99, -1e99],
        2: 1 + np.arange(200) * 2.0**-52,
        3: np.array([7.0]),
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    initial_bounds = {
        0: (40.0, 50.0),
        1: UNKNOWN,
        2: (1.0, 1.0),
        3: (0.0, 9.0),
        4: UNKNOWN,
    }
    df = create_local_dataframe(spark, rows, "g int, v double")
    actual = exact_percentile(df, "g", "v", percent, initial_bounds)
    assert actual == {
        key: (np.percentile(values, percent, method="inverted_cdf"), len(values))
        for key, values in groups.items()
    }


def test_bisecting_kmeans(spark, data_dir):
    nodes = {1: read_table_points(data_dir)[1]}

    def compute_cost(node):
        return ((nodes[node] - nodes[node].mean(axis=0)) ** 2).sum()

    for _ in range(5):
        parent = max(
            (node for node in sorted(nodes) if 2 * node not in nodes), key=compute_cost
        )
        points = nodes[parent]
        offset = np.eye(2)[points.var(axis=0).argmax()] * points.std(axis=0)
        initial_model = Model(
            {0: points.mean(axis=0) - offset, 1: points.mean(axis=0) + offset}
        )
        labels = brute_force_lloyd(points, initial_model, 0.01).last_labels
        nodes |= {2 * parent + side: points[labels == side] for side in (0, 1)}
    expected = [
        (
            node,
            len(points),
            *points.mean(axis=0),
            compute_cost(node),
            2 * node not in nodes,
        )
        for node, points in sorted(nodes.items())
    ]
    actual = sorted(variants.bisecting_kmeans(spark, data_dir).collect())
    np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-9)


def test_gaussian_mixture(spark, data_dir):
    _, points = read_table_points(data_dir)
    labels, _ = brute_force_nearest(
        points, read_table_model(data_dir, "model_centroids", "live")
    )
    ids = np.unique(labels)
    responsibilities = (labels == ids[:, None]).astype(float)
    for _ in range(10):
        components, log_joint = [], []
        for weights in responsibilities:
            mean = np.average(points, axis=0, weights=weights)
            cov = np.cov(points.T, aweights=weights, bias=True) + 0.01 * np.eye(2)
            mahalanobis_sq = (
                (points - mean) @ np.linalg.inv(cov) * (points - mean)
            ).sum(axis=1)
            peak_density = weights.mean() / np.sqrt(np.linalg.det(2 * np.pi * cov))
            log_joint.append(np.log(peak_density) - mahalanobis_sq / 2)
            components.append((weights.mean(), *mean, cov[0, 0], cov[0, 1], cov[1, 1]))
        log_density = np.logaddexp.reduce(log_joint)
        responsibilities = np.exp(log_joint - log_density)
    expected = [
        (i, *component, log_density.mean()) for i, component in zip(ids, components)
    ]
    actual = sorted(variants.gaussian_mixture(spark, data_dir).collect())
    np.testing.assert_allclose(actual, expected, rtol=1e-7, atol=1e-9)


def test_standardized_kmeans(spark, data_dir):
    _, vectors = read_valid_vector_arrays(data_dir)
    mean = vectors.mean(axis=0)
    scale = np.where(np.ptp(vectors, axis=0), vectors.std(axis=0), np.inf)
    raw_model = read_table_model(data_dir, "vector_centroids", "main")
    initial_model = Model(zip(raw_model, (raw_model.centers - mean) / scale))
    model, labels, n_iter = brute_force_lloyd(
        (vectors - mean) / scale, initial_model, 0.01
    )
    expected = [
        (i, dim, value, (labels == i).sum(), n_iter)
        for i in model
        for dim, value in enumerate(vectors[labels == i].mean(axis=0))
    ]
    actual = sorted(applications.standardized_kmeans(spark, data_dir).collect())
    np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-12)


def test_spherical_kmeans(spark, data_dir):
    ids, vectors = read_valid_vector_arrays(data_dir)
    ids = np.array(ids)[vectors.any(axis=1)]
    unit_vectors = l2_normalize(vectors[vectors.any(axis=1)])
    raw_model = read_table_model(data_dir, "vector_centroids", "main")
    model = Model(
        (i, l2_normalize(np.array(center)))
        for i, center in raw_model.items()
        if any(center)
    )

    def assign_clusters():
        similarities = (unit_vectors[:, None] * model.centers).sum(axis=2)
        return np.array(list(model))[similarities.argmax(axis=1)], similarities.max(
            axis=1
        )

    for _ in range(20):
        labels, _ = assign_clusters()
        previous_model, model = model, Model(
            (i, l2_normalize(unit_vectors[labels == i].sum(0))) for i in set(labels)
        )
        if all(
            np.linalg.norm(np.subtract(model[i], previous_model[i])) <= 0.005
            for i in model
        ):
            break
    actual = sorted(applications.spherical_kmeans(spark, data_dir).collect())
    np.testing.assert_allclose(
        actual, np.column_stack([ids, *assign_clusters()]), rtol=0, atol=1e-9
    )


def test_kmeanspp_embeddings(spark, data_dir):
    ids, vectors = read_valid_vector_arrays(data_dir, "embeddings", 64)
    rows = sorted(applications.kmeanspp_embeddings(spark, data_dir).collect())
    initial_model = Model(
        (row.start_of, v) for row, v in zip(rows, vectors) if row.start_of is not None
    )
    assert list(initial_model) == list(range(min(10, len(np.unique(vectors, axis=0)))))
    final_model = brute_force_lloyd(vectors, initial_model, 0.001).model
    expected = np.column_stack([ids, *brute_force_nearest(vectors, final_model)])
    np.testing.assert_allclose([row[:3] for row in rows], expected, rtol=0, atol=1e-9)


def test_seeding_comparison(spark, data_dir):
    ids, points = read_table_points(data_dir)
    rows = choosing.seeding_comparison(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len({row.start_ids for row in rows}) == 6
    for row in rows:
        initial_model = Model(
            enumerate(points[ids == int(i)][0] for i in row.start_ids.split(","))
        )
        model, _, n_iter = brute_force_lloyd(points, initial_model, 0.01)
        costs = brute_force_cost(points, initial_model.centers), brute_force_cost(
            points, model.centers
        )
        assert row[3:] == pytest.approx((*costs, n_iter))


@pytest.mark.parametrize(
    ("job", "draw"), [(fitting.kmeans, init_random), (fitting.kmeanspp, init_kmeanspp)]
)
def test_end_to_end_clustering(spark, data_dir, job, draw):
    ids, points = read_table_points(data_dir)
    initial_model = draw(read_valid_points(spark, data_dir, "point_id"), 8).model
    final_model = brute_force_lloyd(points, initial_model, 0.01).model
    expected = np.column_stack(
        [ids, points, *brute_force_nearest(points, final_model)]
    )[ids.argsort()]
    np.testing.assert_allclose(
        sorted(job(spark, data_dir).collect()), expected, rtol=0, atol=1e-9
    )


@pytest.mark.parametrize(
    "job",
    [
        variants.bisecting_kmeans,
        variants.gaussian_mixture,
        applications.standardized_kmeans,
        applications.spherical_kmeans,
        applications.kmeanspp_embeddings,
        applications.class_prototypes,
        choosing.seeding_comparison,
        choosing.auto_k_fit,
        choosing.cluster_stability,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).isEmpty()
