"""Test jobs on small tables against hand-computed expected values."""

import math
from datetime import UTC, date, datetime

import pytest

from kentro import load_model
from kentro.plans import (
    applications,
    choosing,
    fitting,
    loading,
    reporting,
    upkeep,
    variants,
)
from tests.awkward_tables import write_tables

OUTLIERS = [1e15, 9e99]


def make_collinear_points(*xs, set_ids=None) -> list[tuple]:
    return [(i, set_ids and set_ids[i], x, 0, None, None) for i, x in enumerate(xs)]


def make_centroid_rows(model_name: str, *xs) -> list[tuple]:
    return [(model_name, i, x, 0) for i, x in enumerate(xs)]


def make_vector(*leading_values) -> list:
    return [*leading_values, *[0] * (16 - len(leading_values))]


def make_reading_rows(*days_and_xs) -> list[tuple]:
    """Build reading rows from (day, x) pairs in March 2025. March 3 is a Monday."""
    timestamps = [datetime(2025, 3, day, tzinfo=UTC) for day, _ in days_and_xs]
    return [
        (i, 1, timestamps[i], timestamps[i], x, 0)
        for i, (_, x) in enumerate(days_and_xs)
    ]


@pytest.fixture
def result(spark, tmp_path):
    def run_job(job, *args, **tables):
        data_dir = write_tables(tmp_path, **tables)
        return sorted(map(tuple, job(spark, data_dir, *args).collect()))

    return run_job


def approx_rows(*rows) -> list:
    return [pytest.approx(row) for row in rows]


def test_model_quality(result):
    # The tie at x=2 goes to centroid 0, and cluster 2 is empty.
    # The cluster means are 1 and 11, and the overall mean is 6.
    tables = {
        "points": make_collinear_points(0, 2, 9, 13),
        "model_centroids": make_centroid_rows("m", 0, 4, 99),
    }
    expected = ("m", 2, 2 + 8, 4 * 25, 100 / (10 / 2), (1 + 2) / 10)
    assert result(reporting.model_quality, **tables) == approx_rows(expected)


def test_cluster_label_agreement(result):
    vectors = [
        (i, make_vector(x), label)
        for i, (x, label) in enumerate(zip([0, 1, 5, 9], "aabb"))
    ]
    model = [("m", i, make_vector(x)) for i, x in enumerate([0, 10, 99])]
    # The clusters have labels [a, a, b] and [b]. One pair shares both cluster and label,
    # as expected by chance, so the adjusted Rand index is 0.
    mutual_info = 0.5 * math.log(4 / 3) + 0.25 * math.log(2 / 3) + 0.25 * math.log(2)
    entropy_sum = math.log(2) - 0.75 * math.log(0.75) - 0.25 * math.log(0.25)
    tables = {"feature_vectors": vectors, "vector_centroids": model}
    actual = result(reporting.cluster_label_agreement, **tables)
    assert actual == approx_rows(("m", 4, 0.75, 2 * mutual_info / entropy_sum, 0))


@pytest.mark.parametrize("stray", OUTLIERS)
def test_empty_cluster_is_reseeded_with_outlier(result, stray):
    tables = {
        "points": make_collinear_points(0, 2, stray),
        "start_centroids": make_centroid_rows("main", 1, 1),
    }
    assert result(variants.kmeans_refill_empty, **tables) == [
        (0, 1, 0, 2, 3),
        (1, stray, 0, 1, 3),
    ]


@pytest.mark.parametrize("stray", OUTLIERS)
def test_grid_kmeans_assigns_whole_cells(result, stray):
    # The cell containing 2.5 and 3.5 ties and goes to centroid 0, although 3.5 is nearer to centroid 1.
    points = make_collinear_points(-1.5, 2.5, 3.5, 8, stray)
    initial_centroids = make_centroid_rows("main", 0, 6, stray, -50)
    assert result(
        fitting.grid_kmeans, points=points, start_centroids=initial_centroids
    ) == [
        (0, 1.5, 0, 2, 3, 2),
        (1, 8, 0, 1, 1, 2),
        (2, stray, 0, 1, 1, 2),
    ]


def test_elbow_sweep(result):
    initial_centroids = make_centroid_rows("ladder", 0, 100, 2, 102, *range(900, 912))
    actual = result(
        choosing.elbow_sweep,
        points=make_collinear_points(0, 2, 100, 102),
        start_centroids=initial_centroids,
    )
    assert actual == [
        (2, 2, 2, 4, False),
        *((k, 4, 1, 0, k == 4) for k in range(4, 17, 2)),
    ]


def test_customer_segments(result):
    early = datetime(2025, 3, 1, 23, tzinfo=UTC)
    late = datetime(2025, 3, 5, 1, tzinfo=UTC)
    orders = [
        (1, 4, early),
        (1, 6, late),
        (2, 10, early),
        (3, 30, late),
        (4, 30, early),
    ]
    order_rows = [(i, *order) for i, order in enumerate([*orders, (None, 9e99, late)])]
    assert result(applications.customer_segments, orders=order_rows) == [
        (1, 10, 0, 0),
        (2, 10, 4, 1),
        (3, 30, 0, 2),
        (4, 30, 4, 3),
    ]


def test_novelty_scoring(result):
    feed = make_reading_rows(
        (1, 0), (1, 4), (2, 20), (11, 4), (11, 11), (12, 1e15), (12, 9e99)
    )
    initial_centroids = make_centroid_rows("main", 1, 19, 500)
    assert result(
        applications.novelty_scoring, point_feed=feed, start_centroids=initial_centroids
    ) == [
        (3, 0, 2, 2, False),
        (4, 0, 9, 2, True),
        (5, 1, 1e15 - 20, 0, True),
        (6, 0, 9e99, 2, True),
    ]


def test_vanished_centroids(result):
    steps = [
        ["0\t1 1", "1\t9e99 2", "2\t3 3", None],
        ["0\t1 1", "2\t3 3", None],
        ["0\t1 1"],
    ]
    lines = [
        (step, line) for step, step_lines in enumerate(steps) for line in step_lines
    ]
    rows = [
        (i, "run", "lloyd", step, "part" if line else "_SUCCESS", line)
        for i, (step, line) in enumerate(lines)
    ]
    assert result(loading.vanished_centroids, centroid_lines=rows) == [
        ("run", 1, 1, 9e99, 2)
    ]


def test_set_cluster_mix(result):
    points = make_collinear_points(5, 1e15, 9, 9, 0, set_ids=[1, 1, 2, 2, None])
    model = make_centroid_rows("live", 0, 10)
    actual = result(reporting.set_cluster_mix, points=points, model_centroids=model)
    assert actual == approx_rows((1, 2, 2, 0, 0.5, 1), (2, 2, 1, 1, 1, 0))


def test_cluster_feature_contrast(result):
    # The first coordinate has mean 7 and standard deviation 5; the second is constant.
    vectors = [(i, make_vector(x), None) for i, x in enumerate([0, 6, 8, 14])]
    model = [("main", i, make_vector(x)) for i, x in enumerate([0, 12])]
    tables = {"feature_vectors": vectors, "vector_centroids": model}
    actual = result(reporting.cluster_feature_contrast, **tables)
    expected = approx_rows(
        (0, 0, 2, 3, -0.8), (0, 1, 2, 0, None), (1, 0, 2, 11, 0.8), (1, 1, 2, 0, None)
    )
    assert [row for row in actual if row[1] < 2] == expected


def test_merge_cluster_tree(result):
    # Merging x=0 with x=2 and x=2 with x=4 both cost 2; the lower ids break the tie. Cluster 3 is empty.
    points = make_collinear_points(0, 2, 4, 19, 21)
    model = make_centroid_rows("fine", 0, 2, 4, 99, 20)
    assert result(
        variants.merge_cluster_tree, points=points, model_centroids=model
    ) == approx_rows(
        (1, 0, 4, 5, 9.2, 0, 10 + 6 / 5 * 18**2),
        (2, 0, 2, 3, 2, 0, 10),
        (3, 0, 1, 2, 1, 0, 4),
    )
    assert result(variants.merge_cluster_tree, points=[]) == []


def test_imputation_uses_only_observed_values(spark, tmp_path, result):
    features = [
        make_vector(*pair)
        for pair in [(0, 2), (2, 4), (1, None), (1e100, 50), (math.nan, 52)]
    ]
    rows = [
        (i, vector, None)
        for i, vector in enumerate([*features, [None] * 16, [1.0], None])
    ]
    model = [
        ("main", 0, make_vector(0, 0)),
        ("main", 1, make_vector(-99, -99)),
        ("main", 5, make_vector(70, 40)),
    ]
    tables = {"feature_vectors": rows, "vector_centroids": model}
    actual = result(applications.impute_from_clusters, f"{tmp_path}/out", **tables)
    assert actual == [(2, 1, 0, 3), (3, 0, 5, 70), (4, 0, 5, 70)]
    written_rows = sorted(spark.read.parquet(f"{tmp_path}/out").collect())
    assert [row.features for row in written_rows[1:4]] == [
        make_vector(2, 4),
        make_vector(1, 3),
        make_vector(70, 50),
    ]
    assert result(applications.impute_from_clusters, feature_vectors=[]) == []


def test_refit_is_idempotent_and_promotes_only_improved_models(spark, tmp_path, result):
    feed = make_reading_rows((2, 2), (2, 4), (3, 5), (9, 5), (24, 4))
    tables = {
        "point_feed": feed + feed[:1],
        "model_centroids": make_centroid_rows("live", 0, 99),
    }
    versions_dir = tmp_path / "versions"
    for _ in range(2):
        assert result(upkeep.refit_and_promote, str(versions_dir), **tables) == [
            (date(2025, 2, 24), 2, 1, 2, 50, 8, True),
            (date(2025, 3, 3), 2, 1, 2, 1, 1, False),
        ]
        assert [path.name for path in versions_dir.iterdir()] == ["week=2025-02-24"]
    assert load_model(spark, f"{versions_dir}/week=2025-02-24") == {0: (3, 0)}
    assert result(upkeep.refit_and_promote, point_feed=[]) == []


def test_check_model_folders(result):
    # The model lines, including corrupt ones, are synthetic test data.
    files = [
        *[
            (0, "a", "7\t1 2"),
            (0, "b", "007\t3 4 note"),
            (0, "b", "2\t0 0"),
            (0, "_SUCCESS", None),
        ],
        *[
            (1, "b", "0\t1 2"),
            (1, "b", "1\tNaN 2"),
            (1, "a", ""),
            (1, "_SUCCESS", None),
        ],
        *[(2, "a", "0\t1 2"), (3, "a", None), (3, "_SUCCESS", None)],
    ]
    lines = [(line_id, "out", "lloyd", *line) for line_id, line in enumerate(files)]
    assert [
        row[2:] for row in result(loading.check_model_folders, centroid_lines=lines)
    ] == [
        (0, True, 3, 0, None, None, 2, True),
        (1, True, 3, 2, "b", "1\tNaN 2", 1, False),
        (2, False, 1, 0, None, None, 1, False),
        (3, True, 0, 0, None, None, 0, False),
    ]
