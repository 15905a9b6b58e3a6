"""Test weekly centroid discovery and retirement against brute-force and hand-computed results."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from kentro import Model, load_model
from kentro.operators.discovery import CoverageRule
from kentro.plans.upkeep import discover_and_retire_clusters
from tests.awkward_tables import write_tables
from tests.helpers import (
    make_blobs,
    brute_force_nearest,
    is_valid_location,
    make_points_df,
    read_table_model,
    read_table_rows,
    spy_on,
)
from tests.test_by_hand import make_centroid_rows, make_reading_rows


def brute_force_revision(
    points: np.ndarray, previous_model: Model, next_id: int, rule: CoverageRule
) -> list[tuple]:
    """Compute the expected model changes, reassigning all readings after each new centroid."""
    model = dict(previous_model)
    while True:
        labels, distances = brute_force_nearest(points, Model(model or {0: (1e9, 1e9)}))
        uncovered = points[distances > rule.reach]
        cells, cell_indices = np.unique(
            np.floor(uncovered / rule.cell_side), axis=0, return_inverse=True
        )
        counts = np.bincount(cell_indices, minlength=len(cells) + 1)
        if counts.max() < max(rule.min_readings, rule.min_share * len(points)):
            break
        model[next_id], next_id = (
            uncovered[cell_indices == counts.argmax()].mean(axis=0),
            next_id + 1,
        )
    changes = []
    for i, center in model.items():
        members = points[(labels == i) & (distances <= rule.reach)]
        status = (
            "retired" if not len(members) else "kept" if i in previous_model else "new"
        )
        changes.append(
            (i, status, len(members), *(members.mean(0) if len(members) else center))
        )
    return changes


def test_weekly_job_matches_brute_force(spark, data_dir):
    points_by_week, expected = defaultdict(list), []
    for row in {
        row["reading_id"]: row for row in read_table_rows(data_dir, "point_feed")
    }.values():
        day = row["received_at"].date()
        if is_valid_location((row["x"], row["y"]), 2):
            points_by_week[day - timedelta(day.weekday())].append((row["x"], row["y"]))
    model = read_table_model(data_dir, "model_centroids", "live")
    for week in sorted(points_by_week):
        next_id = max([*model, *(row[1] for row in expected)]) + 1
        changes = brute_force_revision(
            np.array(points_by_week[week]), model, next_id, CoverageRule(20, 10)
        )
        model = Model(
            (i, center) for i, _, n_readings, *center in changes if n_readings
        )
        expected += [(week, *change) for change in changes]
    actual = sorted(map(tuple, discover_and_retire_clusters(spark, data_dir).collect()))
    assert actual == [pytest.approx(row) for row in expected]


@pytest.mark.parametrize(
    "rule", [CoverageRule(20, 10), CoverageRule(7, 4, 4), CoverageRule(14, 19)]
)
def test_new_centroids_partially_covering_other_cells(spark, rule):
    points = make_blobs([(0, 0), (45, 10), (70, -30), (-300, 5)], 150, spread=9).round()
    model = Model({2: (1, 1), 5: (900, 0)})
    expected = brute_force_revision(points, model, 9, rule)
    assert len(expected) > 5
    assert rule.revise(make_points_df(spark, points), model, 9) == [
        pytest.approx(row) for row in expected
    ]


def test_well_separated_clusters_are_discovered_in_one_scan(spark, monkeypatch):
    scans = spy_on(monkeypatch, CoverageRule, "_crowded")
    points = make_points_df(spark, make_blobs([(100 * i, 0) for i in range(20)], 40))
    assert len(CoverageRule(20, 10).discover(points, Model())) == 20 and len(scans) == 1


def test_discovers_clusters_at_extreme_coordinates(spark):
    points = make_points_df(spark, [(9e99, 0.1), (-3e17, 1e50)] * 7)
    changes = CoverageRule(reach=20, cell_side=10).revise(points, Model(), 0)
    assert changes == [(0, "new", 7, -3e17, 1e50), (1, "new", 7, 9e99, 0.1)]
    with pytest.raises(ValueError, match="diagonal"):
        CoverageRule(reach=7, cell_side=10)


def test_ids_are_never_reused_and_publishing_is_idempotent(spark, tmp_path):
    def run_job(*days_and_xs):
        feed = make_reading_rows(*days_and_xs)
        live_centroids = make_centroid_rows("live", 0, 500)
        data_dir = write_tables(
            tmp_path, point_feed=feed, model_centroids=live_centroids
        )
        changes_df = discover_and_retire_clusters(spark, data_dir, str(versions_dir))
        return [(row.week_start.day, *row[1:5]) for row in sorted(changes_df.collect())]

    # x=20 is exactly on the inclusive coverage radius. In the second week no reading is
    # covered, and two readings are too few to form a new cluster.
    versions_dir = tmp_path / "versions"
    initial_readings = [(3, 20), (9, 0), (9, 21), (10, 90), (16, 91)]
    initial_changes = [
        (3, 0, "kept", 2, 10),
        (3, 1, "retired", 0, 500),
        (10, 0, "retired", 0, 10),
    ]
    assert run_job(*initial_readings) == initial_changes
    mtimes = {path: path.stat().st_mtime_ns for path in versions_dir.glob("*/*")}
    (versions_dir / "week=2025-03-24").mkdir()
    for _ in range(2):
        assert run_job(*initial_readings, (4, 5), (24, -1), (24, -2), (30, -9)) == [
            *initial_changes,
            (24, 2, "new", 3, -4),
        ]
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items())
    published_models = [
        load_model(spark, f"{versions_dir}/week={date(2025, 3, day)}")
        for day in (3, 10, 24)
    ]
    assert published_models == [{0: (10, 0)}, {}, {2: (-4, 0)}]


def test_empty_input_returns_no_rows(spark, empty_tables):
    assert discover_and_retire_clusters(spark, empty_tables).collect() == []
