import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kentro.frames import create_local_dataframe
from kentro.functions.chains import lower_convex_hull
from kentro.operators import outlines
from kentro.operators.outlines import convex_hulls
from kentro.plans.reporting import cluster_outlines
from tests import helpers
from tests.helpers import brute_force_nearest, read_table_model, read_table_points

SCHEMA = "set_id int, point_id bigint, x double, y double"


def cross_product(a, b, c) -> Fraction:
    (ax, ay), (bx, by), (cx, cy) = (map(Fraction, point) for point in (a, b, c))
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def gift_wrap_hull(points: set) -> list[tuple]:
    """Return the convex hull vertices using the gift wrapping algorithm in exact arithmetic."""
    vertices = [min(points)]
    while len(vertices) == 1 or vertices[-1] != vertices[0]:
        current = candidate = vertices[-1]
        for point in points:
            orientation = cross_product(current, candidate, point)
            if (
                orientation < 0
                or orientation == 0
                and min(current, point) <= candidate <= max(current, point)
            ):
                candidate = point
        vertices.append(candidate)
    return vertices[:-1]


def brute_force_hulls(rows: list[tuple]) -> list:
    expected = []
    for group in sorted({row[0] for row in rows}):
        group_points = sorted(
            (row[1:] for row in rows if row[0] == group), reverse=True
        )
        min_id_by_coords = {(x, y): point_id for point_id, x, y in group_points}
        vertices = gift_wrap_hull(set(min_id_by_coords))
        area = float(
            sum(
                cross_product(vertices[0], *edge)
                for edge in zip(vertices, vertices[1:])
            )
            / 2
        )
        totals = len(group_points), pytest.approx(area, rel=1e-12, abs=1e-15)
        expected += [
            (group, n, min_id_by_coords[vertex], *vertex, *totals)
            for n, vertex in enumerate(vertices)
        ]
    return expected


coordinates = st.integers(-3, 3).map(lambda n: n / 10) | st.floats(-1e99, 1e99)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.tuples(coordinates, coordinates), min_size=1, max_size=30))
def test_lower_hull_matches_first_half_of_full_hull(points):
    hull_indices = lower_convex_hull(*np.array(points).T, np.arange(len(points)))
    vertices = gift_wrap_hull(set(points))
    expected = vertices[: vertices.index(max(vertices)) + 1]
    assert hull_indices.tolist() == [points.index(vertex) for vertex in expected]


def test_cluster_outlines_match_gift_wrapping(spark, data_dir):
    ids, points = read_table_points(data_dir)
    labels, distances = brute_force_nearest(
        points, read_table_model(data_dir, "model_centroids", "live")
    )
    radii = {
        i: np.sort(distances[labels == i])[(95 * sum(labels == i) - 1) // 100]
        for i in set(labels)
    }
    members = zip(labels.tolist(), ids.tolist(), *points.T.tolist())
    rows = [
        row for row, distance in zip(members, distances) if distance <= radii[row[0]]
    ]
    assert sorted(
        map(tuple, cluster_outlines(spark, data_dir).collect())
    ) == brute_force_hulls(rows)


@pytest.mark.parametrize("run_points", [32, outlines.POINTS_PER_CHUNK])
def test_edge_case_shapes_and_hulls_spanning_multiple_chunks(spark, run_points):
    shapes = [
        [(0.0, 0.0), (-0.0, 0.0)] * 20,
        [(n, 2 * n) for n in range(40)],
        [(3, n) for n in range(5)],
        [(x, y) for x in range(7) for y in range(7)],
        [(n / 10, n * 3 / 10) for n in range(12)],
        [(math.cos(n), math.sin(n)) for n in range(150)],
        [*((n, n * n) for n in range(50)), (50, -1e6)],
        [(-9e99, 9e99), (0, 0), (1, 2), (5, 1)],
    ]
    grouped_points = [
        (group, *point) for group, shape in enumerate(shapes) for point in shape
    ]
    rows = [
        (group, 2**60 - n * 7919 % 1000, x, y)
        for n, (group, x, y) in enumerate(grouped_points)
    ]
    points_df = create_local_dataframe(
        spark, [*rows, (None, 1, 0, 0)], SCHEMA
    ).repartition(3)
    with helpers.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        hulls_df = convex_hulls(points_df, "set_id", run_points=run_points)
    assert sorted(map(tuple, hulls_df.collect())) == brute_force_hulls(rows)


def test_empty_input_returns_no_rows(spark, empty_tables):
    assert cluster_outlines(spark, empty_tables).collect() == []
