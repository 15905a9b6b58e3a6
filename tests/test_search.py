import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kentro.functions.search import NearestSearch, to_matrix
from tests.helpers import pairwise_distances


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    seed=st.integers(0, 2**32),
    k=st.sampled_from([1, 2, 40, 200, 900]),
    dim=st.sampled_from([1, 2, 2, 3, 16]),
    scale=st.sampled_from([1e-170, 1e-8, 1.0, 1e95]),
    offset=st.sampled_from([0.0, 1e3, 1e9]),
    whole=st.booleans(),
)
def test_optimized_search_matches_brute_force(seed, k, dim, scale, offset, whole):
    rng = np.random.default_rng(seed)
    centers = rng.normal(0, 12, (k, dim))
    points = rng.normal(0, 18, (300, dim))
    if whole:
        centers = np.floor(centers)
        points = np.floor(points)
    centers[-1] *= 1e3
    centers = centers * scale + offset
    points = points * scale + offset
    nearest_indices, distances = NearestSearch(centers)(points)
    expected = pairwise_distances(points, centers)
    assert nearest_indices.tolist() == expected.argmin(axis=1).tolist()
    assert distances.tolist() == expected.min(axis=1).tolist()


def test_invalid_points_have_non_finite_distance():
    centers = np.random.default_rng(0).normal(size=(300, 2))
    points = np.array([[np.nan, 0], [0, np.inf], [1e200, 0], [1e150, 0]])
    assert np.isfinite(NearestSearch(centers)(points)[1]).tolist() == [
        False,
        False,
        False,
        True,
    ]


def test_nulls_and_wrong_length_vectors_become_nan():
    vectors = pa.array(
        [[9.0, 9.0], [1.0, 2.0], None, [3.0], [4.0, None], [5.0, 6.0, 7.0]]
    )
    expected = [[1, 2], [np.nan] * 2, [np.nan] * 2, [4, np.nan], [np.nan] * 2]
    np.testing.assert_array_equal(to_matrix(vectors[1:], 2), expected)
