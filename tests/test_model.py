from math import inf, nan

import pytest

from kentro import Model, ModelTooLargeError, vector_axes
from kentro.frames import create_local_dataframe
from kentro.model import load_models_by_name


def test_cluster_ids_are_sorted_without_renumbering():
    model = Model({17: (1, 2), 2: (3, 4), 5: (3, 4)})
    assert list(model) == [2, 5, 17]
    assert model.first(2) == {2: (3, 4), 5: (3, 4)}
    assert model.dim == 2


@pytest.mark.parametrize(
    "centroids",
    [
        [(0, (0, 0)), (0, (1, 1))],
        [(-1, (0, 0))],
        [(0, (nan, 0))],
        [(0, (inf, 0))],
        [(0, (None, 0))],
        [(0, None)],
        [(0, (0, 0)), (1, (0, 0, 0))],
    ],
)
def test_rejects_invalid_centroids(centroids):
    with pytest.raises(ValueError):
        Model(centroids)


def test_model_round_trips_through_dataframe(spark):
    model = Model({3: (0.1, -1e-300, 1e99), 9: (0, 0, 0)})
    assert Model.from_frame(model.to_frame(spark), vector_axes("center", 3)) == model


def test_loading_enforces_size_limit(spark, monkeypatch):
    rows = [("b", 0, 1.0, 1.0), ("a", 0, 0.0, 0.0), ("a", 4, 2.0, 2.0)]
    centroids_df = create_local_dataframe(
        spark, rows, "name string, cluster_id int, x double, y double"
    )
    monkeypatch.setattr("kentro.model.MAX_MODEL_VALUES", 6)
    assert load_models_by_name(centroids_df, "name") == {
        "a": {0: (0, 0), 4: (2, 2)},
        "b": {0: (1, 1)},
    }
    monkeypatch.setattr("kentro.model.MAX_MODEL_VALUES", 5)
    with pytest.raises(ModelTooLargeError):
        load_models_by_name(centroids_df, "name")
