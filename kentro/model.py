"""The clustering model: centroids keyed by cluster id, small enough to send to every task."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from kentro.frames import create_local_dataframe
from kentro.functions.geometry import XY, Axes, vector_sql

Center = tuple[float, ...]

# Maximum number of coordinates collected or sent to tasks as a model: 8 MB of doubles.
MAX_MODEL_VALUES = 1_000_000


class ModelTooLargeError(ValueError):
    """Raised when centroids exceed `MAX_MODEL_VALUES`; use `operators.large_models` instead."""


class Model(Mapping[int, Center]):
    """An immutable mapping from cluster id to center, in ascending id order.

    Ids may have gaps and centers may coincide. Ids are never renumbered.
    """

    def __init__(
        self,
        centroids: (
            Mapping[int, Sequence[float]] | Iterable[tuple[int, Sequence[float]]]
        ) = (),
    ):
        pairs = list(centroids.items() if isinstance(centroids, Mapping) else centroids)
        for cluster_id, center in pairs:
            if cluster_id is None or cluster_id < 0:
                raise ValueError(f"cluster ids must be 0 or more, got {cluster_id}")
            if not is_finite(center):
                raise ValueError(f"centroid {cluster_id} is not finite: {center}")
        self._centroids = dict(
            sorted((int(i), tuple(map(float, center))) for i, center in pairs)
        )
        if len(self._centroids) != len(pairs):
            raise ValueError("a cluster id is repeated")
        if len({len(center) for center in self._centroids.values()}) > 1:
            raise ValueError("centroids differ in their number of coordinates")

    def __getitem__(self, cluster_id: int) -> Center:
        return self._centroids[cluster_id]

    def __iter__(self) -> Iterator[int]:
        return iter(self._centroids)

    def __len__(self) -> int:
        return len(self._centroids)

    def __repr__(self) -> str:
        return f"Model({self._centroids})"

    @property
    def dim(self) -> int:
        """The number of coordinates per centroid, or 0 for an empty model."""
        return len(next(iter(self._centroids.values()), ()))

    @property
    def centers(self) -> np.ndarray:
        """The coordinate matrix, with one row per centroid in id order."""
        return np.array(list(self._centroids.values())).reshape(len(self), self.dim)

    def first(self, k: int) -> Model:
        """Return a model of the `k` centroids with the lowest ids."""
        return Model(list(self.items())[:k])

    @classmethod
    def from_frame(cls, centroids: DataFrame, axes: Axes = XY) -> Model:
        """Load a model from a DataFrame's `cluster_id` and `axes`, enforcing the size limit."""
        vectors = centroids.selectExpr("cluster_id", vector_sql(axes))
        return cls(collect_centroids(vectors, len(axes)))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with columns `cluster_id` and `center`."""
        return create_local_dataframe(
            spark, self.items(), "cluster_id int, center array<double>"
        )


def is_finite(coordinates: Sequence[float | None] | None) -> bool:
    """Return whether a collected vector is non-null and contains no null, NaN or infinity."""
    return coordinates is not None and all(
        v is not None and math.isfinite(v) for v in coordinates
    )


def collect_centroids(centroids: DataFrame, dim: int) -> list[Row]:
    """Collect rows of `dim` coordinates each, raising if the total exceeds `MAX_MODEL_VALUES`."""
    max_rows = MAX_MODEL_VALUES // dim
    rows = centroids.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ModelTooLargeError(f"more than {max_rows} centroids of {dim} coordinates")
    return rows


def load_models_by_name(
    centroids: DataFrame, name_col: str, axes: Axes = XY
) -> dict[str, Model]:
    """Load one model per distinct value of `name_col`, sorted by name."""
    vectors = centroids.selectExpr(name_col, "cluster_id", vector_sql(axes))
    grouped = defaultdict(list)
    for model_name, cluster_id, center in collect_centroids(vectors, len(axes)):
        grouped[model_name].append((cluster_id, center))
    return {model_name: Model(grouped[model_name]) for model_name in sorted(grouped)}
