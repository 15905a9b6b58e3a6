"""Dimensionality reduction with principal component analysis (PCA)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from kentro.functions.geometry import XY, Axes, double_sql
from kentro.model import MAX_MODEL_VALUES, Center, ModelTooLargeError
from kentro.operators.blocks import pack_blocks
from kentro.operators.scaling import Standardizer

# Tolerance for zeroing rounding noise in coordinates and treating variances or loadings as equal.
EPSILON = 1e-9


@dataclass(frozen=True)
class Projection:
    """The top principal components of standardized points and their explained variance ratio.

    Each entry in `directions` is a unit vector whose largest-magnitude element is positive.
    """

    scaler: Standardizer
    directions: tuple[Center, ...]
    explained: float

    @classmethod
    def fit(cls, points: DataFrame, axes: Axes, n_directions: int = 2) -> Projection:
        """Fit PCA in two scans: one for the scaler and one for the correlations.

        Coordinates must be in range. Each task returns a dim x dim matrix, which is subject to
        the model size limit.
        """
        dim = len(axes)
        if not 1 <= n_directions <= dim:
            raise ValueError(
                f"n_directions must be from 1 to {dim}, got {n_directions}"
            )
        if dim * dim > MAX_MODEL_VALUES:
            raise ModelTooLargeError(f"{dim} coordinates have too many correlations")
        scaler = Standardizer.fit(points, axes)
        blocks = pack_blocks(*scaler.transform(points, axes))
        scatter = blocks.sum((dim, dim), lambda block: block.T @ block)
        eigenvalues, eigenvectors = np.linalg.eigh(scatter / (scatter.trace() or 1))
        eigenvalues = eigenvalues[::-1]
        eigenvectors = eigenvectors[:, ::-1]
        directions = tuple(
            islice(_canonicalize_eigenvectors(eigenvalues, eigenvectors), n_directions)
        )
        return cls(
            scaler, directions, min(float(eigenvalues[:n_directions].sum()), 1.0)
        )

    def transform(
        self, points: DataFrame, axes: Axes, output_columns: Sequence[str] = XY
    ) -> DataFrame:
        """Add a projected coordinate column per component. Also supports streaming DataFrames."""
        scaled, scaled_axes = self.scaler.transform(points, axes)
        projections = {
            name: expr(
                " + ".join(
                    map("{} * {}".format, scaled_axes, map(double_sql, direction))
                )
            )
            for name, direction in zip(output_columns, self.directions, strict=True)
        }
        denoised = {
            name: when(F.abs(name) < EPSILON, 0.0).otherwise(col(name))
            for name in output_columns
        }
        return (
            scaled.withColumns(projections)
            .withColumns(denoised)
            .drop(scaled_axes.column)
        )


def _canonicalize_eigenvectors(
    eigenvalues: np.ndarray, eigenvectors: np.ndarray
) -> Iterator[Center]:
    """Yield eigenvectors by descending eigenvalue, with deterministic signs and tie-breaking.

    Directions of equal variance are ordered by alignment with a coordinate axis, then by axis
    index. This is needed because rounding in floating-point sums depends on task completion order.
    """
    split_indices = (
        np.flatnonzero(eigenvalues[:-1] - eigenvalues[1:] > EPSILON * eigenvalues[:-1])
        + 1
    )
    for eigenspace in np.split(eigenvectors, split_indices, axis=1):
        projector = eigenspace @ eigenspace.T
        for _ in range(eigenspace.shape[1]):
            alignment = projector.diagonal()
            direction = projector[np.argmax(alignment > alignment.max() - EPSILON)]
            direction = direction / np.linalg.norm(direction)
            projector = projector - np.outer(direction, direction)
            yield tuple(direction.tolist())
