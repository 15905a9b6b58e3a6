"""Coordinate and distance expressions.

Operators read a point's coordinates through `axes`, one SQL expression per coordinate:
`("x", "y")` for plain columns, or `vector_axes("features", 16)` for an array column.

Functions ending in `_sql` return SQL text. Expressions that grow with the model are assembled as
text and parsed once, because every `Column` operation is a call into the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    col,
    expr,
)

from kentro.frames import quote_identifier

Axes = Sequence[str]

XY: Axes = ("x", "y")

# Below this magnitude, sums of squared distances cannot overflow a double.
MAX_MAGNITUDE = 1e100


class Metric(Enum):
    """The distance metric between a point and a centroid. Smaller always means nearer."""

    EUCLIDEAN = "euclidean"
    CITY_BLOCK = "city_block"
    NEGATIVE_DOT = "negative_dot"


class _ArrayAxes(tuple):
    """Axes that track their source array column, so plans need not rebuild it element-wise."""

    column: str


def vector_axes(column: str, dim: int) -> Axes:
    """Return the axes for points stored in the first `dim` elements of an array column."""
    axes = _ArrayAxes(f"get({column}, {i})" for i in range(dim))
    axes.column = column
    return axes


def double_sql(value: float) -> str:
    """Return a SQL double literal that parses back to exactly `value`."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{float(value)}')"


def vector_sql(elements: Iterable[str]) -> str:
    """Return SQL that combines the given expressions into an array."""
    if isinstance(elements, _ArrayAxes):
        return f"slice({elements.column}, 1, {len(elements)})"
    return f"array({', '.join(elements)})"


def doubles_sql(axes: Axes) -> str:
    """Return SQL that casts a point's coordinates to an array of doubles."""
    return f"CAST({vector_sql(axes)} AS array<double>)"


def literal_axes(center: Iterable[float]) -> Axes:
    """Return the coordinates of a fixed point as SQL literals."""
    return tuple(map(double_sql, center))


def squared_distance_sql(a: Axes, b: Axes) -> str:
    """Return SQL for the squared Euclidean distance, summed in axis order.

    (p - q) * (q - p) is exactly the negated square and has no common subexpression. Spark hoists
    common subexpressions in an order that differs from plan to plan, which would make it compile
    new code for every iteration of a fit.
    """
    terms = (f"(({p}) - ({q})) * (({q}) - ({p}))" for p, q in zip(a, b, strict=True))
    return f"abs({' + '.join(terms)})"


def distance_sql(a: Axes, b: Axes, metric: Metric = Metric.EUCLIDEAN) -> str:
    """Return the SQL equivalent of `distance`."""
    if metric is Metric.EUCLIDEAN:
        return f"sqrt({squared_distance_sql(a, b)})"
    if metric is Metric.CITY_BLOCK:
        return (
            "("
            + " + ".join(f"abs(({p}) - ({q}))" for p, q in zip(a, b, strict=True))
            + ")"
        )
    return "-(" + " + ".join(f"({p}) * ({q})" for p, q in zip(a, b, strict=True)) + ")"


def distance(a: Axes, b: Axes, metric: Metric = Metric.EUCLIDEAN) -> Column:
    """Return the distance between two points in the same row."""
    return expr(distance_sql(a, b, metric))


def in_range(axes: Axes = XY) -> Column:
    """Check that every coordinate is non-null, not NaN and below `MAX_MAGNITUDE` in magnitude.

    The predicates can be pushed down to a Parquet scan.
    """
    limit = double_sql(MAX_MAGNITUDE)
    return expr(
        " AND ".join(f"{axis} > -{limit} AND {axis} < {limit}" for axis in axes)
    )


def vector_in_range(column: str, dim: int) -> Column:
    """Check that an array has exactly `dim` elements and none is null, NaN or out of range."""
    # array_contains returns null, not false, for an array that contains a null.
    is_complete = (array_size(column) == dim) & ~array_contains(column, math.nan)
    return (
        is_complete
        & (array_min(column) > -MAX_MAGNITUDE)
        & (array_max(column) < MAX_MAGNITUDE)
    )


def is_valid_weight(column: str) -> Column:
    """Check that a weight is positive and below `MAX_MAGNITUDE`, which excludes null and NaN."""
    return (col(column) > 0) & (col(column) < MAX_MAGNITUDE)


def unpack_center(
    frame: DataFrame, names: Sequence[str] = XY, column: str = "center"
) -> DataFrame:
    """Replace an array column with one column per coordinate, preserving column order."""
    columns = [quote_identifier(name) for name in frame.columns]
    index = frame.columns.index(column)
    columns[index : index + 1] = [
        f"{column}[{i}] AS {quote_identifier(name)}" for i, name in enumerate(names)
    ]
    return frame.selectExpr(*columns)
