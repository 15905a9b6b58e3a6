"""2D lower convex hull using the monotone chain algorithm (Andrew, 1979) with exact arithmetic."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

# The extreme points in these directions form an approximate hull that prunes most other points.
_ANGLES = np.linspace(np.pi, 2 * np.pi, 18)[1:-1]

# Error bounds for a cross product of doubles: relative to its terms, and absolute for underflow.
_ROUNDING, _UNDERFLOW = 1e-14, 1e-300


def lower_convex_hull(x: np.ndarray, y: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the lower hull's vertex indices, counterclockwise from smallest to largest (x, y).

    Collinear points along an edge are excluded. Among duplicate points, the lowest id is kept.
    """
    extremes = [(x * np.cos(angle) + y * np.sin(angle)).argmax() for angle in _ANGLES]
    approx_hull = _exact_lower_hull(
        x, y, ids, np.array([x.argmin(), x.argmax(), *extremes])
    )
    edge = np.maximum(x[approx_hull].searchsorted(x) - 1, 0)
    left = approx_hull[edge]
    right = approx_hull[np.minimum(edge + 1, len(approx_hull) - 1)]
    det_left = (x[right] - x[left]) * (y - y[left])
    det_right = (y[right] - y[left]) * (x - x[left])
    is_above = (
        det_left - det_right > _ROUNDING * (abs(det_left) + abs(det_right)) + _UNDERFLOW
    )
    return _exact_lower_hull(x, y, ids, np.flatnonzero(~is_above | (x == x.max())))


def triangle_area(*coordinates: float) -> float:
    """Return the area of a triangle whose vertices are in counterclockwise order.

    The area is computed exactly and rounded once, so a distant vertex causes no precision loss.
    """
    x0, y0, x1, y1, x2, y2 = map(Fraction, coordinates)
    return float(((x1 - x0) * (y2 - y0) - (y1 - y0) * (x2 - x0)) / 2)


def _exact_lower_hull(
    x: np.ndarray, y: np.ndarray, ids: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    candidates = candidates[np.lexsort([ids[candidates], y[candidates], x[candidates]])]
    is_first_occurrence = np.r_[
        True, (np.diff(x[candidates]) != 0) | (np.diff(y[candidates]) != 0)
    ]
    candidates = candidates[is_first_occurrence]
    hull = []
    for index, x2, y2 in zip(
        candidates,
        _to_scaled_integers(x[candidates]),
        _to_scaled_integers(y[candidates]),
        strict=True,
    ):
        while len(hull) > 1:
            (_, x0, y0), (_, x1, y1) = hull[-2:]
            if (x1 - x0) * (y2 - y0) > (y1 - y0) * (x2 - x0):
                break
            hull.pop()
        hull.append((index, x2, y2))
    return np.array([index for index, _, _ in hull])


def _to_scaled_integers(values: np.ndarray) -> np.ndarray:
    """Convert doubles losslessly to Python integers, scaled by a common power of two."""
    mantissas, exponents = np.frexp(values)
    int_mantissas = np.ldexp(mantissas, 53).astype(np.int64)
    return int_mantissas.astype(object) << (exponents - exponents.min()).astype(object)
