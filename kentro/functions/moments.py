"""Aggregates that stay exact for constant input.

Ten copies of 0.1 do not average to 0.1 in doubles. Where zero variance affects the result, as in
feature scaling or outlier detection, that rounding error must not be mistaken for real variation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import count, expr

from kentro.functions.geometry import Axes, vector_sql

# Point hashes are truncated to this many bits so that trillions of them still sum exactly.
MEMBER_HASH_BITS = 22


def membership_fingerprint_sql(axes: Axes) -> str:
    """Return SQL for an order-independent fingerprint of a group's points."""
    return f"sum(shiftright(xxhash64({', '.join(axes)}), {64 - MEMBER_HASH_BITS}))"


def mean_sql(value: str) -> str:
    """Return SQL for the mean of an expression."""
    return f"if(min({value}) = max({value}), min({value}), avg({value}))"


def variance_sql(value: str) -> str:
    """Return SQL for the population variance of an expression."""
    return f"if(min({value}) = max({value}), 0D, var_pop({value}))"


def mean_vector(axes: Axes) -> Column:
    """Return the mean of each coordinate as an array column."""
    return expr(vector_sql(map(mean_sql, axes)))


def variance_vector(axes: Axes) -> Column:
    """Return the population variance of each coordinate as an array column."""
    return expr(vector_sql(map(variance_sql, axes)))


def moments(axes: Axes) -> list[Column]:
    """Return the aggregate columns `n_points`, `center` and `variance`."""
    return [
        count("*").alias("n_points"),
        mean_vector(axes).alias("center"),
        variance_vector(axes).alias("variance"),
    ]
