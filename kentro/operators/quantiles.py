"""Exact quantiles for groups of any size, without sorting a group or moving it to a single task.

Each scan builds an equal-width histogram per group over a search range, plus underflow and
overflow buckets. The bucket containing the target rank becomes the next range. A good initial
range needs only one scan, and a poor one just adds scans. Values must be finite.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from kentro.operators.joins import join_local_values

Range = tuple[float, float]

# Initial range for a group with no prior estimate.
UNKNOWN: Range = (math.inf, math.inf)

# Bucket budget per scan, shared across groups, and the minimum and maximum per group.
_MAX_BUCKETS = 32_768
_FEWEST_BUCKETS, _MOST_BUCKETS = 4, 4096


class PercentilePosition(NamedTuple):
    """The bucket containing a percentile, and its `value` if known to be the bucket's min or max."""

    bucket: int
    low: float
    high: float
    value: float | None


def exact_percentile(
    df: DataFrame,
    group_column: str,
    value_column: str,
    percent: int,
    initial_ranges: Mapping[int, Range],
) -> dict[int, tuple[float, int]]:
    """Return the exact nearest-rank percentile and row count of each group.

    The percentile is the smallest value with at least `percent` % of the group at or below it.
    `initial_ranges` maps each integer group key to report to a range likely to contain the result.
    """
    results, ranges = {}, initial_ranges
    while ranges:
        buckets = histogram(df, group_column, value_column, ranges)
        ranges = {}
        for key, group_buckets in buckets.groupby("key"):
            position = locate_percentile(
                group_buckets.set_index("bucket").sort_index(), percent
            )
            if position.value is not None:
                results[key] = (position.value, int(group_buckets["n"].sum()))
            else:
                ranges[key] = (position.low, position.high)
    return results


def histogram(
    df: DataFrame,
    group_column: str,
    value_column: str,
    ranges: Mapping[int, Range],
    *extra_aggs: Column,
) -> pd.DataFrame:
    """Return `key, bucket, n, low, high` and `extra_aggs` for each non-empty bucket."""
    n_buckets = min(max(_MAX_BUCKETS // len(ranges), _FEWEST_BUCKETS), _MOST_BUCKETS)
    bucket_sql = f"""int(CASE WHEN {value_column} < _low THEN -1 WHEN {value_column} > _high THEN _count + 1
        WHEN _low = _high THEN 0 ELSE ({value_column} - _low) / (_high - _low) * _count END)"""
    bucket_specs = {key: (*bounds, n_buckets) for key, bounds in ranges.items()}
    return (
        join_local_values(df, group_column, bucket_specs, ["_low", "_high", "_count"])
        .groupBy(expr(f"{group_column} AS key"), expr(f"{bucket_sql} AS bucket"))
        .agg(
            count("*").alias("n"),
            F.min(value_column).alias("low"),
            F.max(value_column).alias("high"),
            *extra_aggs,
        )
        .toArrow()
        .to_pandas()
    )


def locate_percentile(buckets: pd.DataFrame, percent: int) -> PercentilePosition:
    """Locate a percentile in a histogram of `n, low, high`, sorted by ascending bucket index."""
    cumulative_counts = buckets["n"].to_numpy().cumsum()
    rank = max(-(-int(cumulative_counts[-1]) * percent // 100), 1)
    idx = cumulative_counts.searchsorted(rank)
    low = float(buckets["low"].iat[idx])
    high = float(buckets["high"].iat[idx])
    bounds_by_rank = {
        cumulative_counts[idx] - buckets["n"].iat[idx] + 1: low,
        cumulative_counts[idx]: high,
    }
    return PercentilePosition(
        buckets.index[idx], low, high, low if low == high else bounds_by_rank.get(rank)
    )
