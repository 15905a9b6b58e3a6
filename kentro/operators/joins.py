"""Join per-key values to a large, possibly skewed table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from kentro.frames import columns_except, create_local_dataframe
from kentro.functions.geometry import literal_axes
from kentro.model import MAX_MODEL_VALUES

# Lookups in a map literal are linear, so it is only faster than a hash join for small maps.
MAX_LITERAL_KEYS = 64


def join_local_values(
    df: DataFrame,
    join_key: str,
    lookup: Mapping[int, Sequence[float]],
    value_cols: Sequence[str],
) -> DataFrame:
    """Inner-join an in-memory mapping of integer keys to tuples of doubles, adding `value_cols`."""
    if 0 < len(lookup) <= MAX_LITERAL_KEYS:
        entries = ", ".join(
            f"{key}L, array(struct({', '.join(literal_axes(row))}))"
            for key, row in lookup.items()
        )
        lookup_sql = f"try_element_at(map({entries}), bigint({join_key}))"
        return df.selectExpr("*", f"inline({lookup_sql}) AS ({', '.join(value_cols)})")
    schema = ", ".join(
        [f"{join_key} bigint", *(f"{name} double" for name in value_cols)]
    )
    lookup_df = create_local_dataframe(
        df.sparkSession, [(key, *row) for key, row in lookup.items()], schema
    )
    if len(lookup) * len(value_cols) <= MAX_MODEL_VALUES:
        lookup_df = broadcast(lookup_df)
    return df.join(lookup_df, join_key).select(*columns_except(df), *value_cols)


def join_skewed(
    df: DataFrame, other: DataFrame, join_keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join when `df` may be heavily skewed on `join_keys` and `other` may also be large.

    Adaptive query execution (AQE) broadcasts `other` if it is small at runtime, and otherwise
    splits a hot key across tasks. However, AQE will not split a join that shares its partitioning
    with an upstream or downstream `groupBy(join_keys)`. Adding a redundant join key forces
    separate shuffles for the join.
    """
    join_keys = [join_keys] if isinstance(join_keys, str) else list(join_keys)
    hash_col, existing_cols = "_route", {
        name.lower() for name in df.columns + other.columns
    }
    while hash_col in existing_cols:
        hash_col += "_"
    left, right = (
        side.withColumn(hash_col, xxhash64(*join_keys)) for side in (df, other)
    )
    return left.join(right, [*join_keys, hash_col], how).drop(hash_col)
