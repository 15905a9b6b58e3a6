"""Random sampling from DataFrames. `key` must name a column that uniquely identifies each row."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from kentro.frames import columns_except, create_local_dataframe
from kentro.functions.draws import (
    DEFAULT_SEED,
    weighted_sampling_score,
    random_bits,
    derive_salt,
)
from kentro.functions.geometry import is_valid_weight

# Number of hash buckets for weighted sampling. One total per bucket is collected to the driver.
_LOTS = 4096
# Maximum number of draws for which the draw table is broadcast.
_MAX_BROADCAST_DRAWS = 1_000_000
# Maximum number of copies that a single row explodes into within a task.
COPIES_PER_ROW = 100_000


def validate_k(k: int) -> None:
    """Raise ValueError unless `k` is positive and fits in a 32-bit integer, as cluster ids must."""
    if not 1 <= k < 2**31:
        raise ValueError(f"k must be from 1 to {2**31 - 1}, got {k}")


def random_partition(
    df: DataFrame, k: int, seed: int = DEFAULT_SEED, key: str = "point_id"
) -> DataFrame:
    """Add `bucket`, drawn uniformly from 0 to `k` - 1 and independently for each row."""
    validate_k(k)
    return df.withColumn(
        "bucket", pmod(random_bits(derive_salt(seed, "bucket"), key), k).cast("int")
    )


def sample_per_group(
    df: DataFrame, *group_columns: str, seed: int = DEFAULT_SEED, key: str = "point_id"
) -> DataFrame:
    """Sample one row uniformly from each group, and add the group's size as `n_points`.

    Partial aggregation keeps only the row with the lowest random value per group, so even a
    heavily skewed group shuffles just one row per task.
    """
    scored = df.withColumn(
        "_ticket", random_bits(derive_salt(seed, "pick"), *group_columns, key)
    )
    sample_aggs = [
        expr(f"min_by({name}, _ticket) AS {name}")
        for name in columns_except(df, *group_columns)
    ]
    return scored.groupBy(*group_columns).agg(
        count("*").alias("n_points"), *sample_aggs
    )


def weighted_sample(
    df: DataFrame,
    weight_column: str,
    draws: int = 1,
    seed: int = DEFAULT_SEED,
    key: str = "point_id",
) -> DataFrame:
    """Sample rows independently with replacement, with probability proportional to their weight.

    Returns a 1-based `draw_no`, the sampled row and `total_weight`. Rows with invalid weights are
    excluded. Each draw selects a hash bucket by its total weight and then a row within that bucket,
    so any number of draws takes two scans and no cumulative sum.
    """
    eligible = df.filter(is_valid_weight(weight_column)).withColumn(
        "_lot", pmod(random_bits(derive_salt(seed, "lot"), key), _LOTS)
    )
    bucket_weights = dict(
        sorted(eligible.groupBy("_lot").agg(F.sum(weight_column)).collect())
    )
    total_weight = float(sum(bucket_weights.values()))
    draw_rows = []
    if bucket_weights:
        probabilities = np.array(list(bucket_weights.values()), float) / total_weight
        buckets = np.random.default_rng(derive_salt(seed, "lots")).choice(
            list(bucket_weights), draws, p=probabilities
        )
        draw_rows = enumerate(buckets.tolist(), start=1)
    draws_df = create_local_dataframe(
        df.sparkSession, draw_rows, "draw_no int, _lot bigint"
    )
    if draws <= _MAX_BROADCAST_DRAWS:
        draws_df = broadcast(draws_df)
    score = weighted_sampling_score(
        weight_column, derive_salt(seed, "race"), "draw_no", key
    )
    return (
        eligible.join(draws_df, "_lot")
        .groupBy("draw_no")
        .agg(max_by(struct(*columns_except(df)), score).alias("drawn"))
        .select("draw_no", "drawn.*", lit(total_weight).alias("total_weight"))
    )


def count_duplicates(df: DataFrame, *columns: str, **aggregates: Column) -> DataFrame:
    """Deduplicate rows that have no id by `columns`, adding a `copies` count and a `point_id`.

    The id is a hash of the values, so sampling depends only on the data and not on row order or
    file layout. It is used only for sampling, never as a join key.
    """
    aliased_aggs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    deduplicated = df.groupBy(*columns).agg(count("*").alias("copies"), *aliased_aggs)
    return deduplicated.withColumn("point_id", xxhash64(*columns))


def expand_duplicates(deduplicated: DataFrame) -> DataFrame:
    """Reverse `count_duplicates`, giving each copy its own `point_id`.

    Rows with very high counts are first split into chunks and repartitioned to avoid skew.
    """
    chunk_size = COPIES_PER_ROW
    single_chunk = deduplicated.filter(f"copies <= {chunk_size}").selectExpr(
        "*", "0L AS _first"
    )
    multi_chunk = (
        deduplicated.filter(f"copies > {chunk_size}")
        .selectExpr("*", f"explode(sequence(0L, copies - 1, {chunk_size}L)) AS _first")
        .repartition(
            deduplicated.sparkSession.sparkContext.defaultParallelism,
            "point_id",
            "_first",
        )
    )
    copy_indices_sql = f"sequence(_first, least(_first + {chunk_size}, copies) - 1)"
    return (
        single_chunk.unionByName(multi_chunk)
        .selectExpr("*", f"explode({copy_indices_sql}) AS _copy")
        .withColumn("point_id", xxhash64("point_id", "_copy"))
        .drop("copies", "_first", "_copy")
    )
