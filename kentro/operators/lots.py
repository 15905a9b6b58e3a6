"""Sample rows that have no ids, such as lines of text, without a full shuffle.

Rows are assigned to hash buckets (`_lot`) by value, so duplicates share a bucket. The first scan
computes the total for each hash bucket, and the second counts duplicates only within the selected
ones. The result depends on row contents, not on row order or how rows are split across files.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, pmod

from kentro.frames import create_local_dataframe
from kentro.functions.draws import weighted_sampling_score, random_bits, derive_salt
from kentro.model import MAX_MODEL_VALUES, ModelTooLargeError

N_LOTS = 2**16


def sample_per_bucket(
    df: DataFrame, columns: Sequence[str], k: int, seed: int
) -> DataFrame:
    """Assign rows independently to `k` random buckets and sample one row from each.

    Returns `bucket` and `columns`. By symmetry, this is a uniform sample without replacement with
    one row per non-empty bucket, so only the non-empty buckets and row ranks need to be sampled.
    """
    hashed = _with_random_bucket(df.select(*columns), columns, seed)
    hash_buckets, sizes = _collect_bucket_totals(hashed, count("*"))
    end_offsets = sizes.cumsum()
    n_rows = int(sizes.sum())
    if min(k, n_rows) > MAX_MODEL_VALUES:
        raise ModelTooLargeError(f"more than {MAX_MODEL_VALUES} buckets")
    rng = np.random.default_rng(derive_salt(seed, "buckets"))
    if n_rows > k:
        output_buckets = np.flatnonzero(rng.multinomial(n_rows, np.full(k, 1 / k)))
    else:
        output_buckets = np.unique(rng.integers(k, size=n_rows))
    ranks = rng.choice(n_rows, len(output_buckets), replace=False)
    idx = end_offsets.searchsorted(ranks, "right")
    samples = np.column_stack(
        [output_buckets, hash_buckets[idx], ranks - (end_offsets - sizes)[idx]]
    ).tolist()
    # Safe to broadcast: there are at most MAX_MODEL_VALUES samples.
    samples = broadcast(
        create_local_dataframe(
            df.sparkSession, samples, "bucket int, _lot long, _rank long"
        )
    )
    value_counts = (
        hashed.join(samples, "_lot", "left_semi").groupBy("_lot", *columns).count()
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("_lot").orderBy(*columns))
    ranked = value_counts.withColumn("_end", cumulative_count).join(samples, "_lot")
    return ranked.filter("_end - count <= _rank AND _rank < _end").select(
        "bucket", *columns
    )


def sample_by_weight(
    df: DataFrame, columns: Sequence[str], weight: str, seed: int
) -> tuple[Row | None, float]:
    """Sample one row with probability proportional to `weight`.

    Returns the row's `columns` and the total weight, or `(None, 0.0)` if all weights are zero.
    Weights must be finite and non-negative.
    """
    hashed = _with_random_bucket(df, columns, seed)
    hash_buckets, weights = _collect_bucket_totals(hashed, F.sum(weight))
    if not (total := float(weights.sum())):
        return None, 0.0
    hash_bucket = np.random.default_rng(derive_salt(seed, "lots")).choice(
        hash_buckets, p=weights / total
    )
    candidates = (
        hashed.filter(f"_lot = {hash_bucket}")
        .groupBy(*columns)
        .agg(F.sum(weight).alias(weight))
    )
    score = weighted_sampling_score(weight, derive_salt(seed, "race"), *columns)
    return candidates.orderBy(score.desc()).select(*columns).first(), total


def _with_random_bucket(df: DataFrame, columns: Sequence[str], seed: int) -> DataFrame:
    return df.withColumn(
        "_lot", pmod(random_bits(derive_salt(seed, "lot"), *columns), N_LOTS)
    )


def _collect_bucket_totals(hashed: DataFrame, agg_expr: Column) -> list[np.ndarray]:
    table = hashed.groupBy("_lot").agg(agg_expr).toArrow().sort_by("_lot")
    return [values.to_numpy() for values in table.columns]
