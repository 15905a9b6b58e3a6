"""Sampling rows without IDs uses the correct probabilities and aggregates only the selected lots."""

import numpy as np
import pytest

from kentro.operators.lots import sample_by_weight, sample_per_bucket
from tests.helpers import get_max_output_rows


def test_only_selected_lots_are_grouped_by_value(spark):
    sampled_df = sample_per_bucket(
        spark.range(200_000).selectExpr("string(id) AS line"), ["line"], 50, 1
    )
    rows = sampled_df.collect()
    assert sorted(row.bucket for row in rows) == list(range(50))
    assert np.mean([int(row.line) for row in rows]) == pytest.approx(
        100_000, abs=25_000
    )
    assert 50 <= get_max_output_rows(sampled_df, "HashAggregate") < 500


@pytest.mark.parametrize("k", [900, 1100])
def test_non_empty_bucket_count_matches_expected_value(spark, k):
    rows = sample_per_bucket(spark.range(1000), ["id"], k, 2).collect()
    assert (
        len({row.id for row in rows}) == len({row.bucket for row in rows}) == len(rows)
    )
    assert len(rows) == pytest.approx(k * (1 - (1 - 1 / k) ** 1000), abs=35)


@pytest.mark.parametrize("n_lots", [1, 2**16])
def test_weights_of_duplicates_are_summed_and_zero_weight_is_never_sampled(
    spark, monkeypatch, n_lots
):
    monkeypatch.setattr("kentro.operators.lots.N_LOTS", n_lots)
    weighted_df = spark.range(0, 20, 1, 1).selectExpr(
        "least(id, 2) AS x", "array(0D, 2D, 1D)[x] AS w"
    )
    samples = [sample_by_weight(weighted_df, ["x"], "w", seed) for seed in range(12)]
    sampled_x = [row.x for row, _ in samples]
    assert (
        {total for _, total in samples} == {20}
        and 0 not in sampled_x
        and sampled_x.count(2) >= 8
    )
    assert sample_by_weight(weighted_df.filter("x = 0"), ["x"], "w", 0) == (None, 0)
