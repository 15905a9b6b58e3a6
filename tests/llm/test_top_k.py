import math
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException

from kentro.frames import create_local_dataframe
from kentro.llm.bit_slices import BitSlicedBlock
from kentro.llm.top_k import build_index, quantise, search
from tests.helpers import get_max_output_rows, get_executed_plan
from tests.llm.corpora import with_extra_columns

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(vectors: dict, query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in sorted(query_ids):
        candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in candidate_ids
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return rows


@pytest.mark.parametrize("n_rows", [1, 5, 64, 130])
@pytest.mark.parametrize(
    "low, high", [(0, 1), (-1, 2), (-40, 40), (100, 103), (-(2**30), 2**30)]
)
def test_block_returns_exact_scores_and_breaks_ties_by_id(n_rows, low, high):
    rng = np.random.default_rng(n_rows)
    ids = rng.permutation(n_rows) - 3
    vectors = rng.integers(low, high, (n_rows, 7))
    actual = BitSlicedBlock.of(ids, vectors).top(ids, vectors, 6)
    expected = brute_force_top_k(
        dict(zip(ids.tolist(), vectors.tolist())), ids.tolist(), 6
    )
    assert sorted(actual.T.tolist()) == sorted(
        [query_id, *rest] for query_id, _, *rest in expected
    )


@pytest.mark.parametrize("bits", [31, 62, 200])
def test_block_supports_arbitrary_precision_scores(bits):
    rng = random.Random(bits)
    vectors_by_id = {
        n: [rng.randrange(-(2**bits), 2**bits) for _ in range(3)] for n in range(20)
    }
    ids = np.arange(20)
    vectors = np.array([*vectors_by_id.values()], object)
    actual = BitSlicedBlock.of(ids, vectors).top(ids, vectors, 4).T.tolist()
    assert sorted(actual) == sorted(
        [query_id, *rest]
        for query_id, _, *rest in brute_force_top_k(vectors_by_id, vectors_by_id, 4)
    )


@pytest.mark.parametrize("batch_queries", [80, 1000])
def test_search_across_blocks_handles_edge_case_rows(spark, batch_queries):
    embeddings = np.random.default_rng(13).normal(0, 0.03, (300, 5)).tolist()
    valid_vectors = dict(
        enumerate(
            [*embeddings, embeddings[0], embeddings[0], [], [0.5], [0.1] * 900, [-1e15]]
        )
    )
    invalid_vectors = [None, [None], [math.nan], [math.inf], [-math.inf]]
    rows = [
        *valid_vectors.items(),
        (0, valid_vectors[0]),
        (1, [-9.0]),
        (None, [1.0]),
        *enumerate(invalid_vectors, start=900),
    ]
    vectors_df = quantise(
        with_extra_columns(
            create_local_dataframe(spark, rows, SCHEMA), "vector", "score", "block"
        )
    )
    result_df = search(
        build_index(vectors_df, 100),
        vectors_df.filter("vec_id % 2 = 0"),
        20,
        batch_queries,
    )
    quantised_vectors = {
        vec_id: [math.floor(64 * x) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    assert sorted(result_df.collect()) == brute_force_top_k(
        quantised_vectors, range(0, len(valid_vectors), 2), 20
    )


def test_search_raises_on_overflow_only_for_returned_scores(spark):
    embeddings = [
        [1, 0, 0],
        [0.5, 0, 0],
        [5e7, 0, 0],
        [-3e38, 0, 0],
        [0.25, 1e300, 1e300],
        [1, 9, -9],
    ]
    vectors_df = quantise(create_local_dataframe(spark, enumerate(embeddings), SCHEMA))
    index_df = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id IN (0, 4)")
    assert sorted(search(index_df, queries_df, 2).collect()) == [
        *((0, 1, 2, 204_800_000_000), (0, 2, 5, 4096)),
        *((4, 1, 2, 51_200_000_000), (4, 2, 0, 1024)),
    ]
    with pytest.raises(PySparkException, match="and 3 exceeds 64 bits"):
        search(index_df, queries_df, 5).collect()


def test_high_dimensional_vector_does_not_widen_other_blocks(spark):
    embeddings = [*([n / 64, 1] for n in range(1000)), [1] * 100_000]
    index_df = build_index(
        quantise(create_local_dataframe(spark, enumerate(embeddings), SCHEMA))
    )
    shapes = [(len(row.ids) // 8, len(row.lows) // 8) for row in index_df.collect()]
    assert sorted(shapes) == [(1, 100_000), (1000, 2)]


def test_index_is_replicated_per_query_batch_only_for_large_query_sets(spark):
    vectors_df = spark.range(100_000).selectExpr(
        "id AS vec_id", "array(double(id % 7)) AS vector"
    )
    index_df = build_index(vectors_df.limit(50))
    result_df = search(index_df, vectors_df, 1)
    assert len(result_df.collect()) == 100_000
    assert get_max_output_rows(result_df, "slices") == 4 * index_df.count() == 4
    assert (
        get_executed_plan(search(index_df, vectors_df.limit(30_000), 1)).count(
            "Exchange"
        )
        == 1
    )


def test_empty_table(spark):
    vectors_df = quantise(create_local_dataframe(spark, [], SCHEMA))
    assert search(build_index(vectors_df), vectors_df, 3).collect() == []
