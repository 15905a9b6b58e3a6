import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kentro.frames import create_local_dataframe
from kentro.llm.arrays import GOLDEN_GAMMA
from kentro.llm.quality import (
    SparseFeatures,
    fit_ordinal,
    fit_quality,
    score_quality,
    extract_text_features,
)
from kentro.llm.texts import LOWERCASE_TABLE, TextBuffer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_extra_columns,
    words,
)

RATINGS_SCHEMA = "doc_id long, grade int"


def generate_graded_text(rng: random.Random, grade: int) -> str:
    """Generate synthetic text, injecting more noise for lower grades."""
    noise = {1: 0.9, 3: 0.35, 4: 0.0}[grade]
    return " ".join(word + "$$$" * (rng.random() < noise) for word in words(rng, 120))


def reference_features(text: str | None) -> dict[int, float]:
    """Compute word, word-shape bigram, length and lexical diversity features, in that order."""
    tokens = (text or "").encode().split()
    hashes = (
        TextBuffer.of(pa.array(tokens, pa.binary()))
        .words(LOWERCASE_TABLE)
        .hashes()
        .tolist()
    )
    counts = Counter(value >> 47 for value in hashes)
    previous_shape = 0
    n_words = max(len(tokens), 1)
    n_distinct = len(counts)
    for previous_word, word in zip([b"", *tokens], tokens):
        boundary_bytes = word[:1] + word[-1:]
        for pattern, replacement in [
            (rb"[a-z\x80-\xff]", b"a"),
            (rb"[A-Z]", b"A"),
            (rb"[0-9]", b"0"),
        ]:
            boundary_bytes = re.sub(pattern, replacement, boundary_bytes)
        word_class = 2 * min(len(word) // 4, 7) + (
            word.lower() == previous_word.lower()
        )
        shape = int.from_bytes(bytes([word_class]) + boundary_bytes)
        counts[
            2**17 + ((previous_shape * 2**24 + shape) * int(GOLDEN_GAMMA) % 2**64 >> 49)
        ] += 1
        previous_shape = shape
    indicator_offsets = int(math.log2(n_words)), 32 + 16 * n_distinct // n_words
    features = {column: math.sqrt(n / n_words) for column, n in counts.items()}
    return features | {2**17 + 2**15 + offset: 0.25 for offset in indicator_offsets}


def reference_probabilities(features: dict, weights, thresholds) -> list[float]:
    score = sum(weights[column] * value for column, value in features.items())
    tails = [1, *(1 / (1 + math.exp(threshold - score)) for threshold in thresholds), 0]
    return [tail - next_tail for tail, next_tail in zip(tails, tails[1:])]


def test_features_match_reference():
    rng = random.Random(27)
    texts = [
        *EDGE_CASE_TEXTS,
        "No no NO 42 times.",
        *(generate_graded_text(rng, grade) for grade in (1, 3, 4)),
    ]
    columns, values, sizes = extract_text_features(pa.array(texts))
    for text, indices in zip(texts, np.split(np.arange(len(columns)), sizes.cumsum())):
        assert dict(zip(columns[indices], values[indices])) == pytest.approx(
            reference_features(text)
        )


def test_fit_converges_to_reference_likelihood_optimum():
    rng, ridge = np.random.default_rng(28), 2.0
    x = rng.normal(1, 1, (60, 3))
    ratings = np.searchsorted(
        [-0.5, 0.5, 2.0], x @ [1.5, -0.7, 0] + rng.logistic(size=len(x))
    )

    def loss(params: np.ndarray) -> float:
        probabilities = (
            reference_probabilities(dict(enumerate(row)), params[:3], params[3:])
            for row in x
        )
        return ridge / 2 * params[:3] @ params[:3] - sum(
            map(math.log, map(list.pop, probabilities, ratings))
        )

    optimum = np.array([0.0, 0, 0, -1, 0, 1])
    for _ in range(500):
        optimum -= [
            0.01 * (loss(optimum + step) - loss(optimum - step)) / 2e-6
            for step in 1e-6 * np.eye(6)
        ]
    features = SparseFeatures(np.tile([0, 1, 2], len(x)), x.ravel(), np.full(len(x), 3))
    model = fit_ordinal(features, ratings, ridge)
    fitted = np.append(model.weights[:3], model.thresholds)
    assert loss(fitted) == pytest.approx(loss(optimum), rel=1e-4)
    assert fitted == pytest.approx(optimum, abs=0.02)


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(16)
    x = rng.normal(size=(20_000, 2))
    ratings = np.searchsorted(
        [-1.0, 0.5, 2.0], x @ [1.5, -0.7] + rng.logistic(size=len(x))
    )
    features = SparseFeatures(np.tile([0, 1], len(x)), x.ravel(), np.full(len(x), 2))
    model = fit_ordinal(features, ratings, 0.1)
    assert model.weights[:2] == pytest.approx([1.5, -0.7], abs=0.06)
    assert model.thresholds == pytest.approx([-1.0, 0.5, 2.0], abs=0.06)


def test_features_are_independent_of_batching():
    batched = extract_text_features(pa.array(EDGE_CASE_TEXTS * 2))
    per_text = [
        extract_text_features(pa.array([text], pa.string()))
        for text in EDGE_CASE_TEXTS * 2
    ]
    for batch_array, *parts in zip(batched, *per_text, strict=True):
        assert batch_array.tolist() == np.concatenate(parts).tolist()


def test_predicts_held_out_grades_and_scores_edge_case_rows(spark):
    rng = random.Random(17)
    grades = [1, 3, 4] * 200
    texts = [
        *(generate_graded_text(rng, grade) for grade in grades),
        *EDGE_CASE_TEXTS,
        generate_text(rng, 150_000),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "x")]
    docs = with_extra_columns(
        documents(spark, rows), "expected_grade", "size"
    ).coalesce(2)
    ratings = [*enumerate(grades[:450]), (0, 1), (None, 4), (500, None), (600, 1)]
    model = fit_quality(
        docs, create_local_dataframe(spark, ratings, RATINGS_SCHEMA), max_entries=50_000
    )
    scored = score_quality(docs, model, min_grade=3).toPandas()
    assert model.grades.tolist() == [1, 3, 4]
    assert np.abs(scored["expected_grade"][450:600] - grades[450:]).mean() < 0.1
    assert (scored["tail_probability"][450:600] > 0.5).tolist() == [
        False,
        True,
        True,
    ] * 50
    assert scored["expected_grade"].between(1, 4).all() and len(scored) == len(rows)
    assert scored["tail_probability"][600] == scored["tail_probability"][601]
    for row in scored[595:607].itertuples():
        probabilities = reference_probabilities(
            reference_features(texts[row.Index]), model.weights, model.thresholds
        )
        expected = np.dot(probabilities, model.grades), sum(probabilities[1:])
        assert (row.expected_grade, row.tail_probability) == pytest.approx(
            expected, rel=1e-5
        )


def test_handles_no_ratings_and_empty_table(spark):
    docs = documents(spark, {1: "text"})
    model = fit_quality(
        docs.limit(0), create_local_dataframe(spark, [], RATINGS_SCHEMA)
    )
    assert score_quality(docs, model, 1).collect() == [(1, "text", 0.0, 0.0)]
    assert score_quality(docs.limit(0), model, 1).collect() == []
