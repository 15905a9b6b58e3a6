"""Grade document quality with ordinal cumulative-link regression on hashed text features.

All grades share one weight vector w and are separated by ordered thresholds:
P(grade >= the k-th grade) = sigmoid(w . x - threshold k) (McCullagh, 1980).

The features x are a text's hashed words and hashed word-shape bigrams, each valued at the square
root of its relative frequency, plus one-hot bins for text length and lexical diversity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from kentro.llm.arrays import (
    GOLDEN_GAMMA,
    bounds_of,
    find_equal_runs,
    slices,
    to_struct,
)
from kentro.llm.corpus import add_columns, column, sample_labelled_documents
from kentro.llm.optimize import dot, minimize, sigmoid
from kentro.llm.texts import LOWERCASE_TABLE, TextBuffer, WordSpans, to_binary
from kentro.sources.scratch import ScratchFolder

_WORD_BITS, _SHAPE_BITS, _N_MARKS = 17, 15, 32
_SHAPE_FEATURE_OFFSET = 2**_WORD_BITS
_MARK_FEATURE_OFFSET = _SHAPE_FEATURE_OFFSET + 2**_SHAPE_BITS
N_FEATURES = _MARK_FEATURE_OFFSET + 2 * _N_MARKS
_BLOCK_ENTRIES = 2**15
# Estimated loss curvature of a well-fitted example. Affects only convergence speed.
_TYPICAL_CURVATURE = 0.01

# Word shapes map lowercase letters, uppercase letters and digits to one character class each.
_BYTE_TO_SHAPE = np.arange(256, dtype=np.uint64)
_BYTE_TO_SHAPE[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = ord("a")
_BYTE_TO_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_TO_SHAPE[ord("0") : ord("9") + 1] = ord("0")


class SparseFeatures(NamedTuple):
    """A row-major sparse matrix with `sizes[i]` entries in row `i`. Rows must be non-empty."""

    columns: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            weights[self.columns] * self.values, bounds_of(self.sizes)[:-1]
        )

    def add_rows(self, factors: np.ndarray, out: np.ndarray) -> None:
        """Scale each row by its factor and add it to `out` in place."""
        np.add.at(out, self.columns, np.repeat(factors, self.sizes) * self.values)

    def blocks(self) -> Iterator[tuple[slice, SparseFeatures]]:
        """Yield row blocks small enough for their temporary arrays to fit in the CPU cache."""
        bounds = bounds_of(self.sizes)
        for rows in slices(self.sizes, _BLOCK_ENTRIES):
            entries = slice(bounds[rows.start], bounds[rows.stop])
            yield rows, SparseFeatures(
                self.columns[entries].astype(int),
                self.values[entries],
                self.sizes[rows],
            )


@dataclass(frozen=True)
class OrdinalModel:
    """Ascending `grades`, the `thresholds` between adjacent grades, and `N_FEATURES` weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, features: SparseFeatures) -> np.ndarray:
        """Return the tail probability P(grade >= g) for every row and grade g."""
        return sigmoid(
            features.times(self.weights)[:, None] - np.append(-np.inf, self.thresholds)
        )


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    grade: str = "grade",
    *,
    key: str = "doc_id",
    text: str = "text",
    max_examples: int = 20_000,
    max_entries: int = 2**22,
    ridge: float = 0.1,
) -> OrdinalModel:
    """Fit the model to integer ratings, using a bounded sample of the rated documents.

    Sampling is hash-based and limited to `max_examples` whole texts and `max_entries` non-zero
    features in total. Null ids and grades are skipped, and ids are deduplicated, keeping the
    highest grade. If there are no ratings, the model has the single grade 0.
    """
    sample_df = sample_labelled_documents(docs, ratings, grade, key, text, max_examples)
    features_df = add_columns(
        sample_df,
        _extract_packed_features,
        "columns binary, values binary, size long",
        col("text"),
    )
    with ScratchFolder(docs.sparkSession) as scratch:
        stored_df = scratch.materialize(
            features_df.drop("text").withColumn("lot", xxhash64("doc_id"))
        )
        sizes_by_hash = stored_df.select("lot", "size").toArrow().sort_by("lot")
        excess_hashes = sizes_by_hash["lot"].to_numpy()[
            sizes_by_hash["size"].to_numpy().cumsum() > max_entries
        ]
        train_df = (
            stored_df.filter(col("lot") < int(excess_hashes[0]))
            if len(excess_hashes)
            else stored_df
        )
        table = train_df.toArrow().sort_by("doc_id")
    columns, values = (
        TextBuffer.of(table[name]).values() for name in ("columns", "values")
    )
    features = SparseFeatures(
        columns.view(np.int32), values.view(np.float32), table["size"].to_numpy()
    )
    return fit_ordinal(features, table["label"].to_numpy(), ridge)


def score_quality(
    docs: DataFrame, model: OrdinalModel, min_grade: int, *, text: str = "text"
) -> DataFrame:
    """Add `expected_grade` and `tail_probability`, which is P(grade >= `min_grade`).

    Scores depend only on each row's full text, so identical texts get the same score. Null text is
    scored as an empty string. Existing output columns are overwritten.
    """
    min_grade_index = model.grades.searchsorted(min_grade)

    def score_batch(texts: pa.Array) -> pa.StructArray:
        tail_probs = model.tails(extract_text_features(texts))
        return to_struct(
            expected_grade=(tail_probs * np.diff(model.grades, prepend=0)).sum(axis=1),
            tail_probability=tail_probs[:, min_grade_index:].max(axis=1, initial=0.0),
        )

    return add_columns(
        docs,
        score_batch,
        "expected_grade double, tail_probability double",
        column(text),
    )


def fit_ordinal(
    features: SparseFeatures, ratings: np.ndarray, ridge: float
) -> OrdinalModel:
    """Fit an ordinal model by maximising the L2-penalised likelihood.

    Gaps between thresholds are fitted in log space to keep the thresholds ordered. To speed up
    convergence, scores are centred during optimisation and common features are scaled down.
    """
    if not ridge > 0:
        raise ValueError("ridge must be positive")
    grades, ranks = np.unique(ratings, return_inverse=True)
    if len(grades) < 2:
        single_grade = grades if len(grades) else np.zeros(1, int)
        return OrdinalModel(single_grade, np.zeros(0), np.zeros(N_FEATURES))
    blocks = list(features.blocks())
    interior_counts = np.bincount(ranks)[1:-1]
    sum_squares = np.bincount(
        features.columns, features.values**2, N_FEATURES + len(grades) - 1
    )
    sum_squares[N_FEATURES:] = len(ranks)
    scales = 1 / np.sqrt(ridge + _TYPICAL_CURVATURE * sum_squares)

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum([params[N_FEATURES], *np.exp(params[N_FEATURES + 1 :])])

    def compute_scores(params: np.ndarray) -> np.ndarray:
        return np.concatenate([block.times(params) for _, block in blocks])

    def objective(scaled_params: np.ndarray) -> tuple[float, np.ndarray]:
        params = scales * scaled_params
        weights = params[:N_FEATURES]
        gaps = np.exp(params[N_FEATURES + 1 :])
        cutpoints = np.r_[-np.inf, compute_thresholds(params), np.inf]
        scores = compute_scores(params)
        scores -= scores.mean()
        logit_below = cutpoints[ranks] - scores
        logit_above = scores - cutpoints[ranks + 1]
        # A grade's probability is sigmoid(-logit_below) * sigmoid(-logit_above) * (1 - exp(-gap)).
        loss = np.logaddexp(
            0, [logit_below, logit_above]
        ).sum() - interior_counts @ np.log(-np.expm1(-gaps))
        p_below = sigmoid(logit_below)
        p_above = sigmoid(logit_above)
        threshold_grad = (
            np.bincount(ranks, p_below)[1:] - np.bincount(ranks, p_above)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1]
        gap_grad[1:] = gaps * (
            gap_grad[1:] + interior_counts * np.exp(-gaps) / np.expm1(-gaps)
        )
        score_grad = p_above - p_below - np.mean(p_above - p_below)
        weight_grad = ridge * weights
        for rows, block in blocks:
            block.add_rows(score_grad[rows], weight_grad)
        return loss + ridge / 2 * dot(weights, weights), scales * np.append(
            weight_grad, gap_grad
        )

    solution = scales * minimize(objective, np.zeros(len(scales)), tolerance=1e-5)
    return OrdinalModel(
        grades,
        compute_thresholds(solution) + compute_scores(solution).mean(),
        solution[:N_FEATURES],
    )


def extract_text_features(values: pa.Array) -> SparseFeatures:
    texts = TextBuffer.of(values)
    words = texts.words(LOWERCASE_TABLE)
    hashes, rows = words.hashes(), words.rows() << 32
    n_words = np.maximum(words.counts, 1)
    shapes = _SHAPE_FEATURE_OFFSET + (
        _word_shape_bigrams(texts, words, hashes) * GOLDEN_GAMMA >> 64 - _SHAPE_BITS
    )
    # Reserve each text's length and diversity indicators. Their bins and values are set below.
    indicators = (np.arange(len(texts))[:, None] << 32) + [
        _MARK_FEATURE_OFFSET,
        _MARK_FEATURE_OFFSET + _N_MARKS,
    ]
    entries = [
        rows + (hashes >> 64 - _WORD_BITS).view(np.int64),
        rows + shapes.view(np.int64),
    ]
    entries = np.sort(np.concatenate([*entries, indicators.ravel()]))
    starts, counts = find_equal_runs(entries)
    rows = entries[starts] >> 32
    columns = entries[starts] & 0xFFFFFFFF
    weights = np.sqrt(counts / n_words[rows], dtype=np.float32)
    sizes = np.bincount(rows)
    diversity = (
        np.bincount(rows[columns < _SHAPE_FEATURE_OFFSET], minlength=len(texts))
        / n_words
    )
    for offset_from_end, bins in enumerate([diversity * 16, np.log2(n_words)], start=1):
        columns[sizes.cumsum() - offset_from_end] += bins.astype(np.int64)
        weights[sizes.cumsum() - offset_from_end] = 0.25
    return SparseFeatures(columns, weights, sizes)


def _word_shape_bigrams(
    texts: TextBuffer, words: WordSpans, hashes: np.ndarray
) -> np.ndarray:
    """Encode each word and its predecessor by first and last byte class, length and repeat flag."""
    first_indices = words.bounds[:-1][words.counts > 0]
    is_repeat = hashes == np.roll(hashes, 1)
    is_repeat[first_indices] = False
    shapes = (np.minimum(words.lengths // 4, 7) << 1 | is_repeat).view(np.uint64)
    for position in (words.starts, words.starts + words.lengths - 1):
        shapes = shapes << 8 | _BYTE_TO_SHAPE[texts.data[position]]
    prev_shapes = np.roll(shapes, 1)
    prev_shapes[first_indices] = 0
    return prev_shapes << 24 | shapes


def _extract_packed_features(texts: pa.Array) -> pa.StructArray:
    columns, values, sizes = extract_text_features(texts)
    columns, values = (
        to_binary(array.view(np.uint8), 4 * bounds_of(sizes))
        for array in (columns.astype(np.int32), values)
    )
    return to_struct(columns=columns, values=values, size=sizes)
