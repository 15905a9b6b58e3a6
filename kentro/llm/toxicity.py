"""Toxic passage detection using maximal-scoring segments of token log-odds.

Tokens are scored by `kentro.llm.lexicon`. One linear scan finds all maximal segments (Ruzzo and
Tompa, 1999). A non-toxic text of n tokens has about K n exp(-rate * s) segments scoring at least s
(Karlin and Altschul, 1990), which gives each passage a p-value adjusted for text length.
The evidence of a document's significant passages is summed and converted to a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, sha2

from kentro.llm.arrays import bounds_of, to_struct
from kentro.llm.corpus import add_columns, column, sample_labelled_documents
from kentro.llm.lexicon import N_FOLDS, Lexicon, count_entries, fit_lexicons
from kentro.llm.optimize import minimize, sigmoid
from kentro.llm.shingles import shingle_sets
from kentro.llm.texts import ALPHANUMERIC_TABLE, TextBuffer, span_prefixes, text_chunks
from kentro.sources.scratch import ScratchFolder

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
        "p_value": pa.float64(),
    }
)
_SCORE_SCHEMA = "score double, passages array<struct<start long, end long, score double, p_value double>>"


class Segment(NamedTuple):
    """An inclusive token range `first` to `last`, with the cumulative score before and after it."""

    first: int
    last: int
    before: float
    after: float
    # Index of the nearest preceding segment with a lower starting cumulative score, or -1 if none.
    lower: int


def find_maximal_segments(
    positive_tokens: Iterable[tuple[int, float]], background_score: float
) -> list[Segment]:
    """Find all maximal-scoring segments in linear time.

    `positive_tokens` holds the (position, score) pairs of positive-scoring tokens, ordered by
    position. All other tokens score `background_score`, which is negative.
    """
    segments: list[Segment] = []
    cumulative_score, position = 0.0, 0
    for last, score in positive_tokens:
        first = last
        before = cumulative_score + (last - position) * background_score
        cumulative_score = before + score
        position = last + 1
        lower = len(segments) - 1
        while True:
            while lower >= 0 and segments[lower].before >= before:
                lower = segments[lower].lower
            if lower < 0 or segments[lower].after >= cumulative_score:
                break
            to_merge = segments[lower]
            del segments[lower:]
            first = to_merge.first
            before = to_merge.before
            lower = to_merge.lower
        segments.append(Segment(first, last, before, cumulative_score, lower))
    return segments


class ScanResult(NamedTuple):
    """Token count, maximum segment score, evidence and significant passages for each text."""

    n_tokens: np.ndarray
    best: np.ndarray
    evidence: np.ndarray
    passages: list[list[tuple]]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with an extreme-value null distribution and logistic calibration of evidence."""

    lexicon: Lexicon
    significance: float
    rate: float = 1.0
    log_k: float = 0.0
    slope: float = 1.0
    intercept: float = 0.0

    def scan(self, values: pa.Array) -> ScanResult:
        """Find the significant passages in each text and compute its evidence.

        Evidence is the negative log p-value summed over significant passages, or that of the
        highest-scoring segment if none is significant.
        """
        texts = TextBuffer.of(values)
        words = texts.words(ALPHANUMERIC_TABLE)
        prefixes = span_prefixes(words.data, words.starts, words.lengths)
        scores = self.lexicon.log_odds(words.hashes(), prefixes)
        positive_indices = np.flatnonzero(scores)
        row_bounds = positive_indices.searchsorted(words.bounds)
        text_offsets = texts.bounds
        result = ScanResult(
            words.counts, *np.zeros((2, len(texts))), [[] for _ in range(len(texts))]
        )
        for row in np.flatnonzero(np.diff(row_bounds)):
            indices = positive_indices[row_bounds[row] : row_bounds[row + 1]]
            tokens = zip(
                (indices - indices[0]).tolist(), scores[indices].tolist(), strict=True
            )
            total_evidence = max_evidence = 0.0
            for segment in find_maximal_segments(tokens, self.lexicon.background):
                score = segment.after - segment.before
                evidence = self._evidence(score, result.n_tokens[row])
                result.best[row], max_evidence = max(result.best[row], score), max(
                    max_evidence, evidence
                )
                if (p_value := math.exp(-evidence)) <= self.significance:
                    start = words.starts[indices[0] + segment.first]
                    last = indices[0] + segment.last
                    end = words.starts[last] + words.lengths[last]
                    span = int(start - text_offsets[row]), int(end - text_offsets[row])
                    result.passages[row].append((*span, score, p_value))
                    total_evidence += evidence
            result.evidence[row] = max(total_evidence, max_evidence)
        return result

    def _evidence(self, score: float, n_tokens: int) -> float:
        log_expected = self.log_k + math.log(n_tokens) - self.rate * score
        if log_expected < -30:
            return -log_expected
        return -math.log(-math.expm1(-math.exp(min(log_expected, 30))))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    key: str = "doc_id",
    text: str = "text",
    max_examples: int = 12_000,
    significance: float = 0.05,
) -> ToxicityModel:
    """Fit a toxicity model on a hash-based sample of at most `max_examples` labelled texts.

    Labels above 0 are toxic, and texts are not truncated. The sample is deduplicated by text and
    label; no other examples are dropped. Both calibration steps use out-of-fold scores. Null ids
    and labels are ignored, and a duplicate id counts once, as toxic if any of its labels is toxic.
    If there are no toxic examples, the model flags nothing as toxic.
    """
    sample = sample_labelled_documents(docs, labels, label, key, text, max_examples)
    with ScratchFolder(docs.sparkSession) as scratch:
        examples = scratch.materialize(_deduplicate_and_assign_folds(sample))
        *fold_lexicons, lexicon = fit_lexicons(
            scratch.materialize(count_entries(examples))
        )
        model = ToxicityModel(lexicon, significance)
        is_toxic, n_tokens, max_scores, _ = _scan_unseen(examples, model, fold_lexicons)
        model = replace(
            model, **fit_extreme_values(max_scores[~is_toxic], n_tokens[~is_toxic])
        )
        is_toxic, _, _, evidence = _scan_unseen(examples, model, fold_lexicons)
    return replace(model, **_fit_logistic_curve(evidence, is_toxic))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Add `score`, the probability that a text is toxic, and all its significant `passages`.

    Each passage has `start` and `end` UTF-8 byte offsets, a `score` and a `p_value`. A row's score
    depends only on its full text, so identical texts get the same score. Null or empty texts get no
    passages and the minimum score. Existing columns with the output names are overwritten.
    """

    def score_batch(texts: pa.Array) -> pa.StructArray:
        result = model.scan(texts)
        return to_struct(
            score=sigmoid(model.slope * result.evidence + model.intercept),
            passages=pa.array(result.passages, pa.list_(_PASSAGE_TYPE)),
        )

    return add_columns(docs, score_batch, _SCORE_SCHEMA, column(text))


def fit_extreme_values(
    max_scores: np.ndarray, n_tokens: np.ndarray
) -> dict[str, float]:
    """Fit `rate` and `log_k` in P(max <= s) = exp(-K n exp(-rate * s)) by maximum likelihood.

    A maximum score of 0 means the text has no segments. One pseudo-observation with a maximum score
    of 1 shrinks the rate towards its theoretical value of 1 when data is scarce.
    """
    max_scores, n_tokens = np.append(max_scores, 1.0), np.maximum(
        np.append(n_tokens, 1), 1
    )
    positive_scores = max_scores[max_scores > 0]

    def estimate_log_k(rate: float) -> float:
        return math.log(len(positive_scores)) - np.logaddexp.reduce(
            np.log(n_tokens) - rate * max_scores
        )

    rates = np.geomspace(0.01, 10, 200).tolist()
    rate = max(
        rates,
        key=lambda rate: estimate_log_k(rate)
        + math.log(rate)
        - rate * positive_scores.mean(),
    )
    return {"rate": rate, "log_k": float(estimate_log_k(rate))}


def _deduplicate_and_assign_folds(sample: DataFrame) -> DataFrame:
    """Deduplicate examples by text and label, then assign folds by minimum shingle hash.

    Near-duplicates usually share that hash, so they tend to be assigned to the same fold.
    """

    def compute_min_shingles(texts: pa.Array) -> pa.StructArray:
        shingles, sizes = shingle_sets(texts, n_words=5)
        min_shingles = np.zeros(len(sizes), np.int64)
        min_shingles[sizes > 0] = shingles.view(np.int64)[
            bounds_of(sizes)[:-1][sizes > 0]
        ]
        return to_struct(least=min_shingles)

    digest = sha2(coalesce("text", lit("")), 256).alias("digest")
    deduplicated = sample.groupBy(digest, expr("int(label > 0) AS label")).agg(
        F.min("doc_id").alias("doc_id"), F.max("text").alias("text")
    )
    return add_columns(
        deduplicated, compute_min_shingles, "least long", col("text")
    ).selectExpr("doc_id", "label", "text", f"pmod(hash(least), {N_FOLDS}) AS fold")


def _scan_unseen(
    examples: DataFrame, model: ToxicityModel, fold_lexicons: list[Lexicon]
) -> list[np.ndarray]:
    """Return each example's label, token count, and out-of-fold maximum score and evidence."""
    column_names = ["doc_id", "is_toxic", "n_tokens", "best", "evidence"]

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, lexicon in enumerate(fold_lexicons):
                held_out = batch.filter(batch["fold"].to_numpy() == fold)
                for rows in (
                    held_out[chunk] for chunk in text_chunks(held_out["text"])
                ):
                    result = replace(model, lexicon=lexicon).scan(rows["text"])
                    is_toxic = rows["label"].cast(pa.bool_())
                    yield pa.record_batch(
                        [rows["doc_id"], is_toxic, *result[:3]], column_names
                    )

    schema = (
        "doc_id long, is_toxic boolean, n_tokens long, best double, evidence double"
    )
    table = examples.mapInArrow(scan_batches, schema).toArrow().sort_by("doc_id")
    return [table[name].to_numpy() for name in column_names[1:]]


def _fit_logistic_curve(evidence: np.ndarray, is_toxic: np.ndarray) -> dict[str, float]:
    """Fit a logistic regression with a weak prior placing the midpoint near a p-value of 0.01."""
    features = np.stack([evidence, np.ones_like(evidence)], axis=1)
    prior = np.array([1.0, -4.6])

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        deviation = weights - prior
        loss = np.logaddexp(0, np.where(is_toxic, -logits, logits)).sum()
        return (
            loss + deviation @ deviation / 2,
            (sigmoid(logits) - is_toxic) @ features + deviation,
        )

    slope, intercept = minimize(objective, prior, tolerance=1e-10)
    return {"slope": max(float(slope), 0.0), "intercept": float(intercept)}
