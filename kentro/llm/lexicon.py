"""Estimate the log-odds that a token comes from a toxic document, using Dirichlet priors.

Tokens are counted once per distinct context, so duplicate documents, shared boilerplate and
repeated words each count as one occurrence. A token's prior backs off to its prefixes, so rare
inflections of a toxic stem are scored too. All tokens without significant evidence share one
slightly negative log-odds value.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log

from kentro.llm.arrays import lookup_sorted_keys, mix64
from kentro.llm.texts import ALPHANUMERIC_TABLE, TextBuffer, span_prefixes, text_chunks
from kentro.operators.joins import join_skewed

N_FOLDS = 4

# There is one level per prefix length in bytes, then one for full tokens. Level 0 holds the totals.
_PREFIX_MASKS = [2 ** (8 * n_bytes) - 1 for n_bytes in (0, 4, 6, 7)]
_FULL_TOKEN_LEVEL = len(_PREFIX_MASKS)

# The weight of an entry's prior, as a pseudocount.
_PRIOR = 2.0
# A toxic entry's minimum log-odds and minimum log-likelihood ratio against the base rate.
_LEAST_LOG_ODDS, _LEAST_EVIDENCE = 2.0, 8.0
# The minimum log-likelihood ratio for an entry to override the score of its toxic prefix.
_MIN_DEVIATION = 2.0


@dataclass(frozen=True)
class Lexicon:
    """Sorted keys and their log-odds per level. A token's most specific entry takes precedence."""

    levels: dict[int, tuple[np.ndarray, np.ndarray]]
    background: float = -1.0

    def log_odds(self, hashes: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
        """Return each toxic token's log-odds, and 0 for other tokens, which score `background`."""
        scores = np.zeros(len(hashes))
        for level, (keys, values) in self.levels.items():
            lookup_keys = (
                hashes
                if level == _FULL_TOKEN_LEVEL
                else prefixes & np.uint64(_PREFIX_MASKS[level])
            )
            found, positions = lookup_sorted_keys(keys, lookup_keys)
            scores[found] = values[positions]
        return scores


def fit_lexicons(entries: DataFrame) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, then one on all folds.

    `entries` is the materialized result of `count_entries`. Spark tests every entry against the
    base rate. An entry can be scored only if it or one of its prefixes passes, so only entries that
    share their shortest prefix with a passing entry are collected to the driver.
    """
    totals = entries.filter("level = 0").first()
    conditions = (
        _is_toxic_candidate(totals, holdout_fold) for holdout_fold in range(N_FOLDS + 1)
    )
    stemmed = entries.withColumn("stem", col("head").bitwiseAND(_PREFIX_MASKS[1]))
    stems = (
        stemmed.filter(functools.reduce(operator.or_, conditions))
        .select("stem")
        .distinct()
    )
    candidates = join_skewed(
        stemmed.filter("level > 0"), stems, "stem", "left_semi"
    ).drop("stem")
    return fit_lexicons_in_memory(
        candidates.unionByName(entries.filter("level = 0")).toArrow()
    )


def count_entries(examples: DataFrame) -> DataFrame:
    """Count tokens and prefixes, keeping those with at least two occurrences.

    `examples` has `text`, `label` and `fold` columns. The output column `n_<label>_<fold>` counts
    an entry's occurrences with that label outside that fold.
    """
    occurrences = (
        examples.mapInArrow(
            _extract_token_occurrences,
            "token long, head long, context long, label int, fold int",
        )
        .groupBy("token", "head", "context", "label")
        .agg(F.expr("bit_or(shiftleft(1, fold)) AS folds"))
    )
    count_exprs = {
        f"n_{label}_{holdout_fold}": f"count_if(label = {label} AND folds != {1 << holdout_fold})"
        for label in (0, 1)
        for holdout_fold in range(N_FOLDS + 1)
    }
    keys_sql = ", ".join([*(f"head & {mask}L" for mask in _PREFIX_MASKS), "token"])
    frequency = F.expr(f"n_0_{N_FOLDS} + n_1_{N_FOLDS}")
    return (
        occurrences.groupBy("token", "head")
        .agg(*(F.expr(expr).alias(name) for name, expr in count_exprs.items()))
        .selectExpr("*", f"posexplode(array({keys_sql})) AS (level, key)")
        .groupBy("level", "key")
        .agg(
            F.min("head").alias("head"),
            *(F.sum(name).alias(name) for name in count_exprs),
        )
        .filter(frequency > 1)
    )


def fit_lexicons_in_memory(table: pa.Table) -> list[Lexicon]:
    """Fit the same lexicons as `fit_lexicons` from an in-memory table of entries."""
    columns = {name: table[name].to_numpy() for name in table.column_names}
    entries = (
        columns["level"],
        columns["key"].view(np.uint64),
        columns["head"].view(np.uint64),
    )
    return [
        _build_lexicon(
            *entries, columns[f"n_1_{holdout_fold}"], columns[f"n_0_{holdout_fold}"]
        )
        for holdout_fold in range(N_FOLDS + 1)
    ]


def _is_toxic_candidate(totals: Row | None, holdout_fold: int) -> Column:
    """Build a predicate for the `_evidence` test against the base rate, with rounding tolerance."""
    count_cols = [f"n_{label}_{holdout_fold}" for label in (0, 1)]
    if not (totals and all(totals[name] for name in count_cols)):
        return lit(False)
    entry_rate = greatest(sum(map(col, count_cols)), lit(1)) / sum(
        totals[name] for name in count_cols
    )
    clean_term, toxic_term = (
        col(name) * log(greatest(name, lit(1)) / (entry_rate * totals[name]))
        for name in count_cols
    )
    return (toxic_term > 0) & (clean_term + toxic_term >= _LEAST_EVIDENCE - 1e-3)


def _extract_token_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each token's first occurrence per document, with a hash of its two neighbours."""
    for batch in batches:
        for chunk in text_chunks(batch["text"]):
            words = TextBuffer.of(batch["text"][chunk]).words(ALPHANUMERIC_TABLE)
            hashes, rows = words.hashes(), words.rows()
            prev_hashes, next_hashes = (
                np.roll(hashes, shift) * (np.roll(rows, shift) == rows)
                for shift in (1, -1)
            )
            prev_hashes[:1] = next_hashes[-1:] = 0
            _, first_indices = np.unique(
                hashes + rows.view(np.uint64), return_index=True
            )
            prefixes = span_prefixes(
                words.data, words.starts[first_indices], words.lengths[first_indices]
            )
            yield pa.record_batch(
                {
                    "token": hashes[first_indices].view(np.int64),
                    "head": prefixes.view(np.int64),
                    "context": (
                        mix64(prev_hashes[first_indices]) + next_hashes[first_indices]
                    ).view(np.int64),
                    "label": batch["label"][chunk].take(rows[first_indices]),
                    "fold": batch["fold"][chunk].take(rows[first_indices]),
                }
            )


def _build_lexicon(
    levels: np.ndarray,
    keys: np.ndarray,
    prefixes: np.ndarray,
    n_toxic: np.ndarray,
    n_clean: np.ndarray,
) -> Lexicon:
    total_toxic = n_toxic[levels == 0].sum()
    total_clean = n_clean[levels == 0].sum()
    if not (total_toxic and total_clean):
        return Lexicon({})
    base_odds = total_toxic / total_clean
    base_rate = base_odds / (1 + base_odds)
    level_scores = {}
    for level in range(1, _FULL_TOKEN_LEVEL + 1):
        indices = np.flatnonzero((levels == level) & (n_toxic + n_clean > 0))
        indices = indices[keys[indices].argsort()]
        prefix_log_odds = Lexicon(level_scores).log_odds(
            keys[indices], prefixes[indices]
        )
        expected_rate = base_odds / (base_odds + np.exp(-prefix_log_odds))
        prior = _PRIOR * (expected_rate + base_rate) / 2
        log_odds = np.log(
            (n_toxic[indices] + prior) / (n_clean[indices] + _PRIOR - prior) / base_odds
        )
        log_odds[log_odds < _LEAST_LOG_ODDS] = 0
        is_toxic = (log_odds > 0) & (
            _evidence(n_toxic[indices], n_clean[indices], base_rate) >= _LEAST_EVIDENCE
        )
        deviates = (
            _evidence(n_toxic[indices], n_clean[indices], expected_rate)
            >= _MIN_DEVIATION
        )
        keep_mask = is_toxic | (prefix_log_odds > 0) & deviates
        level_scores[level] = keys[indices][keep_mask], log_odds[keep_mask]
    is_toxic_token = (levels == _FULL_TOKEN_LEVEL) & (
        Lexicon(level_scores).log_odds(keys, prefixes) > 0
    )
    background_odds = (total_toxic - n_toxic[is_toxic_token].sum() + 1) / (
        total_clean - n_clean[is_toxic_token].sum() + 1
    )
    return Lexicon(level_scores, min(float(np.log(background_odds / base_odds)), -1e-3))


def _evidence(
    n_toxic: np.ndarray, n_clean: np.ndarray, expected_rate: np.ndarray | float
) -> np.ndarray:
    """Return the log-likelihood ratio of the observed toxic rate against `expected_rate`."""
    counts_and_rates = (n_toxic, expected_rate), (n_clean, 1 - expected_rate)
    return sum(
        n * np.log(np.maximum(n, 1) / ((n_toxic + n_clean) * p))
        for n, p in counts_and_rates
    )
