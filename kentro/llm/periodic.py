"""Detect and collapse periodic runs (consecutively repeated word sequences) in text.

Every word in a run occurs at least as many times as the run repeats. A segment can therefore be
split at any word that is rarer than that within it, which may make other words rare in turn. A few
rounds eliminate ordinary prose entirely. The remaining stable segments are scanned at every lag.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kentro.llm.arrays import (
    bounds_of,
    changes,
    span_indices,
    find_equal_runs,
    slices,
    span_positions,
    stable_argsort,
    to_lists,
    to_struct,
)
from kentro.llm.corpus import add_columns, column
from kentro.llm.texts import CASE_SENSITIVE_TABLE, TextBuffer, WordSpans, to_binary

# Maximum rounds of vectorised splitting. Segments that are still unstable are split one at a time.
_JOINT_ROUNDS = 32
_PROBES_PER_BATCH = 2**18

_RESULT_SCHEMA = "n_words long, runs array<struct<start long, length long, period long>>, collapsed binary"
_COLLAPSE_RESULT_SCHEMA = (
    "n_dropped long, cuts array<struct<start long, length long>>, kept binary"
)


def find_periodic_runs(
    docs: DataFrame, min_repeats: int = 4, min_length: int = 6, *, text: str = "text"
) -> DataFrame:
    """Add `n_words`, all periodic `runs`, and the text `collapsed` to one period of each run.

    Words are delimited by ASCII whitespace and compared byte for byte. A run is a maximal span of
    words with smallest period q that is at least `min_length` and `min_repeats` * q words long.
    Runs may overlap or nest. Each has a `start` (zero-based word index), `length` and `period`, and
    they are sorted by start, then period. `collapsed` drops every word that lies in a run after its
    first period, and joins the remaining words with single spaces.

    Each row is scanned independently and in full, without a shuffle, so duplicate rows get the same
    result and ids are ignored. A text of n words takes O(n log^2 n) time at worst. Null or blank
    text has no runs and collapses to an empty string. Existing output columns are overwritten.
    """
    rule = PeriodicRunRule(min_repeats, min_length)
    result_df = add_columns(docs, rule.apply, _RESULT_SCHEMA, column(text))
    return result_df.withColumn("collapsed", col("collapsed").cast("string"))


def collapse_periodic_runs(
    docs: DataFrame, min_repeats: int = 4, min_length: int = 6, *, text: str = "text"
) -> DataFrame:
    """Add `kept`, the text with each run collapsed to one period and its formatting preserved.

    Removes the same words as `find_periodic_runs`, each with its preceding whitespace, and counts
    them in `n_dropped`. All other bytes are preserved, so a text without runs is unchanged,
    including line breaks and indentation. `cuts` lists the `start` and `length` of each removed
    span, in UTF-8 bytes.

    Null text stays null. Other edge cases behave as in `find_periodic_runs`. No shuffle is needed.
    """
    result_df = add_columns(
        docs,
        PeriodicRunRule(min_repeats, min_length).cut,
        _COLLAPSE_RESULT_SCHEMA,
        column(text),
    )
    return result_df.withColumn("kept", col("kept").cast("string"))


@dataclass(frozen=True)
class PeriodicRunRule:
    """Criteria for detecting runs. Words are integer ids and segments are (start, length) pairs."""

    min_repeats: int = 4
    min_length: int = 6

    def __post_init__(self):
        if self.min_repeats < 2 or self.min_length < 1:
            raise ValueError("min_repeats must be at least 2, and min_length positive")

    def apply(self, values: pa.Array) -> pa.StructArray:
        texts = TextBuffer.of(values)
        words = texts.words(CASE_SENSITIVE_TABLE)
        word_bytes = texts.excerpts(words.starts, words.lengths)
        (starts, lengths, periods), is_dropped = self._scan(words, word_bytes)

        n_runs = np.diff(starts.searchsorted(words.bounds))
        local_starts = starts - np.repeat(words.bounds[:-1], n_runs)
        kept_indices = np.flatnonzero(~is_dropped)
        kept_words = to_lists(
            word_bytes.take(kept_indices),
            np.diff(kept_indices.searchsorted(words.bounds)),
        )
        return to_struct(
            n_words=words.counts,
            runs=to_lists(
                to_struct(start=local_starts, length=lengths, period=periods), n_runs
            ),
            collapsed=pc.binary_join(kept_words, pa.scalar(b" ", word_bytes.type)),
        )

    def cut(self, values: pa.Array) -> pa.StructArray:
        texts = TextBuffer.of(values)
        words = texts.words(CASE_SENSITIVE_TABLE)
        _, is_dropped = self._scan(words, texts.excerpts(words.starts, words.lengths))

        # A text's first word is never dropped, so removed spans never cross text boundaries.
        dropped_indices = np.flatnonzero(is_dropped)
        word_ends = words.starts + words.lengths
        group_starts, group_sizes = find_equal_runs(
            dropped_indices - np.arange(len(dropped_indices))
        )
        starts = word_ends[dropped_indices[group_starts] - 1]
        lengths = word_ends[dropped_indices[group_starts] + group_sizes - 1] - starts
        cut_bounds = starts.searchsorted(texts.bounds)
        local_starts = starts - np.repeat(texts.bounds[:-1], np.diff(cut_bounds))
        collapsed = to_binary(
            np.delete(texts.values(), span_positions(starts, lengths)),
            texts.bounds - bounds_of(lengths)[cut_bounds],
        )
        return to_struct(
            n_dropped=np.diff(dropped_indices.searchsorted(words.bounds)),
            cuts=to_lists(
                to_struct(start=local_starts, length=lengths), np.diff(cut_bounds)
            ),
            kept=pc.if_else(
                values.is_valid(), collapsed, pa.scalar(None, collapsed.type)
            ),
        )

    def _scan(
        self, words: WordSpans, word_bytes: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all runs and a mask of the words that lie in a run after its first period."""
        word_ids = word_bytes.dictionary_encode().indices.to_numpy()
        segments = self.stable_segments(word_ids, words.bounds[:-1], words.counts)
        starts, lengths, periods = runs = self.scan_lags(word_ids, *segments)
        start_counts, end_counts = (
            np.bincount(starts + offset, minlength=len(word_ids) + 1)
            for offset in (periods, lengths)
        )
        return runs, np.cumsum(start_counts - end_counts)[:-1] > 0

    def stable_segments(
        self, word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Split segments at rare words until none remain, dropping segments below `min_length`."""
        stable = []
        for _ in range(_JOINT_ROUNDS):
            positions = span_positions(starts, lengths)
            segment_ids = span_indices(lengths)
            order = stable_argsort(word_ids[positions])
            _, counts = find_equal_runs(word_ids[positions[order]], segment_ids[order])
            is_frequent = np.empty(len(positions), bool)
            is_frequent[order] = np.repeat(counts >= self.min_repeats, counts)
            positions = positions[is_frequent]
            segment_ids = segment_ids[is_frequent]
            group_starts, sizes = find_equal_runs(
                positions - np.arange(len(positions)), segment_ids
            )
            subsegments = np.stack([positions[group_starts], sizes])
            is_long = sizes >= self.min_length
            is_stable = sizes == lengths[segment_ids[group_starts]]
            stable.append(subsegments[:, is_long & is_stable])
            starts, lengths = subsegments[:, is_long & ~is_stable]
            if not len(starts):
                break
        for start, length in zip(starts, lengths, strict=True):
            for local_start, local_end in self._split_from_ends(
                word_ids[start : start + length].tolist()
            ):
                stable.append([[start + local_start], [local_end - local_start]])
        return np.concatenate(stable, axis=1)

    def _split_from_ends(self, word_ids: list[int]) -> Iterator[tuple[int, int]]:
        """Yield the stable subsegment bounds of a segment that loses only a few words per split.

        Rolling captions are a typical case. Searching for a rare word from both ends at once makes
        the cost of a split proportional to its smaller side rather than to the whole segment.
        """
        positions_by_word = defaultdict(list)
        for position, word_id in enumerate(word_ids):
            positions_by_word[word_id].append(position)
        stack = [(0, len(word_ids))]
        while stack:
            start, end = stack.pop()
            if end - start < self.min_length:
                continue
            for step in range(end - start):
                position = end - 1 - step // 2 if step % 2 else start + step // 2
                occurrences = positions_by_word[word_ids[position]]
                if (
                    bisect_left(occurrences, end) - bisect_left(occurrences, start)
                    < self.min_repeats
                ):
                    stack += [(start, position), (position + 1, end)]
                    break
            else:
                yield start, end

    def scan_lags(
        self, word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the start, length and period of each run in the segments, by start then period.

        Shifted by its period, a run matches itself over at least `stride` words. One probe per
        stride is therefore guaranteed to hit it, and all lags together take about n log n probes.
        """
        positions = span_positions(starts, lengths)
        bounds = bounds_of(lengths)
        n_lags = lengths // self.min_repeats
        lags = span_positions(1, n_lags)
        segment_ids = span_indices(n_lags)
        strides = np.maximum(self.min_length, self.min_repeats * lags) - lags
        n_probes = (lengths[segment_ids] - lags) // strides
        scans = np.stack([lags, strides, bounds[segment_ids], bounds[segment_ids + 1]])
        index = _PhraseIndex(word_ids[positions], lengths.max(initial=0))
        runs = [np.zeros((3, 0), int)]
        for batch in slices(n_probes, _PROBES_PER_BATCH):
            lag, stride, start, end = np.repeat(
                scans[:, batch], n_probes[batch], axis=1
            )
            probe = start + span_positions(1, n_probes[batch]) * stride - 1
            is_match = index.words[probe] == index.words[probe + lag]
            probe = probe[is_match]
            lag = lag[is_match]
            stride = stride[is_match]
            end = end[is_match]
            n_before = index.agreement(
                probe, lag, probe - start[is_match], backward=True
            )
            n_after = index.agreement(probe, lag, end - lag - probe)
            is_new_run = (n_before < stride) & (n_before + n_after >= stride)
            candidates = np.stack(
                [positions[probe - n_before], n_before + n_after + lag, lag]
            )
            runs.append(candidates[:, is_new_run])
        # Deduplicate runs, which are also detected at multiples of their period.
        runs = np.concatenate(runs, axis=1)
        runs = runs[:, np.lexsort(runs[::-1])]
        runs = runs[:, changes(*runs[:2])]
        return runs[:, np.lexsort(runs[[2, 0]])]


class _PhraseIndex:
    """Maps equal phrases of 1, 2, 4, ... words to equal ids (Karp, Miller and Rosenberg, 1972)."""

    def __init__(self, word_ids: np.ndarray, max_length: int):
        self.words, self._levels = word_ids, [word_ids]
        while (width := 1 << len(self._levels)) < max_length:
            prev_ids = self._levels[-1]
            pairs = (
                prev_ids[: -width // 2].astype(np.int64) << 32 | prev_ids[width // 2 :]
            )
            self._levels.append(pa.array(pairs).dictionary_encode().indices.to_numpy())

    def agreement(
        self,
        positions: np.ndarray,
        lags: np.ndarray,
        limits: np.ndarray,
        backward: bool = False,
    ) -> np.ndarray:
        """Count the consecutive words from (or before) each position that recur one lag later."""
        n_matched = np.zeros(len(positions), np.int64)
        for level, phrase_ids in reversed([*enumerate(self._levels)]):
            width = 1 << level
            active = np.flatnonzero(n_matched + width <= limits)
            starts = positions[active] + (
                -n_matched[active] - width if backward else n_matched[active]
            )
            n_matched[
                active[phrase_ids[starts] == phrase_ids[starts + lags[active]]]
            ] += width
        return n_matched
