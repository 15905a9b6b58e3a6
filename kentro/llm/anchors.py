"""Winnowing anchors for matching duplicate text windows without shuffling each window separately.

A window's anchor is the minimum hash of its short substrings (Schleimer et al., 2003). Identical
windows have the same anchor. Adjacent windows usually share an anchor too, and form a run.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from kentro.llm.arrays import GOLDEN_GAMMA, changes, mix64, find_equal_runs
from kentro.llm.texts import TextBuffer, sliding_uint64_view

# Windows hashed per batch, sized to keep the arrays in cache. Also the maximum run length.
_HASH_BATCH_SIZE = 2**14


class AnchorRuns(NamedTuple):
    """The start position, window count, anchor and weight of each run.

    The first run with a given anchor is weighted by that anchor's occurrence count across these
    runs; later ones have weight 0. Windows in a run of weight 1 have no duplicates in these runs.
    """

    positions: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    weights: np.ndarray


def mean_run_length(width: int) -> float:
    return (width - _anchor_bytes(width)) / 2 + 1


def compute_anchor_runs(texts: TextBuffer, width: int) -> AnchorRuns:
    """Group all windows of the texts into runs. Each text must contain at least one window."""
    anchor_length = _anchor_bytes(width)
    n_substrings = width - anchor_length + 1
    positions, anchors, repeats = [], [], []
    for offset in range(0, texts.bounds[-1] - width + 1, _HASH_BATCH_SIZE):
        hashes = _substring_hashes(
            texts.data[offset : offset + _HASH_BATCH_SIZE + width + 6], anchor_length
        )
        min_hashes = _sliding_minimum(hashes, n_substrings)
        run_starts = np.flatnonzero(changes(min_hashes))
        positions.append(offset + run_starts)
        anchors.append(min_hashes[run_starts])
        # Two windows in the same run can be identical only if the anchor recurs within the run.
        repeats.append(
            offset + 1 + np.flatnonzero(hashes[n_substrings:] == min_hashes[:-1])
        )
    positions, anchors, repeats = map(np.concatenate, (positions, anchors, repeats))
    ends = texts.bounds[1:] - width + 1
    boundaries = np.sort(np.concatenate([positions, texts.bounds[:-1], ends]))
    starts, stops = boundaries[:-1], boundaries[1:]
    is_valid = (starts < stops) & (
        starts < ends[texts.bounds[1:-1].searchsorted(starts, "right")]
    )
    starts, stops = starts[is_valid], stops[is_valid]
    anchors = mix64(anchors[positions.searchsorted(starts, "right") - 1])
    has_repeat = repeats.searchsorted(starts) < repeats.searchsorted(stops)
    return AnchorRuns(
        starts, stops - starts, anchors, _anchor_weights(anchors) * (1 + has_repeat)
    )


def _anchor_weights(anchors: np.ndarray) -> np.ndarray:
    order = np.argsort(anchors)
    starts, sizes = find_equal_runs(anchors[order])
    weights = np.zeros(len(anchors), np.int64)
    weights[np.minimum.reduceat(order, starts)] = sizes
    return weights


def _anchor_bytes(width: int) -> int:
    """Return the anchor length: about a third of a window, to balance rarity and run length."""
    return min(width, 8 * min(4, max(1, width // 24)))


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes, excluding the last seven bytes of `data`."""
    word_hashes = (sliding_uint64_view(data) << max(0, 64 - 8 * length)) * GOLDEN_GAMMA
    word_hashes ^= word_hashes >> 32
    hashes = np.zeros(len(word_hashes) - length + 1, np.uint64)
    for offset in range(0, length, 8):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= GOLDEN_GAMMA
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
