"""Depth-limited suffix array construction using most-significant-digit (MSD) radix sort."""

from __future__ import annotations

import numpy as np

from kentro.llm.arrays import changes, stable_argsort
from kentro.llm.texts import span_prefixes

DIGIT_BYTES = 8


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes `data[start:]` by their first `depth` bytes.

    Returns the sort order as indices into `starts`, and a mask marking the start of each group of
    equal windows. Each pass reads one more digit and re-sorts only the groups in which it varies.
    A suffix in a singleton group is fully sorted. `data` must extend seven bytes past any window.
    """
    order = np.arange(len(starts))
    is_group_start = order == 0
    # For each suffix still being sorted: its index in `order`, its start offset and its group id.
    slots, positions, groups = (
        order.copy(),
        starts.copy(),
        np.zeros(len(starts), np.int32),
    )
    for offset in range(0, depth, DIGIT_BYTES):
        if not len(slots):
            break
        digits = span_prefixes(data[offset:], positions, depth - offset)
        digit_differs = (digits[1:] != digits[:-1]) & (groups[1:] == groups[:-1])
        needs_split = np.zeros(len(order), bool)
        needs_split[groups[1:][digit_differs]] = True
        members = np.flatnonzero(needs_split[groups])
        sort_keys = digits[members].byteswap()
        digit_order = np.argsort(sort_keys)
        perm = digit_order[stable_argsort(groups[members][digit_order])]
        targets = slots[members]
        order[targets], positions[members] = (
            order[targets[perm]],
            positions[members[perm]],
        )
        is_group_start[targets] = is_boundary = changes(
            groups[members], sort_keys[perm]
        )
        groups[members] = np.maximum.accumulate(np.where(is_boundary, targets, 0))
        singletons = members[is_boundary & np.roll(is_boundary, -1)]
        # Singleton groups do not affect the result, so prune them only when that saves work.
        if 8 * len(singletons) > len(slots):
            slots, positions, groups = (
                np.delete(x, singletons) for x in (slots, positions, groups)
            )
    return order, is_group_start


def mark_duplicate_windows(
    data: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the `width`-byte windows that duplicate an earlier window in `starts`."""
    order, is_group_start = sort_suffixes(data, starts, width)
    is_duplicate = np.ones(len(starts), bool)
    is_duplicate[np.minimum.reduceat(order, np.flatnonzero(is_group_start))] = False
    return is_duplicate
