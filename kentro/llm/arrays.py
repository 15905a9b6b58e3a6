"""NumPy utilities for ragged arrays, shared by the functions that run inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def bounds_of(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive spans, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def span_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the span index of each element in consecutive spans of the given lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def span_positions(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the positions covered by each span, concatenated in span order."""
    bounds = bounds_of(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous row in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(changes(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the stable sort order of keys in [0, 2**32). Several times faster than `argsort`."""
    packed = keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return packed.view(np.int64) & 0xFFFFFFFF


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`. An oversized item gets its own."""
    bounds, start = bounds_of(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(bounds.searchsorted(bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def lookup_sorted_keys(
    table: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up 64-bit `keys` in the sorted `table` and return the matching key and table indices.

    Most keys are expected to be absent, so a single-probe filter runs before the binary search.
    """
    hash_bits = min(24, max(16, len(table).bit_length() + 4))
    prefilter = np.zeros(1 << hash_bits, bool)
    prefilter[(table * GOLDEN_GAMMA) >> (64 - hash_bits)] = True
    candidates = np.flatnonzero(
        prefilter[((keys * GOLDEN_GAMMA) >> (64 - hash_bits)).view(np.int64)]
    )
    positions = np.minimum(table.searchsorted(keys[candidates]), len(table) - 1)
    is_match = table[positions] == keys[candidates]
    return candidates[is_match], positions[is_match]


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into an Arrow list column with the given list lengths."""
    return pa.ListArray.from_arrays(pa.array(bounds_of(lengths), pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return an Arrow list column's flattened values and list lengths. Nulls count as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten(), lists.value_lengths().fill_null(0).to_numpy().astype(
        np.int64
    )


def to_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct column from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
