"""A bit-sliced index of integer vectors with exact top-k search (Rinfret et al., 2001).

Slice b of an attribute is a bitmap holding bit b of each row's value. A query's weighted sum is
computed by adding bitmaps, 64 rows per machine word. The sum is itself bit-sliced, so it has
arbitrary precision. Inputs and outputs wider than a machine word use Python integers.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from kentro.llm.arrays import span_positions

# Queries are batched so that each slice totals about this many machine words.
_WORDS_PER_BATCH = 2**16


@dataclass(frozen=True)
class BitSlicedBlock:
    """Rows sorted by ascending `ids`. `slices[attribute, bit]` encodes the values minus `lows`."""

    ids: np.ndarray
    lows: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> BitSlicedBlock:
        order = np.argsort(ids)
        min_values = vectors.min(axis=0)
        shifted = (vectors[order] - min_values).T
        n_bits = max(1, int(shifted.max()).bit_length())
        slices = np.stack(
            [_bitmaps(shifted >> bit & 1) for bit in range(n_bits)], axis=1
        )
        return cls(ids[order], min_values, slices)

    def top(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return query ids, row ids and inner products of each query's top `k`, excluding itself."""
        n_dims = queries.shape[1]
        if n_dims < len(self.lows):
            truncated = BitSlicedBlock(
                self.ids, self.lows[:n_dims], self.slices[:n_dims]
            )
            return truncated.top(query_ids, queries, k)
        n_attributes, n_bits, n_words = self.slices.shape
        weights = queries[:, :n_attributes]
        max_product = (int(abs(weights).max()) + 1) * (
            int(abs(self.lows).max()) + 2**n_bits
        )
        weights = weights.astype(
            np.int64 if max_product * n_attributes < 2**62 else object
        )
        batch_size = max(1, _WORDS_PER_BATCH // (n_attributes * n_words))
        results = []
        for i in range(0, len(weights), batch_size):
            batch_ids = query_ids[i : i + batch_size]
            batch = weights[i : i + batch_size]
            sums = self._weighted_sums(batch)
            query, row = _select_top_k(
                sums, _bitmaps(self.ids != batch_ids[:, None]), k
            )
            scores = (
                _decode_sums(sums, query, row, batch.dtype)
                + self._offsets(batch)[query]
            )
            results.append(np.stack([batch_ids[query], self.ids[row], scores]))
        return np.concatenate(results, axis=1)

    @cached_property
    def _addends(self) -> np.ndarray:
        """All slices, followed by their complements (for negative weights) and an empty bitmap."""
        flat_slices = self.slices.reshape(-1, self.slices.shape[2])
        return np.concatenate(
            [flat_slices, ~flat_slices, np.zeros_like(flat_slices[:1])]
        )

    def _offsets(self, weights: np.ndarray) -> np.ndarray:
        """Return each query's score correction for subtracting `lows` and complementing slices."""
        max_value = (1 << self.slices.shape[1]) - 1
        return weights @ self.lows + np.minimum(weights, 0).sum(axis=1) * max_value

    def _weighted_sums(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return the bit slices of each query's weighted sum, least significant first.

        Bit j of a weight adds slice b of its attribute to bit position j + b of the sum.
        """
        n_attributes, n_bits, n_words = self.slices.shape
        weight_bits = max(1, int(np.abs(weights).max()).bit_length())
        slice_offsets = (
            (weights < 0) * n_attributes + np.arange(n_attributes)
        ).T * n_bits
        is_set = np.abs(weights).T >> np.arange(weight_bits)[:, None, None] & 1 == 1
        sums, carries = [], []
        while len(sums) < n_bits + weight_bits - 1 or carries:
            position = len(sums)
            bits = np.arange(
                max(0, position - n_bits + 1), min(weight_bits, position + 1)
            )
            indices = np.where(
                is_set[bits], slice_offsets + (position - bits)[:, None, None], -1
            )
            indices = np.sort(indices.reshape(-1, len(weights)), axis=0)
            addends = self._addends[indices[indices.max(axis=1) >= 0]]
            total, carries = _carry_save_add(np.concatenate([addends, *carries]))
            sums.append(
                total[0] if len(total) else np.zeros((len(weights), n_words), np.uint64)
            )
        return sums


def _carry_save_add(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sum one bit position with carry-save adders. Return at most one bitmap, plus the carries."""
    carries = []
    while n := len(bitmaps) // 3:
        a = bitmaps[:n]
        b = bitmaps[n : 2 * n]
        c = bitmaps[2 * n : 3 * n]
        carries.append(a & b)
        a ^= b
        carries[-1] |= np.bitwise_and(a, c, out=b)
        c ^= a
        bitmaps = bitmaps[2 * n :]
    if len(bitmaps) == 2:
        return bitmaps[:1] ^ bitmaps[1:], [*carries, bitmaps[:1] & bitmaps[1:]]
    return bitmaps, carries


def _select_top_k(
    sums: list[np.ndarray], candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of each query's `k` highest sums.

    Slices are scanned from the most significant down, adding rows to `top` while they fit within k.
    Rows still `tied` after the last slice have equal sums and fill the remaining slots in row order.
    """
    top, tied = np.zeros_like(candidates), candidates
    for bits in reversed(sums):
        greater = tied & bits
        fits = np.bitwise_count(top | greater).sum(axis=1, keepdims=True) <= k
        top = np.where(fits, top | greater, top)
        tied = np.where(fits, tied ^ greater, greater)
    (query, row), (tied_query, tied_row) = _members(top), _members(tied)
    n_remaining = k - np.bincount(query, minlength=len(top))
    is_selected = span_positions(0, np.bincount(tied_query)) < n_remaining[tied_query]
    return np.append(query, tied_query[is_selected]), np.append(
        row, tied_row[is_selected]
    )


def _decode_sums(
    sums: list[np.ndarray], query: np.ndarray, row: np.ndarray, dtype: type
) -> np.ndarray:
    """Decode the bit-sliced sums of the given (query, row) pairs into integers."""
    bits = np.stack(sums)[:, query, row // 64] >> (row % 64).astype(np.uint64) & 1
    return (bits.astype(dtype) << np.arange(len(bits))[:, None]).sum(axis=0)


def _bitmaps(flags: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(flags), -(-flags.shape[1] // 64) * 64), bool)
    padded[:, : flags.shape[1]] = flags
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def _members(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap and row indices of every set bit, in ascending order."""
    bitmap, word = np.nonzero(bitmaps)
    bits = np.flatnonzero(
        np.unpackbits(bitmaps[bitmap, word].view(np.uint8), bitorder="little")
    )
    return bitmap[bits // 64], word[bits // 64] * 64 + bits % 64
