"""SuperMinHash signatures (Ertl, 2017) and LSH banding.

Each element generates its own random permutation of the signature's slots and draws a value between
j and j + 1 for the slot at rank j. Each slot keeps the minimum value. As with standard MinHash, the
probability that two sets match in a slot equals their Jaccard similarity. Because an element's
ranks are all distinct, slots are spread more evenly across elements, which lowers the variance of
the estimate. Once every slot is filled, later ranks cannot change the result, so a set of n
elements costs about n + m log m for m slots.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from kentro.llm.arrays import (
    GOLDEN_GAMMA,
    bounds_of,
    mix64,
    span_indices,
    slices,
    span_positions,
)

# Signatures store only the low bits of each value. Collisions only add extra candidates.
SLOT_DTYPE = np.uint16

_EMPTY_SLOT = np.iinfo(np.uint64).max
_ELEMENTS_AT_ONCE = 2**14


def super_minhash(elements: np.ndarray, sizes: np.ndarray, n_slots: int) -> np.ndarray:
    """Compute a row of `rank << 32 | fraction` for each consecutive set of hashed `elements`.

    Sets of similar size finish at similar ranks, so they are batched together. Very large sets are
    processed in chunks, since the signature of a union is the slot-wise minimum over its parts.
    """
    n_chunks = -(-sizes // _ELEMENTS_AT_ONCE)
    set_idx = span_indices(n_chunks)
    offsets = span_positions(0, n_chunks) * _ELEMENTS_AT_ONCE
    starts = bounds_of(sizes)[set_idx] + offsets
    lengths = np.minimum(sizes[set_idx] - offsets, _ELEMENTS_AT_ONCE)
    signatures = np.full((len(sizes), n_slots), _EMPTY_SLOT, np.uint64)
    order = lengths.argsort()
    for chunks in (order[part] for part in slices(lengths[order], _ELEMENTS_AT_ONCE)):
        batch_elements = elements[span_positions(starts[chunks], lengths[chunks])]
        minima = _compute_slot_minima(batch_elements, lengths[chunks], n_slots)
        signatures[set_idx[chunks]] = np.minimum(signatures[set_idx[chunks]], minima)
    return signatures


def _compute_slot_minima(
    rng_states: np.ndarray, sizes: np.ndarray, n_slots: int
) -> np.ndarray:
    """Compute slot minima rank by rank, running one Fisher-Yates shuffle seeded by each element."""
    minima = np.full((len(sizes), n_slots), _EMPTY_SLOT, np.uint64)
    permutations = np.tile(
        np.arange(n_slots, dtype=np.min_scalar_type(n_slots - 1)), len(rng_states)
    )
    perm_starts = np.arange(len(rng_states)) * n_slots
    row_starts = span_indices(sizes) * n_slots
    active_sets = np.arange(len(sizes))
    for rank in range(n_slots):
        rng_states = rng_states + GOLDEN_GAMMA
        draws = mix64(rng_states)
        swap_idx = (
            perm_starts + rank + ((draws >> 32) * (n_slots - rank) >> 32).view(np.int64)
        )
        slots = permutations[swap_idx]
        permutations[swap_idx] = permutations[perm_starts + rank]
        np.minimum.at(
            minima.ravel(), row_starts + slots, draws & 0xFFFFFFFF | rank << 32
        )
        is_active = minima[active_sets].max(axis=1) == _EMPTY_SLOT
        if not is_active.any():
            break
        if not is_active.all():
            keep_mask = np.repeat(is_active, sizes[active_sets])
            active_sets = active_sets[is_active]
            rng_states = rng_states[keep_mask]
            perm_starts = perm_starts[keep_mask]
            row_starts = row_starts[keep_mask]
    return minima


@dataclass(frozen=True)
class LshBanding:
    """Candidates must match in all `width` slots of a band and `least_agreeing` slots overall."""

    n_slots: int
    width: int
    least_agreeing: int

    @classmethod
    def of(cls, threshold: Fraction, n_slots: int, miss_chance: float) -> LshBanding:
        """Return the strictest banding with a false negative rate of at most `miss_chance`.

        The rate is computed for a pair exactly at `threshold`, assuming independent slots.
        """
        miss_rates = {
            width: (1 - float(threshold) ** width) ** (n_slots // width)
            for width in range(1, n_slots + 1)
        }
        width = max(
            (w for w, rate in miss_rates.items() if rate <= miss_chance), default=0
        )
        if not width or miss_chance >= 1:
            raise ValueError(
                f"{n_slots} slots cannot give a miss_chance of {miss_chance}"
            )
        binomial_pmf = (
            float(
                math.comb(n_slots, n) * threshold**n * (1 - threshold) ** (n_slots - n)
            )
            for n in range(n_slots)
        )
        miss_budget = miss_chance - miss_rates[width]
        return cls(
            n_slots,
            width,
            sum(tail <= miss_budget for tail in itertools.accumulate(binomial_pmf)),
        )

    @property
    def n_bands(self) -> int:
        return self.n_slots // self.width

    def buckets_sql(self, signature: str) -> str:
        """Build a SQL array expression with one hash per band of a binary signature."""
        n_bytes = self.width * SLOT_DTYPE().itemsize
        starts = range(1, self.n_bands * n_bytes, n_bytes)
        hashes = (
            f"xxhash64({pos}, substring({signature}, {pos}, {n_bytes}))"
            for pos in starts
        )
        return f"array({', '.join(hashes)})"

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of a task's in-memory signatures, analogous to `buckets_sql`."""
        keys = np.zeros((len(signatures), self.n_bands), np.uint64)
        for slot in range(self.width):
            keys = mix64(
                keys + signatures[:, slot : self.n_bands * self.width : self.width]
            )
        return keys
