"""Blocked Bloom filters over a vocabulary, sharded by word length (Putze et al., 2007).

A word sets one bit in each of the eight lanes of one block, so a probe reads one cache line. Blocks
are numbered consecutively across filters, and any range can be built and probed independently.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from kentro.llm.arrays import bounds_of, mix64

# Words with at least this many code points share the last filter.
LAST_SHARD = 256

_LANES = 8
BLOCK_BYTES = 8 * _LANES


@dataclass(frozen=True)
class BloomShards:
    """Shard layout: the filter for words of length `i` spans blocks `bounds[i]:bounds[i + 1]`."""

    bounds: np.ndarray

    @classmethod
    def of(cls, n_words: Mapping[int, int], bits_per_letter: float) -> BloomShards:
        """Size the filters. Longer words get more bits, as more edits risk a false positive."""
        n_letters = np.array(
            [length * n_words.get(length, 0) for length in range(LAST_SHARD + 1)]
        )
        return cls(
            bounds_of(
                np.ceil(n_letters * bits_per_letter / (8 * BLOCK_BYTES)).astype(int)
            )
        )

    @property
    def n_blocks(self) -> int:
        return int(self.bounds[-1])

    def shard_of(self, block: int) -> int:
        return int(self.bounds.searchsorted(block, "right")) - 1

    def blocks(self, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each word's block index, or -1 if the vocabulary has no word of that length."""
        shards = np.minimum(lengths, LAST_SHARD)
        sizes = np.diff(self.bounds)[shards]
        offsets = (hashes >> 1).view(np.int64) % np.maximum(sizes, 1)
        return np.where(sizes > 0, self.bounds[shards] + offsets, -1)


@dataclass(frozen=True)
class BloomBlocks:
    """The bits of a contiguous range of blocks, starting at block `first`."""

    first: int
    lanes: np.ndarray

    @classmethod
    def holding(
        cls, block_range: range, blocks: np.ndarray, hashes: np.ndarray
    ) -> BloomBlocks:
        lanes = np.zeros((len(block_range), _LANES), np.uint64)
        bit_hashes = mix64(hashes)
        for lane in range(_LANES):
            np.bitwise_or.at(
                lanes[:, lane],
                blocks - block_range.start,
                _lane_bit_mask(bit_hashes, lane),
            )
        return cls(block_range.start, lanes)

    @classmethod
    def joined(cls, block_range: range, parts: Mapping[int, bytes]) -> BloomBlocks:
        """Assemble serialized parts, keyed by start block. Missing blocks are zero-filled."""
        lanes = np.zeros((len(block_range), _LANES), np.uint64)
        for start_block, data in parts.items():
            part = np.frombuffer(data, np.uint64).reshape(-1, _LANES)
            lanes[start_block - block_range.start :][: len(part)] = part
        return cls(block_range.start, lanes)

    def positives(self, blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of words that map to these blocks and have all their bits set."""
        candidates = np.flatnonzero(
            (blocks >= self.first) & (blocks < self.first + len(self.lanes))
        )
        bit_hashes = mix64(hashes[candidates])
        for lane in range(_LANES):
            is_set = (
                self.lanes[blocks[candidates] - self.first, lane]
                & _lane_bit_mask(bit_hashes, lane)
                > 0
            )
            candidates = candidates[is_set]
            bit_hashes = bit_hashes[is_set]
        return candidates


def _lane_bit_mask(bit_hashes: np.ndarray, lane: int) -> np.ndarray:
    return np.uint64(1) << (bit_hashes >> 6 * lane & 63)
