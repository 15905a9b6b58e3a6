"""Vectorised word splitting and hashing for texts stored in one contiguous UTF-8 byte array."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kentro.llm.arrays import (
    GOLDEN_GAMMA,
    bounds_of,
    mix64,
    span_indices,
    slices,
    span_positions,
)

# Texts are processed in chunks of about this many bytes to limit the size of temporary arrays.
CHUNK_BYTES = 2**20

_SPACE = 0x20
_PREFIX_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that maps the separators to spaces."""
    return bytes(_SPACE if byte in separators else byte for byte in range(256))


# Split words on ASCII whitespace, either preserving case or lowercasing A-Z.
CASE_SENSITIVE_TABLE = _build_translation_table(b" \t\n\v\f\r")
LOWERCASE_TABLE = CASE_SENSITIVE_TABLE.lower()
# Words consist of lowercased ASCII letters, digits and any non-ASCII characters.
ALPHANUMERIC_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
).lower()


@dataclass(frozen=True)
class TextBuffer:
    """Concatenated texts, padded with eight spaces. Text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """Build a buffer from an Arrow string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, values = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(values or b"", np.uint8)[bounds[0] : bounds[-1]]
        return cls(
            np.concatenate([data, np.full(8, _SPACE, np.uint8)]), bounds - bounds[0]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def values(self, dtype: type = np.uint8) -> np.ndarray:
        """Return a view of the concatenated bytes as `dtype`, excluding the padding."""
        return self.data[: self.bounds[-1]].view(dtype)

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return possibly overlapping spans of `data` as an Arrow binary column."""
        span_bytes = pa.LargeListViewArray.from_arrays(
            starts, lengths, self.data
        ).flatten()
        return to_binary(span_bytes.to_numpy(), bounds_of(lengths))

    def words(self, translation_table: bytes) -> WordSpans:
        """Split into words by `CASE_SENSITIVE_TABLE`, `LOWERCASE_TABLE` or `ALPHANUMERIC_TABLE`."""
        data = np.frombuffer(self.data.tobytes().translate(translation_table), np.uint8)
        in_word = data != _SPACE
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        return WordSpans(data, starts, lengths, starts.searchsorted(self.bounds))


@dataclass(frozen=True)
class WordSpans:
    """Word spans in `data`. Spans `bounds[i]:bounds[i + 1]` belong to text `i`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return span_indices(self.counts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view in which element `i` is `data[i:i + 8]` as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def span_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Return the first eight bytes of each span as a zero-padded little-endian uint64."""
    return (
        sliding_uint64_view(data)[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    hashes = mix64(
        span_prefixes(data, starts, lengths) + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_idx = np.flatnonzero(lengths > 8)
    if len(long_idx):
        n_extra = (lengths[long_idx] - 1) // 8
        offsets = 8 * span_positions(1, n_extra)
        span_idx = np.repeat(long_idx, n_extra)
        parts = span_prefixes(
            data, starts[span_idx] + offsets, lengths[span_idx] - offsets
        )
        parts = mix64(parts ^ mix64(offsets.astype(np.uint64)))
        hashes[long_idx] = mix64(
            hashes[long_idx] + np.add.reduceat(parts, bounds_of(n_extra)[:-1])
        )
    return hashes


def to_binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap the bytes between consecutive bounds in a zero-copy Arrow binary column."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def rows_to_binary(matrix: np.ndarray) -> pa.Array:
    """Return the bytes of each matrix row as an Arrow binary column."""
    bounds = np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    return to_binary(matrix.ravel().view(np.uint8), bounds)


def text_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of at most `max_bytes` in total. A longer text gets its own slice."""
    return slices(pc.binary_length(column).fill_null(0).to_numpy(), max_bytes)
