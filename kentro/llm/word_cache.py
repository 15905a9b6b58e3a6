"""Cache token ids by word to avoid tokenizing the same word repeatedly.

A corpus has far more word repetition than a tokenizer's built-in cache can exploit. As long as no
token spans a word boundary, a text's token ids are the concatenation of its words' token ids.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from kentro.llm.arrays import bounds_of, span_positions
from kentro.llm.texts import TextBuffer, hash_spans, to_binary

# The cache is cleared once its words and token ids exceed this size.
CACHE_BYTES = 64 * 2**20
_HASH_SLOTS = 2**22

Built = TypeVar("Built")
# The concatenated token ids of several texts, and the token count of each text.
Encoded = tuple[np.ndarray, np.ndarray]
WordEncoder = Callable[[pa.Array], Encoded]


def get_vocabulary_path(filename: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter that runs `factory(*args)` once per Python worker and caches it across tasks.

    The arguments are broadcast, so they must not grow with the data.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            pa.default_memory_pool().release_unused()
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


def set_tokenizer_threads(n_threads: int) -> None:
    """Set the thread count of the tokenizers library, which sizes its pool once per process."""
    os.environ["TOKENIZERS_PARALLELISM"] = str(n_threads > 1).lower()
    os.environ["RAYON_NUM_THREADS"] = str(n_threads)


def flatten_token_ids(token_ids: Sequence[Sequence[int]]) -> Encoded:
    counts = np.fromiter(map(len, token_ids), np.int64, len(token_ids))
    return (
        np.fromiter(itertools.chain.from_iterable(token_ids), np.int32, counts.sum()),
        counts,
    )


class WordCache:
    """A cache of token ids by word. Lookups hash the word and compare bytes to detect collisions."""

    def __init__(self, max_bytes: int = CACHE_BYTES):
        self._max_bytes = max_bytes
        self._clear()

    def encode(
        self, texts: TextBuffer, split_mask: np.ndarray, encoder: WordEncoder
    ) -> Encoded:
        """Encode texts word by word, splitting before each byte flagged in `split_mask`."""
        if self._words.n_bytes + self._ids.n_bytes > self._max_bytes:
            self._clear()
        split_mask = split_mask[: texts.bounds[-1] + 1].copy()
        split_mask[texts.bounds] = True
        word_bounds = np.flatnonzero(split_mask)
        words = to_binary(texts.data, word_bounds).dictionary_encode()
        ids, counts = self._ids.take(self._entries(words.dictionary, encoder))
        token_buffer = TextBuffer.of(
            to_binary(ids.view(np.uint8), 4 * bounds_of(counts)).take(words.indices)
        )
        counts = (
            np.diff(token_buffer.bounds[word_bounds.searchsorted(texts.bounds)]) // 4
        )
        return token_buffer.values(np.int32), counts

    def _entries(self, words: pa.Array, encoder: WordEncoder) -> np.ndarray:
        """Return the cache indices of the distinct `words`, encoding and inserting any misses."""
        spans = TextBuffer.of(words)
        slots = (
            hash_spans(spans.data, spans.bounds[:-1], spans.lengths) % _HASH_SLOTS
        ).view(np.int64)
        indices = self._slots[slots]
        cached_words = to_binary(
            self._words.values, self._words.bounds[: self._words.n + 1]
        )
        is_miss = pc.not_equal(cached_words.take(indices), words).to_numpy(
            zero_copy_only=False
        )
        if is_miss.any():
            new_words = words.filter(is_miss)
            self._ids.extend(*encoder(new_words))
            indices[is_miss] = self._slots[slots[is_miss]] = self._words.n + np.arange(
                len(new_words)
            )
            self._words.extend(
                TextBuffer.of(new_words).values(), spans.lengths[is_miss]
            )
        return indices

    def _clear(self) -> None:
        self._slots = np.zeros(_HASH_SLOTS, np.int32)
        self._words, self._ids = (
            _RaggedArray(kind, self._max_bytes) for kind in (np.uint8, np.int32)
        )


class _RaggedArray:
    """An append-only array of variable-length lists, stored contiguously. Entry 0 is empty."""

    def __init__(self, kind: type, capacity_bytes: int):
        # Preallocate: untouched pages use no physical memory, whereas resizing causes fragmentation.
        self.values = np.zeros(capacity_bytes // np.dtype(kind).itemsize, kind)
        self.bounds = np.zeros(2 + capacity_bytes // 8, np.int64)
        self.n = 1

    @property
    def n_bytes(self) -> int:
        return (
            self.bounds[self.n] * self.values.itemsize + self.n * self.bounds.itemsize
        )

    def take(self, indices: np.ndarray) -> Encoded:
        starts = self.bounds[indices]
        lengths = self.bounds[indices + 1] - starts
        return self.values[span_positions(starts, lengths)], lengths

    def extend(self, values: np.ndarray, lengths: np.ndarray) -> None:
        offset = self.bounds[self.n]
        self.values = _write_to_buffer(self.values, offset, values)
        self.bounds = _write_to_buffer(self.bounds, self.n, offset + bounds_of(lengths))
        self.n += len(lengths)


def _write_to_buffer(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Write `values` at offset `start` and return the buffer, reallocating if it is too small."""
    if start + len(values) > len(buffer):
        buffer, old_buffer = np.empty(2 * (start + len(values)), buffer.dtype), buffer
        buffer[:start] = old_buffer[:start]
    buffer[start : start + len(values)] = values
    return buffer
