"""Hash every single-letter edit of many words without building the edited strings.

A word's hash is the sum of its (letter, position) hashes, so the hash of an edit can be derived in
constant time regardless of word length. A letter is a Unicode code point.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kentro.llm.arrays import (
    GOLDEN_GAMMA,
    bounds_of,
    changes,
    mix64,
    span_indices,
    slices,
    span_positions,
)

# Sentinel replacement letter that marks a deletion.
NO_LETTER = -1

_EDITS_PER_BATCH = 2**17


class Edits(NamedTuple):
    """A batch of edits that replace position `places` of word `rows` with `letters`.

    `hashes` and `lengths` describe the edited words.
    """

    rows: np.ndarray
    places: np.ndarray
    letters: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray


class EncodedWords:
    """A column of words encoded as a flat array of code points."""

    def __init__(self, words: pa.Array):
        self._words = words.to_pylist()
        self._letters = code_points("".join(self._words))
        self.lengths = np.fromiter(map(len, self._words), np.int64, len(words))
        self._bounds = bounds_of(self.lengths)
        self._rows, self._places = span_indices(self.lengths), span_positions(
            0, self.lengths
        )
        self._terms = _terms(self._letters, self._places)
        self.hashes = np.diff(_prefix_sums(self._terms)[self._bounds])

    def edits(self, alphabet: np.ndarray) -> Iterator[Edits]:
        """Yield edits that cover each pair of words at edit distance 1 in exactly one direction.

        Insertions are covered by deletions from the other word. A letter is substituted only with
        earlier letters in `alphabet`, so ordering it by descending frequency keeps edit counts low.
        """
        yield self._deletions()
        order = alphabet.argsort()
        n_earlier = order[alphabet.searchsorted(self._letters, sorter=order)]
        partial_hashes = self.hashes[self._rows] - self._terms
        for batch in slices(n_earlier, _EDITS_PER_BATCH):
            indices = batch.start + span_indices(n_earlier[batch])
            rows = self._rows[indices]
            positions = self._places[indices]
            letters = alphabet[span_positions(0, n_earlier[batch])]
            hashes = partial_hashes[indices] + _terms(letters, positions)
            yield Edits(rows, positions, letters, hashes, self.lengths[rows])

    def spell(self, edits: Edits, selected: np.ndarray) -> pa.Array:
        """Apply the selected edits and return the resulting words."""
        edited_words = []
        for row, pos, letter in zip(
            *(field[selected].tolist() for field in edits[:3]), strict=True
        ):
            word = self._words[row]
            replacement = "" if letter == NO_LETTER else chr(letter)
            edited_words.append(word[:pos] + replacement + word[pos + 1 :])
        return pa.array(edited_words, pa.string())

    def _deletions(self) -> Edits:
        """Return deletions of only the first letter of each run, as the rest give the same word."""
        indices = np.flatnonzero(changes(self._letters, self._rows))
        rows = self._rows[indices]
        sums = _prefix_sums(self._terms)
        shifted_sums = _prefix_sums(_terms(self._letters, self._places - 1))
        prefix = sums[indices] - sums[self._bounds[rows]]
        suffix = shifted_sums[self._bounds[rows + 1]] - shifted_sums[indices + 1]
        letters = np.full(len(indices), NO_LETTER)
        return Edits(
            rows,
            self._places[indices],
            letters,
            prefix + suffix,
            self.lengths[rows] - 1,
        )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)


def _terms(letters: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return mix64((positions << 21 | letters).view(np.uint64) + GOLDEN_GAMMA)


def _prefix_sums(terms: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), terms.cumsum()])
