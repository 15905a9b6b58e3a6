"""Detect license notices in documents with an exact set-similarity join against templates.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A token is a word
n-gram, so matching is sensitive to word order. By default, a block of text ends at a blank line, or
at a line break after `.`, `!` or `?`, so line-wrapped sentences are not split. A block matches a
template if it contains at least a given fraction of the template's distinct tokens.

Tokens are sorted by ascending corpus frequency. Prefix, length and positional filters
(Xiao et al., 2008) then prune the candidate pairs before verification, with no false negatives.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro.llm.arrays import (
    bounds_of,
    changes,
    lookup_sorted_keys,
    mix64,
    span_indices,
    find_equal_runs,
    span_positions,
    to_lists,
    to_struct,
)
from kentro.llm.corpus import add_columns, column
from kentro.llm.license_notices import PHRASES, TEMPLATES
from kentro.llm.texts import ALPHANUMERIC_TABLE, TextBuffer, WordSpans, text_chunks

# Templates are serialized with the query plan. This limit fits every known license in full.
MAX_TEMPLATE_TOKENS = 2**21

# For each block type, the characters after which a line break ends the block.
_BLOCK_DELIMITERS = {"notice": b".!?\n", "paragraph": b"\n", "document": b""}

_RESULT_SCHEMA = (
    "n_words long, mentions array<struct<label string, word long>>, "
    "matches array<struct<label string, template int, start long, end long, containment double, "
    "outranked boolean>>"
)
_LOW_32_MASK = 0xFFFFFFFF


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.9,
    *,
    token_words: int = 3,
    block: Literal["notice", "paragraph", "document"] = "notice",
    phrases: Sequence[tuple[str, str]] = PHRASES,
    text: str = "text",
) -> DataFrame:
    """Add `n_words`, `matches` against the `(label, text)` templates, and phrase `mentions`.

    Each match holds the template's `label` and index, the block's `start` and `end` as UTF-8 byte
    offsets, and the `containment` score; tied templates are all returned. Each mention holds its
    `label` and the index of its first `word`. Rows are scanned independently and without
    truncation. Null or empty text yields zero words and empty arrays. Existing columns with the
    output names are overwritten.

    A match is `outranked`, and should not be used to identify the license, if a template with a
    different label covers all of its matched tokens in the same block and has either more matched
    tokens or higher containment. This keeps "CC BY-NC-ND" from also counting as "CC BY-NC". Each
    token spans `token_words` words, and every template must have at least that many.

    Matches cannot span blocks. For longer templates, set `block` to "paragraph", which splits only
    on blank lines, or to "document" to match full license texts.

    The texts are read twice, once to count tokens and once to join, and are never shuffled.
    """
    if not 0 < threshold <= 1 or block not in _BLOCK_DELIMITERS:
        raise ValueError(
            f"threshold must be in (0, 1], and block one of {', '.join(_BLOCK_DELIMITERS)}"
        )
    vocabulary = _Vocabulary([template for _, template in templates], token_words)
    phrase_vocabulary = _Vocabulary([phrase for _, phrase in phrases], token_words=1)
    text_df = docs.select(column(text).cast("string").alias("text"))
    frequencies = _count_block_frequencies(text_df, vocabulary, block)
    index = _TemplateIndex(vocabulary.spelled, frequencies, threshold)
    template_labels, phrase_labels = (
        pa.array([label for label, _ in pairs], pa.string())
        for pairs in (templates, phrases)
    )

    def scan_batch(texts: pa.Array) -> pa.StructArray:
        chunk = _TokenizedChunk.of(texts, block)
        return to_struct(
            n_words=chunk.words.counts,
            mentions=_find_phrase_mentions(chunk, phrase_vocabulary, phrase_labels),
            matches=_find_template_matches(chunk, vocabulary, index, template_labels),
        )

    return add_columns(docs, scan_batch, _RESULT_SCHEMA, column(text))


class _TokenizedChunk(NamedTuple):
    """A batch of texts with word spans, word hashes and the first word index of each block."""

    texts: TextBuffer
    words: WordSpans
    hashes: np.ndarray
    block_bounds: np.ndarray

    @classmethod
    def of(cls, values: pa.Array, block: str) -> _TokenizedChunk:
        texts = TextBuffer.of(values)
        words = texts.words(ALPHANUMERIC_TABLE)
        newlines = np.flatnonzero(texts.data == ord("\n"))
        preceding_bytes = texts.data[
            newlines - 1 - (texts.data[newlines - 1] == ord("\r"))
        ]
        block_ends = newlines[np.isin(preceding_bytes, list(_BLOCK_DELIMITERS[block]))]
        block_bounds = np.union1d(words.starts.searchsorted(block_ends), words.bounds)
        return cls(texts, words, words.hashes(), block_bounds)

    def tokens(self, n_words: int) -> np.ndarray:
        """Hash every n-gram of `n_words` words, including those that cross a block boundary."""
        ngram_hashes = self.hashes
        for offset in range(1, n_words):
            ngram_hashes = mix64(ngram_hashes[:-1]) + self.hashes[offset:]
        return ngram_hashes


class _Vocabulary:
    """The distinct tokens of the templates or phrases. Only these can contribute to an overlap."""

    def __init__(self, texts: list[str], token_words: int):
        chunk = _TokenizedChunk.of(pa.array(texts, pa.string()), "document")
        counts = chunk.words.counts - token_words + 1
        if token_words < 1 or (counts < 1).any() or counts.sum() > MAX_TEMPLATE_TOKENS:
            raise ValueError(
                f"templates need a token each, and {MAX_TEMPLATE_TOKENS} at most"
            )
        token_hashes = chunk.tokens(token_words)[
            span_positions(chunk.words.bounds[:-1], counts)
        ]
        self.hashes, tokens = np.unique(token_hashes, return_inverse=True)
        self.spelled = np.split(tokens, bounds_of(counts)[1:])[:-1]
        self._token_words = token_words

    def block_sets(self, chunk: _TokenizedChunk, ranks: np.ndarray) -> np.ndarray:
        """Return each block's token set as sorted, distinct `block << 32 | token rank` entries."""
        starts, tokens = lookup_sorted_keys(
            self.hashes, chunk.tokens(self._token_words)
        )
        blocks = chunk.block_bounds.searchsorted(starts, "right") - 1
        is_within_block = starts + self._token_words <= chunk.block_bounds[blocks + 1]
        entries = np.sort((blocks << 32 | ranks[tokens])[is_within_block])
        return entries[changes(entries)]


def _count_block_frequencies(
    texts: DataFrame, vocabulary: _Vocabulary, block: str
) -> np.ndarray:
    """Count how many blocks in the corpus contain each vocabulary token."""
    tokens = np.arange(len(vocabulary.hashes))

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(tokens)
        for batch in batches:
            for rows in text_chunks(batch["text"]):
                entries = vocabulary.block_sets(
                    _TokenizedChunk.of(batch["text"][rows], block), tokens
                )
                counts += np.bincount(entries & _LOW_32_MASK, minlength=len(tokens))
        yield pa.record_batch({"token": tokens[counts > 0], "n": counts[counts > 0]})

    counts_df = (
        texts.mapInArrow(count_tokens, "token long, n long")
        .groupBy("token")
        .agg(F.sum("n"))
    )
    seen_tokens, totals = (values.to_numpy() for values in counts_df.toArrow().columns)
    return np.bincount(seen_tokens, totals, len(tokens))


class _TemplateIndex:
    """Templates stored as sorted sets of token ranks, with an inverted index of their prefixes."""

    def __init__(
        self,
        template_tokens: list[np.ndarray],
        frequencies: np.ndarray,
        threshold: float,
    ):
        self.ranks = np.argsort(np.argsort(frequencies, kind="stable"))
        sets = [np.unique(self.ranks[tokens]) for tokens in template_tokens]
        min_containment = Fraction(threshold).limit_denominator()
        self.sizes = np.array([len(ranks) for ranks in sets], np.int64)
        self._needed = np.array(
            [math.ceil(min_containment * len(ranks)) for ranks in sets], np.int64
        )
        self._sets = sets
        self._members = np.concatenate([np.zeros(0, np.int64), *sets])
        templates = span_indices(self.sizes)
        # A token is in the prefix if it and the tokens after it can still reach the minimum overlap.
        remaining = self.sizes[templates] - span_positions(0, self.sizes)
        prefix = np.flatnonzero(remaining >= self._needed[templates])
        self._postings = templates[
            prefix[np.argsort(self._members[prefix], kind="stable")]
        ]
        self._n_postings = np.bincount(
            self._members[prefix], minlength=len(frequencies)
        )

    def join(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block, template and overlap size of every match in the given block sets."""
        _, block_sizes = find_equal_runs(entries >> 32)
        sizes = np.repeat(block_sizes, block_sizes)
        positions = span_positions(0, block_sizes)
        ranks = entries & _LOW_32_MASK
        hits = np.flatnonzero(self._n_postings[ranks])
        counts = self._n_postings[ranks[hits]]
        templates = self._postings[
            span_positions(bounds_of(self._n_postings)[ranks[hits]], counts)
        ]
        hits = np.repeat(hits, counts)
        min_overlaps = self._needed[templates]
        length_mask = sizes[hits] >= min_overlaps
        position_mask = positions[hits] <= sizes[hits] - min_overlaps
        pairs = np.unique(
            (entries[hits] & ~_LOW_32_MASK | templates)[length_mask & position_mask]
        )
        blocks = pairs >> 32
        templates = pairs & _LOW_32_MASK
        overlaps = self._overlaps(entries, blocks, templates)
        is_match = overlaps >= self._needed[templates]
        return blocks[is_match], templates[is_match], overlaps[is_match]

    def outranked(
        self,
        entries: np.ndarray,
        blocks: np.ndarray,
        templates: np.ndarray,
        labels: np.ndarray,
    ) -> np.ndarray:
        """Flag matches subsumed by a better match with a different label in the same block."""
        is_outranked = np.zeros(len(blocks), bool)
        for block in np.unique(blocks[changes(labels) & ~changes(blocks)]):
            start, end = entries.searchsorted([block << 32, block + 1 << 32])
            block_tokens = set(entries[start:end] & _LOW_32_MASK)
            scores = {}
            for match in range(*blocks.searchsorted([block, block + 1])):
                tokens = self._sets[templates[match]]
                scores[match] = block_tokens.intersection(tokens), -len(tokens)
            for i, j in itertools.permutations(scores, 2):
                # Sets compare by inclusion; if they are equal, the smaller template scores higher.
                is_outranked[i] |= labels[i] != labels[j] and scores[i] < scores[j]
        return is_outranked

    def _overlaps(
        self, entries: np.ndarray, blocks: np.ndarray, templates: np.ndarray
    ) -> np.ndarray:
        sizes = self.sizes[templates]
        token_ranks = self._members[
            span_positions(bounds_of(self.sizes)[templates], sizes)
        ]
        lookup_keys = np.repeat(blocks, sizes) << 32 | token_ranks
        is_present = entries.searchsorted(lookup_keys, "right") > entries.searchsorted(
            lookup_keys
        )
        return np.bincount(span_indices(sizes)[is_present], minlength=len(sizes))


def _find_template_matches(
    chunk: _TokenizedChunk,
    vocabulary: _Vocabulary,
    index: _TemplateIndex,
    labels: pa.Array,
) -> pa.ListArray:
    entries = vocabulary.block_sets(chunk, index.ranks)
    words = chunk.words
    blocks, templates, overlaps = index.join(entries)
    first_words = chunk.block_bounds[blocks]
    last_words = chunk.block_bounds[blocks + 1] - 1
    n_matches = np.diff(first_words.searchsorted(words.bounds))
    text_offsets = np.repeat(chunk.texts.bounds[:-1], n_matches)
    matches = to_struct(
        label=labels.take(templates),
        template=templates,
        start=words.starts[first_words] - text_offsets,
        end=words.starts[last_words] + words.lengths[last_words] - text_offsets,
        containment=overlaps / index.sizes[templates],
        outranked=index.outranked(
            entries, blocks, templates, np.array(labels)[templates]
        ),
    )
    return to_lists(matches, n_matches)


def _find_phrase_mentions(
    chunk: _TokenizedChunk, phrases: _Vocabulary, labels: pa.Array
) -> pa.ListArray:
    bounds = chunk.words.bounds
    hits = [np.zeros(0, np.int64)]
    known_positions, tokens = lookup_sorted_keys(phrases.hashes, chunk.hashes)
    word_tokens = np.full(bounds[-1], -1)
    word_tokens[known_positions] = tokens
    for phrase_id, phrase in enumerate(phrases.spelled):
        starts = known_positions[tokens == phrase[0]]
        starts = starts[
            starts + len(phrase) <= bounds[bounds.searchsorted(starts, "right")]
        ]
        is_match = (
            word_tokens[starts[:, None] + np.arange(len(phrase))] == phrase
        ).all(axis=1)
        hits.append(starts[is_match] << 32 | phrase_id)
    mentions = np.sort(np.concatenate(hits))
    n_mentions = np.diff((mentions >> 32).searchsorted(bounds))
    word_indices = (mentions >> 32) - np.repeat(bounds[:-1], n_mentions)
    return to_lists(
        to_struct(label=labels.take(mentions & _LOW_32_MASK), word=word_indices),
        n_mentions,
    )
