"""Merkle trees for a batch of texts, stored as flat arrays and built and compared level by level.

See `kentro.llm.merkle` for the node definitions.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kentro.llm.arrays import (
    bounds_of,
    changes,
    from_lists,
    find_equal_runs,
    span_positions,
    to_lists,
    to_struct,
)
from kentro.llm.texts import TextBuffer, to_binary

# Non-root digests are truncated to this many bytes.
DIGEST_BYTES = 16
# Average number of paragraphs per section in text without blank lines or headings.
PARAGRAPHS_PER_SECTION = 8

# Domain separation prefixes prevent a node from being mistaken for one at another level.
_SENTENCE = b"\0"
_PARAGRAPH = b"\1"
_SECTION = b"\2"
_ROOT = b"\3"

# Serialized tree schema. Digests are concatenated; sizes count children, lengths count code points.
TREE_SCHEMA = (
    "root string, section_digests binary, section_sizes array<int>, paragraph_digests binary, "
    "paragraph_sizes array<int>, sentence_digests binary, sentence_lengths array<int>"
)
_TREE_FIELDS = [field.split()[0] for field in TREE_SCHEMA.split(", ")]
_SPANS_TYPE = "array<struct<start long, end long>>"
DIFF_SCHEMA = (
    f"equal boolean, likeness double, removed {_SPANS_TYPE}, added {_SPANS_TYPE}"
)


class TreeLevel(NamedTuple):
    """Each node's digest (one row of bytes) and size (number of children or code points)."""

    digests: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class MerkleForest:
    """Per-tree hex roots and section counts, plus the section, paragraph and sentence levels."""

    roots: pa.Array
    n_sections: np.ndarray
    levels: tuple[TreeLevel, ...]

    @classmethod
    def of(cls, values: pa.Array) -> MerkleForest:
        """Build a tree for each text in a column. Null texts are treated as empty."""
        texts = TextBuffer.of(values)
        # Append a newline to each text so that every sentence ends with a one-byte delimiter.
        data = np.insert(texts.values(), texts.bounds[1:], ord("\n"))
        is_end = data == ord("\n")
        is_punct = np.any([data == punct for punct in b".!?"], axis=0)
        is_end[1:] |= is_punct[:-1] & (data[1:] == ord(" "))
        bounds = np.append(0, np.flatnonzero(is_end) + 1)
        code_point_bounds = bounds - np.flatnonzero(data & 0xC0 == 0x80).searchsorted(
            bounds
        )
        digests = _compute_digests(_SENTENCE, data, bounds[:-1], bounds[1:] - 1)
        sentences = TreeLevel(digests[:, :DIGEST_BYTES], np.diff(code_point_bounds) - 1)

        lines = np.append(0, np.flatnonzero(data[bounds[1:] - 1] == ord("\n")) + 1)
        paragraphs = _parents(_PARAGRAPH, sentences, lines)
        line_bounds = bounds[lines]
        first_lines = line_bounds.searchsorted(texts.bounds + np.arange(len(texts) + 1))
        is_blank = pc.utf8_is_space(
            to_binary(data, line_bounds).view(pa.large_string())
        )
        ends_section = np.array(is_blank) | (
            paragraphs.digests[:, 0] % PARAGRAPHS_PER_SECTION == 0
        )
        headings = np.flatnonzero(data[line_bounds[:-1]] == ord("#"))
        section_bounds = np.unique(
            np.concatenate([first_lines, headings, np.flatnonzero(ends_section) + 1])
        )
        sections = _parents(_SECTION, paragraphs, section_bounds)

        roots = _parents(
            _ROOT,
            sections,
            section_bounds.searchsorted(first_lines),
            sha256().digest_size,
        )
        hex_roots = pa.array(
            [root.tobytes().hex() for root in roots.digests], pa.string()
        )
        return cls(hex_roots, roots.sizes, (sections, paragraphs, sentences))

    @classmethod
    def load(cls, trees: pa.StructArray) -> MerkleForest:
        """Deserialize a `TREE_SCHEMA` column. A null tree has a null root and no nodes."""
        roots, *fields = trees.flatten()
        levels = (
            TreeLevel(
                TextBuffer.of(digests).values().reshape(-1, DIGEST_BYTES),
                sizes.flatten().to_numpy(),
            )
            for digests, sizes in zip(fields[::2], fields[1::2], strict=True)
        )
        return cls(roots, from_lists(fields[1])[1], tuple(levels))

    def store(self) -> pa.StructArray:
        """Serialize the trees to a `TREE_SCHEMA` column."""
        fields = [self.roots]
        for (digests, sizes), bounds in zip(
            self.levels, self._tree_bounds(), strict=True
        ):
            fields.append(to_binary(digests.ravel(), DIGEST_BYTES * bounds))
            fields.append(to_lists(sizes, np.diff(bounds)))
        return pa.StructArray.from_arrays(fields, _TREE_FIELDS)

    def differences(self, old_idx: np.ndarray, new_idx: np.ndarray) -> pa.StructArray:
        """Diff each pair of trees into a `DIFF_SCHEMA` row, traversing only unmatched subtrees."""
        equal = pc.equal(self.roots.take(old_idx), self.roots.take(new_idx))
        # Pair i has its old tree in slot 2i and its new tree in slot 2i + 1.
        trees = np.stack([old_idx, new_idx], axis=1).ravel()
        slots = np.flatnonzero(np.repeat(~np.array(equal.fill_null(True)), 2))
        nodes, sizes = trees[slots], self.n_sections
        for level in self.levels:
            slots = np.repeat(slots, sizes[nodes])
            nodes = span_positions(bounds_of(sizes)[nodes], sizes[nodes])
            sizes = level.sizes
            unmatched = _mark_unmatched_nodes(slots, level.digests[nodes])
            slots, nodes = slots[unmatched], nodes[unmatched]

        # Weight each sentence by its length plus one, so that empty sentences count too.
        starts = bounds_of(sizes + 1)
        offsets = starts[self._tree_bounds()[-1]]
        diff_sizes = np.bincount(slots // 2, sizes[nodes] + 1, len(old_idx))
        fields = [
            equal,
            1 - diff_sizes / (np.diff(offsets)[old_idx] + np.diff(offsets)[new_idx]),
        ]
        run_starts, run_lengths = find_equal_runs(nodes - np.arange(len(nodes)), slots)
        slots = slots[run_starts]
        run_starts = nodes[run_starts]
        spans = starts[[run_starts, run_starts + run_lengths]] - offsets[trees[slots]]
        for mask in (slots % 2 == 0, slots % 2 == 1):
            structs = to_struct(start=spans[0, mask], end=spans[1, mask] - 1)
            fields.append(
                to_lists(structs, np.bincount(slots[mask] // 2, minlength=len(old_idx)))
            )
        names = ["equal", "likeness", "removed", "added"]
        return pa.StructArray.from_arrays(fields, names, mask=equal.is_null())

    def _tree_bounds(self) -> list[np.ndarray]:
        """Return, per level, each tree's starting node offset followed by the final end offset."""
        child_counts = [self.n_sections, *(level.sizes for level in self.levels[:-1])]
        return [
            *itertools.accumulate(
                map(bounds_of, child_counts), lambda acc, bounds: bounds[acc]
            )
        ]


def _compute_digests(
    prefix: bytes, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    content = data.tobytes()
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    digests = b"".join(
        [sha256(prefix + content[start:end]).digest() for start, end in spans]
    )
    return np.frombuffer(digests, np.uint8).reshape(-1, sha256().digest_size)


def _parents(
    prefix: bytes, children: TreeLevel, bounds: np.ndarray, n_bytes: int = DIGEST_BYTES
) -> TreeLevel:
    offsets = DIGEST_BYTES * bounds
    return TreeLevel(
        _compute_digests(prefix, children.digests, offsets[:-1], offsets[1:])[
            :, :n_bytes
        ],
        np.diff(bounds),
    )


def _mark_unmatched_nodes(slots: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Match equal digests within each pair in order of occurrence and flag the unmatched nodes."""
    keys = np.stack([*digests.view(np.int64).T, slots // 2])
    order = np.lexsort(keys)
    groups = np.cumsum(changes(*keys[:, order])) - 1
    sides = slots[order] % 2
    counts = np.bincount(2 * groups + sides, minlength=2 * len(slots))
    unmatched = np.empty(len(slots), bool)
    unmatched[order] = span_positions(0, counts) >= counts[2 * groups + 1 - sides]
    return unmatched
