"""Exact removal of repeated passages, using a suffix array sorted on the first `width` bytes.

A byte is repeated if it lies in a window of `width` bytes that also occurs earlier: in a document
with a smaller id, or at an earlier offset in the same document. Windows never cross document
boundaries, and all are evaluated against the original input. Duplicates are found by exact byte
comparison in `kentro.llm.suffix_sort`.

The suffix array is partitioned by the anchors from `kentro.llm.anchors`:

1. Only the anchors are shuffled. A window with a unique anchor cannot have a duplicate.
2. Each task sorts and deduplicates the candidate windows in its own texts, forwarding only the
   first occurrence of each. Few copies of a passage are shuffled, however often it is repeated.
3. The remaining runs are shuffled by anchor along with their bytes, then sorted. To avoid skew, the
   windows of a hot anchor are partitioned individually by a hash of their full content.

Both operators handle edge cases the same way. Null text is treated as empty, and there is no limit
on text length. Rows with the same id are deduplicated, keeping the greatest text. Rows with a null
id have no position in the ordering, so they lose no bytes and cause no removals from other rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, octet_length, size

from kentro.llm.anchors import compute_anchor_runs, mean_run_length
from kentro.llm.arrays import (
    bounds_of,
    changes,
    from_lists,
    mix64,
    span_indices,
    find_equal_runs,
    slices,
    span_positions,
    stable_argsort,
    to_lists,
    to_struct,
)
from kentro.llm.corpus import (
    add_columns,
    broadcast_if_small,
    column,
    select_id_and_text,
    materialize_result,
    deduplicate_by_id,
    temp_column_name,
    working_space,
)
from kentro.llm.packs import SHUFFLE_CHUNK_BYTES, PackedShuffle, bucket_count
from kentro.llm.suffix_sort import mark_duplicate_windows
from kentro.llm.texts import TextBuffer, hash_spans, text_chunks, to_binary

ANCHORS_PER_BUCKET = 2**20
BYTES_PER_BUCKET = 16 * 2**20

# An anchor with at least this many runs is hot. The most frequent ones are shipped with the query
# plan, at four bytes each; any beyond the limit are simply not split across buckets.
HOT_RUN_THRESHOLD = 4096
MAX_HOT_ANCHORS = 2**21

# Approximate number of windows sorted per batch, chosen so the arrays fit in the CPU cache.
_SORT_BATCH_SIZE = 2**16

# The high 32 bits of an anchor select the run's bucket; the low 32 bits are its key in that bucket.
_RUN_FIELDS = {"doc_ids": np.int64, "starts": np.int32, "keys": np.uint32}


def find_repeated_spans(
    docs: DataFrame,
    width: int = 100,
    *,
    key: str = "doc_id",
    text: str = "text",
    hot_runs: int = HOT_RUN_THRESHOLD,
) -> DataFrame:
    """Return `doc_id`, `start` and `end` for every maximal span of repeated UTF-8 bytes."""
    docs = deduplicate_by_id(select_id_and_text(docs, key, text), "doc_id", "text")
    return _materialize_repeated_spans(docs, width, hot_runs).select(
        "doc_id", inline("spans")
    )


def remove_repeats(
    docs: DataFrame,
    width: int = 100,
    *,
    whole_characters: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add the columns `kept` (the non-repeated bytes), `n_bytes`, `n_removed` and `n_spans`.

    Existing columns with these names are overwritten. With `whole_characters`, a character is
    removed if any of its bytes is repeated, so that `kept` is valid UTF-8.
    """
    docs = deduplicate_by_id(docs, key, text)
    join_key = temp_column_name()
    spans_col = temp_column_name()
    spans_df = _broadcast_spans_if_small(
        _materialize_repeated_spans(
            select_id_and_text(docs, key, text), width, HOT_RUN_THRESHOLD
        )
    )
    return add_columns(
        docs.join(
            spans_df.toDF(join_key, spans_col), column(key) == col(join_key), "left"
        ),
        partial(_remove_spans, whole_characters=whole_characters),
        "kept binary, n_bytes long, n_removed long, n_spans long",
        column(text),
        col(spans_col),
    ).drop(join_key, spans_col)


def _materialize_repeated_spans(
    docs: DataFrame, width: int, hot_runs: int
) -> DataFrame:
    """Materialize a table of sorted repeated `spans` for each `doc_id` that has any."""
    if width < 1:
        raise ValueError("width must be positive")
    spark = docs.sparkSession
    run_length = mean_run_length(width)
    docs = docs.filter(col("doc_id").isNotNull() & (octet_length("text") >= width))
    n_runs = int((docs.agg(F.sum(octet_length("text"))).first()[0] or 0) / run_length)
    n_buckets = bucket_count(spark, n_runs, ANCHORS_PER_BUCKET)
    collector = _SpanCollector(
        PackedShuffle(n_buckets, doc_ids=np.int64, starts=np.int32, ends=np.int32),
        width,
    )
    with working_space(spark) as scratch:
        anchor_shuffle = PackedShuffle(
            n_buckets, **_RUN_FIELDS, counts=np.uint16, weights=np.int32
        )
        filtered_df = scratch.materialize(
            _SharedAnchorFilter(anchor_shuffle, collector, hot_runs).apply(docs)
        )
        hot_df = filtered_df.filter("hot IS NOT NULL").orderBy(desc("n_runs"), "hot")
        hot_keys = np.sort(
            hot_df.limit(MAX_HOT_ANCHORS).select("hot").toArrow()["hot"].to_numpy()
        )
        shared_df = scratch.materialize(
            collector.merge(filtered_df.filter("hot IS NULL"))
        )
        n_bytes = (
            shared_df.select(inline("spans")).selectExpr("sum(end - start)").first()[0]
            or 0
        )
        n_buckets = bucket_count(
            spark, int(n_bytes * (1 + width / run_length)), BYTES_PER_BUCKET
        )
        window_shuffle = PackedShuffle(
            n_buckets,
            **_RUN_FIELDS,
            counts=np.int32,
            is_settled=np.bool_,
            content=bytes,
        )
        repeats_df = _RepeatedWindowFinder(window_shuffle, collector, hot_keys).apply(
            docs.join(_broadcast_spans_if_small(shared_df), "doc_id")
        )
        return materialize_result(collector.merge(repeats_df), "repeats")


def _broadcast_spans_if_small(spans_df: DataFrame) -> DataFrame:
    return broadcast_if_small(spans_df, 24 + 32 * size("spans"))


def _distribute_chunks_by_id(
    docs: DataFrame,
    pack_chunk: Callable[[pa.RecordBatch], pa.RecordBatch],
    shuffle: PackedShuffle,
) -> DataFrame:
    """Sort each partition by document id and pack it into shuffle buckets, one chunk at a time.

    Sorting lets a task identify its first occurrences and keeps its output deterministic on retry.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                pack_chunk(batch[rows])
                for rows in text_chunks(batch["text"], SHUFFLE_CHUNK_BYTES)
            )

    return docs.sortWithinPartitions("doc_id").mapInArrow(pack_batches, shuffle.schema)


@dataclass(frozen=True)
class _SpanCollector:
    """Converts runs of windows to byte spans and groups them by document."""

    packs: PackedShuffle
    width: int

    def deal(
        self, doc_ids: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        shuffle_keys = mix64(doc_ids.view(np.uint64))
        ends = starts + counts + self.width - 1
        return pa.table(
            self.packs.deal(shuffle_keys, doc_ids=doc_ids, starts=starts, ends=ends)
        )

    def merge(self, packed_df: DataFrame) -> DataFrame:
        """Return each document's sorted `spans`, merging any that overlap or are adjacent."""
        schema = "doc_id long, spans array<struct<start int, end int>>"
        return self.packs.reduce(packed_df, self._merge_bucket, schema)

    @staticmethod
    def _merge_bucket(
        doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Table:
        unique_ids, rows = np.unique(doc_ids, return_inverse=True)
        starts = np.sort(rows << 32 | starts)
        ends = np.sort(rows << 32 | ends)
        has_gap = starts[1:] > ends[:-1]
        starts = starts[np.append(True, has_gap)]
        ends = ends[np.append(has_gap, True)]
        spans = to_struct(start=starts.astype(np.int32), end=ends.astype(np.int32))
        return pa.table(
            {"doc_id": unique_ids, "spans": to_lists(spans, np.bincount(starts >> 32))}
        )


@dataclass(frozen=True)
class _SharedAnchorFilter:
    """Step 1: finds runs whose anchor occurs more than once, and detects hot anchors."""

    packs: PackedShuffle
    spans: _SpanCollector
    hot_runs: int

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return rows of packed spans, plus rows with each hot anchor's `hot` key and `n_runs`."""
        schema = f"{self.spans.packs.schema}, hot long, n_runs long"
        return self.packs.reduce(
            _distribute_chunks_by_id(docs, self._deal, self.packs), self._count, schema
        )

    def _deal(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Partition a chunk's runs, sending only the first run per anchor to that anchor's bucket.

        The remaining runs are already known to share an anchor and are partitioned by document id.
        """
        texts = TextBuffer.of(docs["text"])
        positions, counts, anchors, weights = compute_anchor_runs(
            texts, self.spans.width
        )
        rows = texts.bounds.searchsorted(positions, "right") - 1
        doc_ids = docs["doc_id"].to_numpy()[rows]
        return self.packs.deal(
            np.where(weights > 0, anchors, mix64(doc_ids.view(np.uint64))) >> 32,
            doc_ids=doc_ids,
            starts=positions - texts.bounds[rows],
            keys=anchors,
            counts=counts,
            weights=weights,
        )

    def _count(
        self,
        doc_ids: np.ndarray,
        starts: np.ndarray,
        keys: np.ndarray,
        counts: np.ndarray,
        weights: np.ndarray,
    ) -> pa.Table:
        order = stable_argsort(keys)
        group_starts, group_sizes = find_equal_runs(keys[order])
        n_runs = np.add.reduceat(weights[order], group_starts, dtype=np.int64)
        is_shared = weights == 0
        is_shared[order[np.repeat(n_runs > 1, group_sizes)]] = True
        key_counts = pa.table(
            {"hot": keys[order[group_starts]].astype(np.int64), "n_runs": n_runs}
        )
        shared_spans = self.spans.deal(
            doc_ids[is_shared], starts[is_shared], counts[is_shared]
        )
        tables = [shared_spans, key_counts.filter(n_runs >= self.hot_runs)]
        return pa.concat_tables(tables, promote_options="default")


@dataclass(frozen=True)
class _RepeatedWindowFinder:
    """Steps 2 and 3: finds the repeated windows within each document's candidate `spans`."""

    packs: PackedShuffle
    spans: _SpanCollector
    hot_keys: np.ndarray

    def apply(self, docs: DataFrame) -> DataFrame:
        packed_df = _distribute_chunks_by_id(docs, self._deal, self.packs)
        return self.packs.reduce(packed_df, self._sort_bucket, self.spans.packs.schema)

    def _deal(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Pack a chunk's runs. Known duplicates omit their bytes and are partitioned by doc id."""
        texts, (flat_spans, n_spans) = TextBuffer.of(docs["text"]), from_lists(
            docs["spans"]
        )
        starts, ends = (
            field.to_numpy().astype(np.int64) for field in flat_spans.flatten()
        )
        passages = TextBuffer.of(
            texts.excerpts(texts.bounds[span_indices(n_spans)] + starts, ends - starts)
        )
        column_chunks = zip(*self._settle(passages), strict=True)
        positions, counts, shuffle_keys, is_duplicate = map(
            np.concatenate, column_chunks
        )
        passage_idx = passages.bounds.searchsorted(positions, "right") - 1
        doc_ids = np.repeat(docs["doc_id"].to_numpy(), n_spans)[passage_idx]
        return self.packs.deal(
            np.where(is_duplicate, mix64(doc_ids.view(np.uint64)), shuffle_keys) >> 32,
            doc_ids=doc_ids,
            starts=positions - passages.bounds[passage_idx] + starts[passage_idx],
            keys=shuffle_keys,
            counts=counts,
            is_settled=is_duplicate,
            content=passages.excerpts(
                positions, ~is_duplicate * (counts + self.spans.width - 1)
            ),
        )

    def _settle(self, passages: TextBuffer) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield run positions, window counts, shuffle keys and a mask of in-chunk duplicates."""
        width = self.spans.width
        positions, counts, anchors, weights = compute_anchor_runs(passages, width)
        keys = anchors.astype(np.uint32)
        is_hot = self.hot_keys.searchsorted(keys) < self.hot_keys.searchsorted(
            keys, "right"
        )
        skip_sort = (weights == 1) & ~is_hot
        yield positions[skip_sort], counts[skip_sort], anchors[skip_sort], np.zeros(
            skip_sort.sum(), bool
        )
        runs_to_sort = np.flatnonzero(~skip_sort)[stable_argsort(keys[~skip_sort])]
        for runs in (
            runs_to_sort[part]
            for part in slices(counts[runs_to_sort], _SORT_BATCH_SIZE)
        ):
            windows = span_positions(positions[runs], counts[runs])
            run_idx = np.repeat(runs, counts[runs])
            is_duplicate = mark_duplicate_windows(passages.data, windows, width)
            shuffle_keys = anchors[run_idx] * ~is_duplicate
            needs_hash = is_hot[run_idx] & ~is_duplicate
            shuffle_keys[needs_hash] = hash_spans(
                passages.data, windows[needs_hash], np.full(needs_hash.sum(), width)
            )
            group_starts, lengths = find_equal_runs(run_idx, shuffle_keys, is_duplicate)
            yield windows[group_starts], lengths, shuffle_keys[
                group_starts
            ], is_duplicate[group_starts]

    def _sort_bucket(
        self,
        doc_ids: np.ndarray,
        starts: np.ndarray,
        keys: np.ndarray,
        counts: np.ndarray,
        is_settled: np.ndarray,
        content: np.ndarray,
    ) -> pa.Table:
        width = self.spans.width
        order = np.lexsort((starts, doc_ids, keys))
        order = order[~is_settled[order]]
        # Runs with identical bytes have identical suffixes, so deduplicate them before sorting.
        run_bytes = to_binary(
            content, bounds_of(~is_settled * (counts + width - 1))
        ).take(order)
        encoded = run_bytes.dictionary_encode()
        is_first = changes(np.maximum.accumulate(encoded.indices.to_numpy()))
        duplicate_runs = np.append(np.flatnonzero(is_settled), order[~is_first])
        repeats = [
            (doc_ids[duplicate_runs], starts[duplicate_runs], counts[duplicate_runs])
        ]
        order = order[is_first]
        distinct_runs = TextBuffer.of(encoded.dictionary)
        for runs in _partition_by_anchor(keys[order], counts[order]):
            windows = span_positions(distinct_runs.bounds[runs], counts[order[runs]])
            is_duplicate = mark_duplicate_windows(distinct_runs.data, windows, width)
            windows = windows[is_duplicate]
            run_idx = np.repeat(runs, counts[order[runs]])[is_duplicate]
            group_starts, lengths = find_equal_runs(
                run_idx, windows - np.arange(len(windows))
            )
            rows = order[run_idx[group_starts]]
            offsets = (
                windows[group_starts] - distinct_runs.bounds[run_idx[group_starts]]
            )
            repeats.append((doc_ids[rows], starts[rows] + offsets, lengths))
        return self.spans.deal(*map(np.concatenate, zip(*repeats, strict=True)))


def _partition_by_anchor(keys: np.ndarray, counts: np.ndarray) -> Iterator[np.ndarray]:
    """Yield independently sortable batches of run indices, preserving order within each anchor."""
    order = stable_argsort(keys)
    group_bounds = np.append(find_equal_runs(keys[order])[0], len(order))
    for part in slices(
        np.diff(bounds_of(counts[order])[group_bounds]), _SORT_BATCH_SIZE
    ):
        yield order[group_bounds[part.start] : group_bounds[part.stop]]


def _remove_spans(
    values: pa.Array, spans: pa.Array, whole_characters: bool
) -> pa.StructArray:
    texts = TextBuffer.of(values)
    flat_spans, n_spans = from_lists(spans)
    rows = span_indices(n_spans)
    starts, ends = (
        texts.bounds[rows] + field.to_numpy() for field in flat_spans.flatten()
    )
    # A UTF-8 character has at most three continuation bytes, each of the form 10xxxxxx.
    for _ in range(3 if whole_characters else 0):
        min_starts = np.maximum(np.append(0, ends[:-1]), texts.bounds[rows])
        starts -= (texts.data[starts] >> 6 == 2) & (starts > min_starts)
        max_ends = np.minimum(
            np.append(starts[1:], texts.bounds[-1]), texts.bounds[rows + 1]
        )
        ends += (texts.data[ends] >> 6 == 2) & (ends < max_ends)
    edges = np.concatenate(
        [[0], np.stack([starts, ends], axis=1).ravel(), [len(texts.data)]]
    )
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    n_removed = np.diff(bounds_of(ends - starts)[bounds_of(n_spans)])
    deduplicated = to_binary(
        texts.data[keep_mask], bounds_of(texts.lengths - n_removed)
    )
    return to_struct(
        kept=deduplicated, n_bytes=texts.lengths, n_removed=n_removed, n_spans=n_spans
    )
