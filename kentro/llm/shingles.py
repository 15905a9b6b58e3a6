"""Document shingle sets, and prefix filtering to assign similar sets to a common cell.

With shingles ordered by ascending frequency, two sets with similarity t must share a shingle within
the first (1 - t) fraction of each. Each shingle maps to a cell (a blocking key): the smallest id of
any document containing it. A set is assigned to the cells of its prefix shingles. Near-duplicates
therefore share one or a few cells, boilerplate sorts too late to group unrelated documents, and
most documents are not assigned to any cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from kentro.llm.arrays import (
    bounds_of,
    changes,
    lookup_sorted_keys,
    mix64,
    span_indices,
    find_equal_runs,
    span_positions,
    stable_argsort,
)
from kentro.llm.packs import SHUFFLE_CHUNK_BYTES, PackedShuffle, bucket_count
from kentro.llm.texts import (
    LOWERCASE_TABLE,
    TextBuffer,
    rows_to_binary,
    text_chunks,
    to_binary,
)
from kentro.operators.joins import join_skewed
from kentro.sources.scratch import ScratchFolder

SHINGLES_PER_BUCKET = 2**21

# Shingles in at least this many documents are counted up front and spread across all buckets.
HOT_FREQUENCY = 1024
# The most frequent are shipped with the query plan, 24 bytes each. The rest are simply not spread.
MAX_HOT_SHINGLES = 2**20
# A shingle is reported as a hot candidate if it occurs in at least this many documents of a chunk.
_CHUNK_HOT_THRESHOLD = 3

_SHINGLE_STATS_SCHEMA = "doc_id long, n long, digest binary, shingle long"


def shingle_sets(column: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes (concatenated) and set sizes."""
    words = TextBuffer.of(column).words(LOWERCASE_TABLE)
    counts = words.counts
    # Zero padding between texts completes the single shingle of a text shorter than `n_words`.
    starts = words.bounds + n_words * np.arange(len(counts) + 1)
    padded_hashes = np.zeros(starts[-1] + n_words, np.uint64)
    padded_hashes[span_positions(starts[:-1], counts)] = words.hashes()
    window_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(n_words):
        window_hashes = mix64(
            window_hashes + padded_hashes[offset : offset + len(window_hashes)]
        )
    n_shingles = np.maximum(counts - n_words + 1, np.minimum(counts, 1))
    shingles = window_hashes[span_positions(starts[:-1], n_shingles)]
    for doc_shingles in np.split(shingles, bounds_of(n_shingles)[1:-1]):
        doc_shingles.sort()
    rows = span_indices(n_shingles)
    is_first = changes(shingles, rows)
    return shingles[is_first], np.bincount(rows[is_first], minlength=len(counts))


def sets_to_binary(shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Serialize the hashes of each set into an Arrow binary column."""
    return to_binary(shingles.view(np.uint8), 8 * bounds_of(sizes))


def set_digests(shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Compute a 16-byte digest of each set, used to detect identical sets."""
    sums = np.zeros((len(sizes), 2), np.uint64)
    for i, values in enumerate([shingles, mix64(shingles)]):
        sums[sizes > 0, i] = np.add.reduceat(values, bounds_of(sizes)[:-1][sizes > 0])
    return rows_to_binary(sums).cast(pa.binary())


class ShingledCorpus:
    """Shingle set statistics, computed in one pass over a DataFrame of `doc_id` and `text`."""

    def __init__(self, docs: DataFrame, n_words: int, scratch: ScratchFolder):
        self._docs = docs.filter("doc_id IS NOT NULL")
        self._n_words = n_words
        stats_df = scratch.materialize(
            docs.mapInArrow(
                lambda batches: _compute_shingle_stats(batches, n_words),
                _SHINGLE_STATS_SCHEMA,
            )
        )
        self._frequent = stats_df.filter("digest IS NULL")
        self._sets = stats_df.filter("digest IS NOT NULL").selectExpr(
            "doc_id", "n AS n_shingles", "digest"
        )
        self._classes = (
            self._sets.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(F.min("doc_id").alias("class_id"))
        )

    def members(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `class_id` (minimum id with the same non-empty set)."""
        return join_skewed(
            self._sets, self._classes, ["digest", "n_shingles"], "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "if(class_id < doc_id, class_id, doc_id) AS class_id",
        )

    def cells(self, threshold: Fraction) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `cell` and `reach` for each class's lowest-id document.

        Any two similar sets share a cell in which neither set's size exceeds the other's `reach`.
        """
        numerator = threshold.numerator
        denominator = threshold.denominator
        representatives_df = self._classes.selectExpr(
            "class_id AS doc_id", "n_shingles"
        )
        suffix_window = Window.partitionBy("doc_id").orderBy(
            desc("frequency"), desc("cell")
        )
        # If two sets first overlap at this shingle, the suffix length `rest` bounds their overlap.
        max_match_size = expr(
            f"max(rest) * {numerator + denominator} DIV {numerator} - n_shingles"
        )
        return (
            self._shared_shingles()
            .join(representatives_df, "doc_id")
            .withColumn("rest", F.sum("n").over(suffix_window))
            .filter(f"rest * {denominator} >= n_shingles * {numerator}")
            .groupBy("doc_id", "n_shingles", "cell")
            .agg(max_match_size.alias("reach"))
        )

    def _shared_shingles(self) -> DataFrame:
        """Count shingles with a frequency above 1 as `n`, by `doc_id`, `frequency` and `cell`."""
        total_shingles = self._sets.agg(F.sum("n_shingles")).first()[0] or 0
        n_buckets = bucket_count(
            self._docs.sparkSession, total_shingles, SHINGLES_PER_BUCKET
        )
        hot_shingles, frequencies, cells = self._hot_shingles()
        n_words = self._n_words
        shuffle = PackedShuffle(n_buckets, doc_ids=np.int64, keys=np.uint32)
        return shuffle.reduce(
            self._docs.mapInArrow(
                lambda batches: _postings(batches, n_words, hot_shingles, shuffle),
                shuffle.schema,
            ),
            lambda doc_ids, keys: _count_document_frequencies(
                doc_ids, keys, frequencies, cells
            ),
            "doc_id long, frequency long, cell long, n long",
        )

    def _hot_shingles(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hot shingles sorted by hash, with their frequencies and cells.

        Frequencies need not be exact: any consistent shingle ordering preserves all similar pairs.
        """
        table = (
            self._frequent.groupBy("shingle")
            .agg(F.sum("n").alias("frequency"), F.min("doc_id").alias("cell"))
            .filter(col("frequency") >= HOT_FREQUENCY)
            .orderBy(desc("frequency"), "shingle")
            .limit(MAX_HOT_SHINGLES)
            .toArrow()
        )
        shingles, frequencies, cells = (values.to_numpy() for values in table.columns)
        order = shingles.view(np.uint64).argsort()
        return shingles.view(np.uint64)[order], frequencies[order], cells[order]


def _compute_shingle_stats(
    batches: Iterator[pa.RecordBatch], n_words: int
) -> Iterator[pa.RecordBatch]:
    """Emit a row per document (set size and digest) and a row per shingle frequent in a chunk."""
    names = ["doc_id", "n", "digest", "shingle"]
    for batch in batches:
        for rows in text_chunks(batch["text"], SHUFFLE_CHUNK_BYTES):
            doc_ids = batch["doc_id"][rows]
            shingles, sizes = shingle_sets(batch["text"][rows], n_words)
            digests = set_digests(shingles, sizes)
            null_shingles = pa.nulls(len(sizes), pa.int64())
            yield pa.record_batch([doc_ids, sizes, digests, null_shingles], names)

            sorted_shingles = np.sort(shingles)
            starts, counts = find_equal_runs(sorted_shingles)
            is_frequent = counts >= _CHUNK_HOT_THRESHOLD
            hot_candidates = sorted_shingles[starts[is_frequent]]
            matches, candidate_idx = lookup_sorted_keys(hot_candidates, shingles)
            min_doc_ids = np.full(len(hot_candidates), np.iinfo(np.int64).max)
            np.minimum.at(
                min_doc_ids,
                candidate_idx,
                np.repeat(doc_ids.fill_null(0).to_numpy(), sizes)[matches],
            )
            null_digests = pa.nulls(len(hot_candidates), pa.binary())
            yield pa.record_batch(
                [
                    min_doc_ids,
                    counts[is_frequent],
                    null_digests,
                    hot_candidates.view(np.int64),
                ],
                names,
            )


def _postings(
    batches: Iterator[pa.RecordBatch],
    n_words: int,
    hot: np.ndarray,
    shuffle: PackedShuffle,
) -> Iterator[pa.RecordBatch]:
    """Partition all shingle postings, using a hash's high half for the bucket and low half as key.

    Key collisions only overestimate a shingle's frequency. A hot shingle is keyed by its index in
    `hot` and partitioned by document id.
    """
    for batch in batches:
        for rows in text_chunks(batch["text"], SHUFFLE_CHUNK_BYTES):
            shingles, sizes = shingle_sets(batch["text"][rows], n_words)
            doc_ids = np.repeat(batch["doc_id"][rows].to_numpy(), sizes)
            low, high = shingles.view(np.uint32).reshape(-1, 2).T
            keys = np.where(low < len(hot), ~low, low)
            shuffle_keys = high.copy()
            matches, hot_idx = lookup_sorted_keys(hot, shingles)
            keys[matches] = hot_idx
            shuffle_keys[matches] = mix64(doc_ids[matches].view(np.uint64)) >> 32
            yield shuffle.deal(shuffle_keys, doc_ids=doc_ids, keys=keys)


def _count_document_frequencies(
    doc_ids: np.ndarray,
    keys: np.ndarray,
    hot_frequencies: np.ndarray,
    hot_cells: np.ndarray,
) -> pa.Table:
    order = stable_argsort(keys)
    keys = keys[order]
    is_first = changes(keys)
    is_shared = ~(is_first & np.append(is_first[1:], True)) | (keys < len(hot_cells))
    keys = keys[is_shared]
    doc_ids = doc_ids[order[is_shared]]
    starts, counts = find_equal_runs(keys)
    frequencies = np.repeat(counts, counts)
    cells = np.repeat(np.minimum.reduceat(doc_ids, starts), counts)
    hot_keys = keys[keys < len(hot_cells)]
    frequencies[: len(hot_keys)], cells[: len(hot_keys)] = (
        hot_frequencies[hot_keys],
        hot_cells[hot_keys],
    )
    postings = pa.table({"doc_id": doc_ids, "frequency": frequencies, "cell": cells})
    posting_counts = postings.group_by(
        postings.column_names, use_threads=False
    ).aggregate([([], "count_all")])
    return posting_counts.rename_columns({"count_all": "n"})
