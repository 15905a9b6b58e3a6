"""Near-duplicate detection with SuperMinHash: LSH banding, exact verification and union-find.

Text is lowercased (A-Z only) and split into words on ASCII whitespace. A document's shingle set
holds the 64-bit hashes of its distinct n-grams of `n_words` words. Two documents are linked when
the Jaccard similarity of their shingle sets is at least `threshold`.

A single pass computes all signatures (`kentro.llm.signatures`), and identical sets are
deduplicated. Sets that match on an entire band become candidates, and only their texts are read
again. Each link is verified on the full sets, so there are no false positives. The bands are sized
to keep the false negative probability within `miss_chance`.

Both operators handle edge cases the same way:

- A text with fewer than `n_words` words has one shingle containing all of its words.
- Null, empty or blank text has an empty shingle set and is never linked.
- Rows are deduplicated by ID, keeping the lexicographically greatest text.
- A row with a null ID is never linked. It is kept, and its component is null.
- Text length and other column names are unrestricted, and empty input gives empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    size,
    struct,
)

from kentro.llm.arrays import bounds_of, to_struct
from kentro.llm.components import UnionFind
from kentro.llm.corpus import (
    add_columns,
    broadcast_if_small,
    select_id_and_text,
    materialize_result,
    deduplicate_by_id,
    exclude_ids,
    working_space,
)
from kentro.llm.count_tree import meets_jaccard_threshold
from kentro.llm.overlaps import OverlapCounter
from kentro.llm.parities import ParityIndex, parity_bitmaps
from kentro.llm.shingles import set_digests, sets_to_binary, shingle_sets
from kentro.llm.signatures import SLOT_DTYPE, LshBanding, super_minhash
from kentro.llm.texts import TextBuffer, rows_to_binary, to_binary
from kentro.llm.tiles import TILE_SETS, TaskSets, TilePartitioner
from kentro.operators.joins import join_skewed
from kentro.sources.scratch import ScratchFolder

# Sketch width limits in 64-bit lanes. A cell uses two bits per shingle of its average set size.
_LEAST_LANES, _MOST_LANES = 16, 1024


def minhash_components(
    docs: DataFrame,
    threshold: float = 0.75,
    n_words: int = 5,
    *,
    n_slots: int = 256,
    miss_chance: float = 1e-6,
    key: str = "doc_id",
    text: str = "text",
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the minimum ID in the connected component, and that document is the one kept.
    `miss_chance` bounds the false negative probability for a pair exactly at the threshold; that
    probability drops sharply for more similar pairs. Buckets are never truncated: large ones are
    compared in tiles (`kentro.llm.tiles`).
    """
    if not 0 < threshold <= 1 or n_words < 1:
        raise ValueError("threshold must be in (0, 1], and n_words positive")
    min_jaccard = Fraction(threshold).limit_denominator()
    banding = LshBanding.of(min_jaccard, n_slots, miss_chance)
    partitioner = TilePartitioner(_BandMatcher(min_jaccard, banding), tile_sets)
    docs = deduplicate_by_id(select_id_and_text(docs, key, text), "doc_id", "text")
    with working_space(docs.sparkSession) as scratch:
        signatures = scratch.materialize(
            _compute_signatures(docs, n_words, n_slots, digest=set_digests)
        )
        duplicates = scratch.materialize(_find_exact_duplicates(signatures))
        unique_sets = exclude_ids(
            signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL"), duplicates
        )
        assignments = scratch.materialize(
            _places(_cells(unique_sets, banding, scratch), partitioner)
        )
        assignments = broadcast_if_small(assignments, 8 + 24 * size("places"))
        candidates = _compute_signatures(
            docs.join(assignments, "doc_id"), n_words, n_slots, shingles=sets_to_binary
        )
        cell_candidates = scratch.materialize(candidates).selectExpr(
            "doc_id", "n_shingles", "shingles", "signature", "inline(places)"
        )
        roots = partitioner.connect(cell_candidates, scratch).withColumnRenamed(
            "high", "original"
        )
        members = signatures.join(duplicates, "doc_id", "left").selectExpr(
            "doc_id", "n_shingles", "coalesce(original, doc_id) AS original"
        )
        components = join_skewed(members, roots, "original", "left").selectExpr(
            *("doc_id", "n_shingles", "coalesce(low, original) AS component_id"),
            "doc_id <=> coalesce(low, original) AS kept",
        )
        return materialize_result(components, "minhash-components")


def drop_minhash_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    n_words: int = 5,
    *,
    key: str = "doc_id",
    text: str = "text",
    **options,
) -> DataFrame:
    """Return the documents that `minhash_components` marks as `kept`, with all their columns."""
    docs = deduplicate_by_id(docs, key, text)
    components = minhash_components(
        docs, threshold, n_words, key=key, text=text, **options
    )
    return exclude_ids(docs, components.filter("NOT kept"), key)


def _compute_signatures(
    docs: DataFrame, n_words: int, n_slots: int, **extra_columns: Callable
) -> DataFrame:
    """Replace `text` with `n_shingles`, `signature` and binary `extra_columns` from its shingles."""

    def hash_batch(texts: pa.Array) -> pa.StructArray:
        shingles, sizes = shingle_sets(texts, n_words)
        return to_struct(
            n_shingles=sizes,
            signature=rows_to_binary(
                super_minhash(shingles, sizes, n_slots).astype(SLOT_DTYPE)
            ),
            **{
                name: build_column(shingles, sizes)
                for name, build_column in extra_columns.items()
            },
        )

    schema = ", ".join(
        [
            "n_shingles long",
            *(f"{name} binary" for name in ["signature", *extra_columns]),
        ]
    )
    return add_columns(docs, hash_batch, schema, col("text")).drop("text")


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Map each duplicate `doc_id` to its `original`, the minimum ID with the same non-empty set."""
    digests = signatures.filter("n_shingles > 0").select("doc_id", "digest")
    originals = digests.groupBy("digest").agg(F.min("doc_id").alias("original"))
    return (
        join_skewed(digests, originals, "digest")
        .filter("doc_id > original")
        .drop("digest")
    )


def _cells(
    unique_sets: DataFrame, banding: LshBanding, scratch: ScratchFolder
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `cell`, such that sets in the same LSH bucket share a cell.

    A bucket's cell is the minimum ID that shares any bucket with that bucket's own minimum ID. This
    merges the many buckets of a near-duplicate cluster into one cell, so its sets are shuffled once.
    """
    buckets_sql = f"explode({banding.buckets_sql('signature')}) AS bucket"
    doc_buckets = unique_sets.selectExpr("doc_id", "n_shingles", buckets_sql)
    bucket_stats = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    shared_buckets = scratch.materialize(bucket_stats.filter("n > 1").drop("n"))
    edges = scratch.materialize(
        join_skewed(doc_buckets, broadcast_if_small(shared_buckets, 24), "bucket")
        .drop("bucket")
        .distinct()
    )
    cells = edges.groupBy("doc_id").agg(F.min("first")).toDF("first", "cell")
    return scratch.materialize(
        join_skewed(edges, cells, "first").drop("first").distinct()
    )


def _places(cells: DataFrame, partitioner: TilePartitioner) -> DataFrame:
    """Collect each candidate's cells (at most one per band) and their tile counts into `places`."""
    tile_counts = cells.groupBy("cell").agg(
        expr(partitioner.count_sql()).alias("n_tiles")
    )
    assignments = collect_list(struct("cell", "n_tiles")).alias("places")
    return join_skewed(cells, tile_counts, "cell").groupBy("doc_id").agg(assignments)


@dataclass(frozen=True)
class _BandMatcher:
    """Compare the shingle sets within a task that share an LSH bucket.

    Parity bitmaps are used as sketches. Signatures only estimate similarity, so among thousands of
    texts from one template, each would get a false positive by chance. The bitmaps give a tight
    upper bound on the overlap and never reject a true match.
    """

    threshold: Fraction
    banding: LshBanding
    link_schema = "high long, low long"

    def with_sketches(self, sets: DataFrame) -> DataFrame:
        lanes_sql = f"least(greatest(ceil(avg(n_shingles) / 32), {_LEAST_LANES}), {_MOST_LANES})"
        widths = sets.groupBy("cell").agg(expr(lanes_sql).alias("n_lanes"))

        def build_sketches(shingles: pa.Array, n_lanes: pa.Array) -> pa.Array:
            buffer = TextBuffer.of(shingles)
            n_lanes = n_lanes.to_numpy()
            bitmaps = parity_bitmaps(
                buffer.values(np.uint64), buffer.lengths // 8, n_lanes
            )
            return to_binary(bitmaps.view(np.uint8), 8 * bounds_of(n_lanes)).cast(
                pa.binary()
            )

        sketch_column = arrow_udf(build_sketches, "binary")("shingles", "n_lanes")
        sketches_df = join_skewed(sets, widths, "cell").withColumn(
            "sketch", sketch_column
        )
        return sketches_df.drop("signature", "n_lanes")

    def screen(self, task: TaskSets) -> Iterator[tuple[int, np.ndarray]]:
        bitmaps = _column_to_matrix(task, "sketch", np.uint64)
        sizes = task.rows["n_shingles"].to_numpy()
        index = ParityIndex(bitmaps[task.indexed], sizes[task.indexed])
        for probe in task.probing:
            max_overlaps = index.most_shared(bitmaps[probe], sizes[probe])
            is_candidate = meets_jaccard_threshold(
                max_overlaps, sizes[probe], index.sizes, self.threshold
            )
            yield probe, task.due(probe, task.indexed[is_candidate])

    def links(self, task: TaskSets) -> pa.Table:
        """Verify candidates and map each non-root label to the minimum label in its component."""
        counter = OverlapCounter(*task.shingle_sets())
        union_find = UnionFind(task.labels)
        for probe, candidates in self._candidates(task):
            overlaps = counter.shared(probe, candidates)
            is_match = meets_jaccard_threshold(
                overlaps,
                counter.sizes[probe],
                counter.sizes[candidates],
                self.threshold,
            )
            union_find.unite(np.append(candidates[is_match], probe))
        return pa.table(union_find.links(), ["high", "low"])

    def _candidates(self, task: TaskSets) -> Iterator[tuple[int, np.ndarray]]:
        signatures = _column_to_matrix(task, "signature", SLOT_DTYPE)
        buckets = self.banding.buckets(signatures)
        low_bytes = signatures.astype(np.uint8)
        indexed_buckets = np.ascontiguousarray(buckets[task.indexed].T)
        for probe in task.probing:
            shares_bucket = (indexed_buckets == buckets[probe, :, None]).any(axis=0)
            if len(candidates := task.due(probe, task.indexed[shares_bucket])):
                n_equal_slots = (low_bytes[candidates] == low_bytes[probe]).sum(
                    axis=1, dtype=np.uint32
                )
                if len(
                    candidates := candidates[
                        n_equal_slots >= self.banding.least_agreeing
                    ]
                ):
                    yield probe, candidates


def _column_to_matrix(task: TaskSets, name: str, dtype: type) -> np.ndarray:
    return TextBuffer.of(task.rows[name]).values(dtype).reshape(len(task.ids), -1)
