"""Exact Jaccard self-join of documents on word shingles, using count-vector R-trees.

A-Z is lower-cased, and text is split into words on ASCII whitespace. A document's shingle set holds
its distinct n-grams of `n_words` words, each identified by a 64-bit hash. Two documents are linked
when the Jaccard similarity of their sets is at least `threshold`.

Identical sets are deduplicated. Spark partitions the rest into cells (`kentro.llm.shingles`) and
splits large cells into tiles (`kentro.llm.tiles`). Each task indexes its sets' count vectors in an
R-tree (`kentro.llm.count_tree`), probes the tree with each set, and verifies the candidate pairs.
When all pairs of tiles must be compared, the count vectors are shuffled first as a prefilter.

All operators in this module handle edge cases the same way:

- A text with fewer than `n_words` words has a single shingle: its whole word sequence.
- A null, empty or blank text has an empty set and is never linked.
- Rows are deduplicated by id, keeping the lexicographically greatest text.
- A row with a null id is never linked, and its class and component are null.
- There are no restrictions on text length or on the names of other columns.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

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

from kentro.llm.arrays import to_struct
from kentro.llm.corpus import (
    add_columns,
    broadcast_if_small,
    select_id_and_text,
    materialize_result,
    deduplicate_by_id,
    exclude_ids,
    working_space,
)
from kentro.llm.count_tree import (
    LEAST_GROUPS,
    MOST_GROUPS,
    CountTree,
    count_vectors,
    meets_jaccard_threshold,
)
from kentro.llm.overlaps import OverlapCounter
from kentro.llm.shingles import ShingledCorpus, sets_to_binary, shingle_sets
from kentro.llm.tiles import TILE_SETS, TaskSets, TilePartitioner
from kentro.operators.joins import join_skewed
from kentro.sources.scratch import ScratchFolder

_EDGE_FIELDS = ["high", "low", "n_shared", "n_union"]


class JaccardJoinResult(NamedTuple):
    """The result of a Jaccard join, with identical sets grouped rather than expanded into pairs.

    `members` has each document's `doc_id`, `n_shingles` and `class_id`, the minimum id with the same
    set. `links` has `high`, `low`, `n_shared` and `n_union` for each pair of linked classes.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.75,
    n_words: int = 5,
    *,
    key: str = "doc_id",
    text: str = "text",
    tile_sets: int = TILE_SETS,
) -> JaccardJoinResult:
    """Return all links. The output can be quadratic in the size of a near-duplicate group."""
    docs = deduplicate_by_id(select_id_and_text(docs, key, text), "doc_id", "text")
    search = _SimilaritySearch.of(threshold, n_words, tile_sets, all_links=True)
    with working_space(docs.sparkSession) as scratch:
        corpus = ShingledCorpus(docs, n_words, scratch)
        cell_sets = search.place(docs, corpus, scratch)
        links = search.tiling.across(
            cell_sets.selectExpr("*", "doc_id AS label", "true AS seeks")
        )
        return JaccardJoinResult(
            materialize_result(corpus.members(), "classes"),
            materialize_result(links.distinct(), "links"),
        )


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.75,
    n_words: int = 5,
    *,
    key: str = "doc_id",
    text: str = "text",
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` and `class_id`.

    `component_id` is the minimum id in the connected component. Pairs known to be connected are not
    verified, so the cost is roughly linear in the size of a near-duplicate group: adjacent tiles are
    joined first, and only sets still outside their cell's largest component probe all of its tiles.
    """
    docs = deduplicate_by_id(select_id_and_text(docs, key, text), "doc_id", "text")
    return _compute_components(
        docs, _SimilaritySearch.of(threshold, n_words, tile_sets, all_links=False)
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    n_words: int = 5,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each connected component, with all its columns."""
    docs = deduplicate_by_id(docs, key, text)
    search = _SimilaritySearch.of(threshold, n_words, TILE_SETS, all_links=False)
    duplicates = _compute_components(
        select_id_and_text(docs, key, text), search
    ).filter("component_id < doc_id")
    return exclude_ids(docs, duplicates, key)


def _compute_components(docs: DataFrame, search: _SimilaritySearch) -> DataFrame:
    with working_space(docs.sparkSession) as scratch:
        corpus = ShingledCorpus(docs, search.n_words, scratch)
        cell_sets = search.place(docs, corpus, scratch)
        roots = search.tiling.connect(cell_sets, scratch).withColumnRenamed(
            "high", "class_id"
        )
        components = join_skewed(
            corpus.members(), roots, "class_id", "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(low, class_id) AS component_id",
            "class_id",
        )
        return materialize_result(components, "components")


@dataclass(frozen=True)
class _SimilaritySearch:
    """Partitions shingle sets into cells and finds similar pairs within each task."""

    threshold: Fraction
    n_words: int
    tile_sets: int
    all_links: bool
    link_schema = ", ".join(f"{name} long" for name in _EDGE_FIELDS)

    @classmethod
    def of(
        cls, threshold: float, n_words: int, tile_sets: int, all_links: bool
    ) -> _SimilaritySearch:
        if not 0 < threshold <= 1 or n_words < 1 or tile_sets < 1:
            raise ValueError(
                "threshold must be in (0, 1], and n_words and tile_sets positive"
            )
        return cls(
            Fraction(threshold).limit_denominator(), n_words, tile_sets, all_links
        )

    @property
    def tiling(self) -> TilePartitioner:
        return TilePartitioner(self, self.tile_sets)

    def place(
        self, docs: DataFrame, corpus: ShingledCorpus, scratch: ScratchFolder
    ) -> DataFrame:
        """Return a row with each set's `shingles` for every cell in which it may have a match."""
        cells = scratch.materialize(corpus.cells(self.threshold))
        cell_stats = cells.groupBy("cell").agg(
            count("*").alias("n_sets"),
            F.min("n_shingles").alias("least_size"),
            F.max("reach").alias("most_reach"),
            expr(self.tiling.count_sql()).alias("n_tiles"),
        )
        assignments = scratch.materialize(
            join_skewed(cells, cell_stats.filter("n_sets > 1"), "cell")
            .filter("least_size <= reach AND n_shingles <= most_reach")
            .groupBy("doc_id", "n_shingles")
            .agg(collect_list(struct("cell", "reach", "n_tiles")).alias("places"))
        )
        candidate_docs = docs.join(
            broadcast_if_small(assignments, 16 + 32 * size("places")), "doc_id"
        )
        sets = add_columns(candidate_docs, self._sets, "shingles binary", col("text"))
        materialized = scratch.materialize(sets.drop("text"))
        return materialized.selectExpr(
            "doc_id", "n_shingles", "shingles", "inline(places)"
        )

    def with_sketches(self, sets: DataFrame) -> DataFrame:
        """Add a `sketch` column with each set's count vector, using one group count per cell.

        Sketches are zlib-compressed because each count carries only about two bits of information,
        which the shuffle codec compresses poorly.
        """
        n_groups_sql = (
            f"int(least(greatest(2 * avg(n_shingles), {LEAST_GROUPS}), {MOST_GROUPS}))"
        )
        sketch_params = sets.groupBy("cell").agg(
            expr(n_groups_sql).alias("n_groups"), F.max("n_shingles").alias("most_size")
        )

        @arrow_udf("binary")
        def build_sketches(
            shingles: pa.Array, n_groups: pa.Array, most_size: pa.Array
        ) -> pa.Array:
            columns = (values.to_pylist() for values in (shingles, n_groups, most_size))
            return pa.array(map(_build_sketch, *columns), pa.binary())

        sketch = build_sketches("shingles", "n_groups", "most_size")
        return (
            join_skewed(sets, sketch_params, "cell")
            .withColumn("sketch", sketch)
            .drop("n_groups")
        )

    def screen(self, task: TaskSets) -> Iterator[tuple[int, np.ndarray]]:
        dtype = np.min_scalar_type(task.rows["most_size"][0].as_py())
        counts = b"".join(map(zlib.decompress, task.rows["sketch"].to_pylist()))
        return self._candidates(
            task, np.frombuffer(counts, dtype).reshape(len(task.ids), -1)
        )

    def links(self, task: TaskSets) -> pa.Table:
        """Return a task's links: all if `all_links` is set, else enough to preserve connectivity."""
        shingles, sizes = task.shingle_sets()
        overlap_counter = OverlapCounter(shingles, sizes)
        ids = task.ids
        labels = task.labels
        links = [np.empty((4, 0), np.int64)]
        for probe, pending in self._candidates(task, count_vectors(shingles, sizes)):
            batch_size = len(pending) if self.all_links else 1
            while len(pending := pending[labels[pending] != labels[probe]]):
                batch = pending[:batch_size]
                pending = pending[batch_size:]
                batch_size = 4 * batch_size
                n_shared = overlap_counter.shared(probe, batch)
                is_match = meets_jaccard_threshold(
                    n_shared, sizes[probe], sizes[batch], self.threshold
                )
                batch = batch[is_match]
                n_shared = n_shared[is_match]
                endpoints = np.maximum(ids[probe], ids[batch]), np.minimum(
                    ids[probe], ids[batch]
                )
                links.append(
                    np.stack(
                        [*endpoints, n_shared, sizes[probe] + sizes[batch] - n_shared]
                    )
                )
                for label in [] if self.all_links else set(labels[batch]):
                    labels[labels == label] = labels[probe]
        return pa.table(list(np.concatenate(links, axis=1)), _EDGE_FIELDS)

    def _candidates(
        self, task: TaskSets, vectors: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe index with the R-tree candidates to verify, most promising first."""
        sizes, max_match_sizes = (
            task.rows[name].to_numpy() for name in ("n_shingles", "reach")
        )
        tree = CountTree(vectors[task.indexed])
        for probe in task.probing:
            candidates = task.indexed[
                tree.search(vectors[probe], self.threshold, max_match_sizes[probe])
            ]
            yield probe, task.due(
                probe, candidates[sizes[probe] <= max_match_sizes[candidates]]
            )

    def _sets(self, texts: pa.Array) -> pa.StructArray:
        return to_struct(shingles=sets_to_binary(*shingle_sets(texts, self.n_words)))


def _build_sketch(shingles: bytes, n_groups: int, most_size: int) -> bytes:
    hashes = np.frombuffer(shingles, np.uint64)
    vector = count_vectors(hashes, np.array([len(hashes)]), n_groups)
    return zlib.compress(vector.astype(np.min_scalar_type(most_size)))
