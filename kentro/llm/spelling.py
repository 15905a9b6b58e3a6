"""Group the spelling variants in a vocabulary using edit neighbourhoods and Bloom filters.

Two words are neighbours if their edit distance is 1: one inserted, deleted or substituted code
point. Each word's edits are probed against broadcast Bloom filters of the vocabulary
(`kentro.llm.bloom`). Only the few hits are built into strings and shuffled for a join, which
removes the false positives.
"""

from __future__ import annotations

import functools
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    length,
    lit,
    lower,
    negate,
    octet_length,
    regexp_extract_all,
    split,
    struct,
    translate,
    when,
    zeroifnull,
)

from kentro.frames import create_local_dataframe
from kentro.llm.bloom import BLOCK_BYTES, LAST_SHARD, BloomBlocks, BloomShards
from kentro.llm.corpus import (
    MAX_BROADCAST_BYTES,
    column,
    select_id_and_text,
    materialize_result,
    working_space,
)
from kentro.llm.edits import EncodedWords, code_points
from kentro.llm.texts import text_chunks
from kentro.operators.joins import join_skewed
from kentro.sources.scratch import ScratchFolder

# Matches runs of A-Z, a-z and the upper quarter of Latin-1, which contains its accented letters.
LATIN_WORD_PATTERN = "[A-Za-zÀ-ÿ]+"

BITS_PER_LETTER = 3

# Number of blocks per page when building filters, and chunk size in bytes when processing words.
_PAGE_BLOCKS = 2**10
_CHUNK_BYTES = 2**18

_CANDIDATE_SCHEMA = "word string, n long, other string"


def split_words(
    docs: DataFrame,
    pattern: str = LATIN_WORD_PATTERN,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return a `doc_id` and `word` row for each match in each full text, with A-Z lowercased.

    Null or empty text produces no rows. Rows with null or duplicate ids are still processed.
    """
    matches = explode(regexp_extract_all("text", lit(pattern), 0)).alias("word")
    lowercased = when(octet_length("word") == length("word"), lower("word")).otherwise(
        translate("word", string.ascii_uppercase, string.ascii_lowercase)
    )
    return (
        select_id_and_text(docs, key, text)
        .select("doc_id", matches)
        .withColumn("word", lowercased)
    )


def count_words(
    words: DataFrame, min_length: int = 5, min_count: int = 3, *, word: str = "word"
) -> DataFrame:
    """Return each `word` with at least `min_length` code points and a count `n >= min_count`."""
    words_df = words.select(column(word).cast("string").alias("word"))
    counts_df = (
        words_df.filter(length("word") >= min_length).groupBy("word").agg(count("*"))
    )
    return counts_df.toDF("word", "n").filter(col("n") >= min_count)


def find_similar_word_pairs(
    vocabulary: DataFrame,
    *,
    bits_per_letter: float = BITS_PER_LETTER,
    max_filter_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each neighbour pair once, as `word`, `n`, `other`, `other_n`. See `group_variants`."""
    with working_space(vocabulary.sparkSession) as scratch:
        words = scratch.materialize(_aggregate_word_counts(vocabulary))
        return materialize_result(
            _find_similar_word_pairs(words, bits_per_letter, max_filter_bytes, scratch),
            "near-words",
        )


def group_variants(
    vocabulary: DataFrame,
    min_ratio: float = 2,
    *,
    bits_per_letter: float = BITS_PER_LETTER,
    max_filter_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Group spelling variants, given rows of `word` and its count `n`.

    Returns `word`, `form`, `root`, `n`, `n_near` and `form_n`. `n_near` is the number of neighbours
    at edit distance 1. `form` is the most frequent neighbour (ties go to the first in code point
    order), provided its count `form_n` is at least `min_ratio` times `n`; otherwise both are null.
    Following the `form` chain to its end gives the `root`, which identifies the word's group.

    At most `max_filter_bytes` are broadcast at a time. Larger filters are probed one block range at
    a time, using only words of the relevant lengths. Neither this limit nor `bits_per_letter`
    affects the result.

    Counts of duplicate words are summed. Rows with a null or empty word, or a null or non-positive
    count, are dropped. There is no limit on word length, extra columns are ignored, and empty input
    produces empty output.
    """
    if not min_ratio > 1:
        raise ValueError(
            "min_ratio must be above 1, or two words could be each other's form"
        )
    with working_space(vocabulary.sparkSession) as scratch:
        words = scratch.materialize(_aggregate_word_counts(vocabulary))
        symmetric_pairs_df = _find_similar_word_pairs(
            words, bits_per_letter, max_filter_bytes, scratch
        ).selectExpr(
            "stack(2, word, other, other_n, other, word, n) AS (word, other, other_n)"
        )
        most_frequent = F.min(struct(negate("other_n"), "other", "other_n")).alias(
            "best"
        )
        neighbours_df = symmetric_pairs_df.groupBy("word").agg(
            count("*").alias("n_near"), most_frequent
        )
        form = when(col("best.other_n") >= min_ratio * col("n"), col("best"))
        forms_df = scratch.materialize(
            words.join(neighbours_df, "word", "left").select(
                *("word", "n", zeroifnull("n_near").alias("n_near")),
                *(form["other"].alias("form"), form["other_n"].alias("form_n")),
            )
        )
        variants_df = forms_df.join(
            _resolve_roots(forms_df, scratch), "word", "left"
        ).selectExpr(
            "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
        )
        return materialize_result(variants_df, "variants")


def _aggregate_word_counts(vocabulary: DataFrame) -> DataFrame:
    typed_df = vocabulary.selectExpr(
        "make_valid_utf8(string(word)) AS word", "bigint(n) AS n"
    )
    return (
        typed_df.filter("word != '' AND n > 0")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def _find_similar_word_pairs(
    words: DataFrame,
    bits_per_letter: float,
    max_filter_bytes: int,
    scratch: ScratchFolder,
) -> DataFrame:
    if not bits_per_letter > 0 or max_filter_bytes < BLOCK_BYTES:
        raise ValueError(
            f"filters need some bits per letter, and at least {BLOCK_BYTES} bytes"
        )
    spark = words.sparkSession
    shard = least(length("word"), lit(LAST_SHARD))
    shards = BloomShards.of(
        dict(words.groupBy(shard).count().collect()), bits_per_letter
    )
    alphabet = _collect_alphabet(words)
    blocks_per_pass = max_filter_bytes // BLOCK_BYTES
    candidate_dfs = [create_local_dataframe(spark, [], _CANDIDATE_SCHEMA)]
    for first_block in range(0, shards.n_blocks, blocks_per_pass):
        blocks = range(shards.n_blocks)[first_block : first_block + blocks_per_pass]
        min_shard = shards.shard_of(blocks[0])
        max_shard = shards.shard_of(blocks[-1])
        filters = _build_bloom_filters(
            words.filter(shard.between(min_shard, max_shard)), shards, blocks
        )
        broadcast_lanes = spark.sparkContext.broadcast(filters.lanes)
        try:
            probe_df = words.filter(shard.between(min_shard, max_shard + 1))
            candidate_dfs.append(
                scratch.materialize(
                    _probe_bloom_filters(
                        probe_df, alphabet, shards, first_block, broadcast_lanes
                    )
                )
            )
        finally:
            broadcast_lanes.destroy()
    lookup_df = words.toDF("other", "other_n")
    pairs_df = functools.reduce(DataFrame.union, candidate_dfs).join(lookup_df, "other")
    return pairs_df.select("word", "n", "other", "other_n")


def _collect_alphabet(words: DataFrame) -> np.ndarray:
    """Collect the distinct code points by descending frequency. Unicode bounds the result size."""
    letter_counts_df = (
        words.select(explode(split("word", "")).alias("letter"))
        .groupBy("letter")
        .count()
    )
    sorted_counts = letter_counts_df.toArrow().sort_by(
        [("count", "descending"), ("letter", "ascending")]
    )
    return code_points("".join(sorted_counts["letter"].to_pylist()))


def _build_bloom_filters(
    words: DataFrame, shards: BloomShards, block_range: range
) -> BloomBlocks:
    """Build the blocks in `block_range` by page on the executors, collecting only the bitsets."""

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, encoded_words in _iter_encoded_chunks(batches):
            blocks = shards.blocks(encoded_words.hashes, encoded_words.lengths)
            yield pa.record_batch(
                {"block": blocks, "hash": encoded_words.hashes.view(np.int64)}
            )

    def build_page(rows: pa.Table) -> pa.Table:
        page = block_range[rows["page"][0].as_py() * _PAGE_BLOCKS :][:_PAGE_BLOCKS]
        blocks = rows["block"].to_numpy()
        hashes = rows["hash"].to_numpy().view(np.uint64)
        bits = BloomBlocks.holding(page, blocks, hashes).lanes.tobytes()
        return pa.table({"first": [page.start], "bits": [bits]})

    pages_df = (
        words.select("word")
        .mapInArrow(assign_blocks, "block long, hash long")
        .filter(col("block").between(block_range[0], block_range[-1]))
        .selectExpr("*", f"(block - {block_range.start}) DIV {_PAGE_BLOCKS} AS page")
        .groupBy("page")
        .applyInArrow(lambda rows: build_page(rows), "first long, bits binary")
    )
    return BloomBlocks.joined(block_range, dict(pages_df.collect()))


def _probe_bloom_filters(
    words: DataFrame,
    alphabet: np.ndarray,
    shards: BloomShards,
    first_block: int,
    broadcast_lanes: Broadcast,
) -> DataFrame:
    """Pair each word with every edit of it that passes the Bloom filters, in the `other` column."""

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = BloomBlocks(first_block, broadcast_lanes.value)
        for rows, encoded_words in _iter_encoded_chunks(batches):
            for edits in encoded_words.edits(alphabet):
                blocks = shards.blocks(edits.hashes, edits.lengths)
                hits = filters.positives(blocks, edits.hashes)
                candidates = encoded_words.spell(edits, hits)
                yield rows.take(edits.rows[hits]).append_column("other", candidates)

    return words.mapInArrow(probe_batches, _CANDIDATE_SCHEMA)


def _iter_encoded_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, EncodedWords]]:
    for batch in batches:
        for chunk in text_chunks(batch["word"], _CHUNK_BYTES):
            yield batch[chunk], EncodedWords(batch["word"][chunk])


def _resolve_roots(forms_df: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Resolve the `root` of each `word` that has a form, using pointer doubling."""
    roots_df = forms_df.filter("form IS NOT NULL").selectExpr(
        "word", "form AS root", "true AS moved"
    )
    while not roots_df.filter("moved").isEmpty():
        next_hop_df = roots_df.selectExpr("word AS root", "root AS further")
        roots_df = scratch.materialize(
            join_skewed(roots_df, next_hop_df, "root", "left").selectExpr(
                "word",
                "coalesce(further, root) AS root",
                "further IS NOT NULL AS moved",
            )
        )
    return roots_df.drop("moved")
