"""Pack documents into training sequences with best-fit vector bin packing.

`tokenize_into_pieces` tokenizes the documents and splits those that are too long. `pack_pieces`
assigns each piece a sequence and offset, and `assemble_sequences` concatenates the token IDs of
each sequence.
"""

from __future__ import annotations

import itertools
import json
from dataclasses import dataclass
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    collect_list,
    inline,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from kentro.llm.arrays import bounds_of, span_positions, to_lists, to_struct
from kentro.llm.corpus import (
    add_columns,
    broadcast_if_small,
    column,
    select_id_and_text,
    group_round_robin,
    materialize_result,
    temp_column_name,
)
from kentro.llm.texts import TextBuffer, to_binary
from kentro.llm.word_cache import (
    Encoded,
    WordCache,
    flatten_token_ids,
    cache_per_worker,
    set_tokenizer_threads,
)

# Target number of pieces per random packing pool. Each pool may end with a partially filled bin.
POOL_PIECES = 16_384

_WORDS_PER_CALL = 64
# Possible last bytes of a UTF-8 whitespace character. There is no whitespace above U+3000.
_IS_WHITESPACE_LAST_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)


@dataclass(frozen=True)
class BinPackingRule:
    """The three capacity limits of a sequence, and the heuristic for choosing the best-fit bin.

    A piece consumes its length in tokens, one document slot, and its squared length in attention
    cost. The attention limit defaults to the cost of one full-length piece.

    Each capacity is normalized to 1 and weighted. "norm" selects the bin with the smallest residual
    norm after placement. "dot" selects the bin whose residual has the smallest dot product with the
    demand, favoring a tight fit in the piece's largest dimensions. Ties go to the earliest bin.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)
    choose_by: Literal["norm", "dot"] = "norm"

    def __post_init__(self):
        if self.capacity.min() < 1 or self.choose_by not in ("norm", "dot"):
            raise ValueError(
                "capacities must be positive, and choose_by 'norm' or 'dot'"
            )

    @property
    def capacity(self) -> np.ndarray:
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, self.documents, attention])

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place the pieces in input order and return the bin and offset of each."""
        capacity = self.capacity
        demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1)
        if (lengths < 0).any() or (demands > capacity).any():
            raise ValueError(
                "a piece does not fit an empty sequence; cut the pieces shorter"
            )
        scale = np.array(self.weights) / capacity.astype(float) ** 2
        residuals = np.tile(capacity, (len(lengths), 1))
        # The longest piece that still fits in each bin under all three constraints.
        max_lengths = np.zeros(len(lengths), np.int32)
        bins, offsets = np.zeros((2, len(lengths)), np.int64)
        n_bins = 0
        for piece, demand in enumerate(demands):
            feasible_bins = np.flatnonzero(max_lengths[:n_bins] >= int(demand[0]))
            if len(feasible_bins):
                free = residuals[feasible_bins]
                costs = (
                    (free - demand) ** 2.0
                    if self.choose_by == "norm"
                    else free * 1.0 * demand
                )
                best_bin = feasible_bins[(costs @ scale).argmin()]
            else:
                best_bin, n_bins = n_bins, n_bins + 1
            bins[piece], offsets[piece] = best_bin, self.tokens - residuals[best_bin, 0]
            residuals[best_bin] -= demand
            tokens, documents, attention = residuals[best_bin].tolist()
            max_lengths[best_bin] = (
                min(tokens, int(attention**0.5)) if documents else -1
            )
        return bins, offsets


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = 2048,
    *,
    end_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize full texts, append `end_id`, and split only those longer than `max_length`.

    Returns `doc_id`, `piece` (0-based), `start`, `length` and `ids` (little-endian uint32 values).
    When a document is split, every piece except the first is full length. Null or empty text yields
    one piece containing `end_id`. Each row is a separate document, even with a null or duplicate
    ID. The tokenizer file is broadcast; its size depends only on the vocabulary.
    """
    spark = docs.sparkSession
    n_threads = int(spark.conf.get("spark.task.cpus", "1"))
    get_encoder = cache_per_worker(
        spark, TextEncoder, Path(tokenizer_path).read_text("utf-8"), n_threads
    )
    tokenized = add_columns(
        select_id_and_text(docs, key, text),
        lambda texts: _split_token_ids(
            *get_encoder().encode(texts), max_length, end_id
        ),
        "pieces array<struct<piece int, start long, length long, ids binary>>",
        make_valid_utf8("text"),
    )
    return tokenized.select("doc_id", inline("pieces"))


def pack_pieces(
    pieces: DataFrame,
    rule: BinPackingRule | None = None,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with `doc_id`, `piece` and `length`.

    Each pool is packed by descending length, breaking ties by `doc_id` and `piece`. Rows are hashed
    into pools by a materialized row ID, so duplicate rows cause no skew and task retries are
    deterministic. A null length counts as 0, and a piece that cannot fit in an empty sequence
    raises an error. Other columns are preserved; any with the output names are overwritten.
    """
    rule = rule or BinPackingRule()
    row = struct(*map(column, pieces.drop("sequence_id", "offset").columns)).alias(
        "row"
    )
    materialized = materialize_result(
        pieces.select(row, monotonically_increasing_id().alias("number")), "pieces"
    )
    n_pools = max(1, -(-materialized.count() // pool_pieces))
    tie_breakers = [(key, "ascending") for key in ("doc_id", "piece", "number")]

    def pack_pool(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), *tie_breakers])
        bins, offsets = rule.place(rows["length"].to_numpy())
        sequence_ids = bins * n_pools + rows["pool"][0].as_py()
        return pa.table(
            {"row": rows["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    pooled = materialized.selectExpr(
        *("row", "number", "row.doc_id", "row.piece"),
        "coalesce(bigint(row.length), 0) AS length",
        f"int(pmod(xxhash64(number), {n_pools})) AS pool",
    )
    schema = (
        StructType([materialized.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = group_round_robin(pooled, n_pools, "pool").applyInArrow(pack_pool, schema)
    return packed.select("row.*", "sequence_id", "offset")


def pack_with_ids(pieces: DataFrame, rule: BinPackingRule | None = None) -> DataFrame:
    """Run `pack_pieces` on pieces with token `ids`, keeping that column out of the packing tasks.

    The pieces are materialized once. Assignments are computed from their lengths and joined back.
    """
    row_id_col = temp_column_name()
    pieces = pieces.drop("sequence_id", "offset")
    materialized = materialize_result(
        pieces.withColumn(row_id_col, monotonically_increasing_id()), "token-ids"
    )
    packed = pack_pieces(
        materialized.select("doc_id", "piece", "length", row_id_col), rule
    )
    assignments = materialize_result(
        packed.select(row_id_col, "sequence_id", "offset"), "places"
    )
    return materialized.join(broadcast_if_small(assignments, 24), row_id_col).drop(
        row_id_col
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated `ids` and its pieces' `doc_ids` and `offsets`.

    Pieces with a null or duplicate `doc_id` are included, and null `ids` add no tokens. Pieces with
    a null `sequence_id` are dropped, other columns are ignored, and empty input gives empty output.
    """
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = (
        packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id").agg(parts)
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(array_compact(parts.ids), binary(''), (ids, own) -> concat(ids, own)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _split_token_ids(
    ids: np.ndarray, counts: np.ndarray, max_length: int, end_id: int
) -> pa.StructArray:
    ids = np.insert(ids, bounds_of(counts)[1:], end_id).astype("<u4")
    n_pieces = counts // max_length + 1
    piece_indices = span_positions(0, n_pieces)
    ends = np.repeat(counts % max_length + 1, n_pieces) + piece_indices * max_length
    starts = np.maximum(ends - max_length, 0)
    pieces = to_struct(
        piece=piece_indices,
        start=starts,
        length=ends - starts,
        ids=to_binary(ids.view(np.uint8), 4 * bounds_of(ends - starts)),
    )
    return to_struct(pieces=to_lists(pieces, n_pieces))


class TextEncoder:
    """Encode texts with a Hugging Face tokenizer, caching per word if it is byte-level."""

    def __init__(self, tokenizer_json: str, n_threads: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._n_threads = n_threads
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache() if _is_byte_level(tokenizer_json) else None
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, values: pa.Array) -> Encoded:
        if self._cache is None:
            return self._encode_texts(values.fill_null("").to_pylist())
        # The byte-level pre-tokenizer always splits where whitespace follows non-whitespace.
        texts = TextBuffer.of(values)
        is_boundary = (texts.data == ord(" ")) | (texts.data == ord("\n"))
        whitespace_positions = np.flatnonzero(is_boundary)
        is_boundary[whitespace_positions] = ~_IS_WHITESPACE_LAST_BYTE[
            texts.data[whitespace_positions - 1]
        ]
        return self._cache.encode(texts, is_boundary, self._encode_words)

    def _encode_words(self, words: pa.Array) -> Encoded:
        """Encode several words per string, then recover word boundaries from token byte lengths."""
        buffer = TextBuffer.of(words)
        starts = buffer.bounds[:-1]
        can_concat = (buffer.data[starts] == ord(" ")) & ~_IS_WHITESPACE_LAST_BYTE[
            buffer.data[starts - 1]
        ]
        can_concat[::_WORDS_PER_CALL] = False
        data = buffer.data.tobytes()
        offsets = [*starts[~can_concat], buffer.bounds[-1]]
        ids, _ = self._encode_texts(
            [data[start:end].decode() for start, end in itertools.pairwise(offsets)]
        )
        return ids, np.diff(
            bounds_of(self._token_bytes[ids]).searchsorted(buffer.bounds)
        )

    def _encode_texts(self, texts: list[str]) -> Encoded:
        set_tokenizer_threads(self._n_threads)
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return flatten_token_ids([encoding.ids for encoding in encodings])


def _is_byte_level(tokenizer_json: str) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, with one byte per token character."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            all("!" <= character <= "~" for character in token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )
