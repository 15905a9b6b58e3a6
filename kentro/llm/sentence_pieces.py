"""SentencePiece encoding and decoding of a corpus, built on the tokenizers library.

Both operators are projections. The model file is read once on the driver and broadcast; its size
depends only on the vocabulary.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from kentro.llm.arrays import bounds_of, from_lists, to_lists, to_struct
from kentro.llm.corpus import add_columns, column
from kentro.llm.piece_model import SPACE_MARKER, PieceModel
from kentro.llm.texts import TextBuffer, to_binary
from kentro.llm.word_cache import (
    Encoded,
    WordCache,
    flatten_token_ids,
    cache_per_worker,
    set_tokenizer_threads,
)


def encode_pieces(
    docs: DataFrame, model_path: str, *, text: str = "text", n_threads: int = 2
) -> DataFrame:
    """Tokenize each full text, adding `ids` and validation columns `n_mismatched` and `round_trip`.

    The converted tokenizer encodes batches on `n_threads` threads, and all of its output is checked
    against the sentencepiece library. On a mismatch, the sentencepiece ids are used and counted in
    `n_mismatched`. `round_trip` is true if the ids decode to exactly the input text; it is false if
    the model normalises the text or if the text contains the space marker character.

    Null or empty text produces no ids. Rows are encoded independently, regardless of id or length.
    Existing columns with the output names are overwritten.
    """
    model_proto = Path(model_path).read_bytes()
    PieceModel.parse(model_proto)
    get_encoder = cache_per_worker(
        docs.sparkSession, PieceEncoder, model_proto, n_threads
    )
    return add_columns(
        docs,
        lambda texts: get_encoder().encode(texts),
        "ids array<int>, n_mismatched long, round_trip boolean",
        make_valid_utf8(column(text).cast("string")),
    )


def decode_pieces(
    df: DataFrame, model_path: str, *, ids: str = "ids", output: str = "text"
) -> DataFrame:
    """Decode the token ids in the `ids` column and write the text to the `output` column.

    A null or empty list decodes to an empty string. Control ids, null ids and out-of-vocabulary ids
    are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decoder = PieceDecoder(PieceModel.parse(Path(model_path).read_bytes()))

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        flat_ids, counts = from_lists(id_lists)
        return decoder.decode(flat_ids.fill_null(-1).to_numpy(), counts).cast(
            pa.binary()
        )

    return df.withColumn(
        output, make_valid_utf8(decode_ids(column(ids)).cast("string"))
    )


class PieceDecoder:
    """Decodes batches of token id lists using an id-to-bytes lookup table."""

    def __init__(self, model: PieceModel):
        surfaces = model.surfaces()
        strip_leading_space = model.add_dummy_prefix or model.remove_extra_whitespaces
        first_token_surfaces = [
            (
                surface[1:]
                if strip_leading_space and piece.text.startswith(SPACE_MARKER)
                else surface
            )
            for piece, surface in zip(model.pieces, surfaces, strict=True)
        ]
        self._size = len(surfaces)
        self._surfaces = pa.array(
            [*surfaces, b"", *first_token_surfaces], pa.large_binary()
        )
        self._is_silent = np.array([not surface for surface in [*surfaces, b""]])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        ids = np.where((ids < 0) | (ids > self._size), self._size, ids)
        empty_idx = np.flatnonzero(self._is_silent[ids])
        bounds = bounds_of(counts)
        ids = np.delete(ids, empty_idx)
        bounds = bounds - empty_idx.searchsorted(bounds)
        ids[bounds[:-1][np.diff(bounds) > 0]] += self._size + 1
        decoded = TextBuffer.of(self._surfaces.take(ids))
        return to_binary(decoded.data, decoded.bounds[bounds])


class PieceEncoder:
    """Encodes and validates batches of text, caching encodings per word if the model allows it."""

    def __init__(self, model_proto: bytes, n_threads: int):
        model = PieceModel.parse(model_proto)
        self._tokenizer = model.to_tokenizer()
        self._decoder = PieceDecoder(model)
        self._original = SentencePieceProcessor(model_proto=model_proto)
        self._n_threads = n_threads
        self._cache = WordCache() if model.words_are_independent else None

    def encode(self, texts: pa.Array) -> pa.StructArray:
        texts = texts.cast(pa.string()).fill_null("")
        ids, counts = (
            self._by_word(texts) if self._cache else self._verified(texts.to_pylist())
        )
        mismatch_idx = np.flatnonzero(ids < 0)
        ids[mismatch_idx] = ~ids[mismatch_idx]
        return to_struct(
            ids=to_lists(ids, counts),
            n_mismatched=np.diff(mismatch_idx.searchsorted(bounds_of(counts))),
            round_trip=pc.equal(
                self._decoder.decode(ids, counts), texts.cast(pa.large_binary())
            ),
        )

    def _by_word(self, texts: pa.Array) -> Encoded:
        """Split texts into words and encode them. Each word's leading space is its dummy prefix."""
        prefixed = TextBuffer.of(pc.binary_join_element_wise("", texts, " "))
        data = prefixed.data
        is_word_start = data == ord(" ")
        is_word_start[1:] &= (data[:-1] != ord(" ")) & (
            data[:-1] != SPACE_MARKER.encode()[-1]
        )
        is_word_start[prefixed.bounds[1:] - 1] = False
        return self._cache.encode(prefixed, is_word_start, self._encode_words)

    def _encode_words(self, words: pa.Array) -> Encoded:
        unprefixed = pc.binary_replace_slice(words, 0, 1, b"").cast(pa.large_string())
        return self._verified(unprefixed.to_numpy(zero_copy_only=False).tolist())

    def _verified(self, texts: list[str]) -> Encoded:
        """Encode with both libraries. On mismatch, use sentencepiece ids flagged by bitwise NOT."""
        set_tokenizer_threads(self._n_threads)
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        id_lists = [encoding.ids for encoding in encodings]
        for i, expected in enumerate(self._original.encode(texts, num_threads=1)):
            if id_lists[i] != expected:
                id_lists[i] = [~token_id for token_id in expected]
        return flatten_token_ids(id_lists)
