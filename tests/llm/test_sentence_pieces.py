import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from kentro.frames import create_local_dataframe
from kentro.llm.piece_model import PieceType, PieceModel
from kentro.llm.sentence_pieces import PieceEncoder, decode_pieces, encode_pieces
from kentro.llm.word_cache import get_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_extra_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    " " * 15,
    "\n",
    "▁",
    "the",
    "<s>",
    "<0x41>",
    "<unk>",
    "é",
    "Á",
    "🙂",
    "12",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join)


@pytest.fixture(scope="module")
def model_path() -> str:
    return get_vocabulary_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def original(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def encoder(model_path):
    return PieceEncoder(Path(model_path).read_bytes(), n_threads=1)


def build_serialized_model(
    pieces: list[tuple[str, float, PieceType]], model_type: int
) -> bytes:
    """Hand-encode a SentencePiece model protobuf with byte fallback and whitespace collapsing."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    reserved_pieces = [
        ("<unk>", 0, PieceType.UNKNOWN),
        ("<s>", 0, PieceType.CONTROL),
        ("</s>", 0, PieceType.CONTROL),
    ]
    reserved_pieces += [(f"<0x{byte:02X}>", 0, PieceType.BYTE) for byte in range(256)]
    serialized_pieces = (
        encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in reserved_pieces + pieces
    )
    trainer_spec = bytes([0x18, model_type, 0x98, 0x02, 1])
    return (
        b"".join(serialized_pieces)
        + encode_field(2, trainer_spec)
        + encode_field(3, encode_field(1, b"identity"))
    )


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXTS, min_size=1))
def test_converted_tokenizer_matches_sentencepiece_on_full_texts(
    encoder, original, texts
):
    for text, row in zip(
        texts, encoder.encode(pa.array(texts)).to_pylist(), strict=True
    ):
        assert tuple(row.values()) == (original.encode(text), 0, "▁" not in text)


def test_consecutive_space_merges_match_sentencepiece(model_path, original):
    tokenizer = PieceModel.parse(Path(model_path).read_bytes()).to_tokenizer()
    for text in (f"a{' ' * n}{suffix}" for n in range(70) for suffix in ("", "b", "7")):
        assert tokenizer.encode(text).ids == original.encode(text)
        assert tokenizer.decode(original.encode(text)) == text


def test_unigram_scores_and_byte_fallback():
    rng = random.Random(7)
    vocabulary = ["▁", "a", "b", "c", "▁a", "ab", "bc", "abc", "▁ab", "ca", "▁c", "cab"]
    protobuf = build_serialized_model(
        [(piece, -rng.uniform(1, 9), PieceType.NORMAL) for piece in vocabulary], 1
    )
    texts = [
        "".join(rng.choices([*"abcabc  é\n", "<s>"], k=n % 30)) for n in range(300)
    ]
    rows = PieceEncoder(protobuf, n_threads=1).encode(pa.array(texts))
    expected = SentencePieceProcessor(model_proto=protobuf).encode(texts)
    assert rows.field("ids").to_pylist() == expected
    assert not rows.field("n_mismatched").to_numpy().any()


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nmt_nfkc_cf"])
def test_character_map_normalization_matches_sentencepiece(rule):
    rng = random.Random(9)
    normalizer = SentencePieceNormalizer(
        rule_name=rule,
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    pieces = [
        (piece, -rng.uniform(1, 9), PieceType.NORMAL)
        for piece in [*"▁afi1é", "fi", "▁a", "kg"]
    ]
    protobuf = build_serialized_model(pieces, 1) + normalizer.serialized_model_proto()
    fragments = [*"aAfi \t\n\u00a0\u3000ﬁ①Ａ㎏É語", "e\u0301"]
    texts = ["".join(rng.choices(fragments, k=n % 20)) for n in range(300)]
    rows = PieceEncoder(protobuf, n_threads=1).encode(pa.array(texts))
    expected = SentencePieceProcessor(model_proto=protobuf).encode(texts)
    assert rows.field("ids").to_pylist() == expected
    assert not rows.field("n_mismatched").to_numpy().any()


def test_counts_mismatches_and_returns_sentencepiece_ids():
    pieces = [
        *((piece, -1.0, PieceType.NORMAL) for piece in "▁abc"),
        ("abc", 0.0, PieceType.USER_DEFINED),
    ]
    protobuf = build_serialized_model(pieces, 2)
    rows = (
        PieceEncoder(protobuf, n_threads=1).encode(pa.array(["abc", "cba"])).to_pylist()
    )
    assert rows[0]["ids"] == SentencePieceProcessor(model_proto=protobuf).encode("abc")
    assert [row["n_mismatched"] for row in rows] == [2, 0]


def test_edge_case_texts_round_trip(spark, model_path, original):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(8), 150_000),
    ]
    docs_df = with_extra_columns(
        documents(spark, [(None, text) for text in texts]), "ids"
    ).coalesce(1)
    rows = decode_pieces(
        encode_pieces(docs_df, model_path), model_path, output="decoded"
    ).collect()
    assert [row.ids for row in rows] == [original.encode(text or "") for text in texts]
    assert all(row.round_trip and row.decoded == (row.text or "") for row in rows)
    assert encode_pieces(docs_df.limit(0), model_path).collect() == []


def test_decodes_edge_case_token_ids(spark, model_path, original):
    hello_ids = original.encode("hello world")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [None, -5, 10**6, *hello_ids],
        [original.piece_to_id("<0xC3>")],
    ]
    ids_df = create_local_dataframe(
        spark, [(ids,) for ids in id_lists], "ids array<int>"
    ).coalesce(1)
    decoded = [row.text for row in decode_pieces(ids_df, model_path).collect()]
    assert decoded == ["", "", "hello world", "hello world", "�"]
