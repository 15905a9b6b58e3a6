import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from kentro.frames import create_local_dataframe
from kentro.llm import corpus
from kentro.llm.arrays import to_lists
from kentro.llm.packing import (
    BinPackingRule,
    TextEncoder,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    pack_with_ids,
)
from kentro.llm.texts import TextBuffer
from kentro.llm.word_cache import WordCache, flatten_token_ids, get_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_extra_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "'s",
    "'",
    "ll",
    "<|endoftext|>",
    "à",
    "42",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(get_vocabulary_path(request.param)).read_text("utf-8")
    return TextEncoder(tokenizer_json, n_threads=1), Tokenizer.from_str(tokenizer_json)


def brute_force_best_fit(lengths: list[int], rule: BinPackingRule) -> list[int]:
    residuals, bins = [], []
    for length in lengths:
        demand = np.array([length, 1, length**2])
        candidates = []
        for bin_id, residual in enumerate(residuals):
            if (demand <= residual).all():
                a, b = (
                    (residual - demand,) * 2
                    if rule.choose_by == "norm"
                    else (residual, demand)
                )
                candidates.append(
                    (sum(rule.weights * a * b / rule.capacity**2), bin_id)
                )
        if not candidates:
            residuals.append(rule.capacity)
        bins.append(min(candidates, default=(0, len(residuals) - 1))[1])
        residuals[bins[-1]] -= demand
    return bins


@settings(deadline=None)
@given(st.lists(TEXTS, min_size=1))
def test_encoding_by_word_equals_encoding_whole_texts(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert to_lists(*encoder.encode(pa.array(texts))).to_pylist() == expected


@pytest.mark.parametrize("max_bytes, n_calls", [(10**6, 1), (10, 2)])
def test_cache_encodes_each_word_once_until_full(max_bytes, n_calls):
    calls = []

    def encode_as_bytes(words):
        calls.append(words.to_pylist())
        return flatten_token_ids(calls[-1])

    cache = WordCache(max_bytes)
    texts = TextBuffer.of(pa.array([" a bc a", None, " bc"]))
    for _ in range(2):
        ids, counts = cache.encode(texts, texts.data == ord(" "), encode_as_bytes)
        assert (bytes(ids.tolist()), counts.tolist()) == (b" a bc a bc", [7, 0, 3])
    assert calls == [[b" a", b" bc"]] * n_calls


@pytest.mark.parametrize("choose_by", ["norm", "dot"])
def test_bin_packing_respects_all_three_capacity_limits(choose_by):
    rule = BinPackingRule(128, 4, 4096, (1.0, 0.5, 0.25), choose_by)
    lengths = np.sort(np.random.default_rng(9).integers(1, 65, 300))[::-1]
    bins, _ = rule.place(lengths)
    assert bins.tolist() == brute_force_best_fit(lengths, rule)
    assert (
        [np.bincount(bins, lengths**power).max() for power in (1, 0, 2)]
        <= rule.capacity
    ).all()
    with pytest.raises(ValueError, match="does not fit"):
        rule.place(np.array([65]))


def test_sequences_preserve_all_tokens_of_edge_case_documents(spark):
    path = get_vocabulary_path("byte_bpe_50k.json")
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        generate_text(random.Random(10), 3000),
    ]
    docs = with_extra_columns(documents(spark, enumerate(texts)), "pieces")
    pieces = tokenize_into_pieces(docs.coalesce(1), path, 64)
    packed = pack_pieces(
        with_extra_columns(pieces, "offset"), BinPackingRule(tokens=64), pool_pieces=100
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert max(map(len, sequences.values())) == 4 * 64
    tokens_by_doc = defaultdict(list)
    for row in sorted(packed.collect(), key=lambda row: row.piece):
        assert row.start == len(tokens_by_doc[row.doc_id]) and (
            row.length == 64 or row.piece == 0
        )
        token_ids = np.frombuffer(
            sequences[row.sequence_id], "<u4", row.length, 4 * row.offset
        )
        tokens_by_doc[row.doc_id] += token_ids.tolist()
    tokenizer = Tokenizer.from_file(path)
    assert tokens_by_doc == {
        n: [*tokenizer.encode(text or "").ids, 0] for n, text in enumerate(texts)
    }


def test_duplicate_rows_are_balanced_across_pools_and_packed_tightly(spark):
    lengths = np.random.default_rng(11).lognormal(6, 1, 4000).astype(int) % 2048 + 1
    rows = [(None, 0, length) for length in [*lengths.tolist(), None]]
    pieces = create_local_dataframe(spark, rows, "doc_id long, piece int, length long")
    packed = pack_pieces(pieces, pool_pieces=1500).toPandas()
    assert (
        len(packed) == 4001 and (packed["sequence_id"] % 3).value_counts().max() < 1500
    )
    assert packed["sequence_id"].nunique() <= lengths.sum() / 2048 + 4
    assert pack_pieces(pieces.limit(0)).collect() == []


@pytest.mark.parametrize("broadcast_bytes", [0, corpus.MAX_BROADCAST_BYTES])
def test_packs_and_assembles_edge_case_pieces_with_token_ids(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [(None, 0, 2, b"a" * 8), *[(7, 0, 1, b"b" * 4)] * 2, (8, None, None, None)]
    pieces = create_local_dataframe(
        spark, rows, "doc_id long, piece int, length long, ids binary"
    )
    packed = pack_with_ids(
        with_extra_columns(pieces, "offset", "parts"), BinPackingRule(tokens=4)
    )
    unassigned = packed.withColumn("sequence_id", lit(None).cast("long"))
    assert assemble_sequences(packed.union(unassigned)).collect() == [
        (0, b"a" * 8 + b"b" * 8, [None, 7, 7, 8], [0, 2, 3, 4])
    ]
    assert assemble_sequences(pack_with_ids(pieces.limit(0))).collect() == []
