"""Test the document-to-training-sequence pipeline end to end, and each stage on edge-case rows."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kentro.llm import stages
from kentro.llm.word_cache import get_vocabulary_path
from kentro.sources.tables import read_table
from tests.helpers import read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_extra_columns,
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))


def test_pipeline_applies_every_stage_and_sequences_decode_to_cleaned_texts(
    spark, medium_tables, fitted_once, tokenizer, tmp_path
):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(medium_tables, "documents")
    }
    text_by_label = {}
    labels = read_table_rows(medium_tables, "labels")
    for row in sorted(labels, key=lambda row: len(texts[row["doc_id"]])):
        text_by_label[row["quality"], row["toxic"]] = texts[row["doc_id"]]
    words = text_by_label[1, 0].split()
    base_text, passage, other_text = (
        " ".join(words[a:b]) for a, b in [(0, 300), (400, 700), (800, 3000)]
    )
    near_duplicates = f"{base_text}\n{passage}", f"{base_text} and\n{passage}"
    corpus = [
        text_by_label[1, 1],
        text_by_label[0, 0],
        *near_duplicates,
        other_text + passage,
    ]
    pq.write_table(
        pa.table({"doc_id": range(5), "text": corpus}), tmp_path / "documents.parquet"
    )

    pieces = sorted(
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    )
    cleaned = dict(spark.read.parquet(f"{tmp_path}/out/documents").collect())
    sequences = collect_by_id(
        spark.read.parquet(f"{tmp_path}/out/sequences"), "sequence_id"
    )
    assert cleaned == {2: corpus[2], 4: other_text}
    tokens_by_doc = {doc_id: [] for doc_id in cleaned}
    for piece in pieces:
        ids = sequences[piece.sequence_id].ids[4 * piece.offset :][: 4 * piece.length]
        assert zlib.crc32(ids) == piece.ids_crc32 and piece.start == len(
            tokens_by_doc[piece.doc_id]
        )
        tokens_by_doc[piece.doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert len(pieces) > 2 and all(ids.pop() == 0 for ids in tokens_by_doc.values())
    assert {
        doc_id: tokenizer.decode(ids) for doc_id, ids in tokens_by_doc.items()
    } == cleaned
    assert sum(len(sequence.ids) for sequence in sequences.values()) == 4 * sum(
        piece.length for piece in pieces
    )
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")


def test_empty_input_produces_no_sequences(spark, fitted_once, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect() == []
    assert spark.read.parquet(f"{tmp_path}/out/sequences").collect() == []


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stages_handle_edge_case_rows_and_preserve_columns(
    spark, medium_tables, fitted_once, stage
):
    valid_text = read_table(spark, medium_tables, "documents").first().text
    long_text = "\n".join(
        row["text"] for row in read_table_rows(medium_tables, "documents")[1:]
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (20, valid_text),
        (20, valid_text),
        (None, valid_text),
        (None, None),
    ]
    rows.append((21, long_text))
    conflicting_columns = [
        "score",
        "passages",
        "tail_probability",
        "kept",
        "n_bytes",
        "component_id",
        "piece",
    ]
    docs = with_extra_columns(documents(spark, rows), *conflicting_columns).selectExpr(
        "*", "-1L AS n_chars"
    )
    result = stage(spark, docs.coalesce(1), medium_tables)
    output_rows = result.collect()
    assert len(long_text) > 1_000_000 and {20, None} <= {
        row.doc_id for row in output_rows
    }
    if stage is not stages.pack:
        assert result.dtypes == docs.dtypes
        assert {row[name] for row in output_rows for name in conflicting_columns} == {
            "mine"
        }
        assert all(
            row.n_chars == (-1 if row[:2] in rows else len(row.text))
            for row in output_rows
        )
    assert stage(spark, docs.limit(0), medium_tables).collect() == []
