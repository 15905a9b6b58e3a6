"""End-to-end job tests on the provided tables and on synthetic edge-case tables."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from kentro.llm import jobs, jobs_sql
from kentro.llm.word_cache import get_vocabulary_path
from tests.compare import assert_same_rows, connect_duckdb
from tests.helpers import get_executed_plan, read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
)


@pytest.fixture(scope="module")
def odd_tables(tmp_path_factory) -> str:
    rng = random.Random(22)
    folder = tmp_path_factory.mktemp("odd")
    base = generate_text(rng, 200)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        base,
        base,
        replace_random_words(rng, base, 2),
        "the MIT\nLicense; Apache_license",
    ]
    vectors = [
        None,
        [None, 1.0],
        [float("nan"), 1.0],
        *([n % 3 / 7, -0.2] for n in range(40)),
    ]
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "pages": {"page_id": range(len(texts)), "url": texts[::-1], "html": texts},
        "embeddings": {"vec_id": range(len(vectors)), "embedding": vectors},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
@pytest.mark.parametrize(
    "job, sql",
    [
        pytest.param(jobs.archived_pages, jobs_sql.ARCHIVED_PAGES, id="archives"),
        pytest.param(
            jobs.nearest_embeddings, jobs_sql.NEAREST_EMBEDDINGS, id="embeddings"
        ),
        pytest.param(
            jobs.near_duplicate_groups, jobs_sql.NEAR_DUPLICATE_GROUPS, id="duplicates"
        ),
        pytest.param(jobs.minhash_groups, jobs_sql.MINHASH_GROUPS, id="minhash"),
        pytest.param(jobs.license_report, jobs_sql.LICENSE_MENTIONS, id="licenses"),
        pytest.param(jobs.spelling_variants, jobs_sql.SPELLING_VARIANTS, id="spelling"),
        pytest.param(jobs.periodic_runs, jobs_sql.PERIODIC_RUNS, id="periodic"),
    ],
)
def test_exact_jobs_match_sql(request, spark, job, sql, tables):
    data_dir = request.getfixturevalue(tables)
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert_same_rows(
        job(spark, data_dir).toArrow().select(expected.column_names), expected
    )


def test_license_template_labels_extend_phrase_labels(spark, medium_tables):
    report = jobs.license_report(spark, medium_tables)
    rows = report.collect()
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    detected_labels = {
        label for row in rows if row.score for label in row.labels.split(",")
    }
    assert detected_labels == {
        "all-rights-reserved",
        "apache",
        "cc-by-nc",
        "gpl",
        "mit",
    }
    assert "Exchange" not in get_executed_plan(report)


def test_every_document_is_encoded_and_verified(spark, small_tables):
    rows = jobs.encoded_documents(spark, small_tables).collect()
    assert len(rows) == len(read_table_rows(small_tables, "documents"))
    assert all(row.round_trip and row.n_mismatched == 0 for row in rows)


def test_removed_repeats_report(spark, odd_tables):
    rows = collect_by_id(jobs.removed_repeats(spark, odd_tables))
    empty_hash, single_char_hash = (
        hashlib.sha256(content).hexdigest() for content in (b"", b"a")
    )
    assert [rows[0], rows[5], rows[12]] == [
        (0, 0, 0, 0, empty_hash),
        (5, 3000, 2999, 1, single_char_hash),
        (12, 3000, 3000, 1, empty_hash),
    ]


@pytest.mark.parametrize(
    "job, label", [(jobs.toxicity_scores, "toxic"), (jobs.quality_grades, "quality")]
)
def test_held_out_accuracy(spark, medium_tables, fitted_once, job, label):
    scores = collect_by_id(job(spark, medium_tables))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scores.items()
    )
    labels = read_table_rows(medium_tables, "labels")
    held_out = [row for row in labels if scores[row["doc_id"]].held_out]
    n_correct = sum(scores[row["doc_id"]].predicted == row[label] for row in held_out)
    assert n_correct >= 0.95 * len(held_out)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_packed_chunks_match_token_checksums_and_are_contiguous(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    for row in read_table_rows(data_dir, "documents"):
        token_ids = np.array([*tokenizer.encode(row["text"] or "").ids, 0], "<u4")
        chunk_ends = range(len(token_ids), 0, -2048)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *chunk_ends], chunk_ends)):
            expected.append(
                (
                    row["doc_id"],
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    rows = jobs.packed_documents(spark, data_dir).collect()
    sequence_lengths = Counter()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        max(sequence_lengths.values()) <= 2048
        and len(sequence_lengths) < sequence_lengths.total() / 2048 + 2
    )


def test_periodic_runs_report(spark):
    texts = {1: "x " + "a b " * 7 + "y" + " c" * 7 + " z" * 6, 2: None}
    hash_inputs = [b"1,14,2\n16,7,1\n23,6,1\n", b"x a b y c z", b""]
    runs_hash, collapsed_hash, empty_hash = (
        hashlib.sha256(content).hexdigest() for content in hash_inputs
    )
    assert collect_by_id(jobs.periodic_report(documents(spark, texts))) == {
        1: (1, 3, 1, 14, 2, 7000, runs_hash, collapsed_hash),
        2: (2, 0, None, None, None, None, empty_hash, empty_hash),
    }
