import hashlib
import io
import random
import shutil
import struct

import pytest
import zstandard

from kentro.frames import create_local_dataframe
from kentro.llm import warc, warc_format
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_extra_columns

SCHEMA = "page_id long, url string, html string"
N_TASKS, ARCHIVE_BYTES = 2, 4000


def generate_pages() -> list[tuple]:
    rng = random.Random(6)
    template = f"<html><nav>{generate_text(rng, 150)}</nav><p>%s</p></html>"
    rows = [
        (n, f"http://example.org/{n}", template % generate_text(rng, 30))
        for n in range(200)
    ]
    rows += [(300 + n, None, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    header_injection_url = "http://example.org/a b\r\nWARC-Type: x"
    rows += [(n, header_injection_url, "é" * 500) for n in (400, 402, 401, None)]
    rows += [(n, "http://example.org/short", "y" * 999) for n in (500, 501)]
    rows += [(600, "http://example.org/twice", "\r\n\r\nWARC/1.1\r\n" * 100)] * 2
    return [*rows, (700, "http://example.org/long", generate_text(rng, 100_000))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "crawl 1"
    pages_df = with_extra_columns(
        create_local_dataframe(spark, generate_pages(), SCHEMA), "payload", "original"
    )
    warc.write_archives(
        pages_df.coalesce(N_TASKS), str(path), archive_bytes=ARCHIVE_BYTES
    )
    return path


def test_pages_round_trip_and_large_duplicates_become_revisits(spark, folder):
    records = warc.resolve_revisits(
        warc.read_archives(spark, str(folder)), "payload"
    ).collect()
    assert sorted(((row.page_id, row.payload) for row in records), key=str) == sorted(
        ((page_id, (html or "").encode()) for page_id, _, html in generate_pages()),
        key=str,
    )
    assert all(
        row.payload_digest == hashlib.sha1(row.payload).hexdigest() for row in records
    )
    revisits = {row.page_id: row.response_page_id for row in records if row.refers_to}
    assert revisits == {400: 402, 401: 402, None: 402}
    urls = {row.page_id: row.url for row in records}
    assert (urls[300], urls[400]) == (
        "about:blank",
        "http://example.org/a%20b%0D%0AWARC-Type:%20x",
    )


def test_standard_zstd_decoder_reads_archive_with_embedded_dictionary(folder):
    archives = [path.read_bytes() for path in folder.glob("warc-zst-*")]
    assert len(archives) > N_TASKS
    bytes_with_dictionary = bytes_without_dictionary = 0
    for data in archives:
        magic, length = struct.unpack_from("<II", data)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + length])
        )
        decoder = zstandard.ZstdDecompressor(dictionary)
        frames = list(warc_format.read_frames(data))
        assert sum(size for _, size, _ in frames[1:-1]) < ARCHIVE_BYTES
        decompressed = decoder.stream_reader(
            io.BytesIO(data), read_across_frames=True
        ).read()
        assert decompressed.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        assert decompressed == b"".join(record for _, _, record in frames)
        for offset, size, record in frames:
            assert decoder.decompress(data[offset : offset + size]) == record
            if b"<nav>" in record:
                bytes_with_dictionary += size
                bytes_without_dictionary += len(zstandard.compress(record, 6))
    assert bytes_with_dictionary < bytes_without_dictionary / 2


def test_truncated_archive_raises(folder):
    # The archive is deliberately truncated for this test.
    with pytest.raises(ValueError, match="cut off"):
        list(
            warc_format.read_frames(next(folder.glob("warc-zst-*")).read_bytes()[:-20])
        )


def test_read_rejects_incomplete_directory_by_default(spark, folder, tmp_path):
    shutil.copy(next(folder.glob("warc-zst-*")), tmp_path / "one.warc.zst")
    with pytest.raises(FileNotFoundError, match="no finished archive folder"):
        warc.read_archives(spark, str(tmp_path))
    partial_df = warc.read_archives(
        spark, f"{tmp_path}/*.warc.zst", finished_only=False
    )
    assert 0 < partial_df.count() < len(generate_pages())


@pytest.mark.parametrize("n_tasks", [1, 3])
def test_dictionary_sample_contains_full_pages_within_byte_limit(spark, n_tasks):
    payload_expr = "binary(repeat('x', if(id % 50 = 0, 1000000, 20000 + int(id))))"
    pages_df = spark.range(0, 500, 1, n_tasks).selectExpr(
        "id", "string(NULL)", payload_expr
    )
    sample = warc._sample_pages(
        pages_df.toDF("page_id", "url", "payload"), sample_bytes=1_000_000
    )
    assert all(len(page["payload"]) == 20_000 + page["page_id"] for page in sample)
    assert 950_000 < sum(len(page["payload"]) for page in sample) < 1_000_000


def test_resolve_revisits_handles_edge_case_records(spark):
    rows = [(1, "response", "a", None, "x")] * 2 + [(2, "revisit", "b", "a", None)] * 2
    rows += [
        (3, "revisit", "c", "gone", None),
        (4, "revisit", None, None, None),
        (None,) * 5,
    ]
    schema = "page_id long, record_type string, record_id string, refers_to string, payload string"
    records_df = with_extra_columns(
        create_local_dataframe(spark, rows, schema), "response", "response_page_id"
    )
    resolved_rows = warc.resolve_revisits(records_df, "payload").collect()
    assert sorted(
        (row.page_id, row.payload, row.response_page_id) for row in resolved_rows
    ) == [
        *[(1, "x", None)] * 2,
        *[(2, "x", 1)] * 2,
        *[(3, None, None), (4, None, None)],
    ]
    assert {row[name] for row in resolved_rows for name in ("_route", "response")} == {
        "mine"
    }
    assert warc.resolve_revisits(records_df.limit(0), "payload").collect() == []


def test_write_rejects_existing_directory(spark, folder):
    with pytest.raises(FileExistsError):
        warc.write_archives(create_local_dataframe(spark, [], SCHEMA), str(folder))


def test_empty_table(spark, tmp_path):
    warc.write_archives(
        create_local_dataframe(spark, [], SCHEMA), str(tmp_path / "none")
    )
    assert warc.read_archives(spark, str(tmp_path / "none")).collect() == []
