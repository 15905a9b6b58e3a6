"""Read and write web pages as dictionary-compressed WARC archives.

An archive begins with a skippable frame that holds a Zstandard dictionary. Each record is then
compressed as a separate frame, which allows random access by offset, while the dictionary supplies
the headers and markup that records have in common.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    sha2,
    shiftrightunsigned,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from kentro.llm import warc_format
from kentro.llm.corpus import broadcast_if_small, working_space
from kentro.llm.texts import text_chunks
from kentro.operators.joins import join_skewed
from kentro.sources.folders import Folder
from kentro.sources.scratch import ScratchFolder

ARCHIVE_BYTES = 32 * 2**20
DICTIONARY_BYTES = 110 * 2**10
SAMPLE_BYTES = 8 * 2**20

# Approximate size of a record's headers, excluding the URL.
_HEADER_BYTES = 512
# A single record may take up at most 1 / _MIN_SAMPLE_RECORDS of the sample.
_MIN_SAMPLE_RECORDS = 16

# WARC extension header that stores the page id.
_PAGE_ID_HEADER = "Page-ID"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_WARCINFO_PAYLOAD = b"software: kentro\r\nformat: WARC File Format 1.1\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f\s]")
_RECORDS_PER_BATCH = 512

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    level: int = 6,
    archive_bytes: int = ARCHIVE_BYTES,
    sample_bytes: int = SAMPLE_BYTES,
) -> None:
    """Write one WARC record per row of `page_id`, `url` and `html` to the new directory `path`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes
    the response record and the others become revisit records that refer to it. Null ids sort
    lowest, and ties go to the larger URL. Identical rows produce identical records. A null `html`
    is treated as empty, a null URL becomes `about:blank`, and whitespace and control characters in
    a URL are percent-encoded. Pages may have any length, other columns are ignored, and empty input
    produces a directory with no archives.

    The dictionary is trained on a hash-based sample of whole records, up to `sample_bytes` in
    total. The sample affects only the compression ratio.

    Archives are committed by Spark's file writer, so any file system Spark supports works, failed
    or duplicate task attempts leave no files behind, and `_SUCCESS` is written last. The files hold
    `.warc.zst` data but keep the text writer's extension: `warc-zst-<number>-<id>.txt`.
    """
    Folder(pages.sparkSession, path).refuse_existing()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(string(html), '')) AS payload",
    )
    dictionary = _build_dictionary(_sample_pages(pages, sample_bytes), date)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[chunk] for batch in batches for chunk in text_chunks(batch["payload"])
        )
        records = (
            _build_page_record(date, **page)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for archive in _build_archives(records, dictionary, date, level, archive_bytes):
            yield pa.record_batch({"archive": [archive]})

    with working_space(pages.sparkSession) as scratch:
        marked_pages = _mark_duplicate_payloads(pages, min_revisit_bytes, scratch)
        archives = marked_pages.mapInArrow(
            encode_partition, "archive binary"
        ).selectExpr("string(archive)")
        options = {"maxRecordsPerFile": 1, "mapreduce.output.basename": "warc-zst"}
        archives.write.options(**options).text(path, compression="none", lineSep="\n")


def read_archives(
    spark: SparkSession, path: str, *, finished_only: bool = True
) -> DataFrame:
    """Read the archives in the directory `path`, returning one row per response or revisit record.

    A revisit has a null `payload`, and `refers_to` holds its response's `record_id`.
    `payload_digest` is the SHA-1 declared in the header, in hex. Each task holds one compressed
    archive in memory at a time, and a corrupt archive raises an error.

    A directory without `_SUCCESS` also raises, because the write may be incomplete. For archives
    from external sources, pass `finished_only=False`; `path` may then be a glob pattern.
    """
    if finished_only and not Folder(spark, path).is_finished():
        raise FileNotFoundError(f"no finished archive folder at {path}")
    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInArrow(
        _read, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's `columns` from its response and add that page's id as `response_page_id`.

    These columns are null if the response is missing. Duplicate records are preserved; if several
    responses share a record id, the maximum by page id and then `columns` supplies the values.
    Records with any other type, including null, are dropped. Other columns may have any name, and
    empty input produces empty output.
    """
    max_response = F.max(struct(col("page_id").alias("response_page_id"), *columns))
    responses = (
        records.where("record_type = 'response'")
        .groupBy(col("record_id").alias("refers_to"))
        .agg(max_response.alias("response"))
        .select("refers_to", "response.*")
    )
    revisits = records.where("record_type = 'revisit'").drop(
        "response_page_id", *columns
    )
    return (
        records.where("record_type = 'response'")
        .withColumn("response_page_id", lit(None).cast("long"))
        .unionByName(join_skewed(revisits, responses, "refers_to", "left"))
    )


def _mark_duplicate_payloads(
    pages: DataFrame, min_revisit_bytes: int, scratch: ScratchFolder
) -> DataFrame:
    """Add `original`, the canonical page that stores the payload, to pages that share a payload."""
    hashed_pages = pages.withColumn("digest", unhex(sha2("payload", 256)))
    duplicate_groups = scratch.materialize(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max(struct("page_id", "url")).alias("original"), count("*").alias("n"))
        .where("n > 1")
    )
    originals = broadcast_if_small(
        duplicate_groups, 96 + zeroifnull(octet_length("original.url"))
    )
    return join_skewed(hashed_pages, originals, "digest", "left").drop("digest", "n")


def _sample_pages(pages: DataFrame, sample_bytes: int) -> list[dict]:
    """Sample pages in hash order, up to `sample_bytes` in total.

    Only hashes and sizes are collected to find the cutoff; the payloads are fetched afterwards.
    """
    max_records = sample_bytes // _HEADER_BYTES + 1
    record_size = F.length("payload") + zeroifnull(octet_length("url")) + _HEADER_BYTES
    row_hash = shiftrightunsigned(xxhash64(*pages.columns), 1)
    candidates = pages.withColumns({"lot": row_hash, "size": record_size}).where(
        (col("lot") < 2.0**63 * max_records / max(1, pages.count()))
        & (col("size") <= sample_bytes // _MIN_SAMPLE_RECORDS)
    )
    sizes = candidates.select("lot", "size").orderBy("lot").limit(max_records).toArrow()
    excluded_hashes = sizes["lot"].to_numpy()[
        sizes["size"].to_numpy().cumsum() > sample_bytes
    ]
    sample = (
        candidates.where(col("lot") < int(excluded_hashes[0]))
        if len(excluded_hashes)
        else candidates
    )
    return sample.toArrow().sort_by("lot").select(pages.columns).to_pylist()


def _build_dictionary(sample: list[dict], date: str) -> bytes:
    # Dictionary training fails with too few samples, so pad the input with warcinfo records.
    records = [_build_warcinfo_record(date, i) for i in range(16)]
    records += [_build_page_record(date, **page) for page in sample]
    return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=512, d=8).as_bytes()


def _to_target_uri(url: str | None) -> str:
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url or "about:blank")


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None = None,
) -> bytes:
    digest = warc_format.labelled_digest(payload)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": warc_format.make_record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _to_target_uri(url),
        "WARC-Payload-Digest": digest,
        _PAGE_ID_HEADER: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original in (None, {"page_id": page_id, "url": url}):
        return warc_format.format_record(
            fields, _HTTP_HEADER_TEMPLATE % len(payload) + payload
        )
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": warc_format.REVISIT_PROFILE,
        "WARC-Refers-To": warc_format.make_record_id(
            date, original["page_id"], original["url"], digest
        ),
        "WARC-Refers-To-Target-URI": _to_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return warc_format.format_record(fields, _HTTP_HEADER_TEMPLATE % len(payload))


def _build_warcinfo_record(date: str, record_key: object) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": warc_format.make_record_id(date, record_key),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return warc_format.format_record(fields, _WARCINFO_PAYLOAD)


def _build_archives(
    records: Iterable[bytes],
    dictionary: bytes,
    date: str,
    level: int,
    archive_bytes: int,
) -> Iterator[bytes]:
    """Yield compressed archives without their final byte, the newline Spark's text writer appends.

    That byte becomes the content of a trailing skippable frame, which readers ignore.
    """
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary
    )
    header = warc_format.build_skippable_frame(
        warc_format.DICTIONARY_FRAME_MAGIC, compressed_dict
    )
    trailer = warc_format.build_skippable_frame(
        warc_format.SKIPPABLE_MAGIC_RANGE[0], b"\n"
    )[:-1]
    frames = map(compressor.compress, records)
    for first_frame in frames:
        warcinfo = compressor.compress(
            _build_warcinfo_record(date, warc_format.labelled_digest(first_frame))
        )
        parts = [header, warcinfo, first_frame]
        size = len(first_frame)
        while size < archive_bytes and (frame := next(frames, None)):
            parts.append(frame)
            size += len(frame)
        yield b"".join([*parts, trailer])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            for offset, length, record in warc_format.read_frames(content.as_buffer()):
                fields, block = warc_format.parse_record(record)
                if fields.get("warc-type") in ("response", "revisit"):
                    rows.append(
                        (path, offset, length, *_extract_page_fields(fields, block))
                    )
                if len(rows) == _RECORDS_PER_BATCH:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(rows, pa.struct(_RECORD_SCHEMA))
                    )
                    rows = []
    yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_RECORD_SCHEMA)))


def _extract_page_fields(fields: dict[str, str], block: bytes) -> tuple:
    page_id = fields.get(_PAGE_ID_HEADER.lower())
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    is_response = fields["warc-type"] == "response"
    return (
        fields["warc-type"],
        fields.get("warc-record-id"),
        fields.get("warc-refers-to"),
        page_id and int(page_id),
        fields.get("warc-target-uri"),
        fields.get("warc-date"),
        base64.b32decode(digest).hex() if algorithm == "sha1" else None,
        block.partition(warc_format.BLANK_LINE)[2] if is_response else None,
    )
