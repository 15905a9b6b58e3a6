"""Serialize and parse WARC 1.1 records and their frames in dictionary-compressed Zstandard files."""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator, Mapping

import zstandard

# The magic numbers of skippable frames. WARC reserves one of them for the dictionary.
SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
DICTIONARY_FRAME_MAGIC = 0x184D2A5D

# The standard WARC profile for a record whose payload is stored in another record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

BLANK_LINE = b"\r\n\r\n"
_SKIPPABLE_HEADER = "<II"
_SKIPPABLE_HEADER_BYTES = 8
_RLE_BLOCK_TYPE = 1


def make_record_id(*key_parts) -> str:
    """Return a deterministic id from `key_parts`, so that any task can compute any record's id."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def labelled_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting None fields and adding the block's digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), BLANK_LINE, block, BLANK_LINE]
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's fields, keyed by lowercase name, and its block. Raise if it is malformed."""
    header, _, body = record.partition(BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    parts = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in parts}
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or body[length:] != BLANK_LINE:
        raise ValueError("not a whole WARC record")
    return fields, body[:length]


def build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


def read_frames(archive: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each record's frame."""
    view = memoryview(archive)
    offset = 0
    decompressor = zstandard.ZstdDecompressor()
    while offset < len(view):
        magic, length = struct.unpack_from(_SKIPPABLE_HEADER, view, offset)
        is_skippable = magic in SKIPPABLE_MAGIC_RANGE
        length = (
            length + _SKIPPABLE_HEADER_BYTES
            if is_skippable
            else _frame_length(view[offset:])
        )
        frame = view[offset : offset + length]
        if len(frame) < length:
            raise ValueError("the archive is cut off")
        if magic == DICTIONARY_FRAME_MAGIC:
            content = bytes(frame[_SKIPPABLE_HEADER_BYTES:])
            if content.startswith(zstandard.FRAME_HEADER):
                content = (
                    zstandard.ZstdDecompressor().decompressobj().decompress(content)
                )
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(content)
            )
        elif not is_skippable:
            yield offset, length, decompressor.decompressobj().decompress(frame)
        offset += length


def _frame_length(data: memoryview) -> int:
    """Compute the length of the first frame from its block headers (RFC 8878)."""
    length = zstandard.frame_header_size(data)
    is_last = False
    while not is_last and length <= len(data):
        header = int.from_bytes(data[length : length + 3], "little")
        is_last = header & 1
        block_type = header >> 1 & 3
        block_size = header >> 3
        length += 3 + (1 if block_type == _RLE_BLOCK_TYPE else block_size)
    return length + 4 * zstandard.get_frame_parameters(data).has_checksum
