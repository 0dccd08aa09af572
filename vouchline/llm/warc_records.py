"""The subset of the WARC 1.1 record format (ISO 28500) needed to write and validate web page records."""

import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URI = "about:invalid"

_VERSION_LINE = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31


class CorruptArchiveError(ValueError):
    """Raised when a record is malformed, is truncated, or fails digest validation."""


class WarcRecord(NamedTuple):
    """A parsed WARC record: its header fields, keyed by lowercase name, and its content block."""

    fields: Mapping[str, str]
    block: bytes


def format_digest(data: bytes) -> str:
    """Return the SHA-256 digest of ``data``, formatted as a WARC digest field value."""
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def record_id(*key_parts: object) -> str:
    """Return a deterministic record id derived from ``key_parts``, so that ids are stable across runs."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def encode_target_uri(url: bytes | None) -> str:
    """Percent-encode spaces, control characters and non-ASCII bytes so that a URL is safe to use in a header."""
    return quote(url, safe=string.punctuation) if url else PLACEHOLDER_URI


def build_http_header(payload_bytes: int) -> bytes:
    """Build the HTTP response header that precedes a page's payload."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def compress_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a standalone gzip member, adding its length and block digest and omitting null fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_digest(block),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        b"".join([_VERSION_LINE, header.encode(), b"\r\n", block, _BLANK_LINE]),
        level,
        _GZIP_WBITS,
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of a decompressed archive, validating each record's length and block digest."""
    while version := stream.readline():
        fields = read_header_fields(stream)
        if version != _VERSION_LINE or not fields.get("content-length", "").isdigit():
            raise CorruptArchiveError(
                f"Not the start of a WARC record: {version[:40]!r}"
            )
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE or fields.get(
            "warc-block-digest"
        ) != format_digest(block):
            raise CorruptArchiveError(
                f"The record {fields.get('warc-record-id')} is cut short or altered"
            )
        yield WarcRecord(fields, block)


def read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse ``name: value`` header lines up to the next blank line into a dict keyed by lowercase name."""
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("latin-1").partition(":")
        fields[name.lower()] = value.strip()
    return fields
