"""Build and parse WARC 1.1 records (ISO 28500). Each is a separate gzip member, allowing random access by offset."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE = "response"
REVISIT = "revisit"
# Standard profile URI for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension fields that link records to their source rows.
PAGE_FIELD = "Page-ID"
REFERS_TO_PAGE_FIELD = "Refers-To-Page-ID"

_GZIP = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_READ_BYTES = 1 << 15
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """Which page was fetched from where and when. ``date`` reads like ``2026-01-31T12:00:00Z``."""

    page_id: int | None
    url: str | None
    date: str

    @property
    def target_uri(self) -> str:
        """The URL, percent-encoded for use in a header."""
        return quote(self.url or "about:blank", safe=string.punctuation)

    def record_id(self, digest: str) -> str:
        """Return a deterministic record id, so a task can reference a record that another task writes."""
        name = f"{self.page_id} {self.target_uri} {self.date} {digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


class Record(NamedTuple):
    """A record's byte range in its archive, header fields keyed by lowercase name, and content block."""

    offset: int
    length: int
    fields: Mapping[str, str]
    block: bytes

    def http_message(self) -> tuple[Mapping[str, str], bytes]:
        """Return the block's HTTP headers and payload. A non-HTTP block is treated entirely as payload."""
        return (
            _parse_message(self.block)
            if self.block.startswith(b"HTTP/")
            else ({}, self.block)
        )


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of an archive."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: mapflow\r\nformat: WARC File Format 1.1\r\n"
    )


def build_capture_record(
    capture: Capture, payload: bytes, original: Capture | None = None
) -> bytes:
    """Build a response record, or a header-only revisit record if given the payload's ``original`` capture."""
    digest = sha1_base32(payload)
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": capture.record_id(digest),
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.target_uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_FIELD: capture.page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if original is None:
        return _build_gzip_member(fields, header.encode() + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id(digest),
        "WARC-Refers-To-Target-URI": original.target_uri,
        "WARC-Refers-To-Date": original.date,
        REFERS_TO_PAGE_FIELD: original.page_id,
        "WARC-Truncated": "length",
    }
    return _build_gzip_member(fields | revisit_fields, header.encode())


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from the current stream position, holding one in memory at a time. Raise on corrupt data."""
    offset, buffer = stream.tell(), b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP)
        parts = []
        length = 0
        while not decompressor.eof:
            chunk = buffer or stream.read(_READ_BYTES)
            if not chunk:
                raise ValueError(f"the archive ends inside the record at byte {offset}")
            parts.append(decompressor.decompress(chunk))
            buffer = decompressor.unused_data
            length += len(chunk) - len(buffer)
        content = b"".join(parts)
        fields, body = _parse_message(content)
        if not content.startswith(b"WARC/") or fields.get("content-length") != str(
            len(body) - len(_BLANK_LINE)
        ):
            raise ValueError(
                f"the gzip member at byte {offset} is not one whole WARC record"
            )
        yield Record(offset, length, fields, body.removesuffix(_BLANK_LINE))
        offset += length


def _build_gzip_member(fields: Mapping[str, Any], block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
    return zlib.compress(
        header.encode() + block + _BLANK_LINE, _COMPRESSION_LEVEL, _GZIP
    )


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body
