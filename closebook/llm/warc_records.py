"""Serialize and parse WARC 1.1 records (ISO 28500). Each is a separate gzip member, allowing random access by offset."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_ID_PREFIX = "urn:closebook:page:"
_PAGE_ID = re.compile(rf"<{_ID_PREFIX}(-?\d+):")
_SHA1_DIGEST = re.compile("sha1:([A-Z2-7]{32})")
_PLACEHOLDER_URL = "about:blank"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3
_SCAN_CHUNK_BYTES = 64 << 10


class CapturedPage(NamedTuple):
    """A captured page. ``original_id`` and ``original_url`` identify the page it duplicates, if any."""

    page_id: int | None
    url: str | None
    payload: bytes
    original_id: int | None
    original_url: str | None


class WarcRecord(NamedTuple):
    """A parsed WARC record. Digest and size describe the full payload, even for a revisit, which omits it."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_digest: str | None
    payload_bytes: int | None
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 in uppercase base32, the conventional format for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize_record(page: CapturedPage, captured_at: str) -> tuple[WarcRecord, bytes]:
    """Return a page's record and its compressed bytes. Spaces and control characters in URLs are percent-encoded."""
    digest = payload_digest(page.payload)
    is_revisit = page.original_id is not None
    block = _HTTP_HEADER_TEMPLATE % len(page.payload) + (
        b"" if is_revisit else page.payload
    )
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": _format_record_id(page.page_id, digest),
        "WARC-Date": captured_at,
        "WARC-Target-URI": _encode_target_uri(page.url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(page.original_id, digest),
            "WARC-Refers-To-Target-URI": _encode_target_uri(page.original_url),
            "WARC-Refers-To-Date": captured_at,
        }
    header = (
        "WARC/1.1\r\n"
        + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        + "\r\n"
    )
    record = WarcRecord(
        page.page_id,
        page.url,
        fields["WARC-Type"],
        page.original_id,
        digest,
        len(page.payload),
        None,
    )
    return record, zlib.compress(
        header.encode() + block + b"\r\n\r\n", _COMPRESSION_LEVEL, _GZIP_WBITS
    )


def deserialize_record(member: bytes | memoryview) -> WarcRecord | None:
    """Parse one compressed record. Return None unless it is a response or a revisit.

    Raises ``ValueError`` if the record is corrupt or its payload doesn't match the declared SHA-1.
    """
    try:
        return _parse_record(zlib.decompress(member, _GZIP_WBITS))
    except zlib.error as error:
        raise ValueError(f"Not a whole WARC record: {error}") from error


def iter_records(stream: BinaryIO) -> Iterator[tuple[WarcRecord, int, int]]:
    """Yield (record, offset, length) for each response and revisit, keeping one record in memory at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_SCAN_CHUNK_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not buffer:
                raise ValueError(
                    f"Not a whole WARC record: the archive ends inside the one at {offset}"
                )
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = (
                decompressor.unused_data
                if decompressor.eof
                else stream.read(_SCAN_CHUNK_BYTES)
            )
        if record := _parse_record(b"".join(chunks)):
            yield record, offset, length
        offset += length


def _parse_record(content: bytes) -> WarcRecord | None:
    header, _, body = content.partition(b"\r\n\r\n")
    fields = _fields(header)
    block_size = int(fields.get("content-length", 0))
    if not header.startswith(b"WARC/") or body[block_size:] != b"\r\n\r\n":
        raise ValueError(
            "Not a whole WARC record: each must be a gzip member of its own, of the stated length"
        )
    if (record_type := fields.get("warc-type")) not in (RESPONSE, REVISIT):
        return None
    is_http = fields.get("content-type", "").startswith("application/http")
    http_header, _, payload = (
        body[:block_size].partition(b"\r\n\r\n")
        if is_http
        else (b"", b"", body[:block_size])
    )
    page_id = _parse_page_id(fields.get("warc-record-id", ""))
    url = fields.get("warc-target-uri", _PLACEHOLDER_URL)
    url = None if url == _PLACEHOLDER_URL else url
    digest_match = _SHA1_DIGEST.fullmatch(fields.get("warc-payload-digest", ""))
    if record_type == REVISIT:
        original_id = _parse_page_id(fields.get("warc-refers-to", ""))
        payload_size = _fields(http_header).get("content-length", "")
        payload_size = int(payload_size) if payload_size.isdecimal() else None
        return WarcRecord(
            page_id,
            url,
            REVISIT,
            original_id,
            digest_match and digest_match[1],
            payload_size,
            None,
        )
    digest = payload_digest(payload)
    if digest_match and digest_match[1] != digest:
        raise ValueError(f"The payload of {url} doesn't have its stated digest")
    return WarcRecord(page_id, url, RESPONSE, None, digest, len(payload), payload)


def _format_record_id(page_id: int | None, digest: str) -> str:
    return f"<{_ID_PREFIX}{'' if page_id is None else page_id}:{digest}>"


def _parse_page_id(record_id: str) -> int | None:
    match = _PAGE_ID.match(record_id)
    return int(match[1]) if match else None


def _encode_target_uri(url: str | None) -> str:
    return (
        _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url)
        if url
        else _PLACEHOLDER_URL
    )


def _fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}
