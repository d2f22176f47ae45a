"""Encode and decode single WARC 1.1 records (ISO 28500), stored uncompressed or as one gzip member each."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Mapping
from typing import NamedTuple
from urllib.parse import quote

MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 31
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

READ_BYTES = 1 << 14
MAX_HEADER_BYTES = 1 << 22

# read(offset, n_bytes) returns up to n_bytes of a file, starting at offset.
Reader = Callable[[int, int], bytes]


class Record(NamedTuple):
    record_type: str | None
    record_id: str | None
    refers_to_id: str | None
    page_id: int | None
    url: str | None
    date: str | None
    payload_digest: str | None
    is_intact: bool
    payload: bytes


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    date: str,
    original_id: int | None,
) -> bytes:
    """Encode a response record, or a revisit record with no payload if the page is a duplicate of ``original_id``."""
    payload_digest = digest(payload)

    def build_record_id(page: int | None) -> str:
        return (
            f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page} {date} {payload_digest}').urn}>"
        )

    is_revisit = original_id is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": build_record_id(original_id) if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return encode_record(
        headers, http_headers.encode() + (b"" if is_revisit else payload)
    )


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{fields}Content-Length: {len(block)}".encode()
        + BLANK_LINE
        + block
        + BLANK_LINE
    )


def decode_record(raw: bytes) -> Record:
    """Parse a record. The payload is the raw HTTP body, and ``is_intact`` is false only on a SHA-1 digest mismatch."""
    header_bytes, _, block = raw.removesuffix(BLANK_LINE).partition(BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    headers = {name.lower(): value.strip(" \t") for name, _, value in lines}
    payload = (
        block.partition(BLANK_LINE)[2]
        if "application/http" in headers.get("content-type", "")
        else block
    )
    expected_digest = re.fullmatch(
        "SHA-?1:([A-Z2-7]{32})", headers.get("warc-payload-digest", "").upper()
    )
    expected_digest = expected_digest and expected_digest[1]
    actual_digest = (
        expected_digest if headers.get("warc-type") == "revisit" else digest(payload)
    )
    page_id = headers.get("warc-page-id", "")
    return Record(
        headers.get("warc-type"),
        headers.get("warc-record-id"),
        headers.get("warc-refers-to"),
        int(page_id) if re.fullmatch("-?[0-9]{1,19}", page_id) else None,
        headers.get("warc-target-uri"),
        headers.get("warc-date"),
        actual_digest,
        expected_digest in (None, actual_digest),
        payload,
    )


def plain_successor(read: Reader, offset: int) -> int | None:
    """Return the end offset of the record at ``offset``, or None if no well-formed record starts there."""
    size = _parse_record_size(read(offset, READ_BYTES)) or _parse_record_size(
        read(offset, MAX_HEADER_BYTES)
    )
    return (
        offset + size
        if size and read(offset + size - len(BLANK_LINE), len(BLANK_LINE)) == BLANK_LINE
        else None
    )


def gzip_successor(read: Reader, offset: int) -> int | None:
    """Return the end offset of the gzip member at ``offset``, or None if it is corrupt or not exactly one record."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    prefix = b""
    decompressed_size = 0
    while not decompressor.eof:
        compressed = read(offset, READ_BYTES)
        try:
            decompressed = decompressor.decompress(compressed)
        except zlib.error:
            return None
        prefix += decompressed[: MAX_HEADER_BYTES - len(prefix)]
        if not compressed or not MAGIC.startswith(prefix[: len(MAGIC)]):
            return None
        offset = offset + len(compressed)
        decompressed_size = decompressed_size + len(decompressed)
    return (
        offset - len(decompressor.unused_data)
        if _parse_record_size(prefix) == decompressed_size
        else None
    )


def _parse_record_size(prefix: bytes) -> int | None:
    header = re.match(
        rb"WARC/1\.[01]\r\n(?:(?:[!-9;-~]++:|[ \t])[^\r\n]*+\r\n)++\r\n", prefix
    )
    content_length = header and re.search(
        rb"(?i)\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*\r", header[0]
    )
    return (
        header.end() + int(content_length[1]) + len(BLANK_LINE)
        if content_length
        else None
    )
