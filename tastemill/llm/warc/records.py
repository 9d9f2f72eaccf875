"""Serialize and parse WARC records. Each is a separate gzip member, which allows random access."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

# The standard WARC profile for a revisit record whose payload duplicates an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_URI_CHARS_RE = re.compile(r"[\x00-\x20\x7f<>]")
_READ_BUFFER_BYTES = 1 << 16


def compress_member(data: bytes) -> bytes:
    """Compress data into one gzip member, omitting the timestamp so the output is deterministic."""
    return zlib.compress(data, level=3, wbits=_GZIP_WBITS)


def decompress_member(member: bytes) -> bytes:
    """Decompress one gzip member, raising on a checksum mismatch or truncated input."""
    return zlib.decompress(member, wbits=_GZIP_WBITS)


def members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member in a file."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BUFFER_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not buffer:
                raise ValueError(f"the archive ends inside the record at byte {offset}")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = (
                decompressor.unused_data
                if decompressor.eof
                else stream.read(_READ_BUFFER_BYTES)
            )
        yield offset, length, b"".join(chunks)
        offset += length


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 of a payload, the conventional WARC digest format."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def target_uri(url: str | None, page_id: int) -> str:
    """Percent-encode header-unsafe characters in a URL, or return a page id URN if it is missing."""
    if not url:
        return f"urn:page:{page_id}"
    return _UNSAFE_URI_CHARS_RE.sub(lambda match: f"%{ord(match[0]):02X}", url)


def build_info_record(file_name: str, date: str) -> bytes:
    """Build the `warcinfo` record written at the start of a file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(date, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: tastemill\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page_id: int, uri: str, date: str, payload: bytes, original: tuple[int, str] | None
) -> bytes:
    """Build a response record, or a revisit with no payload if given an `original` (id, URI)."""
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _make_record_id(date, page_id, uri),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    if original is None:
        return _serialize_record(
            headers, _serialize_headers("HTTP/1.1 200 OK", http_headers) + payload
        )
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(date, *original),
        "WARC-Refers-To-Page-ID": original[0],
        "WARC-Refers-To-Target-URI": original[1],
        "WARC-Refers-To-Date": date,
    }
    return _serialize_record(
        headers, _serialize_headers("HTTP/1.1 200 OK", http_headers)
    )


def parse_record(record: bytes) -> dict:
    """Parse a record into its fields. A response's size and digest are computed from its payload,
    and the digest must match any SHA-1 in its header. A revisit takes both from its headers.
    """
    headers, body = _split_headers(record)
    length = int(headers.get("content-length", -1))
    if not record.startswith(b"WARC/") or length < 0 or body[length:] != _BLANK_LINE:
        raise ValueError("not exactly one WARC record")
    http_headers, payload = {}, body[:length]
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = _split_headers(payload)

    algorithm, _, header_digest = headers.get("warc-payload-digest", "").partition(":")
    header_digest = (
        header_digest.upper()
        if algorithm.lower() == "sha1" and len(header_digest) == 32
        else None
    )
    if headers.get("warc-type") == "revisit":
        payload = None
        size = _parse_int(http_headers.get("content-length"))
        digest = header_digest
    else:
        size = len(payload)
        digest = payload_digest(payload)
        if header_digest not in (None, digest):
            raise ValueError(
                f"the payload of {headers.get('warc-record-id')} is damaged"
            )
    return {
        "page_id": _parse_int(headers.get("warc-page-id")),
        "url": headers.get("warc-target-uri", "").strip("<>") or None,
        "date": headers.get("warc-date"),
        "record_type": headers.get("warc-type"),
        "refers_to": _parse_int(headers.get("warc-refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _make_record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _serialize_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    return (
        _serialize_headers("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into headers (keyed by lowercase name) and body, skipping the start line."""
    head, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
