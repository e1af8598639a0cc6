"""Serialize and parse response and revisit records in the WARC 1.1 format (ISO 28500)."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import string
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# The standard profile URI for a revisit whose payload is identical to the original's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID_HEADER = "Faremill-Page-ID"
_PLACEHOLDER_URL = "about:blank"


def format_record(page: Mapping[str, Any], date: str) -> bytes:
    """Serialize a page as a revisit if ``refers_to`` is set, else as a response with its payload."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (page["payload"] or b"")
    fields = {
        "WARC-Type": REVISIT if page["refers_to"] else RESPONSE,
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        _PAGE_ID_HEADER: page["page_id"],
    }
    if page["refers_to"]:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": page["refers_to"],
            "WARC-Refers-To-Target-URI": _escape_uri(page["original_url"]),
            "WARC-Refers-To-Date": date,
        }
    fields |= {
        "WARC-Payload-Digest": "sha1:" + _base32(bytes.fromhex(page["digest"])),
        "WARC-Block-Digest": "sha1:" + _sha1_digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + b"\r\n\r\n"


def parse_archive(content: bytes) -> Iterator[dict[str, Any]]:
    """Yield the responses and revisits in a plain or gzipped archive, skipping other record types.

    Raises ValueError if a record is truncated, or if a payload does not match its SHA-1 digest.
    """
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"expected the start of a WARC record, found {line[:40]!r}"
            )
        fields = _read_header_fields(stream)
        length = int(fields.get("content-length", -1))
        if len(block := stream.read(length)) != length:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        if fields.get("warc-type") in (RESPONSE, REVISIT):
            yield _parse_record(fields, block)


def _parse_record(fields: dict[str, str], block: bytes) -> dict[str, Any]:
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    digest = digest if algorithm == "sha1" else None
    payload = None
    if fields["warc-type"] == RESPONSE:
        payload = block.partition(b"\r\n\r\n")[2]
        expected_digest = digest
        if (digest := _sha1_digest(payload)) != (expected_digest or digest):
            raise ValueError(
                f"the payload of {fields['warc-record-id']} does not match its digest"
            )
    page_id = fields.get(_PAGE_ID_HEADER.lower())
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "page_id": int(page_id) if page_id else None,
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload": payload,
    }


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _format_header(start_line: str, fields: Mapping[str, Any]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _escape_uri(url: str | None) -> str:
    """Percent-encode any URL characters that are unsafe in a header."""
    return quote(url, safe=string.punctuation) if url else _PLACEHOLDER_URL


def _sha1_digest(content: bytes) -> str:
    return _base32(hashlib.sha1(content).digest())


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()
