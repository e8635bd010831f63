"""Serialize and parse WARC 1.1 response and revisit records."""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

from ledgerhound.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

_BLANK_LINE = b"\r\n\r\n"
# Punctuation allowed in a URI. Invalid characters, especially line breaks, are percent-encoded.
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"


def _format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def _encode_uri(url: str | None) -> str:
    return quote(url or NO_URL, safe=_URI_PUNCTUATION)


def _record_id(page_id: int | None, uri: str, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{uri} {page_id} {digest}').urn}>"


def format_record(page: dict, date: str) -> bytes:
    """Serialize a page as a WARC record with deterministic headers and digests.

    A page with ``original`` set becomes a revisit record, which keeps only the HTTP header.
    """
    uri = _encode_uri(page["url"])
    digest = page["digest"]
    original = page["original"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d%b%b"
        % (page["size"], _BLANK_LINE, b"" if original else page["payload"])
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], uri, digest),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "Page-ID": page["page_id"],
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(digest)),
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        original_uri = _encode_uri(original["url"])
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], original_uri, digest),
            "WARC-Refers-To-Target-URI": original_uri,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield records from an uncompressed stream, validating their lengths and digests."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record but found {version[:40]!r}")
        headers = {}
        while line := stream.readline().rstrip():
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        is_valid = headers["WARC-Block-Digest"] == _format_digest(
            hashlib.sha1(block).digest()
        )
        if not is_valid or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"Record {headers['WARC-Record-ID']} is damaged")
        yield _parse_page(headers, block)


def _parse_page(headers: dict[str, str], block: bytes) -> dict:
    def get_int_header(name: str) -> int | None:
        return int(headers[name]) if name in headers else None

    http_header, _, payload = block.partition(_BLANK_LINE)
    if headers["WARC-Type"] == "revisit":
        payload = None
        size = int(http_header.rpartition(b"Content-Length: ")[2])
        digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).digest()
    return {
        "page_id": get_int_header("Page-ID"),
        "url": (
            None if headers["WARC-Target-URI"] == NO_URL else headers["WARC-Target-URI"]
        ),
        "record_type": headers["WARC-Type"],
        "refers_to": get_int_header("Refers-To-Page-ID"),
        "payload_bytes": size,
        "payload_digest": digest.hex(),
        "payload": payload,
    }
