"""Serialize and parse WARC 1.1 (ISO 28500) records for pages without their original headers.

All headers are generated from the page, so identical pages serialize to identical bytes. Three
extension fields hold data the standard does not cover: the page id, the original URL when it is
not a valid target URI, and the payload length, which a revisit record would otherwise omit.
"""

from __future__ import annotations

import json
import string
import zlib
from collections.abc import Iterator
from hashlib import sha256
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

RESPONSE, REVISIT = "response", "revisit"

_VERSION_LINE = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


class PageRef(NamedTuple):
    """The id and URL that identify a page."""

    page_id: int | None
    url: str | None


class Record(NamedTuple):
    """A parsed page record. Revisits have no `payload`; `refers_to` is the original page's id."""

    page_id: int | None
    url: str | None
    record_type: str
    payload: bytes | None
    payload_bytes: int
    payload_digest: str
    refers_to: int | None


def build_info_record(id_seed: str, date: str) -> bytes:
    """Build the compressed warcinfo record that starts a file, deriving its id from `id_seed`."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(id_seed),
        "WARC-Date": date,
    }
    fields["Content-Type"] = "application/warc-fields"
    return _build_gzip_member(
        fields, b"software: feetrace\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: PageRef, payload: bytes, date: str, original: PageRef | None, copy_index: int
) -> bytes:
    """Build a compressed response record, or a revisit record if `original` is given.

    `copy_index` keeps record ids unique across duplicate rows.
    """
    digest = sha256(payload).hexdigest()
    uri = _target_uri(page.url)
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(*page, digest, copy_index),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": json.dumps(page.page_id),
        "Payload-Length": len(payload),
    }
    if uri != page.url:
        fields["Page-URL"] = json.dumps(page.url)
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(*original, digest, 0),
            "WARC-Refers-To-Target-URI": _target_uri(original.url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": json.dumps(original.page_id),
        }
    return _build_gzip_member(
        fields, _HTTP_HEAD % len(payload) + (b"" if original else payload)
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield page records from an uncompressed stream. Raise `ValueError` on a digest mismatch."""
    while first_line := stream.readline():
        if first_line != _VERSION_LINE:
            raise ValueError("a record does not begin with the WARC version")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        if (
            fields["WARC-Block-Digest"] != _digest(block)
            or stream.read(4) != _BLANK_LINE
        ):
            raise ValueError(f"the record {fields['WARC-Record-ID']} is damaged")
        if (record_type := fields["WARC-Type"]) in (RESPONSE, REVISIT):
            url_json = fields.get("Page-URL")
            yield Record(
                json.loads(fields["Page-ID"]),
                json.loads(url_json) if url_json else fields["WARC-Target-URI"],
                record_type,
                block.partition(_BLANK_LINE)[2] if record_type == RESPONSE else None,
                int(fields["Payload-Length"]),
                fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                (
                    json.loads(fields["Refers-To-Page-ID"])
                    if record_type == REVISIT
                    else None
                ),
            )


def _build_gzip_member(fields: dict[str, object], block: bytes) -> bytes:
    """Compress a record as a separate gzip member so it can be read independently."""
    fields = fields | {
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(f"{name}: {value}" for name, value in fields.items()).encode()
    return zlib.compress(
        b"".join([_VERSION_LINE, header, _BLANK_LINE, block, _BLANK_LINE]), wbits=31
    )


def _digest(content: bytes) -> str:
    return f"sha256:{sha256(content).hexdigest()}"


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, json.dumps(key_parts))}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"
