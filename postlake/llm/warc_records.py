"""Encode and parse WARC 1.1 records, each compressed as a separate gzip member."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
COMPRESSION_LEVEL = 4

_VERSION = b"WARC/1.1\r\n"
_END_OF_HEADER = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS


class Capture(NamedTuple):
    """Identifies a captured page. ``key`` is unique per combination of id, URL and payload."""

    key: str
    page_id: int | None
    url: str | None


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(name: str, occurrence: int = 0) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{occurrence}').urn}>"


def _target(url: str | None) -> str:
    """Percent-encode a URL so that it is safe to use in a header."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _encode_record(
    warc_type: str, record_id: str, date: str, fields: dict, block: bytes
) -> bytes:
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **fields,
    }
    fields |= {"WARC-Block-Digest": _digest(block), "Content-Length": len(block)}
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    record = b"".join(
        (_VERSION, header.encode(), _END_OF_HEADER, block, _END_OF_HEADER)
    )
    return zlib.compress(record, COMPRESSION_LEVEL, _GZIP_FORMAT)


def encode_warcinfo_record(file_name: str, date: str) -> bytes:
    """Encode the ``warcinfo`` record written at the start of each file."""
    fields = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    block = b"software: postlake\r\nformat: WARC File Format 1.1\r\n"
    return _encode_record("warcinfo", _record_id(date + file_name), date, fields, block)


def encode_page_record(
    page: Capture, occurrence: int, payload: bytes, original: Capture | None, date: str
) -> bytes:
    """Encode a response record with its payload, or a revisit record if ``original`` is given."""
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    ) % len(payload)
    record_id = _record_id(date + page.key, occurrence)
    fields = {
        "WARC-Target-URI": _target(page.url),
        "WARC-Payload-Digest": _digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page.page_id,
    }
    if original is None:
        return _encode_record(RESPONSE, record_id, date, fields, http_header + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date + original.key),
        "WARC-Refers-To-Target-URI": _target(original.url),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _encode_record(REVISIT, record_id, date, fields, http_header)


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line)
        if version != _VERSION or "content-length" not in (fields := _fields(lines)):
            raise ValueError("malformed WARC header")
        block = stream.read(int(fields["content-length"]))
        if (
            stream.read(4) != _END_OF_HEADER
            or _digest(block) != fields["warc-block-digest"]
        ):
            raise ValueError(f"record {fields['warc-record-id']} is damaged")
        yield fields, block


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records of a decompressed file, verifying their digests."""
    for fields, block in _parse_records(stream):
        warc_type = fields["warc-type"]
        if warc_type not in (RESPONSE, REVISIT):
            continue
        http_header, _, payload = block.partition(_END_OF_HEADER)
        digest = fields["warc-payload-digest"]
        if warc_type == RESPONSE and _digest(payload) != digest:
            raise ValueError(
                f"the payload of record {fields['warc-record-id']} is damaged"
            )
        page_id = fields.get("page-id")
        refers_to = fields.get("refers-to-page-id")
        yield {
            "page_id": page_id and int(page_id),
            "url": fields["warc-target-uri"],
            "record_id": fields["warc-record-id"],
            "record_type": warc_type,
            "refers_to": refers_to and int(refers_to),
            "refers_to_record": fields.get("warc-refers-to"),
            "payload_bytes": int(_fields(http_header.splitlines())["content-length"]),
            "payload_digest": base64.b32decode(digest.removeprefix("sha1:")).hex(),
            "payload": payload if warc_type == RESPONSE else None,
        }
