"""Serialization and parsing of WARC 1.1 response and revisit records (ISO 28500)."""

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

# Maps record columns to WARC header names. Capture-ID is an extension to the standard.
WARC_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to_id": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "capture_id": "Capture-ID",
}

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
GZIP_MAGIC = b"\x1f\x8b"
BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")


class ArchiveError(ValueError):
    """Raised when an archive is truncated, is not a WARC file, or fails digest validation."""


def serialize(record: dict) -> bytes:
    """Serialize a record, recomputing its content length and block digest."""
    block = (record["http_head"] or b"") + (record["payload"] or b"")
    headers = {header: record[column] for column, header in WARC_HEADERS.items()} | {
        "WARC-Profile": (
            IDENTICAL_PAYLOAD_PROFILE if record["record_type"] == "revisit" else None
        ),
        "WARC-Payload-Digest": record["payload_digest"]
        and f"sha1:{record['payload_digest']}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "Content-Type": (
            "application/http; msgtype=response"
            if record["http_head"]
            else "application/octet-stream"
        ),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse(archive: bytes) -> Iterator[dict]:
    """Yield the response and revisit records of an uncompressed or gzipped archive."""
    stream = io.BytesIO(archive)
    if archive.startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    while (headers := _read_headers(stream)) is not None:
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ArchiveError(f"record {headers.get('warc-record-id')} is cut short")
        if headers.get("warc-type") in ("response", "revisit"):
            yield _parse_record(headers, block)


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Read the next record's headers, keyed by lowercase name. Return None at end of file."""
    version = next((line for line in stream if line.strip()), None)
    if version is None:
        return None
    if not version.startswith(b"WARC/"):
        raise ArchiveError(f"expected a WARC record, not {version[:40]!r}")
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            value = f"{headers.get(name, '')} {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
        headers[name] = value.strip(" \t")
    return headers


def _parse_record(headers: dict[str, str], block: bytes) -> dict:
    record = {
        column: headers.get(header.lower()) for column, header in WARC_HEADERS.items()
    }
    expected_digest = _parse_sha1_digest(headers.get("warc-block-digest"))
    if expected_digest and expected_digest != _digest(block):
        raise ArchiveError(
            f"record {record['record_id']} does not match its block digest"
        )
    payload_offset = 0
    if headers.get("content-type", "").startswith("application/http"):
        payload_offset = (
            match.end() if (match := BLANK_LINE_PATTERN.search(block)) else len(block)
        )
    if record["record_type"] == "response":
        payload = block[payload_offset:]
        digest = _digest(block[payload_offset:])
    else:
        payload = None
        digest = _parse_sha1_digest(headers.get("warc-payload-digest"))
    return record | {
        "capture_id": record["capture_id"] and int(record["capture_id"]),
        "http_head": block[:payload_offset],
        "payload": payload,
        "payload_digest": digest,
    }


def _parse_sha1_digest(header_value: str | None) -> str | None:
    """Extract the base32 SHA-1 digest from a header value. Return None for any other format."""
    match = re.fullmatch(r"SHA1:([A-Z2-7]{32})", (header_value or "").upper())
    return match and match[1]


def _digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()
