"""Serialize and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

# Values defined by the WARC standard.
_VERSION = "WARC/1.1"
_HTTP_RESPONSE = "application/http; msgtype=response"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Extension fields, which other readers ignore.
_PAGE_ID = "WARC-Page-ID"
_REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

_NO_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_SCAN_BYTES = 2**16


@dataclass(frozen=True)
class Record:
    """A WARC record with header ``fields`` and a content ``block``."""

    fields: Mapping[str, object]
    block: bytes

    @classmethod
    def info(cls, file_name: str, date: str) -> Record:
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(file_name),
            "WARC-Date": date,
            "WARC-Filename": file_name,
            "Content-Type": "application/warc-fields",
        }
        return cls(fields, b"software: wreckoner\r\nformat: WARC File Format 1.1\r\n")

    @classmethod
    def of_page(cls, page: Mapping, date: str) -> Record:
        """Build a response record, or a revisit record with no payload if ``refers_to`` is set."""
        fields = {
            "WARC-Type": "response" if page["refers_to"] is None else "revisit",
            "WARC-Record-ID": _record_id(page["page_id"], page["payload_digest"]),
            "WARC-Date": date,
            "WARC-Target-URI": _encode_target_uri(page["url"]),
            "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
            "Content-Type": _HTTP_RESPONSE,
            _PAGE_ID: page["page_id"],
        }
        headers = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(page["payload"]),
        }
        if page["refers_to"] is None:
            return cls(
                fields, _serialize_header("HTTP/1.1 200 OK", headers) + page["payload"]
            )
        revisit_fields = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["refers_to"], page["payload_digest"]),
            "WARC-Refers-To-Date": date,
            _REFERS_TO_PAGE_ID: page["refers_to"],
        }
        return cls(
            fields | revisit_fields, _serialize_header("HTTP/1.1 200 OK", headers)
        )

    @classmethod
    def parse(cls, data: bytes) -> Record:
        """Parse one uncompressed record, lowercasing its field names."""
        header, _, body = data.partition(_BLANK_LINE)
        fields = _parse_header_fields(header)
        if not header.startswith(b"WARC/") or len(body) < int(
            fields.get("content-length", 2**63)
        ):
            raise ValueError("not a whole WARC record")
        return cls(fields, body[: int(fields["content-length"])])

    @classmethod
    def unpack(cls, member: bytes) -> Record:
        return cls.parse(zlib.decompress(member, _GZIP_WBITS))

    def pack(self, level: int) -> bytes:
        header = _serialize_header(
            _VERSION, {**self.fields, "Content-Length": len(self.block)}
        )
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        return (
            compressor.compress(header + self.block + _BLANK_LINE) + compressor.flush()
        )

    def to_page(self) -> dict | None:
        """Convert a parsed response or revisit to a page row. Return None for other record types.

        For a response, the size and digest are computed from the payload, and any declared SHA-256
        digest must match. For a revisit, both are taken from the headers.
        """
        warc_type = self.fields.get("warc-type")
        declared = self.fields.get("warc-payload-digest", "")
        if warc_type not in ("response", "revisit"):
            return None
        http_header, payload = b"", self.block
        if self.fields.get("content-type", "").startswith("application/http"):
            http_header, _, payload = self.block.partition(_BLANK_LINE)

        digest = (
            declared[7:].lower()
            if re.fullmatch("(?i)sha256:[0-9a-f]{64}", declared)
            else None
        )
        if warc_type == "revisit":
            size = _parse_int(_parse_header_fields(http_header).get("content-length"))
            payload = None
        else:
            size = len(payload)
            computed = hashlib.sha256(payload).hexdigest()
            if digest not in (None, computed):
                raise ValueError(
                    f"{self.fields.get('warc-record-id')} does not match its digest"
                )
            digest = computed
        url = self.fields.get("warc-target-uri", _NO_URL)
        return {
            "page_id": _parse_int(self.fields.get(_PAGE_ID.lower())),
            "url": None if url == _NO_URL else url,
            "record_type": warc_type,
            "refers_to": _parse_int(self.fields.get(_REFERS_TO_PAGE_ID.lower())),
            "payload_bytes": size,
            "payload_digest": digest,
            "payload": payload,
        }


def scan_members(stream: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield the offset, length and record of each gzip member, keeping one in memory at a time."""
    offset, pending = 0, stream.read(_SCAN_BYTES)
    while pending:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not pending:
                raise ValueError(f"the archive ends inside the record at byte {offset}")
            chunks.append(decompressor.decompress(pending))
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data or stream.read(_SCAN_BYTES)
        yield offset, length, Record.parse(b"".join(chunks))
        offset += length


def normalize_url(url: str | None) -> str | None:
    """Return the URL as read back: spaces and control characters escaped, or None if empty."""
    return None if _encode_target_uri(url) == _NO_URL else _encode_target_uri(url)


def _encode_target_uri(url: str | None) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or _NO_URL)


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _serialize_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _parse_int(text: str | None) -> int | None:
    return int(text) if re.fullmatch("-?[0-9]+", text or "") else None
