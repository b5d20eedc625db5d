"""Serialize and parse WARC 1.1 records, each compressed as a separate gzip member."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# An extension field, as permitted by the WARC standard.
PAGE_ID_FIELD = "WARC-Page-ID"

# The standard profile URI for a revisit whose payload digest matches an earlier response.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WINDOW = zlib.MAX_WBITS + 16
_GZIP_LEVEL = 3
_READ_BYTES = 32 * 1024


class Record(NamedTuple):
    """A parsed record: its compressed bytes, header fields keyed by lowercase name, HTTP headers and payload."""

    member: bytes
    fields: dict[str, str]
    http_head: bytes
    payload: bytes

    def field(self, name: str) -> str | None:
        """Look up a header field by case-insensitive name."""
        return self.fields.get(name.lower())


def sha1_base32(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as used in web archives."""
    return base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def _build_gzip_member(
    record_type: str, fields: Mapping[str, object], block: bytes
) -> bytes:
    """Serialize and compress a record with a new ID, omitting fields set to None."""
    record_id = f"<{uuid.uuid4().urn}>"
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        **fields,
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, _GZIP_LEVEL, _GZIP_WINDOW
    )


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the `warcinfo` record that starts each file."""
    fields = {
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        "warcinfo", fields, b"software: gustline\r\nformat: WARC File Format 1.1\r\n"
    )


def build_response_record(
    page_id: int | None, url: str, date: str, payload: bytes
) -> bytes:
    """Build a page's HTTP response record, percent-encoding invalid URI characters such as line breaks."""
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    fields = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation) or "about:blank",
        PAGE_ID_FIELD: page_id,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    return _build_gzip_member(
        RESPONSE, fields, http_head.encode() + _BLANK_LINE + payload
    )


def build_revisit_record(
    record: Record, digest: str, original: Mapping[str, str]
) -> bytes:
    """Build a revisit to replace a duplicate, referencing the original response's `record_id`, `url` and `date`."""
    fields = {
        **{
            name: record.field(name)
            for name in (
                "WARC-Date",
                "WARC-Target-URI",
                "WARC-IP-Address",
                PAGE_ID_FIELD,
            )
        },
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(record.http_head)}",
        "WARC-Truncated": "length",
        "Content-Type": record.field("Content-Type"),
    }
    return _build_gzip_member(REVISIT, fields, record.http_head)


def _parse_record(member: bytes, data: bytes) -> Record:
    header, _, body = data.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or length < 0 or body[length:] != _BLANK_LINE:
        raise ValueError("a gzip member does not hold exactly one WARC record")
    if not fields.get("content-type", "").startswith("application/http"):
        return Record(member, fields, b"", body[:length])
    http_head, blank_line, payload = body[:length].partition(_BLANK_LINE)
    return Record(member, fields, http_head + blank_line, payload)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Stream the records of a `.warc.gz` file, holding one in memory at a time. Raise if the file is corrupt."""
    chunk = stream.read(_READ_BYTES)
    while chunk:
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        compressed = []
        decompressed = []
        while not decompressor.eof:
            if not chunk:
                raise ValueError("the archive ends within a record")
            decompressed.append(decompressor.decompress(chunk))
            compressed.append(chunk[: len(chunk) - len(decompressor.unused_data)])
            chunk = decompressor.unused_data or stream.read(_READ_BYTES)
        yield _parse_record(b"".join(compressed), b"".join(decompressed))
