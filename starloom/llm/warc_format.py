"""Encode and decode WARC 1.1 records, each compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_RECORD_END = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URI = "about:blank"
# Extension fields, allowed by the spec and ignored by other readers.
_PAGE_ID = "Page-ID"
_REFERS_TO_PAGE_ID = "Refers-To-Page-ID"


def encode_record(page: dict, original: dict | None, date: str, level: int) -> bytes:
    """Encode ``page`` as a response, or as a revisit if given an ``original`` it duplicates.

    A page has ``page_id``, ``url``, ``payload`` and ``repeat`` (count of earlier identical rows).
    """
    payload_digest = _compute_digest(page["payload"])
    block = b"HTTP/1.1 200 OK\r\n" + _encode_fields(
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(page["payload"]),
        }
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, payload_digest, page["repeat"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        _PAGE_ID: page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, payload_digest, 0),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            _REFERS_TO_PAGE_ID: original["page_id"],
        }
    else:
        block += page["payload"]
    fields |= {
        "WARC-Payload-Digest": payload_digest,
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(
        _VERSION + _encode_fields(fields) + block + _RECORD_END, level, mtime=0
    )


def decode_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield records from a decompressed ``stream``. Corrupt records raise and are never skipped."""
    while version := stream.readline():
        if version != _VERSION:
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        fields = _parse_fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(fields["Content-Length"]))
        http_headers, _, payload = block.partition(_RECORD_END)
        is_response = fields["WARC-Type"] == "response"
        if (
            stream.read(len(_RECORD_END)) != _RECORD_END
            or _compute_digest(block) != fields["WARC-Block-Digest"]
            or (
                is_response
                and _compute_digest(payload) != fields["WARC-Payload-Digest"]
            )
        ):
            raise ValueError(f"the record {fields['WARC-Record-ID']} is damaged")
        yield {
            "page_id": _optional_int(fields.get(_PAGE_ID)),
            "url": fields["WARC-Target-URI"],
            "record_id": fields["WARC-Record-ID"],
            "record_type": fields["WARC-Type"],
            "refers_to": _optional_int(fields.get(_REFERS_TO_PAGE_ID)),
            "refers_to_record": fields.get("WARC-Refers-To"),
            "payload_bytes": int(
                _parse_fields(http_headers.split(b"\r\n")[1:])["Content-Length"]
            ),
            "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex(),
            "payload": payload if is_response else None,
        }


def _compute_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(page: dict, payload_digest: str, repeat_index: int) -> str:
    name = f"{page['page_id']} {page['url']!r} {payload_digest} {repeat_index}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _escape_uri(url: str | None) -> str:
    """Percent-encode whitespace and control characters, which would break the header."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or _UNKNOWN_URI
    )


def _encode_fields(fields: dict) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return "".join(lines).encode() + b"\r\n"


def _parse_fields(lines) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
