"""Serialise and parse individual WARC 1.1 records (ISO 28500), each stored as a separate gzip member."""

import gzip
import hashlib
import string
import uuid
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"
DIGEST_LABEL = "sha1:"
BLANK_LINE = b"\r\n\r\n"
COMPRESSION_LEVEL = 3


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of an archive."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _encode_record(
        fields, b"software: riskspark\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: dict, date: str) -> bytes:
    """Build a page's response record, or a revisit record with only HTTP headers if it has an ``original``."""
    original = page["original"]
    digest = page["payload_digest"]
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Payload-Digest": DIGEST_LABEL + digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    return _encode_record(
        fields,
        _encode_headers("HTTP/1.1 200 OK", http_fields)
        + (b"" if original else page["payload"]),
    )


def parse_record(gzip_member: bytes) -> dict:
    """What ``page_record`` wrote. Raises ``ValueError`` if a response's payload does not have its digest."""
    warc_header, _, body = gzip.decompress(gzip_member).partition(BLANK_LINE)
    if not warc_header.startswith(b"WARC/"):
        raise ValueError("The bytes are not a WARC record")
    fields = _parse_headers(warc_header)
    http_header, _, payload = body[: int(fields["content-length"])].partition(
        BLANK_LINE
    )
    is_response = fields["warc-type"] == RESPONSE
    digest = fields["warc-payload-digest"].removeprefix(DIGEST_LABEL)
    if is_response and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(
            f"The payload of record {fields['warc-record-id']} does not have its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id,
        "record_type": fields["warc-type"],
        "refers_to": refers_to,
        "payload_bytes": (
            len(payload)
            if is_response
            else int(_parse_headers(http_header)["content-length"])
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _encode_record(fields: dict, block: bytes) -> bytes:
    header = _encode_headers(VERSION, {**fields, "Content-Length": len(block)})
    return gzip.compress(header + block + BLANK_LINE, COMPRESSION_LEVEL, mtime=0)


def _encode_headers(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def _parse_headers(header: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _escape_uri(url: str | None) -> str:
    """Percent-encode whitespace and non-ASCII characters in a URL to prevent header injection."""
    return quote(url or NO_URL, safe=string.punctuation)
