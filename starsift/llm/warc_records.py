"""Serialize and parse individual WARC records, and locate them in an archive."""

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from starsift.errors import InvalidInputError

_BLANK_LINE = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SCAN_BYTES = 2**15


class Record(NamedTuple):
    """A parsed WARC record. Only responses have a ``payload``, which is the raw HTTP body."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_digest: str | None
    payload: bytes | None


def format_record(page: dict, warc_date: str) -> bytes:
    """Serialize a page as a WARC 1.1 response, or as a revisit if it ``refers_to`` another."""
    digest = page["payload_digest"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Length: {page['payload_bytes']}\r\n"
    block = (
        f"{http_header}Content-Type: text/html; charset=utf-8".encode()
        + _BLANK_LINE
        + page["payload"]
    )
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["refers_to"] is not None:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                page["refers_to"], page["refers_to_url"], digest
            ),
            "WARC-Refers-To-Target-URI": _format_target_uri(page["refers_to_url"]),
            "WARC-Refers-To-Date": warc_date,
            "WARC-Refers-To-Page-ID": page["refers_to"],
        }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def parse_record(record: bytes) -> Record:
    """Parse one WARC record.

    SHA-256 digests are returned as bare hex and verified for responses. Other digests keep their
    algorithm prefix.
    """
    header, _, body = record.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    fields = {
        name.lower().removeprefix("warc-"): value.strip() for name, _, value in lines
    }
    content_length = int(fields.get("content-length", 0))
    if not header.startswith(b"WARC/") or body[content_length:] != _BLANK_LINE:
        raise InvalidInputError(f"This is not one whole WARC record: {record[:80]!r}")

    digest = fields.get("payload-digest")
    payload = None
    if is_sha256 := len(digest or "") == len("sha256:") + 64:
        digest = digest.lower().removeprefix("sha256:")
    if fields["type"] == "response":
        payload = body[:content_length].partition(_BLANK_LINE)[2]
        digest = digest or hashlib.sha256(payload).hexdigest()
        if is_sha256 and digest != hashlib.sha256(payload).hexdigest():
            raise InvalidInputError(
                f"Record {fields['record-id']} does not match its digest."
            )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    return Record(
        page_id, fields.get("target-uri"), fields["type"], refers_to, digest, payload
    )


def gzip_members(archive: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or archive.read(_SCAN_BYTES):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        length = len(buffer)
        parts = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            if not (chunk := archive.read(_SCAN_BYTES)):
                raise InvalidInputError(
                    f"An archive is cut off in the record at byte {offset}."
                )
            length += len(chunk)
            parts.append(decompressor.decompress(chunk))
        buffer = decompressor.unused_data
        yield offset, length - len(buffer), b"".join(parts)
        offset += length - len(buffer)


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}')}>"


def _format_target_uri(url: str | None) -> str:
    """Percent-encode a URL as a header value, so that line breaks cannot inject headers."""
    return quote(url or _PLACEHOLDER_URL, safe="%/:?#[]@!$&'()*+,;=")
