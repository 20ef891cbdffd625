"""Serialize and parse individual WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping

_CRLF = b"\r\n"
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_IS_CHUNKED = re.compile(rb"(?im)^transfer-encoding:[^\r\n]*\bchunked[ \t]*\r?$")
_CONTROL = re.compile(r"[\x00-\x20\x7f]")


class MalformedRecordError(ValueError):
    """Raised for malformed WARC or HTTP data. The message is a short error code."""


def escape_header_url(url: str) -> str:
    """Percent-encode spaces and control characters so the URL is valid in a header."""
    return _CONTROL.sub(lambda match: f"%{ord(match[0]):02X}", url)


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    fields_with_length = {**fields, "Content-Length": len(block)}
    lines = (
        f"{name}: {value}"
        for name, value in fields_with_length.items()
        if value is not None
    )
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + 2 * _CRLF


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (with lowercase names) and content block of each record in a plain or gzipped archive."""
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(archive))
        if archive.startswith(b"\x1f\x8b")
        else io.BytesIO(archive)
    )
    try:
        for version_line in filter(bytes.strip, stream):
            if not version_line.startswith(b"WARC/"):
                raise MalformedRecordError("bad_header")
            fields = _read_fields(stream)
            length = parse_count(fields.get("content-length"))
            if length is None or length >= 2**31:
                raise MalformedRecordError("bad_header")
            block = stream.read(length)
            if len(block) < length:
                raise MalformedRecordError("truncated")
            if stream.read(4) != 2 * _CRLF:
                raise MalformedRecordError("bad_content_length")
            yield fields, block
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise MalformedRecordError("bad_gzip") from error


def parse_count(text: str | None) -> int | None:
    """Parse a header value as a non-negative integer, returning None if it is missing or invalid."""
    return int(text) if text and re.fullmatch(r"[0-9]{1,18}", text) else None


def _read_fields(lines: Iterator[bytes]) -> dict[str, str]:
    fields, name = {}, None
    for line in (raw.decode(errors="replace") for raw in lines):
        if not line.strip("\r\n"):
            return fields
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t\r\n")
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t\r\n")
    raise MalformedRecordError("truncated")


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Wrap the payload in an HTTP response with chunked transfer encoding."""
    headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return headers + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def extract_response_payload(response: bytes) -> bytes:
    """Return the body of an HTTP response, stripping any chunk sizes, chunk extensions and trailers."""
    headers, blank_line, body = response.partition(2 * _CRLF)
    if not (blank_line and headers.startswith(b"HTTP/")):
        raise MalformedRecordError("bad_http")
    if not _IS_CHUNKED.search(headers):
        return body
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE.match(body, position):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if body[end : end + 2] != _CRLF:
            break
        chunks.append(body[size_line.end() : end])
        position = end + 2
    raise MalformedRecordError("bad_chunk")
