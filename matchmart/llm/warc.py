"""Read and write individual WARC 1.1 records (ISO 28500) and their CDXJ index lines."""

import base64
import hashlib
import json
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping

from matchmart.llm.zip_directory import InvalidPackageError

GZIP = 16 + zlib.MAX_WBITS
GZIP_MAGIC = b"\x1f\x8b"
BLANK_LINE = re.compile(rb"\r?\n\r?\n")
CHUNK_HEADER = re.compile(rb"(?:\r\n)?([0-9a-fA-F]+)[^\r\n]*\r\n")
HOST_AND_PATH = re.compile(r"[a-z]+://(?:www\.)?([^/?#]*)/?([^#]*)")
UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in upper-case base32, as written after 'sha1:' in WARC files."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def sanitize_target_uri(url: str | None) -> str:
    """Escape a URL for use in a header line. Defaults to 'about:blank', as records require one."""
    return UNSAFE_IN_URI.sub(
        lambda match: f"%{ord(match[0]):02X}", url or "about:blank"
    )


def write_record(
    headers: Mapping[str, object], payload: bytes, full_length: int
) -> bytes:
    """Serialize an HTTP response record as one gzip member, omitting headers set to None."""
    http_head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block = f"{http_head}Content-Length: {full_length}\r\n\r\n".encode() + payload
    content_headers = {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_items = {**headers, **content_headers}.items()
    warc_head = "".join(
        f"{name}: {value}\r\n" for name, value in header_items if value is not None
    )
    return zlib.compress(
        f"WARC/1.1\r\n{warc_head}\r\n".encode() + block + b"\r\n\r\n", 3, GZIP
    )


def _parse_message(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a message into its start line, headers keyed by lower-case name, and body."""
    head, *body = BLANK_LINE.split(data, 1)
    start_line, *lines = re.sub(
        r"\r?\n[ \t]+", " ", head.decode(errors="replace")
    ).split("\n")
    fields = (line.partition(":") for line in lines)
    return (
        start_line,
        {name.lower(): value.strip(" \t\r") for name, _, value in fields},
        b"".join(body),
    )


def _decode_chunked_body(body: bytes) -> bytes:
    chunks, offset = [], 0
    while header := CHUNK_HEADER.match(body, offset):
        offset = header.end() + int(header[1], 16)
        chunks.append(body[header.end() : offset])
        if not chunks[-1] or offset > len(body):
            break
    return b"".join(chunks) if chunks else body


def read_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Parse one optionally gzipped record into its WARC headers, HTTP headers and payload."""
    try:
        version, warc_headers, block = _parse_message(
            zlib.decompress(data, GZIP) if data.startswith(GZIP_MAGIC) else data
        )
        length = int(warc_headers["content-length"])
    except (zlib.error, KeyError, ValueError) as error:
        raise InvalidPackageError(f"unreadable WARC record: {error}") from error
    if not version.startswith("WARC/") or len(block) < length:
        raise InvalidPackageError("not a whole WARC record")
    if not warc_headers.get("content-type", "").startswith("application/http"):
        return warc_headers, {}, block[:length]
    _, http_headers, body = _parse_message(block[:length])
    is_chunked = "chunked" in http_headers.get("transfer-encoding", "").lower()
    return (
        warc_headers,
        http_headers,
        _decode_chunked_body(body) if is_chunked else body,
    )


def format_index_line(url: str, timestamp: str, **fields) -> str:
    """Format a CDXJ line. The key reverses the host labels so that a site's URLs sort together."""
    key = url.lower()
    if match := HOST_AND_PATH.match(key):
        key = f"{','.join(reversed(match[1].split('.')))})/{match[2]}"
    return f"{key} {timestamp} {json.dumps({'url': url} | fields)}\n"


def decompress_gzip(blocks: Iterable[bytes]) -> Iterator[bytes]:
    """Yield the decompressed contents of a stream of concatenated gzip members."""
    decompressor = zlib.decompressobj(GZIP)
    for block in blocks:
        while block:
            yield decompressor.decompress(block)
            block = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(GZIP)


def _iter_lines(blocks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for block in blocks:
        *lines, partial_line = (partial_line + block).split(b"\n")
        yield from lines
    yield partial_line


def parse_index_entries(blocks: Iterable[bytes]) -> Iterator[dict]:
    """Yield the fields of each CDXJ index line, including its ``timestamp``."""
    for line in _iter_lines(blocks):
        if line.strip() and not line.startswith(b"!meta "):
            try:
                _, timestamp, fields = line.split(b" ", 2)
                yield json.loads(fields) | {"timestamp": timestamp.decode()}
            except ValueError as error:
                raise InvalidPackageError(f"not a CDXJ line: {line[:80]!r}") from error
