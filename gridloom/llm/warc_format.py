"""Parse and serialize individual WARC records (ISO 28500)."""

import io
import re
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

VERSION = b"WARC/1.1"
MAX_HEADER_BYTES = 1 << 24
SKIP_CHUNK_BYTES = 1 << 20
# An unescaped line break in a value would terminate the header.
LINE_BREAK_ESCAPES = str.maketrans({"\r": "%0D", "\n": "%0A"})

Headers = dict[str, str]


class MalformedArchive(ValueError):
    """Raised when the input is not a complete, well-formed WARC record."""


def format_record(headers: Mapping[str, str], payload: bytes) -> bytes:
    """Serialize a WARC record, setting `Content-Length` from `payload`."""
    fields = {**headers, "Content-Length": len(payload)}
    lines = [
        f"{name}: {value}".translate(LINE_BREAK_ESCAPES).encode()
        for name, value in fields.items()
    ]
    return b"\r\n".join([VERSION, *lines, b"", payload, b"", b""])


def split_envelope(
    headers: Headers, block: bytes | None
) -> tuple[bytes | None, bytes | None]:
    """Split an HTTP message after its first blank line; return `(None, block)` for other blocks."""
    if block is None or not headers.get("content-type", "").lower().startswith(
        "application/http"
    ):
        return None, block
    body_start = match.end() if (match := re.search(rb"\n\r?\n", block)) else len(block)
    return block[:body_start], block[body_start:]


def _read_headers(stream: BinaryIO) -> Headers | None:
    """Return the next record's headers keyed by lowercase name, or None at end of stream."""
    while (line := stream.readline(MAX_HEADER_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise MalformedArchive(f"expected a record, found {line[:40]!r}")
    headers = {}
    name = None
    remaining_bytes = MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) not in (b"\r\n", b"\n"):
        if not line.endswith(b"\n"):
            raise MalformedArchive("the headers of a record do not end")
        remaining_bytes = remaining_bytes - len(line)
        text = line.decode(errors="replace").strip(" \t\r\n")
        if name and line.startswith((b" ", b"\t")):
            headers[name] = f"{headers[name]} {text}".lstrip(" ")
            continue
        name, _, value = text.partition(":")
        name, value = name.lower(), value.lstrip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _skip_bytes(stream: BinaryIO, size: int) -> int:
    """Skip `size` bytes without buffering them; return nonzero if the stream ended early."""
    if size and stream.seekable():
        stream.seek(size - 1, io.SEEK_CUR)
        size = 1
    while size and (skipped := len(stream.read(min(size, SKIP_CHUNK_BYTES)))):
        size -= skipped
    return size


def read_records(
    stream: BinaryIO, predicate: Callable[[Headers], bool], with_payloads: bool
) -> Iterator[tuple[Headers, bytes | None]]:
    """Yield the records whose headers satisfy `predicate`, reading payloads only when needed.

    Folded headers are unfolded, and the values of a repeated header are joined with commas.
    """
    while (headers := _read_headers(stream)) is not None:
        if not (content_length := headers.get("content-length", "")).isdecimal():
            raise MalformedArchive(
                f"a record has the Content-Length {content_length!r}"
            )
        is_match = predicate(headers)
        size = int(content_length)
        payload = stream.read(size) if is_match and with_payloads else None
        if _skip_bytes(stream, size) if payload is None else len(payload) < size:
            raise MalformedArchive("a record is cut off")
        if is_match:
            yield headers, payload
