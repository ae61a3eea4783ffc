"""Parse and format WARC records: a version line, named fields, a blank line, the content block and two CRLFs."""

from collections.abc import Iterator, Mapping
from typing import BinaryIO

from starloom.errors import DeliveryError

LINE_END = b"\r\n"
RECORD_END = 2 * LINE_END

_MAX_HEADER_BYTES = 1 << 20
_CHUNK_BYTES = 1 << 20


def format_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, including the terminating blank line. Fields set to None are omitted."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return LINE_END.join(line.encode() for line in lines) + RECORD_END


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after a header's start line, lowercasing names and unfolding continuation lines."""
    fields, name = {}, ""
    for line in header.splitlines()[1:]:
        text = line.decode(errors="replace")
        if text.startswith((" ", "\t")) and name:
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        elif text:
            name, _, value = text.partition(":")
            fields[name := name.strip().lower()] = value.strip()
    return fields


def read_header(stream: BinaryIO) -> bytes:
    """Read the next record's raw header, or return empty bytes at the end of the stream."""
    line = LINE_END
    while line and not line.strip():
        line = stream.readline(_MAX_HEADER_BYTES)
    if line and not line.startswith(b"WARC/"):
        raise DeliveryError(f"expected a WARC record, found {line[:40]!r}")
    header = line
    while line.strip():
        line = stream.readline(_MAX_HEADER_BYTES)
        header += line
        if not line or len(header) > _MAX_HEADER_BYTES:
            raise DeliveryError("a record's header does not end")
    return header


def read_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """Yield the content block that follows a header in chunks, so records of any size can be streamed."""
    if not fields.get("content-length", "").isdecimal():
        raise DeliveryError("a record has no Content-Length")
    remaining_bytes = int(fields["content-length"])
    while remaining_bytes:
        chunk = stream.read(min(remaining_bytes, _CHUNK_BYTES))
        if not chunk:
            raise DeliveryError("the last record is cut off")
        remaining_bytes -= len(chunk)
        yield chunk
