"""Serialization and stream parsing of individual WARC records (ISO 28500)."""

from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

# Longer headers are treated as corrupt. Without a limit, the rest of the archive could be read into memory.
MAX_HEADER_BYTES = 16 << 20

_LINE_END = b"\r\n"
_RECORD_END = 2 * _LINE_END
_CHUNK_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when a WARC record is malformed or truncated."""


class Header(NamedTuple):
    """A record's raw header bytes and its parsed fields, keyed by lower-case name."""

    raw: bytes
    fields: dict[str, str]


def serialize_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a complete record, omitting fields whose value is None."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(
        [
            "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode(),
            _RECORD_END,
            block,
            _RECORD_END,
        ]
    )


def read_header(stream: BinaryIO) -> Header | None:
    """Read the next record's header, or return None at the end of the stream."""
    while (line := stream.readline(_CHUNK_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"a record starts with {line[:20]!r}")

    lines, field_parts, name, remaining_bytes = [line], {}, "", MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)).strip():
        lines.append(line)
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            field_parts[name].append(text.strip())
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            field_parts[name] = [value.strip()]
    fields = {name: " ".join(values) for name, values in field_parts.items()}
    if not line or not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a header is cut short, is too long or has no length")
    return Header(b"".join([*lines, line]), fields)


def iter_record_chunks(header: Header, stream: BinaryIO) -> Iterator[bytes]:
    """Yield the complete record that starts with `header`, in chunks of bounded size."""
    yield header.raw
    remaining_bytes = int(header.fields["content-length"])
    while remaining_bytes:
        if not (chunk := stream.read(min(remaining_bytes, _CHUNK_BYTES))):
            raise CorruptArchiveError(
                f"a record lacks its last {remaining_bytes} bytes"
            )
        remaining_bytes -= len(chunk)
        yield chunk
    yield _RECORD_END


def split_block(header: Header, block: bytes) -> tuple[str | None, bytes]:
    """Split a block into HTTP headers and payload. The headers are None if the block is not an HTTP message."""
    if not header.fields.get("content-type", "").lower().startswith("application/http"):
        return None, block
    http_headers, _, payload = block.partition(_RECORD_END)
    return http_headers.decode("latin-1"), payload
