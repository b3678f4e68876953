"""Tests for WARC header parsing. The corrupt records are synthetic."""

import io

import pytest

from stakebook.llm.warc_format import MAX_HEADER_BYTES, CorruptArchiveError, read_header


def test_folded_header_lines_parse_as_one_field():
    raw = b"WARC/1.0\r\nX-Note: one\r\n two\r\n\tthree\r\nContent-Length: 2\r\n\r\n"
    stream = io.BytesIO(raw + b"ab")
    assert read_header(stream) == (
        raw,
        {"x-note": "one two three", "content-length": "2"},
    )
    assert stream.read() == b"ab"


@pytest.mark.parametrize(
    "filler", [b"\0", b" " + b"x" * 1000 + b"\r\n"], ids=["one line", "many lines"]
)
def test_oversized_header_raises_at_size_limit(filler):
    prefix = b"WARC/1.1\r\nContent-Length: 0\r\nX-Note: "
    stream = io.BytesIO(prefix + filler * (2 * MAX_HEADER_BYTES // len(filler)))
    with pytest.raises(CorruptArchiveError):
        read_header(stream)
    assert stream.tell() <= len(prefix) + MAX_HEADER_BYTES
