"""Reader and writer for the Zstandard seekable format, with embedded metadata describing the content.

A file consists of independent frames, a skippable frame containing the metadata (the "note"), and a seek table with
each frame's compressed size, decompressed size and checksum. Any Zstandard decoder can decompress the content.
"""

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from stakebook.llm.batches import sizes_to_offsets

# Magic numbers for the skippable metadata frame, the skippable seek table frame, and the end of the footer.
_NOTE_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE = "<II"
_ENTRY = "<III"
_FOOTER = "<IBI"


class CorruptFileError(ValueError):
    """Raised when a file is truncated or a frame fails checksum validation."""


class SeekableWriter:
    """Compresses written data into independent frames of `frame_bytes` uncompressed bytes."""

    def __init__(self, sink: pa.NativeFile, frame_bytes: int, level: int = 3) -> None:
        self._sink = sink
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = b""
        self._entries: list[bytes] = []

    def write(self, data: bytes) -> None:
        """Append `data`, writing complete frames and buffering the remainder."""
        buffer = memoryview(self._pending + data)
        aligned_size = len(buffer) - len(buffer) % self._frame_bytes
        for start in range(0, aligned_size, self._frame_bytes):
            self._add_content(buffer[start : start + self._frame_bytes])
        self._pending = bytes(buffer[aligned_size:])

    def finish(self, metadata: bytes) -> None:
        """Flush any buffered data, then write the metadata frame and the seek table."""
        if self._pending:
            self._add_content(self._pending)
        self._add_frame(
            _build_skippable_frame(_NOTE_MAGIC, self._compressor.compress(metadata)),
            b"",
        )
        footer = struct.pack(
            _FOOTER, len(self._entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        self._sink.write(
            _build_skippable_frame(_TABLE_MAGIC, b"".join([*self._entries, footer]))
        )

    def _add_content(self, content: bytes | memoryview) -> None:
        self._add_frame(self._compressor.compress(content), content)

    def _add_frame(self, frame: bytes, content: bytes | memoryview) -> None:
        self._sink.write(frame)
        self._entries.append(
            struct.pack(_ENTRY, len(frame), len(content), _checksum(content))
        )


class SeekableReader:
    """Reads arbitrary byte ranges, decompressing only the frames that overlap the range."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        self._latest = -1, b""
        self.frames_read = 0

        footer_bytes = struct.calcsize(_FOOTER)
        num_frames, flags, magic = struct.unpack(
            _FOOTER, self._before_end(footer_bytes)
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC):
            raise CorruptFileError(
                "the file does not end in a seek table with checksums"
            )
        entries = self._before_end(num_frames * struct.calcsize(_ENTRY) + footer_bytes)[
            :-footer_bytes
        ]
        compressed_sizes, content_sizes, self._checksums = (
            np.frombuffer(entries, "<u4").reshape(num_frames, 3).T
        )
        self._stored_at = sizes_to_offsets(compressed_sizes)
        self._plain_at = sizes_to_offsets(content_sizes)

    def note(self) -> bytes:
        """Return the metadata that was passed to `SeekableWriter.finish`."""
        return self._decompress(
            self._stored(len(self._checksums) - 1)[struct.calcsize(_SKIPPABLE) :]
        )

    def read(self, start: int, end: int) -> bytes:
        """Return the decompressed content in the byte range [`start`, `end`)."""
        first_frame, last_frame = (
            np.searchsorted(self._plain_at, [start, end - 1], side="right") - 1
        )
        base_offset = self._plain_at[first_frame]
        return b"".join(map(self._frame, range(first_frame, last_frame + 1)))[
            start - base_offset : end - base_offset
        ]

    def _frame(self, frame_index: int) -> bytes:
        if self._latest[0] != frame_index:
            content = self._decompress(self._stored(frame_index))
            if _checksum(content) != self._checksums[frame_index]:
                raise CorruptFileError(
                    f"frame {frame_index} does not match its checksum"
                )
            self._latest = frame_index, content
            self.frames_read += 1
        return self._latest[1]

    def _stored(self, frame_index: int) -> bytes:
        start, end = self._stored_at[frame_index : frame_index + 2].tolist()
        return self._source.read_at(end - start, start)

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(str(error)) from error

    def _before_end(self, num_bytes: int) -> bytes:
        if num_bytes > self._source.size():
            raise CorruptFileError("the file is shorter than its seek table")
        return self._source.read_at(num_bytes, self._source.size() - num_bytes)


def _checksum(content: bytes | memoryview) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE, magic, len(payload)) + payload
