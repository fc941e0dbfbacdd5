"""Reader and writer for the Zstandard seekable format: independent frames plus a seek table.

The seek table stores the frame sizes in a skippable frame, so any Zstandard tool can decompress
the file as usual, while a reader that supports the format can fetch a single frame on its own.
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard

from tabulary.llm.arrays import offsets

# Magic numbers and little-endian struct layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"
_HEADER_BYTES, _FOOTER_BYTES = map(struct.calcsize, (_HEADER, _FOOTER))


class FrameWriter:
    """Writes records to checksummed frames of about `frame_bytes`, never splitting a record."""

    def __init__(self, sink: BinaryIO, frame_bytes: int, level: int):
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []
        self.compressed_bytes = 0

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        if len(self._pending) + len(record) > self._frame_bytes:
            self._end_frame()
        offset = len(self._pending)
        self._pending += record
        return len(self._entries), offset

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join([*self._entries, footer])
        self._sink.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self._pending:
            frame = self._compressor.compress(self._pending)
            self._sink.write(frame)
            self._entries.append(struct.pack(_ENTRY, len(frame), len(self._pending)))
            self.compressed_bytes += len(frame)
            self._pending.clear()


class FrameReader:
    """Provides random access to the frames of a seekable file."""

    def __init__(self, source: BinaryIO):
        self._source = source
        file_size = source.seek(0, 2)
        source.seek(max(file_size - _FOOTER_BYTES, 0))
        num_frames, flags, magic = struct.unpack(
            _FOOTER, source.read().ljust(_FOOTER_BYTES)
        )
        num_fields = 3 if flags & _CHECKSUM_FLAG else 2
        table_start = file_size - _FOOTER_BYTES - 4 * num_fields * num_frames
        if magic != _SEEKABLE_MAGIC or table_start < _HEADER_BYTES:
            raise ValueError("The file doesn't end with a seek table")
        source.seek(table_start)
        self._starts = offsets(
            np.frombuffer(source.read(4 * num_fields * num_frames), "<u4")[::num_fields]
        )
        if self._starts[-1] != table_start - _HEADER_BYTES:
            raise ValueError("The seek table doesn't fit the file")

    def __len__(self) -> int:
        return len(self._starts) - 1

    def read(self, frame_index: int) -> bytes:
        """Read and decompress one frame. Raises `zstandard.ZstdError` if it is corrupt."""
        start, end = self._starts[frame_index : frame_index + 2].tolist()
        self._source.seek(start)
        return zstandard.decompress(self._source.read(end - start))
