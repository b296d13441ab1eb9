"""Read and write the Zstandard seekable format: independent frames, then a table of their sizes.

The seek table is a skippable frame, so any Zstandard tool can decompress the file sequentially.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

from transitlake.errors import RejectedInput
from transitlake.llm.arrays import lengths_to_offsets

# Magic numbers for the skippable frame that holds the seek table, and for the table's footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_FOOTER = struct.Struct("<IBI")
_HAS_CHECKSUMS = 0x80


class SeekableWriter:
    """Buffers whole records into frames of about `frame_bytes` uncompressed bytes."""

    def __init__(self, sink: BinaryIO, frame_bytes: int) -> None:
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compress = zstandard.ZstdCompressor(write_checksum=True).compress
        self._frame = bytearray()
        self._sizes: list[tuple[int, int]] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        if len(self._frame) + len(record) > self._frame_bytes:
            self._end_frame()
        position = len(self._sizes), len(self._frame)
        self._frame += record
        return position

    def finish(self) -> None:
        self._end_frame()
        seek_table = np.array(self._sizes, "<u4").tobytes()
        seek_table += _FOOTER.pack(len(self._sizes), 0, _SEEKABLE_MAGIC)
        self._sink.write(
            struct.pack("<II", _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self._frame:
            compressed = self._compress(self._frame)
            self._sink.write(compressed)
            self._sizes.append((len(compressed), len(self._frame)))
            self._frame = bytearray()


class SeekableReader:
    """Provides random access to frames, reading only the seek table and the requested frame."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        footer_offset = source.size() - _FOOTER.size
        footer = (
            source.read_at(_FOOTER.size, footer_offset)
            if footer_offset > 0
            else bytes(_FOOTER.size)
        )
        num_frames, flags, magic = _FOOTER.unpack(footer)
        fields_per_entry = 3 if flags & _HAS_CHECKSUMS else 2
        table_bytes = 4 * fields_per_entry * num_frames
        if magic != _SEEKABLE_MAGIC or table_bytes > footer_offset:
            raise RejectedInput("a bundle has no seek table")
        seek_table = np.frombuffer(
            source.read_at(table_bytes, footer_offset - table_bytes), "<u4"
        )
        self._bounds = lengths_to_offsets(seek_table[::fields_per_entry]).tolist()

    def frame(self, index: int) -> bytes:
        start, end = self._bounds[index : index + 2]
        try:
            return zstandard.decompress(self._source.read_at(end - start, start))
        except zstandard.ZstdError as error:
            raise RejectedInput(f"frame {index} of a bundle is damaged") from error
