"""Read and write files of independent zstandard frames with a trailing seek table.

The layout follows the zstandard seekable format, so ``zstd -d`` can also decompress these files.
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

from sluicebox.llm.arrays import lengths_to_offsets

# The format's magic numbers, and the flag indicating that seek table entries have checksums.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_HEADER = struct.Struct("<II")  # Magic number, payload size in bytes.
_ENTRY = struct.Struct("<III")  # Compressed size, decompressed size, content checksum.
_FOOTER = struct.Struct("<IBI")  # Number of frames, flags, magic number.


class DamagedFileError(OSError):
    """Raised when a file's seek table or one of its frames is corrupt."""


class FrameWriter:
    """Appends frames to a stream. The file is only valid after `finish` has been called."""

    def __init__(self, stream: BinaryIO, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = bytearray()

    def append(self, content: bytes | memoryview) -> int:
        """Write one frame and return its index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries += _ENTRY.pack(len(frame), len(content), _checksum(content))
        return len(self._entries) // _ENTRY.size - 1

    def finish(self) -> None:
        """Write the seek table."""
        footer = _FOOTER.pack(
            len(self._entries) // _ENTRY.size, _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        header = _HEADER.pack(_SKIPPABLE_MAGIC, len(self._entries) + len(footer))
        self._stream.write(header + self._entries + footer)


class FrameReader:
    """Loads the seek table up front and reads individual frames on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        compressed_sizes, content_sizes, self._checksums = self._seek_table().T
        self._frame_bounds = lengths_to_offsets(compressed_sizes)
        #: Byte offsets of the frame boundaries in the decompressed file.
        self.content_bounds = lengths_to_offsets(content_sizes)

    def read(self, index: int) -> bytes:
        """Return the decompressed content of one frame after verifying its checksum."""
        start, end = self._frame_bounds[index : index + 2].tolist()
        try:
            content = self._decompressor.decompress(self._bytes_at(start, end - start))
        except zstandard.ZstdError as error:
            raise DamagedFileError(f"frame {index} cannot be unpacked") from error
        if _checksum(content) != self._checksums[index]:
            raise DamagedFileError(f"frame {index} does not match its checksum")
        return content

    def _seek_table(self) -> np.ndarray:
        footer_offset = self._stream.seek(0, 2) - _FOOTER.size
        n_frames, *flags_and_magic = _FOOTER.unpack(
            self._bytes_at(footer_offset, _FOOTER.size)
        )
        if flags_and_magic != [_CHECKSUM_FLAG, _SEEKABLE_MAGIC]:
            raise DamagedFileError(
                "the file does not end in a seek table with checksums"
            )
        length = n_frames * _ENTRY.size
        table = self._bytes_at(
            footer_offset - length - _HEADER.size, _HEADER.size + length
        )
        if _HEADER.unpack_from(table) != (_SKIPPABLE_MAGIC, length + _FOOTER.size):
            raise DamagedFileError("the seek table's header and footer disagree")
        return np.frombuffer(table, "<u4", offset=_HEADER.size).reshape(n_frames, 3)

    def _bytes_at(self, start: int, length: int) -> bytes:
        if start < 0:
            raise DamagedFileError("the file is too short")
        self._stream.seek(start)
        return self._stream.read(length)


def _checksum(content: bytes | memoryview) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF
