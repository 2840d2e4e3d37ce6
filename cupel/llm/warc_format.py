"""Serialize and parse WARC 1.1 records and the frames of Zstandard-compressed archives (.warc.zst)."""

from __future__ import annotations

import struct
from collections.abc import Iterator, Mapping

import zstandard

# Magic numbers for skippable frames. The .warc.zst format reserves one for the dictionary.
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

_SKIPPABLE_HEADER = "<II"
_RUN_LENGTH_BLOCK = 1


def skippable_header(n_bytes: int, magic: int = SKIPPABLE_MAGICS[0]) -> bytes:
    """Return the header of a skippable frame with `n_bytes` of content, which decompressors ignore."""
    return struct.pack(_SKIPPABLE_HEADER, magic, n_bytes)


def dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return skippable_header(len(compressed), DICTIONARY_MAGIC) + compressed


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers set to None and adding the block's Content-Length."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join(
        [
            f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            b"\r\n\r\n",
        ]
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its headers, keyed by lowercase name, and its content block."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or rest[int(headers["content-length"]) :] != b"\r\n\r\n"
    ):
        raise ValueError("a frame does not hold exactly one WARC record")
    return headers, rest[:-4]


def read_frames(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield (offset, compressed size, decompressed content) for each data frame. Raises if a frame is corrupt."""
    decompressor = zstandard.ZstdDecompressor()
    start = 0
    while start < len(archive):
        magic, n_bytes = struct.unpack_from(_SKIPPABLE_HEADER, archive, start)
        if magic in SKIPPABLE_MAGICS:
            end = start + struct.calcsize(_SKIPPABLE_HEADER) + n_bytes
            if magic == DICTIONARY_MAGIC:
                dictionary = bytes(archive[end - n_bytes : end])
                if dictionary.startswith(zstandard.FRAME_HEADER):
                    dictionary = zstandard.decompress(dictionary)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
        else:
            end = start + _frame_length(archive[start:])
            yield start, end - start, decompressor.decompress(archive[start:end])
        start = end


def _frame_length(data: memoryview) -> int:
    """Compute a frame's compressed size from its block headers, since the frame header does not store it."""
    length = zstandard.frame_header_size(data)
    is_last = False
    while not is_last:
        if length + 3 > len(data):
            raise ValueError("the archive ends inside a frame")
        header = int.from_bytes(data[length : length + 3], "little")
        is_last = header & 1
        block_type = header >> 1 & 3
        block_size = header >> 3
        length += 3 + (1 if block_type == _RUN_LENGTH_BLOCK else block_size)
    return length + 4 * zstandard.get_frame_parameters(data).has_checksum
