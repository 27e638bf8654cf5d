"""WARC 1.1 records and the ``.warc.zst`` container format.

An archive is a skippable Zstandard frame that contains the dictionary, followed by one frame per record.
A record can therefore be read from its offset using only the dictionary.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

_FRAME_HEADER = "<II"
_DICTIONARY_MAGIC = 0x184D2A5D
_MIN_SAMPLES = 32
_LINE_END = b"\r\n"
_RECORD_END = b"\r\n\r\n"


def format_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is ``None``."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _RECORD_END


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record from its header ``fields`` and content ``block``."""
    return (
        format_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _RECORD_END
    )


def read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the next empty line into a dict keyed by lowercase name."""
    fields = {}
    while (line := stream.readline()) != _LINE_END:
        name, colon, value = line.decode(errors="replace").partition(":")
        if not colon:
            raise ValueError("A record's header is malformed or cut off.")
        fields[name.lower()] = value.strip()
    return fields


def train_dictionary(records: list[bytes], max_bytes: int, level: int) -> bytes:
    """Train a dictionary of at most ``max_bytes``, repeating ``records`` to reach the minimum sample count."""
    records = records or [format_record({"WARC-Type": "response"}, b"")]
    samples = records * -(-_MIN_SAMPLES // len(records))
    return zstandard.train_dictionary(
        max_bytes, samples, k=512, d=8, level=level
    ).as_bytes()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the compressed dictionary at the start of an archive."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return struct.pack(_FRAME_HEADER, _DICTIONARY_MAGIC, len(compressed)) + compressed


def create_record_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor whose frames include the content size, checksum and dictionary id."""
    return zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )


def read_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of each record. Corrupt input raises an error."""
    decompressor = zstandard.ZstdDecompressor(_read_dictionary(archive))
    stream = io.BufferedReader(
        decompressor.stream_reader(archive, read_across_frames=True)
    )
    while version := stream.readline():
        fields = read_header_fields(stream)
        block = stream.read(int(fields["content-length"]))
        if (
            not version.startswith(b"WARC/")
            or stream.read(len(_RECORD_END)) != _RECORD_END
        ):
            raise ValueError("A record is malformed or cut off.")
        yield fields, block


def _read_dictionary(archive: BinaryIO) -> zstandard.ZstdCompressionDict | None:
    magic, size = struct.unpack(
        _FRAME_HEADER, archive.read(struct.calcsize(_FRAME_HEADER))
    )
    if magic != _DICTIONARY_MAGIC:
        archive.seek(0)
        return None
    content = archive.read(size)
    is_compressed = content.startswith(zstandard.FRAME_HEADER)
    return zstandard.ZstdCompressionDict(
        zstandard.decompress(content) if is_compressed else content
    )
