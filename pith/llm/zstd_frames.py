"""The ``.warc.zst`` container format: a dictionary in a skippable frame, then one frame per record.

Frame layouts follow RFC 8878. Frame boundaries are found from block headers without decompressing,
so corrupt content affects only its own record and a file can be split at record boundaries.
"""

import math
import struct
from collections.abc import Iterator, Sequence
from contextlib import suppress
from typing import BinaryIO, NamedTuple

import zstandard

FRAME_MAGIC = 0xFD2FB528
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)

_MAX_DICTIONARY_BYTES = 16 << 20
_TRAINED_DICTIONARY_BYTES = 64 << 10
_RUN_LENGTH_BLOCK = 1


class ArchiveError(ValueError):
    """An archive or one of its records is malformed."""


class Frame(NamedTuple):
    """A frame's byte offset and either its decompressed content or an error message."""

    offset: int
    content: bytes | None
    error: str | None = None


def start_archive(
    stream: BinaryIO, samples: Sequence[bytes]
) -> zstandard.ZstdCompressor:
    """Write a dictionary trained on ``samples``, and return the compressor for the records."""
    try:
        dictionary = zstandard.train_dictionary(
            _TRAINED_DICTIONARY_BYTES, samples, k=256, d=8
        )
    except zstandard.ZstdError:
        # Too few records to train on. The format allows an archive without a dictionary.
        return zstandard.ZstdCompressor(write_checksum=True)
    compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    stream.write(
        struct.pack("<II", DICTIONARY_MAGIC, len(compressed_dict)) + compressed_dict
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)


def read_frames(
    stream: BinaryIO, max_bytes: int, start: int = 0, end: float = math.inf
) -> Iterator[Frame]:
    """Decompress an archive frame by frame, holding at most ``max_bytes`` of content at a time.

    Pass offsets from ``find_split_offsets`` as ``start`` and ``end`` to read a single split. If the
    framing itself is corrupt, one final error frame is yielded and the rest of the file is skipped.
    """
    offset = 0
    try:
        decompressor = _load_decompressor(stream)
        offset = stream.seek(max(start, stream.tell()))
        while offset < end and (magic := stream.read(4)):
            if not _skip_if_skippable(stream, magic):
                frame = _read_frame_bytes(stream, magic, max_bytes)
                try:
                    yield Frame(
                        offset, _decompress_frame(decompressor, frame, max_bytes)
                    )
                except (ArchiveError, zstandard.ZstdError) as error:
                    yield Frame(offset, None, str(error))
            offset = stream.tell()
    except (ArchiveError, zstandard.ZstdError) as error:
        yield Frame(offset, None, str(error))


def find_split_offsets(stream: BinaryIO, split_bytes: int) -> Iterator[int]:
    """Yield frame offsets at least ``split_bytes`` apart, without decompressing any records.

    The scan stops at corrupt framing, so only the reader of the last split reports the error.
    """
    previous_offset = 0
    with suppress(ArchiveError, zstandard.ZstdError):
        _load_decompressor(stream)
        while magic := stream.read(4):
            if (offset := stream.tell() - len(magic)) >= previous_offset + split_bytes:
                yield offset
                previous_offset = offset
            if not _skip_if_skippable(stream, magic):
                _read_frame_bytes(stream, magic, max_bytes=0)


def _load_decompressor(stream: BinaryIO) -> zstandard.ZstdDecompressor:
    """Build a decompressor from the leading dictionary, if any, and position the stream after it."""
    if int.from_bytes(stream.read(4), "little") != DICTIONARY_MAGIC:
        stream.seek(0)
        return zstandard.ZstdDecompressor()
    if (size := _read_uint_le(stream, 4)) > _MAX_DICTIONARY_BYTES:
        raise ArchiveError(f"the dictionary exceeds {_MAX_DICTIONARY_BYTES} bytes")
    data = _read_exactly(stream, size)
    if int.from_bytes(data[:4], "little") == FRAME_MAGIC:
        data = _decompress_frame(
            zstandard.ZstdDecompressor(), data, _MAX_DICTIONARY_BYTES
        )
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data))


def _skip_if_skippable(stream: BinaryIO, magic: bytes) -> bool:
    """Skip the frame if ``magic`` marks it as skippable, and return whether it was skipped."""
    magic_number = int.from_bytes(magic, "little")
    if magic_number in SKIPPABLE_MAGICS:
        _skip_bytes(stream, _read_uint_le(stream, 4))
    elif magic_number != FRAME_MAGIC:
        raise ArchiveError("no Zstandard frame starts here")
    return magic_number != FRAME_MAGIC


def _read_frame_bytes(stream: BinaryIO, magic: bytes, max_bytes: int) -> bytes | None:
    """Consume a frame and return its raw bytes, or None if it far exceeds ``max_bytes``."""
    frame = bytearray(magic + _read_exactly(stream, 1))
    frame += _read_exactly(stream, zstandard.frame_header_size(frame) - len(frame))
    checksum_bytes = 4 * zstandard.get_frame_parameters(frame).has_checksum
    is_last, within_limit = False, True
    while not is_last:
        header = _read_uint_le(stream, 3)
        is_last = header & 1
        block_type = header >> 1 & 3
        block_size = header >> 3
        block = _read_exactly(
            stream, 1 if block_type == _RUN_LENGTH_BLOCK else block_size
        )
        if within_limit := len(frame) <= 2 * max_bytes:
            frame += header.to_bytes(3, "little") + block
    frame += _read_exactly(stream, checksum_bytes)
    return bytes(frame) if within_limit else None


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes | None, max_bytes: int
) -> bytes:
    if frame is None or zstandard.frame_content_size(frame) > max_bytes:
        raise ArchiveError(f"the frame holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _read_exactly(stream: BinaryIO, n_bytes: int) -> bytes:
    if len(data := stream.read(n_bytes)) < n_bytes:
        raise ArchiveError("the file ends inside a frame")
    return data


def _read_uint_le(stream: BinaryIO, n_bytes: int) -> int:
    return int.from_bytes(_read_exactly(stream, n_bytes), "little")


def _skip_bytes(stream: BinaryIO, n_bytes: int) -> None:
    while n_bytes:
        n_bytes -= len(_read_exactly(stream, min(n_bytes, 1 << 20)))
