"""Locate the members of a ZIP or ZIP64 file by reading only its central directory.

Record layouts follow PKWARE's APPNOTE. A file is any object with ``size()`` and ``read_at``, such
as a ``pyarrow.fs`` file, so listing a package in an object store takes only a few range requests.
"""

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa


class InvalidPackageError(ValueError):
    """Raised when a file does not conform to its expected format."""


@dataclass(frozen=True)
class RecordLayout:
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def fields(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise InvalidPackageError(
                f"no ZIP record {self.signature!r} where one should be"
            )
        return struct.unpack_from(self.layout, data, offset)

    def read(self, file: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.fields(file.read_at(self.size, min(offset, file.size())))


# Each record's signature, and the fields that are used: sizes, counts and offsets.
END = RecordLayout(b"PK\x05\x06", "<4xH6xLLH")
ZIP64_LOCATOR = RecordLayout(b"PK\x06\x07", "<8xQ4x")
ZIP64_END = RecordLayout(b"PK\x06\x06", "<16xL20xQQ")
DIRECTORY_ENTRY = RecordLayout(b"PK\x01\x02", "<8xHH8xLLHHH8xL")
LOCAL_HEADER = RecordLayout(b"PK\x03\x04", "<26xHH")
ZIP64_EXTRA, IN_ZIP64_EXTRA = 1, 0xFFFFFFFF
STORED, DEFLATED = 0, 8
ENCRYPTED_FLAG, UTF8_FLAG = 1, 1 << 11
MAX_COMMENT_BYTES = 0xFFFF
BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class ZipMember:
    """A central directory entry. ``size`` is the compressed size in bytes."""

    name: str
    method: int
    size: int
    header_offset: int


def _find_end_record(tail: bytes) -> int:
    """Return the end record's offset. Its comment runs to EOF and may contain its signature."""
    pos = len(tail) - END.size + len(END.signature)
    while (pos := tail.rfind(END.signature, 0, max(0, pos))) >= 0:
        if pos + END.size + END.fields(tail, pos)[-1] == len(tail):
            return pos
    raise InvalidPackageError("not a ZIP file, or cut off")


def _read_central_directory(file: pa.NativeFile) -> bytes:
    locator_size = ZIP64_LOCATOR.size
    tail_size = min(file.size(), locator_size + END.size + MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    pos = _find_end_record(tail)
    disk, size, offset, _ = END.fields(tail, pos)
    if pos >= locator_size and tail.startswith(
        ZIP64_LOCATOR.signature, pos - locator_size
    ):
        [end_offset] = ZIP64_LOCATOR.fields(tail, pos - locator_size)
        disk, size, offset = ZIP64_END.read(file, end_offset)
    if disk or offset + size > file.size():
        raise InvalidPackageError("the ZIP directory isn't in this file")
    return file.read_at(size, offset)


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the values from the ZIP64 extra field."""
    zip64_values = []
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        field = extra[4 : 4 + length]
        extra = extra[4 + length :]
        if header_id == ZIP64_EXTRA:
            zip64_values = list(struct.unpack_from(f"<{len(field) // 8}Q", field))
    if len(zip64_values) < values.count(IN_ZIP64_EXTRA):
        raise InvalidPackageError("a ZIP64 extra field is missing")
    return [
        zip64_values.pop(0) if value == IN_ZIP64_EXTRA else value for value in values
    ]


def iter_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    directory, pos = _read_central_directory(file), 0
    while pos < len(directory):
        flags, method, size, uncompressed_size, *lengths, offset = (
            DIRECTORY_ENTRY.fields(directory, pos)
        )
        name_start = pos + DIRECTORY_ENTRY.size
        extra_start = name_start + lengths[0]
        pos = name_start + sum(lengths)
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & UTF8_FLAG else "cp437"
        )
        if flags & ENCRYPTED_FLAG:
            raise InvalidPackageError(f"{name} is encrypted")
        extra = directory[extra_start : extra_start + lengths[1]]
        yield ZipMember(
            name,
            method,
            *_resolve_zip64_values((uncompressed_size, size, offset), extra)[1:],
        )


def read_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return a member's data offset. Reads the local header, which has its own extra field."""
    lengths = LOCAL_HEADER.read(file, member.header_offset)
    return member.header_offset + LOCAL_HEADER.size + sum(lengths)


def iter_member_blocks(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield the uncompressed contents of a stored or deflated member, one block at a time."""
    if member.method not in (STORED, DEFLATED):
        raise InvalidPackageError(
            f"{member.name} has the unknown compression {member.method}"
        )
    start = read_data_offset(file, member)
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    for offset in range(0, member.size, BLOCK_BYTES):
        block = file.read_at(min(BLOCK_BYTES, member.size - offset), start + offset)
        yield block if member.method == STORED else decompressor.decompress(block)
