"""List and read the members of a ZIP archive using only byte-range reads."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8
RAW_DEFLATE = -zlib.MAX_WBITS
GZIP = 16 + zlib.MAX_WBITS


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or its format does not support byte-range reads."""


@dataclass(frozen=True)
class _RecordLayout:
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
            raise ArchiveError(
                f"The ZIP record {self.signature!r} is missing or cut short"
            )
        return struct.unpack_from(self.layout, data, offset)[1:]


# Signature and struct format of each ZIP record type. Unused fields are skipped as padding.
_END = _RecordLayout(b"PK\x05\x06", "<4sH4xHIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4s4xQ4x")
_ZIP64_END = _RecordLayout(b"PK\x06\x06", "<4s12xI12xQQQ")
_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<4s4xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<4s22xHH")

_ZIP64_EXTRA, _SEE_ZIP64 = 0x0001, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_MAX_COMMENT_BYTES = 0xFFFF
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class Member:
    """A file in the archive, with its compression method, compressed size and local header offset."""

    name: str
    method: int
    size: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Compute the data offset from the local header, as its extra field may differ from the central directory's."""
        header = file.read_at(_LOCAL_HEADER.size, self.header_offset)
        return self.header_offset + len(header) + sum(_LOCAL_HEADER.fields(header))

    def chunks(self, file: pa.NativeFile, start: int = 0) -> Iterator[bytes]:
        """Lazily read the content in bounded chunks. A stored (uncompressed) member can be read from any ``start``."""
        if self.method not in (STORED, DEFLATED):
            raise ArchiveError(
                f"{self.name} has the unknown compression method {self.method}"
            )
        offset = self.data_offset(file)
        chunk_starts = range(start, self.size, _CHUNK_BYTES)
        raw_chunks = (
            file.read_at(min(_CHUNK_BYTES, self.size - pos), offset + pos)
            for pos in chunk_starts
        )
        return (
            raw_chunks
            if self.method == STORED
            else inflate_chunks(raw_chunks, RAW_DEFLATE)
        )


def members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the central directory entries of a ZIP or ZIP64 archive."""
    n_entries, size, offset = _locate_central_directory(file)
    directory, pos = file.read_at(size, offset), 0
    for _ in range(n_entries):
        entry = _DIRECTORY_ENTRY.fields(directory, pos)
        flags, method, size, file_size, name_len, extra_len, comment_len, offset = entry
        extra_pos = pos + _DIRECTORY_ENTRY.size + name_len
        name = directory[extra_pos - name_len : extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ArchiveError(f"{name} is encrypted")
        _, size, offset = _resolve_zip64_values(
            (file_size, size, offset), directory[extra_pos : extra_pos + extra_len]
        )
        pos = extra_pos + extra_len + comment_len
        yield Member(name, method, size, offset)


def inflate_chunks(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams, yielding chunks of bounded size."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
            yield decompressor.decompress(chunk, _CHUNK_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if decompressor is not None:
        yield decompressor.flush()
        if not decompressor.eof:
            raise ArchiveError("Compressed data ends too early")


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    locator_size = _ZIP64_LOCATOR.size
    tail_size = min(file.size(), locator_size + _END.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature may also appear in the archive comment. The real end record is the one whose comment ends at EOF.
    pos = tail.rfind(
        _END.signature, 0, max(len(tail) - _END.size + len(_END.signature), 0)
    )
    while pos >= 0 and pos + _END.size + _END.fields(tail, pos)[-1] != len(tail):
        pos = tail.rfind(_END.signature, 0, pos)
    if pos < 0:
        raise ArchiveError("There is no ZIP directory")
    disk_number, n_entries, size, offset, _ = _END.fields(tail, pos)
    if pos >= locator_size and tail.startswith(
        _ZIP64_LOCATOR.signature, pos - locator_size
    ):
        (end_offset,) = _ZIP64_LOCATOR.fields(tail, pos - locator_size)
        disk_number, n_entries, size, offset = _ZIP64_END.fields(
            file.read_at(_ZIP64_END.size, end_offset)
        )
    if disk_number or offset + size > file.size():
        raise ArchiveError("The ZIP directory lies outside the file")
    return n_entries, size, offset


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> tuple[int, ...]:
    """Replace values that overflowed 32 bits with those in the ZIP64 extra field, which stores only those values."""
    n_overflows = values.count(_SEE_ZIP64)
    if not n_overflows:
        return values
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA and 8 * n_overflows <= size <= len(extra) - 4:
            zip64_values = iter(struct.unpack_from(f"<{n_overflows}Q", extra, 4))
            return tuple(
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            )
        extra = extra[4 + size :]
    raise ArchiveError("A ZIP64 extra field is missing")
