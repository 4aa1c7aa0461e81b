"""Encoding and parsing of WARC 1.1 records, uncompressed or with one gzip member per record."""

import gzip
import io
import struct
import zlib
from collections.abc import Iterator, Mapping
from functools import cached_property
from typing import BinaryIO

# A gzip header whose only extra field is "sl" (skip lengths): the member's compressed and uncompressed sizes.
_MEMBER_HEADER = struct.Struct("<4s6x6sII")
_GZIP_MAGIC = b"\x1f\x8b"
_DEFLATED_WITH_EXTRA = _GZIP_MAGIC + b"\x08\x04"
_SKIP_LENGTHS_FIELD = struct.pack("<H2sH", 12, b"sl", 8)

_RECORD_END = b"\r\n\r\n"
_CONTROL_ESCAPES = {code: f"%{code:02X}" for code in range(32)}
_READ_AHEAD = 1024


class WarcFormatError(ValueError):
    """Raised when an archive is truncated or is not valid WARC."""


def header_block(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting null fields and percent-encoding control characters."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    escaped_lines = (
        line if line.isprintable() else line.translate(_CONTROL_ESCAPES)
        for line in lines
    )
    return "\r\n".join(escaped_lines).encode() + _RECORD_END


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return (
        header_block("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _RECORD_END
    )


def gzip_member(record: bytes, level: int = 1) -> bytes:
    """Compress a record into a gzip member that stores its own length, so readers can skip it."""
    compressed = zlib.compress(record, level, -zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    size = _MEMBER_HEADER.size + len(compressed) + len(trailer)
    return (
        _MEMBER_HEADER.pack(
            _DEFLATED_WITH_EXTRA, _SKIP_LENGTHS_FIELD, size, len(record)
        )
        + compressed
        + trailer
    )


class Record:
    """A lazy WARC record. Only the header is parsed up front; the rest is readable until the scan advances."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.fields = _read_fields(iter(stream.readline, b""))
        if not self.fields.get("content-length", "").isdecimal():
            raise WarcFormatError("a record has no Content-Length")
        self.length = self._unread = int(self.fields["content-length"])

    @cached_property
    def http(self) -> tuple[int | None, dict[str, str]]:
        """The HTTP status and headers at the start of the content block, or ``(None, {})`` for a non-HTTP record."""
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None, {}
        status = b"".join(self._read_line().split()[1:2])
        return (
            int(status) if status.isdigit() and len(status) == 3 else None
        ), _read_fields(iter(self._read_line, b""))

    def payload(self) -> bytes:
        """Read the raw content block, excluding any HTTP header."""
        _ = self.http
        content = self._stream.read(self._unread)
        self._unread -= len(content)
        return content

    @property
    def is_read(self) -> bool:
        return not self._unread

    def skip(self) -> None:
        """Seek to the end of the record."""
        if self._unread:
            self._stream.seek(self._unread, io.SEEK_CUR)
        if self._stream.read(len(_RECORD_END)) != _RECORD_END:
            raise WarcFormatError("a record does not end where its Content-Length says")

    def _read_line(self) -> bytes:
        line = self._stream.readline(self._unread)
        self._unread -= len(line)
        return line


def scan_records(file: io.BufferedReader, file_size: int) -> Iterator[Record]:
    """Yield the records in an archive of ``file_size`` bytes.

    Content the caller does not read is skipped. This requires decompression only for gzip members without skip lengths.
    """
    while (start := file.tell()) < file_size:
        header = file.read(_MEMBER_HEADER.size).ljust(_MEMBER_HEADER.size)
        file.seek(start)
        flags, extra_field, member_size, _ = _MEMBER_HEADER.unpack(header)
        if (flags, extra_field) != (_DEFLATED_WITH_EXTRA, _SKIP_LENGTHS_FIELD):
            yield from _scan_stream(
                gzip.GzipFile(fileobj=file, mode="rb")
                if header.startswith(_GZIP_MAGIC)
                else file
            )
            return
        if not _MEMBER_HEADER.size < member_size <= file_size - start:
            raise WarcFormatError("a gzip member is cut short")
        member = io.BufferedReader(_GzipMember(file), _READ_AHEAD)
        for record in _scan_stream(member):
            yield record
            if not record.is_read:
                break
        file.seek(start + member_size)


def _scan_stream(stream: BinaryIO) -> Iterator[Record]:
    while line := stream.readline(_READ_AHEAD):
        if line.startswith(b"WARC/"):
            yield (record := Record(stream))
            record.skip()
        elif line.strip():
            raise WarcFormatError(f"a record begins with {line[:20]!r}")


def _read_fields(lines: Iterator[bytes]) -> dict[str, str]:
    """Parse headers up to a blank line, keyed by lowercase name. Folded lines and repeated fields are joined."""
    fields, name = {}, None
    for raw_line in lines:
        line = raw_line.decode(errors="replace").rstrip("\r\n")
        if not line:
            break
        if line[0] in " \t" and name is not None:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


class _GzipMember(io.RawIOBase):
    """A single gzip member, decompressed on demand. The checksum is verified only if it is read to the end."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(len(buffer))
            data = self._inflater.decompress(compressed, len(buffer))
            if not compressed and not data:
                raise WarcFormatError("a gzip member is cut short")
        buffer[: len(data)] = data
        return len(data)
