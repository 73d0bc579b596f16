"""Parse and serialise WARC records (ISO 28500), uncompressed or as one gzip member per record."""

from __future__ import annotations

import io
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from typing import BinaryIO

BLANK_LINE = b"\r\n\r\n"
HEADER_CHUNK_BYTES = 512
MAX_HEADER_BYTES = 16 << 20
READ_CHUNK_BYTES = 1 << 20
INPUT_CHUNK_BYTES = 8192

# A gzip header with one extra field, "sl" (skip length): the member's compressed and uncompressed
# sizes. Crawlers write it so that a reader can skip a record; other readers ignore it.
MEMBER_HEADER_FORMAT = "<4s6x6sII"
MEMBER_HEADER_BYTES = struct.calcsize(MEMBER_HEADER_FORMAT)
GZIP_WITH_EXTRA = b"\x1f\x8b\x08\x04"
SKIP_FIELD = b"\x0c\x00sl\x08\x00"
# Boundary markers for every record after the first, in compressed and uncompressed files.
GZIP_MAGIC = GZIP_WITH_EXTRA[:3]
PLAIN_RECORD_MARKER = BLANK_LINE + b"WARC/"


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated mid-record or contains data that is not a WARC record."""


def format_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialise a record, omitting null headers and deriving ``Content-Length`` from the block."""
    lines = [
        f"{name}: {value}"
        for name, value in headers
        if value is not None and name.lower() != "content-length"
    ]
    if any("\r" in line or "\n" in line for line in lines):
        raise ValueError("a WARC header may not contain a line break")
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member with a skip-length field."""
    body = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    size = MEMBER_HEADER_BYTES + len(body) + len(trailer)
    return (
        struct.pack(
            MEMBER_HEADER_FORMAT, GZIP_WITH_EXTRA, SKIP_FIELD, size, len(record)
        )
        + body
        + trailer
    )


def parse_headers(header: bytes) -> tuple[str, dict[str, str]]:
    """Return the start line and fields by lower-case name, joining repeated fields with commas."""
    unfolded = header.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ")
    start_line, *lines = unfolded.decode(errors="replace").split("\r\n")
    fields: dict[str, str] = {}
    for line in lines:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return start_line, fields


def parse_http_payload(block: bytes) -> tuple[int | None, bytes]:
    """Return an HTTP message's status code and decoded body; an undecodable body is kept as is."""
    header, _, body = block.partition(BLANK_LINE)
    start_line, fields = parse_headers(header)
    status = start_line.partition(" ")[2][:3]
    try:
        if "chunked" in fields.get("transfer-encoding", "").lower():
            body = b"".join(_iter_http_chunks(io.BytesIO(body)))
        if fields.get("content-encoding", "").lower() in ("gzip", "deflate"):
            body = zlib.decompress(body, wbits=32 + zlib.MAX_WBITS)
    except (ValueError, OverflowError, zlib.error):
        pass
    return (
        int(status) if start_line.startswith("HTTP/") and status.isdecimal() else None
    ), body


def read_record_range(file: BinaryIO, start: int, end: int) -> RecordReader:
    """Return a reader for the records that begin within a byte range of a file.

    Adjacent ranges resolve to the same boundary. If it lies in a payload that is itself an archive,
    the earlier range ends mid-record and fails, so a full read never silently returns wrong data.
    A file that is a single gzip member is not splittable and is read entirely by its first range.
    """
    file.seek(0)
    marker = (
        GZIP_MAGIC if file.read(len(GZIP_MAGIC)) == GZIP_MAGIC else PLAIN_RECORD_MARKER
    )
    file_size = file.seek(0, io.SEEK_END)
    slice_start = start and _find_record_boundary(file, marker, start, end, file_size)
    slice_end = (
        _find_record_boundary(file, marker, end, file_size, file_size)
        if slice_start < end
        else slice_start
    )
    return RecordReader(_FileSlice(file, slice_start, slice_end))


def _find_record_boundary(
    file: BinaryIO, marker: bytes, start: int, end: int, file_size: int
) -> int:
    """Return the first offset from ``start`` with valid record headers, or ``end`` if none."""
    for offset in range(start, end, READ_CHUNK_BYTES):
        file.seek(offset)
        chunk = file.read(min(READ_CHUNK_BYTES, end - offset) + len(marker) - 1)
        for match in re.finditer(re.escape(marker), chunk):
            with suppress(CorruptArchiveError):
                if any(
                    RecordReader(_FileSlice(file, offset + match.start(), file_size))
                ):
                    return offset + match.start()
    return end


class _FileSlice:
    """A file-like view of a byte range of a file."""

    def __init__(self, file: BinaryIO, start: int, end: int) -> None:
        self._file = file
        self._start = start
        self._end = end
        file.seek(start)

    def read(self, max_bytes: int) -> bytes:
        return self._file.read(min(max_bytes, self._end - self._file.tell()))

    def tell(self) -> int:
        return self._file.tell() - self._start

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origin = self._end if whence == io.SEEK_END else self._start
        return self._file.seek(origin + offset) - self._start


class RecordReader:
    """Iterates over a file's record headers. Each block is skipped unless ``block()`` is called."""

    def __init__(self, file: BinaryIO) -> None:
        is_compressed = file.read(2) == GZIP_WITH_EXTRA[:2]
        self._source = (_GzipMembers if is_compressed else _PlainFile)(file)
        self._buffer, self._unread = b"", 0

    def __iter__(self) -> Iterator[dict[str, str]]:
        while header := self._next_head():
            version, fields = parse_headers(header)
            length = fields.get("content-length", "")
            if not (version.startswith("WARC/") and length.isdecimal()):
                raise CorruptArchiveError(
                    f"expected a WARC record, found {header[:40]!r}"
                )
            self._unread = int(length)
            yield fields
            if self._unread > len(self._buffer):
                self._source.skip(self._unread - len(self._buffer))
            self._buffer = self._buffer[self._unread :]

    def block(self) -> bytes:
        """Read the content block of the current record."""
        size, self._unread = self._unread, 0
        buffered, self._buffer = self._buffer[:size], self._buffer[size:]
        return b"".join([buffered, *self._source.exactly(size - len(buffered))])

    def _next_head(self) -> bytes:
        pending = bytearray(self._buffer.lstrip(b"\r\n"))
        search_start = 0
        while (end := pending.find(BLANK_LINE, search_start)) < 0:
            chunk = self._source.read(HEADER_CHUNK_BYTES)
            search_start = max(0, len(pending) - 3)
            if not chunk and not pending:
                return b""
            if not chunk or len(pending) > MAX_HEADER_BYTES:
                raise CorruptArchiveError("a record's headers have no end")
            pending += chunk if pending else chunk.lstrip(b"\r\n")
        self._buffer = bytes(pending[end + len(BLANK_LINE) :])
        return bytes(pending[:end])


class _PlainFile:
    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._file_size = file.seek(0, io.SEEK_END)
        file.seek(0)

    def read(self, max_bytes: int) -> bytes:
        return self._file.read(max_bytes)

    def exactly(self, size: int) -> Iterator[bytes]:
        while size:
            if not (chunk := self.read(min(size, READ_CHUNK_BYTES))):
                raise CorruptArchiveError("the file ends inside a record")
            size -= len(chunk)
            yield chunk

    def skip(self, size: int) -> None:
        self._jump(self._file.tell() + size)

    def _jump(self, offset: int) -> None:
        if offset > self._file_size:
            raise CorruptArchiveError("the file ends inside a record")
        self._file.seek(offset)


class _GzipMembers(_PlainFile):
    """Decompresses lazily, and seeks past a skipped block if its member has a skip-length field."""

    def __init__(self, file: BinaryIO) -> None:
        super().__init__(file)
        self._enter(0)

    def read(self, max_bytes: int) -> bytes:
        while self._member is not None:
            if self._member.eof:
                self._enter(self._file.tell() - len(self._member.unused_data))
                continue
            compressed = self._member.unconsumed_tail or self._file.read(
                INPUT_CHUNK_BYTES
            )
            try:
                chunk = self._member.decompress(compressed, max_bytes)
            except zlib.error as error:
                raise CorruptArchiveError(str(error)) from error
            if chunk:
                self._left -= len(chunk)
                return chunk
            if not compressed and not self._member.eof:
                raise CorruptArchiveError("the file ends inside a record")
        return b""

    def skip(self, size: int) -> None:
        if self._left == size + len(BLANK_LINE):
            self._enter(self._end)
        else:
            for _ in self.exactly(size):
                pass

    def _enter(self, offset: int) -> None:
        self._jump(offset)
        header = self._file.read(MEMBER_HEADER_BYTES)
        self._file.seek(offset)
        magic, extra_field, compressed_size, uncompressed_size = struct.unpack(
            MEMBER_HEADER_FORMAT, header.ljust(MEMBER_HEADER_BYTES)
        )
        has_skip_length = (magic, extra_field) == (
            GZIP_WITH_EXTRA,
            SKIP_FIELD,
        ) and compressed_size > MEMBER_HEADER_BYTES
        self._end, self._left = offset + compressed_size, (
            uncompressed_size if has_skip_length else 0
        )
        self._member = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS) if header else None


def _iter_http_chunks(body: BinaryIO) -> Iterator[bytes]:
    while size := int(body.readline().partition(b";")[0], 16):
        yield body.read(size)
        body.readline()
