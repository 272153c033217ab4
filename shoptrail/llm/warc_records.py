"""Read and write WARC records (ISO 28500), uncompressed or with one gzip member per record."""

import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from itertools import islice
from typing import BinaryIO
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINES = (b"\r\n", b"\n")
_MAX_LINE_BYTES = 2**24

# Gzip header with one extra field, `RL`, holding the length of this single-record member. It lets
# the reader seek past the record. Other readers ignore it.
_GZIP_HEADER_PREFIX = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00RL\x08\x00"
_GZIP_HEADER_BYTES = len(_GZIP_HEADER_PREFIX) + 8
_GZIP_MAGIC = _GZIP_HEADER_PREFIX[:3]

# Maximum size of a stored (uncompressed) deflate block (RFC 1951).
_MAX_STORED_BLOCK_BYTES = 2**16 - 1
_SEARCH_CHUNK_BYTES = 2**18


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or malformed."""


class Record:
    """A WARC record with parsed headers and a lazily read content block."""

    def __init__(self, offset: int, stream: BinaryIO):
        self.offset, self._stream = offset, stream
        self.headers = parse_fields(
            b"".join(iter(self._header_line, b"")).decode(errors="replace")
        )
        length = self.headers.get("content-length", "")
        if not (length.isascii() and length.isdigit()):
            raise CorruptArchiveError(
                f"the record at byte {offset} has no valid Content-Length"
            )
        self.length = self._left = int(length)

    def http_head(self) -> str | None:
        """Read the HTTP start line and headers, or return None if the block is not an HTTP message.

        Must be called before reading the rest of the block.
        """
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None
        lines = [b""]
        while self._left and lines[-1] not in _BLANK_LINES:
            lines.append(self._take(self._stream.readline(self._left)))
        return b"".join(lines).decode("latin-1")

    def rest(self) -> Iterator[bytes]:
        """Yield the remainder of the block in chunks."""
        while self._left:
            yield self._take(self._stream.read(min(self._left, 2**20)))

    def skip(self) -> None:
        """Advance to the end of the block, discarding unread content."""
        if self._left and self._stream.seekable():
            # Still read the last byte to detect truncation.
            self._stream.seek(self._left - 1, io.SEEK_CUR)
            self._left = 1
        for _ in self.rest():
            pass

    def _take(self, data: bytes) -> bytes:
        if not data:
            raise CorruptArchiveError(f"the record at byte {self.offset} breaks off")
        self._left -= len(data)
        return data

    def _header_line(self) -> bytes:
        line = self._stream.readline(_MAX_LINE_BYTES)
        if not line.endswith(b"\n"):
            raise CorruptArchiveError(f"the headers at byte {self.offset} break off")
        return b"" if line in _BLANK_LINES else line


def read_records(
    file: io.BufferedReader, start: int = 0, end: int | None = None
) -> Iterator[Record]:
    """Yield the records in a byte range. Each must be consumed before advancing to the next.

    Both ends of the range are aligned forward to the next gzip member, so splits that cover a file
    yield each record exactly once. Uncompressed files are not splittable, so the split starting at
    0 reads the whole file.
    """
    if not file.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC):
        yield from () if start else _parse_records(file, None)
        return
    aligned_start = _find_first_member(file, start, end) if start else 0
    if aligned_start is None:
        return
    stop = None if end is None else _find_first_member(file, end, None)
    file.seek(aligned_start)
    while (offset := file.tell()) != stop and file.peek(1):
        yield from _read_member_records(file, offset)
        if stop is not None and file.tell() > stop:
            raise CorruptArchiveError(
                f"the gzip members at bytes {offset} and {stop} overlap"
            )


def serialize_record(
    headers: Mapping[str, str], block: bytes, compressed: bool
) -> bytes:
    """Serialize a record, percent-encoding header control characters to prevent CRLF injection."""
    fields = {**headers, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in fields.items())
    escaped = (
        re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), line)
        for line in lines
    )
    record = b"".join(
        [_VERSION, "\r\n".join(escaped).encode(), b"\r\n\r\n", block, b"\r\n\r\n"]
    )
    if not compressed:
        return record
    compressor = zlib.compressobj(1, wbits=-zlib.MAX_WBITS)
    body = compressor.compress(record) + compressor.flush()
    trailer = struct.pack("<II", zlib.crc32(record), len(record) % 2**32)
    length = _GZIP_HEADER_BYTES + len(body) + len(trailer)
    return b"".join([_GZIP_HEADER_PREFIX, struct.pack("<Q", length), body, trailer])


def parse_fields(header_text: str) -> dict[str, str]:
    """Parse `Name: value` lines into a dict keyed by lowercase name.

    Folded lines are unfolded, and values of repeated fields are joined with commas.
    """
    fields: dict[str, str] = {}
    for line in re.sub(r"\r?\n[ \t]+", " ", header_text).split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            value = value.strip(" \t\r")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def decode_entity_body(http_head: str | None, body: bytes) -> bytes:
    """Decode a chunked HTTP body. Unchunked or malformed bodies are returned unchanged."""
    if not re.search(r"(?im)^transfer-encoding:.*chunked", http_head or ""):
        return body
    stream, chunks = io.BytesIO(body), []
    while size_match := re.fullmatch(
        rb"([0-9a-fA-F]{1,15})(;.*)?\r?\n", stream.readline()
    ):
        if not int(size_match[1], 16):
            return b"".join(chunks)
        chunks.append(stream.read(int(size_match[1], 16)))
        stream.readline()
    return body


def _read_member_records(file: io.BufferedReader, offset: int) -> Iterator[Record]:
    header = file.read(_GZIP_HEADER_BYTES)
    file.seek(offset)
    records = _parse_records(io.BufferedReader(_GzipMember(file), 512), offset)
    if header.startswith(_GZIP_HEADER_PREFIX):
        yield from islice(records, 1)
        length = int.from_bytes(header.removeprefix(_GZIP_HEADER_PREFIX), "little")
        file.seek(offset + max(length, _GZIP_HEADER_BYTES) - 1)
        if not file.read(1):
            raise CorruptArchiveError(f"the record at byte {offset} breaks off")
    else:
        yield from records


def _find_first_member(
    file: io.BufferedReader, start: int, end: int | None
) -> int | None:
    """Return the offset of the first gzip member boundary in a byte range, or None."""
    end = file.seek(0, io.SEEK_END) if end is None else end
    for chunk_start in range(start, end, _SEARCH_CHUNK_BYTES):
        file.seek(chunk_start)
        data = file.read(
            min(_SEARCH_CHUNK_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1
        )
        for match in re.finditer(_GZIP_MAGIC, data):
            if _is_member_boundary(file, chunk_start + match.start()):
                return chunk_start + match.start()
    return None


def _is_member_boundary(file: io.BufferedReader, offset: int) -> bool:
    """Return whether valid members run from `offset` to EOF or past the maximum stored block size.

    An archive nested in a payload can also expose gzip members, but they are interrupted at the
    end of the enclosing stored block.
    """
    file.seek(offset)
    try:
        while file.tell() - offset <= _MAX_STORED_BLOCK_BYTES and file.peek(1):
            member = io.BufferedReader(_GzipMember(file))
            if not member.read(len(_VERSION)).startswith(b"WARC/"):
                return False
            while member.read(2**20):
                pass
    except CorruptArchiveError:
        return False
    return True


def _parse_records(stream: BinaryIO, member_offset: int | None) -> Iterator[Record]:
    while line := stream.readline(len(_VERSION) + 2):
        if line not in _BLANK_LINES:
            offset = (
                stream.tell() - len(line) if member_offset is None else member_offset
            )
            if not line.startswith(b"WARC/"):
                raise CorruptArchiveError(f"no record begins at byte {offset}")
            record = Record(offset, stream)
            yield record
            record.skip()


class _GzipMember(io.RawIOBase):
    """A stream that lazily decompresses one gzip member.

    Once exhausted, it leaves the underlying file positioned immediately after the member.
    """

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed_chunk = self._inflater.unconsumed_tail or self._file.read(2**13)
            try:
                data = self._inflater.decompress(compressed_chunk, len(buffer))
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"bad gzip data before byte {self._file.tell()}"
                ) from error
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed_chunk and not data:
                raise CorruptArchiveError("the last gzip member breaks off")
        buffer[: len(data)] = data
        return len(data)
