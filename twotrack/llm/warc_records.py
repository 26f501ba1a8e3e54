"""Encode and parse WARC records (ISO 28500), uncompressed or gzipped.

A record consists of a version line, header fields, a blank line, a block of Content-Length bytes and two CRLFs. Each
record is written as its own gzip member. The member's ``sl`` extra field stores its compressed and uncompressed sizes,
so a reader can skip a block without decompressing it. Members without that field must be decompressed to be skipped.
"""

import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header: deflate compression, no timestamp and one 8-byte extra field, 'sl'.
_MEMBER_HEADER_PREFIX = (
    _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
)
_UINT32_PAIR = struct.Struct("<II")
_MEMBER_HEADER_BYTES = len(_MEMBER_HEADER_PREFIX) + _UINT32_PAIR.size
_MAX_HEADER_BYTES = 1 << 24
_HEADER_CHUNK_BYTES = 1 << 10
_INPUT_CHUNK_BYTES = 1 << 13
_BLOCK_CHUNK_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or is not a valid WARC archive."""


def encode_record(fields: Mapping[str, object], block: bytes, level: int = 4) -> bytes:
    """Encode a record as a gzip member, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join([header, _BLANK_LINE, block, _BLANK_LINE])
    body = zlib.compress(record, level, -zlib.MAX_WBITS) + _UINT32_PAIR.pack(
        zlib.crc32(record), len(record)
    )
    return (
        _MEMBER_HEADER_PREFIX
        + _UINT32_PAIR.pack(_MEMBER_HEADER_BYTES + len(body), len(record))
        + body
    )


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Return the raw, undecoded body if the block is an HTTP message, otherwise the whole block."""
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    return block.partition(_BLANK_LINE)[2] if is_http else block


class RecordReader:
    """Iterate over the header fields of each record in a file, skipping its block unless ``block`` is called."""

    def __init__(self, file: BinaryIO, size: int) -> None:
        is_gzip = file.read(2) == _GZIP_MAGIC
        file.seek(0)
        self._stream = _GzipStream(file, size) if is_gzip else _PlainStream(file, size)
        self._buffer = b""
        self._unread = 0

    def __iter__(self) -> Iterator[dict[str, str]]:
        while header := self._next_header():
            fields = _parse_fields(header)
            self._unread = int(fields["content-length"])
            yield fields
            bytes_to_skip, self._buffer = (
                self._unread - len(self._buffer),
                self._buffer[self._unread :],
            )
            if bytes_to_skip > 0:
                self._stream.skip(bytes_to_skip)

    def block(self) -> bytes:
        """Read the content block of the most recently yielded record."""
        chunks, size = [self._buffer], len(self._buffer)
        while size < self._unread:
            # Read past the end of the record so that zlib verifies the gzip member's checksum.
            if not (
                chunk := self._stream.read(
                    min(self._unread - size + 2 * len(_BLANK_LINE), _BLOCK_CHUNK_BYTES)
                )
            ):
                raise CorruptArchiveError("The file ends inside a block.")
            chunks.append(chunk)
            size += len(chunk)
        data = b"".join(chunks)
        block, self._buffer, self._unread = (
            data[: self._unread],
            data[self._unread :],
            0,
        )
        return block

    def _next_header(self) -> bytes:
        data = bytearray(self._buffer.lstrip(b"\r\n"))
        search_start = 0
        while (end := data.find(_BLANK_LINE, search_start)) < 0:
            chunk = self._stream.read(_HEADER_CHUNK_BYTES)
            if not chunk and not data:
                return b""
            if not chunk or len(data) > _MAX_HEADER_BYTES:
                raise CorruptArchiveError("A header doesn't end.")
            search_start = max(0, len(data) - len(_BLANK_LINE))
            data += chunk if data else chunk.lstrip(b"\r\n")
        self._buffer = bytes(data[end + len(_BLANK_LINE) :])
        return bytes(data[:end])


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse a header into a dict keyed by lowercase field name, keeping the first value of repeated fields."""
    version, *lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    pairs = (line.partition(":") for line in reversed(lines))
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    if (
        not version.startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise CorruptArchiveError(
            f"{version[:40]!r} starts no WARC record with a length."
        )
    return fields


class _PlainStream:
    def __init__(self, file: BinaryIO, size: int) -> None:
        self._file, self._size = file, size

    def read(self, n_bytes: int) -> bytes:
        return self._file.read(n_bytes)

    def skip(self, n_bytes: int) -> None:
        self._seek(self._file.tell() + n_bytes)

    def _seek(self, position: int) -> None:
        if position > self._size:
            raise CorruptArchiveError("The file ends inside a block.")
        self._file.seek(position)


class _GzipStream(_PlainStream):
    """A stream that lazily decompresses concatenated gzip members."""

    def __init__(self, file: BinaryIO, size: int) -> None:
        super().__init__(file, size)
        self._inflater = None
        self._input = b""
        self._member_end: int | None = None
        self._plain_left = 0

    def read(self, n_bytes: int) -> bytes:
        while self._inflater or self._start_member():
            compressed = self._input or self._file.read(_INPUT_CHUNK_BYTES)
            try:
                decompressed = self._inflater.decompress(compressed, n_bytes)
            except zlib.error as error:
                raise CorruptArchiveError(str(error)) from error
            self._input = self._inflater.unconsumed_tail
            self._plain_left -= len(decompressed)
            if self._inflater.eof:
                self._input, self._inflater = self._inflater.unused_data, None
            elif not decompressed and not compressed:
                raise CorruptArchiveError("The file ends inside a gzip member.")
            if decompressed:
                return decompressed
        return b""

    def skip(self, n_bytes: int) -> None:
        if self._member_end is not None and self._plain_left == n_bytes + len(
            _BLANK_LINE
        ):
            self._seek(self._member_end)
            self._input, self._inflater = b"", None
            return
        while n_bytes:
            if not (chunk := self.read(min(n_bytes, _BLOCK_CHUNK_BYTES))):
                raise CorruptArchiveError("The file ends inside a block.")
            n_bytes -= len(chunk)

    def _start_member(self) -> bool:
        if len(self._input) < _MEMBER_HEADER_BYTES:
            self._input += self._file.read(_INPUT_CHUNK_BYTES)
        header = self._input[:_MEMBER_HEADER_BYTES]
        if not header:
            return False
        self._inflater, self._member_end = zlib.decompressobj(16 + zlib.MAX_WBITS), None
        # Ignore bytes 4 to 9 (timestamp, compression level and OS), which vary between writers.
        if (
            len(header) == _MEMBER_HEADER_BYTES
            and header[:4] == _MEMBER_HEADER_PREFIX[:4]
            and header[10:16] == _MEMBER_HEADER_PREFIX[10:]
        ):
            compressed_size, self._plain_left = _UINT32_PAIR.unpack_from(
                header, len(_MEMBER_HEADER_PREFIX)
            )
            if compressed_size > _MEMBER_HEADER_BYTES:
                self._member_end = (
                    self._file.tell() - len(self._input) + compressed_size
                )
        return True
