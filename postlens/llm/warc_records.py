"""Parsing and serialization of WARC 1.1 records (ISO 28500), uncompressed or in gzip members."""

import io
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

_RECORD_END = b"\r\n\r\n"
_MAX_LINE_BYTES = 2**24
_READ_BYTES = 2**13
_HEADER_BUFFER_BYTES = 2**10

# Header of a gzip member whose only extra field is "sl". The standard suggests that field for the
# compressed and uncompressed lengths, which let a reader skip the member without decompressing it.
_GZIP_MAGIC = b"\x1f\x8b"
_SKIPPABLE_GZIP_HEADER = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"
_UINT32_PAIR = struct.Struct("<II")


class WarcError(ValueError):
    """Raised when a WARC file is malformed."""


class Record:
    """A WARC record with parsed ``headers`` (lowercase names) and a lazily read content block."""

    def __init__(self, stream: BinaryIO, offset: int):
        self.offset = offset
        self.headers = parse_fields(iter(lambda: stream.readline(_MAX_LINE_BYTES), b""))
        if not self.headers.get("content-length", "").isdecimal():
            raise WarcError(f"the record at byte {offset} has no valid Content-Length")
        self.unread = int(self.headers["content-length"])
        self._stream = stream

    def read_block(self) -> bytes:
        """Read the content block. Valid only once, and only before advancing to the next record."""
        block = self._stream.read(self.unread)
        if len(block) < self.unread:
            raise WarcError(f"the record at byte {self.offset} is cut off")
        self.unread = 0
        return block


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable file, skipping any block the caller does not read.

    Skipping is a seek in uncompressed files and in gzip members that declare their length. Other
    members must be decompressed to find their end, but the output is discarded.
    """
    file_size = file.seek(0, io.SEEK_END)
    offset = file.seek(0)

    def seek_checked(position: int) -> None:
        if position > file_size:
            raise WarcError("the last record is cut off")
        file.seek(position)

    while offset < file_size:
        header = file.read(len(_SKIPPABLE_GZIP_HEADER) + _UINT32_PAIR.size)
        file.seek(offset)
        if not header.startswith(_GZIP_MAGIC):
            for record in _iter_records(file, lambda line: file.tell() - len(line)):
                yield record
                seek_checked(file.tell() + record.unread)
            return
        member = io.BufferedReader(_GzipMember(file), _HEADER_BUFFER_BYTES)
        compressed_size = _parse_member_length(header)
        for record in _iter_records(member, lambda _: offset):
            yield record
            if record.unread and compressed_size:
                seek_checked(offset + compressed_size)
                break
            _skip_bytes(member, record.unread)
        offset = file.tell()


def format_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a record with its non-null ``headers``, percent-encoding their control characters."""
    fields = [
        (name, value) for name, value in headers if name.lower() != "content-length"
    ]
    lines = [f"{name}: {value}" for name, value in fields if value is not None]
    escaped = [
        re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", line)
        for line in lines
    ]
    header_text = "\r\n".join(
        ["WARC/1.1", *escaped, f"Content-Length: {len(block)}", "", ""]
    )
    return header_text.encode() + block + _RECORD_END


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a standalone gzip member whose header declares its length."""
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    trailer = _UINT32_PAIR.pack(zlib.crc32(record), len(record))
    member_size = (
        len(_SKIPPABLE_GZIP_HEADER) + _UINT32_PAIR.size + len(compressed) + len(trailer)
    )
    return (
        _SKIPPABLE_GZIP_HEADER
        + _UINT32_PAIR.pack(member_size, len(record))
        + compressed
        + trailer
    )


def parse_fields(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse ``Name: value`` lines up to the first empty line, joining duplicates with commas."""
    fields: dict[str, str] = {}
    name = None
    for raw_line in lines:
        line = raw_line.rstrip(b"\r\n").decode(errors="replace")
        if not line:
            break
        if line[0] in " \t" and name is not None:
            fields[name] += " " + line.strip(" \t")
            continue
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def parse_http(block: bytes) -> tuple[int | None, dict[str, str], bytes]:
    """Parse an HTTP message into its status (None for a request), headers and dechunked body."""
    message = io.BytesIO(block)
    status = re.match(rb"HTTP/\S+ +(\d{3})", message.readline())
    headers = parse_fields(message)
    body = message.read()
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked_body(body)
    return status and int(status[1]), headers, body


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding, or return the body unchanged if it is not validly chunked.

    Some crawlers dechunk the body but keep the Transfer-Encoding header.
    """
    stream, chunks = io.BytesIO(body), []
    while size_match := re.fullmatch(
        rb"([0-9A-Fa-f]{1,15})(;.*)?\s+", stream.readline()
    ):
        if not int(size_match[1], 16):
            return b"".join(chunks)
        chunks.append(stream.read(int(size_match[1], 16)))
        stream.readline()
    return body


def _iter_records(
    stream: BinaryIO, get_offset: Callable[[bytes], int]
) -> Iterator[Record]:
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.startswith(b"WARC/"):
            yield Record(stream, get_offset(line))
        elif line.strip():
            raise WarcError(f"no record starts at byte {get_offset(line)}")


def _parse_member_length(header: bytes) -> int | None:
    """Return the compressed length declared in a gzip member's header, or None.

    Bytes 4 to 9 (modification time, extra flags and OS) can hold any value and are ignored.
    """
    prefix = header[: -_UINT32_PAIR.size]
    lengths = header[-_UINT32_PAIR.size :]
    if (
        prefix[:4] == _SKIPPABLE_GZIP_HEADER[:4]
        and prefix[10:] == _SKIPPABLE_GZIP_HEADER[10:]
    ):
        return _UINT32_PAIR.unpack(lengths)[0]
    return None


def _skip_bytes(stream: BinaryIO, n_bytes: int) -> None:
    while n_bytes:
        if not (bytes_read := len(stream.read(min(n_bytes, 2**20)))):
            raise WarcError("a record is cut off")
        n_bytes -= bytes_read


class _GzipMember(io.RawIOBase):
    """Lazily decompresses one gzip member and, at its end, positions the file at the next one."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(_READ_BYTES)
            data = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not data and not compressed:
                raise WarcError("the last gzip member is cut off")
        buffer[: len(data)] = data
        return len(data)
