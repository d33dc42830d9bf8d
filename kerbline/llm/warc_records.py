"""Serialize and parse WARC records (ISO 28500), reading headers eagerly and blocks lazily."""

from __future__ import annotations

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

from kerbline.errors import KerblineError

Record = tuple[dict[str, str], Callable[[], bytes]]

# A gzip header up to the values of its only extra field, "sl" (the member's skip lengths).
_SKIPPABLE_HEADER = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_UINT32_PAIR = struct.Struct("<II")
_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 << 20
_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")


class CorruptArchiveError(KerblineError):
    """Raised when a WARC file is truncated or inconsistent with its headers."""


def encode_record(headers: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize one record. Control characters in header values are percent-encoded.

    A compressed record is a separate gzip member that stores its length, so readers can skip it.
    """
    lines = [f"{name}: {value}" for name, value in headers.items()]
    lines = [
        _CONTROL_CHARACTER.sub(lambda match: quote(match[0]), line) for line in lines
    ]
    header_text = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
    )
    record = header_text.encode() + block + _RECORD_END
    if not compress:
        return record
    deflated = zlib.compress(record, 1)[2:-4]
    length = len(_SKIPPABLE_HEADER) + len(deflated) + 2 * _UINT32_PAIR.size
    skip_lengths, trailer = (
        _UINT32_PAIR.pack(n, len(record)) for n in (length, zlib.crc32(record))
    )
    return _SKIPPABLE_HEADER + skip_lengths + deflated + trailer


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield each record's headers, keyed by lowercase name, and a callable that reads its block.

    The callable is only valid until the iterator advances. Unread blocks are skipped in uncompressed
    files and in gzip members that store their length. Other gzip data must still be decompressed.
    """
    offset = 0
    while True:
        file.seek(offset)
        prefix = file.read(len(_SKIPPABLE_HEADER) + _UINT32_PAIR.size)
        file.seek(offset)
        if (
            prefix[:4] != _SKIPPABLE_HEADER[:4]
            or prefix[10:-8] != _SKIPPABLE_HEADER[10:]
        ):
            break
        member = io.BufferedReader(_GzipMember(file), 512)
        if headers := _read_headers(member):
            yield headers, partial(
                _read_member_block, member, int(headers["content-length"])
            )
        offset += _UINT32_PAIR.unpack(prefix[-8:])[0]
        _skip_to(file, offset)

    stream = (
        gzip.GzipFile(fileobj=file, mode="rb") if prefix[:2] == b"\x1f\x8b" else file
    )
    while headers := _read_headers(stream):
        length = int(headers["content-length"])
        block_end = stream.tell() + length
        yield headers, partial(stream.read, length)
        _skip_to(stream, block_end)


class _GzipMember(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(2_048)
            data = self._inflater.decompress(compressed, len(buffer))
            if not compressed and not data:
                raise CorruptArchiveError("the file ends inside a record")
        buffer[: len(data)] = data
        return len(data)


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Parse the next record's headers, or return None at EOF. Repeated headers are comma-joined."""
    while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"a record starts with {line[:20]!r}")
    headers = {}
    name = None
    remaining_bytes = _MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) not in (b"\r\n", b"\n"):
        if not line.endswith(b"\n"):
            raise CorruptArchiveError("the headers of a record do not end")
        remaining_bytes = remaining_bytes - len(line)
        text = line.strip().decode(errors="replace")
        if name and line[0] in b" \t":
            headers[name] += f" {text}"
        else:
            name, _, value = text.partition(":")
            name, value = name.lower(), value.lstrip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record has no Content-Length")
    return headers


def _read_member_block(member: BinaryIO, length: int) -> bytes:
    """Return the record's block, reading the gzip member to its end to verify the checksum."""
    data = member.read(length) + member.read()
    if data[length:] != _RECORD_END:
        raise CorruptArchiveError("a record is not as long as its Content-Length")
    return data[:length]


def _skip_to(stream: BinaryIO, offset: int) -> None:
    """Seek forward to ``offset``, raising an error if the stream ends before it."""
    if stream.tell() < offset:
        stream.seek(offset - 1)
        if not stream.read(1):
            raise CorruptArchiveError("the file ends inside a record")
