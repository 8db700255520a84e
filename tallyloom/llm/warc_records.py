"""Locate and parse WARC records within a byte range of a file."""

import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs

RECORD_END = b"\r\n\r\n"

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_HEADER_LINES = re.compile(
    rb"WARC/1\.\d\r\n(?:[^\r\n:]++:[^\r\n]*+\r\n|[ \t][^\r\n]*+\r\n)*+"
)
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_PEEK_BYTES = 1 << 12
_INFLATE_BYTES = 1 << 14


class Record(NamedTuple):
    """A parsed record: WARC headers, HTTP headers (if any) and payload."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


class ByteRange:
    """A buffered byte range of an archive. Records that extend past the buffer are read from the file."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int):
        self._file = file
        self._start = start
        self._stop = stop
        self._size = file.size()
        self._buffer = file.read_at(min(stop + _PEEK_BYTES, self._size) - start, start)
        self._zipped = self._read(0, len(_GZIP_MAGIC)) == _GZIP_MAGIC

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield ``(offset, successor)`` for each complete candidate record, including any embedded in a payload."""
        for match in re.finditer(
            re.escape(_GZIP_MAGIC if self._zipped else _PLAIN_MAGIC), self._buffer
        ):
            offset = self._start + match.start()
            if offset < self._stop and (
                end := (
                    self._member_end(offset)
                    if self._zipped
                    else self._plain_end(offset)
                )
            ):
                yield offset, end

    def record(self, offset: int, successor: int) -> Record:
        """Parse the record between two verified boundaries. Header names are lower-cased."""
        raw = self._read(offset, successor - offset)
        header_bytes, _, remainder = (
            zlib.decompress(raw, wbits=31) if self._zipped else raw
        ).partition(RECORD_END)
        headers = _fields(header_bytes)
        block = remainder.removesuffix(RECORD_END)
        if int(headers.get("content-length", -1)) != len(block):
            raise ValueError(
                f"The gzip member at byte {offset} does not hold exactly one WARC record."
            )
        if not headers.get("content-type", "").startswith("application/http"):
            return Record(headers, {}, block)
        http_header_bytes, _, payload = block.partition(RECORD_END)
        return Record(headers, _fields(http_header_bytes), payload)

    def _plain_end(self, offset: int, peek_bytes: int = _PEEK_BYTES) -> int | None:
        prefix = self._read(offset, peek_bytes)
        header_match = _HEADER_LINES.match(prefix)
        if not header_match:
            return None
        if prefix.find(b"\n", header_match.end()) < 0 and len(prefix) == peek_bytes:
            return self._plain_end(offset, 4 * peek_bytes)
        length_match = _CONTENT_LENGTH.search(header_match[0])
        if not length_match or not prefix.startswith(b"\r\n", header_match.end()):
            return None
        block_end = offset + header_match.end() + 2 + int(length_match[1])
        return (
            block_end + len(RECORD_END)
            if self._read(block_end, len(RECORD_END)) == RECORD_END
            else None
        )

    def _member_end(self, offset: int) -> int | None:
        decompressor = zlib.decompressobj(wbits=31)
        try:
            while not decompressor.eof and (
                chunk := self._read(offset, _INFLATE_BYTES)
            ):
                decompressor.decompress(chunk)
                offset += len(chunk)
        except zlib.error:
            return None
        return offset - len(decompressor.unused_data) if decompressor.eof else None

    def _read(self, offset: int, length: int) -> bytes:
        buffer_offset = offset - self._start
        length = min(length, self._size - offset)
        if length <= 0:
            return b""
        if buffer_offset >= 0 and buffer_offset + length <= len(self._buffer):
            return self._buffer[buffer_offset : buffer_offset + length]
        return self._file.read_at(length, offset)


@contextmanager
def open_range(address: str, start: int, stop: int) -> Iterator[ByteRange]:
    """Open a byte range of the file at a Hadoop URI (mounted filesystem, HDFS, S3, Google Cloud Storage or Azure)."""
    uri = quote(re.sub(r"^s3[an]:", "s3:", address), safe=":/@")
    filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
    with filesystem.open_input_file(path) as file:
        yield ByteRange(file, start, stop)


def _fields(header_bytes: bytes) -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
