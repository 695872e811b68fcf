"""What a task does with the bytes of WARC files, on any storage that PyArrow can reach."""

import gzip
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem

BUFFER_BYTES = 1 << 18
MAX_HEAD_BYTES = 1 << 24
COMPRESSION_LEVEL = 6

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BLANK_LINES = b"\r\n", b"\n"


class CorruptRecordError(ValueError):
    """The stream holds something other than a whole WARC record."""


CORRUPTION_ERRORS = CorruptRecordError, EOFError, gzip.BadGzipFile, zlib.error


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe="/:@"))


@contextmanager
def publishing(uri: str) -> Iterator[BinaryIO]:
    """A stream to a hidden file of this attempt's own, which takes the name ``uri`` once the block has ended well."""
    filesystem, path = _resolve_filesystem(uri)
    hidden = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.partial"
    with filesystem.open_output_stream(
        hidden, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(hidden, path)


def _parse_headers(head: bytes) -> dict[str, str]:
    unfolded = (
        head.decode("utf-8", "replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {
        name.strip().lower(): value.strip() for name, colon, value in fields if colon
    }


def _read_head(stream: BinaryIO) -> bytes:
    """The next record's lines up to and including the blank one; empty at the end of the stream."""
    while (line := stream.readline(MAX_HEAD_BYTES)) in _BLANK_LINES:
        pass
    if line and not line.startswith(b"WARC/"):
        raise CorruptRecordError(f"a record starts with {line[:20]!r}")
    head = bytearray(line)
    while head and line not in _BLANK_LINES:
        if len(head) > MAX_HEAD_BYTES or not (line := stream.readline(MAX_HEAD_BYTES)):
            raise CorruptRecordError("a record's headers do not end")
        head += line
    return bytes(head)


def iter_gzip_members(uri: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Inflate an archive once, whatever its members, and give each record's headers and a gzip member of it."""
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=BUFFER_BYTES
    ) as compressed:
        stream = gzip.GzipFile(fileobj=compressed, mode="rb")
        while head := _read_head(stream):
            headers = _parse_headers(head)
            if not headers.get("content-length", "").isdecimal():
                raise CorruptRecordError("a record has no Content-Length")
            deflater = zlib.compressobj(COMPRESSION_LEVEL, wbits=_GZIP_FORMAT)
            member, remaining = [deflater.compress(head)], int(
                headers["content-length"]
            )
            while remaining:
                if not (block := stream.read(min(remaining, BUFFER_BYTES))):
                    raise CorruptRecordError("the last record is cut off")
                member.append(deflater.compress(block))
                remaining -= len(block)
            yield headers, b"".join(
                [*member, deflater.compress(b"\r\n\r\n"), deflater.flush()]
            )


def _split_head(message: bytes) -> tuple[bytes, bytes]:
    """What comes before and after the first blank line, which may lack its carriage return."""
    head, _, rest = message.partition(b"\r\n\r\n")
    if b"\n\n" in head:
        head, _, rest = message.partition(b"\n\n")
    return head, rest


def split_record(record: bytes) -> tuple[dict[str, str], str | None, bytes]:
    """A record's headers, the head of its HTTP message if it holds one, and its payload."""
    head, rest = _split_head(record)
    headers = _parse_headers(head)
    block = rest[: int(headers["content-length"])]
    if not headers.get("content-type", "").startswith("application/http"):
        return headers, None, block
    http_head, payload = _split_head(block)
    return headers, http_head.decode("latin-1"), payload


class MemberReader:
    """Fetches members by offset. It reads ahead, so that neighbouring records cost one request between them."""

    def __init__(self, folder: str):
        self._folder = folder
        self._archive = None
        self._file = None
        self._start, self._buffer = 0, b""

    def inflate(self, archive: str, offset: int, length: int) -> bytes:
        """The record in the member at ``offset``."""
        if archive != self._archive:
            filesystem, path = _resolve_filesystem(f"{self._folder}/{archive}")
            self._archive, self._file, self._buffer = (
                archive,
                filesystem.open_input_file(path),
                b"",
            )
        if not self._start <= offset <= self._start + len(self._buffer) - length:
            self._start, self._buffer = offset, self._file.read_at(
                max(length, BUFFER_BYTES), offset
            )
        return zlib.decompress(
            self._buffer[offset - self._start : offset - self._start + length],
            _GZIP_FORMAT,
        )
