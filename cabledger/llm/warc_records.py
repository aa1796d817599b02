"""Serialisation and streaming parsing of WARC records (ISO 28500), and shared-storage file I/O."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as arrow_files

CHUNK_BYTES = 1 << 20
RECORD_END = b"\r\n\r\n"

_LINE_ENDS = (b"\r\n", b"\n")


class CorruptArchiveError(ValueError):
    """Raised when a WARC stream is malformed or truncated."""


class Record(NamedTuple):
    """A WARC record: `fields` by lowercase name, raw header bytes in `head`, and `block` chunks."""

    fields: dict[str, str]
    head: bytes
    block: Iterator[bytes]


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a complete WARC record, omitting fields whose value is None."""
    headers = {**fields, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, RECORD_END])


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Consume each block fully before advancing.

    Record boundaries depend only on Content-Length, so a block may contain arbitrary bytes.
    """
    while first_line := stream.readline(CHUNK_BYTES):
        if first_line in _LINE_ENDS:
            continue
        if not first_line.startswith(b"WARC/"):
            raise CorruptArchiveError("a record does not start with a WARC version")
        header, fields = bytearray(first_line), {}
        while (line := stream.readline(CHUNK_BYTES)) not in _LINE_ENDS:
            if not line or len(header) > CHUNK_BYTES:
                raise CorruptArchiveError("a record's fields do not end")
            header += line
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        length = fields.get("content-length", "")
        if not (length.isascii() and length.isdigit() and len(length) < 19):
            raise CorruptArchiveError("a record does not state its length")
        yield Record(fields, bytes(header + line), _pieces(stream, int(length)))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads on any filesystem that Arrow supports."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to `path` on success, so task retries are safe."""
    filesystem, fs_path = _resolve_filesystem(path)
    temp_path = f"{fs_path.rpartition('/')[0]}/.unfinished-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, None, CHUNK_BYTES) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[arrow_files.FileSystem, str]:
    return arrow_files.FileSystem.from_uri(quote(path, safe="/:@"))


def _pieces(stream: BinaryIO, remaining_bytes: int) -> Iterator[bytes]:
    while remaining_bytes:
        chunk = stream.read(min(remaining_bytes, CHUNK_BYTES))
        if not chunk:
            raise CorruptArchiveError("the stream ends within a record")
        remaining_bytes -= len(chunk)
        yield chunk
