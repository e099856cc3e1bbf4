"""Stream records to and from a single WARC file (ISO 28500) with bounded memory."""

import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

CHUNK_BYTES = 1 << 20

_MAX_HEADER_BYTES = 1 << 24
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 31
_END_OF_LINE = b"\r\n"


class Chunk(NamedTuple):
    """A payload chunk, with the cumulative size and SHA-1 up to and including it.

    Only a record's last chunk carries the headers and, if the file is corrupt, the ``error``.
    """

    record_no: int
    record_id: str | None
    chunk_no: int
    data: bytes
    bytes_so_far: int
    digest_so_far: str
    is_last: bool
    warc_headers: str | None = None
    http_headers: str | None = None
    error: str | None = None


def format_header_block(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialise a header block and its terminating blank line, omitting fields set to ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return _END_OF_LINE.join(line.encode() for line in [start_line, *lines, "", ""])


def write_record(
    out: BinaryIO,
    fields: Mapping[str, object],
    prefix: bytes,
    payload: memoryview | bytes = b"",
) -> None:
    """Append a record as its own gzip member, with ``prefix`` and ``payload`` as its content."""
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WINDOW)
    header = format_header_block(
        "WARC/1.1", {**fields, "Content-Length": len(prefix) + len(payload)}
    )
    out.write(compressor.compress(header + prefix))
    for start in range(0, len(payload), CHUNK_BYTES):
        out.write(compressor.compress(payload[start : start + CHUNK_BYTES]))
    out.write(compressor.compress(2 * _END_OF_LINE) + compressor.flush())


def read_chunks(source: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Stream chunks from a plain or gzipped file. An empty payload still yields one chunk."""
    stream = io.BufferedReader(source, CHUNK_BYTES)
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    record_no = 0
    while (yield from _read_record(stream, record_no, chunk_bytes)):
        record_no += 1


def _read_record(stream: BinaryIO, record_no: int, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the next record's chunks, and return whether reading should continue."""
    record_id = warc_headers = http_headers = error = None
    digest = hashlib.sha1()
    chunk_no = 0
    size = 0
    data = b""
    try:
        warc_headers = (
            _read_headers(stream, _MAX_HEADER_BYTES).decode(errors="replace").strip()
        )
        if not warc_headers:
            return False
        record_id = _get_header_field(warc_headers, "WARC-Record-ID") or None
        content_length = _get_header_field(warc_headers, "Content-Length")
        if not warc_headers.startswith("WARC/") or not content_length.isdecimal():
            raise ValueError("not a WARC record")
        remaining = int(content_length)
        if (
            _get_header_field(warc_headers, "Content-Type")
            .lower()
            .startswith("application/http")
        ):
            block = _read_headers(stream, min(remaining, _MAX_HEADER_BYTES))
            http_headers, remaining = block.decode("latin-1").strip(), remaining - len(
                block
            )
        while remaining:
            data = stream.read(read_size := min(remaining, chunk_bytes))
            digest.update(data)
            size, remaining = size + len(data), remaining - len(data)
            if len(data) < read_size:
                raise EOFError("the file ends inside a record")
            if remaining:
                yield Chunk(
                    record_no,
                    record_id,
                    chunk_no,
                    data,
                    size,
                    digest.hexdigest(),
                    False,
                )
                chunk_no, data = chunk_no + 1, b""
    except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as exc:
        error = str(exc)
    metadata = warc_headers, http_headers, error
    yield Chunk(
        record_no, record_id, chunk_no, data, size, digest.hexdigest(), True, *metadata
    )
    return error is None


def _read_headers(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read through the first blank line that follows a non-blank one, up to ``max_bytes``."""
    block, has_text = bytearray(), False
    while line := stream.readline(max_bytes - len(block)):
        block += line
        if line.strip(_END_OF_LINE):
            has_text = True
        elif has_text:
            break
    return bytes(block)


def _get_header_field(headers: str, name: str) -> str:
    match = re.search(rf"(?im)^{name}:(?:\r?\n(?=[ \t]))?(.*)", headers)
    return match[1].strip() if match else ""
