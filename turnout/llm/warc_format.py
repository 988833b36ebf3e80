"""Streaming reader and writer for WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

VERSION = "WARC/1.1"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"

COMPRESSION_LEVEL = 1
MAX_HEAD_BYTES = 16 << 20

_END_OF_RECORD = b"\r\n\r\n"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS


class CorruptArchive(ValueError):
    """Raised when an archive is truncated, is not a WARC file, or fails digest verification."""


def head(first_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header block, omitting headers whose value is None."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join([*lines, "", ""]).encode()


def encode_base32(digest: bytes) -> str:
    """Encode a digest as base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


def write_record(
    stream: BinaryIO,
    headers: Mapping[str, object],
    n_bytes: int,
    chunks: Iterable[bytes],
) -> None:
    """Append a record, streaming its content block of ``n_bytes`` from ``chunks``."""
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=_GZIP_WINDOW)
    stream.write(
        compressor.compress(head(VERSION, {**headers, "Content-Length": n_bytes}))
    )
    for chunk in chunks:
        stream.write(compressor.compress(chunk))
    stream.write(compressor.compress(_END_OF_RECORD) + compressor.flush())


def read_records(
    stream: BinaryIO, chunk_bytes: int
) -> Iterator[tuple[dict[str, str], int, Iterator[bytes]]]:
    """Yield each record's headers (keyed by lowercase name), payload size and payload chunks.

    The payload is the content block without any HTTP headers. It always has at least one chunk, and
    the chunk iterator is only valid until the next record is requested.
    """
    while first_line := stream.readline(MAX_HEAD_BYTES):
        if not first_line.startswith(b"WARC/"):
            raise CorruptArchive(f"Expected a record, but found {first_line[:40]!r}.")
        headers, _ = _read_fields(stream, MAX_HEAD_BYTES)
        if not headers.get("content-length", "").isdecimal():
            raise CorruptArchive("A record has no valid Content-Length.")
        n_bytes = int(headers["content-length"])
        if headers.get("content-type", "").lower().startswith("application/http"):
            n_bytes -= _read_fields(stream, min(n_bytes, MAX_HEAD_BYTES))[1]
        chunks = _read_chunks(stream, n_bytes, chunk_bytes)
        yield headers, n_bytes, chunks
        for _ in chunks:
            pass
        if stream.read(len(_END_OF_RECORD)) != _END_OF_RECORD:
            raise CorruptArchive("A record does not end where its Content-Length says.")


def _read_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse headers up to the next blank line and return them with the number of bytes read."""
    headers, name, n_read = {}, "", 0
    while line := stream.readline(max_bytes - n_read):
        n_read += len(line)
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            break
        if name and text[0] in " \t":
            headers[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            headers[name] = value.strip()
    return headers, n_read


def _read_chunks(stream: BinaryIO, n_bytes: int, chunk_bytes: int) -> Iterator[bytes]:
    for start in range(0, max(n_bytes, 1), chunk_bytes):
        expected_bytes = min(chunk_bytes, n_bytes - start)
        if len(chunk := stream.read(expected_bytes)) < expected_bytes:
            raise CorruptArchive("The archive breaks off inside a record.")
        yield chunk
