"""Task-local streaming reader and writer for WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from itertools import count
from typing import BinaryIO, NamedTuple

PAYLOAD_DIGEST = "WARC-Payload-Digest"

_RECORD_END = b"\r\n\r\n"
_MAX_HEAD_BYTES = 1 << 20
_GZIP_MEMBER = 16 + zlib.MAX_WBITS


class CorruptArchiveError(ValueError):
    """Raised when the input is not a valid WARC record."""


class Chunk(NamedTuple):
    """A chunk of a record's payload; `n_bytes` and `digest` are cumulative through this chunk."""

    record_no: int
    chunk_no: int
    is_last: bool
    headers: dict[str, str]
    http_head: bytes
    chunk: bytes
    n_bytes: int
    digest: str


def write_record(
    sink: BinaryIO,
    headers: dict[str, str],
    http_head: bytes,
    payload_bytes: int,
    chunks: Iterable[bytes],
    level: int,
) -> None:
    """Write one record as a separate gzip member, so that readers can seek to it."""
    fields = {**headers, "Content-Length": len(http_head) + payload_bytes}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    head = "\r\n".join(line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    compressor = zlib.compressobj(level, wbits=_GZIP_MEMBER)
    n_written = 0
    sink.write(compressor.compress(head.encode() + _RECORD_END + http_head))
    for chunk in chunks:
        sink.write(compressor.compress(chunk))
        n_written += len(chunk)
    if n_written != payload_bytes:
        raise ValueError(
            f"a record's chunks hold {n_written} bytes instead of {payload_bytes}"
        )
    sink.write(compressor.compress(_RECORD_END) + compressor.flush())


def read_records(source: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the payload chunks of every record in an uncompressed stream.

    An empty payload yields one empty chunk. Header names are lowercased. The HTTP start line and
    headers are excluded from the payload.
    """
    for record_no in count():
        if not (head := _read_head(source, _MAX_HEAD_BYTES)):
            return
        headers = _parse_headers(head, record_no)
        n_left = int(headers["content-length"])
        http_head = b""
        if headers.get("content-type", "").lower().startswith("application/http"):
            http_head = _read_head(source, min(n_left, _MAX_HEAD_BYTES))
        n_left = n_left - len(http_head)
        n_bytes = 0
        sha1 = hashlib.sha1()
        for chunk_no in range(max(-(-n_left // chunk_bytes), 1)):
            read_size = min(n_left, chunk_bytes)
            chunk = source.read(read_size)
            n_left = n_left - read_size
            n_bytes = n_bytes + read_size
            if (
                len(chunk) < read_size
                or not n_left
                and source.read(len(_RECORD_END)) != _RECORD_END
            ):
                raise CorruptArchiveError(
                    f"record {record_no} doesn't end where its length says"
                )
            sha1.update(chunk)
            digest = base64.b32encode(sha1.digest()).decode()
            yield Chunk(
                record_no,
                chunk_no,
                not n_left,
                headers,
                http_head,
                chunk,
                n_bytes,
                digest,
            )


def _read_head(source: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, or at most `max_bytes` bytes."""
    head = bytearray()
    while line := source.readline(max_bytes - len(head)):
        head += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(head)


def _parse_headers(head: bytes, record_no: int) -> dict[str, str]:
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    version, *lines = unfolded.rstrip("\r\n").split("\r\n")
    headers: dict[str, str] = {}
    for line in lines:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not (
        version.startswith("WARC/") and headers.get("content-length", "").isdecimal()
    ):
        raise CorruptArchiveError(
            f"record {record_no} has no WARC version or no length"
        )
    return headers
