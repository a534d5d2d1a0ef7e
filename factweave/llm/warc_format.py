"""Encode and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 32 << 10
_DIGESTS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """A parsed WARC record. ``offset`` and ``length`` locate its gzip member in the file."""

    offset: int
    length: int
    error: str | None = None
    headers: dict[str, str] | None = None
    payload: bytes | None = None


def format_sha256_digest(data: bytes) -> str:
    """Return the SHA-256 digest of ``data`` in WARC header format."""
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as a single gzip member.

    Adds the block's length and digest to the headers, and omits headers whose value is None.
    """
    fields = {
        **headers,
        "WARC-Block-Digest": format_sha256_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    record = b"".join((b"WARC/1.1", lines.encode(), _BLANK_LINE, block, _BLANK_LINE))
    return zlib.compress(record, level, _GZIP)


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Yield a file's records in order, holding only one in memory at a time.

    Corrupt data yields a record with ``error`` set, and reading resumes at the next gzip member.
    """
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        try:
            content, buffer = _inflate_member(stream, buffer, max_record_bytes)
            fields = ("record too large",) if content is None else _parse(content)
        except (zlib.error, EOFError):
            buffer, fields = _seek_member(stream, offset + 1), ("broken gzip member",)
        end = stream.tell() - len(buffer)
        yield Record(offset, end - offset, *fields)
        offset = end


def _inflate_member(
    stream: BinaryIO, buffer: bytes, max_bytes: int
) -> tuple[bytes | None, bytes]:
    """Decompress the gzip member whose first bytes are in ``buffer``.

    Returns its content (None if it exceeds ``max_bytes``) and any bytes read past its end.
    """
    decompressor = zlib.decompressobj(_GZIP)
    chunks = []
    size = 0
    while not decompressor.eof:
        if not (compressed := buffer or stream.read(_READ_BYTES)):
            raise EOFError
        chunk = decompressor.decompress(compressed)
        buffer = b""
        size += len(chunk)
        if size <= max_bytes:
            chunks.append(chunk)
    return b"".join(chunks) if size <= max_bytes else None, decompressor.unused_data


def _seek_member(stream: BinaryIO, offset: int) -> bytes:
    """Scan from ``offset`` for the next gzip magic number.

    Returns the buffered bytes starting at the match, or empty bytes if there is none.
    """
    stream.seek(offset)
    buffer = b""
    while chunk := stream.read(_READ_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        if (start := buffer.find(_GZIP_MAGIC)) >= 0:
            return buffer[start:]
    return b""


def _parse(content: bytes) -> tuple[str | None, dict[str, str] | None, bytes | None]:
    """Parse a decompressed member into ``(error, headers, payload)``, lowercasing header names."""
    if not content.startswith(b"WARC/"):
        return "not a WARC record", None, None
    head, _, rest = content.partition(_BLANK_LINE)
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    headers = {name.lower(): value.strip() for name, _, value in fields}

    length_str = headers.get("content-length", "")
    if not (
        length_str.isdecimal()
        and len(length_str) < 20
        and rest[int(length_str) :] == _BLANK_LINE
    ):
        return "wrong content length", headers, None
    block = rest[: int(length_str)]
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if not _digest_matches(headers.get("warc-block-digest"), block):
        return "wrong block digest", headers, payload
    # Skip payload validation for revisits: their digest describes another record's payload.
    if headers.get("warc-type") == "revisit":
        return None, headers, None
    if not _digest_matches(headers.get("warc-payload-digest"), payload):
        return "wrong payload digest", headers, payload
    return None, headers, payload


def _digest_matches(expected: str | None, data: bytes) -> bool:
    """Check ``data`` against a hex or Base32 digest. Digests are optional, so None passes."""
    if expected is None:
        return True
    algorithm, _, value = expected.lower().replace("sha-", "sha").partition(":")
    if algorithm not in _DIGESTS:
        return False
    digest = hashlib.new(algorithm, data).digest()
    if value == digest.hex():
        return True
    return value.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")
