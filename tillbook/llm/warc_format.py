"""Encode and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

VERSION = b"WARC/1.1"
BLANK_LINE = b"\r\n\r\n"
# The gzip magic number followed by the deflate compression method byte.
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
CHUNK_BYTES = 16 << 10
MAX_HEADER_BYTES = 1 << 26
COMPRESSION_LEVEL = 4


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, malformed or fails digest verification."""


@dataclass(frozen=True)
class Record:
    """A WARC record whose gzip member starts at ``offset``. Field names are lowercase."""

    offset: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers removed."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


@dataclass(frozen=True)
class CorruptRange:
    """A byte range starting at ``offset`` with no valid record. ``fault`` is its first error."""

    offset: int
    fault: str


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC digest field value."""
    return "sha1:" + base64.b32encode(digest).decode()


def parse_digest(field: str) -> tuple[str, bytes]:
    """Parse a base16 or base32 digest field into its algorithm and digest bytes."""
    label, _, encoded = field.partition(":")
    algorithm = label.lower().replace("-", "")
    encoded = encoded.rstrip("=")
    if len(encoded) == 2 * hashlib.new(algorithm).digest_size:
        return algorithm, bytes.fromhex(encoded)
    return algorithm, base64.b32decode(
        encoded + "=" * (-len(encoded) % 8), casefold=True
    )


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member, adding block digest and length and omitting None fields."""
    block_fields = {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = {**fields, **block_fields}
    lines = [
        f"\r\n{name}: {value}" for name, value in header.items() if value is not None
    ]
    record = b"".join([VERSION, "".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])
    return gzip.compress(record, COMPRESSION_LEVEL, mtime=0)


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Stream and verify an archive's records in order, holding one in memory at a time."""
    for result in salvage_records(file):
        if isinstance(result, CorruptRange):
            raise CorruptArchiveError(f"Record at byte {result.offset}: {result.fault}")
        yield result


def salvage_records(file: BinaryIO) -> Iterator[Record | CorruptRange]:
    """Like ``read_records``, but yield each corrupt range and resume at the next valid record."""
    pending = file.read(CHUNK_BYTES)
    in_corrupt_range = False
    while pending:
        offset = file.tell() - len(pending)
        member = _GzipMemberReader(file, pending)
        try:
            record = Record(offset, *_parse(io.BufferedReader(member)))
            _verify_digests(record)
        except (ValueError, zlib.error) as error:
            if not in_corrupt_range:
                yield CorruptRange(offset, str(error))
            pending, in_corrupt_range = _find_next_gzip_member(file, offset + 1), True
        else:
            yield record
            pending, in_corrupt_range = (
                member.inflater.unused_data or file.read(CHUNK_BYTES),
                False,
            )


def _find_next_gzip_member(file: BinaryIO, offset: int) -> bytes:
    """Scan from ``offset`` and return the next candidate member's leading bytes; empty at EOF."""
    file.seek(offset)
    buffer = b""
    while chunk := file.read(CHUNK_BYTES):
        buffer = buffer[1 - len(GZIP_MAGIC) :] + chunk
        if GZIP_MAGIC in buffer:
            return buffer[buffer.index(GZIP_MAGIC) :]
    return b""


class _GzipMemberReader(io.RawIOBase):
    """A readable stream that lazily decompresses a single gzip member."""

    def __init__(self, file: BinaryIO, pending: bytes):
        self.inflater = zlib.decompressobj(GZIP_WINDOW)
        self._file, self._pending = file, pending

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self.inflater.eof:
            compressed = self._pending or self._file.read(CHUNK_BYTES)
            decompressed = self.inflater.decompress(compressed, len(buffer))
            self._pending = self.inflater.unconsumed_tail
            if decompressed:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not compressed:
                raise ValueError("the archive ends inside it")
        return 0


def _parse(member: BinaryIO) -> tuple[dict[str, str], bytes]:
    if not member.readline(len(VERSION) + 2).startswith(b"WARC/"):
        raise ValueError("it does not begin with a WARC version")
    fields, name = {}, None
    while (
        line := member.readline(MAX_HEADER_BYTES)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if name and line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("it has no Content-Length")
    # Read in chunks so that a bad Content-Length cannot allocate more memory than the member holds.
    block = bytearray()
    length = int(fields["content-length"])
    while chunk := member.read(min(length - len(block), 1 << 20)):
        block += chunk
    if member.read(len(BLANK_LINE) + 1) != BLANK_LINE:
        raise ValueError("it does not end where its Content-Length says")
    return fields, bytes(block)


def _verify_digests(record: Record) -> None:
    content_by_field = {"warc-block-digest": record.block}
    # Skip the payload digest for revisits, since it describes the referenced record's payload.
    if record.fields.get("warc-type") != "revisit":
        content_by_field["warc-payload-digest"] = record.payload
    for name in content_by_field.keys() & record.fields.keys():
        algorithm, digest = parse_digest(record.fields[name])
        if hashlib.new(algorithm, content_by_field[name]).digest() != digest:
            raise ValueError(f"its content does not match its {name}")
