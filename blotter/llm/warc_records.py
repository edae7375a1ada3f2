"""Serialize WARC records and recover valid records from corrupt archives."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_VERSION_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_PATTERN.pattern)
_MAX_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_HEADERS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha224", "sha256", "sha384", "sha512")
# Limits the cost of a false start marker. The first header in a file or gzip member may be longer.
_MAX_HEADER_BYTES = 1 << 20
_STEP_BYTES = 1 << 13
_WINDOW_BYTES = 4 << 20


class WarcRecord(NamedTuple):
    """A validated record and its byte range in the file. Header names are lowercase."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


class CorruptRange(NamedTuple):
    """A byte range with no valid record, and the validation error at its start."""

    start: int
    end: int
    reason: str


# The entries parsed at an offset, and the next offset to read.
_ReadResult = tuple[list[WarcRecord | CorruptRange], int]


class _CorruptRecordError(Exception):
    """Raised when the data at an offset is not a valid record or gzip member."""


def compute_warc_digest(contents: bytes) -> str:
    """Return the SHA-1 digest in the WARC header format `sha1:<hex>`."""
    return f"sha1:{hashlib.sha1(contents).hexdigest()}"


def digest_to_hex(digest_header: str) -> str | None:
    """Convert a hex or Base32 digest header to lowercase hex, or return None if unparseable."""
    algorithm = _parse_digest_algorithm(digest_header)
    value = digest_header.partition(":")[2]
    if not algorithm:
        return None
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size and not value.endswith(
            "="
        ):
            return bytes.fromhex(value).hex()
        return base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex()
    except ValueError:
        return None


def serialize_record(
    headers: Mapping[str, object], block: bytes, compressed: bool = True
) -> bytes:
    """Serialize a record with its length and block digest, by default as its own gzip member."""
    fields = {
        **headers,
        "WARC-Block-Digest": compute_warc_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, _BLANK_LINE])
    if not compressed:
        return record
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def recover_records(
    file: pa.NativeFile, max_record_bytes: int, split: range | None = None
) -> Iterator[WarcRecord | CorruptRange]:
    """Yield the valid records and corrupt ranges of an uncompressed or per-record gzipped archive.

    After a validation failure, the reader scans from the next byte for a gzip header or version
    line that starts a valid member or record. Records and corrupt ranges together cover the file;
    entries inside a gzip member share that member's offsets. A record or member larger than
    `max_record_bytes` is treated as corrupt, since a corrupt length field can hold any value. A
    valid record embedded in a corrupt uncompressed record is indistinguishable from a top-level one.

    If `split` is given, only entries starting in that byte range are yielded, so reading all splits
    is equivalent to reading the whole file. The scan starts one maximum record size early and
    resynchronizes before the split begins, so an archive nested in a payload is not mistaken for
    top-level records.
    """
    window = _BufferedFile(file)
    lookback_bytes = _max_stored_size(max_record_bytes)
    split = range(window.size) if split is None else split
    # A file's first record has a higher header limit, so it may be twice the size of any other.
    scan_start = split.start - lookback_bytes if split.start > 2 * lookback_bytes else 0
    read_entries = partial(_read_member_or_record, max_bytes=max_record_bytes)
    return _recover_range(window, read_entries, split, scan_start)


class _BufferedFile:
    """A random-access file reader with a sliding buffer of a few megabytes."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._start, self._held = file, 0, b""
        self.size = file.size()

    def read(self, start: int, length: int) -> bytes:
        """Read up to `length` bytes at offset `start`."""
        end = min(start + length, self.size)
        if start < end and not self._start <= start < end <= self._start + len(
            self._held
        ):
            read_size = min(max(length, _WINDOW_BYTES), self.size - start)
            self._start, self._held = start, self._file.read_at(read_size, start)
        return self._held[start - self._start : end - self._start]

    def search(self, start: int) -> int:
        """Return the offset of the first gzip or WARC marker from `start`, or the file size."""
        for offset in range(start, self.size, _STEP_BYTES):
            if match := _RECORD_START_PATTERN.search(
                self.read(offset, _STEP_BYTES + _MAX_START_MARKER_BYTES)
            ):
                return offset + match.start()
        return self.size


def _max_stored_size(max_bytes: int) -> int:
    """Return an upper bound on the stored size of a valid member or any record after the first."""
    return max_bytes + 2 * (_MAX_HEADER_BYTES + _STEP_BYTES)


def _recover_range(
    window: _BufferedFile,
    read_entries: Callable[[_BufferedFile, int], _ReadResult],
    split: range,
    position: int = 0,
) -> Iterator[WarcRecord | CorruptRange]:
    """Scan from `position` and yield the entries that start in `split`.

    A corrupt range that starts in the split is reported in full, even if it extends past the end.
    """
    corrupt_range = None
    while position < window.size and (
        position < split.stop or corrupt_range and corrupt_range.start in split
    ):
        try:
            entries, position = read_entries(window, position)
        except _CorruptRecordError as error:
            next_offset = window.search(position + 1)
            corrupt_range = (
                corrupt_range._replace(end=next_offset)
                if corrupt_range
                else CorruptRange(position, next_offset, str(error))
            )
            position = next_offset
            continue
        yield from (
            entry
            for entry in (corrupt_range, *entries)
            if entry and entry.start in split
        )
        corrupt_range = None
    if corrupt_range and corrupt_range.start in split:
        yield corrupt_range


def _read_member_or_record(
    window: _BufferedFile, start: int, max_bytes: int
) -> _ReadResult:
    def read_uncompressed(source: _BufferedFile, offset: int) -> _ReadResult:
        record = _read_record(source, offset, max_bytes)
        return [record], record.end

    if window.read(start, len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        return read_uncompressed(window, start)
    contents, end = _decompress_member(window, start, max_bytes)
    entries = _recover_range(
        _BufferedFile(pa.BufferReader(contents)),
        read_uncompressed,
        range(len(contents)),
    )
    return [entry._replace(start=start, end=end) for entry in entries], end


def _decompress_member(
    window: _BufferedFile, start: int, max_bytes: int
) -> tuple[bytes, int]:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    remaining_bytes = max_bytes + 1
    position = start
    while not decompressor.eof:
        chunk = window.read(position, _STEP_BYTES)
        if not chunk:
            raise _CorruptRecordError("truncated gzip member")
        try:
            parts.append(decompressor.decompress(chunk, remaining_bytes))
        except zlib.error as error:
            raise _CorruptRecordError("corrupt gzip member") from error
        position = position + len(chunk)
        remaining_bytes = remaining_bytes - len(parts[-1])
        if not remaining_bytes or position - start >= _max_stored_size(max_bytes):
            raise _CorruptRecordError("oversized gzip member")
    return b"".join(parts), position - len(decompressor.unused_data)


def _read_record(window: _BufferedFile, start: int, max_bytes: int) -> WarcRecord:
    raw_header = window.read(start, _STEP_BYTES)
    if not _VERSION_PATTERN.match(raw_header):
        raise _CorruptRecordError("no version line")
    if _BLANK_LINE not in raw_header:
        raw_header = window.read(start, _MAX_HEADER_BYTES if start else max_bytes)
    raw_header, terminator, _ = raw_header.partition(_BLANK_LINE)
    if not terminator:
        raise _CorruptRecordError("unterminated header")
    headers = _parse_headers(raw_header)
    if not re.fullmatch(r"[0-9]{1,18}", headers["content-length"]):
        raise _CorruptRecordError("malformed length")
    length = int(headers["content-length"])
    block_start = start + len(raw_header) + len(_BLANK_LINE)
    if length > max_bytes:
        raise _CorruptRecordError("oversized record")
    block = window.read(block_start, length)
    if window.read(block_start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong length")
    if algorithm := _parse_digest_algorithm(headers.get("warc-block-digest", "")):
        if hashlib.new(algorithm, block).hexdigest() != digest_to_hex(
            headers["warc-block-digest"]
        ):
            raise _CorruptRecordError("wrong block digest")
    return WarcRecord(start, block_start + length + len(_BLANK_LINE), headers, block)


def _parse_digest_algorithm(digest_header: str) -> str | None:
    """Return the algorithm named in a digest header, or None if it is unsupported."""
    name = digest_header.partition(":")[0].lower().replace("-", "")
    return name if name in _DIGEST_ALGORITHMS else None


def _parse_headers(raw_header: bytes) -> dict[str, str]:
    headers, name = {}, None
    for line in raw_header.decode(errors="replace").split("\r\n")[1:]:
        if name and line.startswith((" ", "\t")):
            headers[name] += " " + line.strip(" \t")
            continue
        name, colon, value = line.partition(":")
        name = name.lower()
        # A truncated header runs into the next record's header, producing duplicate fields.
        if not colon or name in _REQUIRED_HEADERS and name in headers:
            raise _CorruptRecordError("malformed header")
        headers[name] = value.strip(" \t")
    if not _REQUIRED_HEADERS <= headers.keys():
        raise _CorruptRecordError("incomplete header")
    return headers
