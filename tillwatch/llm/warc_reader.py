"""A splittable reader for WARC files (ISO 28500) with one gzip member per record, as used by web crawls.

No index is needed. Each task gets a byte range, scans it for the gzip magic bytes, validates a candidate
by decompressing it and parsing its WARC header, and reads the records that start inside its range.

A record may contain a nested archive, whose members look valid if deflate stored them uncompressed.
A stored block holds at most 65,535 bytes, so a candidate is *confirmed* only if consecutive valid
members span more than that, or end exactly at the end of the file.
"""

import base64
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.llm.batches import batch_by_size

SPLIT_BYTES = 32 * 1024 * 1024
DAMAGED = "damaged"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/"
_MAX_STORED_BLOCK = 65_535
_STEP_BYTES = 8 * 1024
_READ_BYTES = 1024 * 1024
_MAX_TASKS = 1_000_000

_RECORD_SCHEMA = """file string, offset long, length long, record_type string, target_uri string,
              headers map<string, string>, http_status int, http_headers map<string, string>,
              payload binary, payload_digest string"""


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the `.warc.gz` files under a folder or glob, one row per record. The rows do not depend on `split_bytes`.

    Columns: the record's `file`, `offset` and compressed `length`; `record_type`, `target_uri` and all WARC
    `headers`; `http_status` and `http_headers` for HTTP records; the raw `payload`; and the declared
    `payload_digest` in hex. Header names are lowercased, and the values of repeated headers are joined with commas.

    Corrupt bytes produce one row of type 'damaged' that extends to the next confirmed record, so the
    lengths for a file sum to its size. Empty folders and empty files produce no rows.
    Each task reads one record at a time through PyArrow, which must support the file system.
    """
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.warc.gz"}
    files = (
        spark.read.format("binaryFile").load(path, **options).where(col("length") > 0)
    )
    starts = sequence(lit(0), col("length") - 1, lit(split_bytes))
    ranges = files.select(
        col("_metadata.file_path").alias("file"), explode(starts).alias("start")
    )
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = (row for batch in batches for row in batch.to_pylist())
        records = (
            record
            for row in splits
            for record in _read_range(row["file"], row["start"], split_bytes)
        )
        for batch in batch_by_size(
            records, lambda record: record["length"] + len(record.get("payload", b""))
        ):
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    num_partitions = min(max(ranges.count(), 1), _MAX_TASKS)
    return ranges.repartition(num_partitions).mapInArrow(read_ranges, schema)


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and path."""
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


class _Member(NamedTuple):
    """A valid record and the end offset of its gzip member."""

    headers: dict[str, str]
    block: bytes
    end: int


class _Archive:
    """A buffered random-access reader for the gzip members of an open WARC file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._buffer = b""
        self._buffer_start = 0
        self.size = file.size()

    def next_confirmed(self, start: int, end: int) -> int | None:
        """Return the first confirmed record offset in [`start`, `end`), or None."""
        for window_start in range(start, end, _STEP_BYTES):
            window = self._read(
                window_start,
                min(_STEP_BYTES, end - window_start) + len(_GZIP_MAGIC) - 1,
            )
            for match in re.finditer(_GZIP_MAGIC, window):
                if self.is_confirmed(window_start + match.start()):
                    return window_start + match.start()
        return None

    def is_confirmed(self, offset: int) -> bool:
        """Check whether `offset` is the start of a top-level record or the end of the file."""
        lookahead_end = min(offset + _MAX_STORED_BLOCK + 1, self.size)
        while offset < lookahead_end:
            if (member := self.member(offset)) is None:
                return False
            offset = member.end
        return True

    def member(self, offset: int) -> _Member | None:
        """Return the record at `offset`, or None if its gzip stream, checksum, header or length is invalid."""
        decompressor = zlib.decompressobj(wbits=31)
        record = bytearray()
        while not decompressor.eof:
            compressed = self._read(offset, _STEP_BYTES)
            offset += len(compressed)
            try:
                record += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not _WARC_MAGIC.startswith(record[: len(_WARC_MAGIC)]):
                return None
        _, headers, body = _parse_message(bytes(record))
        length = headers.get("content-length", "")
        if (
            "warc-type" not in headers
            or not re.fullmatch("[0-9]{1,18}", length)
            or int(length) > len(body)
        ):
            return None
        block = body[: int(length)]
        trailer = body[int(length) :]
        return (
            None
            if trailer.strip(b"\r\n")
            else _Member(headers, block, offset - len(decompressor.unused_data))
        )

    def _read(self, offset: int, length: int) -> bytes:
        if offset < self._buffer_start or min(
            offset + length, self.size
        ) > self._buffer_start + len(self._buffer):
            self._buffer, self._buffer_start = (
                self._file.read_at(_READ_BYTES, offset),
                offset,
            )
        return self._buffer[
            offset - self._buffer_start : offset - self._buffer_start + length
        ]


def _read_range(uri: str, start: int, length: int) -> Iterator[dict]:
    """Yield records from the range's first confirmed offset until the first one past it, where the next task starts."""
    filesystem, path = resolve_file_system(uri)
    with filesystem.open_input_file(path) as file:
        archive = _Archive(file)
        end = min(start + length, archive.size)
        offset = archive.next_confirmed(start, end) if start else 0
        while offset is not None and (offset < end or not archive.is_confirmed(offset)):
            if member := archive.member(offset):
                next_offset, columns = member.end, _columns(member)
            else:
                next_offset = (
                    archive.next_confirmed(offset + 1, archive.size) or archive.size
                )
                columns = {"record_type": DAMAGED}
            yield {
                "file": uri,
                "offset": offset,
                "length": next_offset - offset,
                **columns,
            }
            offset = next_offset


def _columns(member: _Member) -> dict:
    headers = member.headers
    is_http = headers.get("content-type", "").startswith("application/http")
    first_line, http_headers, payload = (
        _parse_message(member.block) if is_http else ("", None, member.block)
    )
    status = re.match(r"HTTP/\S+ +([0-9]{3})", first_line)
    return {
        "record_type": headers["warc-type"],
        "target_uri": headers.get("warc-target-uri"),
        "headers": headers,
        "http_status": int(status[1]) if status else None,
        "http_headers": http_headers,
        "payload": payload,
        "payload_digest": _digest_to_hex(
            headers.get("warc-payload-digest", "").partition(":")[2]
        ),
    }


def _parse_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Parse a WARC record or HTTP message into its first line, header fields and body."""
    head, *body = re.split(rb"\n\r?\n", message, maxsplit=1)
    first_line, *lines = re.sub(
        r"\r?\n[ \t]+", " ", head.decode(errors="replace")
    ).split("\n")
    fields = {}
    for name, colon, value in (line.partition(":") for line in lines):
        name = name.strip().lower()
        value = value.strip(" \t\r")
        if colon:
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return first_line, fields, b"".join(body)


def _digest_to_hex(digest: str) -> str | None:
    """Convert a hex digest or Base32 SHA-1 digest to lowercase hex. Return None for other formats."""
    if re.fullmatch("[A-Z2-7]{32}", digest):
        return base64.b32decode(digest).hex()
    return digest.lower() if re.fullmatch("[0-9A-Fa-f]+", digest) else None
