"""Write pages as WARC 1.1 files, with one gzip member per record and large payloads deduplicated.

Each task writes one hidden temporary file and renames it on completion. Retries are idempotent: they
write the same bytes to the same name, so losing an executor neither drops nor duplicates records.
"""

import base64
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    sha1,
    struct,
    zeroifnull,
)

from tillwatch.llm.rows import with_group_aggregates
from tillwatch.llm.warc_reader import resolve_file_system
from tillwatch.operators.joins import Lookup
from tillwatch.scratch import checkpoint
from tillwatch.sources.folders import Location

MIN_REVISIT_BYTES = 1_000

# WARC extension fields that hold the ids from the page table.
PAGE_ID_FIELD = "Page-ID"
ORIGINAL_PAGE_ID_FIELD = "Refers-To-Page-ID"

_PAGE_BATCH_SIZE = 64
_PAGE_KEY = ["digest", "page_id"]


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    compression_level: int = 6,
) -> int:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to a new folder and return the record count.

    The payload is the html in UTF-8. Among pages with identical payloads of at least `min_revisit_bytes`, the one
    with the largest id is a response and the rest are revisit records. Records are dated `captured_at` (default: now).

    Null html becomes an empty payload. A null or empty url is written as about:blank, and whitespace and
    control characters in a url are percent-encoded. Null ids sort lowest, and rows that tie for the
    largest id are all responses. Empty input produces an empty folder. Other columns are ignored.
    """
    folder = Location(pages.sparkSession, path)
    if folder.holds("*"):
        raise FileExistsError(f"{path} is not empty")
    folder.make_folder()
    uri = quote(folder.qualified(), safe=":/@")
    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _PAGE_BATCH_SIZE)
            for batch in batches
            for offset in range(0, len(batch), _PAGE_BATCH_SIZE)
        )
        records = (
            _record(page, date) for chunk in chunks for page in chunk.to_pylist()
        )
        members = (
            zlib.compress(record, compression_level, wbits=31) for record in records
        )
        yield pa.record_batch(
            {
                "records": [
                    _publish(
                        members, uri, f"{TaskContext.get().partitionId():06d}.warc.gz"
                    )
                ]
            }
        )

    sorted_pages = _with_originals(pages, min_revisit_bytes).sortWithinPartitions(
        "page_id", "url", "digest"
    )
    return (
        sorted_pages.mapInArrow(write_partition, "records long")
        .agg(zeroifnull(F.sum("records")))
        .first()[0]
    )


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return pages with `payload`, `digest` and, for revisits, `original`. Only digests are grouped, not payloads."""
    payload = coalesce("html", lit("")).cast("binary")
    df = pages.select(
        "page_id", make_valid_utf8("url").alias("url"), payload.alias("payload")
    )
    df = df.withColumn("digest", sha1("payload"))
    large_pages = checkpoint(
        df.where(octet_length("payload") >= min_bytes).drop("payload")
    )
    aggregates = {"original": F.max(struct("page_id", "url")), "copies": F.count("*")}
    duplicates = with_group_aggregates(
        large_pages, ["digest"], ["page_id"], aggregates, having=col("copies") > 1
    )
    revisits = duplicates.where(
        ~col("page_id").eqNullSafe(col("original.page_id"))
    ).select(*_PAGE_KEY, "original")
    return Lookup(revisits.distinct()).attach_to_few(df, _PAGE_KEY, "left")


def _publish(members: Iterator[bytes], folder_uri: str, filename: str) -> int:
    """Write the members to a file atomically and return their count. No file is created if there are none."""
    if (first := next(members, None)) is None:
        return 0
    filesystem, folder = resolve_file_system(folder_uri)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.pending"
    with filesystem.open_output_stream(temp_path, buffer_size=1024 * 1024) as file:
        for count, member in enumerate(chain([first], members), start=1):
            file.write(member)
    filesystem.move(temp_path, f"{folder}/{filename}")
    return count


def _record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    digest = page["digest"]
    original = page["original"]
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_fields) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            # The profile URI that the WARC standard defines for identical-payload revisits.
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _make_record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _format_target_uri(original),
            "WARC-Refers-To-Date": date,
            ORIGINAL_PAGE_ID_FIELD: original["page_id"],
        }
    return _format_headers("WARC/1.1", fields) + block + b"\r\n\r\n"


def _format_headers(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _make_record_id(page: dict, digest: str, date: str) -> str:
    name = f"{_format_target_uri(page)} {page['page_id']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_target_uri(page: dict) -> str:
    return re.sub(
        r"[\x00-\x20\x7F]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )
