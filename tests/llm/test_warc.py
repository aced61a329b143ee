"""Tests for lossless WARC round trips at any split size. The pages and corrupt records are synthetic."""

import gzip
import random
from datetime import UTC, datetime
from hashlib import sha1

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support.build import make_df
from tests.support.compare import assert_same_rows
from tillwatch.llm import queries, warc_reader
from tillwatch.llm.warc_reader import read_warc
from tillwatch.llm.warc_writer import write_warc

PAGE_SCHEMA = "page_id long, url string, html string"


def member(payload: bytes, level: int = 6, stated_length: int | None = None) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: {stated_length or len(payload)}\r\n\r\n"
    return gzip.compress(header.encode() + payload + b"\r\n\r\n", level)


def read_in_splits(path, split_bytes: int) -> list[tuple]:
    offsets = range(0, path.stat().st_size, split_bytes)
    records = [
        record
        for offset in offsets
        for record in warc_reader._read_range(path.as_uri(), offset, split_bytes)
    ]
    return [
        (record["record_type"], record["length"], record.get("payload"))
        for record in records
    ]


def test_round_trip_preserves_payloads_across_partitions(spark, tmp_path):
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        "\x1f\x8b\x08",
        generate_text(0, 400_000),
        *map(str, range(50)),
    ]
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [
            (page_id, f"http://h/é {page_id}\r\n", html)
            for page_id, html in enumerate(bodies)
        ],
    )
    archive_dir = str(tmp_path / "an archive, 100%")
    assert write_warc(pages_df, archive_dir) == len(bodies)
    records_df = read_warc(spark, archive_dir, split_bytes=100_000)
    assert records_df.rdd.getNumPartitions() > 15
    payloads = [(html or "").encode() for html in bodies]
    expected = [
        (f"http://h/é%20{page_id}%0D%0A", 200, body, sha1(body).hexdigest())
        for page_id, body in enumerate(payloads)
    ]
    assert_same_rows(
        records_df.select("target_uri", "http_status", "payload", "payload_digest"),
        expected,
    )


def test_reads_each_record_once_at_every_split_size(tmp_path):
    payloads = [b"", b"\x1f\x8b\x08" * 5, gzip.compress(b"no record"), b"last"]
    members = [member(payload, level=0) for payload in payloads]
    (path := tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    expected = [
        ("resource", len(gzip_member), payload)
        for gzip_member, payload in zip(members, payloads)
    ]
    assert all(
        read_in_splits(path, split_bytes) == expected
        for split_bytes in range(1, path.stat().st_size + 2)
    )


def test_nested_archive_is_not_parsed_as_records(tmp_path):
    nested_archive = b"".join(
        member(random.Random(seed).randbytes(2000)) for seed in range(100)
    )
    (path := tmp_path / "a.warc.gz").write_bytes(
        member(b"first") + member(nested_archive, level=0) + member(b"last")
    )
    assert [payload for *_, payload in read_in_splits(path, 20_000)] == [
        b"first",
        nested_archive,
        b"last",
    ]


@pytest.mark.parametrize("size", [9_000, 70_001, 10**6])
def test_reports_corrupt_records_and_continues_reading(tmp_path, size):
    valid = [member(random.Random(seed).randbytes(40_000)) for seed in range(2)]
    corrupt = [
        b"junk",
        valid[0][:-6] + b"\0" * 6,
        member(b"too short", stated_length=99),
        valid[0][:500],
    ]
    segments = [corrupt[0], *valid, corrupt[1], *valid, corrupt[2], *valid, corrupt[3]]
    (path := tmp_path / "a.warc.gz").write_bytes(b"".join(segments))
    expected = [
        ("resource" if segment in valid else "damaged", len(segment))
        for segment in segments
    ]
    assert [record[:2] for record in read_in_splits(path, size)] == expected


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_duplicate_payloads_of_at_least_1000_bytes_become_revisits_of_max_id(
    request, tmp_path, session
):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [(page_id, None, large_html) for page_id in (*range(150), 149, None)] + [
        (200, "a", small_html),
        (201, "b", small_html),
    ]
    spark = request.getfixturevalue(session)
    make_df(spark, PAGE_SCHEMA, rows).write.parquet(f"{tmp_path}/pages.parquet")

    def build_expected_row(page_id: int | None, _, html: str) -> tuple:
        type_and_ref = (
            ("revisit", 149)
            if html == large_html and page_id != 149
            else ("response", None)
        )
        return (
            page_id,
            len(html.encode()),
            sha1(html.encode()).hexdigest(),
            *type_and_ref,
        )

    assert_same_rows(
        queries.archived_pages(spark, str(tmp_path)),
        [build_expected_row(*row) for row in rows],
    )


def test_revisit_references_original_and_output_is_deterministic(spark, tmp_path):
    pages_df = make_df(spark, PAGE_SCHEMA, [(1, "a", "x" * 1000), (2, "b", "x" * 1000)])
    captured_at = datetime(2024, 1, 2, tzinfo=UTC)
    for name in ("first", "second"):
        write_warc(pages_df, str(tmp_path / name), captured_at=captured_at)
    first, second = (
        [path.read_bytes() for path in sorted(archive_dir.iterdir())]
        for archive_dir in tmp_path.iterdir()
    )
    assert first == second and gzip.decompress(first[0]).startswith(b"WARC/1.1\r\n")
    response, revisit = (
        read_warc(spark, str(tmp_path / "first")).orderBy("record_type").collect()
    )
    assert (revisit.headers["warc-refers-to"], revisit.payload) == (
        response.headers["warc-record-id"],
        b"",
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path / "first"))
