"""Tests for writing WARC archives and recovering corrupted ones. All pages are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
from itertools import accumulate
from unittest.mock import patch

import duckdb
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.llm import jobs, warc, warc_records
from blotter.llm.corpus import read_table
from blotter.llm.warc_records import (
    CorruptRange,
    WarcRecord,
    recover_records,
    serialize_record,
)
from blotter.statements import build_statement
from tests.builders import frame
from tests.comparing import assert_same_rows, collect_dicts, collect_tuples, values
from tests.llm.texts import generate_prose, add_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2026-01-01",
}
BLOCKS = [generate_prose(seed, words=10 * 5**seed).encode() for seed in range(5)]
# Bytes that overwrite part of a record; None truncates the record instead.
CORRUPTIONS = [None, bytes(400), b"\x1f\x8b\x08WARC/1.1\r\n\r\n" * 30]


def salvage_from_bytes(
    archive: bytes, max_bytes: int = 1 << 20
) -> list[WarcRecord | CorruptRange]:
    return list(recover_records(pa.BufferReader(archive), max_bytes))


def reference_records(pages: pa.Table) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register("pages", pages)
        return connection.sql(build_statement("archived_pages")).fetchall()


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.booleans(), st.integers(0, 4), st.floats(0, 0.99), st.sampled_from(CORRUPTIONS)
)
def test_corruption_is_isolated_to_one_record(
    compressed, corrupt_index, fraction, corruption
):
    parts = [serialize_record(HEADERS, block, compressed) for block in BLOCKS]
    offset = 1 + int(fraction * (len(parts[corrupt_index]) - 2))
    parts[corrupt_index] = parts[corrupt_index][:offset] + (
        corruption + parts[corrupt_index][offset + 400 :] if corruption else b""
    )

    entries = salvage_from_bytes(b"".join(parts))
    bounds = [0, *accumulate(map(len, parts))]
    assert [(entry.start, entry.end) for entry in entries] == list(
        zip(bounds, bounds[1:])
    )
    assert isinstance(entries.pop(corrupt_index), CorruptRange)
    assert [record.block for record in entries] == BLOCKS[:corrupt_index] + BLOCKS[
        corrupt_index + 1 :
    ]


def build_mixed_archive_segments() -> list[bytes]:
    """Build valid records, nested archives, multi-record gzip members and corrupt segments."""
    plain, gzipped = (
        serialize_record(HEADERS, BLOCKS[0], compressed) for compressed in (False, True)
    )
    nested = serialize_record(HEADERS, (plain + gzipped) * 3, compressed=False)
    long_header = serialize_record(
        {**HEADERS, "Note": "n" * 1500}, plain * 7, compressed=False
    )
    valid_segments = [
        plain,
        gzipped,
        nested,
        long_header,
        gzip.compress(nested, 0, mtime=0),
    ]
    corrupt_member = gzip.compress(plain + plain[:-9] + plain, mtime=0)
    return [
        *valid_segments,
        corrupt_member,
        plain[:-9],
        gzipped[:-9],
        nested[:-9],
        b"?" * 7000,
    ]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(build_mixed_archive_segments()), min_size=8, max_size=30),
    st.integers(100, 5000),
)
def test_split_reads_match_full_file_read(segments, split_bytes):
    archive, max_bytes = b"".join(segments), 2200
    splits = (
        range(start, start + split_bytes)
        for start in range(0, len(archive), split_bytes)
    )
    with patch.multiple(warc_records, _MAX_HEADER_BYTES=256, _STEP_BYTES=64):
        entries = [
            entry
            for split in splits
            for entry in recover_records(pa.BufferReader(archive), max_bytes, split)
        ]
        assert entries == salvage_from_bytes(archive, max_bytes)


def test_large_archive_is_split_across_partitions(spark, tmp_path):
    archive_path = tmp_path / "large.warc"
    empty_path = tmp_path / "empty.warc"
    archive_path.write_bytes(b"".join(build_mixed_archive_segments()) * 500)
    empty_path.touch()
    paths_df = frame(
        spark, "path string", [(str(archive_path),), (str(empty_path),), (None,)]
    )
    unsplit_df, split_df = (
        warc.read_archives(paths_df, max_record_bytes=4000, part_bytes=size)
        for size in (1 << 30, 500_000)
    )
    assert_same_rows(split_df, unsplit_df)
    assert split_df.select(F.spark_partition_id()).distinct().count() > 4


def test_finds_record_start_across_buffer_boundaries(monkeypatch):
    monkeypatch.setattr(warc_records, "_STEP_BYTES", 16)
    monkeypatch.setattr(warc_records, "_WINDOW_BYTES", 24)
    for offset in range(1, 50):
        gap, record = salvage_from_bytes(
            b"?" * offset + serialize_record(HEADERS, b"x", compressed=offset % 2 == 0)
        )
        assert (gap, record.block) == (CorruptRange(0, offset, "no version line"), b"x")


def test_recovers_records_in_gzip_member_corrupted_before_compression():
    first, second, third = (
        serialize_record(HEADERS, block, compressed=False) for block in BLOCKS[:3]
    )
    archive = gzip.compress(first + second[:-20] + third)
    record_before, gap, record_after = salvage_from_bytes(archive)
    assert (record_before.block, record_after.block) == (BLOCKS[0], BLOCKS[2])
    assert gap == CorruptRange(0, len(archive), "wrong length")


def test_reports_reason_for_each_validation_failure():
    plain = serialize_record(HEADERS, b"0123456789", compressed=False)
    reasons = {
        plain.replace(b"0123456789", b"0123X56789"): "wrong block digest",
        plain.replace(b"Length: 10", b"Length: 11"): "wrong length",
        plain.replace(b"Length: 10", b"Length: -1"): "malformed length",
        plain.replace(b"Length: 10", b"Length: 99999999999"): "oversized record",
        plain.replace(b"WARC-Date", b"Other"): "incomplete header",
        serialize_record(HEADERS, bytes(2 << 20)): "oversized gzip member",
        gzip.compress(plain)[:-3]: "truncated gzip member",
    }
    for archive, reason in reasons.items():
        assert salvage_from_bytes(archive) == [CorruptRange(0, len(archive), reason)]


def test_reads_records_from_third_party_writers():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    external_record = (
        b"WARC/1.0\r\nwarc-type: metadata\r\nWARC-Record-ID: <urn:y>\r\nWARC-Date: 2026\r\n"
        b"Note: one\r\n two\r\nWARC-Block-Digest: sha1:%s\r\n"
        b"Content-Length:4\r\n\r\nbody\r\n\r\n" % digest
    )
    nested = serialize_record(HEADERS, external_record, compressed=False)
    records = salvage_from_bytes(gzip.compress(external_record * 2) + nested)
    assert [record.block for record in records] == [b"body", b"body", external_record]
    assert records[0].headers["note"] == "one two" and salvage_from_bytes(b"") == []


def test_large_duplicate_payloads_become_revisits_of_last_page(strained, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    long_html = generate_prose(1, words=70_000)
    html_by_id = {
        1: small_html,
        2: small_html,
        3: None,
        4: "",
        -5: long_html,
        None: large_html,
    }
    html_by_id.update(dict.fromkeys(range(6, 60), large_html))
    url = "http://a.example/\r\nX: ü"
    rows = [
        (page_id, None if page_id == 1 else url, html)
        for page_id, html in html_by_id.items()
    ]
    rows += rows[-2:]
    add_conflicting_columns(frame(strained, PAGES_SCHEMA, rows)).write.parquet(
        str(tmp_path / "pages.parquet")
    )

    def expected_record(page_id: int | None, _: str, html: str | None) -> tuple:
        payload = (html or "").encode()
        is_revisit = page_id in range(6, 59)
        type_and_target = ("revisit", 59) if is_revisit else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_target,
            None,
        )

    assert_same_rows(
        jobs.archived_pages(strained, str(tmp_path)),
        [expected_record(*row) for row in rows],
    )
    reference_rows = reference_records(frame(strained, PAGES_SCHEMA, rows).toArrow())
    assert_same_rows(reference_rows, [expected_record(*row) for row in rows])


def test_sample_pages_match_reference_query(spark, medium_data):
    pages = read_table(spark, medium_data, "pages").toArrow()
    assert_same_rows(jobs.archived_pages(spark, medium_data), reference_records(pages))


def test_corrupt_archive_returns_intact_pages_and_gap_row(spark, tmp_path):
    pages_df = frame(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, "http://a.example/", generate_prose(page_id))
            for page_id in range(30)
        ],
    )
    output_dir = str(tmp_path / "web archive")
    files = collect_dicts(
        warc.write_archives(pages_df.coalesce(1), output_dir, archive_bytes=8000)
    )
    corrupt_path = tmp_path / "web archive" / files[0]["file"]
    original_bytes = corrupt_path.read_bytes()
    corrupt_path.write_bytes(original_bytes[:100] + b"damage" + original_bytes[106:])

    rows = collect_dicts(
        warc.read_archives(warc.list_committed_archives(spark, output_dir))
    )
    (gap,) = (row for row in rows if row["record_type"] == warc.GAP)
    assert (
        len(files) > 1
        and gap["path"].endswith(corrupt_path.name)
        and gap["start"] == 0 < gap["end"]
    )
    recovered_pages = {
        row["page_id"]: row["payload"].decode() for row in rows if row is not gap
    }
    assert recovered_pages == {
        page_id: generate_prose(page_id) for page_id in range(1, 30)
    }


def test_reader_tolerates_malformed_payload_digests(spark, tmp_path):
    digests = ["sh\x00a1:00", "sha1:ü", "unknown:00", f"SHA-1:{'AB' * 20}"]
    revisit_headers = (
        {**HEADERS, "WARC-Type": "revisit", "WARC-Payload-Digest": d} for d in digests
    )
    archive_path = tmp_path / "revisits.warc"
    archive_path.write_bytes(
        b"".join(
            serialize_record(headers, b"", compressed=False)
            for headers in revisit_headers
        )
    )
    records_df = warc.read_archives(frame(spark, "path string", [(str(archive_path),)]))
    assert values(records_df, "payload_digest") == [None, None, None, "ab" * 20]


def test_very_long_url_round_trips(spark, tmp_path):
    url = "data:text/html," + "x" * (2 << 20)
    warc.write_archives(
        frame(spark, PAGES_SCHEMA, [(1, url, "a"), (2, url, "b")]), str(tmp_path)
    )
    records_df = warc.read_archives(warc.list_committed_archives(spark, str(tmp_path)))
    assert_same_rows(records_df.select("page_id", "url"), [(1, url), (2, url)])


def test_empty_input_produces_no_archives(spark, tmp_path):
    warc.write_archives(frame(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert (
        collect_tuples(
            warc.read_archives(warc.list_committed_archives(spark, str(tmp_path)))
        )
        == []
    )
