"""Tests for writing, indexing and reading WARC archives, using synthetic pages."""

import base64
import gzip
import hashlib
import shutil
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException, PythonException

from closebook.llm.warc import (
    RecordLocation,
    ReadLimits,
    coalesce_reads,
    index_archives,
    read_index,
    read_pages,
    read_records,
    write_archives,
)
from tests.llm.support import to_multiset, generate_text, table, with_colliding_columns

PAGES_SCHEMA = "page_id long, url string, html string"
ROWS = [
    (5, "http://a.test/5", "<p>same é</p>"),
    (-2, "http://a.test/2", "<p>same é</p>"),
    (9, "http://a.test/ 9\r\nWARC-Type: forged", "<p>same é</p>"),
    (None, "http://a.test/anonymous", "<p>same é</p>"),
    (3, None, None),
    (4, "http://a.test/4", ""),
    (6, "http://a.test/6", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"),
    (7, "http://a.test/7", generate_text(300_000)),
    *[(8, "http://a.test/8", "twice")] * 2,
]


def digest_and_size(html):
    payload = (html or "").encode()
    return base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "a crawl é"
    pages_df = with_colliding_columns(table(spark, ROWS, PAGES_SCHEMA)).coalesce(1)
    write_archives(
        pages_df,
        str(path),
        captured_at=datetime(2026, 1, 2, tzinfo=UTC),
        archive_bytes=1000,
    )
    return path


def test_duplicate_payloads_become_revisits_of_lowest_page_id(spark, folder):
    records_df = read_records(read_index(spark, str(folder)), str(folder))
    original_ids = {5: -2, 9: -2, None: -2, 4: 3}
    assert to_multiset(
        records_df.select(
            "page_id", "record_type", "refers_to", "payload_digest", "payload_bytes"
        )
    ) == to_multiset(
        (
            page_id,
            "revisit" if page_id in original_ids else "response",
            original_ids.get(page_id),
            *digest_and_size(html),
        )
        for page_id, _, html in ROWS
    )


def test_read_pages_returns_full_payloads_including_revisits(spark, folder):
    index_df = read_index(spark, str(folder))
    assert to_multiset(read_pages(index_df, str(folder))) == to_multiset(
        (page_id, url, html or "") for page_id, url, html in ROWS
    )
    assert to_multiset(
        read_pages(index_df.filter("url LIKE '%/5'"), str(folder))
    ) == to_multiset(ROWS[:1])


def test_index_ranges_cover_archives_with_valid_gzip_members(spark, folder):
    entries = read_index(spark, str(folder)).orderBy("offset").collect()
    archives = {
        path.name: path.read_bytes() for path in (folder / "archives").iterdir()
    }
    assert set(archives) == {entry.archive for entry in entries} and len(archives) > 2
    for name, content in archives.items():
        members = [
            content[entry.offset : entry.offset + entry.length]
            for entry in entries
            if entry.archive == name
        ]
        assert b"".join(members) == content
        for record in map(gzip.decompress, members):
            header, _, block = record.partition(b"\r\n\r\n")
            assert (
                header.startswith(b"WARC/1.1\r\n") and header.count(b"\nWARC-Type") == 1
            )
            assert (
                b"WARC-Date: 2026-01-02T00:00:00Z" in header
                and b"Content-Length: %d" % (len(block) - 4) in header
            )


def test_indexes_and_reads_third_party_archives(spark, folder, tmp_path):
    def build_record(record_type, url, block, extra_headers=""):
        header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Target-URI: {url}\r\nContent-Type: application/http\r\n{extra_headers}"
        return gzip.compress(
            f"{header}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()
        )

    shutil.copytree(folder / "archives", tmp_path / "archives")
    (tmp_path / "archives/other crawl.warc.gz").write_bytes(
        build_record("request", "http://b.test/1", "GET /1 HTTP/1.1\r\n\r\n")
        + build_record("response", "http://b.test/1", "HTTP/1.1 200 OK\r\n\r\nbody")
        + build_record(
            "revisit",
            "http://b.test/2",
            "",
            f"WARC-Payload-Digest: sha1:{digest_and_size('body')[0]}\r\n",
        )
    )
    index_df = index_archives(spark, str(tmp_path))
    assert to_multiset(
        index_df.filter("archive LIKE 'part-%'").drop("url")
    ) == to_multiset(read_index(spark, str(folder)).drop("url"))
    pages_df = read_pages(index_df.filter("archive LIKE 'other%'"), str(tmp_path))
    assert to_multiset(pages_df) == to_multiset(
        [(None, "http://b.test/1", "body"), (None, "http://b.test/2", "body")]
    )


def test_coalesces_nearby_reads_within_limits():
    ranges = [(0, 10), (0, 10), (10, 10), (25, 10), (41, 10), (51, 95), (146, 500)]
    locations = [
        RecordLocation("a", offset, length, "", None, None) for offset, length in ranges
    ]
    reads = coalesce_reads(locations, ReadLimits(gap_bytes=5, read_bytes=100))
    assert [[location.offset for location in read] for read in reads] == [
        [0, 0, 10, 25],
        [41],
        [51],
        [146],
    ]


def test_corrupt_record_fails_only_reads_that_select_it(spark, tmp_path):
    pages_df = table(
        spark,
        [(page_id, "http://a.test/", "small") for page_id in range(3)],
        PAGES_SCHEMA,
    ).coalesce(1)
    index_df = write_archives(pages_df, str(tmp_path), min_revisit_bytes=6)
    corrupt_entry = index_df.filter("page_id = 1").first()
    # Simulate corruption by overwriting part of the record.
    with (tmp_path / "archives" / corrupt_entry.archive).open("r+b") as file:
        file.seek(corrupt_entry.offset + 40)
        file.write(b"damage")
    intact_df = read_records(index_df.filter("page_id != 1"), str(tmp_path))
    assert [row.record_type for row in intact_df.collect()] == ["response"] * 2
    with pytest.raises(PythonException, match="Not a whole WARC record"):
        read_records(index_df, str(tmp_path)).collect()


def test_does_not_overwrite_existing_directory(spark, folder):
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(table(spark, ROWS[:1], PAGES_SCHEMA), str(folder))


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        read_records(
            write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path)), str(tmp_path)
        ).collect()
        == []
    )
