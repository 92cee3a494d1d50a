"""Tests for WARC format compliance, page round trips and index-based range reads."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException, PythonException

from riskloom.llm import queries
from riskloom.llm.warc import RESPONSE, REVISIT, WarcArchive, coalesce_ranges
from tests.llm.support import (
    LONG_TEXT,
    to_row_multiset,
    make_pages_df,
    generate_text,
    read_table_rows,
    write_corpus,
)

# The third page's body mimics a record boundary, and its URL mimics a WARC header.
PAGE_ROWS = [
    (1, "http://a.test/1", "<p>same"),
    (7, "http://a.test/7", "<p>same"),
    (3, "http://a.test/é \r\nWARC-Type: revisit", "é\x00\r\n\r\nWARC/1.1\r\n\r\n"),
    (4, None, None),
    (5, "", ""),
    (None, "http://a.test/none", "<p>same"),
    *[(8, "http://a.test/long", LONG_TEXT)] * 2,
    *((n, f"http://b.test/{n}", generate_text(n)) for n in range(10, 40)),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("warc") / "an archive"


@pytest.fixture(scope="module")
def archive(spark, folder):
    warc_archive = WarcArchive(spark, str(folder))
    captured_at = datetime(2024, 1, 2, tzinfo=UTC)
    warc_archive.write(
        make_pages_df(spark, PAGE_ROWS),
        min_revisit_bytes=1,
        captured_at=captured_at,
        file_bytes=3000,
    )
    return warc_archive


def test_pages_round_trip_and_small_payloads_are_not_deduplicated(archive):
    assert to_row_multiset(archive.read_pages(archive.index())) == to_row_multiset(
        (n, url, html or "") for n, url, html in PAGE_ROWS
    )
    assert to_row_multiset(
        archive.index().filter(f"record_type = '{REVISIT}'").select("page_id")
    ) == {(1,): 1, (None,): 1}
    assert archive.read_pages(archive.index().filter("page_id = 1")).collect() == [
        PAGE_ROWS[0]
    ]


def test_files_can_be_read_sequentially_without_index(archive, folder):
    headers = []
    for path in (folder / "records").iterdir():
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header_block, _, remaining = remaining.partition(b"\r\n\r\n")
            version, *lines = header_block.decode("ascii").split("\r\n")
            headers.append(fields := dict(line.split(": ", 1) for line in lines))
            length = int(fields["Content-Length"])
            assert (version, fields["WARC-Date"]) == (
                "WARC/1.1",
                "2024-01-02T00:00:00Z",
            )
            assert remaining[length : length + 4] == b"\r\n\r\n"
            remaining = remaining[length + 4 :]
    record_types = {fields["WARC-Record-ID"]: fields["WARC-Type"] for fields in headers}
    assert len(headers) - list(record_types.values()).count("warcinfo") == len(
        PAGE_ROWS
    )
    assert [
        record_types[fields["WARC-Refers-To"]]
        for fields in headers
        if fields["WARC-Type"] == REVISIT
    ] == [RESPONSE] * 2
    assert archive.index().select("file").distinct().count() > 3


def test_reads_only_selected_byte_ranges_and_reports_corruption(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    archive.write(make_pages_df(spark, PAGE_ROWS[-9:]).coalesce(1))
    corrupt_entry = archive.index().filter("page_id = 35").first()
    with open(tmp_path / "records" / corrupt_entry.file, "r+b") as file:
        # Deliberately corrupt the middle of the record.
        file.seek(corrupt_entry.offset + corrupt_entry.length // 2)
        file.write(b"damage")
    assert len(archive.read(archive.index().filter("page_id != 35")).collect()) == 8
    with pytest.raises(
        PythonException,
        match=f"byte {corrupt_entry.offset} of {corrupt_entry.file} is damaged",
    ):
        archive.read(archive.index()).collect()


def test_write_fails_if_archive_exists(spark, archive):
    with pytest.raises(AnalysisException, match="already exists"):
        archive.write(make_pages_df(spark, PAGE_ROWS[:1]))


def test_coalesces_nearby_ranges_per_file_up_to_size_limit():
    entries = [
        ("a", 0, 10),
        ("a", 10, 10),
        ("a", 25, 5),
        ("a", 36, 4),
        ("a", 40, 47),
        ("b", 87, 1),
        ("b", 87, 1),
    ]
    range_groups = coalesce_ranges(entries, gap_bytes=5, read_bytes=50)
    assert [[offset for _, offset, _ in group] for group in range_groups] == [
        [0, 10, 25],
        [36],
        [40],
        [87],
        [87],
    ]


def test_round_trip_query_reports_payload_digests_and_revisit_targets(
    spark, small_data, tmp_path, no_broadcasts
):
    rows = [
        (n + 100, *rest)
        for n, *rest in read_table_rows(small_data, "pages", "page_id", "url", "html")
    ] + PAGE_ROWS
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    expected = []
    for page_id, payload in payloads:
        response_id = max(
            other_id
            for other_id, other_payload in payloads
            if other_payload == payload and other_id is not None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_target = (
            (RESPONSE, None) if response_id == page_id else (REVISIT, response_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_target))
    assert to_row_multiset(
        queries.warc_round_trip(spark, write_corpus(spark, tmp_path, pages=rows))
    ) == to_row_multiset(expected)
