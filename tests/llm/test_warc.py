"""Web archives: round trips, and the bytes that other tools will read. All pages are made up for the test."""

import gzip
import hashlib
import zlib

import pytest

from meterlake.llm.warc import (
    deduplicate_archives,
    pages_to_captures,
    read_archives,
    resolve_revisits,
    write_archives,
)
from meterlake.operators.frames import create_arrow_dataframe
from tests.comparison import values
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "page_id long, url string, html string"
JUST_ENOUGH, TOO_SMALL = "é" * 50, "x" * 99
# A payload that looks like the end of one record and the start of the next.
EMBEDDED_WARC_HEADERS = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00" * 4
PAGES = [
    *(
        (page_id, f"http://example.org/{page_id}", JUST_ENOUGH)
        for page_id in (9, 4, 6, None)
    ),
    *((page_id, "http://example.org/small", TOO_SMALL) for page_id in (1, 2)),
    (3, None, None),
    (5, "http://example.org/a b\r\nWARC-Type: resource", ""),
    *[(7, "http://example.org/twice", EMBEDDED_WARC_HEADERS)] * 2,
    (8, "http://example.org/long", "".join(map(str, range(200_000)))),
]


def iter_gzip_members(content):
    while content:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(content)
        assert decompressor.eof
        content = decompressor.unused_data


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("archives") / "out"
    pages_df = with_conflicting_columns(
        create_arrow_dataframe(spark, PAGES, SCHEMA), "payload", "original"
    )
    write_archives(pages_to_captures(pages_df), str(path), archive_bytes=1500)
    return path


def test_payloads_round_trip_after_resolving_revisits(spark, folder):
    records = resolve_revisits(read_archives(spark, str(folder))).collect()
    assert len(records) == len(set(PAGES))
    assert {row.page_id: row.payload for row in records} == {
        page_id: (html or "").encode() for page_id, _, html in PAGES
    }
    assert {
        row.page_id: row.refers_to for row in records if row.record_type == "revisit"
    } == {6: 4, 9: 4, None: 4}
    records_by_page = {row.page_id: row for row in records}
    assert records_by_page[9].refers_to_record == records_by_page[4].record_id
    assert (records_by_page[3].url, records_by_page[5].url) == (
        "about:blank",
        "http://example.org/a%20b%0D%0AWARC-Type:%20resource",
    )


def test_each_record_is_one_gzip_member_with_valid_headers(folder):
    archives = [
        list(iter_gzip_members(path.read_bytes())) for path in folder.glob("*.warc.gz")
    ]
    assert len(archives) > 1 and all(
        b"WARC-Type: warcinfo" in records[0] for records in archives
    )
    records = [record for archive in archives for record in archive]
    assert sum(JUST_ENOUGH.encode() in record for record in records) == 1
    for record in records:
        header, block = record.removesuffix(b"\r\n\r\n").split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, int(fields["Content-Length"])) == ("WARC/1.1", len(block))
        assert (
            fields["WARC-Block-Digest"] == f"sha256:{hashlib.sha256(block).hexdigest()}"
        )
        if fields["WARC-Type"] == "revisit":
            assert fields["WARC-Refers-To-Target-URI"] == "http://example.org/4"


def make_external_warc_record(record_type, day, block, extra_headers=""):
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Date: 2024-01-0{day}T00:00:00Z\r\n{extra_headers}"
    header += (
        f"Content-Type:\r\n application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_external_archives_are_deduplicated_across_files(spark, tmp_path):
    http_headers = b"HTTP/1.0 200 OK\r\n\r\n"
    payload = bytes(range(256))
    source_dir = tmp_path / "in"
    target_dir = str(tmp_path / "out")
    source_dir.mkdir()
    request = make_external_warc_record("request", 1, b"GET /")
    (source_dir / "a.warc").write_bytes(
        request + make_external_warc_record("response", 2, http_headers + payload)
    )
    orphan_revisit = make_external_warc_record(
        "revisit", 3, http_headers, "WARC-Payload-Digest: sha1:ELSEWHERE\r\n"
    )
    (source_dir / "b.warc.gz").write_bytes(
        gzip.compress(
            make_external_warc_record("response", 1, http_headers + payload)
            + orphan_revisit
        )
    )

    deduplicate_archives(spark, str(source_dir), target_dir)
    records_df = resolve_revisits(read_archives(spark, target_dir))
    assert [
        row[1:]
        for row in values(
            records_df, "captured_at", "record_type", "http_headers", "payload"
        )
    ] == [
        ("response", http_headers, payload),
        ("revisit", http_headers, payload),
        ("revisit", http_headers, None),
    ]


def test_truncated_archive_fails_the_job(spark, tmp_path):
    # Deliberately truncate the record.
    (tmp_path / "cut.warc").write_bytes(
        make_external_warc_record("response", 1, b"0123456789")[:-9]
    )
    with pytest.raises(Exception, match="cut.warc has a record that is cut off"):
        read_archives(spark, str(tmp_path)).collect()
