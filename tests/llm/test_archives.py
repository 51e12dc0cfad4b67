"""Tests for lossless WARC round trips and capture assembly across crawler linking conventions."""

import base64
import gzip
import hashlib
import zlib
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit, when

from frostline.llm.captures import assemble_captures
from frostline.llm.page_archives import archive_pages, read_pages
from frostline.llm.warc import read_records
from tests.comparing import collect_sorted_rows

FIXED_TIMESTAMP = datetime(2025, 1, 2, tzinfo=UTC)
# Synthetic pages, including a body that resembles a WARC record and a header-injection URL.
PAGES = [
    (5, "https://example.org/a", "<p>é</p>"),
    (3, "https://example.org/b", "<p>é</p>"),
    (3, "https://example.org/b", "<p>é</p>"),
    (None, "https://example.org/c", "<p>é</p>"),
    (7, None, None),
    (8, "https://example.org/\r\nWARC-Type: warcinfo", ""),
    (9, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0\r\n\r\n"),
    (9, "https://example.org/d", "long " * 3_500_000),
]


def create_pages_df(spark, rows):
    extra_cols = dict.fromkeys(("payload", "seed", "record_id", "content"), lit(None))
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).withColumns(extra_cols)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_type, record_id, *concurrent_ids, block=b"", more=""):
    """Build a synthetic WARC record as a third-party crawler might write it."""
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\n"
    header += f"WARC-Record-ID:\r\n <{record_id}>\r\n" if record_id else ""
    header += "".join(
        f"WARC-Concurrent-To: <{other_id}>\r\n" for other_id in concurrent_ids
    )
    return (
        f"{header}{more}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    archive_dir = str(tmp_path / "archives")
    request = when(col("page_id") == 3, "GET /b HTTP/1.1\r\n\r\n")
    archive_pages(create_pages_df(spark, PAGES), archive_dir, FIXED_TIMESTAMP, request)
    pages = read_pages(spark, archive_dir).collect()
    expected = {(page_id, html or "") for page_id, _, html in PAGES}
    assert Counter((page.page_id, page.html) for page in pages) == Counter(expected)
    for page in pages:
        payload = page.html.encode()
        assert (page.payload_bytes, page.payload_digest) == (
            len(payload),
            digest(payload),
        )
        assert page.refers_to == {5: 3, None: 3, 8: 7}.get(page.page_id)
        assert page.record_type == ("revisit" if page.refers_to else "response")
        assert page.requests == ["GET /b HTTP/1.1"] * (page.page_id == 3)
    assert {"about:blank", "https://example.org/%0D%0AWARC-Type: warcinfo"} < {
        p.url for p in pages
    }


def test_writes_one_gzip_member_per_record_with_correct_digests(spark, tmp_path):
    rows = [
        (n, f"https://example.org/{n}", "ab" if n % 3 else "hot page")
        for n in range(30)
    ]
    archive_pages(
        create_pages_df(spark, rows),
        str(tmp_path / "a"),
        FIXED_TIMESTAMP,
        min_revisit_bytes=3,
    )
    members = []
    for file in (tmp_path / "a").glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert len(members) == 60
    assert all(
        m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members
    )
    assert sum(b"hot page" in member for member in members) == 1
    records_df = read_records(spark, str(tmp_path / "a")).filter(
        "record_type != 'metadata'"
    )
    assert Counter(
        collect_sorted_rows(records_df, "record_type", "stated_digest", "date")
    ) == {
        ("response", f"sha1:{digest(b'ab')}", "2025-01-02T00:00:00Z"): 20,
        ("response", f"sha1:{digest(b'hot page')}", "2025-01-02T00:00:00Z"): 1,
        ("revisit", f"sha1:{digest(b'hot page')}", "2025-01-02T00:00:00Z"): 9,
    }


def test_resolves_links_in_both_directions_via_requests_and_across_files(
    spark, tmp_path
):
    http_header = "Content-Type: application/http\r\n"
    plain_records = [
        record("warcinfo", "info"),
        record(
            "response",
            "a",
            "ask-a",
            "lost",
            block=b"HTTP/1.0 200 OK\n\n\xff\n\n",
            more=http_header,
        ),
        record("request", "ask-b", "b"),
        record("metadata", "about-a", "ask-a", block=b"via: x"),
        record("resource", "alone"),
        record("response", None),
    ]
    gzip_records = [
        record("request", "ask-a", "a"),
        record("revisit", "b"),
        record("request", "stray"),
    ]
    gzip_records += [record("metadata", "both", "a", "b"), *plain_records[1:4]]
    (tmp_path / "one.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    (tmp_path / "empty.warc").touch()
    extra_cols = dict.fromkeys(("requests", "capture", "target"), lit("extra"))
    captures_df = assemble_captures(
        read_records(spark, str(tmp_path)).withColumns(extra_cols)
    )
    id_cols = [
        col(f"{name}.record_id").alias(name) for name in ("requests", "metadata")
    ]
    assert collect_sorted_rows(
        captures_df.select("record_id", "payload", *id_cols, "capture")
    ) == [
        (None, b"", [], [], "extra"),
        ("<a>", b"\xff\n\n", ["<ask-a>"], ["<about-a>", "<both>"], "extra"),
        ("<alone>", b"", [], [], "extra"),
        ("<b>", b"", ["<ask-b>"], ["<both>"], "extra"),
    ]


def test_splits_oversized_capture_and_ignores_shared_dangling_reference(
    spark, tmp_path
):
    records = [record("response", f"page-{n}", "crawl") for n in range(50)]
    records += [record("metadata", f"note-{n}", "page-0", "crawl") for n in range(100)]
    (tmp_path / "hot.warc").write_bytes(b"".join(records))
    rows = assemble_captures(
        read_records(spark, str(tmp_path)), records_per_row=25
    ).collect()
    metadata_by_part = {
        row.part: row.metadata for row in rows if row.record_id == "<page-0>"
    }
    assert sorted(metadata_by_part) == [0, 1, 2, 3] and len(rows) == 49 + 4
    assert (
        len({entry.record_id for part in metadata_by_part.values() for entry in part})
        == 100
    )
    assert sum(len(row.metadata) for row in rows) == 100


def test_corrupt_file_error_includes_filename(spark, tmp_path):
    # Synthetic record truncated in the middle of its content block.
    (tmp_path / "cut.warc").write_bytes(
        record("resource", "a", block=b"0123456789")[:-9]
    )
    with pytest.raises(PythonException, match=r"cut\.warc is damaged"):
        read_records(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_captures(spark, tmp_path):
    archive_pages(create_pages_df(spark, []), str(tmp_path / "a"), FIXED_TIMESTAMP)
    assert read_pages(spark, str(tmp_path / "a")).isEmpty()
