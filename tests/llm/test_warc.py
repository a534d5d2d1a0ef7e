"""Tests for reading and writing WARC archives. All pages and archive corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import random

from factweave.llm.warc import (
    list_archives,
    read_archives,
    summarize_captures,
    write_archives,
)
from factweave.llm.warc_format import encode_record, read_records, format_sha256_digest
from tests.llm.corpora import random_prose, with_clashing_columns
from tests.support.compare import assert_same_rows, collect_rows


def make_pages_df(spark, rows):
    schema = "page_id bigint, url string, html string"
    return with_clashing_columns(spark.createDataFrame(rows, schema))


def test_round_trip_preserves_and_deduplicates_payloads(large_scale_spark, tmp_path):
    spark = large_scale_spark
    archive_dir = f"{tmp_path}/odd %20 name"
    duplicate_html = "é" * 50
    captures = [
        (5, duplicate_html, 3),
        (3, duplicate_html, None),
        (3, duplicate_html, None),
        (None, duplicate_html, 3),
        (6, "x" * 99, None),
        (7, "x" * 99, None),
        (8, None, None),
        (9, "", None),
        (None, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00", None),
        (2**62, random_prose(1, 200_000), None),
    ]
    urls = [None, "http://example.com/a b\r\nWARC-Type: evil"] * 5
    rows = [
        (page_id, url, html)
        for (page_id, html, _), url in zip(captures, urls, strict=True)
    ]
    files_df = write_archives(make_pages_df(spark, rows), archive_dir)

    def build_expected_row(page_id, html, original_id):
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            original_id,
            None,
        )

    assert_same_rows(
        collect_rows(summarize_captures(read_archives(files_df))),
        [build_expected_row(*capture) for capture in captures],
    )
    expected_payloads = [
        (page_id, None if original_id else html or "")
        for page_id, html, original_id in captures
    ]
    for with_content in (False, True):
        records_df = read_archives(list_archives(spark, archive_dir, with_content))
        assert_same_rows(
            collect_rows(records_df.selectExpr("page_id", "string(payload)")),
            expected_payloads,
        )


def test_empty_input_returns_no_records(spark, tmp_path):
    files_df = write_archives(make_pages_df(spark, []), str(tmp_path))
    assert summarize_captures(read_archives(files_df)).collect() == []


def test_reports_corrupt_records_and_continues_reading():
    block = random.Random(0).randbytes(100_000)
    valid_member = encode_record({"WARC-Type": "resource"}, block, 1)
    content = gzip.decompress(valid_member)
    wrong_digest = format_sha256_digest(b"a")
    members = [
        (valid_member, None),
        (valid_member[:50] + bytes(20) + valid_member[70:], "broken gzip member"),
        (
            gzip.compress(content.replace(b": 100000", b": 99999")),
            "wrong content length",
        ),
        (gzip.compress(content.replace(block, block[::-1])), "wrong block digest"),
        (
            encode_record({"WARC-Payload-Digest": wrong_digest}, b"b", 1),
            "wrong payload digest",
        ),
        (gzip.compress(b"plain text"), "not a WARC record"),
        (encode_record({}, bytes(300_000), 1), "record too large"),
        (valid_member, None),
        (valid_member[:-9], "broken gzip member"),
    ]
    records = list(
        read_records(io.BytesIO(b"".join(data for data, _ in members)), 200_000)
    )
    expected = [(len(data), error) for data, error in members]
    assert [(record.length, record.error) for record in records] == expected
    assert records[-2].payload == block


def test_verifies_base32_digests():
    digest = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    headers = {
        "Content-Type": "application/http",
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    member = encode_record(headers, b"HTTP/1.1 200 OK\r\n\r\nbody", 1)
    (record,) = read_records(io.BytesIO(member), 1000)
    assert (record.error, record.payload) == (None, b"body")
