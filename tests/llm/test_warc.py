"""Tests for writing and reading WARC archives. All pages and records are synthetic; some are deliberately corrupt."""

import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PythonException

from tallyloom.llm import warc
from tests.support import assert_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(block, record_type=b"resource"):
    return b"WARC/1.0\r\nWARC-Type: %s\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n" % (
        record_type,
        len(block),
        block,
    )


def payload_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_round_trip_preserves_pages_with_embedded_archives(spark, table, tmp_path):
    embedded_archive = "\r\n\r\n" + record(b"forged", b"response").decode() * 400
    htmls = [
        None,
        "",
        "é\x00\r\n\r\n",
        embedded_archive,
        embedded_archive,
        "WARC/1.1\r\n" * 2000,
        "x" * 60_000,
        "é\x00\r\n\r\n",
    ]
    urls = [
        None,
        "http://a.example/\r\nWARC-Type: x",
        "http://é.example/" + "u" * 9000,
        *["http://b.example/"] * 5,
    ]
    pages = table(
        f"{PAGES_SCHEMA}, payload int",
        [(*row, 0) for row in zip(range(8), urls, htmls, strict=True)][::-1],
    )
    warc.write_pages(pages.repartition(2), str(tmp_path / "the archives"))
    expected = []
    for page_id, (url, html) in enumerate(zip(urls, htmls, strict=True)):
        original_id = [text or "" for text in htmls].index(html or "")
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        payload = (html or "").encode() if original_id == page_id else None
        escaped_url = url and url.replace("\r\n", "%0D%0A").replace(" ", "%20")
        expected.append(
            (
                page_id,
                escaped_url,
                *type_and_ref,
                *payload_length_and_digest(html),
                payload,
            )
        )
    assert_rows(
        warc.read_pages(spark, str(tmp_path / "the archives"), range_bytes=9000),
        expected,
    )


def test_handles_small_payloads_null_ids_and_duplicate_rows(spark, table, tmp_path):
    page_rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (None, "u", "abc"),
        (4, "u", "abc"),
        (4, "u", "abc"),
    ]
    warc.write_pages(
        table(PAGES_SCHEMA, page_rows), str(tmp_path / "out"), min_revisit_bytes=3
    )
    actual = warc.read_pages(spark, str(tmp_path / "out")).select(
        "page_id", "record_type", "refers_to"
    )
    assert_rows(
        actual,
        [
            (None, "revisit", 4),
            *((page_id, "response", None) for page_id in (1, 2, 4, 4)),
        ],
    )


def test_detects_record_boundaries_in_external_plain_and_gzip_files(spark, tmp_path):
    embedded_record = record(b"forged")
    blocks = [
        b"\xff\xfe" * 90,
        gzip.compress(embedded_record) * 5,
        b"",
        embedded_record[:-4],
        embedded_record * 5,
    ]
    expected = []
    for name, encode in {
        "a.warc": bytes,
        "b.warc.gz": lambda raw: gzip.compress(raw, compresslevel=0),
    }.items():
        members = [encode(record(block)) for block in blocks]
        (tmp_path / name).write_bytes(b"".join(members))
        expected += [
            (name, sum(map(len, members[:index])), block)
            for index, block in enumerate(blocks)
        ]
    actual = warc.read_records(spark, str(tmp_path), range_bytes=128)
    assert_rows(
        actual.selectExpr("substring_index(file, '/', -1)", "offset", "payload"),
        expected,
    )


def test_truncated_file_error_includes_filename_and_offset(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(record(b"whole") + record(b"cut short")[:-7])
    with pytest.raises(
        PythonException,
        match=f"cut.warc has no whole WARC record at byte {len(record(b'whole'))}",
    ):
        warc.read_records(spark, str(tmp_path)).collect()


def test_empty_input_round_trip_returns_no_pages(spark, table, tmp_path):
    warc.write_pages(table(PAGES_SCHEMA, []), str(tmp_path / "out"))
    assert warc.read_pages(spark, str(tmp_path / "out")).isEmpty()
