"""Archives are read back as they were written."""

import hashlib
import io
import os

import pytest

from perilscope.llm.web_archives import assemble_captures, page_of, parse_records, read_records, write_archives

#: Made-up pages: payloads that look like record ends or headers, copies, and nulls.
LONG = "<p>" + "é" * 600
PAGES = [(1, "http://a", LONG), (2, "http://b\r\nX: y", LONG), (3, None, LONG), (4, "http://d", "short"), (5, "http://e", "short"),
         (6, "http://f", None), (7, "http://g", ""), (8, "http://h", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 40), (9, "http://i", "\r\n\r\n")]


def test_round_trip(spark, tmp_path):
    rows = [(i, u, p, f"GET {i}", None if i == 4 else f"m: {i}", "x") for i, u, p in PAGES]
    pages = spark.createDataFrame(rows, "page_id long, url string, payload string, request string, metadata string, original string")
    pages = pages.selectExpr("*", "timestamp'2026-01-02 03:04:05' captured_at", "1 id").drop("original")
    folder = os.path.join(tmp_path, "archives")
    write_archives(pages, folder, records_per_file=5)
    got = {page_of_value: r for r in assemble_captures(read_records(spark, folder)).withColumn("page", page_of("id")).collect() for page_of_value in [r.page]}
    assert set(got) == set(range(1, 10))
    for i, url, payload in PAGES:
        r, data = got[i], (payload or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.type, r.refers_to) == (("revisit", "<urn:capture:3:response>") if i in (1, 2) else ("response", None))
        assert r.block == (b"" if i in (1, 2) else data)
        assert r.request.block.decode() == f"GET {i}" and r.metadata.block.decode() == ("" if i == 4 else f"m: {i}")


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, payload string, request string, metadata string, captured_at timestamp")
    write_archives(pages, os.path.join(tmp_path, "none"))
    assert assemble_captures(read_records(spark, os.path.join(tmp_path, "none"))).count() == 0


def test_archive_cut_within_headers():
    with pytest.raises(EOFError):
        list(parse_records(io.BytesIO(b"WARC/1.1\r\nWARC-Type: response\r\n")))
