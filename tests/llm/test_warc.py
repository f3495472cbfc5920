"""Web archives: exact round trips, filters in the source, and foreign files."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo, GreaterThan, In

from footfold.llm import warc

# Made-up pages: copies, an empty and a null payload, one that looks like a record, letters beyond ASCII, a repeated row.
PAGES = [
    (5, "http://a.example/?q=1", "<p>one</p>"),
    (3, "http://b.example/\r\nWARC-Type: fake", "<p>one</p>"),
    (9, None, "<p>one</p>"),
    (1, "http://c.example/", None),
    (2, "http://c.example/", ""),
    (4, "ü", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"),
    (6, "x", "ünï\n" * 30_000),
    (7, "x", "twice"),
    (7, "x", "twice"),
    (None, "x", "no id"),
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, _key string").repartition(3)


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize("min_bytes,compression", [(0, "none"), (1, "gzip")])
def test_pages_return_from_their_archives(spark, pages, tmp_path, min_bytes, compression):
    path = str(tmp_path / "archive")
    warc.write_archives(pages, path, compression, min_bytes=min_bytes)
    found = warc.read_archives(spark, path).withColumn("key", warc.key_of(F.col("record_id"))).withColumn("of", warc.key_of(F.col("refers_to"))).collect()
    got = sorted((r["key"] or "", r["record_type"], r["of"], r["payload_bytes"], r["payload_digest"], r["payload"]) for r in found)
    first = {5: 3, 9: 3} | ({2: 1} if min_bytes == 0 else {})
    want = []
    for key, _, html in PAGES:
        body, of = (html or "").encode(), first.get(key)
        row = ("revisit", str(of)) if of else ("response", None)
        want.append((str(key or ""), *row, len(body), "sha1:" + digest(html), None if of else body))
    assert got == sorted(want)
    assert {r["target_uri"] for r in found if r["key"] == "3"} == {"http://b.example/%0D%0AWARC-Type: fake"}


def test_wanted_records_are_picked_by_the_source(spark, pages, tmp_path):
    path = str(tmp_path / "archive")
    warc.write_archives(pages, path)
    revisits = warc.read_archives(spark, path, payload=False).where("record_type = 'revisit' and target_uri is not null and payload_bytes > 1")
    assert [warc_row["record_id"] for warc_row in revisits.collect()] == ["<urn:record:5>"]

    reader = warc.ArchiveReader(path, True, 1)
    left = [GreaterThan(("payload_bytes",), 1)]
    assert list(reader.pushFilters([EqualTo(("record_type",), "response"), In(("target_uri",), ("x", None)), *left])) == left
    files = reader.partitions()
    assert all(len(part.paths) == 1 for part in files)
    assert sum(batch.num_rows for part in files for batch in reader.read(part)) == 4


def test_archives_of_other_writers(spark, tmp_path):
    # Made-up file as crawlers write them: one gzip member a record, folded headers, a record that is no web page.
    info = b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Type: application/warc-fields\r\nContent-Length: 9\r\n\r\nsoftware:\r\n\r\n"
    http = b"HTTP/1.1 200 OK\r\nX: a\r\n  b\r\n\r\nbody"
    page = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a.example/\r\n and-more\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: %d\r\n\r\n" % len(http)
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(info) + gzip.compress(page + http + b"\r\n\r\n"))
    found = warc.read_archives(spark, f"file://{tmp_path}").orderBy("record_type").collect()
    assert [(r["record_type"], r["payload_bytes"], bytes(r["payload"])) for r in found] == [("response", 4, b"body"), ("warcinfo", 9, b"software:")]
    (tmp_path / "a.warc.gz").write_bytes(b"not an archive")
    with pytest.raises(Exception, match="a record should start at byte 0"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_no_pages_give_an_empty_archive(spark, pages, tmp_path):
    path = str(tmp_path / "archive")
    warc.write_archives(pages.limit(0), path)
    assert warc.read_archives(spark, path).count() == 0
