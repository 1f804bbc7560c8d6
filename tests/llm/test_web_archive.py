"""Archived pages against a plain account of their payloads."""

import hashlib

import pytest

from factorframe.sources.tables import read_table
from llm.web_archive import archived_pages, read_archive, record_bytes, write_archive


def test_report(spark, sf001, odd):
    for folder in (sf001, odd):
        pages = [(i, (h or "").encode()) for i, h in
                 read_table(spark, folder, "pages").select("page_id", "html").collect()]
        first = {}
        for page_id, payload in pages:
            ids = [i for i in (first.get(payload), page_id) if i is not None]
            first[payload] = min(ids) if ids else None
        expected = []
        for page_id, payload in pages:
            revisit = len(payload) >= 100 and page_id != first[payload]
            expected.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(),
                             "revisit" if revisit else "response", first[payload] if revisit else None))
        assert sorted(map(tuple, archived_pages(spark, folder).collect()), key=str) == sorted(expected, key=str)


def test_records_and_copies(spark, scratch):
    big, small = "<p>ä</p>" * 30, "<p>x</p>"
    rows = [(7, "http://a.example/\r\nX: y", big), (3, None, big), (3, None, big), (None, "u", big),
            (5, "u", small), (6, "u", small), (8, "u", None), (9, "u", "")]
    df = spark.createDataFrame([(*r, "extra") for r in rows],
                               "page_id long, url string, html string, digest string")
    write_archive(df, f"{scratch}/archive")
    assert spark.read.parquet(f"{scratch}/archive/payloads").count() == 3
    records = [bytes(r.record) for r in record_bytes(read_archive(spark, f"{scratch}/archive")).collect()]
    assert len(records) == len(rows)
    for record in records:
        header, _, block = record.partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in header.split(b"\r\n")[1:])
        assert int(fields[b"Content-Length"]) == len(block) - 4 and b"X" not in fields
        payload = block.partition(b"\r\n\r\n")[2][:-4]
        if fields[b"WARC-Type"] == b"response":
            assert hashlib.sha256(payload).hexdigest().encode() in fields[b"WARC-Payload-Digest"]
        else:
            assert payload == b"" and fields[b"WARC-Refers-To"] == b"<urn:page:3>"


def test_damage_is_noticed(spark, scratch):
    df = spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string")
    write_archive(df, f"{scratch}/archive")
    (spark.read.parquet(f"{scratch}/archive/payloads").selectExpr("digest", "cast('other' as binary) payload")
     .write.parquet(f"{scratch}/changed/payloads"))
    spark.read.parquet(f"{scratch}/archive/records").write.parquet(f"{scratch}/changed/records")
    with pytest.raises(Exception, match="damaged or missing payload"):
        read_archive(spark, f"{scratch}/changed").collect()


def test_empty_table(spark, scratch):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/archive")
    assert read_archive(spark, f"{scratch}/archive").count() == 0
