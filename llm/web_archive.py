"""A content-addressed web archive: WARC records whose payloads are stored once.

An archive is a folder of two tables. ``payloads`` has each distinct payload under its
SHA-256 digest; ``records`` has the exact header bytes of every record and the digest of
the payload it stands for. A join puts the original records together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.session import scratch_path
from factorframe.sources.tables import read_table

#: Smaller payloads are cheaper to repeat than to refer to.
LEAST_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _lines(*lines: Column) -> Column:
    """Header lines with line ends and the empty line after them; null lines are left out."""
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))


def _header(name: str, value: Column) -> Column:
    """One header line, on which a value's own line breaks are percent-encoded."""
    text = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(F.lit(f"{name}: "), text)


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive the pages (``page_id``, ``url``, ``html``) under a new folder ``path``.

    Every row gives a record whose payload is the html in UTF-8; null html is empty. Of
    equal payloads of at least LEAST_REVISIT_BYTES, the one with the smallest page_id is a
    ``response`` and the others are ``revisit`` records that refer to it. Rows repeated under
    that smallest id are all responses, and their payload is stored once. Other columns are
    ignored. ``date`` is the capture time that goes into the headers.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload"),
                         F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    firsts = pages.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    pages.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")
    pages = pages.join(firsts, "digest")
    response = F.col("page_id").eqNullSafe(F.col("first_id")) | (F.col("size") < LEAST_REVISIT_BYTES)

    http = _lines(F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"),
                  _header("Content-Length", F.col("size")))
    warc = _lines(
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(response, "response").otherwise("revisit")),
        _header("WARC-Record-ID", F.format_string("<urn:page:%s>", "page_id")),
        F.lit(f"WARC-Date: {date}"), _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(~response, _header("WARC-Refers-To", F.format_string("<urn:page:%s>", "first_id"))),
        F.when(~response, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: application/http;msgtype=response"),
        _header("Content-Length", F.length(http) + F.when(response, F.col("size")).otherwise(0)))
    pages.select("digest", warc.alias("warc_header"), http.alias("http_header")).write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive with their full payloads.

    Columns: ``warc_header`` and ``http_header`` as written, ``payload``, and its
    ``payload_digest`` and ``payload_bytes``, both computed anew from the payload. Fails if a
    payload is missing or isn't what its digest says.
    """
    payloads = spark.read.parquet(f"{path}/payloads").withColumns({
        "payload_digest": F.sha2("payload", 256),
        "payload_bytes": F.octet_length("payload").cast("long")})
    records = spark.read.parquet(f"{path}/records").join(payloads, "digest", "left")
    wrong = F.coalesce(F.col("payload_digest") != F.col("digest"), F.lit(True))
    return records.select(
        "warc_header", "http_header", "payload", "payload_bytes",
        F.when(wrong, F.raise_error(F.concat(F.lit("damaged or missing payload "), "digest")).cast("string"))
        .otherwise(F.col("payload_digest")).alias("payload_digest"))


def record_bytes(records: DataFrame) -> DataFrame:
    """The records of ``read_archive`` as they stand in a WARC file, in a column ``record``.

    A revisit record ends after its HTTP header, since its payload is the other record's.
    """
    own = ~F.col("warc_header").contains("\r\nWARC-Type: revisit\r\n")
    return records.select(F.concat(
        F.encode(F.concat("warc_header", "http_header"), "UTF-8"),
        F.when(own, F.col("payload")).otherwise(F.lit(b"")), F.lit(b"\r\n\r\n")).alias("record"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and report, from the archive, how each payload is held."""
    path = scratch_path(spark, "archive")
    write_archive(read_table(spark, tables_dir, "pages"), path)
    header = lambda pattern: F.regexp_extract("warc_header", rf"\r\n{pattern}\r\n", 1)
    return read_archive(spark, path).select(
        header("WARC-Record-ID: <urn:page:(.*?)>").try_cast("long").alias("page_id"),
        "payload_bytes", "payload_digest",
        header("WARC-Type: (.*?)").alias("record_type"),
        header("WARC-Refers-To: <urn:page:(.*?)>").try_cast("long").alias("refers_to"))
