"""WARC archives of web pages without repeated payloads.

Records with equal payloads are stored once: one response keeps the payload,
the others become revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END_OF_RECORD = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "record_id string, record_type string, refers_to_id string, page_id long, url string, "
    "payload_digest string, payload binary"
)
HEX, RFC_4648 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """Upper-case base32 SHA-1, as WARC headers carry it: 10 hex digits make 8 base32 digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), HEX, RFC_4648)


def deduplicated_records(pages: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """One record per page: ``page_id``, ``url``, ``payload_digest``, ``refers_to``, ``html``.

    Of the pages whose payloads are equal and of at least ``min_payload_bytes``,
    the one with the smallest ``page_id`` (NULL last, then the smallest URL) is
    the response and carries the payload; the others refer to it and carry
    none.  A NULL payload counts as an empty one.

    Only headers are shuffled by digest.  A payload leaves its task once for
    each task that holds it, however many pages repeat it, and the copies of a
    payload are joined as headers, which adaptive execution splits if they are many.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    digested = pages.select("page_id", "url", html.alias("html"), sha1_base32(html.cast("binary")).alias("payload_digest"))
    shared = F.octet_length("html") >= min_payload_bytes
    order = F.struct(
        F.col("page_id").isNull().alias("no_id"), "page_id", F.col("url").isNull().alias("no_url"), "url"
    )
    responses = (
        digested.where(shared).groupBy("payload_digest")
        .agg(F.min(order).alias("first"), F.any_value("html").alias("html"))
    )
    # Equal headers are counted, since one of them may be the response and the others revisits.
    headers = digested.where(shared).groupBy("payload_digest", "page_id", "url").agg(F.count(F.lit(1)).alias("pages"))
    first = responses.select(F.col("payload_digest").alias("digest"), "first")
    is_first = F.col("page_id").eqNullSafe(F.col("first.page_id")) & F.col("url").eqNullSafe(F.col("first.url"))
    revisits = (
        headers.join(first, F.col("payload_digest") == F.col("digest"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("pages"))))
        .where(~is_first | (F.col("copy") > 1))
        .select(
            "page_id", "url", "payload_digest", "copy",
            F.struct(F.col("first.page_id").alias("page_id"), F.col("first.url").alias("url")).alias("refers_to"),
            F.lit(None).cast("string").alias("html"),
        )
    )
    nothing = F.lit(None).cast(revisits.schema["refers_to"].dataType)
    stored = responses.select(
        "first.page_id", "first.url", "payload_digest", F.lit(1).cast("bigint").alias("copy"),
        nothing.alias("refers_to"), "html",
    )
    single = digested.where(~shared).select(
        "page_id", "url", "payload_digest", F.lit(1).cast("bigint").alias("copy"), nothing.alias("refers_to"), "html"
    )
    return stored.unionByName(revisits).unionByName(single)


def _record_id(*parts: Column) -> Column:
    digits = F.md5(F.concat_ws("\n", *[F.coalesce(p.cast("string"), F.lit("-")) for p in parts]))
    cut = [F.substring(digits, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cut), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    """A header line; nothing for NULL.  Line breaks in a value are escaped."""
    escaped = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), escaped, F.lit("\r\n")), F.lit(""))


def write_archives(records: DataFrame, path: str, date: str, records_per_archive: int = 10_000) -> None:
    """Writes ``deduplicated_records`` as gzipped WARC 1.1 files with fresh headers.

    ``date`` is the WARC-Date of all records.  Spark's text writer puts the
    two line breaks that end a record after each row, and works with any
    storage that Spark can write.  An archive is read back by one task, so a
    new one begins after ``records_per_archive`` records.
    """
    is_revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"), F.coalesce("html", F.lit(""))
    )
    block = F.when(is_revisit, F.lit("HTTP/1.1 200 OK\r\n\r\n")).otherwise(http)
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _record_id(F.col("page_id"), F.col("url"), F.col("payload_digest"), F.col("copy"))),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Page-ID", F.col("page_id")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _header("WARC-Profile", F.when(is_revisit, REVISIT_PROFILE)),
        _header("WARC-Refers-To", F.when(is_revisit, _record_id(
            F.col("refers_to.page_id"), F.col("refers_to.url"), F.col("payload_digest"), F.lit(1)
        ))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _header("Content-Length", F.octet_length("block")),
        F.lit("\r\n"),
        F.col("block"),
    )
    (
        records.withColumn("block", block).select(record.alias("value"))
        .write.option("lineSep", END_OF_RECORD).option("maxRecordsPerFile", records_per_archive)
        .text(path, compression="gzip")
    )


def parse_records(archive: BinaryIO) -> Iterator[dict]:
    """The records of one archive in turn, each read by its declared length."""
    while archive.readline():  # the version line
        fields = {}
        while (line := archive.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8").partition(": ")
            fields[name] = value
        block = archive.read(int(fields["Content-Length"]))
        archive.read(len(END_OF_RECORD))
        revisit = fields["WARC-Type"] == "revisit"
        payload = None if revisit else block[block.index(b"\r\n\r\n") + 4 :]
        page_id = fields.get("WARC-Page-ID")
        yield {
            "record_id": fields["WARC-Record-ID"],
            "record_type": fields["WARC-Type"],
            "refers_to_id": fields.get("WARC-Refers-To"),
            "page_id": page_id and int(page_id),
            "url": fields.get("WARC-Target-URI"),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:")
            if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "payload": payload,
        }


def read_archives(spark: SparkSession, path: str, rows_per_batch: int = 500) -> DataFrame:
    """The records of all archives in a folder.  The digest of a response is computed from its payload."""
    schema = pa.schema([
        *[(n, pa.string()) for n in ("record_id", "record_type", "refers_to_id")],
        ("page_id", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string()), ("payload", pa.binary()),
    ])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for row in parse_records(gzip.open(io.BytesIO(content.as_py()))):
                    rows.append(row)
                    if len(rows) == rows_per_batch:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Adds ``refers_to`` (the page of the response) and ``payload_bytes`` to every record.

    Revisit records are joined to the responses by record id, headers only.
    """
    headers = records.select(
        "record_id", "record_type", "refers_to_id", "page_id", "url", "payload_digest",
        F.octet_length("payload").cast("bigint").alias("bytes"),
    )
    originals = headers.where(F.col("record_type") == "response").select(
        F.col("record_id").alias("original_id"), F.col("page_id").alias("refers_to"),
        F.col("payload_digest").alias("original_digest"), F.col("bytes").alias("original_bytes"),
    )
    return headers.join(originals, F.col("refers_to_id") == F.col("original_id"), "left").select(
        "record_id", "record_type", "page_id", "url", "refers_to",
        F.coalesce("bytes", "original_bytes").alias("payload_bytes"),
        F.coalesce("original_digest", "payload_digest").alias("payload_digest"),
    )
