"""Web archives without repeated payloads, written and read as WARC files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.session import ship_package

CRLF = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URI = "urn:page:"
RECORDS = "page_id long, record_type string, payload_bytes long, payload_digest string, refers_to long"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of the UTF-8 text in base 32, as WARC headers carry it."""
    digits, letters = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    hexadecimal = F.sha1(payload.cast("binary"))
    # 40 bits are ten hexadecimal digits and eight of base 32.
    parts = [F.lpad(F.conv(F.substring(hexadecimal, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), digits, letters)


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Per page and digest, the page that keeps the payload: ``original``.

    Of equal payloads of ``min_bytes`` or more, that is the largest ``page_id``.
    Only ids, digests and sizes are shuffled. The largest id is found before the
    shuffle, and Spark can split the pages that share a very common payload.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    headers = pages.select(
        "page_id", payload_digest(payload).alias("digest"), F.octet_length(payload).alias("size")
    ).distinct()
    originals = headers.where(F.col("size") >= min_bytes).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.max("size").alias("size")
    )
    # Equal digests have equal sizes. With both as keys, rows are dealt anew for the
    # join, and no aggregate keeps Spark from splitting them.
    return headers.join(originals, ["digest", "size"], "left").select("page_id", "digest", F.coalesce("original", "page_id").alias("original"))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> None:
    """Write a WARC record per row of ``pages`` (page_id, url, html) below ``folder``.

    The page that keeps a payload gets a response record, every other page with
    that payload a revisit record, which refers to it and has none. A NULL html
    is an empty payload; line breaks in a url are removed. Pages without an id
    are responses. Files are compressed and hold 10,000 records at most.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), payload_digest(payload).alias("payload_digest"))
    resolved = resolve_revisits(pages, min_bytes).withColumnRenamed("page_id", "page").hint("shuffle_hash")
    joined = rows.join(resolved, rows["page_id"].eqNullSafe(F.col("page")) & (F.col("payload_digest") == F.col("digest")))
    revisit = F.coalesce(F.col("original") != F.col("page_id"), F.lit(False))

    def uri(page_id: Column) -> Column:
        return F.concat(F.lit(f"<{PAGE_URI}"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}{CRLF}"))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    record = F.concat_ws(
        CRLF,
        F.lit("WARC/1.1"),
        F.when(revisit, F.lit("WARC-Type: revisit")).otherwise(F.lit("WARC-Type: response")),
        F.concat(F.lit("WARC-Record-ID: "), uri(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), uri(F.col("original")))),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
        F.lit(""),
        block,
    )
    writer = joined.select(record.alias("value")).write.option("lineSep", CRLF * 2)
    writer.option("compression", "gzip").option("maxRecordsPerFile", 10_000).text(folder)


def parse_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, which may hold any bytes."""
    while line := file.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.lower()] = value.strip()
        yield headers, file.read(int(headers["content-length"]))


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def page(uri: str | None) -> int | None:
        number = (uri or "").strip("<>").removeprefix(PAGE_URI)
        return int(number) if number else None

    for batch in batches:
        for content in batch["content"]:
            rows = []
            for headers, block in parse_records(gzip.GzipFile(fileobj=io.BytesIO(content))):
                payload, kind = block.partition(b"\r\n\r\n")[2], headers["warc-type"]
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                if kind == "revisit":
                    digest = headers["warc-payload-digest"].removeprefix("sha1:")
                rows.append((page(headers["warc-record-id"]), kind, len(payload), digest, page(headers.get("warc-refers-to"))))
            out = pd.DataFrame(rows, columns=["page_id", "record_type", "payload_bytes", "payload_digest", "refers_to"])
            yield out.astype({"page_id": "Int64", "refers_to": "Int64"})


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record below ``folder``, with the size of the full payload.

    Sizes and digests of responses are those of the bytes read. A revisit record
    has no payload, so its size comes from the response that it refers to.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    records = files.mapInPandas(_read, RECORDS)
    responses = records.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("payload_digest").alias("digest"), F.col("payload_bytes").alias("size")
    ).distinct()
    same = records["refers_to"].eqNullSafe(responses["refers_to"]) & (F.col("payload_digest") == F.col("digest"))
    found = records.join(responses, same & (F.col("record_type") == "revisit"), "left")
    return found.select(
        "page_id", F.coalesce("size", "payload_bytes").alias("payload_bytes"), "payload_digest", "record_type", records["refers_to"]
    )
