"""Write page captures as WARC archives and read them back as one nested row per capture.

A capture is a transaction of three records: the response, and the request and metadata that name
it as concurrent.  A payload that another capture also has is stored once, others revisit it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
#: Two line ends close a record; Spark's text writer puts them after every row.
RECORD_END = END * 2


def record(kind: str, record_id: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """A record's text without its end; headers whose value is null are left out."""
    lines = [F.lit(f"WARC/1.1{END}WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), record_id)]
    lines += [F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " ")) for name, value in headers]
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(F.concat_ws(END, *lines), F.lit(RECORD_END), block)


def record_id(page: Column, kind: str) -> Column:
    return F.concat(F.lit("<urn:capture:"), page.cast("string"), F.lit(f":{kind}>"))


def write_archives(captures: DataFrame, folder: str, shortest: int = 1000, records_per_file: int = 15_000) -> None:
    """Write ``captures`` (page_id, url, payload, request, metadata, captured_at) as gzipped archives.

    Of captures with equal payloads of at least ``shortest`` bytes, the one with the largest page_id
    is stored, the others become revisits that refer to it.  Null texts are empty.  Other columns are
    ignored.  ``folder`` must be new.
    """
    text = F.coalesce("payload", F.lit(""))
    facts = captures.select("page_id", F.sha1(F.encode(text, "UTF-8")).alias("digest"), F.octet_length(text).alias("bytes"))
    long = facts.where(F.col("bytes") >= shortest)
    kept = long.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    repeats = long.join(kept, "digest").where("page_id != original").select("page_id", "original").distinct()
    rows = captures.join(repeats, "page_id", "left").withColumn("payload", text)
    digest = F.concat(F.lit("sha1:"), F.sha1(F.encode("payload", "UTF-8")))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(RECORD_END))
    page, own = F.col("page_id"), record_id(F.col("page_id"), "response")
    shared = [("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")), ("WARC-Target-URI", F.col("url"))]
    response = record("response", own, [*shared, ("WARC-Payload-Digest", digest), ("Content-Type", F.lit("application/http;msgtype=response"))],
                      F.concat(http, "payload"))
    revisit = record("revisit", own, [*shared, ("WARC-Payload-Digest", digest), ("WARC-Refers-To", record_id(F.col("original"), "response")),
                                      ("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                                      ("Content-Type", F.lit("application/http;msgtype=response"))], http)
    others = [record(kind, record_id(page, kind), [*shared, ("WARC-Concurrent-To", own), ("Content-Type", F.lit(content))],
                     F.coalesce(kind, F.lit(""))) for kind, content in (("request", "application/http;msgtype=request"), ("metadata", "application/warc-fields"))]
    records = F.explode(F.array(F.when(F.col("original").isNull(), response).otherwise(revisit), *others))
    (rows.select(records.alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(folder))


def parse_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record; its length says where a block ends."""
    while archive.readline():
        headers = {}
        while (line := archive.readline()) != END.encode():
            if not line:
                raise EOFError("an archive ends within a record")
            name, _, value = line.decode().rstrip(END).partition(": ")
            headers[name.lower()] = value
        yield headers, archive.read(int(headers["content-length"]))
        archive.read(len(RECORD_END))


RECORD_SCHEMA = ("type string, id string, concurrent_to string, refers_to string, url string, date string, "
                 "payload_bytes long, payload_digest string, block binary")
RECORD_COLUMNS = pa.schema([(c, pa.string()) for c in ("type", "id", "concurrent_to", "refers_to", "url", "date")]
                           + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("block", pa.binary())])


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, which are unpacked record by record.

    ``block`` is the payload for responses and the whole block for others.  ``payload_digest`` is that
    of the payload read, or the one a revisit states.
    """
    def read(batches):
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for headers, block in parse_records(gzip.open(io.BytesIO(content.as_py()))):
                    kind, n, digest = headers["warc-type"], None, None
                    if kind in ("response", "revisit"):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        n = int(http.rpartition(b"Content-Length: ")[2]) if kind == "revisit" else len(payload)
                        digest = headers["warc-payload-digest"].removeprefix("sha1:") if kind == "revisit" else hashlib.sha1(payload).hexdigest()
                        block = payload
                    rows.append((kind, headers["warc-record-id"], headers.get("warc-concurrent-to"), headers.get("warc-refers-to"),
                                 headers.get("warc-target-uri"), headers.get("warc-date"), n, digest, block))
                    size += len(block)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), RECORD_COLUMNS)], schema=RECORD_COLUMNS)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), RECORD_COLUMNS)], schema=RECORD_COLUMNS)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(read, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit, with its request and metadata nested in it.

    A capture without one of them has null there; of several the one with the smallest id counts.
    """
    def concurrent(kind: str) -> DataFrame:
        own = records.where(F.col("type") == kind).groupBy(F.col("concurrent_to").alias("id"))
        return own.agg(F.min(F.struct(F.col("id").alias("record"), "block")).alias(kind))

    captures = records.where(F.col("type").isin("response", "revisit")).drop("concurrent_to")
    return captures.join(concurrent("request"), "id", "left").join(concurrent("metadata"), "id", "left")


def page_of(record: Column) -> Column:
    """The page_id in a record's id."""
    return F.regexp_extract(record, r"^<urn:capture:(-?\d+):", 1).cast("long")
