"""Web archives: pages written as WARC transactions and read back as one row per capture.

Every page becomes a request, a response (or revisit) and a metadata record.  Request and
metadata name the response in their ``WARC-Concurrent-To`` header, and reading joins the
three through that identifier.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import read_table
from orderlens.session import shared_checkpoint_dir

#: Equal payloads of at least this many bytes are stored once.
REVISIT_BYTES = 1_000
#: Records of one archive file at most; a file is read by one task.
FILE_RECORDS = 30_000
LINE = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = ("record_id string, record_type string, concurrent_to string, refers_to string, "
                 "target_uri string, stated_digest string, page_id long, payload binary")


def _record_id(kind: str, page_id: str) -> Column:
    """A record identifier that follows from the page id, so that other records can name it."""
    digits = F.md5(F.concat(F.lit(f"{kind} "), F.col(page_id).cast("string")).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"),
                    F.lit(">"))


def _record(kind: Column, record_id: Column, headers: dict[str, Column], content_type: str, block: Column) -> Column:
    """A record without the two line ends that close it; headers with a null value are left out."""
    lines = {"WARC-Type": kind, "WARC-Record-ID": record_id,
             "WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"), **headers,
             "Content-Type": F.lit(content_type), "Content-Length": F.octet_length(block).cast("string")}
    return F.concat(F.lit("WARC/1.1" + LINE),
                    *[F.coalesce(F.concat(F.lit(f"{k}: "), v, F.lit(LINE)), F.lit("")) for k, v in lines.items()],
                    F.lit(LINE), block)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Writes ``page_id, url, html`` as gzipped WARC files into a new folder.

    Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes, the one with the largest
    id keeps its payload and the others become revisits of it.  A null html is an empty
    payload, a null url an empty address.  Other columns are left out.
    """
    pages = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s+", "%20").alias("url"),
                         F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    kept = (pages.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
            .agg(F.max("page_id").alias("kept_id"), F.min("page_id").alias("least_id"))
            .where("kept_id > least_id").select("digest", "kept_id"))
    pages = pages.join(kept, "digest", "left")
    revisit = F.coalesce(F.col("page_id") < F.col("kept_id"), F.lit(False))
    response_id, uri = _record_id("response", "page_id"), F.col("url")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                    F.octet_length("html").cast("string"), F.lit(LINE + LINE))
    address = F.regexp_extract("url", r"^\w+://([^/?#]*)([^#]*)", 1)
    path = F.regexp_extract("url", r"^\w+://([^/?#]*)([^#]*)", 2)
    answer = _record(
        F.when(revisit, "revisit").otherwise("response"), response_id,
        {"WARC-Target-URI": uri, "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
         "WARC-Refers-To": F.when(revisit, _record_id("response", "kept_id")),
         "WARC-Profile": F.when(revisit, REVISIT_PROFILE)},
        "application/http; msgtype=response", F.concat(http, F.when(revisit, "").otherwise(F.col("html"))))
    request = _record(
        F.lit("request"), _record_id("request", "page_id"),
        {"WARC-Target-URI": uri, "WARC-Concurrent-To": response_id}, "application/http; msgtype=request",
        F.concat(F.lit("GET "), path, F.lit(f" HTTP/1.1{LINE}Host: "), address, F.lit(LINE + LINE)))
    metadata = _record(
        F.lit("metadata"), _record_id("metadata", "page_id"),
        {"WARC-Target-URI": uri, "WARC-Concurrent-To": response_id}, "application/warc-fields",
        F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(LINE)))
    (pages.select(F.explode(F.array(request, answer, metadata)).alias("value")).write
     .option("lineSep", LINE + LINE).option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS)
     .mode("errorifexists").text(folder))


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    """Header lines up to the first empty one."""
    found = {}
    for line in lines:
        if not line.strip():
            break
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def _records_of(content: bytes) -> Iterator[tuple]:
    """The records of an archive file, in the order of ``RECORD_SCHEMA``."""
    with gzip.open(io.BytesIO(content)) as file:
        while version := file.readline():
            if not version.startswith(b"WARC/"):
                continue  # the empty lines after a record
            head = _fields(file)
            block = file.read(int(head["content-length"]))
            kind, page_id, payload = head["warc-type"], None, None
            if kind == "response":
                payload = block.partition(b"\r\n\r\n")[2]
            elif kind == "metadata":
                page_id = _fields(io.BytesIO(block)).get("page-id")
            yield (head["warc-record-id"], kind, head.get("warc-concurrent-to"), head.get("warc-refers-to"),
                   head.get("warc-target-uri"), head.get("warc-payload-digest"), page_id and int(page_id), payload)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the gzipped WARC files in a folder; responses have their payload."""
    names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for record in _records_of(content):
                    rows.append(record)
                    if len(rows) == 1_000:
                        yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64"})
                        rows = []
                yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInPandas(parse, RECORD_SCHEMA)


def captures(records: DataFrame) -> DataFrame:
    """Joins the records of each transaction into one row: capture_id, request, response, metadata.

    Records meet under the identifier of the response, which the others name as concurrent.
    Each is a struct of all columns of ``records``.  Repeated records count once, a missing
    request or metadata record is null, and records without a response are left out.
    """
    record = F.struct(*records.columns)
    part = {name: F.max(F.when(F.col("record_type").isin(kinds), record)).alias(name)
            for name, kinds in (("request", ["request"]), ("response", ["response", "revisit"]),
                                ("metadata", ["metadata"]))}
    capture_id = F.coalesce("concurrent_to", "record_id").alias("capture_id")
    return records.groupBy(capture_id).agg(*part.values()).where("response is not null")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages, reads the archives back and says how each page is stored.

    The digest and size of a revisit are those of the payload that it refers to.
    """
    folder = f"{shared_checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(read_table(spark, data_dir, "pages"), folder)
    records = read_archives(spark, folder)
    sized = (records.withColumn("payload_bytes", F.octet_length("payload").cast("long"))
             .withColumn("payload_digest", F.sha1("payload")).drop("payload"))
    rows = captures(sized).select(
        "capture_id", F.col("metadata.page_id").alias("page_id"), "response.record_type", "response.refers_to",
        "response.payload_bytes", "response.payload_digest")
    kept = rows.where("record_type = 'response'").select(
        F.col("capture_id").alias("stored_in"), F.col("page_id").alias("kept_id"),
        F.col("payload_bytes").alias("kept_bytes"), F.col("payload_digest").alias("kept_digest"))
    # A response is stored in itself: with no key at all, responses would meet in one task.
    return rows.withColumn("stored_in", F.coalesce("refers_to", "capture_id")).join(kept, "stored_in", "left").select(
        "page_id", F.coalesce("payload_bytes", "kept_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "kept_digest").alias("payload_digest"), "record_type",
        F.when(F.col("record_type") == "revisit", F.col("kept_id")).alias("refers_to"))
