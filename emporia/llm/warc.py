"""WARC archives in which a payload is stored once and later copies are revisit records.

Writing: only headers (payload digest and page_id) are grouped, to find the first page of
every payload that occurs more than once.  Each page then becomes a record with fresh
headers: a ``response`` with its payload, or a ``revisit`` that names the first page's record.

Files are written by Spark, so they reach any storage that it can write to, and lost tasks
are simply run again.  A WARC record ends with two line breaks, which serve as the
separator of Spark's text format.  Files hold a bounded number of records, since
each is read whole; records are taken apart by their Content-Length, so payloads may hold
anything, WARC headers included.

Reading: revisit records are joined with the responses that they refer to.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.tables import read_table
from emporia.operators.joins import join_lookup
from emporia.session import checkpoint_root

RECORDS_PER_FILE = 1000
NEW_LINE = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: str | Column) -> Column:
    """SHA-1 in upper-case base 32, as WARC headers give it."""
    digest = F.sha1(data)
    # Ten hexadecimal digits are eight digits in base 32, which conv() writes as 0-9 and A-V.
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column, digest: Column) -> Column:
    """The same for equal pages, so that a revisit can name a record that another task writes."""
    name = F.md5(F.concat_ws(" ", F.coalesce(page_id.cast("string"), F.lit("none")), digest))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to gzipped WARC files in the new folder ``path``.

    Of the pages with equal payloads of at least ``min_bytes`` bytes, the one with the
    smallest page_id is a response and the others revisit it.  Repeated rows of that page are
    responses as well.  A NULL html is an empty payload; a NULL url or page_id leaves out its header.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = (pages.select("page_id", "url", payload.alias("payload"))
            .withColumn("digest", base32_sha1("payload")).withColumn("bytes", F.octet_length("payload")))
    originals = (rows.filter(F.col("bytes") >= min_bytes).groupBy("digest")
                 .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
                 .filter("copies > 1").select("digest", "first_id", F.lit(True).alias("shared")))
    rows = join_lookup(rows, originals, "digest", "left").withColumn(
        "revisits", F.coalesce("shared", F.lit(False)) & ~F.col("page_id").eqNullSafe(F.col("first_id")))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{NEW_LINE}Content-Type: text/html; charset=utf-8{NEW_LINE}Content-Length: "),
                    F.col("bytes").cast("string"), F.lit(NEW_LINE * 2))
    block = F.when(F.col("revisits"), http).otherwise(F.concat(http, "payload"))

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string"))

    headers = F.concat_ws(
        NEW_LINE, F.lit("WARC/1.1"),
        header("WARC-Type", F.when(F.col("revisits"), "revisit").otherwise("response")),
        header("WARC-Record-ID", _record_id(F.col("page_id"), F.col("digest"))),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(F.col("revisits"), header("WARC-Refers-To", _record_id(F.col("first_id"), F.col("digest")))),
        F.when(F.col("revisits"), F.lit(f"WARC-Profile: {PROFILE}")),
        header("Page-ID", F.col("page_id")),
        F.lit("Content-Type: application/http; msgtype=response"),
        header("Content-Length", F.octet_length("block")))
    (rows.withColumn("block", block).select(F.concat(headers, F.lit(NEW_LINE * 2), "block").alias("value"))
     .write.option("lineSep", NEW_LINE * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


_FIELDS = {"WARC-Type": "record_type", "WARC-Record-ID": "record_id", "WARC-Target-URI": "url",
           "WARC-Payload-Digest": "payload_digest", "WARC-Refers-To": "refers_to_record", "Page-ID": "page_id"}


def _records(file: io.BufferedIOBase) -> Iterator[dict]:
    while line := file.readline():
        if not line.strip():
            continue  # between records
        headers = {}
        while line := file.readline().rstrip(b"\r\n"):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip()] = value.strip()
        _, _, payload = file.read(int(headers["Content-Length"])).partition(b"\r\n\r\n")
        yield {column: headers.get(name) for name, column in _FIELDS.items()} | {"payload": payload}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files in ``path``, with their headers and stored payloads."""
    names = [*_FIELDS.values(), "payload"]
    types = [pa.string()] * len(_FIELDS) + [pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data, found, held = io.BytesIO(content.as_py()), [], 0
                packed = data.getbuffer()[:2] == b"\x1f\x8b"
                for record in _records(io.BufferedReader(gzip.GzipFile(fileobj=data)) if packed else data):
                    found.append(record)
                    held += len(record["payload"])
                    if held > 1 << 23:
                        yield _batch(found)
                        found, held = [], 0
                yield _batch(found)

    def _batch(found: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in found], t) for n, t in zip(names, types)], names=names)

    files = spark.read.format("binaryFile").load(path).select("content")
    return (files.mapInArrow(run, ", ".join(f"{n} string" for n in _FIELDS.values()) + ", payload binary")
            .withColumn("page_id", F.col("page_id").cast("long"))
            .withColumn("payload_digest", F.regexp_replace("payload_digest", "^sha1:", "")))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per record with the size and digest of its full payload, and the page that a revisit refers to."""
    found = records.withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    responses = (found.filter("record_type = 'response'")
                 .select("page_id", "payload_bytes", base32_sha1("payload").alias("payload_digest"), "record_type",
                         F.lit(None).cast("long").alias("refers_to"), "record_id"))
    originals = (responses.groupBy(F.col("record_id").alias("refers_to_record"))
                 .agg(F.any_value("page_id").alias("refers_to"), F.any_value("payload_bytes").alias("payload_bytes"),
                      F.any_value("payload_digest").alias("payload_digest")))
    revisits = (found.filter("record_type = 'revisit'").select("page_id", "record_type", "refers_to_record"))
    revisits = join_lookup(revisits, originals, "refers_to_record", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.select(*columns).union(revisits.select(*columns))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages in a new folder beside the checkpoints, and read them back."""
    path = f"{checkpoint_root(spark)}/warc-{uuid.uuid4().hex}"
    write_archives(read_table(spark, source_dir, "pages"), path)
    return resolve_revisits(read_archives(spark, path))
