"""Conversion of legacy ARC web archives to WARC, with revisit records for repeated payloads.

An ARC file opens with a version block that names the fields of its record
lines. Each record is such a line and as many bytes as the line declares. The
converter gives every record a WARC identifier, a timestamp, a type and digests
that follow from the ARC record alone, so converting again gives the same WARC.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm.joins import lookup

#: Fields of a record line, by the version of the file.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "mime", "length"),
    "2": ("url", "ip", "date", "mime", "result", "checksum", "location", "offset", "filename", "length"),
}
#: Payloads from this size are stored once.
MIN_REVISIT_BYTES = 100
#: Closes every WARC record.
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

ARC_SCHEMA = "record_id string, url string, ip string, date string, mime string, http string, payload binary"
WARC_SCHEMA = "record_type string, record_id string, refers_to string, url string, date string, payload_digest string, http string, payload binary"
_BATCH_BYTES = 16 << 20


def _opened(content: bytes) -> BinaryIO:
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw


def _http_parts(body: bytes) -> tuple[str | None, bytes]:
    """The HTTP header block and what follows it; None if the body has no such block."""
    head, gap, rest = body.partition(b"\r\n\r\n") if body[:5] == b"HTTP/" else (b"", b"", b"")
    return (head.decode("latin-1"), rest) if gap else (None, body)


def arc_records(content: bytes) -> Iterator[dict]:
    """The records of an ARC file of version 1 or 2, plain or gzip, without its version block.

    The url may hold spaces. Lines that are no record line are skipped, and a
    record that ends early has the bytes that are there.
    """
    stream = _opened(content)
    digest, number, fields = hashlib.sha256(content).hexdigest(), 0, ARC_FIELDS["1"]
    while line := stream.readline():
        parts = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)
        if line.startswith(b"filedesc://"):
            block = stream.read(int(line.rsplit(b" ", 1)[1]))
            fields = ARC_FIELDS.get(block[:1].decode("latin-1"), ARC_FIELDS["1"])
        elif len(parts) == len(fields) and parts[-1].isdecimal():
            named = dict(zip(fields, parts))
            http, payload = _http_parts(stream.read(int(named["length"])))
            name = uuid.uuid5(uuid.NAMESPACE_URL, f"{digest}/{number}")
            yield {"record_id": f"<urn:uuid:{name}>", **{k: named[k] for k in ("url", "ip", "date", "mime")}, "http": http, "payload": payload}
            number += 1


def _field(head: dict[str, str], name: str) -> str | None:
    return head.get(name.lower())


def warc_records(content: bytes) -> Iterator[dict]:
    """The records of a WARC file, plain or gzip."""
    stream = _opened(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.lower()] = value.strip()
        http, payload = _http_parts(stream.read(int(head["content-length"])))
        if http is None and head["warc-type"] == "revisit":
            http, payload = payload.decode("latin-1").removesuffix(RECORD_END), b""
        yield {
            "record_type": head["warc-type"], "record_id": _field(head, "WARC-Record-ID"), "refers_to": _field(head, "WARC-Refers-To"),
            "url": _field(head, "WARC-Target-URI"), "date": _field(head, "WARC-Date"), "payload_digest": _field(head, "WARC-Payload-Digest"),
            "http": http, "payload": payload,
        }


def _read(spark: SparkSession, path: str, parse, schema: str) -> DataFrame:
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
    names = [field.split()[0] for field in schema.split(", ")]
    types = {"payload": pa.binary()}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_batch = lambda held: pa.RecordBatch.from_arrays([pa.array([r[n] for r in held], types.get(n, pa.string())) for n in names], names=names)
        for batch in batches:
            for content in batch.column(0):
                held, size = [], 0
                for record in parse(content.as_py()):
                    held.append(record)
                    size += len(record["payload"])
                    if size >= _BATCH_BYTES or len(held) >= 10_000:
                        yield to_batch(held)
                        held, size = [], 0
                if held:
                    yield to_batch(held)

    return files.mapInArrow(rows, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the ARC files below a folder; each file is read in one task."""
    return _read(spark, path, arc_records, ARC_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the WARC files below a folder; each file is read in one task."""
    return _read(spark, path, warc_records, WARC_SCHEMA)


def _line(name: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")


def convert(spark: SparkSession, arc_path: str, warc_path: str, compression: str = "gzip") -> None:
    """Write the ARC files below a folder as WARC files into a new folder.

    Of records with equal payloads of at least 100 bytes the earliest is a
    response (by date, then identifier) and the others are revisits that refer
    to it and keep only their HTTP headers. Records without HTTP headers are
    resources. An ARC date of 14 digits becomes the WARC date; other dates are
    read as 1970-01-01. With gzip, a file is one compressed stream; write it
    uncompressed for readers that seek to single records.
    """
    records = read_arc(spark, arc_path).withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload"))
    large = records.where(F.col("size") >= MIN_REVISIT_BYTES)
    firsts = (
        large.groupBy(F.col("digest").alias("first_digest"))
        .agg(F.min(F.struct("date", "record_id")).alias("first"), F.count("*").alias("copies"))
        .where("copies > 1").select("first_digest", F.col("first.record_id").alias("first_id")).checkpoint()
    )
    same = (F.col("digest") == F.col("first_digest")) & (F.col("size") >= MIN_REVISIT_BYTES)
    joined = records.join(lookup(firsts), same, "left")
    revisits = F.coalesce(F.col("first_id") != F.col("record_id"), F.lit(False))
    time = F.coalesce(F.try_to_timestamp("date", F.lit("yyyyMMddHHmmss")), F.lit("1970-01-01").cast("timestamp"))
    http = F.when(F.col("http").isNotNull(), F.concat("http", F.lit("\r\n\r\n"))).otherwise("").cast("binary")
    block = F.when(revisits, http).otherwise(F.concat(http, F.col("payload")))
    head = F.concat(
        F.lit("WARC/1.0\r\n"),
        _line("WARC-Type", F.when(revisits, "revisit").when(F.col("http").isNotNull(), "response").otherwise("resource")),
        _line("WARC-Record-ID", F.col("record_id")),
        _line("WARC-Date", F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-IP-Address", F.col("ip")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _line("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2(block, 256))),
        _line("WARC-Refers-To", F.when(revisits, F.col("first_id"))),
        _line("WARC-Profile", F.when(revisits, F.lit(REVISIT_PROFILE))),
        _line("Content-Type", F.when(F.col("http").isNotNull(), "application/http; msgtype=response").otherwise(F.col("mime"))),
        _line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    # Spark's text writer puts bytes out as they are, through whatever file system the path names.
    whole = F.concat(head.cast("binary"), block).cast("string").alias("value")
    joined.select(whole).write.option("lineSep", RECORD_END).option("compression", compression).text(warc_path)


def page_records(archived: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of WARC records whose HTTP headers carry X-Page-Id.

    refers_to is the page id of the response that a revisit refers to. The
    payload's size is that of the full payload also for revisits.
    """
    header = lambda name: F.nullif(F.regexp_extract("http", rf"(?m)^{name}: (\d+)\r?$", 1), F.lit("")).cast("long")
    pages = archived.select(
        header("X-Page-Id").alias("page_id"), header("Content-Length").alias("payload_bytes"),
        F.regexp_replace("payload_digest", "^sha256:", "").alias("payload_digest"), "record_type", "record_id", F.col("refers_to").alias("response_id"),
    ).checkpoint()
    referred = pages.select("response_id").distinct().join(pages.select(F.col("record_id").alias("response_id"), F.col("page_id").alias("refers_to")), "response_id").checkpoint()
    return pages.join(lookup(referred), "response_id", "left").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
