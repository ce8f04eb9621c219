"""Converts ARC web archives to WARC, and reads WARC records back.

An ARC file begins with a record that names its version and the fields of the
header lines; every record then has such a line, which ends with the number of
bytes that follow. The converter parses these and writes WARC records with
identifiers, dates, types and digests made from them. Captures whose payloads
are the same are stored once: the one with the smallest capture number is a
response, the others are revisits that refer to it.

Archives are read whole, one task each, so keep each below about a gigabyte.
WARC files come from Spark's own text writer, with the blank lines that end a
WARC record as its line separator; so they commit as a whole, and a lost
executor leaves no partial file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import sys
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerqc.session import broadcast_if_small, stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Number of header fields by ARC version, should a file lack the line that lists them.
ARC_FIELDS = {
    "1": "URL IP-address Archive-date Content-type Archive-length",
    "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
#: HTTP header with the crawler's number of a capture.
CAPTURE_HEADER = "X-Capture-Number"
BATCH_BYTES = 8 << 20

_CAPTURES = (
    "uri string, date string, content_type string, capture bigint, headers string, payload binary, payload_bytes bigint,"
    " digest string"
)
_RECORDS = (
    "record_id string, record_type string, capture bigint, payload_bytes bigint, payload_digest string,"
    " refers_to_id string"
)


def _arc_fields(values: list[str], names: list[str]) -> dict[str, str]:
    """Fields of a header line; an address or content type may itself hold spaces, so the date is looked for."""
    date, kind, extra = names.index("archive-date"), names.index("content-type"), len(values) - len(names)
    if extra > 0:
        in_address = next((i for i in range(extra + 1) if re.fullmatch(r"\d{8,14}", values[date + i])), 0)
        values = [" ".join(values[: in_address + 1]), *values[in_address + 1 :]]
        end = kind + extra - in_address + 1
        values = [*values[:kind], " ".join(values[kind:end]), *values[end:]]
    return dict(zip(names, values))


def arc_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of every capture in an ARC file."""
    names = ARC_FIELDS["1"].lower().split()
    while line := file.readline():
        values = line.decode("utf-8", "replace").split()
        if not values:
            continue
        content = file.read(int(values[-1]))
        if values[0].startswith("filedesc:"):
            version, _, fields = content.decode("utf-8", "replace").partition("\n")
            listed = fields.partition("\n")[0] or ARC_FIELDS.get(version.split()[0], ARC_FIELDS["1"])
            names = listed.lower().split()
        else:
            yield _arc_fields(values, names), content


def warc_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Named fields, in lower case, and block of every record in a WARC file."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, file.read(int(fields["content-length"]))


def _http(block: bytes) -> tuple[str, bytes]:
    """Headers, with the blank line that ends them, and payload of an HTTP response; other blocks are all payload."""
    if not block.startswith(b"HTTP/"):
        return "", block
    blank = re.search(rb"\r?\n\r?\n", block)
    at = blank.end() if blank else len(block)
    return block[:at].decode("utf-8", "replace"), block[at:]


def _header(headers: str, name: str) -> int | None:
    found = re.search(rf"^{name}:\s*(-?\d+)\s*$", headers, re.IGNORECASE | re.MULTILINE)
    return int(found[1]) if found else None


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[BinaryIO]:
    for batch in batches:
        for content in batch.column("content"):
            file = pa.BufferReader(content.as_buffer())
            packed = file.read(2) == b"\x1f\x8b"
            file.seek(0)
            yield gzip.GzipFile(fileobj=file) if packed else io.BufferedReader(file)


def _in_batches(rows: Iterator[tuple[int, dict]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Batches of about BATCH_BYTES from rows with their sizes."""
    held, size = [], 0
    for n, row in rows:
        held.append(row)
        size += n + 200
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema=schema)


def _archives(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("content")


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """One row per capture in the ARC files of a folder, plain or gzipped."""
    schema = pa.schema([
        ("uri", pa.string()), ("date", pa.string()), ("content_type", pa.string()), ("capture", pa.int64()), ("headers", pa.string()),
        ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("digest", pa.string()),
    ])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict]]:
        for file in _opened(batches):
            for fields, content in arc_records(file):
                headers, payload = _http(content)
                yield len(payload), {
                    "uri": fields["url"], "date": fields.get("archive-date"), "content_type": fields.get("content-type"),
                    "capture": _header(headers, CAPTURE_HEADER),
                    "headers": headers, "payload": payload, "payload_bytes": len(payload),
                    "digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                }

    return _archives(spark, path).mapInArrow(lambda batches: _in_batches(rows(batches), schema), _CAPTURES)


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, least_bytes: int = 0) -> None:
    """Writes the captures of a folder of ARC files as gzipped WARC files in a new folder.

    HTTP responses become ``response`` records, or ``revisit`` if their payload
    is stored already; captures by other protocols, such as name look-ups,
    become ``resource`` records.

    Payloads of fewer than ``least_bytes`` bytes are stored every time. Captures
    that share number and payload, or have no number, are all responses.
    """
    captures, http = read_arc(spark, arc_path), F.col("headers") != ""
    repeated = stage(
        captures.filter(http & (F.col("payload_bytes") >= least_bytes))
        .groupBy("digest")
        .agg(F.min("capture").alias("first"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .select("digest", "first"),
        "repeated-payloads",
    )
    revisit = F.coalesce(http & (F.col("capture") != F.col("first")), F.lit(False))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.0"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").when(http, "response").otherwise("resource")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id("capture")),
        F.concat(F.lit("WARC-Date: "), F.regexp_replace("date", r"^(\d{4})(..)(..)(..)(..)(..)$", "$1-$2-$3T$4:$5:$6Z")),
        F.concat(F.lit("WARC-Target-URI: "), F.replace("uri", F.lit(" "), F.lit("%20"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id("first"))),
        F.concat(F.lit("Content-Type: "), F.when(http, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        F.concat(F.lit("Content-Length: "), F.octet_length("headers") + F.when(revisit, 0).otherwise(F.col("payload_bytes"))),
        F.lit("\r\n"),
    )
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string"))
    (
        captures.join(broadcast_if_small(repeated), "digest", "left")
        .select(F.concat(header, F.col("headers"), body).alias("value"))
        .write.option("lineSep", "\r\n\r\n")
        .option("compression", "gzip")
        .option("zlib.compress.level", "BEST_SPEED")
        .text(warc_path)
    )


def _record_id(capture: str) -> Column:
    """An identifier made from payload and capture number, the same on every run."""
    digits = F.md5(F.concat_ws(":", "digest", capture))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record in the WARC files of a folder, without payloads.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, also
    for revisits. ``refers_to`` is the capture number of the record that a
    revisit refers to. Records without a digest, such as ``warcinfo``, have NULL.
    """
    schema = pa.schema([
        ("record_id", pa.string()), ("record_type", pa.string()), ("capture", pa.int64()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to_id", pa.string()),
    ])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict]]:
        for file in _opened(batches):
            for fields, block in warc_records(file):
                headers, payload = _http(block)
                revisit, digest = fields["warc-type"] == "revisit", fields.get("warc-payload-digest")
                yield 0, {
                    "record_id": fields.get("warc-record-id"), "record_type": fields["warc-type"],
                    "capture": _header(headers, CAPTURE_HEADER),
                    "payload_bytes": _header(headers, "Content-Length") if revisit else len(payload),
                    "payload_digest": digest.removeprefix("sha1:") if digest else None,
                    "refers_to_id": fields.get("warc-refers-to"),
                }

    records = stage(_archives(spark, path).mapInArrow(lambda b: _in_batches(rows(b), schema), _RECORDS), "warc-records")
    targets = stage(
        records.filter("refers_to_id IS NOT NULL").select("refers_to_id").distinct().join(
            records.filter("record_type = 'response'").select(
                F.col("record_id").alias("refers_to_id"), F.col("capture").alias("refers_to")
            ).distinct(),
            "refers_to_id",
        ),
        "revisited-records",
    )
    return records.join(broadcast_if_small(targets), "refers_to_id", "left").drop("refers_to_id", "record_id")
