"""Converts legacy ARC archives to WARC, storing equal payloads once, and reads WARC archives.

An ARC archive starts with a version block, which names the fields of the header lines that follow.
Version 1 has five fields, version 2 has ten. The last field declares how many bytes the record has,
so record contents may hold anything, header lines included.

Every record becomes a WARC record with a date, an identifier and digests made from the old header
and the content. Of records with equal payloads, the one with the highest number is a ``response``;
the others become ``revisit`` records that keep the HTTP header and refer to it. The number comes
from an HTTP header field. Records without one rank lowest.

Spark's text writer stores the archives: records go out as bytes with the blank lines that WARC
demands between them. Files are compressed and hold a limited number of records, because readers
load a compressed file at once. Empty payloads are payloads like any other.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS_PER_FILE = 20_000
#: HTTP header field that numbers the records.
NUMBER_FIELD = "X-Page-Id"

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20


def read_arc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of each record of an ARC archive, without its version block.

    The number of fields follows from the version block, so a URL may hold spaces. A line that is
    no record header, as after a damaged record, is skipped.
    """
    at, fields = 0, []
    while at < len(content):
        end = content.find(b"\n", at)
        line = content[at : end if end >= 0 else len(content)].decode("utf-8", "replace").strip()
        at = end + 1 if end >= 0 else len(content)
        length = re.search(r" (\d+)$", line)
        values = line.rsplit(" ", len(fields) - 1) if fields else []
        about = line.startswith("filedesc:")
        if length is None or not (about or len(values) == len(fields) > 1):
            continue  # also the empty line between records
        body = content[at : at + int(length[1])]
        at += int(length[1])
        if about:
            fields = body.split(b"\n")[1].decode().split()
        else:
            yield dict(zip(fields, values, strict=True)), body


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _http(content: bytes) -> tuple[bytes, bytes, int | None]:
    """HTTP header with its blank line, payload, and the record's number."""
    head, blank, payload = content.partition(b"\r\n\r\n")
    found = re.search(rb"(?im)^" + NUMBER_FIELD.encode() + rb":\s*(-?\d+)", head)
    return head + blank, payload, int(found[1]) if found else None


def arc_records(archives: DataFrame) -> DataFrame:
    """The records of ARC archives (``content``): header fields, HTTP header, payload, digest."""
    names = ["url", "ip", "date", "number", "head", "payload", "digest"]
    types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.binary(), pa.string()]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for fields, body in read_arc(content.as_py() or b""):
                    head, payload, number = _http(body)
                    rows.append((fields["URL"], fields["IP-address"], fields["Archive-date"], number, head, payload, payload_digest(payload)))
                    size += len(body)
                    if size > _BATCH_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return archives.select("content").mapInArrow(
        parse, "url string, ip string, date string, number long, head binary, payload binary, digest string"
    )


def _record_id(digest: Column, number: Column) -> Column:
    name = F.sha1(F.concat_ws(":", digest, number.cast("string")).cast("binary"))
    parts = [F.substr(name, F.lit(a), F.lit(n)) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def write_warc(records: DataFrame, path: str, least_bytes: int = 0, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Writes ``records`` as compressed WARC archives to a new folder.

    Payloads of fewer than ``least_bytes`` bytes are stored each time they occur.
    """
    latest = records.groupBy("digest").agg(F.max("number").alias("latest"))
    repeated = (F.col("number") < F.col("latest")) | (F.col("number").isNull() & F.col("latest").isNotNull())
    revisit = F.coalesce(repeated, F.lit(False)) & (F.octet_length("payload") >= least_bytes)
    block = F.concat("head", F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    date = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-Date", date),
        field("WARC-Record-ID", _record_id(F.col("digest"), F.col("number"))),
        field("WARC-IP-Address", F.col("ip")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, field("WARC-Profile", F.lit(_REVISIT))),
        F.when(revisit, field("WARC-Refers-To", _record_id(F.col("digest"), F.col("latest")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        field("Content-Length", F.octet_length(block).cast("string")),
    )
    record = F.concat(header.cast("binary"), F.lit(b"\r\n\r\n"), block).cast("string")
    joined = records.join(latest, "digest").select(record.alias("value"))
    joined.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Per record: ``number``, payload size and digest, type, and the number of the one it refers to."""
    names = ["number", "payload_bytes", "payload_digest", "record_type", "record_id", "refers_to_id"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                with gzip.open(io.BytesIO(content.as_py())) as file:
                    while line := file.readline():
                        if not line.strip():
                            continue
                        fields = {}
                        while line := file.readline().strip():
                            name, _, value = line.decode().partition(": ")
                            fields[name] = value
                        head, payload, number = _http(file.read(int(fields["Content-Length"])))
                        if fields["WARC-Type"] == "revisit":  # the kept HTTP header tells the size
                            size = int(re.search(rb"(?im)^Content-Length:\s*(\d+)", head)[1])
                            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        else:
                            size, digest = len(payload), payload_digest(payload)
                        rows.append((number, size, digest, fields["WARC-Type"], fields["WARC-Record-ID"], fields.get("WARC-Refers-To")))
                if rows:
                    types = [pa.int64(), pa.int64(), *[pa.string()] * 4]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    records = files.mapInArrow(
        parse, "number long, payload_bytes long, payload_digest string, record_type string, record_id string, refers_to_id string"
    )
    responses = records.where("record_type = 'response'").select(F.col("record_id").alias("refers_to_id"), F.col("number").alias("refers_to")).distinct()
    return records.join(responses, "refers_to_id", "left").select("number", "payload_bytes", "payload_digest", "record_type", "refers_to")


def convert_archives(archives: DataFrame, path: str) -> DataFrame:
    """Converts ARC archives to WARC archives below ``path`` and returns what those hold."""
    write_warc(arc_records(archives), path)
    return read_warc(archives.sparkSession, path)
