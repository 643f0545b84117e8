"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC archive starts with a version block. Version 1 record lines carry five
fields, version 2 lines ten; in both the last one declares the length of the
record that follows. The WARC records made from them keep address, capture time
and content, and get identifiers, types and digests that ARC does not have.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fields of a record line by the version that the archive's first block declares.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"),
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 5000
BATCH_BYTES = 8 << 20


@dataclass
class ArcRecord:
    url: str
    ip: str
    date: str
    media_type: str
    block: bytes


def parse_arc(archive: bytes) -> Iterator[ArcRecord]:
    """Records of one ARC archive, the version block left out.

    Raises ValueError where a record line does not have its version's fields or
    declares more bytes than the archive has left.
    """
    at, fields = 0, None
    while at < len(archive):
        if archive[at] in b"\r\n":
            at += 1
            continue
        end = archive.find(b"\n", at)
        line = archive[at:end if end >= 0 else len(archive)].strip(b"\r").split(b" ")
        if fields is None:
            if not line[0].startswith(b"filedesc://"):
                raise ValueError("an ARC archive starts with a filedesc block")
            names = ARC_FIELDS[b"1"]
        else:
            names = fields
        if len(line) != len(names) or not line[-1].isdigit():
            raise ValueError(f"malformed record line at byte {at}")
        length = int(line[-1])
        if end < 0 or end + 1 + length > len(archive):
            raise ValueError(f"record at byte {at} declares {length} bytes, more than are left")
        block = archive[end + 1:end + 1 + length]
        at = end + 1 + length
        if fields is None:
            fields = ARC_FIELDS[block.split(b" ", 1)[0]]
            continue
        url, ip, date, media_type = (x.decode("utf-8", "replace") for x in line[:4])
        yield ArcRecord(url, ip, date, media_type, block)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP headers (with the empty line that ends them) and payload; no headers if it is no HTTP response."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    ends = [(at + len(mark), at) for mark in (b"\r\n\r\n", b"\n\n") if (at := block.find(mark)) >= 0]
    cut = min(ends, key=lambda e: e[1])[0] if ends else len(block)
    return block[:cut], block[cut:]


def http_header(headers: bytes, name: str) -> str | None:
    wanted = name.lower().encode()
    for line in headers.split(b"\n")[1:]:
        key, colon, value = line.partition(b":")
        if colon and key.strip().lower() == wanted:
            return value.strip().decode("utf-8", "replace")
    return None


def warc_date(arc_date: str) -> str:
    """``YYYYMMDDhhmmss``, or a shorter date, as a WARC timestamp."""
    full = arc_date + "00000101000000"[len(arc_date):]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


RECORD = ("record_id string, capture long, url string, ip string, date string, media_type string, "
          "headers binary, payload binary, payload_digest string, payload_bytes long")


def arc_records(archives: DataFrame, capture_header: str) -> DataFrame:
    """One row per record of the ARC archives in column ``content``.

    ``record_id`` is derived from address, time and content, so a repeated run
    gives the same identifiers. ``capture`` is the whole number in the HTTP
    header ``capture_header``, null without one.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("capture", pa.int64()), ("url", pa.string()),
                            ("ip", pa.string()), ("date", pa.string()), ("media_type", pa.string()),
                            ("headers", pa.binary()), ("payload", pa.binary()),
                            ("payload_digest", pa.string()), ("payload_bytes", pa.int64())])
        rows, held = [], 0
        for batch in batches:
            for content in batch.column(0).drop_null():
                for r in parse_arc(content.as_py()):
                    headers, payload = split_http(r.block)
                    name = hashlib.sha256(f"{r.url} {r.date} ".encode() + r.block).hexdigest()
                    number = http_header(headers, capture_header) or ""
                    rows.append((f"<urn:uuid:{name[:8]}-{name[8:12]}-{name[12:16]}-{name[16:20]}-{name[20:32]}>",
                                 int(number) if number.isdigit() else None, r.url, r.ip, warc_date(r.date),
                                 r.media_type, headers, payload, hashlib.sha256(payload).hexdigest(),
                                 len(payload)))
                    held += len(r.block)
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)],
                                                         schema=schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)],
                                             schema=schema)
    return archives.select(F.col("content").cast("binary")).mapInArrow(convert, RECORD)


def revisits(records: DataFrame, least_bytes: int) -> DataFrame:
    """Records whose payload an earlier capture already has: ``record_id, refers_to``.

    Of the records with one payload of at least ``least_bytes``, the one with the
    smallest capture number (then identifier) is the original. Only digests are
    grouped; a payload shared by very many records stays one row after the
    map-side aggregate.
    """
    small = records.where(F.col("payload_bytes") >= least_bytes).select("record_id", "capture", "payload_digest")
    first = F.min(F.struct(F.coalesce("capture", F.lit((1 << 63) - 1)), F.col("record_id").alias("id")))
    originals = small.groupBy("payload_digest").agg(first["id"].alias("refers_to"))
    return (small.join(originals, "payload_digest").where("record_id <> refers_to")
            .select("record_id", "refers_to").distinct())


def write_warc(records: DataFrame, path: str, least_bytes: int = 100) -> None:
    """Write records as gzip-compressed WARC files under ``path``.

    A repeated payload of ``least_bytes`` or more is stored once, as a response;
    its other captures are revisit records that name it and keep their HTTP
    headers only. Records that are no HTTP response are resources.
    """
    end, line = "\r\n\r\n", "\r\n"
    is_revisit, is_http = F.col("refers_to").isNotNull(), F.length("headers") > 0
    block = F.when(is_revisit, F.col("headers")).otherwise(F.concat("headers", "payload"))
    kind = F.when(is_revisit, "revisit").when(is_http, "response").otherwise("resource")
    header = F.concat(
        F.lit("WARC/1.1" + line + "WARC-Type: "), kind,
        F.lit(line + "WARC-Record-ID: "), "record_id", F.lit(line + "WARC-Date: "), "date",
        F.lit(line + "WARC-Target-URI: "), "url", F.lit(line + "WARC-IP-Address: "), "ip",
        F.lit(line + "WARC-Payload-Digest: sha256:"), "payload_digest",
        F.lit(line + "WARC-Block-Digest: sha256:"), F.sha2(block, 256),
        F.when(is_revisit, F.concat(F.lit(f"{line}WARC-Profile: {SAME_PAYLOAD}{line}WARC-Refers-To: "),
                                    "refers_to")).otherwise(""),
        F.lit(line + "Content-Type: "),
        F.when(is_http, "application/http; msgtype=response").otherwise(F.col("media_type")),
        F.lit(line + "Content-Length: "), F.length(block).cast("string"), F.lit(end))
    (records.join(revisits(records, least_bytes), "record_id", "left")
     .select(F.concat(header.cast("binary"), block).cast("string").alias("value"))
     .write.option("compression", "gzip").option("lineSep", end)
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_warc(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each WARC record."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


WARC_ROW = ("record_id string, type string, url string, date string, refers_to string, capture long, "
            "payload_bytes long, payload_digest string, declared_digest string, payload binary")


def read_warc(files: DataFrame, capture_header: str, payloads: bool = True) -> DataFrame:
    """One row per record of gzip-compressed WARC files, as Spark's ``binaryFile`` reader lists them.

    Length and digest are measured on the payload read; ``declared_digest`` is
    the one that the record states. Without ``payloads`` that column is null.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([*((n, pa.string()) for n in ("record_id", "type", "url", "date", "refers_to")),
                            ("capture", pa.int64()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("declared_digest", pa.string()),
                            ("payload", pa.binary())])

        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)],
                                              schema=schema)

        rows, held = [], 0
        for batch in batches:
            for content in batch.column(0):
                for fields, block in parse_warc(gzip.open(io.BytesIO(content.as_buffer()))):
                    headers, payload = split_http(block)
                    number = http_header(headers, capture_header) or ""
                    rows.append((fields.get("warc-record-id"), fields.get("warc-type"),
                                 fields.get("warc-target-uri"), fields.get("warc-date"),
                                 fields.get("warc-refers-to"), int(number) if number.isdigit() else None,
                                 len(payload), hashlib.sha256(payload).hexdigest(),
                                 fields.get("warc-payload-digest", "").removeprefix("sha256:"),
                                 payload if payloads else None))
                    held += len(block) if payloads else 200
                    if held > BATCH_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
        if rows:
            yield batch_of(rows)
    return files.select("content").mapInArrow(read, WARC_ROW)


def captures(warc: DataFrame) -> DataFrame:
    """Every capture with its full payload's length and digest, revisits resolved to their original.

    Returns ``capture, payload_bytes, payload_digest, record_type, refers_to``;
    ``refers_to`` is the capture number of the original, null but for revisits.
    """
    original = warc.where("type <> 'revisit'").select(
        F.col("record_id").alias("refers_to"), F.col("capture").alias("original"),
        "payload_bytes", "payload_digest").dropDuplicates(["refers_to"])
    resolved = warc.where("type = 'revisit'").select("capture", "type", "refers_to").join(original, "refers_to")
    stored = warc.where("type <> 'revisit'").withColumn("original", F.lit(None).cast("long"))
    columns = ["capture", "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
               F.col("original").alias("refers_to")]
    return stored.select(columns).union(resolved.select(columns))
