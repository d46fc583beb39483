"""Web archives (WARC 1.1): pages written as records, records read back as pages.

A page is stored as its web server sent it: an HTTP response in chunked framing. A response
longer than one segment goes on in continuation records. A payload that is already stored
becomes a ``revisit`` record without a body. Archives are plain files, so Spark can split them.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.worker import text_slices
from tillroll.runtime import ship_package_code
from tillroll.storage import stage

END = "\r\n\r\n"
VERSION = "WARC/1.1"
#: The first line of each record, at which files are split.
OPENING = f"{VERSION}\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

PARSED = (
    "record_id string, origin_id string, segment int, total long, record_type string, page_id long, "
    "url string, refers_to long, declared_bytes long, declared_digest string, block binary"
)
PAGE = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def digest(payload: bytes) -> str:
    """The base32 SHA-1 of a payload, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = 1 << 16) -> bytes:
    """``payload`` in chunked transfer framing.

    Chunks end early inside text that looks like the first line of a record, so that no block
    holds such a line.
    """
    opening, parts, at = VERSION.encode(), [], 0
    while at < len(payload):
        stop = min(at + size, len(payload))
        found = payload.find(opening, at, stop + len(opening))
        if found >= 0:
            stop = min(stop, found + 2)
        parts.append(b"%x\r\n%b\r\n" % (stop - at, payload[at:stop]))
        at = stop
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; an error if it is damaged or cut off."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line + 2 + size
        if body[at : at + 2] != b"\r\n":
            raise ValueError("damaged chunk in an archived response")
        parts.append(body[line + 2 : at])
        at += 2


def _record(fields: dict, block: bytes) -> bytes:
    lines = [VERSION, *(f"{k}: {v}" for k, v in fields.items() if v is not None), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + END.encode() + block


def page_records(page: dict, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page, without the empty lines that end each."""
    payload, first = (page["html"] or "").encode(), page["first_id"]
    revisit = first is not None and first != page["page_id"]
    url = " ".join((page["url"] or "").split())
    record_id = f"<urn:uuid:{uuid.uuid4()}>"
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": f"{url} " if url else None,  # a URL may end like a first line
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Payload-Length": len(payload),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["Refers-To-Page-ID"] = first
        yield _record(fields, HTTP_HEAD)
        return
    block = HTTP_HEAD + chunked(payload)
    parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    if len(parts) > 1:
        fields["WARC-Segment-Number"] = 1
    yield _record(fields, parts[0])
    for number, part in enumerate(parts[1:], 2):
        more = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
            "WARC-Date": date,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number == len(parts) else None,
        }
        yield _record(more, part)


def write_archives(pages: DataFrame, path: str, segment_bytes: int = 1 << 15, least_bytes: int = 0) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives into the folder ``path``.

    Of pages with one payload of at least ``least_bytes``, the one with the smallest id holds
    it and the others refer to it. A null ``html`` is an empty payload. Rows with one id and
    payload are all stored in full. A page without id never gets others to refer to it. Other
    columns are ignored.
    """
    ship_package_code()
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    hashed = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("sha1"))
    equal = hashed.where(F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes).groupBy("sha1")
    shared = equal.agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(batch.schema.names.index("html")), 1 << 22):
                rows = batch.slice(start, stop - start).to_pylist()
                records = [r for page in rows for r in page_records(page, date, segment_bytes)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["value"])

    joined = hashed.join(stage(shared, "repeated-payloads"), "sha1", "left").drop("sha1")
    records = joined.mapInArrow(run, "value binary").select(F.col("value").cast("string"))
    records.write.option("lineSep", END).text(path)


def parse_record(record: bytes) -> dict:
    """The fields and the block of one record; an error if its length isn't the stated one."""
    head, _, block = record.partition(END.encode())
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n") if ": " in line)
    if len(block) != int(fields["Content-Length"]):
        raise ValueError(f"record {fields.get('WARC-Record-ID')} has {len(block)} bytes, not {fields['Content-Length']}")
    number = lambda name: int(fields[name]) if name in fields else None
    return {
        "record_id": fields.get("WARC-Record-ID"),
        "origin_id": fields.get("WARC-Segment-Origin-ID"),
        "segment": number("WARC-Segment-Number"),
        "total": number("WARC-Segment-Total-Length"),
        "record_type": fields["WARC-Type"],
        "page_id": number("Page-ID"),
        "url": fields.get("WARC-Target-URI", "").strip() or None,
        "refers_to": number("Refers-To-Page-ID"),
        "declared_bytes": number("Payload-Length"),
        "declared_digest": fields.get("WARC-Payload-Digest", "").removeprefix("sha1:"),
        "block": block,
    }


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives at ``path``, with segments apart."""
    ship_package_code()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = (r for r in batch.column(0).to_pylist() if r)  # nothing precedes a file's first record
            rows = [parse_record(r.removesuffix(END.encode())) for r in records]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = to_arrow_schema(StructType.fromDDL(PARSED))
    lines = spark.read.option("lineSep", OPENING).text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(run, PARSED)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The pages in the archives at ``path``, one row per response or revisit.

    Segments are grouped by the record that began them and joined in order; their number and
    length must be as stated. Then the chunked framing is taken off. ``payload`` is null for a
    revisit, whose ``payload_bytes`` and ``payload_digest`` are those stated when it was
    written. For responses both come from the payload itself, which must match its digest.
    """
    records = read_records(spark, path)
    whole = records.where("segment is null")
    parts = records.where("segment is not null").withColumn("origin_id", F.coalesce("origin_id", "record_id"))
    head = ["record_type", "page_id", "url", "refers_to", "declared_bytes", "declared_digest"]
    joined = (
        parts.groupBy("origin_id")
        .agg(
            F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"),
            F.max("total").alias("total"),
            *(F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in head),
        )
        .withColumn("block", F.expr("aggregate(parts, X'', (whole, part) -> concat(whole, part.block))"))
        .withColumn(
            "block",
            F.when(
                (F.octet_length("block") == F.col("total")) & (F.element_at("parts", -1)["segment"] == F.size("parts")),
                F.col("block"),
            ).otherwise(F.raise_error(F.concat(F.lit("segments are missing of record "), F.col("origin_id")))),
        )
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                payload, size, sha1 = None, r["declared_bytes"], r["declared_digest"]
                if r["record_type"] == "response":
                    http, _, body = r["block"].partition(END.encode())
                    payload = unchunked(body) if b"chunked" in http.lower() else body
                    size, sha1 = len(payload), digest(payload)
                    if r["declared_digest"] not in ("", sha1):
                        raise ValueError(f"the payload of page {r['page_id']} doesn't match its digest")
                rows.append({**{c: r[c] for c in head[:4]}, "payload_bytes": size, "payload_digest": sha1, "payload": payload})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = to_arrow_schema(StructType.fromDDL(PAGE))
    return whole.select(*head, "block").unionByName(joined.select(*head, "block")).mapInArrow(run, PAGE)
