"""Web archives: legacy ARC files converted to WARC, and WARC files read back.

An ARC record is one header line and as many bytes as that line declares. Which
fields the line has depends on the version that the file states in its first
record. The converter derives what WARC wants beyond that: record ids, ISO
times, record types and digests. Pages whose payload was archived before become
``revisit`` records that name the first one and leave the payload out.

Archives are read as whole files (at most 2 GB each, gzipped or not) and parsed
record by record. Payloads are shuffled only where a record may be a revisit.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.common import hashed_set, may_hold, stored

#: Fields of an ARC header line by version of the file.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "mime", "length"),
    b"2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
#: Bytes of records that a task gathers before it passes them on.
HELD = 16_000_000
_DATE = re.compile(rb"[0-9]{4,14}")
_HEAD_END = re.compile(rb"\r?\n\r?\n")

ARC_SCHEMA = ("record_id string, key long, record_type string, target_uri string, date string, ip string, mime string, "
              "head binary, payload binary, payload_digest string, truncated boolean")
WARC_SCHEMA = ("record_id string, record_type string, target_uri string, date string, payload_digest string, "
               "payload_bytes long, refers_to string, intact boolean, payload binary")


def _opened(content: bytes):
    return gzip.open(io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC digests are written."""
    return b32encode(hashlib.sha1(payload).digest()).decode()


def arc_records(stream) -> Iterator[tuple[int, dict[str, bytes], bytes]]:
    """Number, header fields and block of every record. Lines that are no header where one is due are passed over."""
    fields, number = ARC_FIELDS[b"1"], 0
    while line := stream.readline():
        names = ARC_FIELDS[b"1"] if line.startswith(b"filedesc:") and len(line.split()) == 5 else fields
        values = line.rstrip(b"\r\n").rsplit(b" ", len(names) - 1)  # a URL may hold spaces
        if len(values) < len(names) or not values[-1].isdigit() or not _DATE.fullmatch(values[2]):
            continue
        header = dict(zip(names, values))
        block = stream.read(int(header["length"]))
        if header["url"].startswith(b"filedesc:"):
            fields = ARC_FIELDS.get(block[:1], fields)
        yield number, header, block
        number += 1


def iso_time(date: str) -> str:
    """An ARC date of 4 to 14 digits as an ISO time."""
    d = date + "00000101000000"[len(date):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:]}Z"


def _converted(name: str, number: int, header: dict[str, bytes], block: bytes) -> tuple:
    """What WARC says about an ARC record; its id follows from its content and place, so a repeated task gives it again."""
    head, payload, url = b"", block, header["url"]
    kind = "warcinfo" if url.startswith(b"filedesc:") else "resource"
    if url[:4].lower() == b"http" and block.startswith(b"HTTP/"):
        kind, end = "response", _HEAD_END.search(block)
        head, payload = (block[:end.end()], block[end.end():]) if end else (block, b"")
    made = hashlib.blake2b(b"\n".join([name.encode(), str(number).encode(), *header.values(), hashlib.sha1(block).digest()]), digest_size=16).digest()
    return (f"urn:uuid:{uuid.UUID(bytes=made, version=4)}", int.from_bytes(made[:8], "little", signed=True), kind,
            url.decode(errors="replace"), iso_time(header["date"].decode()), header["ip"].decode(errors="replace"),
            header["mime"].decode(errors="replace"), head, payload, digest(payload), len(block) < int(header["length"]))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + sum(len(x) for x in row if isinstance(x, bytes))
        if size > HELD:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _arrow(schema: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, schema.split(", "))])


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all ARC files under ``path``, described as WARC describes them."""
    def parse(batches):
        rows = (_converted(name.rsplit("/", 1)[-1], *record) for batch in batches
                for name, content in zip(*(c.to_pylist() for c in batch.columns)) for record in arc_records(_opened(content)))
        yield from _batches(rows, _arrow(ARC_SCHEMA))
    return _files(spark, path).mapInArrow(parse, ARC_SCHEMA)


def _written(batches):
    """WARC records as bytes, without the two line ends that close each."""
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            first, block = r["first"], r["head"] + r["payload"]
            kind = "application/http; msgtype=response" if r["record_type"] == "response" else r["mime"]
            lines = {"WARC-Type": "revisit" if first else r["record_type"], "WARC-Record-ID": f"<{r['record_id']}>", "WARC-Date": r["date"]}
            if r["record_type"] == "warcinfo":
                kind, lines["WARC-Filename"] = "text/plain", r["target_uri"].removeprefix("filedesc://")
            else:
                lines |= {"WARC-Target-URI": r["target_uri"], "WARC-IP-Address": r["ip"], "WARC-Payload-Digest": f"sha1:{r['payload_digest']}"}
            if first:
                block = r["head"]
                lines |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<{first['record_id']}>",
                          "WARC-Refers-To-Target-URI": first["target_uri"], "WARC-Refers-To-Date": first["date"]}
            if first or r["truncated"]:
                lines["WARC-Truncated"] = "length"
            lines |= {"WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Type": kind, "Content-Length": len(block)}
            head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items()) + "\r\n"
            out.append(head.encode() + block)
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])


def convert(spark: SparkSession, source: str, target: str, least: int = 0) -> None:
    """Convert all ARC files under ``source`` to gzipped WARC files in the new folder ``target``.

    Of responses with equal payloads of at least ``least`` bytes the earliest (then
    the first by URI and record id) keeps its payload; the others become revisits.
    Records cut off by the end of their file are marked as truncated. Without any
    record the folder holds no archive. An existing ``target`` is refused.
    """
    records = read_arc(spark, source)
    pages = records.filter((F.col("record_type") == "response") & (F.octet_length("payload") >= least))
    pages = stored(pages.select("record_id", "key", "target_uri", "date", "payload_digest"), "archive-index")
    order = F.struct("date", "target_uri", "record_id")
    firsts = pages.groupBy("payload_digest").agg(F.min(order).alias("first"), F.count("*").alias("n")).filter(F.col("n") > 1)
    revisits = pages.join(firsts, "payload_digest").filter(F.col("record_id") != F.col("first.record_id")).select("record_id", "key", "first")
    revisits = stored(revisits, "archive-revisits")
    known = spark.sparkContext.broadcast(hashed_set(revisits, "key"))

    def select(wanted):
        def part(batches):
            for batch in batches:
                yield batch.filter(pa.array(may_hold(known.value, batch.column(1).to_numpy().view(np.uint64)) == wanted))
        return records.mapInArrow(part, ARC_SCHEMA)

    plain = select(False).withColumn("first", F.lit(None).cast(revisits.schema["first"].dataType))
    joined = select(True).join(revisits.select("record_id", "first"), "record_id", "left")
    written = plain.unionByName(joined).mapInArrow(_written, "record binary")
    written.select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(target)


def warc_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of every record."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files under ``path``.

    ``payload`` is what follows the HTTP header of a response, null for revisits;
    ``intact`` says whether it has the declared digest, which ``payload_digest`` gives.
    """
    def parse(batches):
        def rows():
            for batch in batches:
                for content in batch.column(1).to_pylist():
                    for fields, block in warc_records(_opened(content)):
                        kind, payload = fields["warc-type"], block
                        if kind == "response" and (end := _HEAD_END.search(block)):
                            payload = block[end.end():]
                        declared = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
                        own = kind != "revisit"
                        yield (fields["warc-record-id"].strip("<>"), kind, fields.get("warc-target-uri"), fields["warc-date"], declared,
                               len(payload) if own else None, fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
                               digest(payload) == declared if own and declared else None, payload if own else None)
        yield from _batches(rows(), _arrow(WARC_SCHEMA))
    return _files(spark, path).mapInArrow(parse, WARC_SCHEMA)


def resolved(records: DataFrame) -> DataFrame:
    """Records without payloads, revisits with the size (``payload_bytes``) and URI (``refers_to_uri``) of the record they refer to."""
    records = records.drop("payload")
    firsts = records.filter(F.col("record_type") != "revisit").select(
        F.col("record_id").alias("refers_to"), F.col("target_uri").alias("refers_to_uri"), F.col("payload_bytes").alias("_bytes"))
    return records.join(firsts, "refers_to", "left").withColumn("payload_bytes", F.coalesce("payload_bytes", "_bytes")).drop("_bytes")
