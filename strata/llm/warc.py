"""Web pages to WARC archives and back, with segmented records.

Writing: each page becomes a response record, or a revisit record where another
page has the same payload. Bodies use chunked transfer framing, and a record
longer than ``segment`` bytes is cut into a first segment and continuation records.
Archives are plain .warc files (gzipped), written by Spark itself, so any
storage will do.

Reading: whole records are taken as they are. Segments are grouped by the
record that they continue, ordered by number, joined, and checked against the
total length; then the transfer framing is decoded. A record with a missing
segment or a wrong length fails the read.

A null page counts as empty. Pages with a null id get no id back.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT = 1 << 18
CHUNK = 1 << 14
RECORDS_PER_FILE = 500
BROADCAST_ROWS = 500_000
DATE = "1970-01-01T00:00:00Z"


def _chunked(body: bytes) -> bytes:
    parts = [body[k : k + CHUNK] for k in range(0, len(body), CHUNK)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def _unchunked(framed: bytes) -> bytes:
    out, at = [], 0
    while True:
        line = framed.index(b"\r\n", at)
        size = int(framed[at:line].split(b";")[0], 16)
        if size == 0:
            return b"".join(out)
        out.append(framed[line + 2 : line + 2 + size])
        at = line + 4 + size


def _record(kind: str, fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Date: {DATE}\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block


def _page_records(page_id: int | None, url: str, html: bytes, first: int | None, row: int, segment: int) -> Iterator[bytes]:
    """The records of one page; ``first`` is the page that it revisits, if any.

    Pages may share an id or have none, so segments also carry the page's ``row``.
    """
    name = f"<urn:page:{'' if page_id is None else page_id}>"
    digest = "sha1:" + base64.b32encode(hashlib.sha1(html).digest()).decode()
    fields = {"WARC-Record-ID": name, "WARC-Target-URI": "".join(url.split()) or None, "WARC-Payload-Digest": digest}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if first is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        extra = {"WARC-Profile": profile, "WARC-Refers-To": f"<urn:page:{first}>", "X-Payload-Length": len(html)}
        yield _record("revisit", fields | extra, head)
        return
    block = head + _chunked(html)
    if len(block) <= segment:
        yield _record("response", fields, block)
        return
    for k in range(0, len(block), segment):
        part, number = block[k : k + segment], k // segment + 1
        if number == 1:
            yield _record("response", fields | {"WARC-Segment-Number": 1, "X-Row": row}, part)
            continue
        last = len(block) if k + segment >= len(block) else None
        own = {"X-Row": row, "WARC-Record-ID": f"{name[:-1]}:{number}>", "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": number}
        yield _record("continuation", own | {"WARC-Segment-Total-Length": last}, part)


def write_archives(pages: DataFrame, folder: str, segment: int = SEGMENT) -> None:
    """Write ``pages`` (page_id, url, html) as archives into a new ``folder``."""
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).cast("binary").alias("html"))
    # The digest alone finds equal payloads, so the pages themselves are not shuffled.
    keyed = pages.withColumn("digest", F.sha1("html"))
    shared = keyed.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    few = shared.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    known = keyed.join(F.broadcast(shared) if few else shared, "digest", "left")
    revisited = known.select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("first"), F.monotonically_increasing_id())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            for row in rows:
                # The text writer adds the last of the four bytes that end a record.
                out = [r + b"\r\n\r" for r in _page_records(*row, segment)]
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])

    records = revisited.mapInArrow(write, "record binary").select(F.col("record").cast("string").alias("value"))
    options = {"lineSep": "\n", "compression": "gzip", "maxRecordsPerFile": str(RECORDS_PER_FILE)}
    records.write.options(**options).text(folder)


def _parse(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and block of each record in an archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        size = int(fields["Content-Length"])
        yield fields, data[end + 4 : end + 4 + size]
        at = end + 8 + size


RECORD = "id string, type string, refers string, digest string, length long, origin string, number int, total long, block binary"


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``, segments still apart."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                out = []
                for f, block in _parse(zlib.decompress(content.as_py(), 47)):
                    number = int(f.get("WARC-Segment-Number", 0))
                    origin = f.get("WARC-Segment-Origin-ID", f["WARC-Record-ID"]) + f.get("X-Row", "")
                    numbers = [int(f[k]) if k in f else None for k in ("X-Payload-Length", "WARC-Segment-Total-Length")]
                    kind = None if f["WARC-Type"] == "continuation" else f["WARC-Type"]
                    digest = f.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None
                    out.append((f["WARC-Record-ID"], kind, f.get("WARC-Refers-To"), digest, numbers[0], origin, number, numbers[1], block))
                if not out:
                    continue
                kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.binary()]
                arrays = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=[c.split()[0] for c in RECORD.split(", ")])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInArrow(parse, RECORD)


def reassemble(records: DataFrame) -> DataFrame:
    """Join segmented records; a missing part or a wrong length is an error."""
    whole = records.where("number = 0").select("id", "type", "refers", "digest", "length", "block")
    part = F.struct("number", "block")
    joined = (
        records.where("number > 0")
        .groupBy("origin")
        .agg(
            *(F.max(c).alias(c) for c in ("type", "refers", "digest", "length", "total")),
            F.min_by("id", "number").alias("id"),
            F.max("number").alias("last"),
            F.sort_array(F.collect_list(part)).alias("parts"),
        )
        .withColumn("block", F.unhex(F.array_join(F.transform("parts.block", F.hex), "")))
    )
    complete = (F.size("parts") == F.col("last")) & (F.octet_length("block") == F.col("total"))
    failure = F.raise_error(F.concat(F.lit("incomplete segmented record "), F.col("origin"))).cast("binary")
    checked = F.when(F.coalesce(complete, F.lit(False)), F.col("block")).otherwise(failure)
    return whole.unionByName(joined.select("id", "type", "refers", "digest", "length", checked.alias("block")))


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, record_type, refers_to, payload_bytes, payload_digest and payload
    (null for revisits) of every page in the archives."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads, digests, sizes = [], [], []
            for kind, digest, length, block in zip(*(batch.column(c).to_pylist() for c in ("type", "digest", "length", "block")), strict=True):
                head, _, body = block.partition(b"\r\n\r\n")
                if kind == "response":
                    body = _unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
                    digest, length = base64.b32encode(hashlib.sha1(body).digest()).decode(), len(body)
                payloads.append(body if kind == "response" else None)
                digests.append(digest)
                sizes.append(length)
            columns = [*(batch.column(c) for c in ("id", "type", "refers")), pa.array(sizes, pa.int64()), pa.array(digests, pa.string())]
            names = ["id", "record_type", "refers", "payload_bytes", "payload_digest", "payload"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(payloads, pa.binary())], names=names)

    schema = "id string, record_type string, refers string, payload_bytes long, payload_digest string, payload binary"
    pages = reassemble(read_records(spark, folder)).mapInArrow(decode, schema)

    def number(name: str) -> Column:
        return F.regexp_extract(name, "^<urn:page:(-?[0-9]*)>$", 1).try_cast("long")

    return pages.select(
        number("id").alias("page_id"), "record_type", number("refers").alias("refers_to"), "payload_bytes", "payload_digest", "payload"
    )
