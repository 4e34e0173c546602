"""Web archives (WARC 1.1): pages to archive files, and back.

Writing happens in Spark's own text writer, so archives can lie on any file
system that Spark writes to.  A page's payload is sent in chunks, as a server
would; a record that grows too long is cut into segments.  Reading puts the
segments together again, in the order of their numbers, checks the total
length and takes the payload out of its chunks.
"""

from __future__ import annotations

import gzip
import io
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from healthlake.llm.common import saved

#: Shorter payloads are stored again each time; a record that refers to another costs as much.
MIN_REVISIT_BYTES = 1000
CHUNK_BYTES = 4 << 10
#: Longest block of a record; the rest follows in continuation records.
SEGMENT_BYTES = 16 << 10
#: Pages per archive file and Spark task.
PAGES_PER_FILE = 4000
#: Bytes of records that the reader hands on at a time.
BATCH_BYTES = 8 << 20

_END = "\r\n\r\n"


def _binary(text: Column) -> Column:
    return text.cast("binary")


def _pieces(data: Column, size: int) -> Column:
    """Consecutive slices of a binary value as strings, byte for byte; an empty value has none."""
    count = F.ceil(F.octet_length(data) / size).cast("int")
    starts = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.substring(data, i * size + 1, F.lit(size)).cast("string"))


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Writes page_id, url and html as gzipped WARC files into the new folder ``path``.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES`` bytes the
    one with the largest id is stored as a response and the others as revisits
    that refer to it.  A null html is an empty payload; rows that repeat
    exactly are written each, rows without an id have none in the archive.
    """
    data = pages.select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page"), "page_id",
        F.regexp_replace("url", r"\s", "%20").alias("url"), _binary(F.coalesce("html", F.lit(""))).alias("body"),
    ).withColumns({"sha": F.sha1("body"), "size": F.octet_length("body")})
    stored = saved(
        data.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("sha").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
        .where("n > 1 and stored is not null").select("sha", "stored"),
        "repeated-payloads",
    )
    name = lambda page: F.concat(F.lit("<urn:page:"), page, F.lit(":"), F.col("sha"), F.lit(">"))
    records = data.join(stored, "sha", "left").withColumn(
        "refers_to", F.when(~F.col("stored").eqNullSafe(F.col("page_id")) & F.col("stored").isNotNull(), name(F.col("stored").cast("string")))
    )
    chunk = lambda c: F.concat(F.lower(F.hex(F.octet_length(c))), F.lit("\r\n"), c, F.lit("\r\n"))
    http = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n")
    block = F.when(F.col("refers_to").isNotNull(), F.concat(http, F.lit("\r\n"))).otherwise(F.concat(
        http, F.lit("Transfer-Encoding: chunked\r\n\r\n"), F.array_join(F.transform(_pieces(F.col("body"), CHUNK_BYTES), chunk), ""), F.lit("0\r\n\r\n")
    ))
    segments = records.select("page", "url", "sha", "size", "refers_to", block.alias("block")).select(
        "*", F.octet_length("block").alias("total"), F.posexplode(_pieces(_binary(F.col("block")), SEGMENT_BYTES)).alias("segment", "part")
    )
    first, cut = F.col("segment") == 0, F.col("total") > SEGMENT_BYTES
    last = (F.col("segment") + 1) * SEGMENT_BYTES >= F.col("total")
    record_name = F.when(first, name(F.col("page"))).otherwise(F.concat(F.lit("<urn:page:"), "page", F.lit(":"), "sha", F.lit(":"), (F.col("segment") + 1).cast("string"), F.lit(">")))
    kind = F.when(~first, "continuation").when(F.col("refers_to").isNotNull(), "revisit").otherwise("response")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", kind), _header("WARC-Record-ID", record_name), _header("WARC-Date", F.lit(date)), _header("WARC-Target-URI", F.col("url")),
        F.when(first, F.concat(
            _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha")), _header("WARC-Payload-Length", F.col("size").cast("string")),
            _header("WARC-Refers-To", F.col("refers_to")), _header("Content-Type", F.lit("application/http; msgtype=response")),
        )).otherwise(_header("WARC-Segment-Origin-ID", name(F.col("page")))),
        _header("WARC-Segment-Number", F.when(cut, (F.col("segment") + 1).cast("string"))),
        _header("WARC-Segment-Total-Length", F.when(cut & last, F.col("total").cast("string"))),
        _header("Content-Length", F.octet_length("part").cast("string")), F.lit("\r\n"), "part",
    )
    segments.select(record.alias("value")).write.option("lineSep", _END).option("compression", "gzip").option("maxRecordsPerFile", PAGES_PER_FILE).text(path)


#: Fields of a record and the headers that they come from.
_FIELDS = {
    "kind": "warc-type", "record_id": "warc-record-id", "url": "warc-target-uri", "digest": "warc-payload-digest",
    "payload_length": "warc-payload-length", "refers_to": "warc-refers-to", "origin_id": "warc-segment-origin-id",
    "segment": "warc-segment-number", "total": "warc-segment-total-length",
}


def records_of(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an archive file, gzipped or not."""
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the blank lines after a record
        headers = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers.get("content-length", 0)))


def _reader(segmented: bool):
    """Parses archive files; hands on the records that are segments, or the others."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        batch = lambda: pa.RecordBatch.from_pylist(rows, schema)
        schema = pa.schema([*[(f, pa.string()) for f in _FIELDS], ("block", pa.binary())])
        for files in batches:
            for content in files["content"]:
                for headers, block in records_of(content.as_py()):
                    if ("warc-segment-number" in headers) == segmented:
                        rows.append({f: headers.get(h) for f, h in _FIELDS.items()} | {"block": block})
                        size += len(block)
                    if size > BATCH_BYTES:
                        yield batch()
                        rows, size = [], 0
        yield batch()

    return read


def payload_of(block: bytes) -> bytes:
    """The body of an HTTP message, taken out of its chunks where it came in chunks."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


@F.arrow_udf(T.BinaryType())
def _payload(blocks: pa.Array) -> pa.Array:
    return pa.array([payload_of(b) for b in blocks.to_pylist()], pa.binary())


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archive files in ``path``, segments joined and payloads decoded.

    Columns: kind, record_id, url, digest (as stored), payload_length,
    refers_to, payload and whole.  ``whole`` is false where segments are
    missing or don't add up to the stated length; such a record's payload is null.
    A record that was written several times comes as often.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    types = ", ".join([*[f"{f} string" for f in _FIELDS], "block binary"])
    single = files.mapInArrow(_reader(False), types).withColumn("whole", F.lit(True))
    parts = files.mapInArrow(_reader(True), types).withColumn("segment", F.col("segment").cast("int"))
    facts = [f for f in _FIELDS if f not in ("record_id", "segment", "total", "origin_id")]
    joined = parts.groupBy(F.coalesce("origin_id", "record_id").alias("record_id")).agg(
        F.sort_array(F.collect_set(F.struct("segment", F.col("block").cast("string").alias("block")))).alias("parts"),
        F.max(F.col("total").cast("long")).alias("total"), F.count_if(F.col("segment") == 1).alias("copies"),
        *[F.max(F.when(F.col("segment") == 1, F.col(f))).alias(f) for f in facts],
    ).withColumn("block", F.array_join(F.transform("parts", lambda p: p["block"]), "").cast("binary"))
    joined = joined.withColumn("whole", F.coalesce(F.octet_length("block") == F.col("total"), F.lit(False)))
    joined = joined.withColumn("copy", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1)))))
    columns = ["record_id", *facts, "block", "whole"]
    both = single.select(*columns).unionByName(joined.select(*columns))
    return both.withColumn("payload", _payload(F.when(F.col("whole"), F.col("block")).otherwise(F.lit(b"")))).select(
        "record_id", *facts, "whole", F.when(F.col("whole"), F.col("payload")).alias("payload")
    )
