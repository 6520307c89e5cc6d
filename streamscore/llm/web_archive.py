"""WARC archives written and read as a table of record chunks.

An oversized payload becomes one WARC record and its continuation segments, so neither writing a chunk nor reading it
back holds a whole record. Archives are written by Spark's text sink, one gzip file per task, and read line by line
from any store Spark reads; each task keeps at most one chunk and the running digest of the record it is in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.llm.common import staged

_END = "\r\n"
_HTTP_HEAD = f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}{_END}"
CHUNKS = ("record_id string, record_type string, refers_to string, target_uri string, chunk_no long, chunk binary, "
          "bytes_so_far long, sha1_so_far string, last boolean")


def mark_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add ``sha1``, ``payload_bytes`` and ``refers_to`` to ``pages(page_id, url, html)``.

    Of equal payloads of at least ``least_bytes``, the page with the largest id is stored and the others refer to it.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                          F.coalesce(F.col("html"), F.lit("")).alias("html"),
                          F.sha1(payload).alias("sha1"), F.octet_length(payload).cast("long").alias("payload_bytes"))
    narrow = staged(hashed.select("page_id", "sha1", "payload_bytes"), "page-digests")
    repeated = (narrow.where(F.col("payload_bytes") >= least_bytes).groupBy("sha1")
                .agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n")).where("n > 1")
                .select(F.col("sha1").alias("of"), "stored"))
    return (hashed.join(staged(repeated, "repeated-payloads"), F.col("sha1") == F.col("of"), "left")
            .withColumn("refers_to", F.when(F.col("page_id") != F.col("stored"), F.col("stored")))
            .drop("of", "stored"))


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", chunk_chars: int = 1 << 18) -> None:
    """Write ``mark_revisits`` rows as WARC files below ``path``, payloads cut every ``chunk_chars`` characters."""
    part, parts = F.col("part"), F.col("parts")
    name = lambda page, segment: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")),
                                          F.when(segment > 0, F.concat(F.lit(":"), segment.cast("string"))).otherwise(F.lit("")),
                                          F.lit(">"))
    header = lambda key, value: F.when(value.isNotNull(), F.concat(F.lit(f"{key}: "), value.cast("string"), F.lit(_END))
                                       ).otherwise(F.lit(""))
    revisit = F.col("refers_to").isNotNull()
    cut = (pages.withColumn("parts", F.when(revisit, 1).otherwise(
                F.greatest(F.lit(1), F.ceil(F.length("html") / chunk_chars))).cast("int"))
           .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .withColumn("chunk", F.when(revisit, F.lit("")).otherwise(
               F.substring(F.col("html"), part * chunk_chars + 1, F.lit(chunk_chars)))))
    block = F.concat(F.when(part == 0, F.lit(_HTTP_HEAD)).otherwise(F.lit("")), F.col("chunk"))
    first, split = part == 0, parts > 1
    record = F.concat(
        F.lit(f"WARC/1.0{_END}"),
        header("WARC-Type", F.when(revisit, "revisit").when(first, "response").otherwise("continuation")),
        header("WARC-Record-ID", name(F.col("page_id"), part)),
        header("WARC-Date", F.lit(date)),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        header("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), F.col("sha1")))),
        header("WARC-Refers-To", F.when(revisit, name(F.col("refers_to"), F.lit(0)))),
        header("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"))),
        header("X-Payload-Length", F.when(revisit, F.col("payload_bytes"))),
        header("WARC-Segment-Number", F.when(split, part + 1)),
        header("WARC-Segment-Origin-ID", F.when(~first, name(F.col("page_id"), F.lit(0)))),
        header("WARC-Segment-Total-Length", F.when(split & (part == parts - 1),
                                                   F.col("payload_bytes") + len(_HTTP_HEAD))),
        header("Content-Type", F.when(first, "application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block)), F.lit(_END), block, F.lit("\r\n\r"))
    cut.select(record.alias("value")).write.option("lineSep", "\n").option("compression", "gzip").text(path)


def parse_chunks(lines: Iterable[bytes]) -> Iterator[tuple]:
    """Rows of ``CHUNKS`` from the lines of archives, one after the other."""
    feed = iter(lines)
    whole = None
    for line in feed:
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        for line in feed:
            if line == b"\r":
                break
            key, _, value = line.rstrip(b"\r").decode("utf-8", "replace").partition(": ")
            fields[key.lower()] = value
        left, block = int(fields["content-length"]), []
        while left > 0:
            line = next(feed) + b"\n"
            block.append(line[:left])
            left -= len(line)
        data, kind = b"".join(block), fields["warc-type"]
        if kind != "continuation":
            data = data.partition(b"\r\n\r\n")[2]
            whole, number, size = hashlib.sha1(), 0, 0
            about = [fields["warc-record-id"], kind, fields.get("warc-refers-to"), fields.get("warc-target-uri")]
        else:
            number += 1
        whole.update(data)
        size += len(data)
        digest, length = whole.hexdigest(), size
        if kind == "revisit":
            digest, length = fields["warc-payload-digest"].removeprefix("sha1:"), int(fields["x-payload-length"])
        last = "warc-segment-number" not in fields or "warc-segment-total-length" in fields
        yield (*about, number, data, length, digest, last)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of all archives below ``path``: ``record_id``, ``chunk_no``, the bytes and the digest so far."""
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                        ("target_uri", pa.string()), ("chunk_no", pa.int64()), ("chunk", pa.binary()),
                        ("bytes_so_far", pa.int64()), ("sha1_so_far", pa.string()), ("last", pa.bool_())])

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for row in parse_chunks(line for batch in batches for line in batch[0].to_pylist()):
            rows.append(row)
            held += len(row[5])
            if held > 1 << 22 or len(rows) >= 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("value").cast("binary").alias("value")).mapInArrow(chunks, CHUNKS)


def archived_records(chunks: DataFrame) -> DataFrame:
    """One row per record from its last chunk: ``page_id``, length and digest of the full payload, type, reference."""
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1)
    number = lambda name: F.when(page(name) != "", page(name)).cast("long")
    return (chunks.where("last").select(
        number("record_id").alias("page_id"), F.col("bytes_so_far").alias("payload_bytes"),
        F.col("sha1_so_far").alias("payload_digest"), "record_type", number("refers_to").alias("refers_to")))


def archive_pages(pages: DataFrame, path: str, least_bytes: int = 1000, chunk_chars: int = 1 << 18) -> DataFrame:
    """Write ``pages`` as WARC archives below ``path`` and return what reading them back gives, one row per page.

    A null html is an empty payload, a null url leaves out the target URI. Pages without id are archived under an
    empty name and never referred to; of rows repeating the stored id and payload each is stored. Other
    columns are ignored; an empty table gives archives without records.
    """
    write_archives(mark_revisits(pages, least_bytes), path, chunk_chars=chunk_chars)
    return archived_records(read_archives(pages.sparkSession, path))
