"""WARC archives written and read by Spark tasks, payloads in chunks.

``write_archives`` gives every page one record in a gzip-compressed WARC file.
Pages with equal payloads are stored once: the one with the smallest id becomes
a ``response`` and the others ``revisit`` records that refer to it and hold no
payload.  ``read_archives`` returns a table of chunks, one row per record and
chunk number, with the length and digest of the payload up to there.  A chunk
has at most ``CHUNK`` bytes, so a record of any size passes through a task
without being held as a whole.

Every attempt of a task writes files of its own, and only files named in the
manifest are read, so repeated and failed attempts do no harm.  A null payload
counts as empty.  Rows that repeat an id with the same payload are all
responses if they hold the smallest id.  Other columns are ignored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.columns import written
from keyflow.session import configure, output_dir

CHUNK = 1 << 18
ARCHIVE_BYTES = 1 << 30
OUT_BYTES = 1 << 23
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_COLUMNS = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
    ("refers_to", pa.string()), ("chunk", pa.int64()), ("data", pa.binary()), ("bytes_so_far", pa.int64()),
    ("digest_so_far", pa.string()), ("last", pa.bool_()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string())])
CHUNK_TYPES = ("record_id string, record_type string, target_uri string, refers_to string, chunk long, data binary, "
               "bytes_so_far long, digest_so_far string, last boolean, payload_bytes long, payload_digest string")


def base32_digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def record_name(key) -> str:
    return f"<urn:page:{key}>"


def _headers(first: str, fields: dict[str, str]) -> bytes:
    return "\r\n".join([first, *(f"{name}: {value}" for name, value in fields.items()), "", ""]).encode()


def record_parts(key, url: str | None, payload: bytes, first, digest: str, date: str) -> Iterator[bytes]:
    """The bytes of one record: headers, then the payload in chunks."""
    revisit = first is not None and first != key
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8",
                                        "Content-Length": str(len(payload))})
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else f"urn:page:{key}"
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": record_name(key),
              "WARC-Date": date, "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{digest}"}
    if revisit:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": record_name(first)}
    fields |= {"Content-Type": "application/http; msgtype=response",
               "Content-Length": str(len(http) + (0 if revisit else len(payload)))}
    yield _headers("WARC/1.1", fields) + http
    if not revisit:
        whole = memoryview(payload)
        for at in range(0, len(payload), CHUNK):
            yield whole[at:at + CHUNK]
    yield b"\r\n\r\n"


def _writer(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        out, path, records = None, "", 0

        def manifest() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{path}"], "records": [records]})

        for batch in batches:
            for key, url, html, sha1, first in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    path, records = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{root}/{path}", compression=None)
                member = zlib.compressobj(1, zlib.DEFLATED, 31)
                digest = base32_digest(bytes.fromhex(sha1))
                for part in record_parts(key, url, (html or "").encode(), first, digest, date):
                    out.write(member.compress(part))
                out.write(member.flush())
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    yield manifest()
                    out = None
        if out is not None:
            out.close()
            yield manifest()
    return run


def write_archives(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write the archives to the shared folder; returns their manifest (path, records)."""
    rows = pages.select(F.col(f"`{key}`").alias("key"), F.col(f"`{url}`").alias("url"),
                        F.col(f"`{html}`").alias("html")).withColumn(
        "sha1", F.sha1(F.encode(F.coalesce("html", F.lit("")), "UTF-8")))
    first = rows.groupBy("sha1").agg(F.min("key").alias("first"))
    folder = output_dir(pages.sparkSession, "warc")
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    joined = rows.join(first, "sha1").select("key", "url", "html", "sha1", "first")
    return written(joined.mapInArrow(_writer(folder, date), "path string, records long"), "warc-manifest")


def _fields(stream: io.BufferedReader) -> dict[str, str]:
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def read_chunks(stream: io.BufferedReader) -> Iterator[tuple]:
    """Rows of ``CHUNK_COLUMNS`` for all records of an uncompressed WARC stream."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
        record = _fields(stream)
        block = int(record["content-length"])
        head = stream.readline()
        http = _fields(stream)
        # The block is the HTTP head, as written, and the payload.
        revisit = record["warc-type"] == "revisit"
        size = int(http["content-length"])
        left = 0 if revisit else size
        if not head.startswith(b"HTTP/") or block < left:
            raise ValueError(f"damaged record {record['warc-record-id']}")
        digest, done, chunk = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(CHUNK, left - done))
            if len(data) < min(CHUNK, left - done):
                raise ValueError(f"record {record['warc-record-id']} is cut short")
            digest.update(data)
            done += len(data)
            yield (record["warc-record-id"], record["warc-type"], record["warc-target-uri"],
                   record.get("warc-refers-to"), chunk, data, done, base32_digest(digest.digest()), done == left,
                   size, record["warc-payload-digest"].removeprefix("sha1:"))
            chunk += 1
            if done == left:
                break
        stream.read(4)


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(values, field.type) for values, field in zip(zip(*rows), CHUNK_COLUMNS)], schema=CHUNK_COLUMNS)

    for batch in batches:
        for path in batch.column(0).to_pylist():
            files, at = fs.FileSystem.from_uri(path)
            with files.open_input_stream(at, compression=None) as raw, gzip.GzipFile(fileobj=raw) as plain:
                rows, size = [], 0
                for row in read_chunks(io.BufferedReader(plain, 1 << 16)):
                    rows.append(row)
                    size += len(row[5]) + 500
                    if size >= OUT_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)


def read_archives(manifest: DataFrame) -> DataFrame:
    """The chunk table of the archives in ``manifest``, one task per archive.

    ``bytes_so_far`` and ``digest_so_far`` describe the payload as read;
    ``payload_bytes`` and ``payload_digest`` are what the record states.
    """
    return manifest.select("path").repartition(max(1, manifest.count())).mapInArrow(_reader, CHUNK_TYPES)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the ``pages`` table, read it back, and describe each page's record."""
    configure(spark)
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    last = read_archives(write_archives(pages)).filter("last")
    revisit = F.col("record_type") == "revisit"

    def number(column: str):
        return F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("long")

    return last.select(
        number("record_id").alias("page_id"),
        F.when(revisit, F.col("payload_bytes")).otherwise(F.col("bytes_so_far")).alias("payload_bytes"),
        F.when(revisit, F.col("payload_digest")).otherwise(F.col("digest_so_far")).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))
