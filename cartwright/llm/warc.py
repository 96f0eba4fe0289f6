"""Writing web pages as WARC archives in a deterministic set of files, and reading them back.

Pages are cut into shards by ranges of their ids, of about as many pages each, and sorted within them.
A shard's records go to gzip files that roll over at a compressed size. Headers, digests and record ids are made from the
page alone, so a task that runs again writes the same bytes. Each file is written under a temporary
name and renamed when it is complete; a manifest, written last, lists the files that count.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.text_hash import slices

#: Payload bytes to a shard, shards at least, and compressed bytes after which a file is closed.
SHARD_BYTES, SHARDS, ROLL_BYTES = 256 << 20, 64, 64 << 20
_MANIFEST = "shard bigint, file string, records bigint, bytes bigint"
_READ = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload string"
_NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")


def file_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI, and the folder's path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, html: str | None, original: int | None, date: str) -> bytes:
    """One WARC record: the page as an HTTP response, or a revisit of page ``original`` with the same payload."""
    payload = (html or "").encode("utf-8", "surrogatepass")
    name = lambda page, where="": f"<urn:uuid:{uuid.uuid5(_NAMESPACE, f'page {page} {where}')}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if original is None else http
    uri = "".join(c for c in url or "" if c not in "\r\n")
    fields = [
        ("WARC-Type", "response" if original is None else "revisit"),
        ("WARC-Record-ID", name(page_id, url if page_id is None else "")),
        ("WARC-Date", date),
        ("WARC-Target-URI", uri if url is not None else None),
        ("WARC-Payload-Digest", f"sha1:{_digest(payload)}"),
        ("WARC-Block-Digest", f"sha1:{_digest(block)}"),
        ("WARC-Profile", None if original is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ("WARC-Refers-To", None if original is None else name(original)),
        ("X-Page-ID", page_id),
        ("X-Refers-To-Page-ID", original),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None)
    return b"WARC/1.1\r\n" + head.encode("utf-8", "surrogatepass") + b"\r\n" + block + b"\r\n\r\n"


def _write(batches: Iterable[pa.RecordBatch], folder: str, date: str, roll_bytes: int) -> Iterator[pa.RecordBatch]:
    store, root = file_store(folder)
    shard, out, mark = TaskContext.get().partitionId(), None, None
    number = records = size = 0
    done = []

    def close() -> None:
        out.close()
        store.move(temporary, posixpath.join(root, name))
        done.append({"shard": shard, "file": name, "records": records, "bytes": size})

    for whole in batches:
        for batch in slices(whole, "html"):
            for row in batch.to_pylist():
                if row["html"] is None:  # what the next rows with this id and payload revisit
                    mark = row
                    continue
                revisit = mark is not None and (mark["page_id"], mark["sha"]) == (row["page_id"], row["sha"])
                original = mark["original"] if revisit else None
                if out is not None and size >= roll_bytes:
                    close()
                    out = None
                if out is None:
                    name = f"pages-{shard:012d}-{number:05d}.warc.gz"
                    temporary = posixpath.join(root, f".{name}.{uuid.uuid4().hex}")
                    out, number, records, size = store.open_output_stream(temporary, compression=None), number + 1, 0, 0
                member = zlib.compressobj(6, zlib.DEFLATED, 31)
                data = member.compress(record(row["page_id"], row["url"], row["html"], original, date)) + member.flush()
                out.write(data)
                records, size = records + 1, size + len(data)
    if out is not None:
        close()
    if done:
        yield pa.RecordBatch.from_pylist(done)


def write_warc(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", shard_bytes: int = SHARD_BYTES, roll_bytes: int = ROLL_BYTES, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to a new ``folder``; return its manifest.

    The number of shards follows from the bytes of all payloads and is never below ``SHARDS``. ``folder`` is a URI that every executor can write to. Of pages with the same payload of at least
    ``min_revisit_bytes``, the one with the largest id is a response and the others are revisits of
    it; rows that repeat that id and payload are responses too. A NULL html is an empty payload.
    Rows with a NULL id are responses, unless a page with an id has the same payload. Other columns are ignored, whatever their names.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    shards = max(SHARDS, (pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0) // shard_bytes)
    unnamed = F.when(F.col("page_id").isNull(), F.xxhash64("url", "html")).otherwise(0)  # so that many can be parted
    pages = pages.select("page_id", unnamed.alias("unnamed"), F.unhex(F.sha1(F.col("html").cast("binary"))).alias("sha"), "url", "html")
    leaders = pages.where(F.octet_length("html") >= min_revisit_bytes).groupBy("sha").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    # Payloads move once, to their shard. A row without one goes ahead of each page that revisits another.
    marks = pages.select("page_id", "unnamed", "sha").join(leaders.where("n > 1 AND original IS NOT NULL").drop("n"), "sha")
    rows = pages.unionByName(marks.where("NOT original <=> page_id"), allowMissingColumns=True)
    rows = rows.repartitionByRange(shards, "page_id", "unnamed").sortWithinPartitions("page_id", "unnamed", "sha", F.col("html").asc_nulls_first(), "url")
    fs_, root = file_store(folder)
    fs_.create_dir(root, recursive=True)
    written = rows.mapInArrow(functools.partial(_write, folder=folder, date=date, roll_bytes=roll_bytes), _MANIFEST)
    written.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and block of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            key, _, value = line.decode("utf-8", "surrogatepass").rstrip("\r\n").partition(": ")
            fields[key] = value
        block = stream.read(int(fields["Content-Length"]))
        if len(block) < int(fields["Content-Length"]) or stream.read(4) != b"\r\n\r\n":
            raise ValueError("a WARC record is cut short")
        yield fields, block


def _read(batches: Iterable[pa.RecordBatch], folder: str, with_payload: bool) -> Iterator[pa.RecordBatch]:
    store, root = file_store(folder)
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.string())])
    number = lambda text: None if text is None else int(text)
    for batch in batches:
        for name in batch.column("file").to_pylist():
            rows, size = [], 0
            with store.open_input_stream(posixpath.join(root, name), compression="gzip") as raw:
                for head, block in records(_Lines(raw)):
                    if head["WARC-Block-Digest"] != f"sha1:{_digest(block)}":
                        raise ValueError(f"{name}: a record's digest does not match its block")
                    http, _, payload = block.partition(b"\r\n\r\n")
                    full = head["WARC-Type"] == "response"
                    length = int(http.rpartition(b"Content-Length: ")[2])
                    if full and (length != len(payload) or head["WARC-Payload-Digest"] != f"sha1:{_digest(payload)}"):
                        raise ValueError(f"{name}: a payload does not match its headers")
                    rows.append((number(head.get("X-Page-ID")), head.get("WARC-Target-URI"), length, head["WARC-Payload-Digest"][5:], head["WARC-Type"], number(head.get("X-Refers-To-Page-ID")), payload.decode("utf-8", "surrogatepass") if full and with_payload else None))
                    size += len(payload)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


class _Lines:
    """``readline`` and ``read`` over a stream that has only ``read``."""

    def __init__(self, raw: pa.NativeFile) -> None:
        self.raw, self.held = raw, b""

    def readline(self) -> bytes:
        while b"\n" not in self.held and (more := self.raw.read(1 << 16)):
            self.held += more
        line, end, self.held = self.held.partition(b"\n")
        return line + end

    def read(self, n: int) -> bytes:
        if len(self.held) < n:
            self.held += self.raw.read(n - len(self.held))
        out, self.held = self.held[:n], self.held[n:]
        return out


def read_warc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """A row per record of the files in the manifest of ``folder``; digests are checked on the way.

    ``payload`` is NULL for revisits, and for all records unless ``with_payload``.
    """
    files = spark.read.parquet(f"{folder}/manifest").select("file")
    # A stated number of tasks, since adaptive execution would put these few, short rows into one.
    return files.repartition(max(1, files.count()), "file").mapInArrow(functools.partial(_read, folder=folder, with_payload=with_payload), _READ)
