"""WARC archives that can be read from any record.

Crawlers often compress a whole archive as one gzip stream, which can only be
read from its start. The normaliser inflates such a stream once, rewrites every
record as a gzip member of its own, and writes an index of the members' places
beside the archive. Files are reached through pyarrow's file systems, so they
may lie on any storage that all executors share.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.storage import saved, shared_folder, table

MIN_SHARED_BYTES = 100
RANGE_BYTES = 4 << 20
LEVEL = 3
MOST_TASKS = 10_000
DATE = "2000-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:{}>"


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str = DATE) -> bytes:
    """One WARC record; a revisit holds the payload's HTTP headers but not the payload."""
    revisit = refers_to is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": RECORD_ID.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": PROFILE if revisit else None,
        "WARC-Refers-To": RECORD_ID.format(refers_to) if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode("utf-8", "surrogatepass") + b"\r\n" + block + b"\r\n\r\n"


def records(stream) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """(fields, block, the whole record) of each record in an inflated stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = [line]
        while (line := stream.readline()).strip():
            head.append(line)
        head.append(line)
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.decode("utf-8", "surrogatepass").partition(":") for x in head[1:-1])}
        block = stream.read(int(fields["content-length"]))
        yield fields, block, b"".join(head) + block + b"\r\n\r\n"


def with_revisits(pages: DataFrame, min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """(page_id, url, payload, digest, refers_to): equal payloads refer to the smallest page_id.

    Payloads under ``min_bytes`` refer to nothing, nor do rows that have that
    smallest page_id themselves. A null html is an empty payload.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "utf-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    shared = rows.where(F.octet_length("payload") >= min_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    shared = saved(shared.where("n > 1").select("digest", "first"), "shared-payloads")
    return rows.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (as from with_revisits) as archives of one gzip stream each; returns their paths.

    A file's name is new for each attempt, and only those of attempts that
    succeeded are returned, so a repeated task does no harm.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _opened(folder)
        name, out, pack = f"{uuid.uuid4().hex}.warc.gz", None, zlib.compressobj(1, zlib.DEFLATED, 31)
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    system.create_dir(base, recursive=True)
                    out = system.open_output_stream(f"{base}/{name}", compression=None)
                out.write(pack.compress(record(**row)))
        if out is not None:
            out.write(pack.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    return saved(pages.mapInArrow(run, "path string"), "archives")


def _a_task_each(files: DataFrame) -> DataFrame:
    """Spread rows that name large pieces of work, which Spark would take for little data."""
    return files.repartition(min(max(1, files.count()), MOST_TASKS))


def normalise_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Rewrite each archive (path) with one gzip member per record, and an index beside it.

    ``x.warc.gz`` becomes ``x-<new>.warc.gz``; its index ``x-<new>.warc.gz.index``
    has a line "offset length record-id" for every record. Returns (path,
    start, stop): runs of whole members of about ``range_bytes``, so that one
    large archive can be read by many tasks. The input may be of one or
    more gzip members and is read once, a record at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, source = _opened(path)
                ending = f"-{uuid.uuid4().hex}.warc.gz"
                target, at, ranges = source.removesuffix(".warc.gz") + ending, 0, [0]
                with (
                    system.open_input_stream(source, compression=None) as packed,
                    gzip.GzipFile(fileobj=packed) as stream,
                    system.open_output_stream(target, compression=None) as out,
                    system.open_output_stream(f"{target}.index", compression=None) as index,
                ):
                    for fields, _, whole in records(stream):
                        member = gzip.compress(whole, LEVEL, mtime=0)
                        out.write(member)
                        index.write(f"{at} {len(member)} {fields['warc-record-id']}\n".encode())
                        at += len(member)
                        if at - ranges[-1] >= range_bytes:
                            ranges.append(at)
                if ranges[-1] < at:
                    ranges.append(at)
                new = path.removesuffix(".warc.gz") + ending
                yield pa.RecordBatch.from_pydict({"path": [new] * (len(ranges) - 1), "start": pa.array(ranges[:-1], pa.int64()), "stop": pa.array(ranges[1:], pa.int64())})

    return saved(_a_task_each(archives).mapInArrow(run, "path string, start long, stop long"), "archive-ranges")


def read_archives(ranges: DataFrame) -> DataFrame:
    """(page_id, url, record_type, refers_to, payload, payload_bytes, payload_digest) of the records in ``ranges``.

    Size and digest of a response are those of the payload as read; a revisit
    has a null payload, and the size and digest that it was recorded with.
    """

    def number(record_id: str | None) -> int | None:
        found = re.search(r"-?\d+", record_id or "")
        return int(found[0]) if found else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in batch.to_pylist():
                system, source = _opened(at["path"])
                with system.open_input_file(source) as archive:
                    archive.seek(at["start"])
                    packed = pa.BufferReader(archive.read(at["stop"] - at["start"]))
                rows = []
                for fields, block, _ in records(gzip.GzipFile(fileobj=packed)):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    revisit = fields["warc-type"] == "revisit"
                    rows.append({
                        "page_id": number(fields["warc-record-id"]),
                        "url": fields.get("warc-target-uri"),
                        "record_type": fields["warc-type"],
                        "refers_to": number(fields.get("warc-refers-to")),
                        "payload": None if revisit else payload,
                        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", head)[1]) if revisit else len(payload),
                        "payload_digest": fields["warc-payload-digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
                    })
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    return _a_task_each(ranges).mapInArrow(run, "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as archives, normalise these, and list what reading them back gives."""
    written = write_archives(with_revisits(table(spark, folder, "pages")), shared_folder(spark, "warc"))
    return read_archives(normalise_archives(written)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
