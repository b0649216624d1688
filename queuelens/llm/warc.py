"""Web archives (WARC): a deduplicating writer and a splittable reader.

Each record is a gzip member of its own. The reader therefore need not start at the top of
a file: a task scans its byte range for the gzip magic, checks a find by decoding the
record's header, and owns the records that start inside the range, reading past its end to
finish the last one. Files are reached through Arrow's file systems (local and shared
folders, HDFS, object stores).
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.llm.tables import thinned, written

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 20
# Compressed bytes handed to the decoder at a time.
PIECE = 1 << 16
SPLIT_BYTES = 64 << 20
# More ranges than this share tasks.
MOST_TASKS = 20_000
RECORDS = "record_id string, record_type string, url string, payload_bytes bigint, payload_digest string, refers_to string, payload binary"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def encode_record(key: str, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: str | None, date: str) -> bytes:
    """One gzip member. A record that refers to another has no payload, but its size in the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"" if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{key}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="!#$&'()*+,/:;=?@[]~"))
    if refers_to is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def decode_record(data: bytes) -> dict | None:
    """The fields of one decompressed record; None for records that hold no page."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    if fields.get("warc-type") not in ("response", "revisit"):
        return None
    block = block[: int(fields.get("content-length", len(block)))]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = re.search(rb"(?i)\r\nContent-Length: *(\d+)", http)
    name = lambda field: fields[field].removeprefix("<urn:page:").removesuffix(">") if field in fields else None
    own = fields["warc-type"] == "response"
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode() if own else fields.get("warc-payload-digest", "").removeprefix("sha1:")
    return {
        "record_id": name("warc-record-id"),
        "record_type": fields["warc-type"],
        "url": unquote(fields["warc-target-uri"]) if "warc-target-uri" in fields else None,
        "payload_bytes": len(payload) if own or not size else int(size[1]),
        "payload_digest": digest,
        "refers_to": name("warc-refers-to"),
        "payload": payload if own else None,
    }


def archive_writer(folder: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task that writes its records to one new file and reports it; a failed task's file is never reported."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        path, size, count = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for i in range(len(batch)):
                    key, url, payload, n, sha1, refers_to = (c[i].as_py() for c in batch.columns)
                    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                    record = encode_record("" if key is None else key, url, payload, n, digest, refers_to, date)
                    out.write(record)
                    size, count = size + len(record), count + 1
        if count:
            name = f"{folder.rstrip('/')}/{path.rpartition('/')[2]}"
            yield pa.RecordBatch.from_pylist([{"path": name, "bytes": size, "records": count}])

    return run


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 0
) -> DataFrame:
    """Write one record for each page below ``folder``; returns the new files: ``path``, ``bytes``, ``records``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest id is
    stored in full and the others refer to it. A null text is an empty payload. Rows that
    repeat that largest id are all stored in full.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(id_col).alias("key"), F.col(url_col).alias("url"), payload.alias("payload"), F.octet_length(payload).cast("bigint").alias("n"), F.sha1(payload).alias("sha1")
    )
    first = written(
        rows.where(F.col("n") >= least_bytes).groupBy("sha1").agg(F.max("key").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"),
        "repeated-payloads",
    )
    refers_to = F.when(F.col("key") != F.col("first"), F.col("first")).cast("string")
    repeated = thinned(rows, first, "sha1").join(first, "sha1", "left")
    # A record that refers to another one is written without its payload.
    repeated = repeated.select(F.col("key").cast("string"), "url", F.when(refers_to.isNull(), F.col("payload")).alias("payload"), "n", "sha1", refers_to.alias("refers_to"))
    single = thinned(rows, first, "sha1", hit=False).select(F.col("key").cast("string"), "url", "payload", "n", "sha1", F.lit(None).cast("string").alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return written(single.union(repeated).mapInArrow(archive_writer(folder, date), "path string, bytes bigint, records bigint"), "archives")


def buffered(file) -> Callable[[int, int], bytes]:
    """Reading at any position through one buffer, so that small records share a read."""
    start, held = 0, b""

    def read_at(at: int, n: int) -> bytes:
        nonlocal start, held
        if not start <= at <= at + n <= start + len(held):
            file.seek(at)
            start, held = at, file.read(max(n, CHUNK))
        return held[at - start : at - start + n]

    return read_at


def find_member(read_at: Callable[[int, int], bytes], start: int, end: int) -> int | None:
    """Position of the first record that starts in the range, told by its decoded header."""
    while start < end:
        data = read_at(start, CHUNK)
        at = data.find(MAGIC)
        while at >= 0 and start + at < end:
            head = data[at:] if len(data) - at > 4096 else read_at(start + at, 4096)
            try:
                if zlib.decompressobj(31).decompress(head, 16).startswith(b"WARC/"):
                    return start + at
            except zlib.error:
                pass
            at = data.find(MAGIC, at + 1)
        if len(data) < CHUNK:
            return None
        start += len(data) - len(MAGIC) + 1
    return None


def read_member(read_at: Callable[[int, int], bytes], start: int) -> tuple[bytes, int]:
    """The decompressed member at ``start`` and the position after it."""
    unpacker, parts, at = zlib.decompressobj(31), [], start
    while not unpacker.eof:
        data = read_at(at, PIECE)
        if not data:
            raise zlib.error("the file ends within a record")
        parts.append(unpacker.decompress(data))
        at += len(data)
    return b"".join(parts), at - len(unpacker.unused_data)


def read_ranges(payloads: bool):
    """Task that yields the records starting in its (path, start, end) ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [("payload", pa.binary()), ("payload_bytes", pa.int64())]
        names = [x.split()[0] for x in RECORDS.split(", ")]
        schema = pa.schema([(n, dict(kinds).get(n, pa.string())) for n in names])
        for piece in (x for batch in batches for x in batch.to_pylist()):
            store, path = open_store(piece["path"])
            rows, held = [], 0
            with store.open_input_file(path) as file:
                read_at = buffered(file)
                at = find_member(read_at, piece["start"], piece["end"])
                while at is not None and at < piece["end"]:
                    try:
                        data, after = read_member(read_at, at)
                    except zlib.error:
                        at = find_member(read_at, at + 1, piece["end"])
                        continue
                    if row := decode_record(data):
                        rows.append(row if payloads else row | {"payload": None})
                        held += len(data) if payloads else 200
                    at = after if read_at(after, 3) == MAGIC else find_member(read_at, after, piece["end"])
                    if held > 8 * CHUNK:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def read_archives(files: DataFrame, payloads: bool = True, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the page records of archive files, given by ``path`` and ``bytes``.

    Files are cut into ranges of ``split_bytes`` that are read in parallel. Damaged records
    are passed over; reading goes on at the next one. Without ``payloads`` that column is
    null, while sizes and digests are still those of the payload.
    """
    start = F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("bigint")))
    ranges = files.select("path", "bytes", start.alias("start")).select(
        "path", "start", F.least(F.col("start") + split_bytes, F.col("bytes")).alias("end")
    )
    # A fixed number of partitions, or Spark would merge these few small rows into one task.
    tasks = files.agg(F.sum(F.ceil(F.col("bytes") / split_bytes))).first()[0] or 1
    return ranges.repartition(min(int(tasks), MOST_TASKS)).mapInArrow(read_ranges(payloads), RECORDS)
