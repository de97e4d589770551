"""Web archives in ZIP packages: WARC records written and read by Spark tasks.

A package is a ZIP file whose members are stored, not compressed again:
``archive/data.warc.gz`` with one gzip member per record, and
``indexes/index.cdxj`` with the place of each.  So a reader needs only the ZIP's
directory and index to fetch any run of records by its byte range, and one
large package is read by many tasks.
"""

from __future__ import annotations

import base64
import datetime as dt
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from hashlib import sha1
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .common import run_folder, saved

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 1 << 30
RANGE_BYTES = 8 << 20
RECORD = "<urn:page:{}>"


def open_store(uri: str) -> tuple[FileSystem, str]:
    """The file system that a folder or file URI names, and the path in it."""
    if uri.startswith("file:") or "://" not in uri:
        uri = "file://" + "/" + uri.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(uri)


def warc_record(page: dict, date: str) -> bytes:
    """One record as a gzip member.  A revisit has the HTTP headers of its page but no payload."""
    payload = (page["html"] or "").encode()
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": RECORD.format("" if page["page_id"] is None else page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": (page["url"] or "").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": RECORD.format(page["refers_to"])}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_package(out: BinaryIO, pages: Iterator[dict], date: str, package_bytes: int = PACKAGE_BYTES) -> int:
    """One package of pages, until they end or it holds ``package_bytes``; returns the number written."""
    at, lines = 0, []
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(zipfile.ZipInfo(DATA), "w", force_zip64=True) as data:
            for page in pages:
                data.write(record := warc_record(page, date))
                place = {"url": page["url"], "filename": DATA, "offset": at, "length": len(record)}
                lines.append(f"{quote(page['url'] or '-')} {date} {json.dumps(place)}")
                at += len(record)
                if at >= package_bytes:
                    break
        with package.open(zipfile.ZipInfo(INDEX), "w", force_zip64=True) as index:
            index.write("\n".join(lines).encode())
    return len(lines)


def write_packages(pages: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html, refers_to) into packages under ``folder``; returns
    ``path`` and ``records`` of each.

    A page with ``refers_to`` becomes a revisit of that page, others responses.  A task
    whose package holds ``package_bytes`` goes on with the next one.  Every
    attempt of a task writes files of its own; only those of the successful one are returned.
    """
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = open_store(folder)
        store.create_dir(top, recursive=True)
        pages = (p for batch in batches for at in range(0, len(batch), 256) for p in batch.slice(at, 256).to_pylist())
        for first in pages:
            name = f"{uuid.uuid4().hex}.wacz"
            with store.open_output_stream(f"{top}/{name}") as out:
                # Unlike a generator, a chain leaves ``pages`` open when a full package ends it.
                n = write_package(out, chain([first], pages), date, package_bytes)
            yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([n])], ["path", "records"])

    rows = pages.select("page_id", "url", "html", "refers_to")
    return saved(rows.mapInArrow(run, "path string, records long"), "packages")


def zip_members(f: BinaryIO) -> dict[str, tuple[int, int]]:
    """Offset and size of the data of every stored member of a ZIP file, from its central
    directory, 32 or 64 bits wide."""
    size = f.seek(0, 2)
    f.seek(max(0, size - 65_557))
    tail = f.read()
    if (end := tail.rfind(b"PK\5\6")) < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    entries, length, start = struct.unpack("<10xHII", tail[end:end + 20])
    if (locator := end - 20) >= 0 and tail[locator:locator + 4] == b"PK\6\7":
        f.seek(struct.unpack("<8xQ", tail[locator:locator + 16])[0])
        entries, length, start = struct.unpack("<32xQQQ", f.read(56))
    f.seek(start)
    directory, at, found = f.read(length), 0, {}
    for _ in range(entries):
        (flags, method, packed, full, name_size, extra_size, comment_size, header) = struct.unpack(
            "<8xHH8xIIHHH8xI", directory[at:at + 46])
        name = directory[at + 46:at + 46 + name_size].decode("utf-8" if flags & 0x800 else "cp437")
        extra, rest = directory[at + 46 + name_size:][:extra_size], {}
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            rest[kind], extra = extra[4:4 + n], extra[4 + n:]
        wide = list(struct.unpack(f"<{len(rest.get(1, b'')) // 8}Q", rest.get(1, b"")[:len(rest.get(1, b"")) // 8 * 8]))
        full, packed, header = (wide.pop(0) if x == 0xFFFFFFFF else x for x in (full, packed, header))
        if method == 0:
            f.seek(header)
            found[name] = (header + 30 + sum(struct.unpack("<26xHH", f.read(30))), packed)
        at += 46 + name_size + extra_size + comment_size
    return found


def record_ranges(packages: DataFrame) -> DataFrame:
    """Byte ranges of whole records: ``path``, ``start`` and the ``lengths`` of the records in a row.

    A record that fills a range by itself has its own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = open_store(path)
                with store.open_input_file(name) as f:
                    members = zip_members(f)
                    f.seek(members[INDEX][0])
                    lines = f.read(members[INDEX][1]).decode().splitlines()
                places = sorted((members[p["filename"]][0] + p["offset"], p["length"])
                                for p in (json.loads(line[line.index("{"):]) for line in lines))
                ranges: list[tuple[int, list[int]]] = []
                end = -1
                for at, n in places:
                    if at != end or end + n - ranges[-1][0] > RANGE_BYTES:
                        ranges.append((at, []))
                    ranges[-1][1].append(n)
                    end = at + n
                yield pa.record_batch([pa.array([path] * len(ranges), pa.string()), pa.array([a for a, _ in ranges], pa.int64()),
                                       pa.array([n for _, n in ranges], pa.list_(pa.int64()))], ["path", "start", "lengths"])

    return packages.select("path").mapInArrow(run, "path string, start long, lengths array<long>")


def parse_record(data: bytes) -> dict:
    """Fields of one record; the payload of a revisit is null."""
    head, _, block = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    page = fields["WARC-Record-ID"].removeprefix("<urn:page:").removesuffix(">")
    refers = fields.get("WARC-Refers-To", "").removeprefix("<urn:page:").removesuffix(">")
    return {"page_id": int(page) if page else None, "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": int(refers) if refers else None, "payload_bytes": size,
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload": payload if fields["WARC-Type"] == "response" else None}


RECORD_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                           ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def read_packages(packages: DataFrame) -> DataFrame:
    """Every record of the packages at ``path``: page_id, url, record_type, refers_to,
    payload_bytes and payload_digest (both of the full payload) and payload (null for revisits)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, name = open_store(row["path"])
                with store.open_input_file(name) as f:
                    data, at, records = memoryview(f.read_at(sum(row["lengths"]), row["start"])), 0, []
                for n in row["lengths"]:
                    records.append(parse_record(data[at:at + n]))
                    at += n
                    if len(records) == 256:
                        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                        records = []
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    ranges = saved(record_ranges(packages), "ranges")
    tasks = max(1, min(ranges.count(), 10_000))
    return ranges.repartition(tasks, "path", "start").mapInArrow(
        run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``html`` and ``refers_to``: of the pages with equal html of at least
    ``least_bytes`` bytes, the one of smallest page_id is null, the others refer to it.

    A null html counts as empty.  Rows that repeat the smallest page_id are null as well.
    Pages without a page_id refer to the smallest one, if there is any.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    first = (pages.filter(F.octet_length("html") >= least_bytes).groupBy(F.col("digest").alias("_digest"))
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1"))
    return (pages.join(first, F.col("digest") == F.col("_digest"), "left")
            .select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")))


def archive_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then read the archives back: size, digest and kind of each record."""
    pages = mark_revisits(read_table(spark, data_dir, "pages"))
    records = read_packages(write_packages(pages, run_folder(spark, "web-archive")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
