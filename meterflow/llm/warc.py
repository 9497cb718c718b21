"""Web archives (WARC) written in deterministic files, and their reader.

Pages are sorted by ranges of their ids and compressed to records. The compressed
sizes, summed up over all ranges, say where each file ends, whatever tasks did the
work. Tasks write files under temporary names and rename finished ones; the manifest
lists the files that make up the archive, so leftovers of lost tasks are never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow import workspace
from meterflow.llm.frames import slices, stored

#: Smaller payloads are always written in full.
LEAST_REVISIT_BYTES = 1000
#: Compressed bytes after which a file ends.
FILE_BYTES = 32 << 20
READ_BYTES = 1 << 20
COMPRESSION = 6
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNSAFE = re.compile(r"[\x00-\x20\x7f-\x9f]")

MANIFEST = "file string, number int, records bigint, bytes bigint"
RECORDS = "id bigint, url string, record_type string, payload_digest string, payload_bytes bigint, refers_to bigint"


def record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record: the full response, or a revisit of page ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    target = UNSAFE.sub(lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url) if url else f"urn:page:{page_id}"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_id(page_id)}",
             f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: {_sha1(payload)}", f"WARC-Block-Digest: {_sha1(block)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if page_id is not None:
        lines.append(f"X-Page-ID: {page_id}")
    if refers_to is not None:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {record_id(refers_to)}", f"X-Refers-To-Page-ID: {refers_to}"]
    return _compressed("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def _compressed(data: bytes) -> bytes:
    packer = zlib.compressobj(COMPRESSION, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _info(date: str, name: str) -> bytes:
    block = b"software: meterflow\r\nformat: WARC File Format 1.1\r\n"
    lines = ["WARC/1.1", "WARC-Type: warcinfo", f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>", f"WARC-Date: {date}",
             f"WARC-Filename: {name}", "Content-Type: application/warc-fields", f"Content-Length: {len(block)}"]
    return _compressed("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def _revisits(pages: DataFrame) -> DataFrame:
    """``(id, digest, refers_to)`` of pages whose payload a page with a larger id has too."""
    long = pages.select("id", F.sha1("html").alias("digest"), F.octet_length("html").alias("size")).filter(F.col("size") >= LEAST_REVISIT_BYTES)
    last = long.groupBy("digest").agg(F.max("id").alias("refers_to"), F.min("id").alias("least")).filter("least < refers_to")
    return long.join(last, "digest").filter("id < refers_to").select("id", "digest", "refers_to").distinct()


def write_archive(pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write one record for each page and return the manifest of the files.

    The payload is the HTML in UTF-8, empty for null. Of the pages with equal payloads
    of at least ``LEAST_REVISIT_BYTES``, those with the largest id become responses and
    the others revisit it; smaller payloads are always responses, and so are pages with
    a null id. Repeated rows give repeated records. The same pages always give the same
    files, whatever tasks write them. ``folder`` is a path that all executors share; by
    default a new one in the session's shared scratch space.
    """
    folder = folder or workspace.run_dir(pages.sparkSession, "archive")
    records = _records(pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html")), date)
    starts, end = [], 0
    for part, size in sorted(records.groupBy("part").agg(F.max("end")).collect()):  # one row for each range
        starts.append((part, end))
        end += size
    starts = pages.sparkSession.createDataFrame(starts, "part int, before bigint")
    placed = (records.join(F.broadcast(starts), "part").withColumn("place", F.col("before") + F.col("end") - F.octet_length("record"))
              .select(F.floor(F.col("place") / FILE_BYTES).cast("int").alias("number"), "place", "record"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1])
        out = None
        for part in slices(batches, 200):
            for number, data in zip(part.column(0).to_pylist(), part.column(2).to_pylist()):
                if not out or number != out.number:
                    if out:
                        yield out.close()
                    out = _File(folder, number, date)
                out.add(data)
        if out:
            yield out.close()

    ordered = placed.repartitionById(end // FILE_BYTES + 1, F.col("number")).sortWithinPartitions("number", "place")
    return stored(ordered.mapInArrow(write, MANIFEST), "archive-manifest")


def _records(pages: DataFrame, date: str) -> DataFrame:
    """The compressed records in the order of ids, as ``(part, end, record)``.

    Parts are ranges of ids; ``end`` is where a record ends within its part. Pages without id are
    spread by a digest.
    """
    none = F.lit(None)
    revisits = _revisits(pages).select("id", none.cast("string").alias("url"), none.cast("string").alias("html"), "digest", "refers_to")
    rows = revisits.union(pages.select("id", "url", "html", none.cast("string"), none.cast("bigint")))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, end, at, revisits = TaskContext.get().partitionId(), 0, None, {}
        for batch in slices(batches, 200):
            ends, packed = [], []
            for page, url, html, digest, refers_to in zip(*(batch.column(i).to_pylist() for i in range(5))):
                if page != at:
                    at, revisits = page, {}
                if refers_to is not None:
                    revisits[digest] = refers_to
                    continue
                payload = html.encode()
                packed.append(record(page, url, payload, revisits.get(hashlib.sha1(payload).hexdigest()) if revisits else None, date))
                end += len(packed[-1])
                ends.append(end)
            yield pa.RecordBatch.from_arrays([pa.array([part] * len(ends), pa.int32()), pa.array(ends, pa.int64()), pa.array(packed, pa.binary())], names=["part", "end", "record"])

    # what a page revisits comes right before the page itself
    ordered = (rows.repartitionByRange("id", F.when(F.col("id").isNull(), F.xxhash64("url", "html")))
               .sortWithinPartitions("id", F.when(F.col("id").isNull(), F.xxhash64("url", "html")), F.col("digest").isNull(), "digest", "url", "html"))
    return stored(ordered.mapInArrow(compress, "part int, end bigint, record binary"), "archive-records")


class _File:
    """A file that gets its name when it is complete."""

    def __init__(self, folder: str, number: int, date: str):
        self.files, root = fs.FileSystem.from_uri(folder)
        self.number, self.records = number, 0
        name = f"pages-{number:08d}.warc.gz"
        self.name, self.path, self.temporary = f"{folder}/{name}", f"{root}/{name}", f"{root}/.{name}.{uuid.uuid4().hex}"
        self.out = self.files.open_output_stream(self.temporary, compression=None)
        info = _info(date, name)
        self.size = len(info)
        self.out.write(info)

    def add(self, data: bytes) -> None:
        self.out.write(data)
        self.size += len(data)
        self.records += 1

    def close(self) -> pa.RecordBatch:
        self.out.close()
        try:
            self.files.move(self.temporary, self.path)
        except OSError:  # some stores don't rename onto the equal file of an earlier attempt
            if self.files.get_file_info(self.path).size != self.size:
                raise
            self.files.delete_file(self.temporary)
        values = (self.name, self.number, self.records, self.size)
        return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(values, (pa.string(), pa.int32(), pa.int64(), pa.int64()))], names=["file", "number", "records", "bytes"])


def members(stream) -> Iterator[bytes]:
    """The records of a compressed archive file, one at a time."""
    unpacker, parts = zlib.decompressobj(31), []
    while data := stream.read(READ_BYTES):
        while data:
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data
            if unpacker.eof:
                yield b"".join(parts)
                unpacker, parts = zlib.decompressobj(31), []
    if any(parts):
        raise ValueError("the archive ends inside a record")


def parse(data: bytes) -> tuple | None:
    """A page's values from its record; None for other records. Checks the payload's digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    named = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    kind = named["WARC-Type"]
    if kind not in ("response", "revisit"):
        return None
    block = rest[:int(named["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = named["WARC-Payload-Digest"]
    if _sha1(block) != named["WARC-Block-Digest"] or kind == "response" and _sha1(payload) != digest:
        raise ValueError(f"record {named['WARC-Record-ID']} is damaged")
    size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
    page, refers_to = (int(x) if (x := named.get(k)) else None for k in ("X-Page-ID", "X-Refers-To-Page-ID"))
    return page, named["WARC-Target-URI"], kind, base64.b32decode(digest[5:]).hex(), size, refers_to, payload if kind == "response" else None


def read_archive(manifest: DataFrame, folder: str | None = None, payloads: bool = False) -> DataFrame:
    """The pages of the files in a manifest, in no order.

    Gives ``id``, ``url``, ``record_type``, ``payload_digest`` (hexadecimal SHA-1),
    ``payload_bytes`` and ``refers_to``, and with ``payloads`` the ``payload`` itself
    (null for revisits). ``folder`` overrides where the files lie if they have moved.
    """
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()][:7 if payloads else 6]
    names = ["id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"][:len(types)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, path = fs.FileSystem.from_uri(path)
                rows = []
                with files.open_input_stream(path, compression=None) as stream:
                    for data in members(stream):
                        if row := parse(data):
                            rows.append(row)
                        if len(rows) == 200:
                            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)
                            rows = []
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)

    file = F.concat(F.lit(f"{folder}/"), F.substring_index("file", "/", -1)) if folder else F.col("file")
    files = manifest.select(file.alias("file"))
    n = max(1, min(manifest.count(), 100_000))
    return files.repartition(n, "file").mapInArrow(read, RECORDS + ", payload binary" * payloads)
