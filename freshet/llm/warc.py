"""WARC archives with a two-level capture index.

``write_archives`` stores one record per page, each in its own gzip member, so
any record can be read by its byte range.  A payload that another page has too
is stored once; the other records are revisits that point to it.

``build_index`` sorts all captures by their reversed-host URL key and packs
them into compressed blocks.  A sparse directory lists the first and last key
of each block.  ``look_up`` binary-searches the directory, then reads just the
blocks that can hold a key, then ``read_records`` just the byte ranges of the
captures found.

Tasks write files through pyarrow to the shared working folder, under names of
their own.  The returned rows name the files of the tasks that succeeded, so
what a lost task leaves behind is never read.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, functions as F

from freshet.llm.spread import join_one, keep
from freshet.llm.urls import sort_key
from freshet.session import scratch_path
from freshet.sources.inputs import load

#: An archive or index file is closed once it has grown to so many bytes.
FILE_BYTES = 256 << 20
#: Captures in a block of the index.
BLOCK_CAPTURES = 2048

_CAPTURES = "id long, url_key string, file string, at long, length long"


def _open(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


class _Files:
    """Appends byte strings to new files in a folder and tells where each one lies."""

    def __init__(self, folder: str, suffix: str):
        self.fs, self.folder = _open(folder)
        self.prefix, self.suffix, self.out = folder, suffix, None
        self.fs.create_dir(self.folder, recursive=True)

    def add(self, data: bytes) -> tuple[str, int, int]:
        if self.out is None:
            name = f"{uuid.uuid4().hex}{self.suffix}"
            self.path, self.at, self.out = f"{self.prefix}/{name}", 0, self.fs.open_output_stream(f"{self.folder}/{name}", compression=None)
        self.out.write(data)
        placed = (self.path, self.at, len(data))
        self.at += len(data)
        if self.at >= FILE_BYTES:
            self.close()
        return placed

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.out = None


class _Ranges:
    """Reads byte ranges, keeping the last file open."""

    def __init__(self):
        self.path = self.file = None

    def read(self, path: str, at: int, length: int) -> bytes:
        if path != self.path:
            if self.file:
                self.file.close()
            fs, name = _open(path)
            self.path, self.file = path, fs.open_input_file(name)
        self.file.seek(at)
        return self.file.read(length)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: int, url: str | None, payload: bytes | None, length: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit (``refers_to`` given) has the response's headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http + (payload or b"" if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of a record that ``read_records`` returns."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name].removeprefix("<urn:page:").rstrip(">")) if name in fields else None
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    kind = fields["WARC-Type"]
    return {
        "id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": kind, "payload_bytes": length,
        "payload_digest": payload_digest(payload) if kind == "response" else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": number("WARC-Refers-To"), "payload": payload if kind == "response" else None,
    }


def write_archives(pages: DataFrame, folder: str, date: str, key: str = "page_id", url: str = "url", html: str = "html", min_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` and return its capture: (id, url_key, file, at, length).

    Among equal payloads of at least ``min_bytes``, the page with the largest
    key holds the response and the others revisit it.  Null html is an empty
    payload; a null URL is left out of the record.  ``key`` must be an integer
    that names a row.
    """
    page = pages.select(F.col(key).cast("long").alias("id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    digests = page.select("id", F.sha1("html").alias("digest"), F.octet_length("html").alias("size")).where(F.col("size") >= min_bytes)
    shared = digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = join_one(digests.select("id", "digest"), shared.select("digest", "refers_to"), "digest").where("id <> refers_to").select("id", "refers_to")
    rows = page.join(revisits, "id", "left").select("id", sort_key("url").alias("url_key"), "url", "html", "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = _Files(folder, ".warc.gz")
        for batch in batches:
            placed = []
            for one, address, text, refers_to in zip(batch["id"], batch["url"], batch["html"], batch["refers_to"]):
                payload = text.as_buffer().to_pybytes()
                data = record(one.as_py(), address.as_py(), payload, len(payload), payload_digest(payload), refers_to.as_py(), date)
                placed.append(files.add(gzip.compress(data, 6, mtime=0)))
            columns = [pa.array([p[k] for p in placed], kind) for k, kind in enumerate((pa.string(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["url_key"], *columns], ["id", "url_key", "file", "at", "length"])
        files.close()

    return keep(rows.mapInArrow(run, _CAPTURES), "captures")


def build_index(captures: DataFrame, folder: str) -> DataFrame:
    """Pack captures into sorted, compressed blocks and return their directory.

    A key of any number of captures simply fills several blocks.
    """
    tasks = max(1, captures.sparkSession.sparkContext.defaultParallelism)
    ordered = captures.repartitionByRange(tasks, "url_key", "id").sortWithinPartitions("url_key", "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = _Files(folder, ".cdx.gz")
        for batch in batches:
            blocks = []
            for start in range(0, len(batch), BLOCK_CAPTURES):
                rows = batch.slice(start, BLOCK_CAPTURES).to_pylist()
                lines = "\n".join(json.dumps([r["url_key"], r["id"], r["file"], r["at"], r["length"]]) for r in rows)
                blocks.append((rows[0]["url_key"], rows[-1]["url_key"], *files.add(gzip.compress(lines.encode(), 6, mtime=0))))
            columns = [pa.array([b[k] for b in blocks], pa.string() if k < 3 else pa.int64()) for k in range(5)]
            yield pa.RecordBatch.from_arrays(columns, ["low", "high", "file", "at", "length"])
        files.close()

    blocks = ordered.mapInArrow(run, "low string, high string, file string, at long, length long")
    return keep(keep(blocks, "blocks").repartitionByRange(tasks, "low", "high").sortWithinPartitions("low", "high"), "directory")


def look_up(keys: DataFrame, directory: DataFrame) -> DataFrame:
    """The captures of every URL key in the column ``url_key`` of ``keys``; each key counts once.

    Keys without a capture give no rows.
    """
    [*paths] = directory.inputFiles()
    spark = keys.sparkSession
    tasks = max(1, spark.sparkContext.defaultParallelism)
    ordered = keys.select("url_key").where("url_key is not null").distinct().repartitionByRange(tasks, "url_key").sortWithinPartitions("url_key")

    def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = _open(paths[0])[0]
        held = ds.dataset([_open(p)[1] for p in paths], filesystem=fs, format="parquet")
        for batch in batches:
            wanted = batch["url_key"].to_pylist()
            if not wanted:
                continue
            near = held.to_table(filter=(ds.field("high") >= wanted[0]) & (ds.field("low") <= wanted[-1])).sort_by([("low", "ascending"), ("high", "ascending")])
            lows, highs = near["low"].to_pylist(), near["high"].to_pylist()
            by_block: dict[int, list[str]] = {}
            for key in wanted:
                for block in range(bisect.bisect_left(highs, key), bisect.bisect_right(lows, key)):
                    by_block.setdefault(block, []).append(key)
            rows = near.select(["file", "at", "length"]).take(pa.array(list(by_block), pa.int64())).combine_chunks().to_batches()
            if rows:
                yield pa.RecordBatch.from_arrays([*rows[0].columns, pa.array(list(by_block.values()), pa.list_(pa.string()))], ["file", "at", "length", "keys"])

    def captures_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = _Ranges()
        for batch in batches:
            for block in batch.to_pylist():
                lines = [json.loads(x) for x in gzip.decompress(ranges.read(block["file"], block["at"], block["length"])).splitlines()]
                held, found = [x[0] for x in lines], []
                for key in block["keys"]:
                    found += lines[bisect.bisect_left(held, key) : bisect.bisect_right(held, key)]
                columns = [pa.array([x[k] for x in found], kind) for k, kind in enumerate((pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([columns[1], columns[0], *columns[2:]], ["id", "url_key", "file", "at", "length"])

    blocks = ordered.mapInArrow(blocks_of, "file string, at long, length long, keys array<string>")
    return blocks.repartition(tasks, "file", "at").mapInArrow(captures_of, _CAPTURES)


def read_records(captures: DataFrame, payloads: bool = True) -> DataFrame:
    """The archived record of each capture, read by its byte range.

    Digests of responses are computed from the payload as read.
    """
    tasks = max(1, captures.sparkSession.sparkContext.defaultParallelism)
    schema = "id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long" + ", payload binary" * payloads
    names = [c.split()[0] for c in schema.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = _Ranges()
        for batch in batches:
            for start in range(0, len(batch), 256):
                found = [parse_record(gzip.decompress(ranges.read(c["file"], c["at"], c["length"]))) for c in batch.slice(start, 256).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array([r[c.split()[0]] for r in found], kinds[c.split()[1]]) for c in schema.split(", ")], names)

    return captures.repartitionByRange(tasks, "file", "at").sortWithinPartitions("file", "at").mapInArrow(run, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, index them, and read every page back by its URL."""
    pages, root = load(spark, folder, "pages"), scratch_path(spark, "archive")
    captures = write_archives(pages, f"{root}/warc", "2026-01-01T00:00:00Z")
    directory = build_index(captures, f"{root}/index")
    found = look_up(pages.select(sort_key("url").alias("url_key")), directory)
    read = read_records(found, payloads=False)
    return read.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
