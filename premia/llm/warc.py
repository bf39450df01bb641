"""WARC archives of pages, and a two-level index that finds a capture with few short reads.

Each record is a gzip member of its own, so that it can be read alone. Index lines are sorted by
reversed host and path and packed into compressed blocks. A sparse directory has the first key of
every block. A lookup searches the directory, reads one block and then one record.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.llm.files import new_file, run_folder, shared_folder

FILE_BYTES = 256 << 20
BLOCK_LINES = 3000
CAPTURED_AT = "2024-01-01T00:00:00Z"


def sort_key(url: str = "url") -> Column:
    """Host parts in reverse order, then the rest of the address: ``org,example)/path?query``."""
    rest = F.regexp_replace(F.coalesce(F.col(url), F.lit("")), "^[^:/?#]*://", "")
    host = F.lower(F.regexp_extract(rest, "^([^/?#]*)", 1))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_extract(rest, "^[^/?#]*([^#]*)", 1))


def pack_record(page_id: int | None, url: str | None, digest: str, payload: bytes, refers_to: int | None) -> bytes:
    """One record, compressed. A revisit has the payload's digest and length, not the payload."""
    kind = "response" if refers_to is None else "revisit"
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": CAPTURED_AT,
              "WARC-Target-URI": (url or "").replace("\r", "%0D").replace("\n", "%0A"), "WARC-Payload-Digest": f"sha1:{digest}", "X-Payload-Length": len(payload)}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    body = payload if refers_to is None else b""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + len(body)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + http + body + b"\r\n\r\n", 3, mtime=0)


def read_record(stream: io.BufferedIOBase) -> tuple[dict[str, str], bytes] | None:
    """The next record's fields and payload; None at the end."""
    line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError("not at the start of a WARC record")
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(": ")
        fields[name] = value
    body = stream.read(int(fields["Content-Length"]))
    stream.read(4)
    return fields, body[body.index(b"\r\n\r\n") + 4 :]


def write_warc(pages: DataFrame, folder: str, least_shared: int = 0) -> DataFrame:
    """Write a record for every page and return the capture list.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are left out. NULL html counts as
    empty. Of pages with equal payloads of at least ``least_shared`` bytes, the one with the largest
    ``page_id`` keeps the payload and the others refer to it. Returns ``page_id``, ``key``, ``file``,
    ``start`` and ``size`` of each record, as written by the attempts that succeeded.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    # Hashes of payloads are compared, not payloads, so that only short rows are shuffled.
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).withColumn("payload", payload)
    rows = rows.withColumns({"hash": F.sha1("payload"), "long_enough": F.length("payload") >= least_shared})
    firsts = rows.where("long_enough").groupBy("hash").agg(F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").select("hash", "first_id")
    repeats = (rows.where("long_enough").select("page_id", "hash").join(firsts, "hash")
               .where("page_id <> first_id").select("page_id", "hash", "first_id").distinct())
    rows = rows.select("page_id", "hash", "url", "payload", sort_key().alias("key")).join(repeats, ["page_id", "hash"], "left").drop("hash")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path, out, place = None, "", None, 0
        for batch in batches:
            made = []
            for row in batch.to_pylist():
                if out is None or place >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    system, path = new_file(folder, ".warc.gz")
                    out, place = system.open_output_stream(path, compression=None), 0
                digest = base64.b32encode(hashlib.sha1(row["payload"]).digest()).decode()
                record = pack_record(row["page_id"], row["url"], digest, row["payload"], row["first_id"])
                out.write(record)
                made.append((row["page_id"], row["key"], path.rpartition("/")[2], place, len(record)))
                place += len(record)
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made)], ["page_id", "key", "file", "start", "size"])
        if out is not None:
            out.close()

    return rows.mapInArrow(write, "page_id long, key string, file string, start long, size long").checkpoint()


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort the captures by key into files of compressed blocks; returns the block directory.

    One row per block: ``first_key``, ``block_no`` in the order of keys, ``file``, ``start`` and ``size``.
    """
    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines, blocks, place = [], [], 0
        system, path = new_file(folder, ".cdx.gz")
        partition = TaskContext.get().partitionId()
        with system.open_output_stream(path, compression=None) as out:
            def flush() -> None:
                nonlocal place
                block = zlib.compress("\n".join(lines).encode(), 6)
                out.write(block)
                blocks.append((json.loads(lines[0])[0], partition << 32 | len(blocks), path.rpartition("/")[2], place, len(block)))
                place += len(block)
                lines.clear()

            for batch in batches:
                for row in zip(*(batch.column(c).to_pylist() for c in ("key", "page_id", "file", "start", "size"))):
                    lines.append(json.dumps(row))
                    if len(lines) == BLOCK_LINES:
                        flush()
            if lines:
                flush()
        if blocks:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*blocks)], ["first_key", "block_no", "file", "start", "size"])

    return ordered.mapInArrow(write, "first_key string, block_no long, file string, start long, size long").checkpoint()


def _read_range(folder: str, file: str, start: int, size: int) -> bytes:
    system, root = shared_folder(folder)
    with system.open_input_file(f"{root}/{file}") as source:
        source.seek(start)
        return source.read(size)


class CaptureIndex:
    """Looks up captures by key: a binary search in the directory, then one block, then records."""

    def __init__(self, directory: DataFrame, folder: str):
        self.folder = folder
        self.blocks = [tuple(r) for r in directory.orderBy("block_no").select("first_key", "file", "start", "size").toLocalIterator()]
        self.keys = [b[0] for b in self.blocks]

    def find(self, key: str) -> list[tuple[int, str, int, int]]:
        """Page id, file, start and size of every capture of a key; empty if there is none."""
        out = []
        for _, file, start, size in self.blocks[max(0, bisect.bisect_left(self.keys, key) - 1) : bisect.bisect_right(self.keys, key)]:
            lines = [json.loads(x) for x in zlib.decompress(_read_range(self.folder, file, start, size)).decode().split("\n")]
            at = bisect.bisect_left(lines, key, key=lambda x: x[0])
            while at < len(lines) and lines[at][0] == key:
                out.append(tuple(lines[at][1:]))
                at += 1
        return out

    def fetch(self, file: str, start: int, size: int) -> tuple[dict[str, str], bytes]:
        """One record's fields and payload."""
        return read_record(io.BytesIO(gzip.decompress(_read_range(self.folder, file, start, size))))


def read_captures(directory: DataFrame, folder: str) -> DataFrame:
    """Read all archived pages through the index, one range read per record.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``. A
    response's digest and length are computed from its payload and must agree with its fields.
    """
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start, size in zip(*(batch.column(c).to_pylist() for c in ("file", "start", "size"))):
                lines = [json.loads(x)[2:] for x in zlib.decompress(_read_range(folder, file, start, size)).decode().split("\n")]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*lines)], ["file", "start", "size"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = shared_folder(folder)
        number = lambda name: int(name.removeprefix("<urn:page:").removesuffix(">")) if "None" not in name else None
        source, opened = None, ""
        for batch in batches:
            found = []
            for file, start, size in zip(*(c.to_pylist() for c in batch.columns)):
                if file != opened:
                    source, opened = system.open_input_file(f"{root}/{file}"), file
                source.seek(start)
                fields, payload = read_record(io.BytesIO(gzip.decompress(source.read(size))))
                digest, length = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["X-Payload-Length"])
                kind = fields["WARC-Type"]
                if kind == "response" and (digest != base64.b32encode(hashlib.sha1(payload).digest()).decode() or length != len(payload)):
                    raise ValueError(f"{file}: the record at {start} is damaged")
                found.append((number(fields["WARC-Record-ID"]), length, digest, kind, number(fields["WARC-Refers-To"]) if kind == "revisit" else None))
            if found:
                types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)],
                                                 ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    # As many tasks as blocks: rows are short, but each stands for a record or a block to read.
    n_tasks = max(1, directory.count())
    places = directory.repartitionByRange(n_tasks, "block_no").mapInArrow(expand, "file string, start long, size long")
    # Records are read file by file, in order, in tasks of some thousand records.
    places = places.repartitionByRange(n_tasks, "file", "start").sortWithinPartitions("file", "start")
    return places.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, index the archives, and report each page as read back through the index."""
    folder = run_folder(spark, "warc")
    captures = write_warc(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_captures(write_index(captures, folder), folder)
