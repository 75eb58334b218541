"""WARC archives in seekable Zstandard bundles.

Records are grouped into frames that can be decompressed alone. A bundle ends
with a seek table in a skippable frame, as the public seekable format has it, and
an index maps each record's identifier to its bundle, its frame and its place in
the frame. Any Zstandard tool reads a whole bundle as one WARC file.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewatch.llm.packs import stored
from cyclewatch.session import scratch_dir

FRAME_BYTES = 1_000_000
BUNDLE_BYTES = 64_000_000
#: Shorter payloads are always stored, since a reference would save little.
LEAST_SHARED = 1000

#: The seekable format: magic numbers of its skippable frame and of its footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, bundle string, frame_start long, frame_bytes long, record_start long, record_bytes long"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return (fs.LocalFileSystem(), path) if "://" not in path else fs.FileSystem.from_uri(path)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response which has it."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:x-page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if url:
        head.append("WARC-Target-URI: " + quote(url, safe="!#$%&'()*+,/:;=?@[]~"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:x-page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return b"WARC/1.1\r\n" + "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class Bundle:
    """A file being written: frames, then the seek table."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, path = _open(self.path)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.file, self.frames, self.size = system.open_output_stream(path, compression=None), [], 0
        self.compressor = zstandard.ZstdCompressor(level=3)

    def add(self, records: list[tuple[int | None, bytes]]) -> list[tuple]:
        """Write records as one frame; return their rows of the index."""
        data = b"".join(r for _, r in records)
        frame = self.compressor.compress(data)
        self.file.write(frame)
        rows, at = [], 0
        for page_id, r in records:
            rows.append((page_id, self.path, self.size, len(frame), at, len(r)))
            at += len(r)
        self.frames.append((len(frame), len(data)))
        self.size += len(frame)
        return rows

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()


def write_archive(pages: DataFrame, folder: str | None = None, least_shared: int = LEAST_SHARED,
                  frame_bytes: int = FRAME_BYTES, bundle_bytes: int = BUNDLE_BYTES, date: str | None = None) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) to bundles in ``folder``; return their index.

    The payload is the html in UTF-8; a null one is empty. Of records with equal
    payloads of ``least_shared`` bytes or more, that with the largest page_id is
    the response and the others revisit it. Rows that repeat this page_id are
    responses too. A null page_id is never the largest. Other columns are ignored.

    A task that is run again writes new files. Only bundles named in the index,
    which Spark commits last, belong to the archive. ``folder`` must be one that all
    executors reach; by default it is new and in the shared checkpoint folder.
    """
    folder = folder or scratch_dir(pages.sparkSession, "warc")
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha1("payload")))
    latest = stored(rows.where(F.octet_length("payload") >= least_shared).groupBy("digest")
                    .agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1 and latest is not null")
                    .drop("n"), "shared-payloads")
    rows = rows.join(latest, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("latest").eqNullSafe(F.col("page_id")), F.col("latest"))).drop("latest")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, held, size = None, [], 0

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal bundle, held, size
            if held:
                bundle = bundle or Bundle(folder)
                columns = zip(*bundle.add(held))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, KINDS)], NAMES)
                held, size = [], 0
            if bundle and (last or bundle.size >= bundle_bytes):
                bundle.close()
                bundle = None

        for batch in batches:
            columns = [batch[c] for c in ("page_id", "url", "payload", "digest", "refers_to")]
            for k in range(batch.num_rows):
                page_id, *rest = (c[k].as_py() for c in columns)
                held.append((page_id, record(page_id, *rest, date)))
                size += len(held[-1][1])
                if size >= frame_bytes:
                    yield from flush(False)
        yield from flush(True)

    return stored(rows.mapInArrow(write, INDEX), "warc-index")


NAMES = [c.split()[0] for c in INDEX.split(", ")]
KINDS = [pa.string() if c.endswith("string") else pa.int64() for c in INDEX.split(", ")]


def seek_table(path: str) -> list[tuple[int, int]]:
    """Start and size of every frame, from a bundle's footer."""
    system, path = _open(path)
    with system.open_input_file(path) as f:
        size = f.size()
        f.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", f.read(9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        f.seek(size - 9 - 8 * count)
        frames, at = [], 0
        for packed, _ in struct.iter_unpack("<II", f.read(8 * count)):
            frames.append((at, packed))
            at += packed
    return frames


def _page(value: bytes | None) -> int | None:
    number = (value or b"").rpartition(b":")[2].rstrip(b">")
    return int(number) if number else None


def parse(data: bytes) -> Iterator[dict]:
    """The records in ``data``: their headers by name, and HTTP length and payload."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(b": ", 1) for line in data[at:end].split(b"\r\n")[1:])
        block = end + 4
        at = block + int(head[b"Content-Length"])
        body = data.index(b"\r\n\r\n", block) + 4
        length = int(data[block:body].split(b"Content-Length: ")[1].split(b"\r\n")[0])
        yield {"head": head, "length": length, "payload": data[body:at]}
        at += 4


RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
           "target_uri string, payload binary")


def _rows(records: Iterator[dict], payloads: bool) -> pa.RecordBatch:
    columns: list[list] = [[] for _ in range(7)]
    for r in records:
        head, kind = r["head"], r["head"][b"WARC-Type"].decode()
        digest = (hashlib.sha1(r["payload"]).hexdigest() if kind == "response"
                  else base64.b32decode(head[b"WARC-Payload-Digest"].partition(b":")[2]).hex())
        uri = head.get(b"WARC-Target-URI")
        for c, x in zip(columns, (_page(head[b"WARC-Record-ID"]), r["length"], digest, kind, _page(head.get(b"WARC-Refers-To")),
                                  uri and uri.decode(), r["payload"] if payloads and kind == "response" else None)):
            c.append(x)
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in RECORDS.split(", ")])


def _frame(path: str, start: int, size: int) -> bytes:
    system, path = _open(path)
    with system.open_input_file(path) as f:
        f.seek(start)
        return zstandard.ZstdDecompressor().decompress(f.read(size))


def read_archive(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archive's bundles, frame by frame.

    Lengths and digests are those of the full payload; a revisit has no payload
    of its own. Digests of responses are computed anew from what was read.
    """
    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["bundle"].to_pylist():
                start, size = zip(*seek_table(path))
                yield pa.RecordBatch.from_pydict({"bundle": [path] * len(start), "start": pa.array(start, pa.int64()), "size": pa.array(size, pa.int64())})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch.to_pylist():
                yield _rows(parse(_frame(x["bundle"], x["start"], x["size"])), payloads)

    return (index.select("bundle").distinct().mapInArrow(frames, "bundle string, start long, size long")
            .repartition("bundle", "start").mapInArrow(read, RECORDS))


def fetch_records(index: DataFrame, wanted: Column) -> DataFrame:
    """The records whose row of the index meets ``wanted``; only their frames are read."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch.to_pylist():
                data = _frame(x["bundle"], x["frame_start"], x["frame_bytes"])
                yield _rows(parse(data[x["record_start"]:x["record_start"] + x["record_bytes"]]), True)

    return index.where(wanted).mapInArrow(read, RECORDS)
