"""Documents in packs: bounded groups of whole texts that tasks can address.

Some operators ask, for every position of every text, whether the same content
occurs elsewhere. One row per position would make the shuffle many times larger
than the texts, so documents are first written in packs of a few megabytes. A
task then sends each other bucket one row per pack, and gets one row back.
A pack is a stored row: it holds the same documents whenever it is read again,
whatever executors are lost meanwhile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewatch.session import scratch_dir

PACK_BYTES = 2_000_000
#: A bucket gets about as many keys as this many packs hold.
PACKS_PER_BUCKET = 8
LEAST_BUCKETS = 64


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared checkpoint folder and read it from there."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dump(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def load(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def pack(df: DataFrame, by: str, pack_bytes: int = PACK_BYTES) -> DataFrame:
    """Store ``df`` as rows (pack, data): groups of rows with about ``pack_bytes`` in column ``by``.

    A longer value makes a pack of its own.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes = pc.fill_null(pc.binary_length(batch.column(by)), 0).to_numpy(zero_copy_only=False)
            part = (np.cumsum(sizes, dtype=np.int64) - sizes) // pack_bytes
            edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            for a, b in zip(edges, edges[1:]):
                data = dump(pa.Table.from_batches([batch.slice(a, b - a)]))
                yield pa.RecordBatch.from_pydict({"pack": pa.array([number], pa.int64()),
                                                  "data": pa.array([data], pa.binary())})
                number += 1

    return stored(df.mapInArrow(cut, "pack long, data binary"), "packs")


def bucket_count(packs: DataFrame) -> int:
    """Buckets grow with the packs, so that what one bucket holds stays the same."""
    return max(LEAST_BUCKETS, packs.count() // PACKS_PER_BUCKET)


def bucket_edges(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's equal share of the 64-bit range starts and ends in sorted ``keys``."""
    inner = np.arange(1, buckets, dtype=np.uint64) * np.uint64(2**64 // buckets)
    return np.concatenate([[0], np.searchsorted(keys, inner), [len(keys)]])


def _squeeze(keys: np.ndarray) -> bytes:
    """Gaps between sorted keys, byte plane by byte plane: the high planes are zeros, which shuffles compress."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unsqueeze(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def shared_keys(packs: DataFrame, keys: Callable[[pa.Table], np.ndarray], buckets: int) -> DataFrame:
    """For each pack, which of its keys another pack has too: rows (pack, bucket, reply).

    ``keys`` gives a pack's distinct 64-bit keys in ascending order. Each pack
    sends a key once, however often it holds it, so that a key which most
    documents share adds one entry per pack. ``reply`` has a bit per key sent.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data in zip(batch["pack"].to_pylist(), batch["data"]):
                yield from addressed(number, keys(load(data.as_py())), buckets).to_batches()

    return answers(packs.mapInArrow(send, KEYS))


KEYS = "bucket int, pack long, keys binary"


def addressed(pack: int, keys: np.ndarray, buckets: int) -> pa.Table:
    """A pack's keys, in ascending order, as a row for each bucket that gets some."""
    edges = bucket_edges(keys, buckets)
    full = np.flatnonzero(np.diff(edges))
    return pa.table({"bucket": pa.array(full, pa.int32()), "pack": pa.array(np.full(len(full), pack), pa.int64()),
                     "keys": pa.array([_squeeze(keys[edges[b]:edges[b + 1]]) for b in full], pa.binary())})


def answers(sent: DataFrame) -> DataFrame:
    """Which of the keys that each pack sent (``KEYS``) another pack sent too."""
    def compare(table: pa.Table) -> pa.Table:
        sent = [_unsqueeze(x.as_py()) for x in table["keys"]]
        every = np.concatenate(sent)
        order = np.argsort(every)
        ranked = every[order]
        same = ranked[1:] == ranked[:-1]
        shared = np.zeros(len(every), bool)
        shared[order[1:][same]] = True
        shared[order[:-1][same]] = True
        parts = np.split(shared, np.cumsum([len(x) for x in sent])[:-1])
        return pa.table({"pack": table["pack"], "bucket": table["bucket"],
                         "reply": pa.array([np.packbits(x).tobytes() for x in parts], pa.binary())})

    return sent.groupBy("bucket").applyInArrow(compare, "pack long, bucket int, reply binary")


def read_shared(keys: np.ndarray, replies: dict[int, bytes], buckets: int) -> np.ndarray:
    """One boolean per key of a pack, from its replies by bucket."""
    edges = bucket_edges(keys, buckets)
    shared = np.zeros(len(keys), bool)
    for b, bits in replies.items():
        a, z = edges[b], edges[b + 1]
        shared[a:z] = np.unpackbits(np.frombuffer(bits, np.uint8), count=z - a).astype(bool)
    return shared


def texts(documents: DataFrame, *more: Column) -> DataFrame:
    """Ids and whole texts as UTF-8 bytes; a null text is empty."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"), *more)


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A number for a row's id and text: repeated rows share it, other rows that reuse an id don't."""
    named, written = F.col(doc_id).cast("string"), F.col(text)
    # The hash passes over nulls, so they are marked.
    return F.xxhash64(named, named.isNull(), written, written.isNull())
