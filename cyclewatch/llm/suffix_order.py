"""Suffix dedup: drop bytes that a document shares with an earlier one.

Suffixes are ordered only through the first 50 bytes, by most-significant-digit
passes; suffixes still equal after the last pass are exactly the repeated
50-byte strings. The first digit is a string's anchor: the least hash of the
20-byte grams inside it. Equal strings have equal anchors, and neighbouring
strings mostly share one, so a whole run of them travels as one short stretch of
text. Stretches whose anchor no other document has are never sent.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewatch.llm import packs as p
from cyclewatch.llm import rolling

LENGTH = 50
GRAM = 20
#: Windows in one stretch at most, so that a reply is one 32-bit mask.
STRETCH = 32
#: Smaller packs than elsewhere, since every byte of a text starts a suffix.
PACK_BYTES = 1_000_000
NO_ID = np.iinfo(np.int64).max


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of all stretches, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


class Stretches:
    """A pack's windows of ``length`` bytes, in runs that share an anchor, ordered by anchor."""

    def __init__(self, table: pa.Table, length: int):
        self.texts = table["text"].to_pylist()
        self.ids = pc.fill_null(table["doc_id"], NO_ID).to_numpy()
        self.buffer = np.frombuffer(b"".join(self.texts), np.uint8)
        self.first = np.cumsum([0] + [len(t) for t in self.texts])
        gram = min(GRAM, length)
        if len(self.buffer) < length:
            self.start = self.size = self.doc = np.zeros(0, np.int64)
            self.anchor = self.content = np.zeros(0, np.uint64)
        else:
            hashes = rolling.of_bytes(self.buffer)
            anchor = _least(hashes.each(gram), length - gram + 1)
            of = np.repeat(np.arange(len(self.texts)), np.diff(self.first))
            at = np.flatnonzero(of[:len(anchor)] == of[length - 1:])
            new = np.ones(len(at), bool)
            new[1:] = (anchor[at[1:]] != anchor[at[:-1]]) | (of[at[1:]] != of[at[:-1]])
            head = np.flatnonzero(new)
            run = np.diff(np.append(head, len(at)))
            parts = -(-run // STRETCH)
            within = _ragged(np.zeros(len(run), np.int64), parts) * STRETCH
            start = np.repeat(at[head], parts) + within
            size = np.minimum(np.repeat(run, parts) - within, STRETCH)
            # The least hashes are all small; mixed again, they fill all buckets alike.
            anchor = rolling.mixed(anchor[start])
            order = np.argsort(anchor, kind="stable")
            self.start, self.size, self.anchor = start[order], size[order], anchor[order]
            self.doc = of[self.start]
            self.content = hashes.between(self.start, self.start + self.size + length - 1)
        self.anchors, self.which, counts = np.unique(self.anchor, return_inverse=True, return_counts=True)
        self.local = counts > 1
        # Of equal stretches in this pack, the one in the document with the least id speaks for all.
        order = np.lexsort((self.ids[self.doc], self.content, self.anchor))
        same = np.zeros(len(order), bool)
        same[1:] = (self.content[order[1:]] == self.content[order[:-1]]) & (self.anchor[order[1:]] == self.anchor[order[:-1]])
        speaker = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))] if len(order) else order
        self.speaker = np.empty(len(order), np.int64)
        self.speaker[order] = speaker

    def asking(self, shared: np.ndarray) -> np.ndarray:
        """The stretches to compare, by anchor: one of each content whose anchor occurs more than once."""
        own = self.speaker == np.arange(len(self.speaker))
        return np.flatnonzero(own & (shared | self.local)[self.which])


def earliest(ids: np.ndarray, buffer: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each suffix, the least id among suffixes with the same first ``length`` bytes.

    Most-significant-digit passes: each splits the groups that are still equal
    by their next eight bytes, and suffixes left alone in a group drop out.
    """
    # A view of the eight bytes from every position on, as one big-endian number.
    digit = np.ndarray(len(buffer) + 1, ">u8", buffer.tobytes() + bytes(8), strides=(1,))
    least, live, group = ids.copy(), np.arange(len(ids)), np.zeros(len(ids), np.int64)
    for offset in [*range(0, length - 7, 8), *([length - 8] if length % 8 and length > 8 else [])] or [0]:
        d = digit[starts[live] + offset].astype(np.uint64) >> np.uint64(8 * max(0, 8 - length))
        order = np.lexsort((d, group))
        live, d, group = live[order], d[order], group[order]
        new = np.ones(len(live) + 1, bool)
        new[1:-1] = (d[1:] != d[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(new[:-1])
        many = ~(new[:-1] & new[1:])
        live, group = live[many], group[many]
    if len(live):
        heads = np.flatnonzero(np.diff(group, prepend=-1))
        least[live] = np.repeat(np.minimum.reduceat(ids[live], heads), np.diff(np.append(heads, len(live))))
    return least


def remove_shared_suffixes(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte in a ``length``-byte string that also starts in a document with a smaller id.

    Texts are UTF-8 bytes, and strings never run from one text into the next.
    All strings are judged on the input, and overlapping ones count.

    Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs), kept (the remaining bytes) and kept_sha256. A null text is
    empty. A null id counts as larger than any other and stays null. Rows with
    the same id never remove each other's text. Other columns are ignored.
    """
    packs = p.pack(p.texts(documents), "text", PACK_BYTES)
    buckets = p.bucket_count(packs)
    first = p.shared_keys(packs, lambda table: Stretches(table, length).anchors, buckets)
    shared = p.stored(first, "shared-anchors")

    def told(right: pa.Table) -> dict[int, dict[int, bytes]]:
        replies: dict[int, dict[int, bytes]] = {0: {}, 1: {}}
        for step, bucket, reply in zip(*(right[c].to_pylist() for c in ("step", "bucket", "reply"))):
            replies[step][bucket] = reply
        return replies

    def ask(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        for number, data in zip(left["pack"].to_pylist(), left["data"]):
            own = Stretches(p.load(data.as_py()), length)
            asking = own.asking(p.read_shared(own.anchors, told(right)[0], buckets))
            edges = p.bucket_edges(own.anchor[asking], buckets)
            for b in np.flatnonzero(np.diff(edges)):
                mine = asking[edges[b]:edges[b + 1]]
                sizes = own.size[mine] + length - 1
                text = own.buffer[_ragged(own.start[mine], sizes)].tobytes()
                out.append((b, number, p.dump(pa.table({
                    "id": own.ids[own.doc[mine]], "size": own.size[mine].astype(np.uint8), "content": own.content[mine],
                    "text": pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(mine), [None, pa.py_buffer(np.append(0, np.cumsum(sizes)).astype(np.int64)), pa.py_buffer(text)])}))))
        return pa.table({"bucket": pa.array([x[0] for x in out], pa.int32()), "pack": pa.array([x[1] for x in out], pa.int64()),
                         "stretches": pa.array([x[2] for x in out], pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        sent = [p.load(x.as_py()).combine_chunks() for x in table["stretches"]]
        every = pa.concat_tables(sent)
        ids, size, content = (every[c].to_numpy() for c in ("id", "size", "content"))
        size = size.astype(np.int64)
        order = np.lexsort((ids, size, content))
        new = np.ones(len(order), bool)
        new[1:] = (content[order[1:]] != content[order[:-1]]) | (size[order[1:]] != size[order[:-1]])
        kind = np.empty(len(order), np.int64)
        kind[order] = np.cumsum(new) - 1
        one = order[new]  # the least id of each content
        text = every["text"].take(pa.array(one)).combine_chunks()
        if isinstance(text, pa.ChunkedArray):
            text = text.chunk(0)
        buffer = np.frombuffer(b"".join(text.to_pylist()), np.uint8)
        lengths = size[one] + length - 1
        windows = _ragged(np.cumsum(lengths) - lengths, size[one])
        least = earliest(np.repeat(ids[one], size[one]), buffer, windows, length)
        # Back to every stretch sent, some at a time: a bit for each of its windows that an earlier document has.
        at = (np.cumsum(size[one]) - size[one])[kind]
        masks = np.zeros(len(size), np.uint32)
        for k in range(0, len(size), 20_000):
            some = slice(k, k + 20_000)
            earlier = least[_ragged(at[some], size[some])] < np.repeat(ids[some], size[some])
            bit = _ragged(np.zeros(len(size[some]), np.int64), size[some]).astype(np.uint32)
            masks[some] = np.add.reduceat(earlier.astype(np.uint32) << bit, np.cumsum(size[some]) - size[some], dtype=np.uint32)
        parts = np.split(masks, np.cumsum([len(x) for x in sent])[:-1])
        return pa.table({"pack": table["pack"], "bucket": table["bucket"],
                         "reply": pa.array([x.tobytes() for x in parts], pa.binary())})

    def finish(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        replies = told(right)
        for data in left["data"]:
            table = p.load(data.as_py())
            own = Stretches(table, length)
            asking = own.asking(p.read_shared(own.anchors, replies[0], buckets))
            masks = np.zeros(len(own.start), np.uint32)
            edges = p.bucket_edges(own.anchor[asking], buckets)
            for b, reply in replies[1].items():
                masks[asking[edges[b]:edges[b + 1]]] = np.frombuffer(reply, np.uint32)
            masks = masks[own.speaker]
            masks[own.ids[own.doc] > own.ids[own.doc[own.speaker]]] = 0xFFFFFFFF
            at, bit = _ragged(own.start, own.size), _ragged(np.zeros(len(own.size), np.int64), own.size)
            hit = at[(np.repeat(masks, own.size) >> bit.astype(np.uint32) & np.uint32(1)).astype(bool)]
            gone = rolling.covered(hit, hit + length, len(own.buffer))
            kept, spans, removed = [], [], []
            for a, z in zip(own.first, own.first[1:]):
                mine = gone[a:z]
                kept.append(own.buffer[a:z][~mine].tobytes())
                spans.append(int(np.count_nonzero(np.diff(mine.astype(np.int8), prepend=0) == 1)))
                removed.append(int(mine.sum()))
            out.append(pa.table({
                "doc_id": table["doc_id"], "n_bytes": pa.array(np.diff(own.first), pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
                "kept": pa.array(kept, pa.binary()), "kept_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in kept])}))
        return pa.concat_tables(out)

    first = shared.withColumn("step", F.lit(0))
    second = (packs.groupBy("pack").cogroup(first.groupBy("pack")).applyInArrow(ask, "bucket int, pack long, stretches binary")
              .groupBy("bucket").applyInArrow(compare, "pack long, bucket int, reply binary")
              .withColumn("step", F.lit(1)))
    return (packs.groupBy("pack").cogroup(first.unionByName(second).groupBy("pack"))
            .applyInArrow(finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"))
