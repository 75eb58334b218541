"""Substring dedup: drop the words of passages that occur more than once."""

from __future__ import annotations

import hashlib
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewatch.llm import packs as p
from cyclewatch.llm import rolling

WINDOW = 35
#: In much longer windows of few words, some orders of the words have equal rolling hashes for any base.
LONGEST = 1000


class Windows:
    """Every window of a pack's texts: its first word, and two independent hashes of its words."""

    def __init__(self, table: pa.Table, width: int):
        self.words = [t.split() for t in table["text"].to_pylist()]
        self.first = np.append(0, np.cumsum([len(w) for w in self.words]))
        count = int(self.first[-1])
        digests = b"".join(map(xxhash.xxh3_128_digest, chain.from_iterable(self.words)))
        each = np.frombuffer(digests, np.uint64).reshape(-1, 2)
        at = np.arange(max(0, count - width + 1))
        of = np.repeat(np.arange(len(self.words)), np.diff(self.first))
        self.at = at[of[at] == of[at + width - 1]] if len(at) else at
        self.hash, self.other = (rolling.Rolling(each[:, k]).each(width)[self.at] if len(at) else np.zeros(0, np.uint64) for k in (0, 1))


def _repeated(hashes: np.ndarray, replies: dict[int, bytes], buckets: int) -> np.ndarray:
    """Which windows another one equals by one hash, in this pack or, as the replies tell, in another."""
    own, where, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return ((counts > 1) | p.read_shared(own, replies, buckets))[where]


def remove_repeated_windows(documents: DataFrame, width: int = WINDOW) -> DataFrame:
    """Remove every word in a window of ``width`` words that also starts anywhere else.

    Words are runs of characters other than ASCII white space, unchanged. Every
    window of every text gets a Rabin-Karp hash. Spark deals the hashes out by
    value and counts them. The windows that seem to occur more than once, in one text
    or in several, are counted again by a second, independent hash. Those that are
    left are merged into maximal intervals, which go. All windows are judged on the
    input; they count as equal if both hashes, 128 bits, are.

    Returns one row per input row: doc_id, n_words, n_removed, text (the kept
    words, joined by one space), kept_sha256 and removed (the intervals of word
    positions, end exclusive). A null or empty text has no words; a repeated row
    repeats its windows, so all its copies lose them; a null id stays null.
    Other columns are ignored.
    """
    if not 0 < width <= LONGEST:
        raise ValueError(f"width must be from 1 to {LONGEST}")
    packs = p.pack(p.texts(documents), "text")
    buckets = p.bucket_count(packs)
    first = p.stored(p.shared_keys(packs, lambda table: np.unique(Windows(table, width).hash), buckets), "shared-windows")

    def told(right: pa.Table) -> list[dict[int, bytes]]:
        replies: list[dict[int, bytes]] = [{}, {}]
        for step, bucket, reply in zip(*(right[c].to_pylist() for c in ("step", "bucket", "reply"))):
            replies[step][bucket] = reply
        return replies

    def ask(left: pa.Table, right: pa.Table) -> pa.Table:
        """The second hashes of the windows that seem to be repeated."""
        out = []
        for number, data in zip(left["pack"].to_pylist(), left["data"]):
            own = Windows(p.load(data.as_py()), width)
            out.append(p.addressed(number, np.unique(own.other[_repeated(own.hash, told(right)[0], buckets)]), buckets))
        return pa.concat_tables(out)

    def finish(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        replies = told(right)
        for data in left["data"]:
            table = p.load(data.as_py())
            own = Windows(table, width)
            first, likely = own.first, _repeated(own.hash, replies[0], buckets)
            repeated = own.at[likely][_repeated(own.other[likely], replies[1], buckets)]
            gone = rolling.covered(repeated, repeated + width, int(first[-1]))
            kept, spans, removed = [], [], []
            for k, words in enumerate(own.words):
                mine = gone[first[k]:first[k + 1]]
                edges = np.flatnonzero(np.diff(mine.astype(np.int8), prepend=0, append=0)).tolist()
                for a, b in zip(edges[-2::-2], edges[::-2]):
                    del words[a:b]
                kept.append(b" ".join(words))
                spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
                removed.append(int(mine.sum()))
            out.append(pa.table({
                "doc_id": table["doc_id"], "n_words": pa.array(np.diff(first), pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "text": pa.array(kept, pa.binary()).view(pa.string()),
                "kept_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in kept]),
                "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))}))
        return pa.concat_tables(out)

    first = first.withColumn("step", F.lit(0))
    second = p.answers(packs.groupBy("pack").cogroup(first.groupBy("pack")).applyInArrow(ask, p.KEYS)).withColumn("step", F.lit(1))
    return (packs.groupBy("pack").cogroup(first.unionByName(second).groupBy("pack"))
            .applyInArrow(finish, "doc_id long, n_words long, n_removed long, text string, kept_sha256 string, "
                                  "removed array<struct<start: int, end: int>>"))
