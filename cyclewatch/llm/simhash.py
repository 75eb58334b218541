"""SimHash near-dedup: link texts whose 64-bit fingerprints differ in a few bits.

Fingerprints that differ in at most ``d`` bits agree in at least ``8 - d`` of
their eight bytes, each at its own position. An inverted index by positional
bytes therefore brings every such pair together; pairs with too few shared bytes
are dropped by count before their bits are compared. Posting lists of a single
byte would each hold 1/256 of all fingerprints, so a posting's key is made of
three positions. The triples are chosen such that any ``8 - d`` positions contain
one of them, so that no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewatch.llm.components import components
from cyclewatch.llm.packs import document_key, stored, texts

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Fingerprints compared at a time; longer posting lists are compared block by block.
BLOCK = 2048


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> bytes:
    """Majority bits of the XXH64 hashes of all shingles; zero for a text without words."""
    parts = text.lower().split()
    if not parts:
        return bytes(8)
    line = b" ".join(parts)
    ends = np.cumsum([len(w) + 1 for w in parts])
    starts = (np.append(0, ends[:-1])).tolist()
    ends = (ends[min(words, len(parts)) - 1:] - 1).tolist()
    ones = np.zeros(64, np.int64)
    for k in range(0, len(ends), 1 << 16):
        hashes = b"".join(map(xxhash.xxh64_digest, (line[a:b] for a, b in zip(starts[k:k + (1 << 16)], ends[k:k + (1 << 16)])), repeat(SEED)))
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * ones > len(ends)).tobytes()


def fingerprints(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (doc_id, doc_key, fingerprint as a signed 64-bit number)."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = b"".join(fingerprint(t.as_py(), words) for t in batch["text"])
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "doc_key": batch["doc_key"],
                                              "fingerprint": pa.array(np.frombuffer(marks, ">i8").astype(np.int64))})

    return texts(documents, document_key().alias("doc_key")).mapInArrow(each, "doc_id long, doc_key long, fingerprint long")


def key_positions(shared: int) -> list[tuple[int, ...]]:
    """Position groups of up to three bytes such that any ``shared`` of the eight positions contain one."""
    left = set(combinations(range(8), shared))
    groups = list(combinations(range(8), min(3, shared)))
    chosen = []
    while left:
        best = max(groups, key=lambda g: sum(set(g) <= set(x) for x in left))
        chosen.append(best)
        left = {x for x in left if not set(best) <= set(x)}
    return chosen


def spanning_links(marks: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints within ``max_bits`` of each other, fewer than there are fingerprints."""
    out, rest = [], marks
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            differing = rest ^ one
            likely = np.flatnonzero((differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1) >= 8 - max_bits)
            near = likely[np.bitwise_count(differing[likely]) <= max_bits]
            if len(near):
                found = rest[near]
                out += [(int(one), int(x)) for x in found]
                reached += list(found)
                rest = np.delete(rest, near)
    return out


def near_links(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough to connect all that differ in ``max_bits`` or fewer."""
    if not 0 < max_bits < 8:
        raise ValueError("max_bits must be from 1 to 7, so that near fingerprints share a whole byte")
    keys = []
    for k, places in enumerate(key_positions(8 - max_bits)):
        mask = sum(0xFF << 8 * x for x in places)
        keys.append(F.struct(F.lit(k).alias("part"), F.col("mark").bitwiseAND(F.lit(mask - 2**64 * (mask >> 63))).alias("bytes")))
    postings = marks.select("mark", F.explode(F.array(*keys)).alias("key")).select("mark", "key.*")
    lists = postings.groupBy("part", "bytes").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    blocks = (postings.join(lists, ["part", "bytes"]).withColumn("parts", parts)
              .withColumn("own", F.pmod(F.xxhash64("mark"), "parts").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .groupBy("part", "bytes", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
              .agg(F.collect_list("mark").alias("marks")).where(F.size("marks") > 1))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [x for marks in batch["marks"] for x in spanning_links(marks.values.to_numpy().view(np.uint64), max_bits)]
            a, b = np.array(links, np.uint64).reshape(-1, 2).astype(np.int64).T
            yield pa.RecordBatch.from_pydict({"a": pa.array(a), "b": pa.array(b)})

    return blocks.select("marks").mapInArrow(link, "a long, b long")


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by ``max_bits`` or fewer differing bits.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case; shingles of ``words`` words count as often as they occur. A shorter
    text is one shingle. Texts that are null, empty or blank have fingerprint zero
    and are linked like any other.

    Returns one row per input row: doc_id, fingerprint (16 hex digits), component_id,
    the least doc_id that can be reached by links, doc_key (see
    ``packs.document_key``) and first_key, that of the group's first document. A null
    id is never the least, unless its whole group has none. Other columns are ignored.
    """
    marked = stored(fingerprints(documents, words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "doc_key"))
    firsts = marked.groupBy(F.col("fingerprint").alias("mark")).agg(first.alias("first"))
    roots = components(near_links(firsts.select("mark"), max_bits))
    groups = (firsts.join(roots.withColumnRenamed("node", "mark"), "mark", "left")
              .withColumn("root", F.coalesce("root", "mark")))
    named = (groups.join(groups.groupBy("root").agg(F.min("first").alias("least")), "root")
             .select(F.col("mark").alias("fingerprint"), F.col("least.doc_id").alias("component_id"), F.col("least.doc_key").alias("first_key")))
    return (marked.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "doc_key", "first_key"))


def keep_first_of_each(documents: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` with one row of each group of near-duplicates, that with the least id; its columns stay as they are."""
    firsts = near_duplicates(documents, words, max_bits).where("doc_key = first_key").select("doc_key").distinct()
    # The row is kept in one column, so that its own names can't clash with the key's.
    keyed = documents.select(F.struct("*").alias("document"), document_key().alias("doc_key"))
    # A row that is repeated as a whole is one document.
    return keyed.dropDuplicates(["doc_key"]).join(stored(firsts, "firsts"), "doc_key", "left_semi").select("document.*")
