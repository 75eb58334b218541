"""Importance resampling: draw the documents that read most like a target text collection.

Words and runs of words fall into hashed buckets. How much more often a bucket
occurs in the target than among the documents is its gain, and a document's weight
is the mean gain of what it holds. Keyed noise is added to the weights, so that the
highest sums are a draw without replacement in proportion to them.

Runs are found by an expression whose matches may overlap: a text's separators are
collapsed to single spaces, and looking around keeps matches at whole words.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewatch.llm.packs import document_key, stored

RUN = 2
BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
#: Whatever isn't a digit, a letter a to z or part of a character beyond ASCII; and bytes of text taken at a time.
SEPARATORS = regex.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PART_BYTES = 1_000_000


def spans(line: bytes, words: int) -> Iterator[regex.Match]:
    """Every run of ``words`` words in a line with single spaces between words."""
    return regex.finditer(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (words - 1), line, overlapped=True)


def parts(text: bytes, run: int) -> Iterator[tuple[bytes, int]]:
    """The words of a text, some at a time; each part starts with as many words of the one before as the number says."""
    kept: list[bytes] = []
    at = 0
    while at < len(text):
        cut = SEPARATORS.search(text, at + PART_BYTES)
        end = cut.end() if cut else len(text)
        line = b" ".join([*kept, SEPARATORS.sub(b" ", text[at:end]).strip(b" ")]).rstrip(b" ")
        yield line, len(kept)
        at, kept = end, line.rsplit(b" ", run - 1)[1 - run:] if run > 1 and line else []


def features(text: bytes, run: int = RUN, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of 1 to ``run`` words. A-Z count as lower case."""
    words, found = 0, []
    for line, known in parts(text.lower(), run):
        for n in range(1, run + 1):
            hashes = np.fromiter((zlib.crc32(m[0]) for m in spans(line, n)), np.uint32)
            # Runs that lie wholly in the words repeated from the part before have been counted there.
            found.append(hashes[max(0, known - n + 1):] % buckets)
            words += len(found[-1]) if n == 1 else 0
    return words, np.concatenate(found) if found else np.zeros(0, np.uint32)


def bucket_features(texts: DataFrame, run: int = RUN, buckets: int = BUCKETS) -> DataFrame:
    """``texts`` (doc_id, text) with n_words, and the bucket of each feature as 16- or 32-bit integers in ``features``."""
    kind = np.uint16 if buckets <= 1 << 16 else np.uint32

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, found = zip(*(features(t.as_py(), run, buckets) for t in batch["text"])) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "doc_key": batch["doc_key"], "n_words": pa.array(words, pa.int64()),
                                              "features": pa.array([x.astype(kind).tobytes() for x in found], pa.binary())})

    return texts.mapInArrow(each, "doc_id long, doc_key long, n_words long, features binary")


def bucket_counts(featured: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows each bucket has. A task sends one number per bucket at most."""
    kind = np.uint16 if buckets <= 1 << 16 else np.uint32

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for x in batch["features"]:
                counts += np.bincount(np.frombuffer(x.as_buffer(), kind), minlength=buckets)
        full = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(full, pa.int32()), "n": pa.array(counts[full], pa.int64())})

    out = np.zeros(buckets, np.int64)
    for r in featured.select("features").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier each bucket is in the target: 1000 times the logarithm of the ratio, rounded down. Each bucket counts once more."""
    all_source, all_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def resample(documents: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED,
             run: int = RUN, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, by their likeness to the texts of ``target``.

    Returns one row per input row: doc_id, n_words, n_features, weight (0 without
    features), score, and rank among all that are drawn, from 1, or null. Ties go to
    the smaller doc_id, then to the lower hash of id and text; a null doc_id comes
    last. A null or empty text has no words. Whole texts count, and all rows of both
    tables do, repeated ones as often as they occur. Other columns are ignored.

    What reaches the driver is one number per bucket.
    """
    kind = np.uint16 if buckets <= 1 << 16 else np.uint32
    rows = lambda df, doc_id, key: df.select(doc_id.cast("long").alias("doc_id"), key.alias("doc_key"),
                                             F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    featured = stored(bucket_features(rows(documents, F.col("doc_id"), document_key()), run, buckets), "features")
    wanted = bucket_features(rows(target, F.lit(None), F.lit(0).cast("long")), run, buckets)
    gain = gains(bucket_counts(featured, buckets), bucket_counts(wanted, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(x.as_buffer(), kind) for x in batch["features"]]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "doc_key": batch["doc_key"], "n_words": batch["n_words"],
                "n_features": pa.array(map(len, found), pa.int64()),
                "weight": pa.array([int(gain[x].sum()) // len(x) if len(x) else 0 for x in found], pa.int64())})

    weighed = featured.mapInArrow(weigh, "doc_id long, doc_key long, n_words long, n_features long, weight long")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(key, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    return ranked(stored(scored.withColumn("eligible", F.col("n_words") >= least_words), "scores"), percent).select(
        "doc_id", "n_words", "n_features", "weight", "score", "rank")


def ranked(scored: DataFrame, percent: int) -> DataFrame:
    """``scored`` with the rank of the best ``percent`` of its eligible rows.

    Scores are whole numbers in a narrow range, so the rows above each are counted
    first; then only rows with the same score are put in order together.
    """
    counts = scored.where("eligible").groupBy("score").agg(F.count("*").alias("n"))
    down = Window.orderBy(F.desc("score"))
    above = counts.select("score", (F.sum("n").over(down) - F.col("n")).alias("above"),
                          F.floor(percent * F.sum("n").over(Window.partitionBy()) / 100).alias("drawn"))
    within = Window.partitionBy("score", "eligible").orderBy(F.asc_nulls_last("doc_id"), "doc_key")
    rank = F.col("above") + F.row_number().over(within)
    return (scored.join(above, "score", "left")
            .withColumn("rank", F.when(F.col("eligible") & (rank <= F.col("drawn")), rank)))
