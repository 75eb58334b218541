"""Benchmark decontamination: find short test items inside long documents.

An item is contained if a document has at least 80 % of its five-word shingles.
Items are partitioned by size. Each is indexed by its MinHash sketch, its
shingles with the smallest hashes, and the partition's upper size bound sets how
many: so many that a document containing the item must have some of them.
Documents that have enough of an item's sketch are compared with it exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewatch.llm.packs import document_key, stored

WORDS = 5
CONTAINMENT = 0.8
#: Sketch entries that a containing document has at the very least.
LEAST_MATCHES = 3


def _words(text: str) -> Column:
    """Runs of letters and digits in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: str, length: int, of: Callable[[Column], Column]) -> Column:
    """``of`` each run of ``length`` words; of all words if there are fewer; none without words."""
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - (length - 1)))
    return F.when(F.size(words) > 0, F.transform(starts, lambda i: of(F.slice(words, i, length)))).otherwise(F.array())


def _sketches(items: DataFrame, words: int, containment: float) -> DataFrame:
    """The index: rows (hash, item, least), with the matches that a containing document has at least."""
    hashes = F.array_sort(F.array_distinct(_shingles("codes", words, lambda s: F.xxhash64(s))))
    missing = lambda n: F.floor((1 - containment) * n + 1e-9).cast("int")
    return (items.select("item", F.transform(_words("item_text"), lambda w: F.xxhash64(w)).alias("codes"))
            .select("item", hashes.alias("hashes")).withColumn("n", F.size("hashes")).where("n > 0")
            .withColumn("largest", F.pow(F.lit(2), F.floor(F.log2("n")) + 1) - 1)
            .withColumn("sketch", F.slice("hashes", 1, missing(F.col("largest")) + LEAST_MATCHES))
            .select("item", (F.size("sketch") - missing(F.col("n"))).alias("least"), F.explode("sketch").alias("hash")))


def contained_items(documents: DataFrame, benchmark: DataFrame, words: int = WORDS,
                    containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Words are runs of letters and digits in lower case. ``containment`` is the
    share of an item's distinct shingles that the document has. An item with
    fewer than ``words`` words is only found in a document of just these words.
    Null and empty texts contain nothing and are contained nowhere.

    Returns doc_id, item_id, n_shingles, n_shared, containment and doc_key (see
    ``packs.document_key``). Repeated documents each have their own rows; items that
    repeat both id and text count once. Other columns are ignored.
    """
    items = stored(benchmark.select("item_id", F.col("text").alias("item_text")).distinct()
                   .withColumn("item", document_key("item_id", "item_text")), "items")
    index = stored(_sketches(items, words, containment), "item-index")
    # The index was written, so Spark knows its size: it is broadcast only if it is small.
    hashed = (documents.select(document_key().alias("doc_key"), F.transform(_words("text"), lambda w: F.xxhash64(w)).alias("codes"))
              .select("doc_key", F.explode(_shingles("codes", words, lambda s: F.xxhash64(s))).alias("hash")))
    likely = stored(hashed.join(index, "hash").distinct().groupBy("doc_key", "item", "least").agg(F.count("*").alias("n"))
                    .where("n >= least").select("doc_key", "item"), "likely-leaks")
    phrases = lambda text: F.array_distinct(_shingles(text, words, lambda s: F.array_join(s, " ")))
    # Only documents with a likely leak have their texts cut up again.
    pairs = (documents.select("doc_id", "text", document_key().alias("doc_key")).join(likely, "doc_key")
             .join(items, "item").withColumn("doc_words", _words("text")).withColumn("item_words", _words("item_text"))
             .select("doc_id", "item_id", "doc_key", phrases("item_words").alias("wanted"), phrases("doc_words").alias("there")))
    # Written before it is filtered: else the comparison would move into the join, and be made anew for every word.
    compared = stored(pairs.select("doc_id", "item_id", F.size("wanted").alias("n_shingles"),
                                   F.size(F.array_intersect("wanted", "there")).alias("n_shared"), "doc_key"), "compared-items")
    return (compared.withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
            .where(F.col("containment") >= containment - 1e-9)
            .select("doc_id", "item_id", "n_shingles", "n_shared", "containment", "doc_key"))


def drop_leaks(documents: DataFrame, benchmark: DataFrame, words: int = WORDS,
               containment: float = CONTAINMENT) -> DataFrame:
    """``documents`` without the rows that contain a benchmark item; all columns stay as they are."""
    leaks = stored(contained_items(documents, benchmark, words, containment).select("doc_key").distinct(), "leaks")
    return documents.join(leaks, document_key() == leaks["doc_key"], "left_anti")
