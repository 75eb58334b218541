"""The operators applied to whole tables: functions of (spark, folder of Parquet tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewatch.llm import (archive, ball_tree, contained_items, credentials, language, perspectives, pieces, repeated_windows,
                            resampling, simhash, suffix_order, wavelet)
from cyclewatch.session import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each certain kind, and the positions of all findings."""
    kinds = F.array(*map(F.lit, credentials.BASE))
    base = F.filter("secrets", lambda s: F.array_contains(kinds, s["kind"]))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return credentials.scan_secrets(_table(spark, folder, "documents")).select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in credentials.BASE],
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the group of near-duplicates that it belongs to."""
    return simhash.near_duplicates(_table(spark, folder, "documents")).select("doc_id", "fingerprint", "component_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC bundles, and report each record as read back from them."""
    index = archive.write_archive(_table(spark, folder, "pages"))
    return archive.read_archive(index, payloads=False).drop("payload")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the largest inner products for every vector whose id is divisible by 20."""
    return ball_tree.top_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them by a checksum of the id."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    model = language.learn(documents.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), language.language(model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in SentencePiece ids, with merge-dropout, and whether they decode to the same text."""
    return pieces.encode_texts(_table(spark, folder, "documents"), pieces.read_model())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the words that stay when passages of 35 words that occur more than once go."""
    return (repeated_windows.remove_repeated_windows(_table(spark, folder, "documents"))
            .select("doc_id", "n_words", "n_removed", "kept_sha256"))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains."""
    return contained_items.contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).drop("doc_key")


def shared_suffixes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the bytes that stay when strings of 50 bytes that an earlier document has go."""
    return (suffix_order.remove_shared_suffixes(_table(spark, folder, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation, rendered from the side of each of its speakers."""
    return perspectives.rotate_perspectives(_table(spark, folder, "conversations"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to wavelet files, and report each document as read back from them."""
    index = wavelet.write_tokens(_table(spark, folder, "documents"), wavelet.read_tokenizer())
    return wavelet.read_tokens(index, tokens=False).drop("tokens")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its likeness to the benchmark's texts, and its rank among the quarter that is drawn."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).drop("n_words")
