"""From raw documents to token ids, in stages that each read what the one before has written.

Every stage takes (spark, docs, folder) and returns the documents it keeps, with
all their columns; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewatch.llm.contained_items import drop_leaks
from cyclewatch.llm.language import keep_known_languages
from cyclewatch.llm.packs import stored
from cyclewatch.llm.pieces import encode_texts, read_model
from cyclewatch.llm.credentials import mask_secrets
from cyclewatch.llm.simhash import keep_first_of_each
from cyclewatch.session import table_path


def tell_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told, having learned from the labelled ones."""
    return keep_known_languages(docs, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_first_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return drop_leaks(docs, spark.read.parquet(table_path(folder, "benchmark")))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials by a mask."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn texts into token ids."""
    return encode_texts(docs, read_model())


STAGES = [
    ("language", tell_language),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secrets", hide_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
