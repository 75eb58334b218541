"""Input tables with explicit schemas.

Each reader names its columns, so a projection downstream prunes the Parquet
scan and a filter on ``economy`` or ``series_id`` is pushed into it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cyclewatch.session import table_path

REQUEST_PARAM = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])

SERIES_FETCHES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("economy", T.StringType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("ingested_at", T.DateType()),
    T.StructField("retrieved_at", T.TimestampType()),
    T.StructField("request_params", T.ArrayType(REQUEST_PARAM)),
    T.StructField("response", T.StringType()),
    T.StructField("series_meta", T.StringType()),
])

PRICE_BARS = T.StructType([
    T.StructField("economy", T.StringType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("downloaded_at", T.DateType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("close", T.DoubleType()),
])

SERIES_CATALOG = T.StructType([
    T.StructField("section", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("id", T.StringType()),
    T.StructField("title_display", T.StringType()),
    T.StructField("pillar", T.StringType()),
    T.StructField("freq", T.StringType()),
    T.StructField("ingest", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("inputs", T.ArrayType(T.StringType())),
    T.StructField("symbol", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("rationale", T.StringType()),
])

INDICATOR_RULES = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("monitor_group", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("score_rule", T.StringType()),
    T.StructField("score_t1", T.DoubleType()),
    T.StructField("score_t2", T.DoubleType()),
    T.StructField("flag_key", T.StringType()),
    T.StructField("flag_rule", T.StringType()),
    T.StructField("flag_threshold", T.DoubleType()),
    T.StructField("ref_lines", T.StringType()),
    T.StructField("first_month", T.StringType()),
    T.StructField("clip", T.BooleanType()),
])

REGIME_LABELS = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("phase_no", T.IntegerType()),
    T.StructField("description", T.StringType()),
])

CURVE_TENORS = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("tenor_years", T.DoubleType()),
    T.StructField("tenor_label", T.StringType()),
    T.StructField("is_policy_rate", T.BooleanType()),
])

REGIME_EXPECTATIONS = T.StructType([
    T.StructField("economy", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("start_month", T.DateType()),
    T.StructField("end_month", T.DateType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "series_fetches": SERIES_FETCHES,
    "price_bars": PRICE_BARS,
    "series_catalog": SERIES_CATALOG,
    "indicator_rules": INDICATOR_RULES,
    "regime_labels": REGIME_LABELS,
    "curve_tenors": CURVE_TENORS,
    "regime_expectations": REGIME_EXPECTATIONS,
}


# Rows decoded at once from tables whose rows hold whole documents of up to several MB.
DOCUMENT_BATCHES = {"series_fetches": 8}


def _read_in_batches(spark: SparkSession, path: str, schema: T.StructType, rows: int) -> DataFrame:
    """A Parquet table decoded in batches of ``rows`` rows instead of thousands.

    A batch holds all its values at once, and thousands of response bodies are
    several hundred MB in every task. Spark takes the batch size from the session
    that opened the table, so a session of its own opens it and hands it over as a
    view; the caller's settings and the scans of other tables stay as they are.
    """
    reader = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            reader.conf.set(key, value)
    reader.conf.set("spark.sql.parquet.columnarReaderBatchSize", str(rows))
    view = f"batches_{uuid.uuid4().hex}"
    reader.read.schema(schema).parquet(path).createGlobalTempView(view)
    table = spark.table(f"global_temp.{view}")
    spark.catalog.dropGlobalTempView(view)
    return table


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` with its declared schema."""
    path = table_path(root, name)
    if name in DOCUMENT_BATCHES:
        return _read_in_batches(spark, path, SCHEMAS[name], DOCUMENT_BATCHES[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """Lazy access to the input tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
