"""Partitioned Parquet writes without a file per task and partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cyclewatch.session import scratch_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` once to the shared checkpoint folder and reads it from there.

    Unlike a checkpoint, the table keeps column pruning and filter pushdown,
    and the planner knows its measured size.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], order_by: Sequence[str] = (),
                      dynamic: bool = False) -> None:
    """Writes ``df`` partitioned by ``partition_by`` with few files per partition.

    Rows are first range-partitioned on the partition columns and then
    ``order_by``: each task holds a contiguous slice of partition values, so
    it opens files for only one or two of them, while a partition value that
    holds a large share of rows still spreads over several tasks, because
    the range bounds are sampled from the data.
    """
    ranged = df.repartitionByRange(*partition_by, *order_by).sortWithinPartitions(*partition_by, *order_by)
    # Stated either way, so that a full rewrite drops values that the data no longer has.
    (ranged.write.mode("overwrite").partitionBy(*partition_by)
     .option("partitionOverwriteMode", "dynamic" if dynamic else "static").parquet(path))


def read_partitioned(spark: SparkSession, path: str, partition_by: Sequence[str] = ("economy",)) -> DataFrame:
    """Reads a table back with its partition columns as text and first.

    Spark infers their types from folder names, which would turn ``01`` into a
    number, and puts them last. Tables without such folders are read as they are.
    """
    found = spark.read.parquet(path)
    schema = T.StructType([T.StructField(f.name, T.StringType() if f.name in partition_by else f.dataType)
                           for f in found.schema.fields])
    table = spark.read.schema(schema).parquet(path)
    if found.columns[-len(partition_by):] != list(partition_by):
        return table
    return table.select(*partition_by, *[c for c in table.columns if c not in partition_by])
