"""Cross-entity breadth of regime labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def regime_breadth(regime: DataFrame, kinds: Sequence[str] = ("season", "phase", "stance"),
                   keys: Sequence[str] = ("economy",)) -> DataFrame:
    """How many entities sit in each label every month, and their share.

    The grouping by (month, kind, value) pre-aggregates map-side, so its
    shuffle carries one row per label and month per task, not per entity.
    NULL labels count towards the month's entities but under no value.
    """
    pairs = [F.struct(F.lit(k).alias("kind"), F.col(k).cast("string").alias("value")) for k in kinds]
    long = regime.select(*keys, "month", F.inline(F.array(*pairs)))
    counts = long.groupBy("month", "kind", "value").agg(F.count(F.lit(1)).alias("count"))
    entities = F.sum("count").over(Window.partitionBy("month", "kind"))
    out = counts.select("month", "kind", "value", "count", entities.alias("economies"))
    return out.where(F.col("value").isNotNull()).select(
        "month", "kind", "value", F.col("count").cast("long").alias("count"),
        F.col("economies").cast("long").alias("economies"),
        (F.col("count") / F.col("economies")).alias("share"),
    )
