"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewatch.llm.packs import stored


def _star(pairs: DataFrame) -> DataFrame:
    """``pairs`` (node, near) with the least neighbour of each node, itself included."""
    least = pairs.groupBy("node").agg(F.min("near").alias("least"))
    return pairs.join(least, "node").withColumn("least", F.least("least", "node"))


def components(links: DataFrame) -> DataFrame:
    """The least node reachable from each linked node: rows (node, root), for nodes that aren't their own root.

    ``links`` has two columns of node ids. Nodes hand their neighbours over to
    the least one in turns: first to all larger neighbours, then to the smaller
    ones, until every component is a star around its least node. Rounds grow with
    the logarithm of a component's size. Each is written to the shared folder.
    """
    a, b = links.columns
    pairs = stored(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct(), "links")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first()
        if state == before or not state[0]:
            return pairs.withColumnRenamed("near", "root")
        before = state
        both = pairs.unionByName(pairs.select(F.col("near").alias("node"), F.col("node").alias("near")))
        outward = (_star(both).where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))
                   .where("node != near").distinct())
        inward = _star(outward)
        pairs = stored(inward.select("node", F.col("least").alias("near"))
                       .unionByName(inward.select(F.col("near").alias("node"), F.col("least").alias("near")))
                       .where("node != near").distinct(), "links")
