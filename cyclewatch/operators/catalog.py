"""Catalog flattening, fetch targets and the series dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewatch import params as P

CONFIG_COLUMNS: tuple[str, ...] = (
    "series_id", "title_display", "pillar", "freq", "ingest", "role", "is_derived", "derived_from", "origin",
)
DIM_COLUMNS: tuple[str, ...] = (
    "series_id", "title_display", "title_source", "units", "units_short", "frequency_short",
    "seasonal_adjustment_short", "pillar", "role", "is_derived", "derived_from", "origin", "observation_start",
    "observation_end", "last_updated",
)
_SECTION_RANK = {"series": 0, "derived": 1, "context": 2}


def _section_rank() -> Column:
    rank = F.lit(None).cast("int")
    for name, r in _SECTION_RANK.items():
        rank = F.when(F.col("section") == name, F.lit(r)).otherwise(rank)
    return rank


def _cadence_rank(ingest: Column) -> Column:
    rank = F.lit(len(P.CADENCE_ORDER))
    for r, name in reversed(list(enumerate(P.CADENCE_ORDER))):
        rank = F.when(ingest == name, F.lit(r)).otherwise(rank)
    return rank


def required_series(catalog: DataFrame, cadence: str | None = None) -> DataFrame:
    """Series to fetch: derived entries expand to their inputs, one row per id.

    The fastest cadence wins; ties go to the first candidate (series, then
    derived inputs in list order, then context, each by position). The
    cadence filter applies after that choice. Equities are not included.
    """
    entries = catalog.where(F.col("section").isin("series", "derived", "context")).withColumn("_sec", _section_rank())
    listed = entries.where(F.col("section") != "derived").select(
        F.col("id").alias("series_id"), "ingest", F.col("section").alias("origin"), "_sec", "position",
        F.lit(0).alias("_item"),
    )
    derived = entries.where(F.col("section") == "derived").select(
        "id", "ingest", "_sec", "position", F.posexplode_outer("inputs").alias("_item", "input")
    ).where(F.col("input").isNotNull())
    derived = derived.select(
        F.col("input").alias("series_id"), "ingest", F.concat(F.lit("derived:"), F.col("id")).alias("origin"),
        "_sec", "position", "_item",
    )
    candidates = listed.unionByName(derived)
    order = F.struct(_cadence_rank(F.col("ingest")).alias("c"), F.col("_sec"), F.col("position"), F.col("_item"))
    chosen = candidates.groupBy("series_id").agg(F.min_by(F.struct("ingest", "origin"), order).alias("x"))
    out = chosen.select("series_id", "x.ingest", "x.origin")
    if cadence is not None:
        out = out.where(F.col("ingest") == cadence)
    return out


def series_config(catalog: DataFrame) -> DataFrame:
    """One configuration row per listed, derived and context entry, plus component rows.

    A component row is added for each derived input id that is not itself a
    row; it is described by the first derived entry (by position) listing it.
    """
    def text(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(""))

    entries = catalog.where(F.col("section").isin("series", "derived", "context"))
    rows = entries.select(
        F.col("id").alias("series_id"), text("title_display").alias("title_display"), text("pillar").alias("pillar"),
        text("freq").alias("freq"), text("ingest").alias("ingest"), F.col("section").alias("role"),
        F.when(F.col("section") == "derived", F.lit(1)).otherwise(F.lit(0)).alias("is_derived"),
        F.coalesce(F.array_join("inputs", "|"), F.lit("")).alias("derived_from"), text("origin").alias("origin"),
    )
    inputs = catalog.where(F.col("section") == "derived").select(
        "position", "title_display", "ingest", F.posexplode("inputs").alias("_item", "input")
    ).where(F.col("input").isNotNull())
    first = inputs.groupBy(F.col("input").alias("series_id")).agg(
        F.min_by(F.struct("title_display", "ingest"), F.struct("position", "_item")).alias("p")
    )
    listed_ids = rows.select("series_id").distinct()
    components = first.join(listed_ids, "series_id", "left_anti").select(
        "series_id",
        F.concat(F.lit("Component of "), F.coalesce(F.col("p.title_display"), F.lit(""))).alias("title_display"),
        F.lit("").alias("pillar"), F.lit("").alias("freq"),
        F.coalesce(F.col("p.ingest"), F.lit("")).alias("ingest"), F.lit("component").alias("role"),
        F.lit(0).alias("is_derived"), F.lit("").alias("derived_from"), F.lit("").alias("origin"),
    )
    return rows.unionByName(components).select(*CONFIG_COLUMNS)


def dim_series(config: DataFrame, metadata: DataFrame, entities: DataFrame,
               keys: Sequence[str] = ("economy",)) -> DataFrame:
    """Series dimension per entity: configuration rows overlaid with that entity's latest metadata.

    ``entities`` holds the distinct key values. Titles fall back to the id
    and frequencies to the catalog's.
    """
    # Every entity has every configured series: this product is the result itself.
    per_entity = entities.select(*keys).distinct().crossJoin(config)
    meta = metadata.select(
        *keys, "series_id", F.col("title").alias("_title"), "units", "units_short",
        F.col("frequency_short").alias("_freq_short"), "seasonal_adjustment_short", "observation_start",
        "observation_end", "last_updated",
    )
    joined = per_entity.join(meta, [*keys, "series_id"], "left")
    return joined.select(
        *keys, "series_id", "title_display",
        F.coalesce(F.col("_title"), F.col("series_id")).alias("title_source"),
        "units", "units_short",
        F.coalesce(F.col("_freq_short"), F.col("freq")).alias("frequency_short"),
        "seasonal_adjustment_short", "pillar", "role", "is_derived", "derived_from", "origin",
        "observation_start", "observation_end", "last_updated",
    )
