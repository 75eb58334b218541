"""Complete curve days and yield-curve snapshots.

A complete day is found by grouping the tenor series' staged values by
(keys, date) and comparing the distinct count with the number of tenors,
which travels with the tenor rows (a window count over the six-row tenor
table), so nothing is collected to the driver. Each complete day keeps its
yields, so the snapshots need no join back to the staged observations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SNAPSHOTS: tuple[tuple[str, int], ...] = (("now", 0), ("m6", 6), ("m12", 12))


def _tenor_ids(tenors: DataFrame) -> DataFrame:
    ids = tenors.select("series_id").distinct()
    return ids.withColumn("_n_tenors", F.count(F.lit(1)).over(Window.partitionBy()))


def complete_days_with_yields(observations: DataFrame, tenors: DataFrame, keys: Sequence[str] = ("economy",)) -> DataFrame:
    """Complete days per entity, each with its tenor yields as an array of (series_id, value)."""
    rows = observations.where(F.col("value").isNotNull()).join(_tenor_ids(tenors), "series_id", "inner")
    by_day = rows.groupBy(*keys, "observation_date").agg(
        F.count_distinct("series_id").alias("_n"),
        F.first("_n_tenors").alias("_n_tenors"),
        F.collect_list(F.struct("series_id", "value")).alias("yields"),
    )
    return by_day.where(F.col("_n") == F.col("_n_tenors")).select(*keys, "observation_date", "yields")


def complete_curve_days(observations: DataFrame, tenors: DataFrame, keys: Sequence[str] = ("economy",)) -> DataFrame:
    """Days on which every curve tenor of an entity has a non-NULL staged value."""
    return complete_days_with_yields(observations, tenors, keys).select(*keys, "observation_date")


def yield_curve(observations: DataFrame, tenors: DataFrame, keys: Sequence[str] = ("economy",),
                snapshots: Sequence[tuple[str, int]] = SNAPSHOTS) -> DataFrame:
    """Snapshots x tenors: the latest complete day, and the latest at or before N months earlier."""
    days = complete_days_with_yields(observations, tenors, keys)
    latest = F.max("observation_date").over(Window.partitionBy(*keys))
    days = days.withColumn("_c", latest)
    picks = []
    for name, back in snapshots:
        target = F.add_months("_c", -back) if back else F.col("_c")
        eligible = F.when(F.col("observation_date") <= target, F.col("observation_date"))
        picks.append(F.max_by(F.struct("observation_date", "yields"), eligible).alias(name))
    chosen = days.groupBy(*keys).agg(*picks)
    snaps = F.array(*[
        F.struct(F.lit(name).alias("snapshot"), F.lit(back).alias("months_back"), F.col(name).alias("pick"))
        for name, back in snapshots
    ])
    exploded = chosen.select(*keys, F.inline(snaps)).where(F.col("pick").isNotNull())
    points = exploded.select(*keys, "snapshot", "months_back", F.col("pick.observation_date").alias("snapshot_date"),
                             F.inline("pick.yields"))
    attrs = tenors.select("series_id", "tenor_years", "tenor_label", "is_policy_rate")
    return points.join(attrs, "series_id", "inner").select(
        *keys, "snapshot", F.col("months_back").cast("int").alias("months_back"), "snapshot_date",
        F.col("tenor_years").cast("double").alias("tenor_years"), "tenor_label", "is_policy_rate",
        F.col("value").alias("yield"),
    )


def curve_history(observations: DataFrame, tenors: DataFrame, keys: Sequence[str] = ("economy",)) -> DataFrame:
    """Shape of the curve on every complete day: level, two slopes and the 2-5-10 butterfly.

    ``level`` is the mean of all tenor yields; ``slope_3m_10y`` and
    ``slope_2y_10y`` are the 10-year yield minus the 3-month and 2-year
    yields; ``butterfly_2_5_10`` is ``2 * y5 - y2 - y10``. Tenors are found by
    their maturity in years, so any tenor table with those maturities works;
    a missing maturity gives NULL. The yields of a day stay in the group that
    found the day complete, so the shape needs no further exchange.
    """
    days = complete_days_with_yields(observations, tenors, keys)
    points = days.select(*keys, "observation_date", F.inline("yields"))
    attrs = tenors.select("series_id", F.col("tenor_years").cast("double").alias("t"))
    joined = points.join(attrs, "series_id", "inner")

    def at(years: float):
        return F.max(F.when(F.col("t") == F.lit(years), F.col("value")))

    shaped = joined.groupBy(*keys, "observation_date").agg(
        F.avg("value").alias("level"), at(0.25).alias("_y3m"), at(2.0).alias("_y2"), at(5.0).alias("_y5"),
        at(10.0).alias("_y10"),
    )
    return shaped.select(
        *keys, "observation_date", "level",
        (F.col("_y10") - F.col("_y3m")).alias("slope_3m_10y"),
        (F.col("_y10") - F.col("_y2")).alias("slope_2y_10y"),
        (F.lit(2.0) * F.col("_y5") - F.col("_y2") - F.col("_y10")).alias("butterfly_2_5_10"),
    )


def curve_points(observations: DataFrame, tenors: DataFrame, keys: Sequence[str] = ("economy",)) -> DataFrame:
    """The yield at every tenor on every complete day."""
    days = complete_days_with_yields(observations, tenors, keys).select(*keys, "observation_date", F.inline("yields"))
    attrs = tenors.select("series_id", F.col("tenor_years").cast("double").alias("tenor_years"), "tenor_label")
    return days.join(attrs, "series_id").select(*keys, "observation_date", "series_id", "tenor_years", "tenor_label",
                                                F.col("value").alias("yield"))


def cross_entity_gaps(points: DataFrame) -> DataFrame:
    """Each yield beside the median over all entities whose curve is complete on the same day.

    ``points`` comes from ``curve_points`` and is read twice, so store it first.
    Medians are aggregated before they meet the points, so no day's entities are
    gathered in one window.
    """
    peers = points.groupBy("observation_date", "series_id").agg(
        F.count(F.lit(1)).alias("economies"), F.median("yield").alias("median_yield"))
    joined = points.join(peers, ["observation_date", "series_id"])
    return joined.select(*points.columns, "economies", "median_yield",
                         (F.col("yield") - F.col("median_yield")).alias("gap"))
