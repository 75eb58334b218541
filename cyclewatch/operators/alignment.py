"""Calendars, backward as-of alignment, derived series, monthly resampling and
the observation fact.

Spark has no as-of join, so alignment is expressed as a pivot onto the shared
calendar followed by ``last(value, ignorenulls)`` over a running frame per
entity: one exchange, no range join, no correlated scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewatch import params as P


def observation_calendar(observations: DataFrame, ids: Sequence[str] = P.DERIVED_INPUTS,
                         keys: Sequence[str] = ("economy",)) -> DataFrame:
    """Dates on which at least one listed series has a non-NULL staged value."""
    return (
        observations.where(F.col("series_id").isin(list(ids)) & F.col("value").isNotNull())
        .select(*keys, "observation_date")
        .distinct()
    )


def asof_align(observations: DataFrame, ids: Sequence[str] = P.DERIVED_INPUTS,
               keys: Sequence[str] = ("economy",)) -> DataFrame:
    """Each calendar date with every listed series' latest non-NULL value on or before it.

    The calendar is the union of the listed series' non-NULL dates, so the
    pivot below produces exactly one row per calendar date; the running
    ``last`` then carries each series forward without an age limit.
    The series filter comes first, so it reaches the scan.
    """
    ids = list(ids)
    sid = F.col("series_id")
    rows = observations.where(sid.isin(ids) & F.col("value").isNotNull())
    on_day = rows.groupBy(*keys, "observation_date").agg(
        *[F.max(F.when(sid == s, F.col("value"))).alias(s) for s in ids]
    )
    w = Window.partitionBy(*keys).orderBy("observation_date").rowsBetween(Window.unboundedPreceding, 0)
    return on_day.select(*keys, "observation_date", *[F.last(s, ignorenulls=True).over(w).alias(s) for s in ids])


def derive_series(aligned: DataFrame,
                  formulas: Mapping[str, Sequence[tuple[str, float]]] = P.DERIVED_FORMULAS,
                  keys: Sequence[str] = ("economy",)) -> DataFrame:
    """Signed sums of aligned inputs, one row per date and derived series where all inputs are known."""
    parts = []
    for name, terms in formulas.items():
        total = None
        known = F.lit(True)
        for input_id, coeff in terms:
            term = F.col(input_id) * F.lit(float(coeff))
            total = term if total is None else total + term
            known = known & F.col(input_id).isNotNull()
        parts.append(F.struct(F.lit(name).alias("series_id"), F.when(known, total).alias("value")))
    out = aligned.select(*keys, "observation_date", F.inline(F.array(*parts)))
    return out.where(F.col("value").isNotNull()).select(*keys, "series_id", "observation_date", "value")


def resample_monthly(observations: DataFrame, keys: Sequence[str] = ("economy",)) -> DataFrame:
    """Monthly mean, month-end value and count of every series' non-NULL values."""
    rows = observations.where(F.col("value").isNotNull()).withColumn("month", F.trunc("observation_date", "month"))
    return rows.groupBy(*keys, "series_id", "month").agg(
        F.avg("value").alias("mean_value"),
        F.max_by("value", "observation_date").alias("last_value"),
        F.count("value").alias("n"),
    )


def recession_months(observations: DataFrame, recession_id: str = P.RECESSION_SERIES,
                     keys: Sequence[str] = ("economy",)) -> DataFrame:
    """Months whose first day has a recession indicator of 1, one row per (keys, month)."""
    day = F.col("observation_date")
    marks = observations.where((F.col("series_id") == recession_id) & (F.col("value") == 1)
                               & (day == F.trunc(day, "month")))
    return marks.select(*keys, day.alias("month")).distinct()


def all_observations(observations: DataFrame, derived: DataFrame, keys: Sequence[str] = ("economy",)) -> DataFrame:
    """Non-NULL staged values and the derived series."""
    cols = [*keys, "series_id", "observation_date", "value"]
    return observations.where(F.col("value").isNotNull()).select(*cols).unionByName(derived.select(*cols))


def fct_observations(observations: DataFrame, derived: DataFrame, recessions: DataFrame, history_start,
                     keys: Sequence[str] = ("economy",)) -> DataFrame:
    """Observation fact: non-NULL staged values plus derived rows, tagged.

    ``recessions`` holds the (keys, month) in recession, each once. The
    planner broadcasts it while it is small, and then the observations are
    not moved for the flag; no row is dropped.
    """
    rows = all_observations(observations, derived, keys).withColumn("month", F.trunc("observation_date", "month"))
    tagged = rows.join(recessions.withColumn("_in", F.lit(True)), [*keys, "month"], "left")
    return tagged.select(
        *keys, "series_id", "observation_date", "value",
        F.coalesce("_in", F.lit(False)).alias("is_recession"),
        (F.col("observation_date") >= F.lit(history_start).cast("date")).alias("in_display_window"),
    )
