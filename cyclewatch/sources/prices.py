"""Equity downloads: observation payloads and staged closes.

A *download* is one (economy, series_id, downloaded_at). Its usable bars are
those with a non-NULL, non-NaN close; the trading day is the date of the
local bar time, and when two bars share a day the later one wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOWNLOAD_KEY: tuple[str, ...] = ("series_id", "downloaded_at")


def six_decimals(close: str | Column) -> Column:
    """Close written with exactly six decimals."""
    c = F.col(close) if isinstance(close, str) else close
    # This format rounds the stored binary value; "%.6f" rounds its shortest decimal form.
    return F.call_function("format_number", c, F.lit("0.000000"))


def usable_bars(bars: DataFrame) -> DataFrame:
    """Bars with a real close, with their trading day (the date of the local bar time)."""
    return bars.where(F.col("close").isNotNull() & ~F.isnan("close")).withColumn(
        "observation_date", F.to_date("ts")
    )


def _day_order(download_day: str, ts: str) -> Column:
    """BIGINT ordering (download day, bar time) for bars of one trading day.

    The time of day is read from the wall-clock fields, so the ordering does
    not depend on the session time zone; in microseconds it fits in 37 bits.
    """
    t = F.col(ts)
    whole = (F.hour(t) * 3600 + F.minute(t) * 60).cast("long") * F.lit(1_000_000)
    seconds = (F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("long")
    return F.shiftleft(F.unix_date(F.col(download_day)).cast("long"), 37) + whole + seconds


def download_closes(bars: DataFrame, keys: Sequence[str] = ("economy",)) -> DataFrame:
    """One close per download and trading day (later bar wins, copies count once)."""
    usable = usable_bars(bars).withColumn("_order", _day_order("downloaded_at", "ts"))
    return (
        usable.groupBy(*keys, *DOWNLOAD_KEY, "observation_date")
        .agg(F.max_by("close", "_order").alias("close"))
    )


def price_payloads(bars: DataFrame, keys: Sequence[str] = ("economy",)) -> DataFrame:
    """One observation payload per download: dated six-decimal closes sorted by date.

    A download without a usable close is an error: count 0, an empty array
    and NULL dates. The array is the payload of one download, whose length is
    bounded by the trading days of its history.
    """
    closes = download_closes(bars, keys)
    element = F.struct(
        F.date_format("observation_date", "yyyy-MM-dd").alias("date"), six_decimals("close").alias("value")
    )
    per_download = closes.groupBy(*keys, *DOWNLOAD_KEY).agg(F.sort_array(F.collect_list(element)).alias("obs"))
    symbols = bars.groupBy(*keys, *DOWNLOAD_KEY).agg(F.max("symbol").alias("symbol"))
    joined = symbols.join(per_download, [*keys, *DOWNLOAD_KEY], "left")
    obs = F.coalesce(F.col("obs"), F.array().cast("array<struct<date:string,value:string>>"))
    n = F.size(obs).cast("long")
    return joined.select(
        *keys,
        *DOWNLOAD_KEY,
        "symbol",
        n.alias("count"),
        F.when(n > 0, obs[0]["date"]).alias("observation_start"),
        F.when(n > 0, F.element_at(obs, -1)["date"]).alias("observation_end"),
        obs.alias("observations"),
        (n == 0).alias("error"),
    )


def stage_prices(bars: DataFrame, keys: Sequence[str] = ("economy",), by_month: bool = False,
                 with_order: bool = False) -> DataFrame:
    """Latest close per (keys, series_id, observation_date) across downloads.

    The newest download that has a usable close for the date wins; the value
    is the six-decimal text read back as DOUBLE. One hash aggregate keyed by
    date, so no single download or series lands in one task. With
    ``by_month`` the bars are hash-partitioned by (keys, month) first and the
    month is kept, so monthly aggregates downstream need no exchange. With
    ``with_order`` the winning bar's rank is kept as ``_order``, for merging results.
    """
    usable = usable_bars(bars).withColumn("_order", _day_order("downloaded_at", "ts"))
    grouping = [*keys, "series_id", "observation_date"]
    if by_month:
        usable = usable.withColumn("month", F.trunc("observation_date", "month")).repartition(*keys, "month")
        grouping = [*keys, "month", "series_id", "observation_date"]
    latest = usable.groupBy(*grouping).agg(
        F.max_by("close", "_order").alias("close"), F.max("_order").alias("_order")
    )
    return latest.select(
        *(["month"] if by_month else []),
        *keys,
        "series_id",
        "observation_date",
        six_decimals("close").cast("double").alias("value"),
        F.date_from_unix_date(F.shiftright("_order", 37).cast("int")).alias("_ingested_at"),
        *(["_order"] if with_order else []),
    )
