"""Gap-free monthly panels and the calendar changes the regime rules read.

Long staged observations are pivoted per (keys, month, day) and then
aggregated per (keys, month). When the inputs arrive hash-partitioned by
(keys, month) both aggregations run without another exchange. The panel is
laid on a dense month spine per entity, so ``lag(x, k)`` over rows is the
value exactly k calendar months earlier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewatch import params as P
from cyclewatch.functions.columns import ratio_change_pct
from cyclewatch.params import RegimeParams

PANEL_COLUMNS: tuple[str, ...] = (
    "ff", "ff_bd", "y2", "y10", "baa", "claims", "usd", "sahm", "rec", "lr_ff", "sloos", "spx",
)
CHANGE_COLUMNS: tuple[str, ...] = (
    "spr", "y2ff", "ffgap", "d6_ff", "d6_10", "eq6", "dsp6", "claims3", "ff_3m_ago", "y10_3m_ago",
    "ff12", "y1012", "baa12", "usd12", "sma10", "spxgap",
)


def panel_series_ids() -> list[str]:
    """Observation series the panel reads (prices come separately)."""
    return sorted({*P.PANEL_MEAN_SERIES.values(), P.LEVEL_SERIES, P.SURVEY_SERIES, *P.SPINE_END_SERIES})


def month_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("month")


def _with_month(df: DataFrame) -> DataFrame:
    return df if "month" in df.columns else df.withColumn("month", F.trunc("observation_date", "month"))


def _latest_non_null(value: Column, day: str = "observation_date") -> Column:
    return F.max_by(value, F.when(value.isNotNull(), F.col(day)))


def monthly_observations(observations: DataFrame, keys: Sequence[str] = ("economy",)) -> DataFrame:
    """Monthly panel inputs from staged observations, one row per (keys, month).

    Means skip NULL values; ``ff_bd`` averages the policy rate over days on
    which the 10-year yield has a value; ``lr_raw`` and ``sloos_own`` are the
    latest non-NULL readings of the month; ``has_end`` marks months holding
    a spine-ending series row (NULL values count).
    """
    obs = _with_month(observations).where(F.col("series_id").isin(panel_series_ids()))
    sid = F.col("series_id")
    daily_aggs = [F.max(F.when(sid == s, F.col("value"))).alias(f"{c}_d") for c, s in P.PANEL_MEAN_SERIES.items()]
    daily_aggs += [
        F.max(F.when(sid == P.LEVEL_SERIES, F.col("value"))).alias("lr_d"),
        F.max(F.when(sid == P.SURVEY_SERIES, F.col("value"))).alias("sl_d"),
        F.max(sid.isin(list(P.SPINE_END_SERIES))).alias("end_d"),
    ]
    daily = obs.groupBy(*keys, "month", "observation_date").agg(*daily_aggs)
    monthly_aggs = [F.avg(f"{c}_d").alias(c) for c in P.PANEL_MEAN_SERIES]
    monthly_aggs += [
        F.avg(F.when(F.col("y10_d").isNotNull(), F.col("ff_d"))).alias("ff_bd"),
        _latest_non_null(F.col("lr_d")).alias("lr_raw"),
        _latest_non_null(F.col("sl_d")).alias("sloos_own"),
        F.max("end_d").alias("has_end"),
    ]
    return daily.groupBy(*keys, "month").agg(*monthly_aggs)


def monthly_equity(prices: DataFrame, keys: Sequence[str] = ("economy",), series_id: str = P.EQUITY_SERIES) -> DataFrame:
    """Month-end close of the equity index per (keys, month)."""
    px = _with_month(prices).where(F.col("series_id") == series_id)
    return px.groupBy(*keys, "month").agg(_latest_non_null(F.col("value")).alias("spx"))


MONTHLY_VALUES: tuple[str, ...] = (
    "ff", "ff_bd", "y2", "y10", "baa", "claims", "usd", "sahm", "rec", "lr_raw", "sloos_own", "spx",
)


def on_spine(monthly: DataFrame, keys: Sequence[str], start, lead_months: int = 0) -> DataFrame:
    """Lays monthly values on a dense month spine, reading ``monthly`` once.

    Each entity's spine runs from ``start`` (minus ``lead_months``) through
    its last month holding a spine-ending row (``_ends``). A window over the
    entity finds that month; the row of that month expands into the whole
    spine, every other row stands for its own month, and one grouping by
    (keys, month) merges them. The grouping and the later month windows
    reuse the entity partitioning of the window, so the monthly table is
    neither scanned twice nor shuffled again.
    """
    first = F.add_months(F.lit(start).cast("date"), -lead_months)
    end = F.max(F.when(F.col("_ends"), F.col("month"))).over(Window.partitionBy(*keys))
    marked = monthly.withColumn("_end", end).where(F.col("_end") >= F.lit(start).cast("date"))
    spread = F.when(F.col("month") == F.col("_end"), F.sequence(first, F.col("_end"), F.expr("interval 1 month")))
    rows = marked.select(
        *keys, F.col("month").alias("_own"), "_end", *MONTHLY_VALUES,
        F.explode(F.coalesce(spread, F.array(F.col("month")))).alias("month"),
    ).where((F.col("month") >= first) & (F.col("month") <= F.col("_end")))
    own = F.col("month") == F.col("_own")
    return rows.groupBy(*keys, "month").agg(*[F.max(F.when(own, F.col(c))).alias(c) for c in MONTHLY_VALUES])


def monthly_panel(observations: DataFrame, prices: DataFrame, params: RegimeParams = RegimeParams(),
                  keys: Sequence[str] = ("economy",)) -> DataFrame:
    """Gap-free monthly panel per entity, with limited and unlimited carry-forward.

    ``sahm`` and ``rec`` fill a gap from at most ``carry_limit`` months back
    (original readings only); ``lr_ff`` and ``sloos`` hold their latest
    earlier value without limit. ``sloos`` is the survey's latest reading of
    the previous month, so the spine starts one month early internally to
    pick up the reading from just before ``panel_start``.
    """
    return panel_of_months(monthly_observations(observations, keys), monthly_equity(prices, keys), params, keys)


def panel_of_months(obs_m: DataFrame, spx_m: DataFrame, params: RegimeParams = RegimeParams(),
                    keys: Sequence[str] = ("economy",)) -> DataFrame:
    """The monthly panel from already aggregated observations and equity closes."""
    monthly = obs_m.join(spx_m, [*keys, "month"], "full").withColumn(
        "_ends", F.coalesce(F.col("has_end"), F.lit(False)) | F.col("spx").isNotNull()
    )
    w = month_window(keys)
    ext = on_spine(monthly, keys, params.panel_start, lead_months=1)
    ext = ext.withColumn("sloos_prev", F.lag("sloos_own", 1).over(w))
    panel = ext.where(F.col("month") >= F.lit(params.panel_start).cast("date"))
    w_all = w.rowsBetween(Window.unboundedPreceding, 0)

    def carried(c: str) -> Column:
        return F.coalesce(F.col(c), *[F.lag(c, k).over(w) for k in range(1, params.carry_limit + 1)])

    return panel.select(
        *keys,
        "month",
        "ff",
        "ff_bd",
        "y2",
        "y10",
        "baa",
        "claims",
        "usd",
        carried("sahm").alias("sahm"),
        carried("rec").alias("rec"),
        F.last("lr_raw", ignorenulls=True).over(w_all).alias("lr_ff"),
        F.last("sloos_prev", ignorenulls=True).over(w_all).alias("sloos"),
        "spx",
    )


def panel_changes(panel: DataFrame, params: RegimeParams = RegimeParams(), keys: Sequence[str] = ("economy",)) -> DataFrame:
    """Spreads, calendar changes and the equity trend, one row per panel row.

    Any NULL operand or a zero divisor gives NULL.
    """
    w = month_window(keys)

    def ago(c: str, k: int) -> Column:
        return F.lag(c, k).over(w)

    n = params.trend_months
    trend = w.rowsBetween(1 - n, 0)
    sma = F.when(F.count("spx").over(trend) == n, F.avg("spx").over(trend))
    spread_base = F.col("ff_bd") if params.spread_source == "business_day" else F.col("ff")
    sw, pw = params.season_window, params.phase_window
    out = panel.select(
        *panel.columns,
        (F.col("y10") - spread_base).alias("spr"),
        (F.col("y2") - F.col("ff")).alias("y2ff"),
        (F.col("ff") - F.col("lr_ff")).alias("ffgap"),
        (F.col("ff") - ago("ff", sw)).alias("d6_ff"),
        (F.col("y10") - ago("y10", sw)).alias("d6_10"),
        ratio_change_pct(F.col("spx"), ago("spx", pw)).alias("eq6"),
        ((F.col("baa") - ago("baa", pw)) * F.lit(100.0)).alias("dsp6"),
        (F.col("claims") - ago("claims", 3)).alias("claims3"),
        ago("ff", 3).alias("ff_3m_ago"),
        ago("y10", 3).alias("y10_3m_ago"),
        (F.col("ff") - ago("ff", 12)).alias("ff12"),
        (F.col("y10") - ago("y10", 12)).alias("y1012"),
        (F.col("baa") - ago("baa", 12)).alias("baa12"),
        ratio_change_pct(F.col("usd"), ago("usd", 12)).alias("usd12"),
        sma.alias("sma10"),
    )
    return out.withColumn("spxgap", ratio_change_pct(F.col("spx"), F.col("sma10")))
