"""Equity declines, and how the stance, the flags and the indicators behaved around them.

Everything here compares what the regime said with what equities or the economy
did next, over any number of economies. Windows hold one economy's days or months,
which the calendar bounds; sums over all economies are aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewatch import params as P
from cyclewatch.functions.columns import ratio_change_pct
from cyclewatch.operators.panel import month_window

#: The least fall from the peak that counts as a decline, in percent.
LEAST_FALL_PCT = 14.0
#: Flags that warn, in stage order, and the months within which a recession must follow.
WARNING_FLAGS: tuple[str, ...] = ("S1", "S2", "S3", "S4", "T1", "T2", "T3", "T4")
WARNING_MONTHS = 24
#: Months shown before and after a turning point.
AROUND_MONTHS = 6


def market_declines(prices: DataFrame, regime: DataFrame, least_fall_pct: float = LEAST_FALL_PCT,
                    series_id: str = P.EQUITY_SERIES, keys: Sequence[str] = ("economy",)) -> DataFrame:
    """Every run of days below the highest earlier close that falls far enough, and whether the stance was defensive.

    ``prices`` are staged closes. A decline lasts from its peak, the day before the
    run, to the day after it, when the peak is reached again; without such a day it
    is open. The stance and the recession months are those from the peak's month to
    the trough's. A cut counts only if it came in a month before the trough's.
    """
    days = Window.partitionBy(*keys).orderBy("observation_date")
    high = F.max("value").over(days.rowsBetween(Window.unboundedPreceding, -1))
    closes = prices.where(F.col("series_id") == series_id).select(
        *keys, "observation_date", "value", F.coalesce(F.col("value") < high, F.lit(False)).alias("_below"),
        F.lead("observation_date").over(days).alias("_next"))
    # Days below a peak follow it in the running count of days that aren't below any.
    runs = closes.withColumn("_peak", F.count_if(~F.col("_below")).over(days)).groupBy(*keys, "_peak").agg(
        F.min("observation_date").alias("peak_date"),
        F.min_by("value", "observation_date").alias("_high"),
        F.min(F.when(F.col("_below"), F.struct("value", "observation_date"))).alias("_low"),
        F.max_by("_next", "observation_date").alias("recovery_date"))
    declines = runs.select(*keys, "peak_date", F.col("_low.observation_date").alias("trough_date"), "recovery_date",
                           ratio_change_pct("_low.value", "_high").alias("depth_pct"), F.col("_low.value").alias("_trough"), "_high")
    declines = declines.where((F.col("_high") > 0) & (F.col("depth_pct") <= -least_fall_pct))

    last = F.trunc("trough_date", "month")
    months = declines.withColumn("month", F.explode(F.sequence(F.trunc("peak_date", "month"), last, F.expr("interval 1 month"))))
    beside = months.join(regime.select(*keys, "month", "stance", "rec", "spx"), [*keys, "month"], "left")
    defensive = F.col("stance") == "reduce"
    cut = F.when(defensive & (F.col("month") < last), F.col("month"))
    facts = beside.groupBy(*keys, *[c for c in declines.columns if c not in keys]).agg(
        F.coalesce(F.max(F.col("rec") == 1), F.lit(False)).alias("in_recession"), F.count_if(defensive).alias("defensive_months"),
        F.min(cut).alias("cut_month"), F.min_by("spx", cut).alias("_spx"))
    return facts.select(*keys, "peak_date", "trough_date", "recovery_date", "depth_pct", "in_recession", "defensive_months", "cut_month",
                        F.when(F.col("cut_month").isNotNull(), ratio_change_pct("_trough", "_spx")).alias("fall_after_cut_pct"))


def flag_track_record(regime: DataFrame, flags: Sequence[str] = WARNING_FLAGS, within: int = WARNING_MONTHS,
                      keys: Sequence[str] = ("economy",)) -> DataFrame:
    """For each flag, how its signals and the recessions of all entities went together.

    A signal is the first month of a run with the flag on. It is a hit if a recession
    starts in that month or the ``within`` after it, late if one is under way, open
    if the readings end too early to tell, and otherwise a false alarm. A recession
    counts as warned if the flag was on in any of the ``within`` months before it.
    """
    w = month_window(keys)
    before = F.last("rec", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    rows = regime.withColumn("_start", (F.col("rec") == 1) & before.isNotNull() & (before != 1)).withColumn(
        "_start", F.coalesce("_start", F.lit(False)))
    last_known = F.max(F.when(F.col("rec").isNotNull(), F.col("month"))).over(Window.partitionBy(*keys))
    hit, late = F.max("_start").over(w.rowsBetween(0, within)), F.coalesce(F.col("rec") == 1, F.lit(False))
    ended = F.coalesce(last_known < F.add_months("month", within), F.lit(True))
    outcome = F.when(hit, "hits").when(late, "late").when(ended, "open").otherwise("false_alarms")
    each = []
    for flag in flags:
        on = F.coalesce(F.col(f"f_{flag.lower()}"), F.lit(False))
        earliest = F.min(F.when(on, F.col("month"))).over(w.rowsBetween(-within, -1))
        each.append(F.struct(F.lit(flag).alias("flag"), (on & ~F.coalesce(F.lag(on).over(w), F.lit(False))).alias("signal"),
                             F.when(F.col("_start"), F.months_between("month", earliest)).alias("lead")))
    counted = rows.select("_start", outcome.alias("outcome"), F.array(*each).alias("_each")).select("_start", "outcome", F.inline("_each"))
    kinds = ("hits", "late", "open", "false_alarms")
    # Leads are whole months up to ``within``, so the exact median needs a count for each of them only.
    record = counted.groupBy("flag").agg(
        F.count_if("signal").alias("signals"), *[F.count_if(F.col("signal") & (F.col("outcome") == k)).alias(k) for k in kinds],
        F.count_if("_start").alias("recessions"), F.count("lead").alias("warned"), F.median("lead").alias("median_lead"))
    listing = regime.sparkSession.createDataFrame([(f,) for f in flags], "flag string")
    numbers = ("signals", *kinds, "recessions", "warned")
    return listing.join(record, "flag", "left").select("flag", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers], "median_lead")


def exact_median(rows: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """The exact median of ``value`` per group, by rank: a large group is sorted, with spilling, and never held in memory."""
    sizes = rows.where(F.col(value).isNotNull()).groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    ranked = rows.where(F.col(value).isNotNull()).select(*by, value, F.row_number().over(Window.partitionBy(*by).orderBy(value)).alias("_rank"))
    middle = (F.col("_rank") == F.ceil(F.col("_n") / 2)) | (F.col("_rank") == F.floor(F.col("_n") / 2) + 1)
    return ranked.join(sizes, list(by)).where(middle).groupBy(*by).agg(F.avg(value).alias(f"median_{value}"))


def turning_point_paths(declines: DataFrame, monitor: DataFrame, around: int = AROUND_MONTHS,
                        keys: Sequence[str] = ("economy",)) -> DataFrame:
    """How each indicator stood in the months around equity peaks and troughs, over all recovered declines.

    ``declines`` comes from ``market_declines``. ``monitor`` is read several times, so
    store it first. A reading near several turning points counts for each of them.
    """
    points = F.array(*[F.struct(F.lit(p).alias("point"), F.trunc(f"{p}_date", "month").alias("_month")) for p in ("peak", "trough")])
    near = declines.where("recovery_date IS NOT NULL").select(*keys, F.inline(points)).select(
        *keys, "point", "_month", F.explode(F.sequence(F.lit(-around), F.lit(around))).alias("month_offset"))
    near = near.select(*keys, "point", "month_offset", F.add_months("_month", F.col("month_offset")).alias("month"))
    readings = near.join(monitor.select(*keys, "month", "indicator", "value", "score"), [*keys, "month"])
    group = ["point", "indicator", "month_offset"]
    counted = readings.groupBy(*group).agg(F.count(F.lit(1)).alias("readings"), F.avg("score").alias("mean_score"))
    return counted.join(exact_median(readings, group, "value"), group, "left").select(*group, "readings", "median_value", "mean_score")
