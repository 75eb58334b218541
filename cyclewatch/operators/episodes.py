"""Runs of equal labels and defensive episodes (gaps and islands).

Run boundaries come from a ``lag`` comparison and a running sum over the
month window; the run aggregate groups by (keys, run id), which the window's
partitioning by keys already satisfies, so no further exchange is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewatch.functions.columns import ratio_change_pct
from cyclewatch.operators.panel import month_window


def label_runs(regime: DataFrame, kinds: Sequence[str] = ("season", "phase", "stance"),
               keys: Sequence[str] = ("economy",)) -> DataFrame:
    """Maximal runs of consecutive months with the same non-NULL label, per kind.

    A NULL month ends a run and starts none.
    """
    pairs = [F.struct(F.lit(k).alias("kind"), F.col(k).cast("string").alias("value")) for k in kinds]
    long = regime.select(*keys, "month", F.inline(F.array(*pairs)))
    w = Window.partitionBy(*keys, "kind").orderBy("month")
    prev = F.lag("value").over(w)
    starts = long.withColumn("_start", (F.col("value").isNotNull() & ~prev.eqNullSafe(F.col("value"))).cast("int"))
    runs = starts.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        runs.where(F.col("value").isNotNull())
        .groupBy(*keys, "kind", "_run")
        .agg(F.first("value").alias("value"), F.min("month").alias("start_month"),
             F.max("month").alias("end_month"), F.count(F.lit(1)).alias("months"))
        .select(*keys, "kind", "value", "start_month", "end_month", "months")
    )


def stance_episodes(regime: DataFrame, state: str = "reduce", keys: Sequence[str] = ("economy",)) -> DataFrame:
    """One row per maximal run of ``state`` months with entry/exit prices, return and drawdown.

    The exit row is the month right after the run; it counts in the
    drawdown but not in the length. A run reaching the last month is open.
    """
    w = month_window(keys)
    in_state = F.coalesce(F.col("stance") == state, F.lit(False))
    marked = regime.select(
        *keys, "month", "spx", in_state.alias("_in"),
        F.lead("month").over(w).alias("_next_month"),
        F.lead("spx").over(w).alias("_next_spx"),
        F.lag(in_state).over(w).alias("_prev_in"),
    )
    marked = marked.withColumn("_start", (F.col("_in") & ~F.coalesce("_prev_in", F.lit(False))).cast("int"))
    marked = marked.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = marked.where("_in").groupBy(*keys, "_run").agg(
        F.min("month").alias("start_month"),
        F.count(F.lit(1)).alias("months"),
        F.min_by("spx", "month").alias("spx_in"),
        F.max_by("_next_month", "month").alias("exit_month"),
        F.max_by("_next_spx", "month").alias("spx_out"),
        F.min("spx").alias("_low"),
    )
    low = F.least(F.col("_low"), F.col("spx_out"))
    entry_ok = F.col("spx_in").isNotNull() & (F.col("spx_in") != 0)
    return runs.select(
        *keys,
        "start_month",
        "exit_month",
        "months",
        "spx_in",
        "spx_out",
        ratio_change_pct(F.col("spx_out"), F.col("spx_in")).alias("spx_change_pct"),
        F.when(entry_ok, ratio_change_pct(low, F.col("spx_in"))).alias("worst_drawdown_pct"),
        F.col("exit_month").isNull().alias("is_open"),
    )


def episode_stats(episodes: DataFrame, keys: Sequence[str] = ("economy",)) -> DataFrame:
    """Per-entity summary of episodes: count, open ones, defensive months, mean return, worst drawdown."""
    return episodes.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("episodes"),
        F.sum(F.col("is_open").cast("long")).alias("open_episodes"),
        F.sum("months").cast("long").alias("defensive_months"),
        F.avg("spx_change_pct").alias("mean_change_pct"),
        F.min("worst_drawdown_pct").alias("worst_drawdown_pct"),
    )
