"""Season, phase, signal flags and the stance walk.

All windows share one partitioning (the entity keys) and one ordering
(month), so the whole classification runs in a single pass after one
exchange. The stance is a genuinely sequential state machine (``reduce`` and
``restore`` can alternate on identical inputs), so it is folded per entity
with the JVM-side ``aggregate`` higher-order function over the entity's
months in order. Its input is one small struct per month: the fold is
bounded by the calendar length of the panel, never by data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewatch.operators.panel import month_window
from cyclewatch.params import RegimeParams

FLAG_COLUMNS: tuple[str, ...] = ("f_s1", "f_s2", "f_s3", "f_s4", "f_t1", "f_t2", "f_t3", "f_t4", "f_h1", "f_h2", "f_h3")

REGIME_COLUMNS: tuple[str, ...] = (
    "month", "season", "season_carried", "lvl", "slp", "d6_ff", "d6_10", "phase", "eq6", "dsp6", "stance",
    "n_s", "n_t", "n_h", "s24", *FLAG_COLUMNS,
    "ff", "y2", "y10", "baa", "spx", "sma10", "spxgap", "spr", "y2ff", "ffgap", "claims3", "ff12", "y1012",
    "baa12", "usd12", "sahm", "sloos", "lr_ff", "claims", "rec", "ff_3m_ago", "y10_3m_ago", "in_display_window",
)


def season_reading(d6_ff: Column, d6_10: Column, gate: float) -> Column:
    """Quadrant of the level and slope of the rate moves; NULL when quiet or unknown."""
    lvl = (d6_ff + d6_10) / F.lit(2.0)
    slp = d6_10 - d6_ff
    quiet = (F.abs(d6_ff) < F.lit(gate)) & (F.abs(d6_10) < F.lit(gate))
    return (
        F.when(lvl.isNull() | slp.isNull() | quiet, F.lit(None).cast("string"))
        .when((lvl >= 0) & (slp >= 0), "spring")
        .when(lvl >= 0, "summer")
        .when(slp >= 0, "winter")
        .otherwise("autumn")
    )


def with_season(changes: DataFrame, params: RegimeParams = RegimeParams(), keys: Sequence[str] = ("economy",)) -> DataFrame:
    """Adds the season, held through quiet months; ``season_carried`` marks held months."""
    w_all = month_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    df = changes.select(
        "*",
        ((F.col("d6_ff") + F.col("d6_10")) / F.lit(2.0)).alias("lvl"),
        (F.col("d6_10") - F.col("d6_ff")).alias("slp"),
        season_reading(F.col("d6_ff"), F.col("d6_10"), params.season_gate).alias("_reading"),
    ).withColumn("season", F.last("_reading", ignorenulls=True).over(w_all))
    carried = F.col("_reading").isNull() & F.col("season").isNotNull()
    return df.withColumn("season_carried", carried).drop("_reading")


def phase_reading(eq6: Column, dsp6: Column) -> Column:
    """Quadrant of the equity change and the credit-spread change."""
    return (
        F.when(eq6.isNull() | dsp6.isNull(), F.lit(None).cast("string"))
        .when((eq6 > 0) & (dsp6 < 0), "riskon")
        .when(eq6 > 0, "leverage")
        .when(dsp6 < 0, "repair")
        .otherwise("riskoff")
    )


def confirm_label(df: DataFrame, reading: str, n: int, keys: Sequence[str], out: str) -> DataFrame:
    """Debounce: a reading takes effect when it equals the previous n-1 non-NULL readings.

    Missing earlier readings count as agreement, and NULL months neither break
    nor extend a streak. The confirmed label then holds until replaced.
    """
    w = month_window(keys)
    r = F.col(reading)
    agree = F.lit(True)
    for i in range(1, n):
        prev = F.expr(f"lag(`{reading}`, {i}) IGNORE NULLS").over(w)
        agree = agree & (prev.isNull() | (prev == r))
    confirmed = F.when(r.isNotNull() & agree, r)
    w_all = w.rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn("_confirmed", confirmed).withColumn(
        out, F.last("_confirmed", ignorenulls=True).over(w_all)
    ).drop("_confirmed")


def flag_columns(params: RegimeParams = RegimeParams()) -> list[Column]:
    """The eleven threshold flags. S2 and S3 stay NULL on a missing operand; the rest are false."""
    def off_if_null(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    phase = F.col("phase")
    return [
        off_if_null(F.col("spr") < 0).alias("f_s1"),
        F.when(F.col("lr_ff").isNotNull() & F.col("ff").isNotNull(), F.col("ff") > F.col("lr_ff")).alias("f_s2"),
        F.when(F.col("sloos").isNotNull(), F.col("sloos") > 0).alias("f_s3"),
        off_if_null(phase == "leverage").alias("f_s4"),
        off_if_null(phase == "riskoff").alias("f_t1"),
        off_if_null(F.col("y2ff") < 0).alias("f_t2"),
        off_if_null(F.col("sahm") >= F.lit(params.sahm_level)).alias("f_t3"),
        off_if_null(F.col("spx") < F.col("sma10")).alias("f_t4"),
        off_if_null(phase == "repair").alias("f_h1"),
        off_if_null(F.col("claims3") < 0).alias("f_h2"),
        off_if_null(F.col("spx") > F.col("sma10")).alias("f_h3"),
    ]


def _count_on(cols: Sequence[str]) -> Column:
    total = F.lit(0)
    for c in cols:
        total = total + F.coalesce(F.col(c).cast("int"), F.lit(0))
    return total.cast("int")


def with_flags(df: DataFrame, params: RegimeParams = RegimeParams()) -> DataFrame:
    """Adds f_s1..f_h3 and the per-stage counts n_s, n_t, n_h (NULL counts as 0)."""
    flagged = df.select("*", *flag_columns(params))
    return flagged.select(
        "*",
        _count_on(FLAG_COLUMNS[0:4]).alias("n_s"),
        _count_on(FLAG_COLUMNS[4:8]).alias("n_t"),
        _count_on(FLAG_COLUMNS[8:11]).alias("n_h"),
    )


def with_memory_trigger(df: DataFrame, params: RegimeParams = RegimeParams(), keys: Sequence[str] = ("economy",)) -> DataFrame:
    """``s24``: highest n_s over the memory window; ``trigger``: breakdown with remembered vulnerability."""
    memory = month_window(keys).rowsBetween(1 - params.memory_months, 0)
    s24 = F.max("n_s").over(memory).cast("int")
    out = df.withColumn("s24", s24)
    trigger = (F.col("n_t") >= params.breakdown_min) & (F.col("s24") >= params.vulnerability_min)
    if params.require_t1:
        trigger = trigger & F.coalesce("f_t1", F.lit(False))
    return out.withColumn("trigger", trigger)


def stance_step(prev: Column, row: Column, params: RegimeParams) -> Column:
    """One month of the stance machine, given the previous stance (NULL before the first month)."""
    calm = F.when(row["n_s"] >= params.vulnerability_min, F.lit("nochase")).otherwise(F.lit("normal"))
    from_calm = F.when(row["trigger"], F.lit("reduce")).otherwise(calm)
    from_reduce = F.when(row["n_h"] >= params.recovery_min, F.lit("restore")).otherwise(F.lit("reduce"))
    from_restore = (
        F.when(row["trigger"], F.lit("reduce")).when(row["n_t"] == 0, calm).otherwise(F.lit("restore"))
    )
    return F.when(prev == "reduce", from_reduce).when(prev == "restore", from_restore).otherwise(from_calm)


def stance_walk(df: DataFrame, params: RegimeParams = RegimeParams(), keys: Sequence[str] = ("economy",)) -> DataFrame:
    """Adds ``stance`` by walking each entity's months in order.

    ``df`` needs month, n_s, n_t, n_h and trigger. The rows of an entity are
    gathered as one array of structs sorted by month (one element per
    calendar month of the panel), folded into an array of stances, and
    returned with every input column intact, so no join back is needed.
    """
    cols = [c for c in df.columns if c not in keys and c != "month"]
    # month leads the struct, so sorting the structs sorts the months.
    grouped = df.select(*keys, F.struct("month", *cols).alias("r")).groupBy(*keys).agg(
        F.array_sort(F.collect_list("r")).alias("rows")
    )
    init = F.struct(F.lit(None).cast("string").alias("last"), F.array().cast("array<string>").alias("states"))

    def merge(acc: Column, row: Column) -> Column:
        nxt = stance_step(acc["last"], row, params)
        return F.struct(nxt.alias("last"), F.concat(acc["states"], F.array(nxt)).alias("states"))

    walked = grouped.select(*keys, "rows", F.aggregate("rows", init, merge)["states"].alias("states"))
    zipped = walked.select(*keys, F.inline(F.arrays_zip("rows", "states")))
    return zipped.select(*keys, "rows.*", F.col("states").alias("stance"))


def regime_core(changes: DataFrame, params: RegimeParams = RegimeParams(), keys: Sequence[str] = ("economy",)) -> DataFrame:
    """Panel plus changes -> season, phase, flags, memory, trigger and stance (unmasked flags)."""
    df = with_season(changes, params, keys).withColumn("phase_reading", phase_reading(F.col("eq6"), F.col("dsp6")))
    df = confirm_label(df, "phase_reading", params.phase_confirm, keys, "phase")
    df = with_flags(df, params)
    df = with_memory_trigger(df, params, keys)
    return stance_walk(df, params, keys)


def regime_mart(core: DataFrame, params: RegimeParams = RegimeParams(), keys: Sequence[str] = ("economy",)) -> DataFrame:
    """Mart columns: recovery flags masked outside reduce and restore, display window tagged.

    ``n_h`` keeps counting the unmasked recovery flags, as the stance walk saw them.
    """
    defensive = F.col("stance").isin("reduce", "restore")
    masked = {c: (F.col(c) & defensive).alias(c) for c in ("f_h1", "f_h2", "f_h3")}
    display = (F.col("month") >= F.lit(params.display_start).cast("date")).alias("in_display_window")
    exprs = []
    for c in REGIME_COLUMNS:
        if c in masked:
            exprs.append(masked[c])
        elif c == "in_display_window":
            exprs.append(display)
        else:
            exprs.append(F.col(c))
    return core.select(*keys, *exprs)
