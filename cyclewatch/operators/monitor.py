"""Indicator monitor, display ranges, axis caps and indicator summaries.

The monitor unpivots regime columns and attaches rule attributes with an
equi-join on the indicator key; the rule table is a dozen authored rows, so
the planner broadcasts it from its measured file size. Linked flags are read
from the same regime row through a map lookup, which avoids a join with the
long flag table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewatch import params as P
from cyclewatch.functions.columns import max_reference_line
from cyclewatch.params import RegimeParams

RULE_COLUMNS: tuple[str, ...] = (
    "key", "monitor_group", "title", "unit", "score_rule", "score_t1", "score_t2", "flag_key", "flag_rule",
    "flag_threshold", "ref_lines", "first_month", "clip",
)

# Columns of each label table.
LABEL_TABLES: dict[str, tuple[str, ...]] = {
    "season": ("key", "label", "curve_move", "rates", "curve", "description", "asset_class", "bonds", "sectors"),
    "phase": ("key", "phase_no", "label", "equities", "spreads", "banks", "companies"),
    "stance": ("key", "label", "description"),
    "flag": ("key", "stage", "label", "rule", "rationale", "series"),
}

MONITOR_COLUMNS: tuple[str, ...] = (
    "month", "indicator", "monitor_group", "title", "unit", "value", "score", "flag_key", "flag_on",
    "score_t1", "score_t2", "flag_threshold", "ref_lines", "clip", "in_display_window",
)


def conform_rules(rules: DataFrame) -> DataFrame:
    """Fixed column set for authored indicator rules: extras dropped, absent ones NULL,
    ``first_month`` as DATE and ``clip`` as 0/1 (NULL meaning 0)."""
    types = {
        "key": "string", "monitor_group": "string", "title": "string", "unit": "string", "score_rule": "string",
        "score_t1": "double", "score_t2": "double", "flag_key": "string", "flag_rule": "string",
        "flag_threshold": "double", "ref_lines": "string",
    }
    present = set(rules.columns)
    exprs: list[Column] = []
    for c in RULE_COLUMNS:
        if c == "first_month":
            src = F.col(c).cast("string").try_cast("date") if c in present else F.lit(None).cast("date")
            exprs.append(src.alias(c))
        elif c == "clip":
            src = F.coalesce(F.col(c).cast("boolean"), F.lit(False)) if c in present else F.lit(False)
            exprs.append(F.when(src, F.lit(1)).otherwise(F.lit(0)).alias(c))
        else:
            src = F.col(c).cast(types[c]) if c in present else F.lit(None).cast(types[c])
            exprs.append(src.alias(c))
    return rules.select(*exprs)


def conform_labels(labels: DataFrame, kind: str) -> DataFrame:
    """The label table of one kind in its fixed columns: extras dropped, absent ones NULL."""
    rows = labels.where(F.col("kind") == kind)
    return rows.select(*[(F.col(c) if c in labels.columns else F.lit(None)).cast("int" if c == "phase_no" else "string").alias(c)
                         for c in LABEL_TABLES[kind]])


def regime_flags_long(regime: DataFrame, keys: Sequence[str] = ("economy",)) -> DataFrame:
    """The eleven flags per regime row in long form, NULLs kept."""
    pairs = [F.struct(F.lit(k).alias("flag_key"), F.col(f"f_{k.lower()}").alias("flag_on")) for k in P.FLAG_KEYS]
    return regime.select(*keys, "month", F.inline(F.array(*pairs)))


def score(value: Column, rule: Column, t1: Column, t2: Column) -> Column:
    """+2 / 0 / -2 score from the unscaled value; NULL without a known rule."""
    return (
        F.when(rule == "le", F.when(value <= t1, F.lit(2)).otherwise(F.lit(-2)))
        .when(rule == "ge", F.when(value >= t1, F.lit(2)).otherwise(F.lit(-2)))
        .when(rule == "band", F.when(value >= t1, F.lit(2)).when(value >= t2, F.lit(0)).otherwise(F.lit(-2)))
        .cast("int")
    )


def indicator_monitor(regime: DataFrame, rules: DataFrame, indicators: Sequence[str] = P.INDICATOR_COLUMNS,
                      keys: Sequence[str] = ("economy",)) -> DataFrame:
    """Long monitor: each non-NULL indicator value with its score, linked flag and thresholds.

    ``rules`` must be conformed. Months before a rule's ``first_month`` are
    dropped; values in unit ``k`` are shown in thousands (scores use the raw
    value); ``flag_on`` is the regime's (masked) flag named by ``flag_key``.
    """
    flags = F.create_map(*[x for k in P.FLAG_KEYS for x in (F.lit(k.lower()), F.col(f"f_{k.lower()}"))])
    pairs = [F.struct(F.lit(c).alias("indicator"), F.col(c).cast("double").alias("raw")) for c in indicators]
    long = regime.select(*keys, "month", flags.alias("_flags"), F.inline(F.array(*pairs))).where(
        F.col("raw").isNotNull()
    )
    joined = long.join(rules.withColumnRenamed("key", "indicator"), "indicator", "inner")
    joined = joined.where(F.col("first_month").isNull() | (F.col("month") >= F.col("first_month")))
    value = F.when(F.col("unit") == "k", F.col("raw") / F.lit(1000.0)).otherwise(F.col("raw"))
    flag_on = F.when(F.col("flag_key").isNotNull(), F.try_element_at("_flags", F.lower("flag_key")))
    return joined.select(
        *keys,
        "month",
        "indicator",
        "monitor_group",
        "title",
        "unit",
        value.alias("value"),
        score(F.col("raw"), F.col("score_rule"), F.col("score_t1"), F.col("score_t2")).alias("score"),
        "flag_key",
        flag_on.alias("flag_on"),
        "score_t1",
        "score_t2",
        "flag_threshold",
        "ref_lines",
        "clip",
        F.lit(True).alias("in_display_window"),
    )


def scope_ranges(monitor: DataFrame, params: RegimeParams = RegimeParams(),
                 keys: Sequence[str] = ("economy",)) -> DataFrame:
    """Copies clipped rows into every display range they fall in: all, since2000, last10y.

    ``last10y`` starts strictly after the entity's latest monitor month (over
    all indicators) minus ``last_years_months``.
    """
    latest = F.max("month").over(Window.partitionBy(*keys))
    with_latest = monitor.select(*keys, "indicator", "month", "value", "ref_lines", "clip", latest.alias("_last"))
    clipped = with_latest.where((F.col("clip") == 1) & F.col("value").isNotNull())
    ranges = F.array(
        F.when(F.col("month") >= F.lit(params.display_start).cast("date"), F.lit("all")),
        F.when(F.col("month") >= F.lit(params.since2000_start).cast("date"), F.lit("since2000")),
        F.when(F.col("month") > F.add_months("_last", -params.last_years_months), F.lit("last10y")),
    )
    exploded = clipped.select(*keys, F.explode(F.filter(ranges, lambda r: r.isNotNull())).alias("range_key"),
                              "indicator", "month", "value", "ref_lines")
    return exploded


CAP_GROUP = ("range_key", "indicator")


def monitor_caps(scoped: DataFrame, params: RegimeParams = RegimeParams(),
                 keys: Sequence[str] = ("economy",)) -> DataFrame:
    """Exact median, median absolute deviation, maximum and cap per (keys, range, indicator).

    The median is computed as a window aggregate and the deviation's median
    by the grouping that follows; both run on the same partitioning, so the
    two passes share one exchange. A group is one indicator's months in one
    range, bounded by the calendar.
    """
    group = [*keys, *CAP_GROUP]
    med = F.median("value").over(Window.partitionBy(*group))
    with_med = scoped.select(*group, "value", "ref_lines", med.alias("med"))
    agg = with_med.groupBy(*group).agg(
        F.first("med").alias("med"),
        F.median(F.abs(F.col("value") - F.col("med"))).alias("mad"),
        F.max("value").alias("observed_max"),
        F.max(max_reference_line(F.col("ref_lines"))).alias("max_ref"),
    )
    return finish_caps(agg, params, group)


def finish_caps(agg: DataFrame, params: RegimeParams, group: Sequence[str]) -> DataFrame:
    cap = F.greatest(F.col("med") + F.lit(params.mad_multiplier) * F.col("mad"), F.col("max_ref"))
    return agg.select(
        *group, "med", "mad", "observed_max", "max_ref", cap.alias("cap"), (F.col("observed_max") > cap).alias("is_clipped")
    )


def approx_monitor_caps(scoped: DataFrame, params: RegimeParams = RegimeParams(), keys: Sequence[str] = ("economy",),
                        exact_limit: int = 100, accuracy: int = 10_000) -> DataFrame:
    """Caps from approximate medians, for monitors too large for exact medians.

    Groups of at most ``exact_limit`` values take the exact path; larger ones
    use ``percentile_approx`` with rank error at most n / ``accuracy``, and
    the deviation is measured from the returned median. Observed maximum and
    reference lines stay exact.
    """
    group = [*keys, *CAP_GROUP]
    groups = scoped.groupBy(*group).agg(
        F.count("value").alias("_n"), F.percentile_approx("value", 0.5, accuracy).alias("med"),
        F.max("value").alias("observed_max"), F.max(max_reference_line(F.col("ref_lines"))).alias("max_ref"),
    )
    few = groups.where(F.col("_n") <= exact_limit).select(*group)
    small = monitor_caps(scoped.join(few, group, "left_semi"), params, keys)
    # Both medians are sketches that merge, so no task holds a whole group.
    many = groups.where(F.col("_n") > exact_limit).drop("_n")
    summary = ["med", "observed_max", "max_ref"]
    agg = scoped.select(*group, "value").join(many, group).groupBy(*group, *summary).agg(
        F.percentile_approx(F.abs(F.col("value") - F.col("med")), 0.5, accuracy).alias("mad"))
    return small.unionByName(finish_caps(agg, params, group))


def indicator_quantiles(monitor: DataFrame, keys: Sequence[str] = ("economy",), accuracy: int = 10_000) -> DataFrame:
    """Deciles of every indicator per entity from one mergeable sketch per group.

    Rank error is at most n / ``accuracy``; all nine deciles come from the
    same sketch, so they are monotone.
    """
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    agg = monitor.where(F.col("value").isNotNull()).groupBy(*keys, "indicator").agg(
        F.percentile_approx("value", qs, accuracy).alias("v")
    )
    levels = F.array(*[F.lit(q) for q in qs])
    pairs = F.transform("v", lambda x, i: F.struct(F.element_at(levels, i + 1).alias("q"), x.alias("value")))
    return agg.select(*keys, "indicator", F.inline(pairs)).select(*keys, "indicator", "q", "value")


def latest_readings(monitor: DataFrame, keys: Sequence[str] = ("economy",)) -> DataFrame:
    """The latest month's monitor row of every (keys, indicator)."""
    latest = monitor.groupBy(*keys, "indicator").agg(
        F.max_by(F.struct("month", "value", "score", "flag_key", "flag_on"), "month").alias("r")
    )
    return latest.select(*keys, "indicator", "r.month", "r.value", "r.score", "r.flag_key", "r.flag_on")
