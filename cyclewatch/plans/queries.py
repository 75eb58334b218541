"""Named jobs over a folder of input tables.

Each function takes a session and the folder holding the Parquet tables and
returns a DataFrame with the job's documented columns. Jobs with side effects
(landing, export, refresh, streams) write under the session's shared
checkpoint folder and return their report.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewatch import params as P
from cyclewatch.operators import alignment as align_ops
from cyclewatch.operators import breadth as breadth_ops
from cyclewatch.operators import catalog as catalog_ops
from cyclewatch.operators import curve as curve_ops
from cyclewatch.operators import declines as decline_ops
from cyclewatch.operators import episodes as episode_ops
from cyclewatch.operators import growth as growth_ops
from cyclewatch.operators import monitor as monitor_ops
from cyclewatch.plans.pipeline import Pipeline
from cyclewatch.sources import fetches as fetch_ops
from cyclewatch.sources import prices as price_ops
from cyclewatch.sources.tables import Tables
from cyclewatch.sources.writers import stored, write_partitioned

KEYS = P.DEFAULT_KEYS
DEFAULT_DAY = _dt.date(2026, 12, 7)

OBSERVATION_COLUMNS = ["economy", "series_id", "observation_date", "value", "realtime_start", "realtime_end",
                       "_ingested_at"]


def _pipe(spark: SparkSession, root: str, params: P.RegimeParams | None = None) -> Pipeline:
    return Pipeline.from_tables(spark, root, params or P.RegimeParams())


# ---- landing and staging ------------------------------------------------------


def reject_bad_responses(spark: SparkSession, root: str) -> DataFrame:
    """Fetches whose response cannot be staged, with the reason."""
    return fetch_ops.reject_bad_responses(Tables(spark, root).series_fetches, KEYS)


def revision_log(spark: SparkSession, root: str) -> DataFrame:
    """All vintages of every landed observation, typed."""
    return fetch_ops.revision_log(Tables(spark, root).series_fetches, KEYS, distinct_copies=True)


def stage_observations(spark: SparkSession, root: str) -> DataFrame:
    """Latest revision of every observation."""
    return _pipe(spark, root).staged_observations.select(*OBSERVATION_COLUMNS)


def stage_series_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Latest metadata of every series per economy."""
    return _pipe(spark, root).staged_metadata


def stage_prices(spark: SparkSession, root: str) -> DataFrame:
    """Latest close per economy, series and trading day."""
    return _pipe(spark, root).staged_prices


def required_series(spark: SparkSession, root: str, cadence: str | None = None) -> DataFrame:
    """Series to fetch, with cadence and origin."""
    return catalog_ops.required_series(Tables(spark, root).series_catalog, cadence)


def conform_indicator_rules(spark: SparkSession, root: str) -> DataFrame:
    """Indicator rules with their fixed column set."""
    return monitor_ops.conform_rules(Tables(spark, root).indicator_rules)


def build_series_config(spark: SparkSession, root: str) -> DataFrame:
    """Flat series configuration from the catalog."""
    return _pipe(spark, root).series_config


def build_dim_series(spark: SparkSession, root: str) -> DataFrame:
    """Series dimension per economy."""
    return _pipe(spark, root).dim_series


def build_fct_observations(spark: SparkSession, root: str, params: P.RegimeParams | None = None) -> DataFrame:
    """Observation fact with derived series and recession tags."""
    return _pipe(spark, root, params).fct_observations


# ---- panel and regime -----------------------------------------------------------

def build_monthly_panel(spark: SparkSession, root: str, params: P.RegimeParams | None = None) -> DataFrame:
    """Gap-free monthly panel per economy."""
    return _pipe(spark, root, params).monthly_panel


def panel_changes(spark: SparkSession, root: str, params: P.RegimeParams | None = None) -> DataFrame:
    """Derived panel columns the regime rules read."""
    from cyclewatch.operators.panel import CHANGE_COLUMNS
    return _pipe(spark, root, params).panel_changes.select(*KEYS, "month", *CHANGE_COLUMNS)


def season_labels(spark: SparkSession, root: str, params: P.RegimeParams | None = None) -> DataFrame:
    """Monetary-cycle season per economy and month."""
    return _pipe(spark, root, params).regime_core.select(*KEYS, "month", "d6_ff", "d6_10", "lvl", "slp", "season",
                                                 "season_carried")


def phase_labels(spark: SparkSession, root: str, params: P.RegimeParams | None = None) -> DataFrame:
    """Credit-cycle phase per economy and month."""
    return _pipe(spark, root, params).regime_core.select(*KEYS, "month", "eq6", "dsp6", "phase_reading", "phase")


def signal_flags(spark: SparkSession, root: str, params: P.RegimeParams | None = None) -> DataFrame:
    """Eleven unmasked flags and the per-stage counts."""
    from cyclewatch.operators.regime import FLAG_COLUMNS
    return _pipe(spark, root, params).regime_core.select(*KEYS, "month", *FLAG_COLUMNS, "n_s", "n_t", "n_h")


def stance_walk(spark: SparkSession, root: str, params: P.RegimeParams | None = None) -> DataFrame:
    """Portfolio stance per economy and month."""
    return _pipe(spark, root, params).regime_core.select(*KEYS, "month", "s24", "trigger", "stance")


def build_fct_regime(spark: SparkSession, root: str, params: P.RegimeParams | None = None) -> DataFrame:
    """Regime mart."""
    return _pipe(spark, root, params).regime


def regime_flags_long(spark: SparkSession, root: str) -> DataFrame:
    """Regime flags in long form."""
    return _pipe(spark, root).regime_flags_long


# ---- monitor, caps, episodes, curve -------------------------------------------------

def build_indicator_monitor(spark: SparkSession, root: str, params: P.RegimeParams | None = None) -> DataFrame:
    """Long indicator monitor."""
    return _pipe(spark, root, params).indicator_monitor


def monitor_scope_ranges(spark: SparkSession, root: str, params: P.RegimeParams | None = None) -> DataFrame:
    """Clipped monitor rows copied into their display ranges."""
    return _pipe(spark, root, params).scope_ranges


def build_monitor_caps(spark: SparkSession, root: str, params: P.RegimeParams | None = None) -> DataFrame:
    """Axis caps per economy, range and clipped indicator."""
    return _pipe(spark, root, params).monitor_caps


def approx_monitor_caps(spark: SparkSession, root: str, params: P.RegimeParams | None = None) -> DataFrame:
    """Axis caps from approximate medians for large monitors."""
    p = _pipe(spark, root, params)
    return monitor_ops.approx_monitor_caps(p.scope_ranges, p.params, KEYS)


def approx_indicator_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate deciles of every indicator per economy."""
    return monitor_ops.indicator_quantiles(_pipe(spark, root).indicator_monitor, KEYS)


def latest_indicator_readings(spark: SparkSession, root: str) -> DataFrame:
    """Latest reading of every indicator per economy."""
    return monitor_ops.latest_readings(_pipe(spark, root).indicator_monitor, KEYS)


def build_stance_episodes(spark: SparkSession, root: str, params: P.RegimeParams | None = None) -> DataFrame:
    """Defensive episodes per economy."""
    return _pipe(spark, root, params).stance_episodes


def episode_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-economy summary of defensive episodes."""
    return episode_ops.episode_stats(_pipe(spark, root).stance_episodes, KEYS)


def regime_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of unchanged season, phase and stance."""
    return episode_ops.label_runs(_pipe(spark, root).regime, ("season", "phase", "stance"), KEYS)


def regime_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Economies per label and month."""
    return breadth_ops.regime_breadth(_pipe(spark, root).regime, ("season", "phase", "stance"), KEYS)


def complete_curve_days(spark: SparkSession, root: str) -> DataFrame:
    """Days on which every curve tenor has a value."""
    p = _pipe(spark, root)
    return curve_ops.complete_curve_days(p.curve_observations, p.tenors, KEYS)


def build_yield_curve(spark: SparkSession, root: str) -> DataFrame:
    """Yield-curve snapshots per economy."""
    return _pipe(spark, root).yield_curve


# ---- alignment and audits ----------------------------------------------------------

def observation_calendar(spark: SparkSession, root: str, ids=P.DERIVED_INPUTS) -> DataFrame:
    """Dates on which any derived-series input has a value."""
    return align_ops.observation_calendar(_pipe(spark, root).staged_observations, ids, KEYS)


def asof_align(spark: SparkSession, root: str, ids=P.DERIVED_INPUTS) -> DataFrame:
    """Derived-series inputs aligned backward on their shared calendar."""
    return align_ops.asof_align(_pipe(spark, root).staged_observations, ids, KEYS)


def derive_series(spark: SparkSession, root: str) -> DataFrame:
    """The derived liquidity series."""
    return _pipe(spark, root).derived_observations


def resample_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean and month-end value of every staged series."""
    return align_ops.resample_monthly(_pipe(spark, root).staged_observations, KEYS)


# ---- checks -----------------------------------------------------------------------


def _parsed_once(spark: SparkSession, root: str) -> Pipeline:
    """A pipeline whose staged observations are written first, for jobs that read them more than once."""
    p = _pipe(spark, root)
    staged = {"observations": stored(p.staged_observations, "observations")}
    return Pipeline(p.fetches, p.bars, catalog=p.catalog, rules=p.rules, labels=p.labels, tenors=p.tenors, params=p.params, keys=p.keys, staged=staged)


# ---- publication, replay and streams ---------------------------------------------------


def _run_stream(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _files(root: str, table: str) -> str:
    """What a file stream reads of a table, be it one file or a folder of them."""
    return f"{root.rstrip('/')}/{table}.parquet*"


def curve_history(spark: SparkSession, root: str) -> DataFrame:
    """Level, slopes and butterfly of the yield curve on every complete day per economy."""
    p = _pipe(spark, root)
    return curve_ops.curve_history(p.curve_observations, p.tenors, KEYS)


def conform_label_rules(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the season, phase, stance and flag tables to ``out``, each in its own columns; returns all their rows."""
    from functools import reduce

    from cyclewatch.session import scratch_dir
    labels, target = Tables(spark, root).regime_labels, out or scratch_dir(spark, "labels")
    tables = []
    for kind in monitor_ops.LABEL_TABLES:
        table = monitor_ops.conform_labels(labels, kind)
        table.write.mode("overwrite").parquet(f"{target}/{kind}")
        tables.append(table.withColumn("kind", F.lit(kind)))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    return rows.select("kind", *dict.fromkeys(c for columns in monitor_ops.LABEL_TABLES.values() for c in columns))


def _written(table: DataFrame, path: str) -> DataFrame:
    """``table`` as read back from where it was written, partitioned by entity."""
    write_partitioned(table, path, KEYS, ["series_id", "observation_date"])
    return table.sparkSession.read.schema(table.schema).parquet(path).select(*table.columns)


def observation_growth(spark: SparkSession, root: str, base_date=None) -> DataFrame:
    """Year-over-year and period-over-period change and a rebased index of every observation."""
    p = _pipe(spark, root)
    observations = align_ops.all_observations(p.staged_observations, p.derived_observations, KEYS)
    return growth_ops.observation_growth(observations, base_date or p.params.history_start, KEYS)


def cross_economy_curve(spark: SparkSession, root: str) -> DataFrame:
    """Every yield of every complete curve day beside the median of all economies."""
    p = _pipe(spark, root)
    return curve_ops.cross_entity_gaps(stored(curve_ops.curve_points(p.curve_observations, p.tenors, KEYS), "curve-points"))


def perturb_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Episodes, defensive months and changed labels per economy under each changed parameter."""
    from cyclewatch.plans.robustness import perturb_parameters as perturb
    p = _pipe(spark, root)
    return perturb(stored(p.monthly_panel, "panel"), p.expectations, keys=KEYS)


def _equity_prices(p: Pipeline) -> DataFrame:
    """Staged closes of the equity index, picked before they are staged."""
    return price_ops.stage_prices(p.bars.where(F.col("series_id") == P.EQUITY_SERIES), KEYS)


def market_declines(spark: SparkSession, root: str, least_fall_pct: float = decline_ops.LEAST_FALL_PCT) -> DataFrame:
    """Every large equity decline, and whether the stance had stepped aside for it."""
    p = _pipe(spark, root)
    return decline_ops.market_declines(_equity_prices(p), p.regime, least_fall_pct, keys=KEYS)


def flag_track_record(spark: SparkSession, root: str) -> DataFrame:
    """How well each warning flag has foretold the recessions of all economies."""
    return decline_ops.flag_track_record(_pipe(spark, root).regime, keys=KEYS)


def turning_point_paths(spark: SparkSession, root: str) -> DataFrame:
    """Typical readings of every indicator around equity peaks and troughs."""
    p = _pipe(spark, root)
    p.use_regime(stored(p.regime, "regime"))
    declines = decline_ops.market_declines(_equity_prices(p), p.regime, keys=KEYS)
    return decline_ops.turning_point_paths(stored(declines, "declines"), stored(p.indicator_monitor, "monitor"), keys=KEYS)
