"""Composition of the staging, panel, regime and mart operators.

``Pipeline`` holds the input DataFrames and builds each layer lazily, once
per instance, so every mart shares the same logical staging plan. Nothing is
collected; each method returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewatch import params as P
from cyclewatch.operators import alignment as align_ops
from cyclewatch.operators import catalog as catalog_ops
from cyclewatch.operators import curve as curve_ops
from cyclewatch.operators import episodes as episode_ops
from cyclewatch.operators import monitor as monitor_ops
from cyclewatch.operators import panel as panel_ops
from cyclewatch.operators import regime as regime_ops
from cyclewatch.params import RegimeParams
from cyclewatch.sources import fetches as fetch_ops
from cyclewatch.sources import prices as price_ops
from cyclewatch.sources.tables import Tables
from cyclewatch.sources.writers import stored


class Pipeline:
    """Builds every layer from raw fetches, price bars and the fixed tables."""

    def __init__(self, fetches: DataFrame, bars: DataFrame, *, catalog: DataFrame | None = None,
                 rules: DataFrame | None = None, labels: DataFrame | None = None,
                 tenors: DataFrame | None = None, expectations: DataFrame | None = None,
                 params: RegimeParams = RegimeParams(), keys: Sequence[str] = P.DEFAULT_KEYS,
                 staged: dict[str, DataFrame] | None = None):
        """``staged`` may supply already written staging tables by name
        (``observations``, ``prices``, ``metadata``, ``rejected``), so marts
        are built from them instead of re-parsing the raw fetches."""
        self.staged = dict(staged or {})
        self.fetches = fetches
        self.bars = bars
        self.catalog = catalog
        self.rules = rules
        self.labels = labels
        self.tenors = tenors
        self.expectations = expectations
        self.params = params
        self.keys = tuple(keys)

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str, params: RegimeParams = RegimeParams()) -> Pipeline:
        t = Tables(spark, root)
        return cls(t.series_fetches, t.price_bars, catalog=t.series_catalog, rules=t.indicator_rules,
                   labels=t.regime_labels, tenors=t.curve_tenors, expectations=t.regime_expectations,
                   params=params)

    # ---- staging -------------------------------------------------------------
    @cached_property
    def rejected(self) -> DataFrame:
        if "rejected" in self.staged:
            return self.staged["rejected"]
        return fetch_ops.reject_bad_responses(self.fetches, self.keys)

    @cached_property
    def revision_log(self) -> DataFrame:
        return fetch_ops.revision_log(self.fetches, self.keys)

    @cached_property
    def staged_observations(self) -> DataFrame:
        if "observations" in self.staged:
            return self.staged["observations"]
        return fetch_ops.stage_observations(self.fetches, self.keys)

    @cached_property
    def staged_metadata(self) -> DataFrame:
        if "metadata" in self.staged:
            return self.staged["metadata"]
        return fetch_ops.stage_series_metadata(self.fetches, self.keys)

    @cached_property
    def staged_prices(self) -> DataFrame:
        if "prices" in self.staged:
            return self.staged["prices"]
        return price_ops.stage_prices(self.bars, self.keys)

    # ---- panel ---------------------------------------------------------------
    @cached_property
    def panel_observations(self) -> DataFrame:
        """Staged rows of the panel series, hash-partitioned by (keys, month).

        The series filter reaches the Parquet scan; the single exchange of
        revision rows serves the revision dedup and both monthly aggregates.
        """
        if "observations" in self.staged:
            return self.staged["observations"].where(F.col("series_id").isin(panel_ops.panel_series_ids()))
        wanted = self.fetches.where(F.col("series_id").isin(panel_ops.panel_series_ids()))
        rev = fetch_ops.revision_log(wanted, self.keys, with_position=True, fields=fetch_ops.VALUE_FIELDS)
        rev = rev.withColumn("month", F.trunc("observation_date", "month")).repartition(*self.keys, "month")
        return fetch_ops.latest_revision(rev, self.keys, by_month=True)

    @cached_property
    def panel_prices(self) -> DataFrame:
        if "prices" in self.staged:
            return self.staged["prices"].where(F.col("series_id") == P.EQUITY_SERIES)
        wanted = self.bars.where(F.col("series_id") == P.EQUITY_SERIES)
        return price_ops.stage_prices(wanted, self.keys, by_month=True)

    @cached_property
    def monthly_panel(self) -> DataFrame:
        return panel_ops.monthly_panel(self.panel_observations, self.panel_prices, self.params, self.keys)

    @cached_property
    def panel_changes(self) -> DataFrame:
        return panel_ops.panel_changes(self.monthly_panel, self.params, self.keys)

    # ---- regime --------------------------------------------------------------
    @cached_property
    def regime_core(self) -> DataFrame:
        """Panel, changes, labels, unmasked flags, memory, trigger and stance."""
        return regime_ops.regime_core(self.panel_changes, self.params, self.keys)

    @cached_property
    def regime(self) -> DataFrame:
        return regime_ops.regime_mart(self.regime_core, self.params, self.keys)

    @cached_property
    def regime_flags_long(self) -> DataFrame:
        return monitor_ops.regime_flags_long(self.regime, self.keys)

    # ---- observations ----------------------------------------------------------
    @cached_property
    def derived_observations(self) -> DataFrame:
        aligned = align_ops.asof_align(self.staged_observations, P.DERIVED_INPUTS, self.keys)
        return align_ops.derive_series(aligned, P.DERIVED_FORMULAS, self.keys)

    @cached_property
    def fct_observations(self) -> DataFrame:
        # Stored, so that the join with every observation is planned from the months' measured size.
        recessions = stored(align_ops.recession_months(self.staged_observations, P.RECESSION_SERIES, self.keys),
                            "recession-months")
        return align_ops.fct_observations(self.staged_observations, self.derived_observations, recessions,
                                          self.params.history_start, self.keys)

    # ---- catalog --------------------------------------------------------------
    @cached_property
    def series_config(self) -> DataFrame:
        return catalog_ops.series_config(self._need("catalog"))

    @cached_property
    def dim_series(self) -> DataFrame:
        source = self.fetches if self.fetches is not None else self.staged_observations
        entities = source.select(*self.keys).distinct()
        return catalog_ops.dim_series(self.series_config, self.staged_metadata, entities, self.keys)

    @cached_property
    def conformed_rules(self) -> DataFrame:
        return monitor_ops.conform_rules(self._need("rules"))

    # ---- monitor, caps, episodes, curve -----------------------------------------
    @cached_property
    def indicator_monitor(self) -> DataFrame:
        return monitor_ops.indicator_monitor(self.regime, self.conformed_rules, P.INDICATOR_COLUMNS, self.keys)

    @cached_property
    def scope_ranges(self) -> DataFrame:
        return monitor_ops.scope_ranges(self.indicator_monitor, self.params, self.keys)

    @cached_property
    def monitor_caps(self) -> DataFrame:
        return monitor_ops.monitor_caps(self.scope_ranges, self.params, self.keys)

    @cached_property
    def stance_episodes(self) -> DataFrame:
        return episode_ops.stance_episodes(self.regime, "reduce", self.keys)

    @cached_property
    def curve_observations(self) -> DataFrame:
        """Staged rows of the tenor series only, picked before any body is parsed."""
        ids = self._need("tenors").select("series_id")
        if "observations" in self.staged:
            return self.staged["observations"].join(ids, "series_id", "left_semi")
        return fetch_ops.stage_observations(self.fetches.join(ids, "series_id", "left_semi"), self.keys)

    @cached_property
    def yield_curve(self) -> DataFrame:
        return curve_ops.yield_curve(self.curve_observations, self._need("tenors"), self.keys)

    MART_ATTRIBUTES = {
        "dim_series": "dim_series",
        "fct_observations": "fct_observations",
        "fct_regime": "regime",
        "fct_indicator_monitor": "indicator_monitor",
        "fct_monitor_caps": "monitor_caps",
        "fct_stance_episodes": "stance_episodes",
        "fct_yield_curve": "yield_curve",
    }

    def mart(self, name: str) -> DataFrame:
        """One published mart by name."""
        return getattr(self, self.MART_ATTRIBUTES[name])

    def marts(self) -> dict[str, DataFrame]:
        """The seven published marts by name."""
        return {name: self.mart(name) for name in self.MART_ATTRIBUTES}

    def stored(self, names: Sequence[str] = P.MART_NAMES) -> Pipeline:
        """A pipeline whose staged tables, regime and named marts are written once to the shared checkpoint folder.

        Jobs that read several marts, or one mart more than once, then parse
        the raw bodies a single time.
        """
        staged = {"observations": stored(self.staged_observations, "observations"),
                  "prices": stored(self.staged_prices, "prices"),
                  "metadata": stored(self.staged_metadata, "metadata")}
        written = Pipeline(self.fetches, self.bars, catalog=self.catalog, rules=self.rules, labels=self.labels,
                           tenors=self.tenors, expectations=self.expectations, params=self.params,
                           keys=self.keys, staged=staged)
        # The regime comes first, since four other marts are built from it.
        for attribute in ["regime", *[a for n, a in self.MART_ATTRIBUTES.items() if n in names and a != "regime"]]:
            written.__dict__[attribute] = stored(getattr(written, attribute), attribute.replace("_", "-"))
        return written

    def use_regime(self, regime: DataFrame) -> None:
        """Serve the regime mart from an already written table."""
        self.__dict__["regime"] = regime

    def use_panel(self, panel: DataFrame) -> None:
        """Serve the monthly panel from an already written table."""
        self.__dict__["monthly_panel"] = panel

    def _need(self, name: str) -> DataFrame:
        df = getattr(self, name)
        if df is None:
            raise ValueError(f"this build needs the {name} table")
        return df
