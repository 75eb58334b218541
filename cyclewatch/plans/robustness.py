"""How far the regime depends on its parameters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewatch.operators import checks as check_ops
from cyclewatch.operators import episodes as episode_ops
from cyclewatch.operators import panel as panel_ops
from cyclewatch.operators import regime as regime_ops
from cyclewatch.params import RegimeParams
from cyclewatch.sources.writers import stored

BASELINE = "baseline"
#: Parameters that each scenario changes.
SCENARIOS: dict[str, dict] = {
    BASELINE: {},
    "season_window=3": {"season_window": 3},
    "season_window=12": {"season_window": 12},
    "season_gate=0.125": {"season_gate": 0.125},
    "season_gate=0.5": {"season_gate": 0.5},
    "phase_window=3": {"phase_window": 3},
    "phase_window=12": {"phase_window": 12},
    "phase_confirm=1": {"phase_confirm": 1},
    "phase_confirm=3": {"phase_confirm": 3},
    "counts=1": {"vulnerability_min": 1, "breakdown_min": 1, "recovery_min": 1},
    "counts=3": {"vulnerability_min": 3, "breakdown_min": 3, "recovery_min": 3},
    "breakdown_min=3": {"breakdown_min": 3},
    "recovery_min=1": {"recovery_min": 1},
    "memory_months=12": {"memory_months": 12},
    "memory_months=36": {"memory_months": 36},
    "require_t1=true": {"require_t1": True},
    "spread_source=business_day": {"spread_source": "business_day"},
}
LABELS = ("season", "phase", "stance")


def perturb_parameters(panel: DataFrame, expectations: DataFrame, params: RegimeParams = RegimeParams(),
                       scenarios: Mapping[str, Mapping] = SCENARIOS, keys: Sequence[str] = ("economy",)) -> DataFrame:
    """Per entity and scenario: defensive episodes and months, labels that differ from the baseline's, and
    asserted label ranges that are missed.

    No scenario changes the monthly panel, so ``panel`` is built and stored once.
    Each scenario's labels are written before the next is planned, which keeps
    every plan as small as one regime build.
    """
    def labels(name: str) -> DataFrame:
        p = replace(params, **scenarios[name])
        core = regime_ops.regime_core(panel_ops.panel_changes(panel, p, keys), p, keys)
        return stored(core.select(*keys, F.lit(name).alias("scenario"), "month", *LABELS), "scenario")

    every = reduce(DataFrame.unionByName, [labels(name) for name in scenarios])
    by_scenario = [*keys, "scenario"]
    baseline = every.where(F.col("scenario") == BASELINE).select(*keys, "month", *[F.col(c).alias(f"_{c}") for c in LABELS])
    moved = every.join(baseline, [*keys, "month"]).groupBy(*by_scenario).agg(
        F.count_if(F.col("stance") == "reduce").alias("defensive_months"),
        *[F.count_if(~F.col(c).eqNullSafe(F.col(f"_{c}"))).alias(f"{c}_changed") for c in LABELS])
    runs = episode_ops.label_runs(every, ("stance",), by_scenario).where(F.col("value") == "reduce")
    episodes = runs.groupBy(*by_scenario).agg(F.count(F.lit(1)).alias("episodes"))
    asserted = expectations.withColumn("scenario", F.explode(F.array(*map(F.lit, scenarios))))
    missed = check_ops.check_expected_intervals(every, asserted, by_scenario).groupBy(*by_scenario).agg(
        F.count(F.lit(1)).alias("disagreements"))
    count = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return moved.join(episodes, by_scenario, "left").join(missed, by_scenario, "left").select(
        *by_scenario, count("episodes"), "defensive_months", *[f"{c}_changed" for c in LABELS], count("disagreements"))
