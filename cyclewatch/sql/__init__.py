"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``.sql`` file is one SELECT over the input tables, or over the results
of other files, named by the relation it computes. ``compose`` inlines the
files a statement depends on as common table expressions, so each statement
runs alone against views named like the input tables. The statements are
formulated apart from the Spark code and serve as independent checks of it.
Some start from a mart (``GIVEN``), which has to be a view as well.
"""

from __future__ import annotations

import re
from importlib import resources

# Relations each statement reads directly, besides the input tables.
READS: dict[str, tuple[str, ...]] = {
    "fetch_winners": (),
    "revision_rows": ("fetch_winners",),
    "revision_log": ("revision_rows",),
    "reject_bad_responses": (),
    "stage_observations": ("revision_rows",),
    "stage_series_metadata": ("fetch_winners",),
    "stage_prices": (),
    "price_payloads": (),
    "required_series": (),
    "conform_indicator_rules": (),
    "series_config": (),
    "dim_series": ("series_config", "stage_series_metadata"),
    "observation_calendar": ("stage_observations",),
    "asof_align": ("stage_observations",),
    "derive_series": ("asof_align",),
    "fct_observations": ("stage_observations", "derive_series"),
    "resample_monthly": ("stage_observations",),
    "complete_curve_days": ("stage_observations",),
    "curve_history": ("complete_curve_days", "stage_observations"),
    "regime_summary": ("fct_regime",),
    "regime_flags_long": ("fct_regime",),
    "indicator_monitor": ("fct_regime", "regime_flags_long"),
    "monitor_scope_ranges": ("indicator_monitor",),
    "latest_indicator_readings": ("indicator_monitor",),
    "episode_stats": ("stance_episodes",),
    "regime_runs": ("fct_regime",),
    "regime_breadth": ("fct_regime",),
    "value_vintages": ("revision_rows",),
    "observation_growth": ("fct_observations",),
    "cross_economy_curve": ("complete_curve_days", "stage_observations"),
    "scheduled_runs": ("fetch_winners", "reject_bad_responses", "required_series"),
}


# Marts that statements read as they are.
GIVEN = ("fct_regime", "stance_episodes")


def _ordered(name: str, seen: list[str]) -> list[str]:
    for dep in READS.get(name, ()):
        _ordered(dep, seen)
    if name not in seen and name not in GIVEN:
        seen.append(name)
    return seen


def statement(name: str) -> str:
    """Text of one statement, without its trailing semicolon."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    text = re.sub(r"--[^\n]*", "", text)
    return text.strip().rstrip(";")


def compose(name: str) -> str:
    """A standalone statement computing ``name`` from the input tables."""
    parts = _ordered(name, [])
    ctes = ",\n".join(f"{d} AS (\n{statement(d)}\n)" for d in parts)
    return f"WITH {ctes}\nSELECT * FROM {name}"
