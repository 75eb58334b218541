"""Parameters and default catalog roles.

Everything that the regime rules read as a number or a series id is an
argument, with the published defaults below.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Entity key of every table in the default layout.
DEFAULT_KEYS: tuple[str, ...] = ("economy",)

# Panel column -> series id feeding it (monthly mean unless noted in PANEL_LAST).
PANEL_MEAN_SERIES: dict[str, str] = {
    "ff": "POLRATE_D",
    "y2": "GOV2Y_D",
    "y10": "GOV10Y_D",
    "baa": "CREDSPR_D",
    "claims": "JOBCLAIMS_W",
    "usd": "FXBROAD_D",
    "sahm": "UNEMPGAP_M",
    "rec": "RECIND_M",
}
# Series whose latest value of the month is taken (the lending survey is shifted by one month).
LEVEL_SERIES = "LRPOLICY_Q"  # lr_ff
SURVEY_SERIES = "LENDSTD_Q"  # sloos
EQUITY_SERIES = "EQIDX"  # spx, from staged prices
# Series whose last date (NULL values included) ends the month spine, besides the equity index.
SPINE_END_SERIES: tuple[str, ...] = ("POLRATE_D", "GOV10Y_D", "CREDSPR_D")
RECESSION_SERIES = "RECIND_M"

# Derived liquidity series: signed sums of as-of aligned inputs, inputs in formula order.
DERIVED_FORMULAS: dict[str, tuple[tuple[str, float], ...]] = {
    "NETLIQ": (("CBASSETS_W", 1.0), ("REVREPO_D", -1.0), ("TGA_W", -1.0)),
    "GLOBALUSD": (("MONBASE_M", 1.0), ("CUSTODY_W", 1.0)),
}
DERIVED_INPUTS: tuple[str, ...] = ("CBASSETS_W", "REVREPO_D", "TGA_W", "MONBASE_M", "CUSTODY_W")

# Regime columns shown in the indicator monitor, in display order.
INDICATOR_COLUMNS: tuple[str, ...] = (
    "ff12", "spr", "y1012", "baa12", "usd12", "y2ff", "ffgap", "sloos", "sahm", "claims", "spxgap", "baa",
)
# Flag keys in stage order: vulnerability, breakdown, recovery.
FLAG_KEYS: tuple[str, ...] = ("S1", "S2", "S3", "S4", "T1", "T2", "T3", "T4", "H1", "H2", "H3")

# Label vocabularies.
SEASONS: tuple[str, ...] = ("spring", "summer", "autumn", "winter")
PHASES: tuple[str, ...] = ("riskon", "leverage", "repair", "riskoff")
STANCES: tuple[str, ...] = ("normal", "nochase", "reduce", "restore")

# Cadence order used to resolve a series listed with several cadences (fastest first).
CADENCE_ORDER: tuple[str, ...] = ("daily", "weekly", "monthly")

MART_NAMES: tuple[str, ...] = (
    "dim_series", "fct_observations", "fct_regime", "fct_indicator_monitor",
    "fct_monitor_caps", "fct_stance_episodes", "fct_yield_curve",
)


def _d(text: str) -> _dt.date:
    return _dt.date.fromisoformat(text)


@dataclass(frozen=True)
class RegimeParams:
    """Windows, gates and minimum counts of the regime rules."""

    panel_start: _dt.date = field(default_factory=lambda: _d("1985-01-01"))
    display_start: _dt.date = field(default_factory=lambda: _d("1987-01-01"))
    history_start: _dt.date = field(default_factory=lambda: _d("2003-01-01"))
    since2000_start: _dt.date = field(default_factory=lambda: _d("2000-01-01"))
    spread_source: str = "mean_7day"  # or "business_day"
    season_window: int = 6
    phase_window: int = 6
    season_gate: float = 0.25
    phase_confirm: int = 2
    vulnerability_min: int = 2
    breakdown_min: int = 2
    recovery_min: int = 2
    memory_months: int = 24
    require_t1: bool = False
    carry_limit: int = 2  # months a sahm or rec reading may be carried
    trend_months: int = 10  # length of the equity trend average
    sahm_level: float = 0.5
    mad_multiplier: float = 6.0
    last_years_months: int = 120  # length of the trailing display range

    def __post_init__(self) -> None:
        if self.spread_source not in ("mean_7day", "business_day"):
            raise ValueError(f"spread_source must be mean_7day or business_day, not {self.spread_source!r}")
        for name in ("season_window", "phase_window", "phase_confirm", "memory_months", "trend_months"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
