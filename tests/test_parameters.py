"""Parameters of the landing-decision, window and target jobs."""

import datetime as dt

from cyclewatch.operators import catalog, panel, regime
from cyclewatch.params import RegimeParams
from cyclewatch.plans import queries as q

D = dt.date


def test_required_series_cadence_and_ties(spark):
    cat = spark.createDataFrame([
        ("series", 0, "A", "weekly", None), ("context", 0, "A", "daily", None),
        ("derived", 0, "X", "daily", ["B", "A"]), ("series", 1, "B", "daily", None),
        ("context", 1, "C", "monthly", None), ("equities", 0, "Q", "daily", None),
    ], "section string, position int, id string, ingest string, inputs array<string>")
    got = {r.series_id: (r.ingest, r.origin) for r in catalog.required_series(cat).collect()}
    assert got == {"A": ("daily", "derived:X"), "B": ("daily", "series"), "C": ("monthly", "context")}
    assert {r.series_id for r in catalog.required_series(cat, "monthly").collect()} == {"C"}


def test_business_day_spread_uses_the_rate_of_shared_days(spark):
    columns = [c for c in panel.PANEL_COLUMNS if c not in ("ff", "ff_bd", "y10")]
    row = spark.sql("SELECT 'E1' AS economy, DATE'2000-01-01' AS month, 3D AS ff, 2D AS ff_bd, 5D AS y10, "
                    + ", ".join(f"CAST(NULL AS DOUBLE) AS {c}" for c in columns))
    assert panel.panel_changes(row).first().spr == 2.0
    assert panel.panel_changes(row, RegimeParams(spread_source="business_day")).first().spr == 3.0


def test_named_jobs_take_parameters(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first = q.build_monthly_panel(spark, root, RegimeParams(panel_start=D(2010, 1, 1))).agg({"month": "min"}).first()[0]
    assert first == D(2010, 1, 1)
    assert q.asof_align(spark, root, ["POLRATE_D"]).columns == ["economy", "observation_date", "POLRATE_D"]


def test_required_breakdown_flag(spark):
    rows = spark.createDataFrame([("E1", D(2000, 1, 1), 2, 2, None), ("E1", D(2000, 2, 1), 2, 2, False),
                                  ("E1", D(2000, 3, 1), 2, 2, True)],
                                 "economy string, month date, n_s int, n_t int, f_t1 boolean")

    def triggers(params):
        return [r.trigger for r in regime.with_memory_trigger(rows, params).orderBy("month").collect()]

    assert triggers(RegimeParams()) == [True, True, True]
    assert triggers(RegimeParams(require_t1=True)) == [False, False, True]
