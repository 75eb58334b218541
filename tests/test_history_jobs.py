"""Growth, violation counts, label tables, restaging from landed folders and parameter scenarios."""

import datetime as dt

from pyspark.sql import functions as F

from cyclewatch.operators import growth, monitor
from cyclewatch.plans import queries as q

D = dt.date


def test_growth_looks_back_a_calendar_year(spark):
    rows = [("E", "S", D(2024, 1, 31), 100.0), ("E", "S", D(2025, 1, 30), 110.0), ("E", "S", D(2025, 1, 31), 120.0),
            ("F", "S", D(2025, 1, 31), 0.0), ("F", "S", D(2025, 2, 1), 5.0)]
    df = spark.createDataFrame(rows, "economy string, series_id string, observation_date date, value double")
    got = growth.observation_growth(df, D(2025, 1, 1)).orderBy("economy", "observation_date").collect()
    assert [r.value_yoy_pct and round(r.value_yoy_pct, 9) for r in got] == [None, None, 20.0, None, None]
    assert [r.value_mom_pct and round(r.value_mom_pct, 6) for r in got] == [None, 10.0, 9.090909, None, None]
    assert [r.value_indexed and round(r.value_indexed, 6) for r in got] == [90.909091, 100.0, 109.090909, None, None]


def test_label_tables_keep_only_their_columns(spark):
    labels = spark.createDataFrame([("phase", "riskon", "Risk on", 1, "dropped"), ("Phase", "other", "", 2, "")],
                                   "kind string, key string, label string, phase_no int, description string")
    phases = monitor.conform_labels(labels, "phase")
    assert phases.columns == list(monitor.LABEL_TABLES["phase"])
    assert [tuple(r) for r in phases.collect()] == [("riskon", 1, "Risk on", None, None, None, None)]


def test_season_scenarios_change_no_phase_and_no_stance(spark, data_dir):
    rows = q.perturb_parameters(spark, f"{data_dir}/odd").where(F.col("scenario").startswith("season_")
                                                                | (F.col("scenario") == "baseline")).collect()
    assert rows and all(r.phase_changed == r.stance_changed == 0 for r in rows)
