"""Hand-worked cases: revisions, carry-forward, trend, season, phase, stance, episodes, scores, caps, curve."""

import datetime as dt
import json

from pyspark.sql import functions as F

from cyclewatch.operators import alignment, curve, episodes, monitor, panel, regime
from cyclewatch.params import RegimeParams
from cyclewatch.sources import fetches

D = dt.date


def months(n, start=D(2000, 1, 1)):
    out, y, m = [], start.year, start.month
    for _ in range(n):
        out.append(D(y, m, 1))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def fetch_row(fid, series, day, obs, retrieved=None, economy="E1"):
    body = json.dumps({"count": len(obs), "observations": [
        {"date": d, "realtime_end": str(day), "realtime_start": str(day), "value": v} for d, v in obs]})
    ts = retrieved or dt.datetime(day.year, day.month, day.day, 1, 0, 0)
    return (fid, economy, series, day, ts, [("api_key", "made-up-key-for-test")], body, None)


FETCH_SCHEMA = ("fetch_id long, economy string, series_id string, ingested_at date, retrieved_at timestamp, "
                "request_params array<struct<name:string,value:string>>, response string, series_meta string")


def test_newer_missing_value_replaces_older_number(spark):
    rows = [
        fetch_row(1, "S", D(2024, 4, 1), [("2024-01-01", "1.0"), ("2024-02-01", "2.0"), ("2024-03-01", "3.0")]),
        fetch_row(2, "S", D(2024, 5, 1), [("2024-02-01", "2.5"), ("2024-03-01", ".")]),
    ]
    df = spark.createDataFrame(rows, FETCH_SCHEMA)
    staged = {r.observation_date.isoformat(): r.value for r in fetches.stage_observations(df).collect()}
    assert staged == {"2024-01-01": 1.0, "2024-02-01": 2.5, "2024-03-01": None}


def test_same_day_rerun_replaces_landing_and_bad_bodies_are_quarantined(spark):
    day = D(2024, 5, 1)
    rows = [
        fetch_row(1, "S", D(2024, 4, 1), [("2024-01-01", "1.0"), ("2024-02-01", "2.0")]),
        fetch_row(2, "S", day, [("2024-01-01", "9.0"), ("2024-02-01", "8.0")], dt.datetime(2024, 5, 1, 1)),
        fetch_row(3, "S", day, [("2024-01-01", "7.0")], dt.datetime(2024, 5, 1, 2)),
        # made-up error document and truncated body for the test
        (4, "E1", "T", day, dt.datetime(2024, 5, 1, 1), [], '{"error_code": 500, "error_message": "x"}', None),
        (5, "E1", "U", day, dt.datetime(2024, 5, 1, 1), [], '{"count": 2, "observations": [{"date": "2024', None),
        (6, "E1", "V", day, dt.datetime(2024, 5, 1, 1), [], '{"count": 3, "observations": []}', None),
    ]
    df = spark.createDataFrame(rows + [rows[1]], FETCH_SCHEMA)
    staged = {r.observation_date.isoformat(): r.value for r in fetches.stage_observations(df).collect()}
    # The rerun (fetch 3) replaces fetch 2 entirely; 2024-02-01 falls back to the older landing.
    assert staged == {"2024-01-01": 7.0, "2024-02-01": 2.0}
    reasons = {r.fetch_id: r.reason for r in fetches.reject_bad_responses(df).collect()}
    assert reasons == {4: "error_document", 5: "invalid_json", 6: "count_mismatch"}


def test_value_parsing(spark):
    df = spark.createDataFrame([(t,) for t in ["1.5", "-2", "+3.25", "1e3", ".", "", "ND", "NA", "n.a.", "1,234.5", " 1"]],
                               "t string")
    got = [r.v for r in df.select(F.col("t"), fetches.plain_number("t").alias("v")).collect()]
    assert got == [1.5, -2.0, 3.25, 1000.0, None, None, None, None, None, None, None]


def test_asof_and_derived_series(spark):
    obs = spark.createDataFrame([
        ("E1", "MONBASE_M", D(2024, 1, 1), 50.0),
        ("E1", "CBASSETS_W", D(2024, 1, 3), 100.0), ("E1", "TGA_W", D(2024, 1, 3), 5.0),
        ("E1", "CUSTODY_W", D(2024, 1, 3), 7.0),
        ("E1", "REVREPO_D", D(2024, 1, 4), 10.0),
        ("E1", "CBASSETS_W", D(2024, 1, 10), 110.0), ("E1", "CUSTODY_W", D(2024, 1, 10), 8.0),
    ], "economy string, series_id string, observation_date date, value double")
    derived = alignment.derive_series(alignment.asof_align(obs))
    got = {(r.series_id, r.observation_date.day): r.value for r in derived.collect()}
    assert got == {("GLOBALUSD", 3): 57.0, ("GLOBALUSD", 4): 57.0, ("GLOBALUSD", 10): 58.0,
                   ("NETLIQ", 4): 85.0, ("NETLIQ", 10): 95.0}


def _panel_rows(spark, values, col):
    ms = months(len(values))
    return spark.createDataFrame([("E1", m, v) for m, v in zip(ms, values)], f"economy string, month date, {col} double")


def test_carry_forward_limited_and_unlimited(spark):
    p = RegimeParams(panel_start=D(2000, 1, 1))
    obs = spark.createDataFrame(
        [("E1", "UNEMPGAP_M", D(2000, 1, 1), 1.0), ("E1", "UNEMPGAP_M", D(2000, 5, 1), 2.0),
         ("E1", "LRPOLICY_Q", D(2000, 1, 15), 1.0), ("E1", "LRPOLICY_Q", D(2000, 5, 15), 2.0),
         ("E1", "POLRATE_D", D(2000, 5, 2), None)],
        "economy string, series_id string, observation_date date, value double")
    prices = spark.createDataFrame([], "economy string, series_id string, observation_date date, value double")
    out = panel.monthly_panel(obs, prices, p).orderBy("month").collect()
    assert [r.sahm for r in out] == [1.0, 1.0, 1.0, None, 2.0]
    assert [r.lr_ff for r in out] == [1.0, 1.0, 1.0, 1.0, 2.0]


def test_spine_ends_at_last_spine_series_month(spark):
    p = RegimeParams(panel_start=D(2000, 1, 1))
    obs = spark.createDataFrame(
        [("E1", "POLRATE_D", D(2000, 3, 2), None), ("E1", "UNEMPGAP_M", D(2000, 6, 1), 1.0),
         ("E1", "UNEMPGAP_M", D(1999, 6, 1), 1.0), ("E2", "POLRATE_D", D(1999, 12, 31), 1.0)],
        "economy string, series_id string, observation_date date, value double")
    prices = spark.createDataFrame([("E1", "EQIDX", D(2000, 2, 3), 10.0)],
                                   "economy string, series_id string, observation_date date, value double")
    out = panel.monthly_panel(obs, prices, p).orderBy("month").collect()
    # E1 runs Jan-Mar 2000 (a NULL policy-rate row still ends the spine); E2 ends before the start.
    assert [(r.economy, r.month) for r in out] == [("E1", D(2000, 1, 1)), ("E1", D(2000, 2, 1)), ("E1", D(2000, 3, 1))]
    assert [r.spx for r in out] == [None, 10.0, None]


def test_ten_month_trend_needs_full_window(spark):
    df = _panel_rows(spark, [float(i) for i in range(1, 12)], "spx")
    for c in ("ff", "ff_bd", "y2", "y10", "baa", "claims", "usd", "lr_ff"):
        df = df.withColumn(c, F.lit(None).cast("double"))
    out = panel.panel_changes(df).orderBy("month").collect()
    assert [r.sma10 for r in out] == [None] * 9 + [5.5, 6.5]


def test_season_table(spark):
    cases = [(None, 0.5, None, False), (0.25, 0.25, "spring", False), (0.125, -0.125, "spring", True),
             (0.5, -0.5, "summer", False), (0.0, -0.5, "autumn", False), (-0.5, -0.5, "winter", False)]
    ms = months(len(cases))
    df = spark.createDataFrame([("E1", m, a, b) for m, (a, b, _, _) in zip(ms, cases)],
                               "economy string, month date, d6_ff double, d6_10 double")
    out = regime.with_season(df).orderBy("month").collect()
    assert [(r.season, r.season_carried) for r in out] == [(s, c) for _, _, s, c in cases]


def test_phase_confirmation_example(spark):
    readings = [None, "riskon", "leverage", None, "leverage", "riskoff", "repair", "repair"]
    ms = months(len(readings))
    df = spark.createDataFrame([("E1", m, r) for m, r in zip(ms, readings)], "economy string, month date, r string")
    out = regime.confirm_label(df, "r", 2, ("economy",), "phase").orderBy("month").collect()
    assert [r.phase for r in out] == [None, "riskon", "riskon", "riskon", "leverage", "leverage", "leverage", "repair"]


STANCE_TABLE = [  # n_s, n_t, n_h, spx, stance
    (0, 2, 0, 100.0, "normal"), (2, 0, 1, 105.0, "nochase"), (0, 2, 2, 100.0, "reduce"), (0, 0, 1, 80.0, "reduce"),
    (0, 2, 2, 90.0, "restore"), (0, 1, 0, 95.0, "restore"), (0, 2, 0, 100.0, "reduce"), (0, 0, 2, 110.0, "restore"),
    (0, 0, 2, 115.0, "normal"), (0, 2, 0, 120.0, "reduce"),
]


def _stance_frame(spark):
    ms = months(len(STANCE_TABLE))
    df = spark.createDataFrame([("E1", m, a, b, c, s) for m, (a, b, c, s, _) in zip(ms, STANCE_TABLE)],
                               "economy string, month date, n_s int, n_t int, n_h int, spx double")
    df = df.withColumn("f_t1", F.lit(False))
    return regime.stance_walk(regime.with_memory_trigger(df))


def test_stance_table(spark):
    out = _stance_frame(spark).orderBy("month").collect()
    assert [r.stance for r in out] == [t[4] for t in STANCE_TABLE]
    assert [r.s24 for r in out] == [0] + [2] * 9


def test_episodes_from_stance_table(spark):
    eps = episodes.stance_episodes(_stance_frame(spark)).orderBy("start_month").collect()
    def r9(x):
        return None if x is None else round(x, 9)

    got = [(r.start_month.month, r.exit_month.month if r.exit_month else None, r.months, r.spx_in, r.spx_out,
            r9(r.spx_change_pct), r9(r.worst_drawdown_pct), r.is_open) for r in eps]
    assert got == [(3, 5, 2, 100.0, 90.0, -10.0, -20.0, False), (7, 8, 1, 100.0, 110.0, 10.0, 0.0, False),
                   (10, None, 1, 120.0, None, None, 0.0, True)]


def test_scores(spark):
    df = spark.createDataFrame([("le", 0.25, None, 0.25), ("le", 0.25, None, 0.5), ("ge", 0.0, None, 0.0),
                                ("band", 1.0, 0.0, 1.0), ("band", 1.0, 0.0, 0.0), ("band", 1.0, 0.0, -0.25),
                                (None, None, None, 1.0)], "rule string, t1 double, t2 double, v double")
    got = [r.s for r in df.select(monitor.score(F.col("v"), F.col("rule"), F.col("t1"), F.col("t2")).alias("s")).collect()]
    assert got == [2, -2, 2, 2, 0, -2, None]


def test_caps(spark):
    rows = [("E1", "all", "a", D(2000, i + 1, 1), v, "0.5") for i, v in enumerate([1.0, 2.0, 3.0, 4.0, 100.0])]
    rows += [("E1", "all", "b", D(2000, i + 1, 1), v, "0.5") for i, v in enumerate([0.0, 0.0, 0.0, 0.25])]
    df = spark.createDataFrame(rows, "economy string, range_key string, indicator string, month date, value double, "
                                     "ref_lines string")
    got = {r.indicator: (r.med, r.mad, r.cap, r.is_clipped) for r in monitor.monitor_caps(df).collect()}
    assert got == {"a": (3.0, 1.0, 9.0, True), "b": (0.0, 0.0, 0.5, False)}


def test_reference_line_parsing(spark):
    df = spark.createDataFrame([("0|1",), ("0|x|",), ("",), (None,), (" 2 | 0.5",)], "r string")
    got = [r.m for r in df.select(monitor.max_reference_line("r").alias("m")).collect()]
    assert got == [1.0, 0.0, 0.0, 0.0, 2.0]


def test_curve_snapshots(spark):
    tenors = spark.createDataFrame([(s, float(i), s, i == 0) for i, s in enumerate(["A", "B", "C", "D", "E", "F"])],
                                   "series_id string, tenor_years double, tenor_label string, is_policy_rate boolean")
    full_days = [D(2023, 8, 30), D(2024, 2, 28), D(2024, 8, 31)]
    partial_days = [D(2024, 2, 29), D(2024, 9, 3)]
    rows = [("E1", s, d, 1.0) for d in full_days for s in "ABCDEF"]
    rows += [("E1", s, d, 1.0) for d in partial_days for s in "ABCDE"]
    obs = spark.createDataFrame(rows, "economy string, series_id string, observation_date date, value double")
    out = curve.yield_curve(obs, tenors).collect()
    snaps = {(r.snapshot, r.snapshot_date) for r in out}
    assert len(out) == 18
    assert snaps == {("now", D(2024, 8, 31)), ("m6", D(2024, 2, 28)), ("m12", D(2023, 8, 30))}
