"""Approximate caps and deciles against brute force: rank error bounds, exact small groups."""

import datetime as dt
import random

import numpy as np

from cyclewatch.operators import monitor


def _rank_ok(values, picked, target_rank, slack):
    """True when ``picked`` is a group value whose rank lies within ``slack`` of ``target_rank``."""
    ordered = sorted(values)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == picked]
    return bool(ranks) and min(abs(r - target_rank) for r in ranks) <= slack


def _scoped(spark, groups):
    rows = []
    for (economy, ind), values in groups.items():
        for i, v in enumerate(values):
            rows.append((economy, "all", ind, dt.date(1900 + i // 12, i % 12 + 1, 1), float(v), "0.5"))
    return spark.createDataFrame(rows, "economy string, range_key string, indicator string, month date, "
                                       "value double, ref_lines string")


def test_approx_caps_exact_when_small_and_within_rank_error_when_large(spark):
    rng = random.Random(5)
    groups = {("E1", "small"): [rng.choice([0.0, 0.25, 1.5, 3.0, 7.75]) for _ in range(80)],
              ("E1", "large"): [rng.gauss(0, 1) for _ in range(3000)],
              ("E2", "large"): [rng.randint(0, 50) / 4 for _ in range(1500)]}
    out = {(r.economy, r.indicator): r for r in monitor.approx_monitor_caps(_scoped(spark, groups)).collect()}
    for key, values in groups.items():
        r = out[key]
        n = len(values)
        med = float(np.median(values))
        if n <= 100:
            assert r.med == med
            assert r.mad == float(np.median(np.abs(np.array(values) - med)))
        else:
            assert _rank_ok(values, r.med, (n + 1) / 2, 0.01 * n)
            devs = list(np.abs(np.array(values) - r.med))
            assert _rank_ok(devs, r.mad, (n + 1) / 2, 0.01 * n)
        assert r.observed_max == max(values) and r.max_ref == 0.5
        assert r.cap == max(r.med + 6 * r.mad, 0.5) and r.is_clipped == (max(values) > r.cap)


def test_deciles_are_group_values_within_rank_error_and_monotone(spark):
    rng = random.Random(9)
    groups = {("E1", "a"): [rng.expovariate(1.0) for _ in range(2000)], ("E1", "b"): [1.0],
              ("E2", "a"): [rng.randint(-5, 5) for _ in range(37)]}
    rows = [(e, i, float(v)) for (e, i), vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "economy string, indicator string, value double")
    out = monitor.indicator_quantiles(df).collect()
    by_group = {}
    for r in out:
        by_group.setdefault((r.economy, r.indicator), []).append((r.q, r.value))
    for key, values in groups.items():
        got = sorted(by_group[key])
        assert [q for q, _ in got] == [round(0.1 * i, 1) for i in range(1, 10)]
        assert all(a[1] <= b[1] for a, b in zip(got, got[1:]))
        n = len(values)
        for q, v in got:
            assert _rank_ok(values, v, q * n, 0.01 * n + 1)
