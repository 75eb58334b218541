"""The stance fold against a plain loop; results independent of row order and other entities."""

import datetime as dt
import random

from pyspark.sql import functions as F

from cyclewatch.operators import regime
from cyclewatch.params import RegimeParams


def loop_stance(rows, p=RegimeParams()):
    """Plain sequential walk, the definition the fold must reproduce."""
    out, prev = [], None
    hist = []
    for n_s, n_t, n_h in rows:
        hist.append(n_s)
        s24 = max(hist[-p.memory_months:])
        trig = n_t >= p.breakdown_min and s24 >= p.vulnerability_min
        calm = "nochase" if n_s >= p.vulnerability_min else "normal"
        if prev == "reduce":
            nxt = "restore" if n_h >= p.recovery_min else "reduce"
        elif prev == "restore":
            nxt = "reduce" if trig else (calm if n_t == 0 else "restore")
        else:
            nxt = "reduce" if trig else calm
        out.append(nxt)
        prev = nxt
    return out


def _frame(spark, data):
    rows = []
    for economy, seq in data.items():
        for i, (a, b, c) in enumerate(seq):
            rows.append((economy, dt.date(1990 + i // 12, i % 12 + 1, 1), a, b, c))
    random.Random(7).shuffle(rows)
    df = spark.createDataFrame(rows, "economy string, month date, n_s int, n_t int, n_h int")
    return df.withColumn("f_t1", F.lit(False)).repartition(5)


def test_fold_matches_loop_on_random_histories(spark):
    rng = random.Random(11)
    data = {f"E{k}": [(rng.randint(0, 4), rng.randint(0, 4), rng.randint(0, 3)) for _ in range(rng.randint(1, 300))]
            for k in range(12)}
    out = regime.stance_walk(regime.with_memory_trigger(_frame(spark, data))).collect()
    got = {}
    for r in sorted(out, key=lambda r: (r.economy, r.month)):
        got.setdefault(r.economy, []).append(r.stance)
    assert got == {e: loop_stance(seq) for e, seq in data.items()}


def test_other_entities_do_not_change_results(spark):
    rng = random.Random(3)
    alone = {"A": [(rng.randint(0, 4), rng.randint(0, 4), rng.randint(0, 3)) for _ in range(120)]}
    crowd = dict(alone, **{f"B{k}": [(1, 2, 3)] * 50 for k in range(5)})
    one = regime.stance_walk(regime.with_memory_trigger(_frame(spark, alone))).where("economy = 'A'")
    many = regime.stance_walk(regime.with_memory_trigger(_frame(spark, crowd))).where("economy = 'A'")
    assert sorted(one.select("month", "stance").collect()) == sorted(many.select("month", "stance").collect())


def test_regime_plan_has_no_python_and_partitions_windows(spark, data_dir):
    from cyclewatch.plans.pipeline import Pipeline
    df = Pipeline.from_tables(spark, f"{data_dir}/sf0.001").regime
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_bodies_are_scanned_once_per_job(spark, data_dir):
    from cyclewatch.plans import queries as q

    def static_plan(job):
        # Adaptive execution reuses exchanges only at run time; the static plan shows the reuse.
        previous = spark.conf.get("spark.sql.adaptive.enabled")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            return job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", previous)

    for job in (q.build_fct_regime, q.build_fct_observations, q.stage_observations):
        plan = static_plan(job)
        body_scans = [line for line in plan.splitlines() if "FileScan" in line and "response#" in line]
        reused = plan.count("ReusedExchange")
        assert len(body_scans) == 1 or (len(body_scans) == 2 and reused >= 1), job.__name__
        assert "from_json" not in "".join(line for line in plan.splitlines() if "DataFilters" in line)
