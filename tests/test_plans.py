"""Plans: what is read before parsing, and what is moved."""

from cyclewatch.plans import queries as q


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def _physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_curve_picks_tenors_before_parsing(spark, data_dir):
    lines = _plan(q.complete_curve_days(spark, f"{data_dir}/sf0.001")).splitlines()
    parse = next(i for i, line in enumerate(lines) if "from_json" in line)
    # An operator's inputs are printed below it.
    assert any("Join LeftSemi" in line and "series_id" in line for line in lines[parse + 1:])


def test_recession_flag_does_not_move_the_observations(spark, data_dir):
    plan = _physical(q.build_fct_observations(spark, f"{data_dir}/sf0.001"))
    join = next(line for line in plan.splitlines() if "LeftOuter" in line and "month" in line)
    assert "BroadcastHashJoin" in join
