"""Bodies at the edge of validity, tables stored as folders, and rewrites. All bodies are made up for the tests."""

import datetime as dt

import pytest

from cyclewatch.functions.columns import max_reference_line
from cyclewatch.plans import queries as q
from cyclewatch.sources import fetches
from cyclewatch.sources.tables import SERIES_FETCHES
from cyclewatch.sources.prices import six_decimals
from cyclewatch.sources.writers import read_partitioned, write_partitioned

ROW = '{"date": "2020-01-01", "value": "1.5"}'
GOOD = '{"count": 1, "observations": [' + ROW + "]}"
BODIES = {
    GOOD: None, GOOD + "\n": None, "\t" + GOOD + " \t": None, GOOD + GOOD: "invalid_json", GOOD + " x": "invalid_json",
    GOOD.replace('"', "'"): "invalid_json", '{"count": NaN, "observations": []}': "invalid_json", "[1]": "invalid_json", "7": "invalid_json",
    "": "invalid_json", GOOD[:-5]: "invalid_json", '{"error_code": null, "observations": []}': "error_document", '{"count": 1}': "error_document",
    '{"observations": {}}': "error_document", '{"count": 2, "observations": [' + ROW + "]}": "count_mismatch",
    '{"count": 2, "observations": [7, ' + ROW + "]}": None, GOOD + "} trailing": "invalid_json", GOOD + ',"x":1': "invalid_json",
    GOOD + "," + GOOD: "invalid_json", GOOD + "],[{}": "invalid_json", "null": "invalid_json", '{"count": 1, "observations": null}': "error_document",
    GOOD[:-1] + ', "more": {"a": [1, {"b": null}]}}': None,
}


def test_each_body_gets_its_reason(spark):
    rows = [(k, "E", "S", dt.date(2020, 2, 1), dt.datetime(2020, 2, 1), b) for k, b in enumerate(BODIES)]
    frame = spark.createDataFrame(rows, "fetch_id long, economy string, series_id string, ingested_at date, retrieved_at timestamp, response string")
    reasons = {r["fetch_id"]: r["reason"] for r in fetches.reject_bad_responses(frame).collect()}
    assert {b: reasons.get(k) for k, b in enumerate(BODIES)} == BODIES
    found = fetches.explode_observations(frame).select("fetch_id", "value").collect()
    assert sorted(map(tuple, found)) == [(k, 1.5) for k, b in enumerate(BODIES) if BODIES[b] is None]


def test_metadata_and_counts_need_a_whole_document(spark):
    meta = '{"seriess": [{"id": "S", "title": "T"}]}'
    bodies = {(GOOD, meta): ("T", 1), (GOOD + "} x", meta + "} x"): (None, None), (GOOD + ',"x":1', meta + ',"x":1'): (None, None), (GOOD, None): (None, 1)}
    rows = [(k, f"E{k}", "S", dt.date(2020, 2, 1), dt.datetime(2020, 2, 1), [], r, m) for k, (r, m) in enumerate(bodies)]
    frame = spark.createDataFrame(rows, SERIES_FETCHES)
    found = {r["economy"]: (r["title"], r["n_observations"]) for r in fetches.landing_manifests(frame).collect()}
    assert found == {f"E{k}": want for k, want in enumerate(bodies.values())}
    assert [r["economy"] for r in fetches.stage_series_metadata(frame).collect()] == ["E0"]


def test_each_body_is_parsed_once(spark, data_dir):
    plan = q.stage_observations(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count('from_json(ArrayType(StructType(StructField(count') == 1


def test_numbers_as_text(spark):
    one = spark.range(1)
    texts = one.select(*[six_decimals(fetches.F.lit(x)) for x in (0.0000005, 12.5, 1234567.1)]).first()
    assert list(texts) == ["0.000000", "12.500000", "1234567.100000"]
    assert one.select(max_reference_line(fetches.F.lit("1d|NaN|-3"))).first()[0] == 0.0


def test_rewrites_drop_what_is_gone_and_keep_text(spark, tmp_path):
    path = str(tmp_path / "t")
    write_partitioned(spark.createDataFrame([("01", 1), ("02", 2)], "economy string, x int"), path, ["economy"])
    write_partitioned(spark.createDataFrame([("01", 3)], "economy string, x int"), path, ["economy"])
    table = read_partitioned(spark, path)
    assert table.columns == ["economy", "x"] and [tuple(r) for r in table.collect()] == [("01", 3)]
