"""Response bodies are large, so no scan may hold thousands of them at once."""

import pytest
from cyclewatch.plans import queries as q
from cyclewatch.sources.tables import SCHEMAS, Tables

BATCH_SIZE = "spark.sql.parquet.columnarReaderBatchSize"


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_few_bodies_are_decoded_at_once(spark, scratch):
    before = spark.conf.get(BATCH_SIZE)
    rows = spark.range(100).selectExpr("id AS fetch_id", "'{}' AS response").coalesce(1)
    rows.write.parquet(f"{scratch}/series_fetches.parquet")
    bodies = Tables(spark, scratch).series_fetches.select("fetch_id", "response")
    assert sorted(bodies.collect()) == [(i, "{}") for i in range(100)]
    node = bodies._jdf.queryExecution().executedPlan()
    while node.nodeName() != "ColumnarToRow":
        node = node.children().head()
    assert node.metrics().apply("numInputBatches").value() == 13
    assert spark.conf.get(BATCH_SIZE) == before
