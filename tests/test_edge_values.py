"""Hand-written rows for values at the edge of a rule; the answers are made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from namelink import schemas
from namelink.functions.names import format_name
from namelink.operators import registry, responses, sinks

NOON = dt.datetime(2025, 1, 1, 12)


def test_registry_id_with_line_feed_is_invalid(spark):
    ids = ["0000-0002-1825-0097", "0000-0002-1825-0097\n"]
    rows = spark.createDataFrame([(i, None, None, None, None, None, NOON) for i in ids], schemas.REGISTRY_RECORD)
    assert {r.orcid_id: r.valid for r in registry.id_check(rows).collect()} == {ids[0]: True, ids[1]: False}


def test_quote_before_final_line_feed_stays(spark):
    rows = spark.createDataFrame([("abc'\n",), ("'abc' ",)], "name string")
    assert [r[0] for r in rows.select(format_name(F.col("name"))).collect()] == ["Abc'", "Abc"]


@pytest.mark.parametrize(
    ("body", "whole"),
    [('{"a": 1}', True), (' {"a": "}"} \n', True), ('{"a": 1} more', False), ('{"a": 1}]', False), ('{"a": 1}}', False),
     ('{"a": 1}, {"b": 2}', False), ("[1]", False), ("{", False), ("", False), (None, False)],
)
def test_only_one_whole_object_is_an_answer(spark, body, whole):
    row = spark.createDataFrame([(body,)], "body string").select(responses.is_json_object(F.col("body"))).first()
    assert row[0] is whole


def test_run_without_matches_replaces_its_partition_alone(spark, tmp_path):
    row = (1, "A B", "A B", "full_name", "0000-0002-1825-0097", 90)
    matches = spark.createDataFrame([row], schemas.MATCHES)
    path = str(tmp_path / "runs")
    for run in ("12-01_09:30", "12-02_09:30"):
        sinks.write_run(matches, path, run)
    sinks.write_run(matches.limit(0), path, "12-01_09:30")
    assert [r.run_id for r in spark.read.parquet(path).collect()] == ["12-02_09:30"]
