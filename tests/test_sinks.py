"""Sinks: exact CSV round trips, run partitions and link-table merges.

Names below are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from namelink import schemas
from namelink.operators import sinks

TRICKY = [
    (1, "  Alice ", "Alice", "full_name", "0000-0002-1825-0097", 92),
    (2, 'Bruno "B" Lee', "B, Lee", "other_names_3", "0000-0002-1825-0097", 70),
    (3, "Line\nbreak", "", "credit_names", None, 100),
    (4, None, "Ünïcödé 李", "full_name", "", 81),
    (4, None, "Ünïcödé 李", "full_name", "", 81),
]


def matches(spark):
    return spark.createDataFrame(TRICKY, schemas.MATCHES)


def test_csv_round_trip_is_exact_and_appends(spark):
    path = os.path.join(tempfile.mkdtemp(), "m")
    sinks.append_matches(matches(spark), path)
    back = sinks.read_matches(spark, path)
    assert sorted(back.collect()) == sorted(matches(spark).collect())
    sinks.append_matches(matches(spark), path)
    assert sinks.read_matches(spark, path).count() == 2 * len(TRICKY)


def test_rejects_filed_by_failure_point(spark):
    path = os.path.join(tempfile.mkdtemp(), "r")
    screened = spark.createDataFrame(
        [(1, "Dr", None, "Marden", None, "title"), (2, " and ", "", "X", None, "team"), (3, "Ann", None, "Lee", None, None)],
        schemas.SCREENED,
    )
    sinks.write_rejects(screened, path)
    assert sorted(d for d in os.listdir(path) if d.startswith("failure_point=")) == ["failure_point=team", "failure_point=title"]
    back = sorted(sinks.read_rejects(spark, path).collect())
    assert [tuple(r) for r in back] == [(1, "Dr", None, "Marden", "title"), (2, " and ", "", "X", "team")]


def test_run_partitions_are_isolated(spark):
    path = os.path.join(tempfile.mkdtemp(), "runs")
    m = matches(spark)
    sinks.write_run(m, path, "12-01_09:30")
    sinks.write_run(m.limit(1), path, "12-02_10:00")
    assert sinks.read_run(spark, path, "12-01_09:30").count() == len(TRICKY)
    sinks.write_run(m.limit(2), path, "12-02_10:00")
    assert sinks.read_run(spark, path, "12-01_09:30").count() == len(TRICKY)
    assert sinks.read_run(spark, path, "12-02_10:00").count() == 2
