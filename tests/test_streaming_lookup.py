"""Streaming restarts and the rate-limited lookup job.

The search service here is a stand-in function; its answers are made up for
the tests.
"""

from __future__ import annotations

import json
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from compare import diff
from handmade import agent, data_dir
from namelink.operators import lookup as lk
from namelink.plans import lookup as plk


def _split_copy(src_dir: str, name: str, parts: int, spark) -> str:
    """A folder holding ``name`` as ``parts`` files, to stream file by file."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    staging = os.path.join(folder, "staging")
    df.repartition(parts).write.parquet(staging)
    target = os.path.join(folder, f"{name}.parquet")
    os.makedirs(target)
    for i, f in enumerate(sorted(p for p in os.listdir(staging) if p.endswith(".parquet"))):
        shutil.copy(os.path.join(staging, f), os.path.join(target, f"part-{i:03d}.parquet"))
    for t in ("agent", "collector", "registry_record", "target_link"):
        if t != name:
            os.symlink(os.path.join(src_dir, f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    return folder


def test_lookup_calls_each_distinct_name_once(spark, sf_small):
    calls = spark.sparkContext.accumulator(0)

    def service(url):
        calls.add(1)
        if "Marden" in url:
            return 429, None
        return 200, json.dumps({"expanded-result": [], "num-found": 0})

    out = plk.lookup_orcid(spark, sf_small, transport=service, rate_per_second=1e6, backoff=0.0)
    rows = out.collect()
    names = {r.searched_name for r in rows}
    first = calls.value
    assert first == len(names)
    assert len(rows) == out.select("agent_id").distinct().count()
    out.where(F.col("http_status") == 200).count()
    assert calls.value == first
    assert {r.error_code for r in rows} <= {None, "429"}


def test_lookup_retries_then_records_failure(spark):
    tries = []

    def flaky(url):
        tries.append(url)
        return (500, None) if len(tries) < 3 else (200, "{}")

    call = lk._caller(flaky, interval=0.0, max_attempts=3, backoff=0.0)
    import pandas as pd

    out = list(call([pd.DataFrame({"searched_name": ["Ann Lee"], "url": ["u"]})]))[0]
    assert out["attempt"][0] == 3 and out["http_status"][0] == 200


def test_author_index_rows_for_answers_and_failures(spark, tmp_path):
    names = ["Good", "Limited", "Broken", "Silent", "Odd", "Empty"]
    folder = data_dir(spark, tmp_path / "in", agent=[agent(i, "Ann", n) for i, n in enumerate(names)] + [agent(9, "Ann", "Good")])

    def service(url):
        if "Good" in url:
            return 200, json.dumps({"meta": {"count": 1}, "results": [{"id": "A1", "display_name": "Ann Good", "works_count": 3}]})
        answers = {"Limited": (429, None), "Broken": (200, '{"results": [{"id"'), "Silent": (None, None), "Odd": (200, "<html>"), "Empty": (200, '{"results": []}')}
        return next(answer for name, answer in answers.items() if name in url)

    found = plk.lookup_openalex(spark, folder, transport=service, rate_per_second=1e6).collect()
    good = [("A1", "Ann Good", 3)]
    assert {r.agent_id: (r.http_status, [tuple(x) for x in r.results]) for r in found} == {
        0: (200, good), 1: (429, []), 2: (200, []), 3: (None, []), 4: (200, []), 5: (200, []), 9: (200, good),
    }
