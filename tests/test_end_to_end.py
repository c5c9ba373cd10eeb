"""Whole jobs on tiny tables written for the test (all names and answers are
made up), and independence from partitioning."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime

import pytest
from collections import Counter
from pyspark.sql import functions as F

from namelink import schemas
from namelink.plans.registry_batch import run_registry_link
from namelink.plans.responses import run_lookup_link
from namelink.plans.stages import RegistryStages
from namelink.sources.tables import Tables

T = datetime(2026, 1, 1)

AGENTS = [
    (1, "Alice", "M.", "Marden", None), (2, "Bruno", None, "Marden", None), (3, "Dr.", None, "Marden", None),
    (4, "Carmen", None, "Novak", "Dr."), (5, "J.", None, "Novak", None), (6, "Elena", None, "Zzyzx", None),
    (7, "Farid", "", "Marden", None), (8, "Greta", None, "Novak", None), (9, None, None, "Novak", None),
]
RECORDS = [
    ("0000-0002-1825-0097", "Alice", "Marden", None, ["", "Alice M Marden"], [], T),
    ("0000-0001-5109-3700", "B.", "Marden", "Bruno Marden", None, None, T),
    ("0000-0002-1694-233X", "Carmen", "Novak", None, [None, "Novak, Carmen"], None, T),
    ("0000-0003-0000-0001", "Xavier", "Marden", None, [], [], T),
]


def answer(rid, agent, status, hits=None, body=None, name="Alice M Marden"):
    if hits is not None:
        body = json.dumps({"expanded-result": hits, "num-found": len(hits)})
    code = None if status == 200 else ("unknown_error" if status is None else str(status))
    return (rid, agent, "orcid", name, status, body, code, 1, T, T)


HIT = {"orcid-id": "0000-0002-1825-0097", "given-names": "Alice", "family-names": "Marden", "credit-name": None,
       "other-name": ["Alice M Marden"], "email": []}
FAR = {"orcid-id": "0000-0009-0000-0009", "given-names": "Zed", "family-names": "Quill", "credit-name": None,
       "other-name": [], "email": []}
ANSWERS = [
    answer(1, 1, 200, [HIT]), answer(2, 2, 500, name="Bruno Marden"), answer(3, 4, None, name="Carmen Novak"),
    answer(4, 7, 200, [], name="Farid Marden"), answer(5, 8, 200, [FAR], name="Greta Novak"),
]


@pytest.fixture(scope="module")
def tiny(spark):
    folder = tempfile.mkdtemp(prefix="tiny-tables-")
    agent = [(i, f, m, l, t, 1, None, T) for i, f, m, l, t in AGENTS]
    tables = {
        "agent": spark.createDataFrame(agent, schemas.AGENT),
        "collector": spark.createDataFrame([(10, 1, 0, True, T), (10, 2, 1, None, T)], schemas.COLLECTOR),
        "registry_record": spark.createDataFrame(RECORDS, schemas.REGISTRY_RECORD),
        "lookup_response": spark.createDataFrame(ANSWERS, schemas.LOOKUP_RESPONSE),
        "target_link": spark.createDataFrame([], schemas.TARGET_LINK),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_registry_job_accounts_for_every_agent(spark, tiny):
    run = run_registry_link(Tables(spark, tiny), out_dir=os.path.join(tempfile.mkdtemp(), "run"))
    linked = {r.agent_id for r in run.passed.collect()}
    ledger = {r.agent_id: r.failure_point for r in run.ledger.collect()}
    extracted = {r.agent_id for r in run.screened.collect()}
    assert linked.isdisjoint(ledger) and linked | set(ledger) == extracted
    assert ledger[3] == "title" and ledger[5] == "short_name" and ledger[6] == "no_candidates"
    assert {1, 2} <= linked
    for sub in ("passed", "failed", "rejects", "ledger", "funnel", "screened", "candidates", "match_records"):
        assert os.path.isdir(os.path.join(run.out_dir, sub)), sub
    funnel = {(r.stage, r.outcome): r.n for r in run.funnel.collect()}
    assert len(funnel) == 12 and funnel[("extract", "read")] == len(AGENTS)


def test_lookup_job_ledger_reasons(spark, tiny):
    run = run_lookup_link(Tables(spark, tiny), out_dir=os.path.join(tempfile.mkdtemp(), "lookup"))
    assert [(r.agent_id, r.target_name, r.match_confidence) for r in run.passed.collect()] == [(1, "Alice M Marden", 100)]
    ledger = {r.agent_id: r.failure_point for r in run.ledger.collect()}
    assert ledger == {2: "500", 4: "unknown_error", 7: "no_candidates", 8: "low_score"}


def test_match_rows_do_not_depend_on_partitions(spark, sf_small):
    def rows(parts):
        t = Tables(spark, sf_small)
        t.agent = t.agent.repartition(parts)
        t.registry_record = t.registry_record.repartition(parts)
        return Counter(tuple(r) for r in RegistryStages(t).match_records.collect())

    assert rows(1) == rows(7)
