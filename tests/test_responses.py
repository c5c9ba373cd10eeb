"""Stored lookup answers: which one counts, its status, and parsed hits.

Answer bodies below are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from namelink import schemas
from namelink.operators import responses as rsp
from namelink.plans.responses import score_hits

T = datetime(2026, 11, 1)
HIT = {"orcid-id": "0000-0002-1825-0097", "given-names": "Alice", "family-names": "Marden", "credit-name": None,
       "other-name": ["", "Alice M Marden"], "email": []}


def row(rid, agent, status, body, attempt=1, minutes=0, service="orcid", name="Alice M Marden "):
    code = None if status == 200 else ("unknown_error" if status is None else str(status))
    return (rid, agent, service, name, status, body, code, attempt, T + timedelta(minutes=minutes), T + timedelta(days=1))


def answers(spark):
    rows = [
        row(1, 1, 429, None),
        row(2, 1, 200, json.dumps({"expanded-result": [HIT], "num-found": 1}), attempt=2, minutes=1),
        row(3, 1, 200, json.dumps({"expanded-result": [HIT], "num-found": 1}), attempt=2, minutes=1),
        row(4, 2, 200, json.dumps({"expanded-result": [], "num-found": 0})),
        row(5, 3, 200, json.dumps({"expanded-result": None})),
        row(6, 4, 200, json.dumps({"num-found": 0})),
        row(7, 5, 500, None),
        row(8, 6, None, None),
        row(9, 7, 200, '{"expanded-result": [{"orcid-id": "0000-0002-1825-0097"'),
        row(10, 8, 200, "<html>busy</html>"),
        row(11, 9, 200, None),
        row(12, 10, 200, json.dumps({"meta": {"count": 1}, "results": [{"id": "A1", "display_name": "Alice Marden", "works_count": 12}]}), service="openalex"),
        row(13, 10, 200, json.dumps({"meta": {"count": 0}, "results": []}), service="openalex", minutes=-5),
    ]
    return spark.createDataFrame(rows, schemas.LOOKUP_RESPONSE)


def test_status_of_every_answer_kind(spark):
    got = {(r.agent_id, r.service): (r.response_id, r.outcome, r.hits) for r in rsp.status(answers(spark)).collect()}
    assert got == {
        (1, "orcid"): (3, "ok", 1),
        (2, "orcid"): (4, "no_candidates", 0),
        (3, "orcid"): (5, "no_candidates", 0),
        (4, "orcid"): (6, "no_candidates", 0),
        (5, "orcid"): (7, "500", 0),
        (6, "orcid"): (8, "unknown_error", 0),
        (7, "orcid"): (9, "unknown_error", 0),
        (8, "orcid"): (10, "unknown_error", 0),
        (9, "orcid"): (11, "unknown_error", 0),
        (10, "openalex"): (12, "ok", 1),
    }


def test_flatten_nested_and_score(spark):
    statused = rsp.status(answers(spark))
    flat = rsp.flatten_orcid(statused).collect()
    assert len(flat) == 1 and flat[0].searched_name == "Alice M Marden" and flat[0].other_names == ["", "Alice M Marden"]
    nested = {r.agent_id: (r.candidates, r.error_code) for r in rsp.nested(statused).collect()}
    assert len(nested) == 9 and nested[5] == (None, "500") and nested[1][1] is None
    assert nested[1][0][0].orcid_id == "0000-0002-1825-0097"
    best = score_hits(rsp.flatten_orcid(statused)).first()
    assert (best.best_match_source_field, best.score) == ("other_names_1", 100)
    authors = rsp.flatten_openalex(statused).collect()
    assert [(a.author_id, a.display_name, a.works_count) for a in authors] == [("A1", "Alice Marden", 12)]


def test_every_agent_has_one_counted_answer(spark):
    latest = rsp.latest_attempt(answers(spark))
    assert latest.count() == latest.select("agent_id", "service").distinct().count() == 10
    assert latest.where(F.col("agent_id") == 1).first().response_id == 3
