"""Jobs over stored lookup answers: choose, classify, parse, and link."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.functions.similarity import lcs_ratio
from namelink.operators import matching as m
from namelink.operators import registry as reg
from namelink.operators import responses as rsp
from namelink.operators import sinks
from namelink.plans.sql_common import CTES, lcs, ratio, with_ctes
from namelink.plans.stages import RegistryStages
from namelink.session import fresh_dir
from namelink.sources.tables import Tables

STATUS_COLUMNS = ["agent_id", "service", "response_id", "outcome", "hits"]


def responses_latest_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    return rsp.latest_attempt(Tables(spark, data_dir).lookup_response)


def responses_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return rsp.status(Tables(spark, data_dir).lookup_response).select(*STATUS_COLUMNS)


def responses_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return rsp.flatten_orcid(rsp.status(Tables(spark, data_dir).lookup_response))


def responses_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    return rsp.nested(rsp.status(Tables(spark, data_dir).lookup_response))


def responses_flatten_openalex(spark: SparkSession, data_dir: str) -> DataFrame:
    return rsp.flatten_openalex(rsp.status(Tables(spark, data_dir).lookup_response))


def score_hits(hits: DataFrame, floor: int = m.DEFAULT_FLOOR, keep: tuple[str, ...] = ()) -> DataFrame:
    """Match rows for parsed registry hits: one per (agent, hit position)."""
    scored = m.score_variants(reg.variants_array(hits))
    floored = m.apply_floor(m.best_variant(scored), floor)
    return floored.select(
        "agent_id", "position", *keep, "searched_name", "target_name", "best_match_source_field", "orcid_id", "score"
    )


@dataclass
class LookupRun:
    out_dir: str
    answers: DataFrame
    match_records: DataFrame
    passed: DataFrame
    failed: DataFrame
    ledger: DataFrame


def _kept_ids(tables: Tables) -> DataFrame:
    return RegistryStages(tables).kept.select("agent_id")


def run_lookup_link(tables: Tables, out_dir: str | None = None, threshold: int = m.DEFAULT_THRESHOLD) -> LookupRun:
    """Link kept agents through their stored registry answers.

    The counted answer per agent is saved once and reused by every output.
    Ledger: each non-usable answer's outcome, and ``low_score`` for agents
    whose hits all failed.  Kept agents without stored answers are ignored.
    """
    spark = tables.spark
    out_dir = out_dir or fresh_dir(spark, "lookup_link")
    kept = _kept_ids(tables)
    answers = rsp.status(tables.lookup_response.where(F.col("service") == "orcid")).join(kept, "agent_id", "left_semi")
    answers = sinks.save_stage(answers, f"{out_dir}/answers")
    records = sinks.save_stage(score_hits(rsp.flatten_orcid(answers)), f"{out_dir}/match_records")
    rows = m.match_rows(records)
    passed, failed = m.passed(rows, threshold), m.failed(rows, threshold)
    answered = records.groupBy("agent_id").agg(F.max(F.coalesce(F.col("score") >= threshold, F.lit(False))).alias("any_pass"))
    low = answered.where(~F.col("any_pass")).join(answers.select("agent_id", "searched_name"), "agent_id")
    ledger = (
        answers.where(F.col("outcome") != "ok")
        .select("agent_id", F.trim(F.col("searched_name")).alias("name"), F.col("outcome").alias("failure_point"))
        .unionByName(low.select("agent_id", F.trim(F.col("searched_name")).alias("name"), F.lit("low_score").alias("failure_point")))
    )
    sinks.append_matches(passed, f"{out_dir}/passed")
    sinks.append_matches(failed, f"{out_dir}/failed")
    ledger = sinks.save_stage(ledger, f"{out_dir}/ledger")
    return LookupRun(out_dir, answers, rows, passed, failed, ledger)


def lookup_retry_queue(
    spark: SparkSession, data_dir: str, base: str = "https://pub.orcid.org/v3.0/expanded-search/", rows: int = 6
) -> DataFrame:
    """Kept agents whose counted registry answer failed, with the request to
    send again: a rate limit or server error (the status as text) or an
    ``unknown_error``.  Hitless answers are final and are not retried."""
    t = Tables(spark, data_dir)
    counted = rsp.status(t.lookup_response.where(F.col("service") == "orcid"))
    failed = counted.where(~F.col("outcome").isin("ok", "no_candidates")).select("agent_id", "outcome")
    kept = RegistryStages(t).kept.select("agent_id", "searched_name")
    url = F.concat(F.lit(base + "?q="), F.url_encode("searched_name"), F.lit(f"&start=0&rows={rows}"))
    return kept.join(failed, "agent_id").select("agent_id", "searched_name", "outcome", url.alias("url"))


def answers_outdated(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which hits of the stored registry answers newer registry versions have overtaken.

    Each hit is compared with the version that was current when its answer was fetched.
    Writes ``agents``: those with an outdated hit, to be searched again.
    """
    out = out_dir or fresh_dir(spark, "answers_outdated")
    t = Tables(spark, data_dir)
    hits = sinks.save_stage(rsp.flatten_orcid(rsp.status(t.lookup_response), keep=("fetched_at",)), f"{out}/hits")
    marked = sinks.save_stage(rsp.with_version_state(hits, t.registry_record), f"{out}/states")
    marked.where("state = 'outdated'").select("agent_id").distinct().write.parquet(f"{out}/agents")
    return marked


def link_lookup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_lookup_link(Tables(spark, data_dir)).passed


def openalex_matches(kept_ids: DataFrame, statused: DataFrame) -> DataFrame:
    """Score each returned author's display name against the searched name."""
    authors = rsp.flatten_openalex(statused).join(kept_ids, "agent_id", "left_semi")
    return authors.select(
        "agent_id",
        "position",
        F.col("searched_name").alias("full_name"),
        "author_id",
        F.col("display_name").alias("target_name"),
        "works_count",
        lcs_ratio(F.col("searched_name"), F.col("display_name")).alias("match_confidence"),
    )


def link_openalex_batch(
    spark: SparkSession, data_dir: str, threshold: int = m.DEFAULT_THRESHOLD, out_dir: str | None = None
) -> DataFrame:
    """Accepted author-index matches; agents without usable answers go to a ledger.

    Its ``failure_point`` is the answer's outcome, or ``no_answer`` for an agent
    that was never looked up.
    """
    t = Tables(spark, data_dir)
    names = RegistryStages(t).kept.select("agent_id", F.trim("searched_name").alias("name"))
    kept = names.select("agent_id")
    path = out_dir or fresh_dir(spark, "openalex_link")
    answers = sinks.save_stage(
        rsp.status(t.lookup_response.where(F.col("service") == "openalex")).join(kept, "agent_id", "left_semi"),
        f"{path}/answers",
    )
    failed = answers.where(F.col("outcome") != "ok").select(
        "agent_id", F.trim(F.col("searched_name")).alias("name"), F.col("outcome").alias("failure_point")
    )
    never = names.join(answers, "agent_id", "left_anti").withColumn("failure_point", F.lit("no_answer"))
    failed.unionByName(never).write.parquet(f"{path}/ledger")
    return openalex_matches(kept, answers).where(F.col("match_confidence") >= threshold)


# --- statements ---------------------------------------------------------------

_LATEST = (
    "SELECT response_id, agent_id, service, searched_name, http_status, body, error_code, attempt, fetched_at "
    "FROM lookup_response QUALIFY row_number() OVER (PARTITION BY agent_id, service "
    "ORDER BY fetched_at DESC, attempt DESC, response_id DESC) = 1"
)
_HITLIST = "CASE service WHEN 'orcid' THEN '$.\"expanded-result\"' ELSE '$.results' END"
_STATUS = f"""SELECT *, CASE
  WHEN http_status IS NULL THEN 'unknown_error'
  WHEN http_status <> 200 THEN CAST(http_status AS VARCHAR)
  WHEN body IS NULL OR NOT json_valid(body) THEN 'unknown_error'
  WHEN json_type(body::JSON) <> 'OBJECT' THEN 'unknown_error'
  WHEN coalesce(json_type(json_extract(body, {_HITLIST})) = 'ARRAY' AND json_array_length(json_extract(body, {_HITLIST})) > 0, false)
    THEN 'ok' ELSE 'no_candidates' END AS outcome FROM latest"""
_STATUS2 = (
    f"SELECT *, CASE WHEN outcome = 'ok' THEN json_array_length(json_extract(body, {_HITLIST})) ELSE 0 END::INTEGER AS hits "
    "FROM status0"
)
_TRIM = r"regexp_replace(searched_name, '^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+$', '', 'g')"
_FLAT = f"""SELECT agent_id, {_TRIM} AS searched_name, (i - 1)::INTEGER AS position,
  json_extract(body, '$."expanded-result"[' || CAST(i - 1 AS VARCHAR) || ']') AS h
FROM (SELECT *, unnest(generate_series(1, hits)) AS i FROM status WHERE service = 'orcid' AND outcome = 'ok')"""
_FLAT2 = """SELECT agent_id, searched_name, position,
  json_extract_string(h, '$."orcid-id"') AS orcid_id, json_extract_string(h, '$."given-names"') AS given_names,
  json_extract_string(h, '$."family-names"') AS family_names, json_extract_string(h, '$."credit-name"') AS credit_name,
  CASE WHEN json_type(h, '$."other-name"') = 'ARRAY' THEN CAST(json_extract(h, '$."other-name"') AS VARCHAR[]) END AS other_names,
  CASE WHEN json_type(h, '$."email"') = 'ARRAY' THEN CAST(json_extract(h, '$."email"') AS VARCHAR[]) END AS email
FROM flat0"""


def _resp_ctes(select: str, extra: dict[str, str] | None = None) -> str:
    ctes = {"latest": _LATEST, "status0": _STATUS, "status": _STATUS2, "flat0": _FLAT, "flat": _FLAT2, **(extra or {})}
    return "WITH " + ",\n".join(f"{k} AS ({v})" for k, v in ctes.items()) + "\n" + select


RESPONSES_LATEST_ATTEMPT_SQL = f"WITH latest AS ({_LATEST}) SELECT * FROM latest"
RESPONSES_STATUS_SQL = _resp_ctes("SELECT agent_id, service, response_id, outcome, hits FROM status")
RESPONSES_FLATTEN_SQL = _resp_ctes("SELECT * FROM flat")
RESPONSES_FLATTEN_OPENALEX_SQL = _resp_ctes(
    f"""SELECT agent_id, {_TRIM} AS searched_name, (i - 1)::INTEGER AS position,
  json_extract_string(body, '$.results[' || CAST(i - 1 AS VARCHAR) || '].id') AS author_id,
  json_extract_string(body, '$.results[' || CAST(i - 1 AS VARCHAR) || '].display_name') AS display_name,
  TRY_CAST(json_extract(body, '$.results[' || CAST(i - 1 AS VARCHAR) || '].works_count') AS BIGINT) AS works_count
FROM (SELECT *, unnest(generate_series(1, hits)) AS i FROM status WHERE service = 'openalex' AND outcome = 'ok')"""
)

_HIT_VARIANTS = {
    "hv_raw": (
        "SELECT agent_id, position, searched_name, orcid_id, 0 AS grp, 0 AS pos, 'full_name' AS field, "
        "concat_ws(' ', given_names, family_names) AS name FROM khits "
        "UNION ALL SELECT agent_id, position, searched_name, orcid_id, 1, 0, 'credit_names', credit_name FROM khits "
        "WHERE credit_name IS NOT NULL "
        "UNION ALL SELECT agent_id, position, searched_name, orcid_id, 2, i - 1, 'other_names_' || CAST(i - 1 AS VARCHAR), "
        "other_names[i] FROM (SELECT *, unnest(generate_series(1, len(other_names))) AS i FROM khits "
        "WHERE other_names IS NOT NULL AND len(other_names) > 0) WHERE other_names[i] IS NOT NULL AND other_names[i] <> ''"
    ),
    "hv": (
        "SELECT *, row_number() OVER (PARTITION BY agent_id, position ORDER BY grp, pos) - 1 AS ord FROM hv_raw"
    ),
    "hv_pairs": "SELECT DISTINCT searched_name AS a, name AS b FROM hv",
    "hv_lcs": f"SELECT a, b, {lcs('a', 'b')} AS l FROM hv_pairs",
    "hv_scores": (
        f"SELECT h.*, {ratio('h.searched_name', 'h.name', 'c.l')} AS score FROM hv h LEFT JOIN hv_lcs c "
        "ON h.searched_name IS NOT DISTINCT FROM c.a AND h.name IS NOT DISTINCT FROM c.b"
    ),
    "hbest": (
        "SELECT * FROM hv_scores QUALIFY row_number() OVER (PARTITION BY agent_id, position ORDER BY score DESC, ord ASC) = 1"
    ),
}


def _with_kept(select: str, extra: dict[str, str]) -> str:
    resp = _resp_ctes("SELECT 1")
    resp_body = resp[len("WITH "): resp.rindex("\nSELECT 1")]
    base = with_ctes("SELECT 1", upto="kept")
    base_body = base[len("WITH "): base.rindex("\nSELECT 1")]
    parts = [base_body, resp_body] + [f"{k} AS ({v})" for k, v in extra.items()]
    return "WITH " + ",\n".join(parts) + "\n" + select


ANSWERS_OUTDATED_SQL = _resp_ctes(
    """SELECT f.agent_id, f.position, f.orcid_id, s.fetched_at, v.version_at,
  CASE WHEN v.version_at IS NULL THEN 'unknown' WHEN v.newest > s.fetched_at THEN 'outdated' ELSE 'current' END AS state,
  CASE WHEN r.orcid_id IS NOT NULL THEN f.given_names IS DISTINCT FROM r.given_names OR f.family_names IS DISTINCT FROM r.family_names
    OR f.credit_name IS DISTINCT FROM r.credit_name END AS names_differ
FROM flat f JOIN status s ON s.agent_id = f.agent_id AND s.service = 'orcid'
LEFT JOIN reg r ON r.orcid_id = f.orcid_id,
LATERAL (SELECT max(last_modified) FILTER (last_modified <= s.fetched_at) AS version_at, max(last_modified) AS newest
  FROM registry_record g WHERE g.orcid_id = f.orcid_id) v""",
    {"reg": CTES["reg"]},
)

LINK_LOOKUP_BATCH_SQL = _with_kept(
    "SELECT agent_id, searched_name AS full_name, name AS target_name, field AS best_match_source_field, orcid_id, "
    "score AS match_confidence FROM hbest WHERE score >= 70",
    {"khits": "SELECT * FROM flat WHERE agent_id IN (SELECT agent_id FROM kept)", **_HIT_VARIANTS},
)

LINK_OPENALEX_BATCH_SQL = _with_kept(
    f"""SELECT agent_id, position, full_name, author_id, target_name, works_count, match_confidence FROM (
  SELECT o.*, {ratio('o.full_name', 'o.target_name', 'c.l')} AS match_confidence
  FROM oa o LEFT JOIN oa_lcs c ON o.full_name IS NOT DISTINCT FROM c.a AND o.target_name IS NOT DISTINCT FROM c.b)
WHERE match_confidence >= 70""",
    {
        "oa": RESPONSES_FLATTEN_OPENALEX_SQL[RESPONSES_FLATTEN_OPENALEX_SQL.rindex("\nSELECT agent_id") + 1:]
        .replace(f"{_TRIM} AS searched_name", f"{_TRIM} AS full_name")
        .replace("AS display_name", "AS target_name")
        .replace("WHERE service = 'openalex' AND outcome = 'ok')", "WHERE service = 'openalex' AND outcome = 'ok' "
                 "AND agent_id IN (SELECT agent_id FROM kept))"),
        "oa_pairs": "SELECT DISTINCT full_name AS a, target_name AS b FROM oa",
        "oa_lcs": f"SELECT a, b, {lcs('a', 'b')} AS l FROM oa_pairs",
    },
)

RESPONSES_NESTED_SQL = _resp_ctes(
    f"""SELECT s.agent_id, {_TRIM.replace('searched_name', 's.searched_name')} AS searched_name,
  CASE WHEN s.outcome = 'ok' THEN (SELECT list(struct_pack(orcid_id := f.orcid_id, given_names := f.given_names,
      family_names := f.family_names, credit_name := f.credit_name, other_names := f.other_names, email := f.email)
      ORDER BY f.position) FROM flat f WHERE f.agent_id = s.agent_id) END AS candidates,
  CASE WHEN s.outcome <> 'ok' THEN s.outcome END AS error_code
FROM status s WHERE s.service = 'orcid'"""
)

LOOKUP_RETRY_QUEUE_SQL = _with_kept(
    "SELECT k.agent_id, k.searched_name, s.outcome, 'https://pub.orcid.org/v3.0/expanded-search/?q=' || "
    "replace(replace(replace(url_encode(k.searched_name), '%20', '+'), '~', '%7E'), '%2A', '*') || '&start=0&rows=6' AS url "
    "FROM kept k JOIN status s ON k.agent_id = s.agent_id WHERE s.service = 'orcid' AND s.outcome NOT IN ('ok', 'no_candidates')",
    {},
)
