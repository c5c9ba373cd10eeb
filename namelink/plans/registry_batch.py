"""The registry linking batch job and the jobs built on its outputs.

The job saves three stages (screened agents, the candidate slice and the
match rows) once, in the shared checkpoint folder, and derives every output
from the saved copies, so no stage is computed twice however many outputs
are written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from namelink import schemas
from namelink.operators import ledger as led
from namelink.operators import matching as m
from namelink.operators import screening as scr
from namelink.operators import sinks
from namelink.plans.sql_common import INSTITUTION_LIST, TITLE_LIST, WS, extract_where, strip_unicode, with_ctes
from namelink.plans.stages import INTENDED, LinkOptions, RegistryStages
from namelink.session import fresh_dir
from namelink.sources.tables import Tables

SLICE_STAGE = StructType(
    [
        StructField("agent_id", LongType(), False),
        StructField("searched_name", StringType(), True),
        StructField("orcid_id", StringType(), False),
        StructField("relevance", IntegerType(), False),
        StructField("rank", IntegerType(), False),
    ]
)


@dataclass
class RegistryRun:
    """Saved stages and outputs of one registry linking run."""

    out_dir: str
    stages: RegistryStages
    screened: DataFrame
    slice: DataFrame
    match_records: DataFrame
    passed: DataFrame
    failed: DataFrame
    ledger: DataFrame
    funnel: DataFrame


def _reread(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def save_stages(stages: RegistryStages, out_dir: str) -> RegistryStages:
    """Save screened agents, candidate slice and match rows; rewire the stages
    so everything after them reads the copies (declared schemas)."""
    spark = stages.tables.spark
    stages.screened.select(*[f.name for f in schemas.SCREENED.fields]).write.parquet(f"{out_dir}/screened")
    stages.screened = _reread(spark, f"{out_dir}/screened", schemas.SCREENED)
    stages.slice.select(*[f.name for f in SLICE_STAGE.fields]).write.parquet(f"{out_dir}/candidates")
    stages.slice = _reread(spark, f"{out_dir}/candidates", SLICE_STAGE)
    stages.match_records.write.parquet(f"{out_dir}/match_records")
    stages.match_records = _reread(spark, f"{out_dir}/match_records", schemas.MATCHES)
    o = stages.options
    stages.passed = m.passed(stages.match_records, o.threshold)
    stages.failed = m.failed(stages.match_records, o.threshold)
    return stages


def run_registry_link(tables: Tables, options: LinkOptions = LinkOptions(), out_dir: str | None = None) -> RegistryRun:
    """Extract, screen, find candidates, score, accept; write every output.

    Outputs under ``out_dir``: ``passed`` (CSV with header), ``rejects`` (CSV,
    one folder per failure point), ``failed`` (CSV), ``ledger`` and
    ``funnel`` (Parquet), plus the three saved stages.  Source read errors
    fail the job.
    """
    spark = tables.spark
    out_dir = out_dir or fresh_dir(spark, "registry_link")
    st = save_stages(RegistryStages(tables, options, work_dir=out_dir), out_dir)
    screened_named = scr.with_search_string(st.screened)
    ledger = led.registry_ledger(screened_named, st.match_records, options.threshold)
    funnel = led.registry_funnel(tables.agent, st.screened, st.match_records, options.threshold)
    sinks.append_matches(st.passed, f"{out_dir}/passed")
    sinks.append_matches(st.failed, f"{out_dir}/failed")
    sinks.write_rejects(st.screened, f"{out_dir}/rejects")
    ledger = sinks.save_stage(ledger, f"{out_dir}/ledger")
    funnel = sinks.save_stage(funnel, f"{out_dir}/funnel")
    return RegistryRun(out_dir, st, st.screened, st.slice, st.match_records, st.passed, st.failed, ledger, funnel)


def link_registry_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole registry job with default options; returns the passed matches."""
    return run_registry_link(Tables(spark, data_dir)).passed


def link_registry_intent_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry job with collectors only, Unicode stripping and word screens."""
    return run_registry_link(Tables(spark, data_dir), INTENDED).passed


def reject_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    st = RegistryStages(Tables(spark, data_dir))
    return led.registry_ledger(scr.with_search_string(st.screened), st.match_records, st.options.threshold)


def run_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    st = RegistryStages(Tables(spark, data_dir))
    matches = sinks.save_stage(st.match_records, f"{st.work_dir}/match_records")
    return led.registry_funnel(st.tables.agent, st.screened, matches, st.options.threshold)


def stage_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rows computed from saved stage copies, read back from storage."""
    path = fresh_dir(spark, "stages")
    st = save_stages(RegistryStages(Tables(spark, data_dir), work_dir=path), path)
    return st.match_records


# --- sinks ------------------------------------------------------------------


def sink_rejects_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Screen rejects written as CSV per failure point, read back."""
    path = out_dir or fresh_dir(spark, "rejects_csv")
    sinks.write_rejects(RegistryStages(Tables(spark, data_dir)).screened, path)
    return sinks.read_rejects(spark, path)


def sink_matches_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Passed matches appended to a CSV folder, read back."""
    path = out_dir or fresh_dir(spark, "matches_csv")
    sinks.append_matches(RegistryStages(Tables(spark, data_dir)).passed, path)
    return sinks.read_matches(spark, path)


def sink_run_partitioned(
    spark: SparkSession, data_dir: str, run_id: str = "12-01_09:30", out_dir: str | None = None
) -> DataFrame:
    """Passed matches filed under their run id; returns that run's partition."""
    path = out_dir or fresh_dir(spark, "runs")
    sinks.write_run(RegistryStages(Tables(spark, data_dir)).passed, path, run_id)
    return sinks.read_run(spark, path, run_id)


_LEDGER_SELECT = """SELECT s.agent_id, s.searched_name AS name,
  coalesce(s.failure_point, CASE WHEN o.any_pass IS NULL THEN 'no_candidates' ELSE 'low_score' END) AS failure_point
FROM searched s LEFT JOIN (SELECT agent_id, bool_or(coalesce(match_confidence >= 70, false)) AS any_pass
  FROM match_records GROUP BY agent_id) o ON s.agent_id = o.agent_id
WHERE NOT coalesce(o.any_pass, false)"""

REJECT_LEDGER_SQL = with_ctes(_LEDGER_SELECT, upto="failed")

LINK_REGISTRY_BATCH_SQL = with_ctes("SELECT * FROM passed", upto="passed")
STAGE_CHECKPOINT_SQL = with_ctes("SELECT * FROM match_records", upto="match_records")
SINK_MATCHES_CSV_SQL = LINK_REGISTRY_BATCH_SQL
SINK_RUN_PARTITIONED_SQL = with_ctes("SELECT *, '12-01_09:30' AS run_id FROM passed", upto="passed")
SINK_REJECTS_CSV_SQL = with_ctes(
    "SELECT agent_id, first_name, middle_name, last_name, failure_point FROM screened WHERE failure_point IS NOT NULL",
    upto="screened",
)

_WINNERS = (
    "SELECT agent_id, full_name, target_name, best_match_source_field, orcid_id, CAST(match_confidence AS VARCHAR) "
    "AS match_confidence FROM passed QUALIFY row_number() OVER (PARTITION BY agent_id, target_name "
    "ORDER BY match_confidence DESC, orcid_id ASC) = 1"
)
SINK_JDBC_OVERWRITE_SQL = with_ctes(_WINNERS, upto="passed")
SINK_INSERT_IF_ABSENT_SQL = with_ctes(
    f"SELECT * FROM target_link UNION ALL SELECT w.* FROM ({_WINNERS}) w "
    "WHERE NOT EXISTS (SELECT 1 FROM target_link t WHERE t.agent_id = w.agent_id AND t.target_name = w.target_name)",
    upto="passed",
)
LINK_CHANGED_SINCE_SQL = with_ctes(
    "SELECT * FROM target_link WHERE agent_id NOT IN (SELECT agent_id FROM changed) "
    f"UNION ALL SELECT * FROM ({_WINNERS}) w WHERE w.agent_id IN (SELECT agent_id FROM changed)",
    upto="passed",
).replace(
    "WITH ", "WITH changed AS (SELECT DISTINCT agent_id FROM agent WHERE modified_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'),\n", 1
)
LINK_RESUME_AFTER_STOP_SQL = with_ctes(
    "SELECT * FROM passed WHERE agent_id NOT IN (SELECT agent_id FROM target_link)", upto="passed"
)
RUN_FUNNEL_SQL = with_ctes(
    """SELECT 'extract' AS stage, 'read' AS outcome, (SELECT count(*) FROM agent) AS n
UNION ALL SELECT 'extract', 'kept', (SELECT count(*) FROM screened)
UNION ALL SELECT 'screen', p, (SELECT count(*) FROM screened WHERE failure_point = p)
  FROM (VALUES ('title'), ('team'), ('institution'), ('short_name'), ('missing_name')) v(p)
UNION ALL SELECT 'screen', 'kept', (SELECT count(*) FROM screened WHERE failure_point IS NULL)
UNION ALL SELECT 'candidates', 'with', (SELECT count(DISTINCT agent_id) FROM match_records)
UNION ALL SELECT 'candidates', 'none', (SELECT count(*) FROM kept WHERE agent_id NOT IN (SELECT agent_id FROM match_records))
UNION ALL SELECT 'match', 'passed', (SELECT count(*) FROM passed)
UNION ALL SELECT 'match', 'failed', (SELECT count(*) FROM failed)""",
    upto="failed",
)


def _words(x: str) -> str:
    return f"coalesce(list_filter(regexp_split_to_array(lower({x}), '{WS}+'), lambda t: t <> ''), [])"


_INTENT_OVERRIDES = {
    "extracted": (
        "SELECT DISTINCT a.agent_id, a.first_name, a.middle_name, a.last_name, a.title FROM conformed a "
        "WHERE a.agent_id IN (SELECT agent_id FROM collector) AND " + extract_where()
    ),
    "stripped": (
        f"SELECT agent_id, {strip_unicode('first_name')} AS first_name, {strip_unicode('middle_name')} AS middle_name, "
        f"{strip_unicode('last_name')} AS last_name, title, first_name AS raw_first FROM extracted"
    ),
    "screened": (
        "SELECT * EXCLUDE (raw_first), CASE "
        f"WHEN lower(first_name) IN ({TITLE_LIST}) THEN 'title' "
        f"WHEN coalesce(contains(raw_first, '&') OR regexp_matches(raw_first, '(^|{WS})[aA][nN][dD]({WS}|$)'), false) "
        "THEN 'team' "
        f"WHEN len(list_filter(list_concat({_words('first_name')}, {_words('middle_name')}, {_words('last_name')}), "
        f"lambda w: w IN ({INSTITUTION_LIST}))) > 0 THEN 'institution' "
        "WHEN length(first_name) = 1 OR length(last_name) = 1 THEN 'short_name' "
        "WHEN first_name IS NULL OR last_name IS NULL THEN 'missing_name' "
        "END AS failure_point FROM stripped"
    ),
}

LINK_REGISTRY_INTENT_MODES_SQL = with_ctes("SELECT * FROM passed", upto="passed", overrides=_INTENT_OVERRIDES)
