"""Jobs that score candidates and report on the match rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.functions.names import compared
from namelink.functions.similarity import with_weighted_ratio
from namelink.operators import matching as m
from namelink.operators import reports as rep
from namelink.operators import screening as scr
from namelink.operators.sinks import save_stage
from namelink.plans.sql_common import weighted_sql, with_ctes
from namelink.plans.stages import RegistryStages
from namelink.session import fresh_dir
from namelink.sources.tables import Tables


def _stages(spark, data_dir) -> RegistryStages:
    return RegistryStages(Tables(spark, data_dir))


def _best(st: RegistryStages) -> DataFrame:
    return st.best.select("agent_id", "orcid_id", "best_match_source_field", "target_name", "score")


def pairs_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """LCS-ratio score of every (agent, candidate record, variant)."""
    return m.variant_pairs(_stages(spark, data_dir).scored).select("agent_id", "orcid_id", "field", "score")


def pairs_weighted_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted-ratio score of the same pairs."""
    st = _stages(spark, data_dir)
    rows = m.with_variants(st.slice, st.record_variants).select(
        "agent_id", "searched_name", "orcid_id", F.explode("variants").alias("v")
    )
    pairs = rows.select("agent_id", "orcid_id", "searched_name", F.col("v.field").alias("field"), F.col("v.name").alias("name"))
    return with_weighted_ratio(pairs, "searched_name", "name").select("agent_id", "orcid_id", "field", "score")


def match_best_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    return _best(_stages(spark, data_dir))


def match_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _stages(spark, data_dir)
    return m.apply_floor(_best(st), st.options.floor)


def match_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).match_records


def match_passed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).passed


def match_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).failed


def match_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.complete_flag(_stages(spark, data_dir).match_records)


def match_top_k(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    st = _stages(spark, data_dir)
    return m.top_k_choices(m.with_variants(st.slice, st.record_variants), k)


def match_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.score_histogram(_best(_stages(spark, data_dir)))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _stages(spark, data_dir)
    return rep.threshold_sweep(save_stage(_best(st), f"{st.work_dir}/best"))


def namesake_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.namesake_collisions(_stages(spark, data_dir).passed)


def orcid_multi_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.orcid_multi_agent(_stages(spark, data_dir).passed)


def match_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.identity_clusters(_stages(spark, data_dir).passed)


def agent_merge_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept persons that are probably one person, one row per group."""
    return merge_groups(_stages(spark, data_dir))


def merge_groups(st: RegistryStages) -> DataFrame:
    """The same from the stages of a job, so that it shares its search with them."""
    persons = st.tables.agent.where("agent_type = 1").select("agent_id")
    kept = st.kept.select("agent_id").join(persons, "agent_id", "left_semi")
    names = scr.strip_names(st.extracted, unicode=True).join(kept, "agent_id", "left_semi")
    names = names.select("agent_id", *[compared(F.col(c)).alias(c) for c in ("first_name", "middle_name", "last_name")])
    clusters = rep.identity_clusters(st.passed).select("agent_id", "cluster_id")
    return rep.merge_groups(save_stage(names, f"{st.work_dir}/compared_names"), clusters)


def target_key_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.key_winner(_stages(spark, data_dir).passed)


def link_table_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How this run's link-table rows differ from the existing link table."""
    st = _stages(spark, data_dir)
    return rep.link_agreement(rep.key_winner(st.passed), st.tables.target_link)


def target_width_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine passed matches with text wider than the link table allows.

    Quarantined rows are written apart; the rest go to the link table folder.
    The job does not stop for them.
    """
    base = out_dir or fresh_dir(spark, "width_check")
    checked = save_stage(rep.too_long(_stages(spark, data_dir).passed), f"{base}/checked")
    bad = checked.where(F.size("too_long") > 0)
    bad.write.mode("errorifexists").parquet(f"{base}/quarantine")
    good = checked.where(F.size("too_long") == 0).drop("too_long")
    rep.as_link_rows(rep.key_winner(good)).write.mode("errorifexists").parquet(f"{base}/link_table")
    return spark.read.schema(bad.schema).parquet(f"{base}/quarantine")


_BEST_COLS = "agent_id, orcid_id, best_match_source_field, target_name, score"

PAIRS_RATIO_SQL = with_ctes("SELECT agent_id, orcid_id, field, score FROM pair_scores", upto="pair_scores")
MATCH_BEST_VARIANT_SQL = with_ctes(f"SELECT {_BEST_COLS} FROM best", upto="best")
MATCH_FLOOR_SQL = with_ctes(
    "SELECT agent_id, orcid_id, CASE WHEN score >= 50 THEN best_match_source_field END AS best_match_source_field, "
    "CASE WHEN score >= 50 THEN target_name END AS target_name, CASE WHEN score >= 50 THEN score END AS score FROM best",
    upto="best",
)
MATCH_RECORDS_SQL = with_ctes("SELECT * FROM match_records", upto="match_records")
MATCH_PASSED_SQL = with_ctes("SELECT * FROM passed", upto="passed")
MATCH_FAILED_SQL = with_ctes("SELECT * FROM failed", upto="failed")
MATCH_COMPLETE_SQL = with_ctes(
    "SELECT *, (target_name IS NOT NULL AND best_match_source_field IS NOT NULL AND match_confidence IS NOT NULL "
    "AND full_name IS NOT NULL AND orcid_id IS NOT NULL) AS complete FROM match_records",
    upto="match_records",
)
MATCH_SCORE_HISTOGRAM_SQL = with_ctes(
    "SELECT b.bucket::INTEGER AS bucket, count(s.score)::BIGINT AS n FROM range(0, 101, 10) b(bucket) "
    "LEFT JOIN best s ON (floor(s.score / 10) * 10) = b.bucket GROUP BY b.bucket",
    upto="best",
)
THRESHOLD_SWEEP_SQL = with_ctes(
    "SELECT t.threshold::INTEGER AS threshold, count(s.agent_id)::BIGINT AS pairs, "
    "count(DISTINCT s.agent_id)::BIGINT AS agents FROM range(50, 101, 5) t(threshold) "
    "LEFT JOIN best s ON s.score >= t.threshold GROUP BY t.threshold",
    upto="best",
)
NAMESAKE_COLLISIONS_SQL = with_ctes(
    "SELECT agent_id, target_name, list_sort(list(DISTINCT orcid_id)) AS orcid_ids, "
    "count(DISTINCT orcid_id)::INTEGER AS n FROM passed GROUP BY agent_id, target_name HAVING count(DISTINCT orcid_id) >= 2",
    upto="passed",
)
ORCID_MULTI_AGENT_SQL = with_ctes(
    "SELECT orcid_id, list_sort(list(DISTINCT agent_id)) AS agent_ids, count(DISTINCT agent_id)::INTEGER AS n "
    "FROM passed GROUP BY orcid_id HAVING count(DISTINCT agent_id) >= 2",
    upto="passed",
)
TARGET_KEY_WINNER_SQL = with_ctes(
    "SELECT agent_id, full_name, target_name, best_match_source_field, orcid_id, match_confidence FROM passed "
    "QUALIFY row_number() OVER (PARTITION BY agent_id, target_name ORDER BY match_confidence DESC, orcid_id ASC) = 1",
    upto="passed",
)
TARGET_WIDTH_CHECK_SQL = with_ctes(
    "SELECT * FROM (SELECT *, list_filter(["
    "CASE WHEN length(full_name) > 255 THEN 'full_name' END, CASE WHEN length(target_name) > 255 THEN 'target_name' END, "
    "CASE WHEN length(best_match_source_field) > 255 THEN 'best_match_source_field' END, "
    "CASE WHEN length(orcid_id) > 255 THEN 'orcid_id' END], lambda x: x IS NOT NULL) AS too_long FROM passed) "
    "WHERE len(too_long) > 0",
    upto="passed",
)
MATCH_IDENTITY_CLUSTERS_SQL = with_ctes(
    """SELECT l.agent_id, l.cluster_id, count(*) OVER (PARTITION BY l.cluster_id) AS cluster_agents, r.cluster_records
FROM (SELECT a AS agent_id, min(b) AS cluster_id FROM reach GROUP BY a) l
JOIN (SELECT c.cluster_id, count(DISTINCT e.orcid_id) AS cluster_records
      FROM (SELECT a AS agent_id, min(b) AS cluster_id FROM reach GROUP BY a) c JOIN e ON c.agent_id = e.agent_id
      GROUP BY c.cluster_id) r ON l.cluster_id = r.cluster_id""",
    upto="passed",
).replace(
    "\nSELECT l.agent_id",
    """,
e AS (SELECT DISTINCT agent_id, orcid_id FROM passed WHERE orcid_id IS NOT NULL),
reach AS (
  WITH RECURSIVE r(a, b) AS (
    SELECT DISTINCT agent_id, agent_id FROM e
    UNION
    SELECT r.a, e2.agent_id FROM r JOIN e e1 ON e1.agent_id = r.b JOIN e e2 ON e2.orcid_id = e1.orcid_id)
  SELECT * FROM r)
SELECT l.agent_id""",
    1,
)

LINK_TABLE_AGREEMENT_SQL = with_ctes(
    """SELECT coalesce(w.agent_id, t.agent_id) AS agent_id, coalesce(w.target_name, t.target_name) AS target_name,
  CASE WHEN t.agent_id IS NULL THEN 'new' WHEN w.agent_id IS NULL THEN 'gone'
       WHEN w.orcid_id IS NOT DISTINCT FROM t.orcid_id
        AND CAST(w.match_confidence AS VARCHAR) IS NOT DISTINCT FROM t.match_confidence THEN 'same'
       ELSE 'changed' END AS status,
  t.orcid_id AS old_orcid_id, w.orcid_id AS new_orcid_id, t.match_confidence AS old_confidence,
  CAST(w.match_confidence AS VARCHAR) AS new_confidence
FROM (SELECT * FROM passed QUALIFY row_number() OVER (PARTITION BY agent_id, target_name
      ORDER BY match_confidence DESC, orcid_id ASC) = 1) w
FULL OUTER JOIN target_link t ON w.agent_id = t.agent_id AND w.target_name = t.target_name""",
    upto="passed",
)

PAIRS_WEIGHTED_RATIO_SQL = weighted_sql(
    "SELECT DISTINCT searched_name AS a, name AS b FROM pair_rows",
    "SELECT p.agent_id, p.orcid_id, p.field, w.score FROM pair_rows p JOIN wr_scores w "
    "ON p.searched_name IS NOT DISTINCT FROM w.a AND p.name IS NOT DISTINCT FROM w.b",
)

MATCH_TOP_K_SQL = weighted_sql(
    "SELECT DISTINCT searched_name AS a, name AS b FROM pair_rows",
    """SELECT agent_id, position::INTEGER AS position, orcid_id, name, score FROM (
  SELECT p.agent_id, p.orcid_id, p.name, w.score,
    row_number() OVER (PARTITION BY p.agent_id ORDER BY w.score DESC, p.rank ASC, p.ord ASC) AS position
  FROM pair_rows p JOIN wr_scores w ON p.searched_name IS NOT DISTINCT FROM w.a AND p.name IS NOT DISTINCT FROM w.b)
WHERE position <= 3""",
)
