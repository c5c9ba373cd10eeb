"""Jobs over collecting events: who is credited for them, and what shared events say about people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.operators import attribution as att
from namelink.operators.sinks import save_stage
from namelink.plans.sql_common import fold, tokens, with_ctes
from namelink.plans.stages import RegistryStages
from namelink.session import fresh_dir
from namelink.sources.tables import Tables


def event_attributions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Credit every collecting event to the registry ids of its collectors.

    Writes ``attributions``, and ``ambiguous``: agents whose best matches name several
    registry ids.  Those are credited to nobody until a curator picks one.
    """
    out = out_dir or fresh_dir(spark, "attributions")
    t = Tables(spark, data_dir)
    best = save_stage(att.best_ids(RegistryStages(t).passed), f"{out}/best_ids")
    best.where(F.size("orcid_ids") > 1).write.parquet(f"{out}/ambiguous")
    ids = best.where(F.size("orcid_ids") == 1).select("agent_id", F.col("orcid_ids")[0].alias("orcid_id"))
    return save_stage(att.event_credits(t.collector, ids), f"{out}/attributions")


def resolve_initials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who an agent entered with only an initial may be, by the partners on collecting events.

    Candidates have the same surname and a first name with that initial.
    """
    st = RegistryStages(Tables(spark, data_dir))
    agents = save_stage(att.initials_and_names(st.screened), f"{st.work_dir}/names")
    return att.shared_partners(agents, att.partners(st.tables.collector, agents))


EVENT_ATTRIBUTIONS_SQL = with_ctes(
    """SELECT c.collecting_event_id, b.orcid_id, count(*) AS roles, min(c.order_number) AS order_number,
  bool_or(coalesce(c.is_primary, false)) AS is_primary
FROM collector c JOIN (
  SELECT agent_id, min(orcid_id) AS orcid_id FROM (
    SELECT agent_id, orcid_id, rank() OVER (PARTITION BY agent_id ORDER BY match_confidence DESC) AS place FROM passed)
  WHERE place = 1 GROUP BY agent_id HAVING count(DISTINCT orcid_id) = 1) b ON b.agent_id = c.agent_id
GROUP BY ALL""",
    upto="passed",
)

_PARTNERS = "SELECT DISTINCT a.agent_id, b.agent_id AS partner FROM collector a JOIN collector b USING (collecting_event_id) WHERE a.agent_id <> b.agent_id"

RESOLVE_INITIALS_SQL = with_ctes(
    f"""SELECT i.agent_id AS initial_agent_id, f.agent_id, count(*) AS shared_partners
FROM (SELECT agent_id, lower(first_name) AS letter, {tokens('last_name')}[-1] AS surname FROM screened
      WHERE failure_point = 'short_name' AND regexp_full_match(first_name, '[A-Za-z]')) i
JOIN (SELECT agent_id, left({fold('first_name')}, 1) AS letter, {tokens('last_name')}[-1] AS surname FROM screened
      WHERE failure_point IS NULL) f ON i.letter = f.letter AND i.surname = f.surname
JOIN ({_PARTNERS}) p ON p.agent_id = i.agent_id JOIN ({_PARTNERS}) q ON q.agent_id = f.agent_id AND q.partner = p.partner
GROUP BY ALL""",
    upto="screened",
)
