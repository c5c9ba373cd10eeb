"""Jobs that extract eligible agents from the agent and collector tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.operators import extract as ex
from namelink.plans.sql_common import TITLE_LIST, extract_where, with_ctes
from namelink.sources import jdbc
from namelink.sources.tables import Tables


def agents_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The agent table bound to the five pipeline column names, values unchanged."""
    return ex.conform(Tables(spark, data_dir).agent)


def jdbc_partitioned_scan(spark: SparkSession, data_dir: str, num_partitions: int = 8) -> DataFrame:
    """Read the whole agent source in parallel ``agent_id`` ranges.

    Over JDBC this is ``jdbc.read_partitioned``; for a Parquet folder the same
    declared-schema, key-range read is done by ``jdbc.read_parquet_key_ranges``.
    """
    return jdbc.read_parquet_key_ranges(spark, data_dir, "agent", "agent_id", num_partitions)


def filter_nonblank(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.filter_nonblank(agents_conform(spark, data_dir))


def filter_no_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.filter_no_digits(agents_conform(spark, data_dir))


def filter_source_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.filter_source_titles(agents_conform(spark, data_dir))


def agents_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every eligible agent once, collectors or not."""
    t = Tables(spark, data_dir)
    return ex.extract(t.agent, t.collector)


def agents_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every agent with each of its collector roles (``collecting_event_id``, ``order_number``), or once
    with a NULL role; no filter.  The fan-out the extraction then removes.

    A prolific collector's rows meet one agent row, so the join is linear in
    its roles; adaptive execution splits such a skewed join partition.
    """
    t = Tables(spark, data_dir)
    return ex.left_join_roles(ex.conform(t.agent), t.collector)


def agents_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct agent rows after the left join to collector roles (no filters)."""
    t = Tables(spark, data_dir)
    return ex.distinct_agents(ex.left_join_roles(ex.conform(t.agent), t.collector))


def agents_page(spark: SparkSession, data_dir: str, offset: int = 0, size: int = 1000) -> DataFrame:
    return ex.page(agents_extract(spark, data_dir), offset, size)


def agents_role_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible agents that hold at least one collector role."""
    t = Tables(spark, data_dir)
    return ex.extract(t.agent, t.collector, role_only=True)


def agents_changed_since(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Eligible agents edited at or after ``since``; None means all."""
    t = Tables(spark, data_dir)
    return ex.changed_since(ex.extract(t.agent, t.collector, keep=("modified_at",)), since)


def collector_roles_per_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roles, distinct events and primary roles per agent id in collector.

    The distinct event count is planned by Spark as a two-level aggregation,
    so the prolific collector's rows are reduced on the map side.
    """
    t = Tables(spark, data_dir)
    counts = t.collector.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("roles"),
        F.countDistinct("collecting_event_id").alias("events"),
        F.count(F.when(F.col("is_primary"), F.lit(1))).alias("primary_roles"),
    )
    known = t.agent.select("agent_id").distinct().withColumn("has_agent", F.lit(True))
    return counts.join(known, "agent_id", "left").select(
        "agent_id", "roles", "events", "primary_roles", F.coalesce("has_agent", F.lit(False)).alias("has_agent")
    )


AGENTS_CONFORM_SQL = "SELECT agent_id, first_name, middle_initial AS middle_name, last_name, title FROM agent"

FILTER_NONBLANK_SQL = AGENTS_CONFORM_SQL + " WHERE first_name IS NOT NULL AND trim(first_name, ' ') <> ''"

FILTER_NO_DIGITS_SQL = (
    AGENTS_CONFORM_SQL + " WHERE NOT regexp_matches(first_name, '[0-9]') AND NOT regexp_matches(last_name, '[0-9]')"
)

FILTER_SOURCE_TITLES_SQL = with_ctes(
    "SELECT * FROM conformed WHERE translate(rtrim(first_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', "
    "'abcdefghijklmnopqrstuvwxyz') NOT IN (" + TITLE_LIST + ")",
    upto="conformed",
)

JDBC_PARTITIONED_SCAN_SQL = "SELECT * FROM agent"

AGENTS_EXTRACT_SQL = with_ctes("SELECT * FROM extracted", upto="extracted")

AGENTS_DISTINCT_SQL = (
    "SELECT DISTINCT a.agent_id, a.first_name, a.middle_initial AS middle_name, a.last_name, a.title "
    "FROM agent a LEFT JOIN collector c ON a.agent_id = c.agent_id"
)

AGENTS_PAGE_SQL = with_ctes("SELECT * FROM extracted ORDER BY agent_id LIMIT 1000 OFFSET 0", upto="extracted")

AGENTS_ROLE_ONLY_SQL = with_ctes(
    "SELECT * FROM extracted WHERE agent_id IN (SELECT agent_id FROM collector)", upto="extracted"
)

AGENTS_CHANGED_SINCE_SQL = (
    "SELECT DISTINCT a.agent_id, a.first_name, a.middle_initial AS middle_name, a.last_name, a.title, a.modified_at "
    "FROM agent a WHERE " + extract_where()
)

COLLECTOR_ROLES_PER_AGENT_SQL = (
    "SELECT c.agent_id, count(*) AS roles, count(DISTINCT c.collecting_event_id) AS events, "
    "count(*) FILTER (WHERE c.is_primary) AS primary_roles, "
    "bool_or(a.agent_id IS NOT NULL) AS has_agent "
    "FROM collector c LEFT JOIN (SELECT DISTINCT agent_id FROM agent) a ON a.agent_id = c.agent_id GROUP BY c.agent_id"
)

AGENTS_LEFT_JOIN_SQL = (
    "SELECT a.agent_id, a.first_name, a.middle_initial AS middle_name, a.last_name, a.title, c.collecting_event_id, c.order_number "
    "FROM agent a LEFT JOIN collector c ON a.agent_id = c.agent_id"
)
