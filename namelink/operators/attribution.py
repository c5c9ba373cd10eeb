"""Credit collecting events to registry ids, and find out who collected with whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.functions.names import block_key, fold


def best_ids(passed: DataFrame) -> DataFrame:
    """``agent_id``, ``match_confidence`` and ``orcid_ids``: the registry ids of each agent's best matches.

    Several ids are a tie that only a curator can settle.
    """
    by_score = passed.groupBy("agent_id", "match_confidence").agg(F.array_sort(F.collect_set("orcid_id")).alias("orcid_ids"))
    best = F.max(F.struct("match_confidence", "orcid_ids")).alias("best")
    return by_score.groupBy("agent_id").agg(best).select("agent_id", "best.*")


def event_credits(collector: DataFrame, ids: DataFrame) -> DataFrame:
    """Roles on each event of the people with a registry id (``ids``: ``agent_id``, ``orcid_id``).

    ``ids`` has one row for each agent, so a collector with very many roles only makes
    one side of the join long, and Spark can split that side.
    """
    roles = collector.select("agent_id", "collecting_event_id", "order_number", "is_primary").join(ids, "agent_id")
    return roles.groupBy("collecting_event_id", "orcid_id").agg(
        F.count("*").alias("roles"),
        F.min("order_number").alias("order_number"),
        F.max(F.coalesce("is_primary", F.lit(False))).alias("is_primary"),
    )


def partners(collector: DataFrame, agents: DataFrame) -> DataFrame:
    """``agent_id``, ``partner_id`` of ``agents`` and everybody with a role on one of their events, once each."""
    roles = collector.select("collecting_event_id", "agent_id").distinct()
    own = roles.join(agents.select("agent_id"), "agent_id", "left_semi")
    others = roles.withColumnRenamed("agent_id", "partner_id")
    pairs = own.join(others, "collecting_event_id").where("agent_id != partner_id")
    return pairs.select("agent_id", "partner_id").distinct()


def initials_and_names(screened: DataFrame) -> DataFrame:
    """Agents known by one initial, and kept agents with a first name: ``agent_id``, ``initial`` (bool), ``surname``, ``letter``."""
    first = F.col("first_name")
    initial = (F.col("failure_point") == "short_name") & first.rlike(r"^[A-Za-z]\z")
    rows = screened.where(F.coalesce(initial, F.lit(False)) | F.col("failure_point").isNull())
    letter = F.left(fold(first), F.lit(1))
    rows = rows.select("agent_id", F.col("failure_point").isNotNull().alias("initial"), block_key(F.col("last_name")).alias("surname"), letter.alias("letter"))
    return rows.where("surname is not null and letter != ''")


def shared_partners(agents: DataFrame, partners: DataFrame) -> DataFrame:
    """Pairs of an initial and a full name that may be one person, with the number of partners they share.

    The join runs over partners, so only pairs that share one are built, and the
    many partners of a prolific collector are spread by surname and letter.
    """
    known = agents.join(partners, "agent_id")
    keys = ["partner_id", "surname", "letter"]
    short = known.where("initial").select(*keys, F.col("agent_id").alias("initial_agent_id"))
    full = known.where("not initial").select(*keys, "agent_id")
    return short.join(full, keys).groupBy("initial_agent_id", "agent_id").agg(F.count("*").alias("shared_partners"))
