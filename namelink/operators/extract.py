"""Extraction: bind source columns, apply the source filters, remove join fan-out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namelink.functions.names import ascii_lower

AGENT_COLUMNS = ["agent_id", "first_name", "middle_name", "last_name", "title"]

# Title words dropped at the source and by the title screen, lower case.  The
# source list has 23 entries with 'Mrs' twice; these are its 22 distinct words.
TITLES = (
    "dr", "father", "reverend", "capt", "captain", "prof", "sir", "mrs", "lord", "general",
    "consul", "professor", "sister", "lt", "lieutenant", "lady", "mme", "mlle", "miss", "ms",
    "colonel", "col",
)

# Default mapping from the agent table's columns to the five pipeline names.
DEFAULT_MAPPING = {
    "agent_id": "agent_id",
    "first_name": "first_name",
    "middle_name": "middle_initial",
    "last_name": "last_name",
    "title": "title",
}


def conform(agent: DataFrame, mapping: dict[str, str] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bind source columns to ``agent_id, first_name, middle_name, last_name, title``.

    Values are copied unchanged.  ``keep`` carries extra source columns along
    (for example ``modified_at``).
    """
    mapping = mapping or DEFAULT_MAPPING
    cols = [F.col(mapping["agent_id"]).cast("bigint").alias("agent_id")]
    cols += [F.col(mapping[c]).cast("string").alias(c) for c in AGENT_COLUMNS[1:]]
    return agent.select(*cols, *keep)


def nonblank(c: Column) -> Column:
    """Present and not empty after trimming U+0020 spaces."""
    return c.isNotNull() & (F.trim(c) != "")


def no_digits(*cols: Column) -> Column:
    """None of the columns contains an ASCII digit; a NULL column fails."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~c.rlike("[0-9]")
    return cond


def not_source_title(c: Column, titles=TITLES) -> Column:
    """The raw value, ignoring ASCII case and trailing spaces, is not a title."""
    return ~ascii_lower(F.rtrim(c)).isin(list(titles))


def filter_nonblank(agents: DataFrame) -> DataFrame:
    return agents.where(nonblank(F.col("first_name")))


def filter_no_digits(agents: DataFrame) -> DataFrame:
    return agents.where(no_digits(F.col("first_name"), F.col("last_name")))


def filter_source_titles(agents: DataFrame, titles=TITLES) -> DataFrame:
    return agents.where(not_source_title(F.col("first_name"), titles))


def source_filters(agents: DataFrame, titles=TITLES) -> DataFrame:
    """The three source filters in one predicate, pushed towards the scan."""
    first, last = F.col("first_name"), F.col("last_name")
    return agents.where(nonblank(first) & no_digits(first, last) & not_source_title(first, titles))


def role_agent_ids(collector: DataFrame) -> DataFrame:
    """Distinct agent ids holding a collector role.

    The distinct is partially aggregated on each map task before the shuffle,
    so an agent with millions of roles sends one row per task, not millions.
    """
    return collector.select("agent_id").distinct()


def left_join_roles(agents: DataFrame, collector: DataFrame) -> DataFrame:
    """Left join of agents to their collector roles (one row per role, or one
    row with NULL role for an agent without roles)."""
    roles = collector.select(F.col("agent_id").alias("_role_agent_id"), "collecting_event_id", "order_number")
    return agents.join(roles, agents["agent_id"] == roles["_role_agent_id"], "left").drop("_role_agent_id")


def distinct_agents(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct rows over the five agent columns (NULL equals NULL)."""
    return rows.select(*AGENT_COLUMNS, *extra).distinct()


def extract(
    agent: DataFrame,
    collector: DataFrame,
    role_only: bool = False,
    mapping: dict[str, str] | None = None,
    titles=TITLES,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Every eligible agent once.

    All agents are kept by default, with or without a collector role.  The
    left join to roles followed by the distinct over agent columns cannot
    change the result, so it is written as the distinct alone and the collector
    table is not read; ``role_only=True`` semi-joins the distinct role holders.
    """
    agents = source_filters(conform(agent, mapping, keep), titles)
    if role_only:
        agents = agents.join(role_agent_ids(collector), "agent_id", "left_semi")
    return distinct_agents(agents, keep)


# Agent ids that are counted together to find a page.
PAGE_RANGE = 1 << 16


def page(agents: DataFrame, offset: int = 0, size: int = 1000, id_range: int = PAGE_RANGE) -> DataFrame:
    """One page of agents ordered by ``agent_id``: skip ``offset``, take ``size``.

    Agents are counted in fixed ranges of ids first; only the ranges that hold
    the page are sorted.  ``agent_id`` must be unique.
    """
    if offset < 0 or size < 1:
        raise ValueError("offset must be >= 0 and size >= 1")
    part = F.floor(F.col("agent_id") / id_range)
    before, skip, chosen = 0, 0, []
    for number, count in sorted(agents.groupBy(part).count().collect()):
        if before < offset + size and before + count > offset:
            skip = skip if chosen else offset - before
            chosen.append(number)
        before += count
    if not chosen:
        return agents.limit(0)
    inside = (F.col("agent_id") >= chosen[0] * id_range) & (F.col("agent_id") < (chosen[-1] + 1) * id_range)
    return agents.where(inside).orderBy("agent_id").offset(skip).limit(size)


def changed_since(agents_with_time: DataFrame, since=None) -> DataFrame:
    """Rows edited at or after ``since`` (all rows when ``since`` is None)."""
    if since is None:
        return agents_with_time
    return agents_with_time.where(F.col("modified_at") >= F.lit(since).cast("timestamp"))
