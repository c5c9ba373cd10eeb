"""Jobs that clean names, build search strings and screen out non-persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.operators import extract as ex
from namelink.operators import screening as scr
from namelink.plans.sql_common import INSTITUTION_LIST, TITLE_LIST, WS, strip_unicode, with_ctes
from namelink.plans.stages import RegistryStages
from namelink.sources.tables import Tables

# Base address of the registry's public expanded name search.
DEFAULT_SEARCH_BASE = "https://pub.orcid.org/v3.0/expanded-search/"


def _stages(spark, data_dir) -> RegistryStages:
    return RegistryStages(Tables(spark, data_dir))


def names_strip_punct(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).stripped


def names_strip_punct_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    return scr.strip_names(_stages(spark, data_dir).extracted, unicode=True)


def names_format(spark: SparkSession, data_dir: str) -> DataFrame:
    return scr.format_names(ex.conform(Tables(spark, data_dir).agent))


def names_ampersand(spark: SparkSession, data_dir: str) -> DataFrame:
    return scr.spell_ampersand(ex.conform(Tables(spark, data_dir).agent))


def names_search_string(spark: SparkSession, data_dir: str) -> DataFrame:
    return scr.with_search_string(_stages(spark, data_dir).stripped).select("agent_id", "searched_name")


def screen_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return scr.mark(_stages(spark, data_dir).stripped, scr.is_title(F.col("first_name")), "title")


def screen_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return scr.mark(_stages(spark, data_dir).stripped, scr.is_team(F.col("first_name")), "team")


def screen_teams_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams found in the raw first name: an '&' or the word 'and' in any case."""
    raw = _stages(spark, data_dir).extracted.withColumn("raw_first_name", F.col("first_name"))
    out = scr.mark(scr.strip_names(raw), scr.is_team_token(F.col("raw_first_name")), "team")
    return out.drop("raw_first_name")


def screen_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    return scr.mark(_stages(spark, data_dir).stripped, scr.is_institution(F.col("first_name")), "institution")


def screen_institutions_token(spark: SparkSession, data_dir: str) -> DataFrame:
    c = F.col
    pred = scr.is_institution_token(c("first_name"), c("middle_name"), c("last_name"))
    return scr.mark(_stages(spark, data_dir).stripped, pred, "institution")


def screen_short_names(spark: SparkSession, data_dir: str) -> DataFrame:
    pred = scr.is_short(F.col("first_name"), F.col("last_name"))
    return scr.mark(_stages(spark, data_dir).stripped, pred, "short_name")


def screen_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).screened


def agent_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept agents sharing a searched name, ignoring case and spacing."""
    kept = _stages(spark, data_dir).kept
    key = F.lower(F.regexp_replace(F.col("searched_name"), r"\s+", " "))
    return (
        kept.groupBy(key.alias("name_key"))
        .agg(F.array_sort(F.collect_list("agent_id")).alias("agent_ids"))
        .withColumn("n", F.size("agent_ids"))
        .where(F.col("n") >= 2)
    )


def lookup_requests(
    spark: SparkSession, data_dir: str, base: str = DEFAULT_SEARCH_BASE, start: int = 0, rows: int = 6
) -> DataFrame:
    """The search request URL for each kept agent (form-encoded name)."""
    kept = _stages(spark, data_dir).kept
    url = F.concat(
        F.lit(base + "?q="), F.url_encode(F.col("searched_name")), F.lit(f"&start={start}&rows={rows}")
    )
    return kept.select("agent_id", "searched_name", url.alias("url"))


def _outcome_sql(cond: str, label: str) -> str:
    return with_ctes(
        f"SELECT *, CASE WHEN coalesce({cond}, false) THEN '{label}' ELSE 'kept' END AS outcome FROM stripped",
        upto="stripped",
    )


NAMES_STRIP_PUNCT_SQL = with_ctes("SELECT * FROM stripped", upto="stripped")

NAMES_STRIP_PUNCT_UNICODE_SQL = with_ctes(
    f"SELECT agent_id, {strip_unicode('first_name')} AS first_name, {strip_unicode('middle_name')} AS middle_name, "
    f"{strip_unicode('last_name')} AS last_name, title FROM extracted",
    upto="extracted",
)

NAMES_AMPERSAND_SQL = (
    "SELECT agent_id, replace(first_name, '&', 'and') AS first_name, middle_initial AS middle_name, last_name, title "
    "FROM agent"
)

NAMES_SEARCH_STRING_SQL = with_ctes("SELECT agent_id, searched_name FROM searched", upto="searched")

SCREEN_TITLES_SQL = _outcome_sql(f"lower(first_name) IN ({TITLE_LIST})", "title")
SCREEN_TEAMS_SQL = _outcome_sql("lower(first_name) IN (' and ', '&')", "team")
SCREEN_INSTITUTIONS_SQL = _outcome_sql(f"lower(first_name) IN ({INSTITUTION_LIST})", "institution")
SCREEN_SHORT_NAMES_SQL = _outcome_sql("length(first_name) = 1 OR length(last_name) = 1", "short_name")

SCREEN_TEAMS_TOKEN_SQL = with_ctes(
    "SELECT s.*, CASE WHEN coalesce(contains(e.first_name, '&') OR "
    f"regexp_matches(e.first_name, '(^|{WS})[aA][nN][dD]({WS}|$)'), false) THEN 'team' ELSE 'kept' END AS outcome "
    "FROM stripped s JOIN extracted e USING (agent_id)",
    upto="stripped",
)


def _words_sql(x: str) -> str:
    return f"coalesce(list_filter(regexp_split_to_array(lower({x}), '{WS}+'), lambda t: t <> ''), [])"


SCREEN_INSTITUTIONS_TOKEN_SQL = _outcome_sql(
    f"len(list_filter(list_concat({_words_sql('first_name')}, {_words_sql('middle_name')}, {_words_sql('last_name')}), "
    f"lambda w: w IN ({INSTITUTION_LIST}))) > 0",
    "institution",
)

SCREEN_CASCADE_SQL = with_ctes("SELECT * FROM screened", upto="screened")

AGENT_DUPLICATE_NAMES_SQL = with_ctes(
    f"SELECT lower(regexp_replace(searched_name, '{WS}+', ' ', 'g')) AS name_key, "
    "list_sort(list(agent_id)) AS agent_ids, count(*)::INTEGER AS n FROM kept GROUP BY 1 HAVING count(*) >= 2",
    upto="kept",
)

NAMES_FORMAT_SQL = (
    "WITH t AS (SELECT agent_id, first_name, middle_initial AS middle_name, last_name, title FROM agent) "
    "SELECT agent_id, "
    + ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL ELSE array_to_string(list_transform(list_filter(regexp_split_to_array("
        f"regexp_replace({c}, '^[ ''\"]+|[ ''\"]+$', '', 'g'), '\\s+'), lambda w: w <> ''), "
        f"lambda w: upper(w[1]) || lower(w[2:])), ' ') END AS {c}"
        for c in ("first_name", "middle_name", "last_name")
    )
    + ", title FROM t"
)


LOOKUP_REQUESTS_SQL = with_ctes(
    "SELECT agent_id, searched_name, '" + DEFAULT_SEARCH_BASE + "' || '?q=' || "
    "replace(replace(replace(url_encode(searched_name), '%20', '+'), '~', '%7E'), '%2A', '*') "
    "|| '&start=0&rows=6' AS url FROM kept",
    upto="kept",
)
