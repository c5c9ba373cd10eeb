"""Jobs that call the registry search and the author index for kept agents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink import schemas
from namelink.operators import lookup as lk
from namelink.operators import sinks
from namelink.plans.stages import RegistryStages
from namelink.session import fresh_dir
from namelink.sources.tables import Tables

# Public search endpoints of the two services.
ORCID_SEARCH = "https://pub.orcid.org/v3.0/expanded-search/"
OPENALEX_AUTHORS = "https://api.openalex.org/authors"


def _requests(spark, data_dir, url: F.Column) -> DataFrame:
    kept = RegistryStages(Tables(spark, data_dir)).kept
    return kept.select("agent_id", "searched_name", url.alias("url"))


def lookup_orcid(
    spark: SparkSession,
    data_dir: str,
    transport: lk.Transport | None = None,
    base: str = ORCID_SEARCH,
    start: int = 0,
    rows: int = 6,
    rate_per_second: float = 24.0,
    partitions: int = 4,
    backoff: float = 1.0,
    out_dir: str | None = None,
) -> DataFrame:
    """Search the registry once per distinct kept name; one answer row per agent.

    Rate-limited (429), failed (5xx) and unanswered calls are retried up to
    three attempts in all, ``backoff`` seconds times the attempt apart.
    """
    path = out_dir or fresh_dir(spark, "lookup_orcid")
    url = F.concat(F.lit(base + "?q="), F.url_encode("searched_name"), F.lit(f"&start={start}&rows={rows}"))
    reqs = _requests(spark, data_dir, url)
    answers = lk.call_service(
        reqs, transport or lk.http_transport(), lambda df: sinks.save_stage(df, f"{path}/answers"),
        rate_per_second, partitions, backoff=backoff,
    )
    return lk.answers_per_agent(reqs, answers, "orcid")


AUTHOR = schemas.OPENALEX_BODY["results"].dataType


def lookup_openalex(
    spark: SparkSession,
    data_dir: str,
    transport: lk.Transport | None = None,
    base: str = OPENALEX_AUTHORS,
    rate_per_second: float = 10.0,
    partitions: int = 4,
    out_dir: str | None = None,
) -> DataFrame:
    """Search the author index once per distinct kept name.

    One row per agent with its ``results`` (id, display name, works count);
    the list is empty on any failure: a status other than 200, a transport
    error or an unreadable body.
    """
    path = out_dir or fresh_dir(spark, "lookup_openalex")
    url = F.concat(F.lit(base + "?filter=display_name.search:"), F.url_encode("searched_name"))
    reqs = _requests(spark, data_dir, url)
    answers = lk.call_service(
        reqs, transport or lk.http_transport(), lambda df: sinks.save_stage(df, f"{path}/answers"),
        rate_per_second, partitions, max_attempts=1,
    )
    rows = lk.answers_per_agent(reqs, answers, "openalex")
    parsed = F.from_json("body", schemas.OPENALEX_BODY)["results"]
    results = F.when(F.col("http_status") == 200, F.coalesce(parsed, F.array().cast(AUTHOR))).otherwise(
        F.array().cast(AUTHOR)
    )
    return rows.select("agent_id", "searched_name", "http_status", results.alias("results"), "fetched_at")
