"""Stored registry answers: pick the answer that counts, classify it, and
parse its hits.  JSON is parsed JVM-side with declared wire schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namelink import schemas
from namelink.functions.names import strip_whitespace
from namelink.operators.registry import latest_version

HIT_LIST = {"orcid": "expanded-result", "openalex": "results"}
RESPONSE_COLUMNS = [
    "response_id", "agent_id", "service", "searched_name", "http_status", "body", "error_code", "attempt", "fetched_at",
]


def latest_attempt(responses: DataFrame, columns: list[str] | None = RESPONSE_COLUMNS) -> DataFrame:
    """The one answer per (agent, service) that counts: the latest fetch, then
    the highest attempt, then the highest response id.

    Retries and repeated deliveries collapse to one row.  The rank filter lets
    Spark keep each task's own winner per key before the shuffle, so large
    bodies of superseded answers are not moved.
    """
    w = Window.partitionBy("agent_id", "service").orderBy(
        F.col("fetched_at").desc(), F.col("attempt").desc(), F.col("response_id").desc()
    )
    rows = responses.select(*columns) if columns else responses
    return (
        rows.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def is_json_object(body: Column) -> Column:
    """Whether ``body`` is one JSON object and nothing else.

    Spark's parser ignores what follows a value.  Inside brackets and inside an
    object, such a rest breaks the text around it.
    """
    alone = F.size(F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>")) == 1
    closed = F.json_object_keys(F.concat(F.lit('{"body":'), body, F.lit("}"))).isNotNull()
    return F.coalesce(F.json_object_keys(body).isNotNull() & alone & closed, F.lit(False))


def parse_bodies(counted: DataFrame) -> DataFrame:
    """Add ``is_object`` (the body is a JSON object) and the parsed ``orcid`` /
    ``openalex`` structs, each only for rows of its own service."""
    return counted.withColumns(
        {
            "is_object": is_json_object(F.col("body")),
            "orcid": F.when(F.col("service") == "orcid", F.from_json("body", schemas.ORCID_BODY)),
            "openalex": F.when(F.col("service") == "openalex", F.from_json("body", schemas.OPENALEX_BODY)),
        }
    )


def with_status(parsed: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``hits``.

    ``unknown_error``: transport failure, or status 200 with a NULL or
    non-object body; the status as text for any other status; for 200,
    ``no_candidates`` when the hit list is missing, null or empty; else ``ok``.
    """
    n_orcid = F.size(F.col("orcid").getField("expanded-result"))
    n_openalex = F.size(F.col("openalex").getField("results"))
    n = F.when(F.col("service") == "orcid", n_orcid).otherwise(n_openalex)
    has_hits = F.coalesce(n > 0, F.lit(False))
    outcome = (
        F.when(F.col("http_status").isNull(), F.lit("unknown_error"))
        .when(F.col("http_status") != 200, F.col("http_status").cast("string"))
        .when(F.col("body").isNull() | ~F.col("is_object"), F.lit("unknown_error"))
        .when(~has_hits, F.lit("no_candidates"))
        .otherwise(F.lit("ok"))
    )
    return parsed.withColumn("outcome", outcome).withColumn(
        "hits", F.when(F.col("outcome") == "ok", n).otherwise(F.lit(0)).cast("int")
    )


def status(responses: DataFrame) -> DataFrame:
    """Counted answers with outcome, parsed bodies kept for later stages."""
    return with_status(parse_bodies(latest_attempt(responses)))


def _hit_struct(h):
    return F.struct(
        h["orcid-id"].alias("orcid_id"),
        h["given-names"].alias("given_names"),
        h["family-names"].alias("family_names"),
        h["credit-name"].alias("credit_name"),
        h["other-name"].alias("other_names"),
        h["email"].alias("email"),
    )


def nested(statused: DataFrame) -> DataFrame:
    """One row per registry answer: its hit list, or why it has none."""
    rows = statused.where(F.col("service") == "orcid")
    ok = F.col("outcome") == "ok"
    hits = F.transform(F.col("orcid").getField("expanded-result"), _hit_struct)
    return rows.select(
        "agent_id",
        strip_whitespace(F.col("searched_name")).alias("searched_name"),
        F.when(ok, hits).alias("candidates"),
        F.when(~ok, F.col("outcome")).alias("error_code"),
    )


def flatten_orcid(statused: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per returned registry record of each usable answer."""
    rows = statused.where((F.col("service") == "orcid") & (F.col("outcome") == "ok"))
    return rows.select(
        "agent_id",
        *keep,
        strip_whitespace(F.col("searched_name")).alias("searched_name"),
        F.posexplode(F.col("orcid").getField("expanded-result")).alias("position", "h"),
    ).select(
        "agent_id",
        *keep,
        "searched_name",
        F.col("position").cast("int").alias("position"),
        F.col("h")["orcid-id"].alias("orcid_id"),
        F.col("h")["given-names"].alias("given_names"),
        F.col("h")["family-names"].alias("family_names"),
        F.col("h")["credit-name"].alias("credit_name"),
        F.col("h")["other-name"].alias("other_names"),
        F.col("h")["email"].alias("email"),
    )


def flatten_openalex(statused: DataFrame) -> DataFrame:
    """One row per returned author of each usable author-index answer."""
    rows = statused.where((F.col("service") == "openalex") & (F.col("outcome") == "ok"))
    return rows.select(
        "agent_id",
        strip_whitespace(F.col("searched_name")).alias("searched_name"),
        F.posexplode(F.col("openalex").getField("results")).alias("position", "h"),
    ).select(
        "agent_id",
        "searched_name",
        F.col("position").cast("int").alias("position"),
        F.col("h")["id"].alias("author_id"),
        F.col("h")["display_name"].alias("display_name"),
        F.col("h")["works_count"].cast("bigint").alias("works_count"),
    )


def with_version_state(hits: DataFrame, records: DataFrame) -> DataFrame:
    """Compare each hit with the registry version that was current when its answer was fetched.

    ``version_at`` is the time of that version.  ``state`` is ``unknown`` without one,
    ``outdated`` if a later version exists, else ``current``.  ``names_differ`` says whether the
    hit's names are still those of the latest version; it is null for an id not in ``records``.
    """
    hit = ["agent_id", "position"]
    versions = records.select("orcid_id", "last_modified").distinct()
    seen = F.when(F.col("last_modified") <= F.col("fetched_at"), F.col("last_modified"))
    times = hits.select(*hit, "orcid_id", "fetched_at").join(versions, "orcid_id").groupBy(*hit).agg(
        F.max(seen).alias("version_at"), F.max("last_modified").alias("newest")
    )
    names = ["given_names", "family_names", "credit_name"]
    latest = latest_version(records).select("orcid_id", F.struct(*names).alias("latest"))
    state = F.when(F.col("version_at").isNull(), "unknown").when(F.col("newest") > F.col("fetched_at"), "outdated").otherwise("current")
    differ = F.when(F.col("latest").isNotNull(), ~F.struct(*names).eqNullSafe(F.col("latest")))
    rows = hits.join(times, hit, "left").join(latest, "orcid_id", "left")
    return rows.select(*hit, "orcid_id", "fetched_at", "version_at", state.alias("state"), differ.alias("names_differ"))
