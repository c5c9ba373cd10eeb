"""A link table that is current after every micro-batch of lookup answers.

The table is the rows of earlier runs plus those found in each agent's counting answer.
Agents are dealt into buckets.  A micro-batch rewrites only the buckets of agents whose
counting answer it changes, as new files under its own number, and names these buckets in
a commit when all files are there.  Readers take each bucket from the last commit that
names it, so they never see half a batch; a repeated batch replaces its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink import schemas
from namelink.operators import matching as m
from namelink.operators import responses as rsp
from namelink.operators import sinks
from namelink.plans.responses import LINK_LOOKUP_BATCH_SQL, score_hits
from namelink.plans.stages import RegistryStages
from namelink.session import fresh_dir, path_exists
from namelink.sources.tables import Tables
from namelink.streaming.sources import FILES_PER_BATCH, run_available, stream_table, write_batch

BUCKETS = 64
LINK_COLUMNS = schemas.TARGET_LINK.names
LINKS = "array<struct<full_name string, target_name string, best_match_source_field string, orcid_id string, match_confidence string>>"
ANSWERS = f"agent_id long, service string, fetched_at timestamp, attempt int, response_id long, links {LINKS}, batch_id long, bucket int"


def new_links(answers: DataFrame, existing: DataFrame) -> DataFrame:
    """``agent_id`` and ``links``: the rows that parsed answers add to the link table, one for each new target name.

    Of several hits with that name, the best score counts, then the lowest id, then the first hit.
    """
    passed = score_hits(rsp.flatten_orcid(answers)).where(F.col("score") >= m.DEFAULT_THRESHOLD)
    best = F.min(F.struct(
        (-F.col("score")).alias("order"), F.col("orcid_id").isNull().alias("unnamed"), "orcid_id", "position",
        F.col("searched_name").alias("full_name"), "best_match_source_field",
    )).alias("best")
    rows = passed.groupBy("agent_id", "target_name").agg(best)
    rows = sinks.new_link_rows(rows, existing)
    confidence = (-F.col("best.order")).cast("string").alias("match_confidence")
    link = F.struct("best.full_name", "target_name", "best.best_match_source_field", "best.orcid_id", confidence)
    return rows.groupBy("agent_id").agg(F.collect_list(link).alias("links"))


def current_answers(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """Every agent's counting answer and its links, after the last finished micro-batch or the last one before ``before``."""
    if not path_exists(spark, f"{out}/commits"):
        return spark.createDataFrame([], ANSWERS)
    commits = spark.read.schema("bucket int, batch_id long").parquet(f"{out}/commits")
    if before is not None:
        commits = commits.where(F.col("batch_id") < before)
    last = commits.groupBy("bucket").agg(F.max("batch_id").alias("batch_id"))  # one row for each bucket
    return spark.read.schema(ANSWERS).parquet(f"{out}/answers").join(F.broadcast(last), ["bucket", "batch_id"], "left_semi")


def link_table(spark: SparkSession, out: str) -> DataFrame:
    """The link table as the last finished micro-batch left it; it can be read while the stream runs."""
    start = spark.read.schema(schemas.TARGET_LINK).parquet(f"{out}/start")
    found = current_answers(spark, out).select("agent_id", F.explode("links").alias("link")).select("agent_id", "link.*")
    return start.unionByName(found.select(*LINK_COLUMNS))


def apply_answers(arriving: DataFrame, existing: DataFrame, out: str, batch_id: int, buckets: int) -> None:
    """Replace the links of agents for whom ``arriving`` holds a newer answer than the counting one."""
    spark = arriving.sparkSession
    key = F.struct("fetched_at", "attempt", "response_id")
    latest = rsp.latest_attempt(arriving, columns=None).withColumn("bucket", F.pmod(F.xxhash64("agent_id"), F.lit(buckets)).cast("int"))
    before = current_answers(spark, out, batch_id)
    newer = latest.join(before.select("agent_id", key.alias("_counting")), "agent_id", "left")
    newer = newer.where(F.col("_counting").isNull() | (key > F.col("_counting"))).drop("_counting").persist()
    try:
        changed = newer.select("bucket").distinct()
        links = new_links(rsp.with_status(rsp.parse_bodies(newer)), existing)
        columns = ["agent_id", "service", "fetched_at", "attempt", "response_id", "links", "bucket"]
        rows = newer.join(links, "agent_id", "left").select(columns)
        rest = before.join(F.broadcast(changed), "bucket", "left_semi").join(newer, "agent_id", "left_anti").select(columns)
        write_batch(rows.unionByName(rest).repartition("bucket"), f"{out}/answers", batch_id, ("bucket",))
        write_batch(changed, f"{out}/commits", batch_id)  # last: from here on readers see the batch
    finally:
        newer.unpersist()


def link_table_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None,
    files_per_batch: int = FILES_PER_BATCH, buckets: int = BUCKETS,
) -> DataFrame:
    """Keep the link table current while registry answers arrive, in any order and repeatedly.

    The link table and the kept agents of the first run are saved and used again after a
    restart with the same ``out_dir`` and ``checkpoint``; ``buckets`` must stay the same too.
    """
    out = out_dir or fresh_dir(spark, "link_table")
    t = Tables(spark, data_dir)
    sides = {"start": lambda: t.target_link, "kept": lambda: RegistryStages(t).kept.select("agent_id")}
    for name, build in sides.items():
        if not path_exists(spark, f"{out}/{name}/_SUCCESS"):
            build().write.mode("append").parquet(f"{out}/{name}")  # an interrupted write has left no rows
    existing, kept = (spark.read.parquet(f"{out}/{name}") for name in sides)
    arriving = stream_table(spark, data_dir, "lookup_response", files_per_batch).where(F.col("service") == "orcid")

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_answers(batch.join(kept, "agent_id", "left_semi"), existing, out, batch_id, buckets)

    run_available(arriving.writeStream.foreachBatch(each), checkpoint or f"{out}/_checkpoint")
    return link_table(spark, out)


LINK_TABLE_STREAM_SQL = (
    LINK_LOOKUP_BATCH_SQL.replace("score AS match_confidence FROM", "score AS match_confidence, position FROM").replace(
        "\nSELECT agent_id, searched_name AS full_name", ",\nlinked AS (SELECT agent_id, searched_name AS full_name"
    )
    + """)
SELECT agent_id, full_name, target_name, best_match_source_field, orcid_id, match_confidence FROM target_link
UNION ALL SELECT agent_id, full_name, target_name, best_match_source_field, orcid_id, CAST(match_confidence AS VARCHAR)
FROM (SELECT * FROM linked QUALIFY row_number() OVER (PARTITION BY agent_id, target_name
  ORDER BY match_confidence DESC, orcid_id ASC NULLS LAST, position) = 1)
WHERE (agent_id, target_name) NOT IN (SELECT (agent_id, target_name) FROM target_link)"""
)
