"""Where every extracted agent ended: the reject ledger and the run funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.operators.matching import passed_flag


def agent_outcomes(match_records: DataFrame, threshold: int) -> DataFrame:
    """Per agent with candidates: whether any candidate passed."""
    return match_records.groupBy("agent_id").agg(F.max(passed_flag(threshold)).alias("any_pass"))


def registry_ledger(screened_named: DataFrame, match_records: DataFrame, threshold: int) -> DataFrame:
    """Every extracted agent without a passed match, once, with the step that
    dropped it: its screen, else ``no_candidates``, else ``low_score``."""
    outcomes = agent_outcomes(match_records, threshold)
    joined = screened_named.join(outcomes, "agent_id", "left")
    reason = F.coalesce(
        F.col("failure_point"),
        F.when(F.col("any_pass").isNull(), F.lit("no_candidates")).otherwise(F.lit("low_score")),
    )
    return joined.where(~F.coalesce(F.col("any_pass"), F.lit(False))).select(
        "agent_id", F.col("searched_name").alias("name"), reason.alias("failure_point")
    )


def _stack(df: DataFrame, stage: str, outcomes: list[str]) -> DataFrame:
    rows = [F.struct(F.lit(stage).alias("stage"), F.lit(o).alias("outcome"), F.col(f"`{o}`").cast("bigint").alias("n")) for o in outcomes]
    return df.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def registry_funnel(
    agent: DataFrame, screened: DataFrame, match_records: DataFrame, threshold: int
) -> DataFrame:
    """Twelve (stage, outcome, n) rows, zeros included."""
    read = _stack(agent.agg(F.count(F.lit(1)).alias("read")), "extract", ["read"])
    fp = F.col("failure_point")
    screen_aggs = [F.count(F.lit(1)).alias("kept_all")] + [
        F.count(F.when(fp == p, F.lit(1))).alias(p) for p in ("title", "team", "institution", "short_name", "missing_name")
    ] + [F.count(F.when(fp.isNull(), F.lit(1))).alias("kept")]
    screen_counts = screened.agg(*screen_aggs)
    extract_kept = _stack(screen_counts.withColumnRenamed("kept_all", "extracted"), "extract", ["extracted"]).withColumn(
        "outcome", F.lit("kept")
    )
    screen = _stack(screen_counts, "screen", ["title", "team", "institution", "short_name", "missing_name", "kept"])
    with_cand = (
        screened.where(fp.isNull())
        .select("agent_id")
        .join(match_records.select("agent_id").distinct().withColumn("has", F.lit(1)), "agent_id", "left")
        .agg(F.count(F.col("has")).alias("with"), F.count(F.when(F.col("has").isNull(), F.lit(1))).alias("none"))
    )
    cands = _stack(with_cand, "candidates", ["with", "none"])
    p = passed_flag(threshold)
    match = _stack(
        match_records.agg(F.count(F.when(p, F.lit(1))).alias("passed"), F.count(F.when(~p, F.lit(1))).alias("failed")),
        "match",
        ["passed", "failed"],
    )
    return read.unionByName(extract_kept).unionByName(screen).unionByName(cands).unionByName(match)
