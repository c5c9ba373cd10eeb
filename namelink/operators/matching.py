"""Scoring candidates: every name variant of a candidate record is scored
against the agent's searched name, the best variant is kept, scores below the
floor lose their details, and the threshold splits passed from failed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namelink.functions.similarity import lcs_lengths, ratio_from_lcs, round_half_even, with_weighted_ratio

DEFAULT_FLOOR = 50
DEFAULT_THRESHOLD = 70


def with_variants(candidates: DataFrame, record_variants: DataFrame) -> DataFrame:
    """Attach each candidate record's ``variants`` array (join on ``orcid_id``).

    Variants take far more memory than the files they are read from, by which Spark
    would choose to broadcast them through the driver; the hint has them shuffled.
    """
    return candidates.join(record_variants.select("orcid_id", "variants").hint("merge"), "orcid_id")


def score_variants(df: DataFrame, name_col: str = "searched_name") -> DataFrame:
    """Add ``scored``: each variant with its LCS-ratio ``score`` against the name.

    One vectorised kernel call per candidate computes the LCS length for all
    of its variants; lengths, ratio and half-even rounding are JVM-side.
    """
    lens = lcs_lengths(F.col(name_col), F.transform("variants", lambda v: v["name"]))
    with_lens = df.withColumn("_lcs", lens)
    scored = F.transform(
        "variants",
        lambda v, i: F.struct(
            v["ord"].alias("ord"),
            v["field"].alias("field"),
            v["name"].alias("name"),
            F.when(F.col(name_col).isNull() | v["name"].isNull(), F.lit(0))
            .otherwise(round_half_even(ratio_from_lcs(F.length(name_col), F.length(v["name"]), F.col("_lcs")[i])))
            .alias("score"),
        ),
    )
    return with_lens.withColumn("scored", scored).drop("_lcs")


def variant_pairs(scored: DataFrame) -> DataFrame:
    """One row per (agent, record, variant): ``agent_id, orcid_id, ord, field, name, score``."""
    return scored.select("agent_id", "orcid_id", F.explode("scored").alias("s")).select(
        "agent_id", "orcid_id", "s.ord", "s.field", "s.name", "s.score"
    )


def best_variant(scored: DataFrame) -> DataFrame:
    """Per candidate, the variant with the highest score; the lowest ``ord``
    wins a tie.  Computed inside the row, with no shuffle.

    Adds ``best_match_source_field, target_name, score``.
    """
    best = F.array_max(
        F.transform(
            "scored", lambda s: F.struct(s["score"].alias("score"), (-s["ord"]).alias("neg_ord"), s["field"].alias("field"), s["name"].alias("name"))
        )
    )
    return scored.withColumn("_best", best).withColumns(
        {
            "best_match_source_field": F.col("_best.field"),
            "target_name": F.col("_best.name"),
            "score": F.col("_best.score"),
        }
    ).drop("_best")


def apply_floor(best: DataFrame, floor: int = DEFAULT_FLOOR) -> DataFrame:
    """Below ``floor`` the field, name and score become NULL; the row stays."""
    ok = F.col("score") >= floor
    return best.withColumns(
        {
            "best_match_source_field": F.when(ok, F.col("best_match_source_field")),
            "target_name": F.when(ok, F.col("target_name")),
            "score": F.when(ok, F.col("score")),
        }
    )


def match_rows(floored: DataFrame) -> DataFrame:
    """The six-column match layout."""
    return floored.select(
        "agent_id",
        F.col("searched_name").alias("full_name"),
        "target_name",
        "best_match_source_field",
        "orcid_id",
        F.col("score").cast("int").alias("match_confidence"),
    )


def passed_flag(threshold: int = DEFAULT_THRESHOLD):
    return F.coalesce(F.col("match_confidence") >= threshold, F.lit(False))


def passed(matches: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    return matches.where(passed_flag(threshold))


def failed(matches: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    return matches.where(~passed_flag(threshold))


def complete_flag(matches: DataFrame) -> DataFrame:
    """Add ``complete``: true when the match has all of its details."""
    cols = ["target_name", "best_match_source_field", "match_confidence", "full_name", "orcid_id"]
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return matches.withColumn("complete", cond)


def top_k_choices(candidates_with_variants: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best choices per agent by weighted ratio.

    Choices are every variant of every candidate, listed by candidate rank then
    variant order; ties keep the earlier choice.  The position filter lets
    Spark keep only each task's top k per agent before the shuffle.
    """
    spark = candidates_with_variants.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Hash-partition by agent with a fixed count before the Python scoring:
    # the kernel then runs on every core even when the rows are few, and the
    # per-agent ranking below reuses this partitioning.
    choices = (
        candidates_with_variants.select("agent_id", "searched_name", "orcid_id", "rank", F.explode("variants").alias("v"))
        .select("agent_id", "searched_name", "orcid_id", "rank", "v.ord", "v.name")
        .repartition(n, "agent_id")
    )
    scored = with_weighted_ratio(choices, "searched_name", "name")
    w = Window.partitionBy("agent_id").orderBy(F.col("score").desc(), F.col("rank").asc(), F.col("ord").asc())
    return (
        scored.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= k)
        .select("agent_id", "position", "orcid_id", "name", "score")
    )
