"""Settle competing claims of persons to registry ids."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _top(claims: DataFrame, side: str) -> DataFrame:
    """The highest confidence among the claims of each ``side``, and how many claims have it."""
    counts = claims.groupBy(side, "match_confidence").agg(F.count("*").alias("n"))
    return counts.groupBy(side).agg(F.max(F.struct("match_confidence", "n")).alias(f"{side}_top"))


def settled(claims: DataFrame, save: Callable[[DataFrame, str], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Grant claims (``person_id``, ``orcid_id``, ``match_confidence``) until none is left that beats all its rivals.

    A claim is granted when it is more confident than every other open one of the same
    person and of the same id; those are then closed.  All such claims are granted at once
    in each round, as they can't be rivals.  Returns the granted claims and those that
    ties leave open.  ``save`` stores each round.
    """
    granted = claims.limit(0)
    best = F.struct("match_confidence", F.lit(1).cast("long").alias("n"))
    for k in count():
        rows = claims.join(_top(claims, "person_id"), "person_id").join(_top(claims, "orcid_id"), "orcid_id")
        won = (F.col("person_id_top") == best) & (F.col("orcid_id_top") == best)
        rows = save(rows.select("person_id", "orcid_id", "match_confidence", won.alias("won")), f"round_{k}")
        new = rows.where("won").drop("won")
        if new.isEmpty():
            return granted, rows.drop("won")
        granted = granted.unionByName(new)
        rest = rows.where("not won").drop("won")
        claims = rest.join(new, "person_id", "left_anti").join(new, "orcid_id", "left_anti").select(claims.columns)
