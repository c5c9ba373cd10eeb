"""Registry dump: current version per id, name variants, and id validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NAME_COLUMNS = ["given_names", "family_names", "credit_name", "other_names"]
REGISTRY_COLUMNS = ["orcid_id", *NAME_COLUMNS, "email", "last_modified"]

# Registry id layout: four groups of four, the last character a digit or 'X'.
ORCID_PATTERN = r"^[0-9]{4}-[0-9]{4}-[0-9]{4}-[0-9]{3}[0-9X]\z"


def latest_version(records: DataFrame) -> DataFrame:
    """One current record per registry id.

    The version with the greatest ``last_modified`` wins; ties go to the
    greatest given, family and credit name (NULL lowest).  The reduction is a
    single aggregation on ``orcid_id`` with partial aggregation before the
    shuffle, so repeated versions of one id are merged map-side first.
    """
    best = F.max(
        F.struct(
            "last_modified", "given_names", "family_names", "credit_name", "other_names", "email"
        )
    ).alias("v")
    return records.groupBy("orcid_id").agg(best).select("orcid_id", *[f"v.{c}" for c in REGISTRY_COLUMNS[1:]])


def names_around(records: DataFrame, since: str) -> DataFrame:
    """Every registry id with the names of its current version before ``since``
    (``old``, NULL if it had none) and today (``new``).

    The versions are those of ``latest_version``.  One aggregation finds both, so
    the registry is shuffled once.
    """
    version = F.struct("last_modified", *NAME_COLUMNS)
    before = F.when(F.col("last_modified") < F.lit(since).cast("timestamp"), version)
    both = records.groupBy("orcid_id").agg(F.max(before).alias("old"), F.max(version).alias("new"))
    return both.select("orcid_id", *[F.col(side).dropFields("last_modified").alias(side) for side in ("old", "new")])


def variants_array(records: DataFrame) -> DataFrame:
    """Add ``variants``: the record's name variants in scoring order.

    ``full_name`` (given and family name, NULL parts left out), then
    ``credit_names`` unless NULL, then ``other_names_i`` for each non-NULL,
    non-empty alternative name at its original position ``i``.  Each element
    is ``struct<ord:int, field:string, name:string>`` with ``ord`` 0, 1, ...
    """
    full = F.array(F.struct(F.lit("full_name").alias("field"), F.concat_ws(" ", "given_names", "family_names").alias("name")))
    credit = F.when(
        F.col("credit_name").isNotNull(),
        F.array(F.struct(F.lit("credit_names").alias("field"), F.col("credit_name").alias("name"))),
    ).otherwise(F.array().cast("array<struct<field:string,name:string>>"))
    others = F.filter(
        F.transform(
            F.coalesce(F.col("other_names"), F.array().cast("array<string>")),
            lambda x, i: F.struct(F.concat(F.lit("other_names_"), i.cast("string")).alias("field"), x.alias("name")),
        ),
        lambda s: s["name"].isNotNull() & (s["name"] != ""),
    )
    ordered = F.transform(
        F.concat(full, credit, others),
        lambda s, i: F.struct(i.alias("ord"), s["field"].alias("field"), s["name"].alias("name")),
    )
    return records.withColumn("variants", ordered)


def variants(records: DataFrame) -> DataFrame:
    """One row per (record, variant): ``orcid_id, ord, field, name``."""
    return (
        variants_array(records)
        .select("orcid_id", F.explode("variants").alias("v"))
        .select("orcid_id", "v.ord", "v.field", "v.name")
    )


def orcid_check_character(digits15):
    """ISO 7064 MOD 11-2 check character of a 15-digit string column."""
    total = F.aggregate(
        F.transform(F.sequence(F.lit(1), F.lit(15)), lambda i: F.substring(digits15, i, 1).cast("long")),
        F.lit(0).cast("long"),
        lambda acc, d: (acc + d) * 2,
    )
    result = (F.lit(12) - F.pmod(total, F.lit(11))) % 11
    return F.when(result == 10, F.lit("X")).otherwise(result.cast("string"))


def orcid_valid(c):
    """Layout and check character of a registry id; no trimming or case folding."""
    digits = F.regexp_replace(F.substring(c, 1, 18), "-", "")
    return F.coalesce(c.rlike(ORCID_PATTERN) & (F.substring(c, 19, 1) == orcid_check_character(digits)), F.lit(False))


def id_check(records: DataFrame) -> DataFrame:
    """One row per distinct stored id: ``orcid_id, valid, versions``."""
    return (
        records.groupBy("orcid_id")
        .agg(F.count(F.lit(1)).alias("versions"))
        .select("orcid_id", orcid_valid(F.col("orcid_id")).alias("valid"), "versions")
    )
