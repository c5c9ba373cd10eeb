"""Jobs over the registry dump: current versions, variants, id validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.operators import registry as reg
from namelink.plans.sql_common import with_ctes
from namelink.session import fresh_dir
from namelink.sources.tables import Tables


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return a read of the copy."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def registry_latest_version(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The merged registry, one current record per id, written as a table."""
    merged = reg.latest_version(Tables(spark, data_dir).registry_record)
    return write_table(merged, out_dir or fresh_dir(spark, "registry_latest"))


def candidate_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.variants(reg.latest_version(Tables(spark, data_dir).registry_record))


def registry_id_check(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Validate every stored id; invalid ids are written to a quarantine table."""
    checked = reg.id_check(Tables(spark, data_dir).registry_record)
    path = quarantine_dir or fresh_dir(spark, "registry_id_quarantine")
    checked.where(~F.col("valid")).write.mode("errorifexists").parquet(path)
    return checked


REGISTRY_LATEST_VERSION_SQL = with_ctes(
    "SELECT orcid_id, given_names, family_names, credit_name, other_names, email, last_modified FROM reg", upto="reg"
)

CANDIDATE_VARIANTS_SQL = with_ctes("SELECT orcid_id, ord, field, name FROM variants", upto="variants")

REGISTRY_ID_CHECK_SQL = """
WITH ids AS (SELECT orcid_id, count(*) AS versions FROM registry_record GROUP BY orcid_id),
d AS (SELECT orcid_id, versions, replace(substr(orcid_id, 1, 18), '-', '') AS digits FROM ids),
c AS (SELECT *, list_reduce(list_transform(range(1, 16), lambda i: CAST(substr(digits, i::INTEGER, 1) AS BIGINT)),
        lambda acc, x: (acc + x) * 2, 0::BIGINT) AS total FROM d
      WHERE regexp_full_match(orcid_id, '[0-9]{4}-[0-9]{4}-[0-9]{4}-[0-9]{3}[0-9X]'))
SELECT ids.orcid_id,
  coalesce(substr(ids.orcid_id, 19, 1) = CASE WHEN (12 - c.total % 11) % 11 = 10 THEN 'X'
       ELSE CAST((12 - c.total % 11) % 11 AS VARCHAR) END, false) AS valid,
  ids.versions
FROM ids LEFT JOIN c ON ids.orcid_id = c.orcid_id
"""
