"""Parallel key-range reads of a source table.

The agent source is read as one partitioned scan: the key range is split into
``num_partitions`` slices that are read in parallel, each exactly once.  A read
error fails the job; it is never mistaken for the end of the data, as a
sequence of paged queries would risk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from namelink import schemas
from namelink.sources.tables import read_table


def _ddl(schema: StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def read_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType = schemas.AGENT,
    key: str = "agent_id",
    num_partitions: int = 8,
    fetch_size: int = 10_000,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a JDBC table in ``num_partitions`` parallel ``key`` ranges.

    The bounds come from one ``min``/``max`` query; Spark's JDBC source then
    issues one range query per partition (the first also takes NULL keys and
    the outer ranges are open), so every row is read once.  Column types are
    declared with ``customSchema`` rather than inferred.  Credentials belong
    in ``properties`` and are never put in a column.
    """
    props = dict(properties or {})
    bounds = (
        spark.read.format("jdbc")
        .options(url=url, query=f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}", **props)
        .load()
        .first()
    )
    reader = spark.read.format("jdbc").options(
        url=url, dbtable=table, fetchsize=str(fetch_size), customSchema=_ddl(schema), **props
    )
    if bounds is not None and bounds["lo"] is not None:
        reader = reader.options(
            partitionColumn=key,
            lowerBound=str(bounds["lo"]),
            upperBound=str(int(bounds["hi"]) + 1),
            numPartitions=str(num_partitions),
        )
    return reader.load().select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_parquet_key_ranges(
    spark: SparkSession, data_dir: str, table: str, key: str = "agent_id", num_partitions: int = 8
) -> DataFrame:
    """The same guarantees over a Parquet table: declared schema, every row once,
    rows partitioned by ranges of ``key`` (sampled range bounds)."""
    return read_table(spark, data_dir, table).repartitionByRange(num_partitions, key)
