"""Read the five source tables with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from namelink import schemas
from namelink.session import apply_job_conf, table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table as Parquet with its declared schema.

    A missing or unreadable file raises; it is never taken as an empty table.
    Column pruning and filters reach the Parquet scan through Catalyst.
    """
    return spark.read.schema(schemas.SOURCE_TABLES[name]).parquet(table_path(data_dir, name))


class Tables:
    """The source tables of one data folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = apply_job_conf(spark)
        self.data_dir = data_dir

    @cached_property
    def agent(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "agent")

    @cached_property
    def collector(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "collector")

    @cached_property
    def registry_record(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "registry_record")

    @cached_property
    def lookup_response(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "lookup_response")

    @cached_property
    def target_link(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "target_link")
