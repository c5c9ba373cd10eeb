"""Sinks: stage copies, CSV folders, run partitions and the link table.

Writers never delete a folder they did not create in the same call: stage
copies, reports and link-table versions go to new folders, and a run's
partition is replaced only through Spark's dynamic partition overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from namelink import schemas

# CSV options under which every string value round-trips: no whitespace
# trimming, quotes escaped by doubling, a NULL written as nothing and an empty
# string as "", and quoted values may span lines.  On read, an unquoted empty
# field is mapped to a marker that no name contains, so that only it (and not
# the quoted empty string) becomes NULL.
NULL_MARKER = "\u0000namelink:null\u0000"
CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}
CSV_READ = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def save_stage(df: DataFrame, path: str) -> DataFrame:
    """Write a stage once as Parquet and continue from the saved copy.

    Later actions read the copy, so the stage is never recomputed and its
    lineage is cut; the copy lives in shared storage and survives the loss
    of any executor.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "append", partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode(mode).options(**CSV_WRITE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.options(**CSV_READ).schema(schema).csv(path)


def write_rejects(screened: DataFrame, path: str) -> None:
    """Append screen rejects as CSV with a header, one folder per failure point."""
    rejects = screened.where(F.col("failure_point").isNotNull()).select(
        "agent_id", "first_name", "middle_name", "last_name", "failure_point"
    )
    write_csv(rejects, path, "append", ("failure_point",))


REJECT_CSV = StructType(
    [f for f in schemas.AGENTS.fields if f.name != "title"]
    + [schemas.SCREENED["failure_point"]]
)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Read reject CSV folders back; ``failure_point`` comes from the folder name."""
    file_schema = StructType([f for f in REJECT_CSV.fields if f.name != "failure_point"])
    df = spark.read.options(**CSV_READ).schema(StructType(file_schema.fields + [REJECT_CSV["failure_point"]])).csv(path)
    return df.select(*[f.name for f in REJECT_CSV.fields])


def append_matches(matches: DataFrame, path: str) -> None:
    """Append matches as CSV in the fixed six-column order; repeats are kept."""
    write_csv(matches.select(*schemas.MATCH_COLUMNS), path, "append")


def read_matches(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, schemas.MATCHES)


def write_run(matches: DataFrame, path: str, run_id: str) -> None:
    """File matches under ``run_id=<id>``; only that partition is replaced.

    A rerun without matches leaves the partition without rows.
    """
    folder = matches.sparkSession._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(run_id)
    matches.select(*schemas.MATCH_COLUMNS).write.mode("overwrite").parquet(f"{path}/run_id={folder}")


def read_run(spark: SparkSession, path: str, run_id: str) -> DataFrame:
    schema = StructType(schemas.MATCHES.fields + [StructField("run_id", StringType(), True)])
    return spark.read.schema(schema).parquet(path).where(F.col("run_id") == run_id)


def write_link_table_jdbc(
    link_rows: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
    add_key: bool = True,
) -> None:
    """Drop and recreate the link table over JDBC, then insert in batches.

    Column types are declared: an integer agent id and five text columns of
    at most 255 characters.  Spark's writer cannot declare a key, so after the
    load one ``ALTER TABLE`` adds the primary key (agent_id, target_name)
    over a plain JDBC connection from the driver; rows must already be unique
    on it (``reports.key_winner``).
    """
    props = dict(properties or {})
    (
        link_rows.select(*[f.name for f in schemas.TARGET_LINK.fields])
        .write.mode("overwrite")
        .format("jdbc")
        .options(
            url=url,
            dbtable=table,
            truncate="false",
            batchsize=str(batch_size),
            createTableColumnTypes=(
                "agent_id BIGINT, full_name VARCHAR(255), target_name VARCHAR(255), "
                "best_match_source_field VARCHAR(255), orcid_id VARCHAR(255), match_confidence VARCHAR(255)"
            ),
            **props,
        )
        .save()
    )
    if add_key:
        spark = link_rows.sparkSession
        jvm = spark.sparkContext._jvm
        jprops = jvm.java.util.Properties()
        for k, v in props.items():
            jprops.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
        try:
            stmt = conn.createStatement()
            stmt.executeUpdate(f"ALTER TABLE {table} ADD PRIMARY KEY (agent_id, target_name)")
            stmt.close()
        finally:
            conn.close()


def write_link_table(link_rows: DataFrame, path: str) -> DataFrame:
    """Write a complete link table version to a new folder and read it back."""
    return save_stage(link_rows.select(*[F.col(f.name).cast(f.dataType) for f in schemas.TARGET_LINK.fields]), path)


def new_link_rows(winners: DataFrame, existing: DataFrame) -> DataFrame:
    """Winners whose (agent_id, target_name) is not yet in the link table."""
    return winners.join(existing.select("agent_id", "target_name"), ["agent_id", "target_name"], "left_anti")
