"""Steps that several corpus operators share."""

from __future__ import annotations

import shutil
import tempfile
from itertools import count
from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from namelink.session import fresh_dir


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package, once for each application."""
    context = spark.sparkContext
    if context.applicationId not in _SHIPPED:
        _SHIPPED.add(context.applicationId)
        root = Path(__file__).parents[1]
        archive = f"{tempfile.mkdtemp(prefix='namelink-')}/{root.name}"
        context.addPyFile(shutil.make_archive(archive, "zip", root.parent, root.name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, and nothing
    above is computed twice.  Spark deletes shuffle files once its driver has
    collected the plans that made them, so the driver is asked to do that here.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def link_roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For ``n`` points with links ``i[k]-j[k]``: the smallest point that each one reaches."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        for ends in (i, j, root[i], root[j]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (``a``, ``b`` long): rows ``node``, ``component``.

    ``component`` is the smallest node reachable.  Every round, a node takes the
    smallest label among its neighbours and then that label's own label, so
    chains shorten quickly.  Labels only fall; the rounds end when none does.
    """
    both = saved(edges.union(edges.select("b", "a")).where("a != b").distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select(
        "node", F.least("node", "low").alias("component")
    )
    labels = saved(labels, "labels")
    for _ in count():
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        step = labels.join(near, labels.node == near.a).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("step")
        )
        hop = labels.select(F.col("node").alias("step"), F.col("component").alias("hop"))
        labels = saved(
            step.join(hop, "step", "left").select(
                "node", F.least("step", "hop").alias("component"), (F.least("step", "hop") < F.col("old")).alias("fell")
            ),
            "labels",
        )
        if labels.where("fell").isEmpty():
            return labels.select("node", "component")
        labels = labels.drop("fell")


def sums_before(counts: DataFrame, group: list[str], key: str, value: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over smaller ``key`` (long, unique in its group).

    Blocks of 4,096 keys are added up first, so one task sees a row for each
    block and not one for each key.
    """
    block = F.expr(f"{key} div 4096")
    whole = W.partitionBy(*group).orderBy("_block").rowsBetween(W.unboundedPreceding, -1)
    inner = W.partitionBy(*group, "_block").orderBy(key).rowsBetween(W.unboundedPreceding, -1)
    blocks = counts.groupBy(*group, block.alias("_block")).agg(F.sum(value).alias("_sum"))
    blocks = blocks.select(*group, "_block", F.coalesce(F.sum("_sum").over(whole), F.lit(0)).alias("_start")).alias("r")
    rows = counts.withColumn("_block", block).withColumn("_inner", F.coalesce(F.sum(value).over(inner), F.lit(0))).alias("l")
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in [*group, "_block"]]
    return rows.join(blocks, same).select("l.*", (F.col("_inner") + F.col("_start")).alias("before")).drop("_block", "_inner")


def held_out(parts: int) -> Column:
    """Whether a document is kept from training: its id's checksum is divisible by ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 0, F.lit(True))
