"""Shuffle a corpus into equal shards in two passes.

The first pass scatters records over memory-sized buckets by a seeded hash.  The
second shuffles each bucket (Spark's ``shuffle``, a Fisher-Yates shuffle) and
writes it.  The buckets in turn make one random order of the whole corpus, which
is cut into shards whose record counts differ by one at most.  Everything is
DataFrame functions; texts cross the network once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from namelink.llm.common import saved, sums_before


def write_shards(
    docs: DataFrame, path: str, shards: int = 16, seed: int = 7, bucket_bytes: int = 2 << 20
) -> DataFrame:
    """Write all rows of ``docs`` to the new folder ``path`` and read them back.

    Adds ``shard`` (0 to ``shards - 1``) and ``slot``, the record's place in its
    shard from 0; columns of these names are replaced.  A bucket holds about
    ``bucket_bytes`` of text.  Copies of a text scatter as long as their
    ``doc_id`` differs; nulls are values like others; an empty table gives no rows.
    """
    docs = docs.drop("shard", "slot")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 64
    total = docs.agg(F.sum(size.cast("long"))).first()[0] or 0
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("text")), F.lit(max(1, -(-total // bucket_bytes))))

    counts = saved(docs.select(bucket.alias("bucket")).groupBy("bucket").agg(F.count("*").alias("n")), "bucket-sizes")
    rows = counts.agg(F.sum("n")).first()[0] or 0
    first = sums_before(counts, [], "bucket", "n").select("bucket", "before")

    record = F.struct(F.xxhash64("doc_id", "text").alias("key"), F.struct(*docs.columns).alias("doc"))
    shuffled = docs.groupBy(bucket.alias("bucket")).agg(
        F.shuffle(F.array_sort(F.collect_list(record)), F.lit(seed)).alias("records")
    )
    placed = shuffled.join(first, "bucket").select("before", F.posexplode("records").alias("pos", "record"))
    at = F.col("before") + F.col("pos")
    shard = F.expr(f"(before + pos) * {shards} div {max(1, rows)}")
    start = F.expr(f"(shard * {rows} + {shards - 1}) div {shards}")
    out = placed.select("record.doc.*", at.alias("slot"), shard.cast("int").alias("shard"))
    out = out.withColumn("slot", F.col("slot") - start)
    out.write.partitionBy("shard").parquet(path)
    schema = T.StructType([*out.drop("shard").schema, T.StructField("shard", T.IntegerType())])
    return docs.sparkSession.read.schema(schema).parquet(path)
