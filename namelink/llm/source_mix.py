"""Mix the sources of a corpus to target weights.

Documents get a hash-random key; within each source they stand in key order, and
a distributed prefix sum of their sizes says how many words come before each.  A
source gives whole passes over its documents while its budget lasts, then the
documents before the cut, then the first words of the one that the cut divides.
Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from namelink.llm.common import saved, sums_before

WORD = r"[^\x20\x09-\x0D]+"
KEY_RANGES = 12  # bits of the key that number its range


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Words that each source is to give: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row for each source.  Sources in code-point order, null
    last, take the ``weights`` in turn and share ``share`` times all words.  No
    target exceeds ``most`` times its source's size; what is cut off goes to the
    others by weight.  Sources fill up in order of size by weight, so the common
    level of those that stay below their limit follows from prefix sums.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn)).withColumn(
        "limit", F.col("source_size") * F.lit(most)
    )
    everything = W.partitionBy()
    filling = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(W.unboundedPreceding, -1)
    budget = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    rows = rows.withColumn("level", budget / weight).withColumn("place", F.row_number().over(filling))
    free = F.when(F.col("level") * F.col("weight") < F.col("limit"), F.struct("place", "level"))
    level = F.min(free).over(everything)["level"]
    target = F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit")))
    return rows.select("source", "source_size", target.alias("target"))


def word_shares(docs: DataFrame, seed: int = 11, **mix) -> DataFrame:
    """How many words the mix takes from every row: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken``.

    ``mix`` goes to :func:`source_targets`.  A null or empty text has size 0 and
    gives nothing.  Null is a source of its own.  Rows with equal keys stand in
    order of ``doc_id`` and size, so reruns agree.  Other columns are ignored.
    """
    keyed = docs.select(
        "doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("key"),
    )
    keyed = saved(keyed.withColumn("range", F.shiftrightunsigned("key", 64 - KEY_RANGES)), "mix-keys")
    ranges = saved(keyed.groupBy("source", "range").agg(F.sum("size").alias("words")), "mix-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), **mix).alias("t")
    starts = sums_before(ranges, ["source"], "range", "words").alias("s")
    starts = starts.join(targets, F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        "s.source", "range", "before", "source_size", "target"
    )

    order = W.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(W.unboundedPreceding, -1)
    rows = keyed.withColumn("inner", F.coalesce(F.sum("size").over(order), F.lit(0))).alias("k")
    starts = starts.alias("s")
    rows = rows.join(starts, F.col("k.source").eqNullSafe(F.col("s.source")) & (F.col("k.range") == F.col("s.range")))
    words = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    left = words - passes * F.col("source_size") - F.col("before") - F.col("inner")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(left, "size"))
    return rows.select("doc_id", "k.source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: ``docs`` with every row as often as the mix takes it.

    The row that the cut divides keeps its first words, joined by single spaces.
    Rows that give nothing go; ``n_chars``, where present, is counted again.
    ``docs`` must tell its rows apart by ``doc_id``; rows that repeat one share
    the words taken from the first of them.
    """
    shares = word_shares(docs, **options).groupBy("doc_id").agg(F.first("size").alias("_size"), F.first("taken").alias("_taken"))
    rows = docs.alias("d").join(shares.alias("s"), F.col("d.doc_id").eqNullSafe(F.col("s.doc_id"))).where("_taken > 0")
    rows = rows.select("d.*", "_size", "_taken").withColumn("_copy", F.explode(F.expr("sequence(0, (_taken - 1) div _size)")))
    left = F.least("_size", F.col("_taken") - F.col("_copy") * F.col("_size")).cast("int")
    first = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(f"({WORD})")), 1, left), " ")
    rows = rows.withColumn("text", F.when(left < F.col("_size"), first).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(docs.columns)
