"""Make a training corpus: clean, deduplicate, mix and pack documents.

Each stage takes the session, the documents that the stage before it kept, and the
folder with the other tables.  All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.llm import packing, repeats, simhash_dups, source_mix, toxicity
from namelink.llm.common import saved
from namelink.llm.queries import table
from namelink.llm.wordpieces import default_tokenizer


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the table of labels, doesn't find toxic."""
    net = toxicity.fit(docs, table(spark, data_dir, "labels"))
    return toxicity.scored(docs.drop("toxicity"), net, docs.drop("toxicity").columns).where("toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with close SimHash fingerprints, the one with the smallest ``doc_id``.

    Of rows that repeat both ``doc_id`` and text, one stays.
    """
    groups = saved(simhash_dups.near_duplicates(docs), "document-groups").where("doc_id <=> component_id")
    ids = groups.groupBy("doc_id").count()
    kept = docs.join(ids.select(F.col("doc_id").alias("_id")), F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    return kept if ids.where("count > 1").isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages that occur twice; a character that a cut divides goes too."""
    rows = repeats.without_repeats(docs, characters=True)
    text = F.when(F.size("spans") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    rows = rows.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of the sources takes them."""
    return source_mix.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return packing.packed(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; each result is saved before the next stage reads it."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
