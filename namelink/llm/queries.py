"""The corpus operators applied to the tables of a data folder.

Every function takes a session and the folder, applies one operator to a whole
table, and returns what the operator decided for each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.llm import ann, class_lm, line_dups, packing, pivot_dups, repeats, sharding, simhash_dups, source_mix, token_files, toxicity
from namelink.llm.common import held_out
from namelink.llm.wordpieces import default_tokenizer
from namelink.session import apply_job_conf, fresh_dir, table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return apply_job_conf(spark).read.parquet(table_path(data_dir, name))


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth one."""
    vectors = table(spark, data_dir, "embeddings")
    return ann.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the sources takes from each document."""
    shares = source_mix.word_shares(table(spark, data_dir, "documents"))
    return shares.select("doc_id", "size", "source_size", "target", "taken", "source")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of up to 4,096 tokens."""
    return packing.packed(table(spark, data_dir, "documents"), default_tokenizer())


def write_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read each document's ids back."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(table(spark, data_dir, "documents"), path, default_tokenizer())
    return token_files.read_token_files(spark, path)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the corpus into 16 shards of equal row counts and describe the written records."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    written = sharding.write_shards(docs, fresh_dir(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def link_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors: links, group and whether a vector stands for its group."""
    found = pivot_dups.near_duplicates(table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate documents by SimHash, with fingerprints in hexadecimal digits."""
    found = simhash_dups.near_duplicates(table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labelled ones is kept from training."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    kept = held_out(5)
    net = toxicity.fit(docs, labels.where(~kept))
    rows = toxicity.scored(docs, net, ["doc_id"])
    return rows.select(
        "doc_id", kept.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a tenth of them is kept from training."""
    docs = table(spark, data_dir, "documents")
    kept = held_out(10)
    return class_lm.scored(docs, docs.where(~kept)).withColumn("held_out", kept)


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur twice."""
    rows = repeats.without_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    n_removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["begin"])
    return rows.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def drop_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without lines that three or more documents share."""
    rows = line_dups.without_common_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
