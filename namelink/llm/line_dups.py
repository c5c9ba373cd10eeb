"""Drop lines that many documents share.

Lines are compared by a key: no white space at the ends, A-Z in lower case.  Each
document sends the hashes of its keys once, Spark counts the documents of every hash,
and the places of the lines to drop come back to the documents.  Texts are never
compared with each other, and no task holds all documents of a common line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelink.functions.names import ascii_lower
from namelink.llm.common import saved

SPACE = " \t\n\x0b\f\r"


def key_hash(key: Column) -> Column:
    """128 bits of a key; two keys of a corpus never share them in practice."""
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def common_lines(places: DataFrame, documents: int) -> DataFrame:
    """``key`` and ``last`` (the largest ``doc_id``) of keys that at least ``documents`` documents hold."""
    found = places.groupBy("key").agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("last"))
    return found.where(F.col("n") >= documents).select("key", "last")


def without_common_lines(docs: DataFrame, documents: int = 3, length: int = 20) -> DataFrame:
    """``docs`` with ``n_lines``, ``n_dropped`` and ``kept``, the text without common lines.

    A line goes if at least ``documents`` documents hold its key, the key has at
    least ``length`` characters, and the document isn't the one with the largest
    ``doc_id`` that holds it; that one keeps all its copies.  Lines end at ``\\n``.

    A null or empty text is one empty line.  Rows that share a ``doc_id`` count as one
    document; rows without one count nowhere and keep all lines.  Columns named like
    the new ones are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    row = F.xxhash64("doc_id", text)  # rows equal in both lose the same lines
    lines = F.transform(F.split(ascii_lower(text), "\n"), lambda x, i: F.struct(i.alias("place"), F.btrim(x, F.lit(SPACE)).alias("key")))
    long = F.filter(lines, lambda x: F.length(x["key"]) >= length)
    places = (
        docs.where("doc_id is not null")
        .select("doc_id", row.alias("row"), F.explode(long).alias("line"))
        .select("doc_id", "row", "line.place", key_hash(F.col("line.key")).alias("key"))
    )
    places = saved(places, "line-places")
    common = saved(common_lines(places, documents), "common-lines")  # saved, so that Spark can split a hot key of the join
    dropped = places.join(common, "key").where("doc_id < last").groupBy("doc_id", "row").agg(F.collect_set("place").alias("dropped"))

    new = ("n_lines", "n_dropped", "kept")
    whole = docs.select(F.struct(*(c for c in docs.columns if c not in new)).alias("doc"), "doc_id", row.alias("row"), F.split(text, "\n").alias("lines"))
    gone = F.coalesce("dropped", F.array().cast("array<int>"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), gone)
    return whole.join(dropped, ["doc_id", "row"], "left").select(
        "doc.*", F.size("lines").cast("long").alias("n_lines"), F.size(gone).cast("long").alias("n_dropped"),
        F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n").alias("kept"),
    )
