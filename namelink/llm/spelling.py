"""Group spelling variants of the words of a corpus by PartEnum signatures.

A word is a set of letters, each with its number among equal ones: "noon" is
{n1, o1, o2, n2}.  One letter inserted, deleted or replaced changes at most two
members.  Members are dealt into ``PARTS`` parts by a hash, so two such words agree in
all parts but two at most.  A word's signatures are its members without each pair of
parts.  As all letters on one side of a change stay, each signature is also bound to the
word's first or last letters, which keeps the words under one signature few in large
vocabularies.  Words that share a signature are compared letter by letter.  No near
pair is missed.

Words are counted, joined and grouped by Spark; nothing of the vocabulary is collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.functions.names import ascii_lower
from namelink.llm.common import saved, ship_package

PARTS = 5
LETTERS = "a-zÀ-ÿ"


def word_counts(docs: DataFrame, length: int, occurrences: int) -> DataFrame:
    """``word`` and ``n`` of runs of at least ``length`` letters, A-Z in lower case, that occur often enough."""
    runs = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(f"[{LETTERS}]{{{length},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return words.where(F.col("n") >= occurrences)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of whole numbers."""
    x = (x + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def members(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every letter of ``words``: the place of its word, and the letter with its number among equal ones."""
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    letter = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    order = np.lexsort((letter, word))
    word, letter = word[order], letter[order]
    first = np.append(True, (word[1:] != word[:-1]) | (letter[1:] != letter[:-1]))[: len(word)]
    place = np.arange(len(word))
    number = place - np.maximum.accumulate(np.where(first, place, 0))
    return word, letter << 32 | number


def signatures(words: list[str], half: int) -> tuple[np.ndarray, np.ndarray]:
    """Two rows of signatures for each word, which it shows to longer and to shorter words.

    Of equally long words, two parts may differ; if a letter was inserted, only one.
    Words have at least ``2 * half`` letters.
    """
    word, member = members(words)
    key = mixed(member.astype(np.uint64))
    parts = np.zeros((len(words), PARTS), np.uint64)
    np.bitwise_xor.at(parts, (word, (key % np.uint64(PARTS)).astype(np.int64)), mixed(key))
    rest = np.bitwise_xor.reduce(parts, axis=1)[:, None] ^ parts  # without one part
    rest2 = np.stack([rest[:, i] ^ parts[:, j] for i, j in combinations(range(PARTS), 2)], axis=1)
    length = np.array([len(w) for w in words], np.uint64)
    ends = []
    for k, end in enumerate((slice(half), slice(-half, None))):
        letters = np.array([w[end] for w in words], f"U{half}").view(np.uint32).reshape(len(words), half)
        h = np.full(len(words), k, np.uint64)
        for column in letters.T:
            h = mixed(h ^ column)
        ends.append(h)

    def bound(x: np.ndarray, length: np.ndarray) -> np.ndarray:
        kind = mixed(np.arange(x.shape[1], dtype=np.uint64) + np.uint64(1000 * x.shape[1]))
        return np.hstack([mixed(x ^ mixed(end + length)[:, None] ^ kind) for end in ends])

    same = bound(rest2, length)
    return np.hstack([same, bound(rest, length)]), np.hstack([same, bound(rest, length - np.uint64(1))])


def signed(words: DataFrame, half: int, longer: bool) -> DataFrame:
    """``word`` and ``n``, once for each ``signature`` that it shows as the longer or the shorter word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = signatures(batch["word"].to_pylist(), half)[longer].view(np.int64)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], lists], names=["word", "n", "signatures"])

    rows = words.mapInArrow(run, "word string, n bigint, signatures array<bigint>")
    return rows.select("word", "n", F.explode("signatures").alias("signature"))


def close_words(words: DataFrame, half: int) -> DataFrame:
    """Pairs of words that differ by one letter, once for each signature that they share.

    Spark takes a table of signatures to be as small as the file of words that it is made
    from, and would broadcast it through the driver; the hint has both sides shuffled.
    """
    a = signed(words, half, False).toDF("a_word", "a_n", "signature")
    b = signed(words, half, True).toDF("b_word", "b_n", "signature")
    once = (F.length("a_word") < F.length("b_word")) | (F.col("a_word") < F.col("b_word"))
    return a.join(b.hint("merge"), "signature").where((F.levenshtein("a_word", "b_word", 1) == 1) & once).drop("signature")


def near_pairs(words: DataFrame, half: int) -> DataFrame:
    """Pairs of words that differ by one letter, both ways round: ``word``, ``n``, ``near``, ``near_n``."""
    pairs = saved(close_words(words, half).distinct(), "near-words")
    return pairs.union(pairs.select("b_word", "b_n", "a_word", "a_n")).toDF("word", "n", "near", "near_n")


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root`` to rows of ``word`` and ``form``: where the forms lead, from form to form.

    A form is always more frequent than its word, so forms never lead in a circle.
    Each round doubles the steps taken.
    """
    roots = forms.select("word", "form", F.col("form").alias("root"))
    for _ in count():
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        roots = saved(roots.join(ahead.hint("merge"), "root", "left"), "word-roots")
        if roots.where("ahead is not null").isEmpty():
            return roots.select("word", "form", "root")
        roots = roots.select("word", "form", F.coalesce("ahead", "root").alias("root"))


def variants(docs: DataFrame, length: int = 6, occurrences: int = 5, ratio: int = 5) -> DataFrame:
    """The words of ``text`` with the frequent word that each one probably misspells.

    Words are runs of Latin letters with at least ``length`` letters (2 or more), A-Z in lower
    case, that occur at least ``occurrences`` times.  Words are near if one letter
    inserted, deleted or replaced turns one into the other.  ``form`` is the most
    frequent near word (the smallest of equally frequent ones) if it is at least
    ``ratio`` times (2 or more) as frequent, else null; ``root`` is the end of the chain of forms.
    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Null and empty texts have no words; repeated rows count each; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    words = saved(word_counts(docs, length, occurrences), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best")
    near = near_pairs(words, length // 2).groupBy("word").agg(F.first("n").alias("n"), F.count("*").alias("n_near"), best)
    near = saved(near.select("word", "n_near", "best.form", (-F.col("best.n")).alias("form_n"), (-F.col("best.n") >= ratio * F.col("n")).alias("meant")), "nearest-words")
    forms = with_roots(near.where("meant").select("word", "form"))
    near = near.select("word", "n_near", F.when(F.col("meant"), F.col("form_n")).alias("form_n"))
    return words.join(near.hint("merge"), "word", "left").join(forms.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
